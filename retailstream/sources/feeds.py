"""Readers for the input feeds at ``<data_dir>/<name>.parquet``, each a single file or a folder of incoming files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstream.functions.times import from_epoch_micros
from retailstream.schemas import TABLE_SCHEMAS
from retailstream.session import apply_defaults


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the current contents of a feed as a batch DataFrame."""
    return (
        apply_defaults(spark)
        .read.schema(TABLE_SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def stream_feed(
    spark: SparkSession, data_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Read a feed as a stream. Each micro-batch processes all new files, or only the oldest ``max_files``.

    Rows may be unordered within a batch, but batches must follow delivery order.
    """
    reader = apply_defaults(spark).readStream.schema(TABLE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The file stream source accepts a single file only if the path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def stream_log_lines(spark: SparkSession, log_dir: str) -> DataFrame:
    """Stream the text files under ``log_dir``, one log record per line, using the ``app_log`` feed's schema.

    A line's arrival time is its file's modification time. Lines have no offset, so those in the same second are
    ordered by hash, and identical ones look like duplicate deliveries of one message.
    """
    modified_at = F.col("_metadata.file_modification_time")
    seq = F.shiftleft(F.unix_seconds(modified_at), 31) + F.pmod(
        F.xxhash64("value"), F.lit(1 << 31)
    )
    lines_df = apply_defaults(spark).readStream.text(log_dir, recursiveFileLookup=True)
    return lines_df.select(
        seq.alias("seq"),
        from_epoch_micros(F.unix_micros(modified_at)).alias("arrived_at"),
        F.col("value").alias("body"),
    )
