"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstream.operators.joins import join_dimension
from retailstream.session import apply_defaults, settings_where_unset
from retailstream.sinks.folders import write_once
from retailstream.storage import Folder, materialize, work_folder

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return apply_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def stored(rows: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Materialize ``rows`` to shared storage, truncating lineage so Spark can clean up upstream shuffle files."""
    with settings_where_unset(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(rows, folder)


def load_or_compute(
    compute: Callable[[], DataFrame], folder: Folder, name: str
) -> DataFrame:
    """Read table ``name`` from ``folder``, first computing and atomically writing it if it does not exist."""
    if not (folder / name).exists():
        rows = compute()
        with settings_where_unset(folder.spark, SHUFFLE_CLEANUP_CONF):
            write_once(rows, folder, name)
    return folder.spark.read.parquet((folder / name).path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like ``stored`` whose temporary tables are deleted when the context exits."""
    table_ids = count()
    with work_folder(spark, "working").scratch() as folder:
        yield lambda rows: stored(rows, folder / str(next(table_ids)))


def text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def row_key(id_column: str, *content_cols: str) -> Column:
    """Build a non-null join key that distinguishes rows with null or duplicate ids by their content hash."""
    return F.struct(
        F.xxhash64(id_column).alias("id"), F.xxhash64(*content_cols).alias("content")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``, ignoring case."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def left_join_as_struct(
    rows: DataFrame,
    join_key: Column,
    dimension_df: DataFrame,
    dimension_rows: int | None = None,
) -> tuple[DataFrame, str]:
    """Left join ``dimension_df`` where its first column equals ``join_key``, adding its other columns as a struct.

    Returns the joined DataFrame and the generated name of the struct column, which is null for unmatched rows.
    ``dimension_rows`` is the row count used to decide whether to broadcast, as in ``join_dimension``.
    """
    key_col = unique_column_name(rows, "_key")
    struct_col = unique_column_name(rows, "_note")
    dimension_key, *value_cols = dimension_df.columns
    struct_df = dimension_df.select(
        F.col(dimension_key).alias(key_col), F.struct(*value_cols).alias(struct_col)
    )
    return (
        join_dimension(
            rows.withColumn(key_col, join_key),
            struct_df,
            key_col,
            "left",
            dimension_rows,
        ).drop(key_col),
        struct_col,
    )


def bounded_sample(rows: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest hashes, a uniform sample that is independent of partitioning."""
    normalized_hash = F.xxhash64(*rows.columns) / 2.0**64 + 0.5
    # Pre-filter so that each partition does not send its own ``max_rows`` rows to the final sort.
    fraction = (2 * max_rows + 100) / max(rows.count(), 1)
    return (
        rows.where(normalized_hash <= fraction).orderBy(normalized_hash).limit(max_rows)
    )
