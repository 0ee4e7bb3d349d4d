"""CDC feed consumer that commits its offsets to a table readable by users and other consumers.

Spark's checkpoint stores the same offsets, but only for a single query and in an internal format.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstream.operators.offsets import (
    OFFSET_KEY,
    merge_offset_ranges,
    compute_offset_ranges,
    filter_unconsumed,
)
from retailstream.schemas import LONG, OFFSETS_SCHEMA, TABLE_SCHEMAS, record
from retailstream.sinks.keyed import KeyedTable
from retailstream.sources.topics import Offsets
from retailstream.streaming.job import (
    RUN_TO_END,
    JobContext,
    MicroBatch,
    StreamJob,
    StreamOptions,
)
from retailstream.streaming.tables import SideOutput


class LedgerConsumer(StreamJob):
    """Stores the messages that a consumer group has not consumed yet, then commits the group's offsets.

    The source starts at ``offsets``, if provided. ``batch_ranges`` records each batch's offset ranges before already
    consumed messages are filtered out. Each group has its own ledger, output and checkpoint.
    """

    knows_what_it_has_read = True

    def __init__(
        self,
        context: JobContext,
        data_dir: str,
        group: str,
        offsets: Offsets | None = None,
    ):
        messages = context.broker.feed(
            data_dir, "cdc_feed", offsets=offsets, positions=True
        )
        super().__init__(context, f"consumer_{group}", messages)
        self.group = group
        self.ledger = KeyedTable(
            self.folder / "ledger",
            OFFSETS_SCHEMA,
            OFFSET_KEY,
            lambda ranges: ranges.groupBy(OFFSET_KEY).agg(*merge_offset_ranges()),
        )
        self.batch_ranges = SideOutput(
            self.folder / "batch_ranges", record(OFFSETS_SCHEMA, batch=LONG)
        )
        self.consumed = SideOutput(self.folder / "messages", TABLE_SCHEMAS["cdc_feed"])

    def start_from(self, initial_offsets: DataFrame) -> None:
        """Initialize the ledger with another consumer's offsets. Does nothing if the ledger already has entries."""
        if self.ledger.is_empty():
            self.ledger.upsert(
                initial_offsets.select(
                    *OFFSET_KEY, "partition_offset", F.lit(0).alias("messages")
                ),
                batch=0,
            )

    def process(self, batch: MicroBatch) -> None:
        delivered = batch.keep(batch.rows)
        ranges = compute_offset_ranges(delivered, self.group).withColumn(
            "batch", F.lit(batch.number)
        )
        batch.meanwhile(self.batch_ranges.append, ranges, batch)

        unconsumed = filter_unconsumed(delivered, self.ledger.read(before=batch.number))
        self.consumed.append(unconsumed, batch)
        self.ledger.upsert(compute_offset_ranges(unconsumed, self.group), batch.number)


def keep_offset_ledger(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = RUN_TO_END,
    group: str = "ods",
) -> DataFrame:
    """Consume the CDC feed as ``group``; return its next offset and message count per topic and partition."""
    consumer = LedgerConsumer(
        JobContext(spark, output, progress, options), data_dir, group
    )
    consumer.run()
    return consumer.ledger.read().drop("first_offset")


def take_over_consumer(
    spark: SparkSession,
    data_dir: str,
    saved_offsets: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = RUN_TO_END,
    group: str = "ods",
) -> DataFrame:
    """Resume the CDC feed from another consumer's offsets; return the offsets and message count per partition.

    ``saved_offsets`` is a Parquet table of ``group_id``, ``topic``, ``partition_id`` and ``partition_offset`` (the
    next offset to read). Partitions missing from it are read from the earliest offset.
    """
    group_offsets = (
        spark.read.schema(OFFSETS_SCHEMA)
        .parquet(saved_offsets)
        .where(F.col("group_id") == group)
    )
    partition_key = ["topic", "partition_id"]
    latest_offsets = group_offsets.groupBy(partition_key).agg(
        F.max("partition_offset").alias("saved_offset")
    )
    offsets = {
        (topic, partition_id): offset
        for topic, partition_id, offset in latest_offsets.dropna().collect()
    }
    consumer = LedgerConsumer(
        JobContext(spark, output, progress, options), data_dir, group, offsets
    )
    consumer.start_from(group_offsets)
    consumer.run()

    report = consumer.ledger.read().join(latest_offsets, partition_key, "left")
    return report.select(
        *partition_key,
        "saved_offset",
        "first_offset",
        F.col("partition_offset").alias("next_offset"),
        "messages",
    )
