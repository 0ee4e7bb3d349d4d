"""Streaming job that syncs the dimension tables in a SQL database from the CDC feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstream.defaults import AS_OF
from retailstream.operators import changes
from retailstream.operators.offsets import compute_offset_ranges
from retailstream.operators.versions import union_all
from retailstream.schemas import DIMENSIONS, ORIGIN_SCHEMA
from retailstream.sinks.dimension_database import DimensionDatabase, ConsumerOffsetStore
from retailstream.sources.database import AnyDatabase, connect
from retailstream.storage import materialize
from retailstream.streaming.dimensions import to_labelled_records
from retailstream.streaming.job import (
    RUN_TO_END,
    JobContext,
    MicroBatch,
    StreamJob,
    StreamOptions,
)

CONSUMER_GROUP = "dimension_database"


class DatabaseLoader(StreamJob):
    """Upserts each batch's dimension records, then commits the consumer group's offsets to the same database.

    The stream resumes from those offsets, so each run needs a new ``context`` and the database is the only source of
    truth for progress. ``last_offsets`` (columns ``topic``, ``partition_id`` and ``last_offset``) restricts a run to
    the listed partitions and sets an inclusive end offset for each.
    """

    def __init__(
        self,
        context: JobContext,
        data_dir: str,
        database: AnyDatabase,
        group: str = CONSUMER_GROUP,
        as_of: str = AS_OF,
        last_offsets: DataFrame | None = None,
    ):
        self.tables = DimensionDatabase(context.spark, database, as_of)
        self.offsets = ConsumerOffsetStore(database, group)
        messages = context.broker.feed(
            data_dir, "cdc_feed", offsets=self.offsets.read(), positions=True
        )
        if last_offsets is not None:
            messages = messages.join(last_offsets, ["topic", "partition_id"])
            messages = messages.where(F.col("offset") <= F.col("last_offset")).drop(
                "last_offset"
            )
        super().__init__(context, "dimension_database", messages)

    def process(self, batch: MicroBatch) -> None:
        records = changes.parse_table_changes(batch.rows, DIMENSIONS).where(
            changes.is_forwarded()
        )
        records = batch.keep(
            records.select(*ORIGIN_SCHEMA.names, "source_table", "fields")
        )
        changed_tables = [
            table for (table,) in records.select("source_table").distinct().collect()
        ]
        self.tables.load(
            {
                table: changes.typed_records(
                    records.where(F.col("source_table") == table), table
                )
                for table in changed_tables
            }
        )
        offset_ranges = compute_offset_ranges(batch.rows, self.offsets.group).collect()
        self.offsets.advance(
            {
                (row.topic, row.partition_id): row.partition_offset
                for row in offset_ranges
            }
        )

    def labels(self) -> DataFrame:
        """Return a materialized snapshot of the version and label of every record in the database."""
        return materialize(
            union_all(
                to_labelled_records(self.tables.read(table), table)
                for table in DIMENSIONS
            )
        )


def load_dimension_database(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    group: str = CONSUMER_GROUP,
    options: StreamOptions = RUN_TO_END,
    as_of: str = AS_OF,
) -> DataFrame:
    """Apply changes after the group's committed offsets to the six dimension tables and return their labelled records."""
    with connect(spark, url) as database:
        loader = DatabaseLoader(
            JobContext(spark, options=options), data_dir, database, group, as_of
        )
        loader.run()
        return loader.labels()
