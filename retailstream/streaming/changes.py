"""The raw layer (ODS): routes the CDC feed to one topic per source table and mirrors those tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstream.functions import json
from retailstream.operators import changes
from retailstream.operators.versions import last_per_key, union_all
from retailstream.schemas import (
    DIMENSIONS,
    INT,
    LONG,
    ORIGIN_SCHEMA,
    RECORD_SCHEMAS,
    TEXT,
    record,
)
from retailstream.sinks.keyed import KeyedTable
from retailstream.sources.topics import Topic
from retailstream.streaming.job import (
    RUN_TO_END,
    JobContext,
    MicroBatch,
    StreamJob,
    StreamOptions,
)
from retailstream.streaming.tables import Quarantine

RAW_RECORD_SCHEMA = record(ORIGIN_SCHEMA, change_type=TEXT, record_id=TEXT, record=TEXT)
ODS_TOPICS = {
    table: Topic(
        changes.ODS_PREFIX + table, RAW_RECORD_SCHEMA, "parquet", key="record_id"
    )
    for table in RECORD_SCHEMAS
}

ROW_CHANGE_TYPES = ("insert", "bootstrap-insert", "update", "delete")
MIRROR_SCHEMA = record(
    source_table=TEXT, id=LONG, seq=LONG, element_no=INT, change_type=TEXT, record=TEXT
)


def read_ods_stream(
    context: JobContext, table: str, *extra_columns: Column
) -> DataFrame:
    """Stream a table's ODS topic as typed records with the schema of that table's feed, plus ``extra_columns``."""
    raw_stream = context.broker.stream(ODS_TOPICS[table])
    return changes.typed_records(
        json.with_parsed_column(
            raw_stream, "fields", changes.parse_record(F.col("record"))
        ),
        table,
        *extra_columns,
    )


class ChangeSplitter(StreamJob):
    """Publishes each record the warehouse ingests to ``ods_<table>`` and quarantines malformed messages."""

    def __init__(
        self,
        context: JobContext,
        name: str,
        messages: DataFrame,
        envelope: changes.Envelope,
    ):
        super().__init__(context, name, messages)
        self.quarantine = Quarantine(self.folder)
        self._envelope = envelope

    def process(self, batch: MicroBatch) -> None:
        records = batch.keep(
            changes.parse_changes(batch.rows, self._envelope, with_text=True)
            .where(F.col("broken") | changes.is_forwarded())
            .withColumn("record_id", changes.record_id_text())
            .select("broken", "source_table", *RAW_RECORD_SCHEMA.names)
        )
        batch.meanwhile(
            self.quarantine.reject,
            records.where("broken"),
            "record",
            F.lit(changes.MALFORMED_REASON),
            batch,
        )
        self._forward(records.where(~F.col("broken")), batch)

    def published(self) -> DataFrame:
        """Return the records from all ODS topics, with the topic name in ``ods_topic``."""
        broker = self.context.broker
        return union_all(
            broker.read(topic).withColumn("ods_topic", F.lit(topic.name))
            for topic in ODS_TOPICS.values()
        )

    def _forward(self, records: DataFrame, batch: MicroBatch) -> None:
        # Publish dimensions first, so a consumer that reads a fact can also see the dimension changes from its batch.
        is_dimension = F.col("source_table").isin(*DIMENSIONS)
        topic = F.concat(F.lit(changes.ODS_PREFIX), "source_table")
        for condition in (is_dimension, ~is_dimension):
            self.publish(
                records.where(condition), ODS_TOPICS["order_info"], batch, route=topic
            )


class TableMirror(StreamJob):
    """Stores the latest change event for each source table record.

    Deletes are retained as tombstones, so replaying an older insert cannot restore a deleted record.
    """

    knows_what_it_has_read = True

    def __init__(self, context: JobContext, messages: DataFrame):
        super().__init__(context, "mirror", messages)
        key = ["source_table", "id"]
        self._last_changes = KeyedTable(
            self.folder / "records",
            MIRROR_SCHEMA,
            key,
            lambda df: last_per_key(df, *key),
        )
        self.quarantine = Quarantine(self.folder)

    def process(self, batch: MicroBatch) -> None:
        is_row_change = F.col("source_table").isin(*RECORD_SCHEMAS) & F.col(
            "change_type"
        ).isin(*ROW_CHANGE_TYPES)
        records = batch.keep(
            changes.parse_changes(batch.rows, with_text=True)
            .where(F.col("broken") | is_row_change)
            .withColumn("id", changes.record_id())
            .select("broken", "arrived_at", *MIRROR_SCHEMA.names)
        )
        has_key = F.col("id").isNotNull()
        reason = F.when(F.col("broken"), changes.MALFORMED_REASON).otherwise(
            "no readable key"
        )
        batch.meanwhile(
            self.quarantine.reject, records.where(~has_key), "record", reason, batch
        )
        self._last_changes.upsert(records.where(has_key), batch.number)

    def records(self) -> DataFrame:
        """Return the latest change for each record, excluding deleted records."""
        active_records = self._last_changes.read().where(
            F.col("change_type") != "delete"
        )
        return active_records.select(
            "source_table",
            "id",
            "seq",
            F.col("change_type").alias("last_type"),
            "record",
        )


def split_array_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = RUN_TO_END,
) -> DataFrame:
    """Split CDC messages containing record arrays into the ODS topics and return the topics' contents."""
    context = JobContext(spark, output, progress, options)
    published = _split_topic(context, data_dir, "db_array", changes.ARRAY_ENVELOPE)
    return published.select("seq", "element_no", "ods_topic", "record_id", "record")


def split_object_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = RUN_TO_END,
) -> DataFrame:
    """Route single-record CDC messages, including initial loads, to the ODS topics and return the topics' contents."""
    context = JobContext(spark, output, progress, options)
    published = _split_topic(context, data_dir, "db_object", changes.OBJECT_ENVELOPE)
    return published.select("seq", "ods_topic", "record_id", "record")


def mirror_source_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = RUN_TO_END,
) -> DataFrame:
    """Apply inserts, updates and deletes to a replica of the source tables and return its current records."""
    context = JobContext(spark, output, progress, options)
    mirror = TableMirror(context, context.broker.feed(data_dir, "cdc_feed"))
    mirror.run()
    return mirror.records()


def _split_topic(
    context: JobContext, data_dir: str, topic: str, envelope: changes.Envelope
) -> DataFrame:
    messages = context.broker.feed(data_dir, "cdc_feed").where(F.col("topic") == topic)
    splitter = ChangeSplitter(context, f"split_{topic}", messages, envelope)
    splitter.run()
    return splitter.published()
