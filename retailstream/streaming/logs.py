"""Log pipeline: archives and routes raw app logs, and builds the daily active device index from startups."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstream.functions.times import format_date
from retailstream.operators import logs
from retailstream.operators.versions import first_per_key, union_all
from retailstream.schemas import (
    DEVICE_ATTRIBUTES_SCHEMA,
    LONG,
    TABLE_SCHEMAS,
    TEXT,
    record,
)
from retailstream.sinks.folders import write_split_once
from retailstream.sinks.keyed import DailyIndex
from retailstream.sources.feeds import stream_log_lines
from retailstream.sources.topics import Topic
from retailstream.storage import Folder
from retailstream.streaming.job import (
    RUN_TO_END,
    JobContext,
    MicroBatch,
    StreamJob,
    StreamOptions,
)
from retailstream.streaming.layers import run_layers
from retailstream.streaming.tables import Quarantine, SideOutput

log = logging.getLogger(__name__)

LOG_PREFIX = "log_"
LOG_TOPICS = {
    route: Topic(LOG_PREFIX + route, TABLE_SCHEMAS["app_log"], "parquet")
    for route in (logs.STARTUP, logs.EVENT)
}
INDEX_ENTRY_SCHEMA = record(
    record(log_date=TEXT, mid=TEXT, log_hour=TEXT, uid=LONG),
    DEVICE_ATTRIBUTES_SCHEMA,
    ts=LONG,
)


def read_startup_stream(context: JobContext) -> DataFrame:
    """Read the startup topic written by ``LogRouter`` as a stream of parsed startups."""
    return logs.parse_startups(context.broker.stream(LOG_TOPICS[logs.STARTUP]))


def device_index(output: Folder) -> DailyIndex:
    """Return the index that ``DeviceIndexer`` maintains under ``output``."""
    return DailyIndex(
        output / "device_index" / "index", INDEX_ENTRY_SCHEMA, ["log_date", "mid"]
    )


def dispatch_logs(
    job: StreamJob, routed: DataFrame, quarantine: Quarantine, batch: MicroBatch
) -> None:
    """Write each log unchanged to the startup topic, the event topic or quarantine, based on its ``route``."""
    is_rejected = F.col("route") == logs.REJECTED
    job.publish(
        routed.where(~is_rejected),
        LOG_TOPICS[logs.STARTUP],
        batch,
        route=F.concat(F.lit(LOG_PREFIX), "route"),
    )
    quarantine.reject(
        routed.where(is_rejected), "body", F.lit("not a JSON object"), batch
    )


def _with_archive_date(df: DataFrame) -> DataFrame:
    return df.withColumn("archive_date", format_date(F.col("arrived_at")))


class LogRouter(StreamJob):
    """Archives logs partitioned by arrival date and routes them to the startup topic, the event topic or quarantine."""

    def __init__(self, context: JobContext, raw_logs: DataFrame):
        super().__init__(context, "log_router", raw_logs)
        self.quarantine = Quarantine(self.folder)

    def process(self, batch: MicroBatch) -> None:
        archive_rows = _with_archive_date(batch.rows).hint("rebalance", "archive_date")
        routed = batch.keep(logs.route_logs(batch.rows))
        batch.meanwhile(
            write_split_once,
            archive_rows,
            self.folder / "archive",
            "archive_date",
            f"batch-{batch.number}",
        )
        dispatch_logs(self, routed, self.quarantine, batch)

    def archive(self) -> DataFrame:
        schema = record(TABLE_SCHEMAS["app_log"], archive_date=TEXT)
        return self.spark.read.schema(schema).parquet(
            (self.folder / "archive").create().path
        )

    def routed(self) -> DataFrame:
        """Return the logs from both topics and quarantine, with their ``archive_date`` and ``route``."""
        outputs = {
            route: self.context.broker.read(topic)
            for route, topic in LOG_TOPICS.items()
        }
        outputs[logs.REJECTED] = self.quarantine.read().withColumnRenamed("raw", "body")
        routed = union_all(
            df.withColumn("route", F.lit(route)) for route, df in outputs.items()
        )
        return _with_archive_date(routed).select("seq", "archive_date", "route", "body")


class DeviceIndexer(StreamJob):
    """Indexes the first delivered startup per device and event date, as reported by the device clock.

    Startups are deduplicated against the index itself, so there is no watermark and none is dropped for being late.
    """

    knows_what_it_has_read = True

    def __init__(self, context: JobContext, startups: DataFrame):
        super().__init__(context, "device_index", startups)
        self.index = device_index(context.output)
        self.additions = SideOutput(
            self.folder / "additions", record(batch=LONG, log_date=TEXT, devices=LONG)
        )

    def process(self, batch: MicroBatch) -> None:
        self._add(batch.rows, batch)

    def hourly_devices(self) -> DataFrame:
        """Count the devices first seen in each hour of each day."""
        return (
            self.index.read()
            .groupBy("log_date", "log_hour")
            .agg(F.count("*").alias("devices"))
        )

    def _add(self, startups: DataFrame, batch: MicroBatch) -> None:
        candidates = (
            logs.with_log_day_and_hour(startups)
            .dropna(subset=self.index.key)
            .select("seq", *INDEX_ENTRY_SCHEMA.names)
        )
        new_entries = batch.keep(
            first_per_key(
                self.index.absent(candidates, before=batch.number), *self.index.key
            )
        )
        batch.meanwhile(self.index.upsert, new_entries, batch.number)
        daily_counts = new_entries.groupBy("log_date").agg(
            F.count("*").alias("devices")
        )
        self.additions.append(
            daily_counts.withColumn("batch", F.lit(batch.number)), batch
        )
        if log.isEnabledFor(logging.INFO):
            log.info(
                "batch %d added %d devices to the index",
                batch.number,
                new_entries.count(),
            )


class RawLogIndexer(DeviceIndexer):
    """A ``DeviceIndexer`` downstream of ``LogRouter``. Quarantines startups that lack a device ID or timestamp."""

    def __init__(self, context: JobContext):
        super().__init__(context, read_startup_stream(context))
        self.quarantine = Quarantine(self.folder)

    def process(self, batch: MicroBatch) -> None:
        is_valid = F.col("reason").isNull()
        column_exprs = {
            "uid": F.col("uid").try_cast("long"),
            "body": F.when(~is_valid, F.col("body")),
        }
        startups = batch.keep(batch.rows.withColumns(column_exprs))
        batch.meanwhile(
            self.quarantine.reject,
            startups.where(~is_valid),
            "body",
            F.col("reason"),
            batch,
        )
        self._add(startups.where(is_valid), batch)


def collect_and_route_logs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = RUN_TO_END,
    log_files: str | None = None,
) -> DataFrame:
    """Archive and route the raw app logs, and return each log with its archive date and route.

    If ``log_files`` is set, read the logs from the text files in that directory instead of the feed.
    """
    context = JobContext(spark, output, progress, options)
    raw_logs = (
        stream_log_lines(spark, log_files)
        if log_files
        else context.broker.feed(data_dir, "app_log")
    )
    router = LogRouter(context, raw_logs)
    router.run()
    return router.routed()


def index_active_devices(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = RUN_TO_END,
) -> DataFrame:
    """Index the first startup per device and day, resuming from the checkpoint, and return the index."""
    context = JobContext(spark, output, progress, options)
    indexer = DeviceIndexer(
        context, context.broker.feed(data_dir, "startup_log").drop("start_info")
    )
    indexer.run()
    return indexer.index.read()


def index_active_devices_since(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = RUN_TO_END,
    since: str = "2025-03-18 12:00:00",
) -> DataFrame:
    """Build the device index from a live topic without backfilling, and return device counts per day and hour.

    Startups delivered before ``since`` (a timestamp or ``now``) are skipped. Restarts reuse the first run's start time.
    """
    context = JobContext(spark, output, progress, options)
    if since == "now":
        since = str(datetime.now(UTC).replace(tzinfo=None))
    since = (context.progress / "device_index_since").remember(since)
    indexer = DeviceIndexer(
        context,
        context.broker.feed(data_dir, "startup_log", since=since).drop("start_info"),
    )
    indexer.run()
    return indexer.hourly_devices()


def logs_to_hourly_devices(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = RUN_TO_END,
) -> DataFrame:
    """Run the pipeline from raw logs to the device index; return newly active devices per hour and the daily total."""
    context = JobContext(spark, output, progress, options)
    indexer = RawLogIndexer(context)
    run_layers(
        [LogRouter(context, context.broker.feed(data_dir, "app_log"))], [indexer]
    )
    return indexer.hourly_devices().withColumn(
        "dau", F.sum("devices").over(Window.partitionBy("log_date"))
    )
