"""Replay of the collector's plain-text log files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstream.operators import logs
from retailstream.schemas import LONG, TEXT, record
from retailstream.sinks.keyed import KeyedTable
from retailstream.sources.feeds import stream_log_lines
from retailstream.streaming.job import (
    RUN_TO_END,
    JobContext,
    MicroBatch,
    StreamJob,
    StreamOptions,
)
from retailstream.streaming.logs import dispatch_logs
from retailstream.streaming.tables import Quarantine

DEVICE_DAY_SCHEMA = record(
    log_date=TEXT, mid=TEXT, startups=LONG, events=LONG, first_startup_ts=LONG
)


class LogFileReplayer(StreamJob):
    """Routes log file lines the same way as live logs and aggregates activity per device and day.

    Lines have no offsets, so identical lines are not deduplicated. The checkpoint tracks which files have been read.
    """

    def __init__(self, context: JobContext, lines: DataFrame):
        super().__init__(context, "log_files", lines)
        self.activity = KeyedTable(
            self.folder / "device_activity",
            DEVICE_DAY_SCHEMA,
            ["log_date", "mid"],
            _aggregate_by_device_day,
        )
        self.quarantine = Quarantine(self.folder)

    def process(self, batch: MicroBatch) -> None:
        routed = batch.keep(logs.route_with_device(batch.rows))
        is_startup = F.col("route") == logs.STARTUP
        metrics = {
            "startups": is_startup.cast("long"),
            "events": (~is_startup).cast("long"),
            "first_startup_ts": F.when(is_startup, F.col("ts")),
        }
        valid_logs = logs.with_log_day_and_hour(routed.dropna(subset=["mid", "ts"]))
        batch.meanwhile(
            self.activity.upsert, valid_logs.withColumns(metrics), batch.number
        )
        dispatch_logs(self, routed, self.quarantine, batch)


def _aggregate_by_device_day(rows: DataFrame) -> DataFrame:
    counts = (F.sum(name).alias(name) for name in ("startups", "events"))
    return rows.groupBy("log_date", "mid").agg(
        *counts, F.min("first_startup_ts").alias("first_startup_ts")
    )


def replay_log_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = RUN_TO_END,
) -> DataFrame:
    """Replay text log files and return the startup count, event count and first startup time per device and day.

    Here ``data_dir`` is the directory containing the log files. Subsequent runs process only newly added files.
    """
    replayer = LogFileReplayer(
        JobContext(spark, output, progress, options), stream_log_lines(spark, data_dir)
    )
    replayer.run()
    return replayer.activity.read()
