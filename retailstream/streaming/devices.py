"""Streaming jobs that maintain the all-time device registry and device sessions.

Device clocks can be off by years and startup events can arrive days late, so no watermark is suitable. Both jobs
upsert each batch into a keyed table using a merge function that is independent of arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstream.functions.times import millis_to_date, format_date
from retailstream.operators.logs import filter_valid_startups
from retailstream.operators.sessions import merge_sessions
from retailstream.schemas import LONG, TEXT, record
from retailstream.sinks.keyed import KeyedTable
from retailstream.storage import Folder
from retailstream.streaming.job import (
    RUN_TO_END,
    JobContext,
    MicroBatch,
    StreamJob,
    StreamOptions,
)
from retailstream.streaming.tables import SeenIds

DEVICE_SCHEMA = record(
    mid=TEXT,
    earliest=record(ts=LONG, seq=LONG, ch=TEXT),
    first_delivered=record(seq=LONG, ts=LONG),
    last_ts=LONG,
)
SESSION_SCHEMA = record(mid=TEXT, first_ts=LONG, last_ts=LONG, startups=LONG)
SESSION_GAP_SECONDS = 1800


class DeviceRegistry:
    """Stores each device's first-seen and last-seen dates and the channel of its first startup."""

    JOB = "device_registry"

    def __init__(self, output: Folder):
        self._table = KeyedTable(
            output / self.JOB / "devices", DEVICE_SCHEMA, ["mid"], self._combine
        )

    def add(self, startups: DataFrame, batch_number: int) -> None:
        device_updates = startups.select(
            "mid",
            F.struct("ts", "seq", "ch").alias("earliest"),
            F.struct("seq", "ts").alias("first_delivered"),
            F.col("ts").alias("last_ts"),
        )
        self._table.upsert(device_updates, batch_number)

    def devices(self) -> DataFrame:
        """Return all devices. ``corrected`` flags those whose first-seen date was changed by a late-arriving startup."""
        first_date = millis_to_date(F.col("earliest.ts"))
        return self._table.read().select(
            "mid",
            format_date(first_date).alias("first_date"),
            format_date(millis_to_date(F.col("last_ts"))).alias("last_date"),
            F.col("earliest.ch").alias("first_channel"),
            (first_date != millis_to_date(F.col("first_delivered.ts"))).alias(
                "corrected"
            ),
        )

    def first_days(self, devices: DataFrame) -> DataFrame:
        """Return the first-seen date, as ``day``, for each ``mid`` in ``devices``."""
        return self._table.only_rows_for(devices).select(
            "mid", millis_to_date(F.col("earliest.ts")).alias("day")
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        min_aggregations = (
            F.min(name).alias(name) for name in ("earliest", "first_delivered")
        )
        return df.groupBy("mid").agg(
            *min_aggregations, F.max("last_ts").alias("last_ts")
        )


class DeviceRegistryUpdater(StreamJob):
    """Updates the ``DeviceRegistry`` from the startup event stream."""

    knows_what_it_has_read = True

    def __init__(self, context: JobContext, startups: DataFrame):
        super().__init__(
            context,
            DeviceRegistry.JOB,
            filter_valid_startups(startups).select("seq", "mid", "ts", "ch"),
        )
        self.registry = DeviceRegistry(context.output)

    def process(self, batch: MicroBatch) -> None:
        self.registry.add(batch.rows, batch.number)


class DeviceSessions(StreamJob):
    """Maintains sessions per device. A startup event extends, opens or merges sessions, however late it arrives."""

    knows_what_it_has_read = True

    def __init__(
        self,
        context: JobContext,
        startups: DataFrame,
        gap_seconds: int = SESSION_GAP_SECONDS,
    ):
        super().__init__(
            context,
            "device_sessions",
            filter_valid_startups(startups).select("seq", "mid", "ts"),
        )
        self.sessions = KeyedTable(
            self.folder / "sessions",
            SESSION_SCHEMA,
            ["mid"],
            lambda df: merge_sessions(df, gap_seconds * 1000),
        )
        self._seen = SeenIds(self.folder / "seen", "seq")

    def process(self, batch: MicroBatch) -> None:
        startups = self._seen.not_seen_before(batch.land(batch.rows.distinct()), batch)
        partial_sessions = startups.withColumns(
            {"first_ts": F.col("ts"), "last_ts": F.col("ts"), "startups": F.lit(1)}
        )
        self.sessions.upsert(partial_sessions, batch.number)


def register_devices(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = RUN_TO_END,
) -> DataFrame:
    """Update and return the device registry, which backs the real-time count of new devices."""
    context = JobContext(spark, output, progress, options)
    job = DeviceRegistryUpdater(context, context.broker.feed(data_dir, "startup_log"))
    job.run()
    return job.registry.devices()


def group_device_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = RUN_TO_END,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Sessionize each device's startups on inactivity gaps longer than ``gap_seconds`` and return the sessions."""
    context = JobContext(spark, output, progress, options)
    job = DeviceSessions(
        context, context.broker.feed(data_dir, "startup_log"), gap_seconds
    )
    job.run()
    return job.sessions.read()
