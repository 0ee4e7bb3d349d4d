"""Streaming jobs that handle duplicate order lines and orders that arrive before their user record."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstream.defaults import LONG_WAIT_SECONDS, DEDUP_WINDOW_SECONDS
from retailstream.functions.times import seconds
from retailstream.operators.joins import join_as_of, join_dimension
from retailstream.operators.ordered import OrderedGroups, running_max
from retailstream.operators.versions import first_per_key
from retailstream.schemas import (
    DELIVERY_SCHEMA,
    LONG,
    TABLE_SCHEMAS,
    TEXT,
    TIMESTAMP,
    record,
)
from retailstream.sinks.keyed import KeyedTable
from retailstream.streaming.job import RUN_TO_END, JobContext, MicroBatch, StreamOptions
from retailstream.streaming.tables import UpsertOutput, SeenIds, SideOutput
from retailstream.streaming.waiting import BufferedStreamJob, BatchInput

USER_VERSION_SCHEMA = record(DELIVERY_SCHEMA, user_id=LONG, user_level=TEXT)
RELEASE_SCHEMA = record(
    outcome=TEXT, released_at=TIMESTAMP, user_seq=LONG, user_level=TEXT
)


class RedeliveryFilter(BufferedStreamJob):
    """Deduplicates order lines by id, using per-order state that expires after ``memory_seconds`` of inactivity.

    The buffered rows are the state: the emitted lines of each active order, stamped with its latest arrival time.
    """

    def __init__(self, context: JobContext, lines: DataFrame, memory_seconds: int):
        super().__init__(
            context,
            "redelivery_filter",
            {"lines": lines.where(F.col("order_id").isNotNull())},
        )
        self.passed = SideOutput(self.folder / "passed", TABLE_SCHEMAS["order_detail"])
        self._memory_seconds = memory_seconds

    def decide(
        self, batch: MicroBatch, inputs: Mapping[str, BatchInput], flush: bool
    ) -> Mapping[str, DataFrame]:
        new_lines = inputs["lines"].new
        buffered_lines = inputs["lines"].held
        arrived_at = F.col("arrived_at")
        state_ttl = seconds(self._memory_seconds)
        lines = new_lines.withColumn("is_new", F.lit(True)).unionByName(
            buffered_lines.withColumn("is_new", F.lit(False))
        )

        # Sessionize each order's rows on gaps longer than the TTL. The "spell" column holds the session start time.
        sort_columns = ["is_new", "arrived_at", "seq"]
        session_start = F.when(
            F.col("previous").isNull() | (arrived_at > F.col("previous") + state_ttl),
            arrived_at,
        )
        sessionized_lines = batch.keep(
            OrderedGroups.of(lines, "order_id", sort_columns)
            .preceding(previous=running_max(arrived_at))
            .preceding(spell=running_max(session_start))
            .rows()
            .withColumn("spell", F.coalesce(session_start, "spell"))
        )
        deduplicated_lines = first_per_key(
            sessionized_lines, "order_id", "spell", "id", order=sort_columns
        )
        batch.meanwhile(self.passed.append, deduplicated_lines.where("is_new"), batch)

        sessions = sessionized_lines.groupBy("order_id", "spell").agg(
            F.max(arrived_at).alias("arrived_at")
        )
        active_sessions = sessions.where(
            arrived_at + state_ttl >= inputs["lines"].complete_before
        )
        return {
            "lines": join_dimension(
                deduplicated_lines.select("seq", "id", "order_id", "spell"),
                active_sessions,
                ["order_id", "spell"],
            )
        }


class LateUserRetry(BufferedStreamJob):
    """Emits each order joined to the user version that was current at the order's arrival time.

    An order with no matching user is buffered until the first version arrives or the wait times out. All user versions
    are retained because the user stream may run ahead of the orders. Orders are retained too, in case it lags behind:
    a late user version triggers reprocessing of the orders it affects.
    """

    def __init__(
        self,
        context: JobContext,
        orders: DataFrame,
        users: DataFrame,
        wait_seconds: int,
    ):
        versions = users.withColumnRenamed("id", "user_id").select(
            *USER_VERSION_SCHEMA.names
        )
        super().__init__(
            context, "late_user_retry", {"orders": orders, "users": versions}
        )
        self.released = UpsertOutput(
            self.folder / "released",
            record(TABLE_SCHEMAS["order_info"], RELEASE_SCHEMA),
            ["id"],
        )
        self.expired = UpsertOutput(
            self.folder / "expired",
            record(TABLE_SCHEMAS["order_info"], RELEASE_SCHEMA),
            ["id"],
        )
        self._past = KeyedTable(
            self.folder / "past_orders", TABLE_SCHEMAS["order_info"], ["user_id"]
        )
        self._versions = KeyedTable(
            self.folder / "user_versions", USER_VERSION_SCHEMA, ["user_id"]
        )
        self._seen = SeenIds(self.folder / "seen")
        self._wait_seconds = wait_seconds

    def decide(
        self, batch: MicroBatch, inputs: Mapping[str, BatchInput], flush: bool
    ) -> Mapping[str, DataFrame]:
        orders = self._seen.first_deliveries(inputs["orders"].new, batch).unionByName(
            inputs["orders"].held
        )
        users = inputs["users"]
        deadline = F.col("arrived_at") + seconds(self._wait_seconds)
        self._versions.upsert(users.new, batch.number)
        orders = orders.withColumn("is_past", F.lit(False))
        if users.late is not None:
            first_late_arrivals = users.late.groupBy("user_id").agg(
                F.min("arrived_at").alias("first_late")
            )
            past_orders = join_dimension(
                self._past.rows_for(users.late, before=batch.number),
                first_late_arrivals,
                "user_id",
            )
            past_orders = past_orders.where(F.col("first_late") <= deadline).withColumn(
                "is_past", F.lit(True)
            )
            orders = batch.land(orders.unionByName(past_orders.drop("first_late")))
        outcomes = batch.keep(
            self._outcomes_so_far(orders, self._versions.rows_for(orders))
        )

        is_expired = F.col("outcome") == "expired"
        is_final = F.coalesce("released_at", deadline) < users.complete_before
        batch.meanwhile(
            self.released.write, outcomes.where((is_final | flush) & ~is_expired), batch
        )
        batch.meanwhile(
            self.expired.write, outcomes.where((is_final | flush) & is_expired), batch
        )
        batch.meanwhile(
            self._past.upsert,
            outcomes.where(is_final & ~F.col("is_past")),
            batch.number,
        )
        return {
            "orders": outcomes.where(~is_final).select(
                *TABLE_SCHEMAS["order_info"].names
            )
        }

    def _outcomes_so_far(self, orders: DataFrame, versions: DataFrame) -> DataFrame:
        """Compute each order's provisional outcome, assuming no further user versions arrive."""
        arrived_at = F.col("arrived_at")
        version = F.struct("seq", "arrived_at", "user_level")
        orders_with_version = join_as_of(
            orders,
            versions,
            key="user_id",
            fact_id="id",
            fact_time=arrived_at,
            version_time=arrived_at,
            version=version,
            census=orders.select("user_id").union(versions.select("user_id")),
        )
        earliest_version = F.min_by(version, F.struct("arrived_at", "seq"))
        first_versions = versions.groupBy("user_id").agg(
            earliest_version.alias("first")
        )

        has_current_version = F.col("version").isNotNull()
        is_within_timeout = F.col("first.arrived_at") <= arrived_at + seconds(
            self._wait_seconds
        )
        matched_version = F.when(has_current_version, F.col("version")).when(
            is_within_timeout, F.col("first")
        )
        return join_dimension(
            orders_with_version, first_versions, "user_id", "left"
        ).select(
            *orders.columns,
            F.when(has_current_version, "at_once")
            .when(is_within_timeout, "after_wait")
            .otherwise("expired")
            .alias("outcome"),
            F.when(has_current_version, arrived_at)
            .otherwise(matched_version["arrived_at"])
            .alias("released_at"),
            matched_version["seq"].alias("user_seq"),
            matched_version["user_level"].alias("user_level"),
        )


def filter_redelivered_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = RUN_TO_END,
    memory_seconds: int = DEDUP_WINDOW_SECONDS,
) -> DataFrame:
    """Return deduplicated order lines, using per-order state that expires after ``memory_seconds`` of inactivity."""
    context = JobContext(spark, output, progress, options)
    job = RedeliveryFilter(
        context, context.broker.feed(data_dir, "order_detail"), memory_seconds
    )
    job.run()
    return job.passed.read().select("seq", "id", "order_id", "arrived_at", "sku_num")


def hold_orders_for_late_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = RUN_TO_END,
    wait_seconds: int = LONG_WAIT_SECONDS,
) -> DataFrame:
    """Buffer orders until their user arrives or the wait times out; return each order's outcome and release time."""
    context = JobContext(spark, output, progress, options)
    orders, users = (
        context.broker.feed(data_dir, name) for name in ("order_info", "user_info")
    )
    job = LateUserRetry(context, orders, users, wait_seconds)
    job.run()
    released = job.released.read()
    outcomes = released.unionByName(
        job.expired.read().join(released, "id", "left_anti")
    )
    return outcomes.select(
        F.col("id").alias("order_id"), "user_id", *RELEASE_SCHEMA.names
    )
