"""Monitoring jobs for the order streams: order rate, order completion and unmatched rows."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstream.defaults import (
    JOIN_WINDOW_SECONDS,
    LONG_WAIT_SECONDS,
    STATS_WINDOW_SECONDS,
)
from retailstream.functions.money import gross, cast_decimals_to_double, coalesce_zero
from retailstream.functions.times import (
    to_epoch_micros,
    floor_time,
    seconds,
    is_within_seconds,
)
from retailstream.operators.joins import join_first_match, join_dimension
from retailstream.operators.ordered import OrderedGroups, running_sum
from retailstream.operators.orders import rename_header_columns
from retailstream.operators.versions import union_all
from retailstream.schemas import (
    BOOLEAN,
    LONG,
    MONEY,
    TEXT,
    TIMESTAMP,
    MONEY_TOTAL,
    record,
)
from retailstream.sinks.keyed import KeyedTable
from retailstream.streaming.job import RUN_TO_END, JobContext, MicroBatch, StreamOptions
from retailstream.streaming.pairing import OPPOSITE_SIDE, StreamJoinJob
from retailstream.streaming.tables import UpsertOutput, SeenIds
from retailstream.streaming.waiting import BufferedStreamJob, BatchInput

ORDER_RATE_SCHEMA = record(
    window_start=TIMESTAMP,
    messages=LONG,
    order_count=LONG,
    buyers=LONG,
    largest_amount=MONEY,
)
MATCH_STATE_SCHEMA = record(
    id=LONG, side=TEXT, order_id=LONG, seq=LONG, arrived_at=TIMESTAMP, paired=BOOLEAN
)
ORDER_OUTCOME_SCHEMA = record(
    order_id=LONG,
    outcome=TEXT,
    decided_at=TIMESTAMP,
    lines_seen=LONG,
    gross_seen=MONEY_TOTAL,
)


class OrderRateMonitor(BufferedStreamJob):
    """Writes the metrics for each sliding window of arrival time once the watermark reaches its end.

    Messages are buffered until their last window closes. A late message causes its windows to be recomputed from the
    message history.
    """

    def __init__(
        self,
        context: JobContext,
        orders: DataFrame,
        window_seconds: int,
        slide_seconds: int,
    ):
        self._window = seconds(window_seconds)
        self._slide = slide_seconds
        self._slides = math.ceil(window_seconds / slide_seconds)
        slide = to_epoch_micros(floor_time(F.col("arrived_at"), slide_seconds)).alias(
            "slide"
        )
        messages = orders.select(
            "seq", "arrived_at", slide, "id", "user_id", "final_total_amount"
        )
        super().__init__(context, "order_rate", {"orders": messages})
        self.windows = UpsertOutput(
            self.folder / "windows", ORDER_RATE_SCHEMA, ["window_start"]
        )
        self._past = KeyedTable(self.folder / "past", messages.schema, ["slide"])

    def decide(
        self, batch: MicroBatch, inputs: Mapping[str, BatchInput], flush: bool
    ) -> Mapping[str, DataFrame]:
        orders = inputs["orders"]
        window_end = F.col("window_start") + self._window
        messages = orders.new.unionByName(orders.held)
        was_open = window_end > orders.was_complete_before
        windowed = self._in_windows(messages).where(
            was_open & ((window_end <= orders.complete_before) | flush)
        )
        if orders.late is not None:
            reopened = batch.land(
                self._in_windows(orders.late)
                .where(~was_open)
                .select("window_start")
                .distinct()
            )
            slides = reopened.select(
                F.explode(self._steps(F.col("window_start"), 1)).alias("time")
            )
            history = self._past.rows_for(
                slides.select(to_epoch_micros(F.col("time")).alias("slide")),
                before=batch.number,
            )
            reopened_rows = join_dimension(
                self._in_windows(messages.unionByName(history)),
                reopened,
                "window_start",
            )
            windowed = windowed.unionByName(reopened_rows)
        metrics = windowed.groupBy("window_start").agg(
            F.count("*").alias("messages"),
            F.count_distinct("id").alias("order_count"),
            F.count_distinct("user_id").alias("buyers"),
            F.max("final_total_amount").alias("largest_amount"),
        )
        batch.meanwhile(self.windows.write, metrics, batch)

        is_pending = F.col("arrived_at") + self._window > orders.complete_before
        batch.meanwhile(self._past.upsert, messages.where(~is_pending), batch.number)
        return {"orders": messages.where(is_pending)}

    def _in_windows(self, messages: DataFrame) -> DataFrame:
        window_starts = F.explode(
            self._steps(floor_time(F.col("arrived_at"), self._slide), -1)
        )
        in_window = F.col("arrived_at") < F.col("window_start") + self._window
        return messages.withColumn("window_start", window_starts).where(in_window)

    def _steps(self, timestamp: Column, direction: int) -> Column:
        return F.array(
            *(
                timestamp + seconds(direction * step * self._slide)
                for step in range(self._slides)
            )
        )


class UnmatchedRowMonitor(StreamJoinJob):
    """Detects headers and lines that have no match on the other side of the join.

    Unmatched rows are written to ``timed_out`` as they expire. A redelivery or a late row may still produce a match
    afterwards, which ``unmatched`` takes into account.
    """

    def __init__(
        self,
        context: JobContext,
        orders: DataFrame,
        lines: DataFrame,
        wait_seconds: int,
    ):
        orders = orders.select("seq", "arrived_at", "id")
        lines = lines.select("seq", "arrived_at", "id", "order_id")
        super().__init__(context, "unmatched_rows", orders, lines, wait_seconds)
        self.timed_out = UpsertOutput(
            self.folder / "timed_out", MATCH_STATE_SCHEMA, ["seq", "side"]
        )
        self._sightings = KeyedTable(
            self.folder / "sightings",
            MATCH_STATE_SCHEMA,
            ["id", "side"],
            self._per_id_and_order,
        )

    def decide(
        self, batch: MicroBatch, inputs: Mapping[str, BatchInput], flush: bool
    ) -> Mapping[str, DataFrame]:
        rows = {
            label: inputs[label].new.unionByName(
                self.earlier_rows(inputs, label, batch)
            )
            for label in inputs
        }

        def resolve_matches(label: str, side: str, id_column: str) -> DataFrame:
            is_pending = self.waits(inputs, label)
            is_matched = F.col("partner").isNotNull()
            self.put_away(label, rows[label].where(~is_pending), batch)
            joined = join_first_match(
                rows[label], rows[OPPOSITE_SIDE[label]], "order_id", self.wait_seconds
            )
            resolved = joined.where(is_matched | ~is_pending | flush)
            return resolved.withColumns(
                {"id": F.col(id_column), "side": F.lit(side), "paired": is_matched}
            ).drop("partner")

        match_states = batch.land(
            union_all(
                [
                    resolve_matches("orders", "header", "order_id"),
                    resolve_matches("lines", "line", "id"),
                ]
            )
        )
        batch.meanwhile(self._sightings.upsert, match_states, batch.number)
        batch.meanwhile(
            self.timed_out.write,
            self._never_paired(match_states.where(~F.col("paired")), batch),
            batch,
        )
        return {label: rows[label].where(self.waits(inputs, label)) for label in inputs}

    def unmatched(self) -> DataFrame:
        """Return each ID with no matched delivery, and whether the other side was outside the join window or missing."""
        match_states = self._sightings.read()
        first_delivery_aggs = (
            F.min_by(name, "seq").alias(name) for name in ("order_id", "arrived_at")
        )
        unmatched_rows = (
            match_states.groupBy("side", "id")
            .agg(*first_delivery_aggs, F.bool_or("paired").alias("paired"))
            .where("not paired")
        )
        order_sides = match_states.groupBy("order_id").agg(
            (
                F.bool_or(F.col("side") == "header")
                & F.bool_or(F.col("side") == "line")
            ).alias("has_both")
        )
        reason = (
            F.when(F.col("has_both"), "too_far_apart")
            .otherwise("no_partner")
            .alias("reason")
        )
        return join_dimension(unmatched_rows, order_sides, "order_id", "left").select(
            "side", "id", "order_id", "arrived_at", reason
        )

    def _never_paired(self, expired: DataFrame, batch: MicroBatch) -> DataFrame:
        """Exclude rows matched in an earlier batch: a row looks unmatched on expiry if its match was evicted first."""
        matched = self._sightings.rows_for(expired, before=batch.number).where("paired")
        return expired.join(matched, self._sightings.key, "left_anti")

    @staticmethod
    def _per_id_and_order(match_states: DataFrame) -> DataFrame:
        return match_states.groupBy("id", "side", "order_id").agg(
            F.min("seq").alias("seq"),
            F.min_by("arrived_at", "seq").alias("arrived_at"),
            F.bool_or("paired").alias("paired"),
        )


class OrderCompletionMonitor(StreamJoinJob):
    """Records one outcome per order: complete as soon as its lines sum to the order total, or timed out."""

    def __init__(
        self,
        context: JobContext,
        orders: DataFrame,
        lines: DataFrame,
        wait_seconds: int,
    ):
        orders = orders.select("seq", "arrived_at", "id", "original_total_amount")
        lines = lines.select(
            "seq",
            "arrived_at",
            "id",
            "order_id",
            gross("order_price", "sku_num").alias("gross"),
        )
        super().__init__(context, "order_completion", orders, lines, wait_seconds)
        self.verdicts = UpsertOutput(
            self.folder / "verdicts", ORDER_OUTCOME_SCHEMA, ["order_id"]
        )
        self._seen = {
            "orders": SeenIds(self.folder / "seen_orders", "order_id"),
            "lines": SeenIds(self.folder / "seen_lines"),
        }

    def decide(
        self, batch: MicroBatch, inputs: Mapping[str, BatchInput], flush: bool
    ) -> Mapping[str, DataFrame]:
        orders, lines = (
            seen_ids.first_deliveries(inputs[label].new, batch).unionByName(
                self.earlier_rows(inputs, label, batch)
            )
            for label, seen_ids in self._seen.items()
        )
        is_final = (F.col("outcome") == "complete") | (
            F.col("decided_at") < inputs["lines"].complete_before
        )
        outcomes = batch.keep(
            self._verdicts_so_far(orders, lines).withColumn("is_final", is_final)
        )
        batch.meanwhile(
            self.verdicts.write, outcomes.where(F.col("is_final") | flush), batch
        )

        # Buffer a line while its order is open, or while its header may still arrive.
        status = outcomes.select("order_id", "is_final")
        buffered = {}
        for label, rows in {"orders": orders, "lines": lines}.items():
            rows = join_dimension(rows, status, "order_id", "left")
            can_evict = F.coalesce("is_final", ~self.waits(inputs, label))
            self.put_away(label, rows.where(can_evict), batch)
            buffered[label] = rows.where(~can_evict)
        return buffered

    def _verdicts_so_far(self, orders: DataFrame, lines: DataFrame) -> DataFrame:
        """Compute each order's provisional outcome, assuming no more lines arrive."""
        headers = rename_header_columns(orders)
        running_totals = (
            OrderedGroups.of(lines, "order_id", ["seq"], joined_to=headers)
            .where(
                is_within_seconds(
                    F.col("arrived_at"), F.col("header_arrived_at"), self.wait_seconds
                )
            )
            .preceding(
                lines_before=running_sum(F.lit(1)),
                gross_before=running_sum(F.col("gross")),
            )
        )
        cumulative_lines = coalesce_zero("lines_before") + 1
        cumulative_gross = coalesce_zero("gross_before") + F.col("gross")
        state = F.struct(
            "seq",
            "arrived_at",
            cumulative_lines.alias("lines"),
            cumulative_gross.alias("gross"),
        )
        completion = F.min(
            F.when(cumulative_gross == coalesce_zero("original_total_amount"), state)
        )
        aggs = [
            completion.alias("completion"),
            F.count("*").alias("lines"),
            F.sum("gross").alias("gross"),
        ]

        is_complete = F.col("completion").isNotNull()
        completed_at = F.greatest("completion.arrived_at", "header_arrived_at")
        deadline = F.col("header_arrived_at") + seconds(self.wait_seconds)
        return headers.join(
            running_totals.rows().groupBy("order_id").agg(*aggs), "order_id", "left"
        ).select(
            "order_id",
            F.when(is_complete, "complete").otherwise("timed_out").alias("outcome"),
            F.when(is_complete, completed_at).otherwise(deadline).alias("decided_at"),
            coalesce_zero(F.coalesce("completion.lines", "lines")).alias("lines_seen"),
            coalesce_zero(F.coalesce("completion.gross", "gross")).alias("gross_seen"),
        )


def watch_order_rate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = RUN_TO_END,
    window_seconds: int = JOIN_WINDOW_SECONDS,
    slide_seconds: int = STATS_WINDOW_SECONDS,
) -> DataFrame:
    """Count order messages, orders and buyers in a sliding window of arrival time, and return the closed windows."""
    context = JobContext(spark, output, progress, options)
    job = OrderRateMonitor(
        context,
        context.broker.feed(data_dir, "order_info"),
        window_seconds,
        slide_seconds,
    )
    job.run()
    return cast_decimals_to_double(job.windows.read())


def watch_unmatched_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = RUN_TO_END,
    wait_seconds: int = LONG_WAIT_SECONDS,
) -> DataFrame:
    """Return the headers and lines that had no match within ``wait_seconds``, with the reason."""
    context = JobContext(spark, output, progress, options)
    orders, lines = (
        context.broker.feed(data_dir, name) for name in ("order_info", "order_detail")
    )
    job = UnmatchedRowMonitor(context, orders, lines, wait_seconds)
    job.run()
    return job.unmatched()


def watch_order_completion(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = RUN_TO_END,
    wait_seconds: int = LONG_WAIT_SECONDS,
) -> DataFrame:
    """Return whether and when each order received all its lines or timed out after ``wait_seconds``."""
    context = JobContext(spark, output, progress, options)
    orders, lines = (
        context.broker.feed(data_dir, name) for name in ("order_info", "order_detail")
    )
    job = OrderCompletionMonitor(context, orders, lines, wait_seconds)
    job.run()
    return cast_decimals_to_double(job.verdicts.read())
