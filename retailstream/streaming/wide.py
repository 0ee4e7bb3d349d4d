"""The summary layer (DWS): joins order header and line streams into wide rows and allocates payments to lines."""

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType

from retailstream.defaults import JOIN_WINDOW_SECONDS, LONG_WAIT_SECONDS
from retailstream.functions.money import cast_decimals_to_double
from retailstream.operators.allocation import allocate, build_revision_rows
from retailstream.operators.joins import join_first_match, join_dimension
from retailstream.operators.orders import (
    rename_line_columns,
    with_day_and_hour,
    with_operate_time,
)
from retailstream.operators.versions import (
    get_delivery_order_columns,
    first_per_key,
    last_per_key,
)
from retailstream.schemas import (
    CDC_MONEY,
    CDC_WIDE_SCHEMA,
    BOOLEAN,
    LONG,
    ORIGIN_SCHEMA,
    TIMESTAMP,
    MONEY_TOTAL,
    record,
)
from retailstream.sinks.keyed import DailyIndex, KeyedTable
from retailstream.sources.topics import Topic
from retailstream.storage import Folder
from retailstream.streaming.job import (
    RUN_TO_END,
    JobContext,
    MicroBatch,
    StreamJob,
    StreamOptions,
)
from retailstream.streaming.pairing import StreamJoinJob
from retailstream.streaming.tables import SeenIds
from retailstream.streaming.waiting import BatchInput

WIDE_REVISION_SCHEMA = record(CDC_WIDE_SCHEMA, revision=LONG, amount_change=MONEY_TOTAL)
WIDE_MESSAGE_SCHEMA = record(
    ORIGIN_SCHEMA, WIDE_REVISION_SCHEMA, header_arrived_at=TIMESTAMP
)
WIDE_TOPIC = Topic(
    "dws_order_wide", WIDE_MESSAGE_SCHEMA, key="order_detail_id", compression="gzip"
)
LONG_WAIT_WIDE_TOPIC = Topic(
    "dws_order_wide_patient",
    WIDE_MESSAGE_SCHEMA,
    key="order_detail_id",
    compression="gzip",
)

EXACT_SUM = DecimalType(38, CDC_MONEY.scale)
DELIVERIES = ArrayType(LONG)
RUNNING_SUMS_SCHEMA = record(
    order_id=LONG,
    gross=EXACT_SUM,
    final_detail_amount=EXACT_SUM,
    is_last=BOOLEAN,
    last_rank=DELIVERIES,
)
SELECTED_PAIR_SCHEMA = record(order_detail_id=LONG, order_id=LONG, rank=DELIVERIES)


def get_latest_revisions(wide_df: DataFrame) -> DataFrame:
    return last_per_key(wide_df, "order_detail_id", order=["revision"])


def get_current_lines(wide_df: DataFrame) -> DataFrame:
    """Like ``get_latest_revisions``, for input without duplicate revisions. Shuffles only the few revised lines."""
    revised = wide_df.where(F.col("revision") > 0)
    revised_ids = revised.select("order_detail_id").distinct()
    unrevised = join_dimension(
        wide_df,
        revised_ids,
        "order_detail_id",
        "left_anti",
        dimension_rows=revised.count(),
    )
    return unrevised.unionByName(get_latest_revisions(revised))


class WideOrderJoiner(StreamJoinJob):
    """Publishes each line once: its first matched delivery, with the first matching header and its allocated amount.

    An order is reallocated only when a delivery arrives after later deliveries of its line or order were published.
    Lines that change are then republished as a new revision.
    """

    # Use per-input watermarks so a lagging header feed cannot cause a line's first delivery to expire unmatched.
    shares_clock = False

    def __init__(
        self,
        context: JobContext,
        orders: DataFrame,
        lines: DataFrame,
        wait_seconds: int,
        topic: Topic = WIDE_TOPIC,
    ):
        lines = rename_line_columns(lines).where(F.col("order_id").isNotNull())
        super().__init__(context, topic.name, orders, lines, wait_seconds)
        self.topic = topic
        self._delivery = F.array(*get_delivery_order_columns(lines))
        self._header = [
            name for name in orders.columns if name not in ("id", *ORIGIN_SCHEMA.names)
        ]
        self._pair = record(
            lines.schema,
            orders.select(*self._header).schema,
            header_arrived_at=TIMESTAMP,
            rank=DELIVERIES,
        )
        self._rank = F.concat(
            self._delivery,
            F.array(
                *(f"partner.{name}" for name in get_delivery_order_columns(orders))
            ),
        )
        self._choices = KeyedTable(
            self.folder / "choices",
            SELECTED_PAIR_SCHEMA,
            ["order_detail_id"],
            _select_earliest_pairs,
        )
        self._running_sums = KeyedTable(
            self.folder / "running_sums",
            RUNNING_SUMS_SCHEMA,
            ["order_id"],
            _sum_per_order,
        )
        self._pairs = KeyedTable(
            self.folder / "pairs", record(self._pair, former_order=LONG), ["order_id"]
        )

    def decide(
        self, batch: MicroBatch, inputs: Mapping[str, BatchInput], flush: bool
    ) -> Mapping[str, DataFrame]:
        orders, lines = (
            inputs[label].new.unionByName(self.earlier_rows(inputs, label, batch))
            for label in inputs
        )
        lines = batch.land(
            join_first_match(lines, orders, "order_id", self.wait_seconds)
        )
        is_matched = F.col("partner").isNotNull()
        line_window_open = self.waits(inputs, "lines")
        order_window_open = self.waits(inputs, "orders")
        self.put_away("orders", orders.where(~order_window_open), batch)
        self.put_away("lines", lines.where(is_matched | ~line_window_open), batch)

        ready = lines.where(is_matched)
        buffered = {
            "orders": orders.where(order_window_open),
            "lines": lines.where(~is_matched & line_window_open),
        }
        if (
            not flush
            and not (blocked_orders := self._stalls(ready, buffered["lines"])).isEmpty()
        ):
            is_blocked = F.coalesce(self._delivery >= F.col("stall"), F.lit(False))
            ready, orders = (
                join_dimension(df, blocked_orders, "order_id", "left")
                for df in (ready, orders)
            )
            buffered["orders"] = orders.where(
                order_window_open | F.col("stall").isNotNull()
            )
            buffered["lines"] = buffered["lines"].unionByName(
                ready.where(is_blocked).drop("stall")
            )
            ready = ready.where(~is_blocked)

        wide_df = with_operate_time(
            with_day_and_hour(self._allocate(self._choose(ready, batch), batch))
        )
        batch.meanwhile(self.publish, wide_df, self.topic, batch)
        return buffered

    def published(self) -> DataFrame:
        return get_latest_revisions(self.context.broker.read(self.topic))

    def _stalls(self, matched: DataFrame, pending: DataFrame) -> DataFrame:
        """Return each blocked order with the delivery position of its first blocked line.

        A line is blocked while an earlier delivery of it, under another order, may still match. Neither that line
        nor the amounts allocated to subsequent lines can be finalized yet.
        """
        first_pending = pending.groupBy("order_detail_id").agg(
            F.min(self._delivery).alias("first_waiting")
        )
        blocked = join_dimension(matched, first_pending, "order_detail_id").where(
            F.col("first_waiting") < self._delivery
        )
        return blocked.groupBy("order_id").agg(F.min(self._delivery).alias("stall"))

    def _choose(self, matched: DataFrame, batch: MicroBatch) -> DataFrame:
        """Store and return each line's earliest pair, with ``former_order``, if it is new or precedes the stored pair."""
        header_columns = {name: F.col("partner")[name] for name in self._header}
        earliest = _select_earliest_pairs(matched.withColumn("rank", self._rank))
        earliest = earliest.withColumns(
            header_columns | {"header_arrived_at": F.col("partner.arrived_at")}
        ).select(*self._pair.names)
        previous = self._choices.rows_for(matched, batch.number).toDF(
            "order_detail_id", "former_order", "former_rank"
        )
        is_new_or_earlier = F.coalesce(
            F.col("rank") < F.col("former_rank"), F.lit(True)
        )
        self._pairs.upsert(
            earliest.join(previous, "order_detail_id", "left").where(is_new_or_earlier),
            batch.number,
        )
        pairs = self._pairs.added_by(batch.number)
        batch.meanwhile(self._choices.upsert, pairs, batch.number)
        return pairs

    def _allocate(self, selected_pairs: DataFrame, batch: MicroBatch) -> DataFrame:
        """Allocate payments to newly selected pairs, update their orders' running sums and return the rows to publish."""
        pairs = selected_pairs.drop("former_order")
        replacements = selected_pairs.dropna(subset=["former_order"])
        if self._running_sums.is_empty(before=batch.number):
            return self._continued(pairs, None, batch)
        running_sums = batch.keep(
            self._running_sums.rows_for(pairs, before=batch.number)
        )
        out_of_sequence = (
            join_dimension(pairs, running_sums, "order_id")
            .where(F.col("rank") < F.col("last_rank"))
            .select("order_id")
        )
        affected_orders = out_of_sequence.union(replacements.select("former_order"))
        if affected_orders.isEmpty():
            return self._continued(pairs, running_sums, batch)

        history = batch.land(
            self._pairs.only_rows_for(affected_orders, before=batch.number).drop(
                "former_order"
            )
        )
        previous_pairs = history.join(
            self._choices.rows_for(history, before=batch.number),
            SELECTED_PAIR_SCHEMA.names,
            "left_semi",
        )
        current_pairs = pairs.unionByName(
            previous_pairs.join(replacements, "order_detail_id", "left_anti")
        )
        old_allocations = batch.land(allocate(previous_pairs))
        new_allocations = batch.land(
            allocate(
                current_pairs,
                allocated=running_sums.join(affected_orders, "order_id", "left_anti"),
            )
        )
        retractions = old_allocations.withColumns(
            {name: -F.col(name) for name in ("gross", "final_detail_amount")}
        )
        self._add_to_sums(new_allocations.unionByName(retractions), batch)
        return build_revision_rows(
            new_allocations, old_allocations, batch.number, "rank"
        )

    def _continued(
        self, pairs: DataFrame, running_sums: DataFrame | None, batch: MicroBatch
    ) -> DataFrame:
        wide_df = batch.keep(allocate(pairs, allocated=running_sums))
        self._add_to_sums(wide_df, batch)
        return build_revision_rows(wide_df, None, batch.number)

    def _add_to_sums(self, wide_df: DataFrame, batch: MicroBatch) -> None:
        batch.meanwhile(
            self._running_sums.upsert,
            wide_df.withColumnRenamed("rank", "last_rank"),
            batch.number,
        )


class WideOrderConsumer(StreamJob):
    """Base class for jobs that consume the wide topic and must process each line revision exactly once."""

    def each_line_once(self, lines: DataFrame, batch: MicroBatch) -> DataFrame:
        """Deduplicate line revisions, unless the broker already guarantees exactly-once delivery.

        Also fills in ``revision`` and ``amount_change``, which producers that never revise lines may omit.
        """
        amount_change = F.coalesce("amount_change", "final_detail_amount")
        lines = lines.withColumn("amount_change", amount_change).fillna({"revision": 0})
        if self.context.broker.exactly_once:
            return lines
        return self._seen.first_deliveries(lines, batch)

    @functools.cached_property
    def _seen(self) -> SeenIds:
        return SeenIds(self.folder / "seen", "order_detail_id", "revision")


def open_wide_table(output: Folder) -> DailyIndex:
    """Open the table that ``WideOrderWriter`` maintains under ``output``, with one row per line and revision."""
    return DailyIndex(
        output / "order_wide" / "days",
        WIDE_REVISION_SCHEMA,
        ["create_date", "order_detail_id", "revision"],
    )


class WideOrderWriter(WideOrderConsumer):
    """Stores the wide topic partitioned by creation date, so a single-day query reads only one partition."""

    def __init__(self, context: JobContext):
        super().__init__(context, "order_wide", context.broker.stream(WIDE_TOPIC))
        self.table = open_wide_table(context.output)

    def process(self, batch: MicroBatch) -> None:
        self.table.upsert(self.each_line_once(batch.rows, batch), batch.number)


def _select_earliest_pairs(pairs: DataFrame) -> DataFrame:
    """Return each line's first pair by ``rank``, which sorts by line delivery order, then header delivery order."""
    return first_per_key(pairs, "order_detail_id", order=["rank"])


def _sum_per_order(lines: DataFrame) -> DataFrame:
    """Aggregate running sums per order. An order has at most one final line, so a second ``is_last`` is a retraction."""
    sums = (F.sum(name).alias(name) for name in ("gross", "final_detail_amount"))
    is_complete = (F.count_if("is_last") % 2 == 1).alias("is_last")
    return lines.groupBy("order_id").agg(
        *sums, is_complete, F.max("last_rank").alias("last_rank")
    )


def join_orders_in_window(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = RUN_TO_END,
    wait_seconds: int = JOIN_WINDOW_SECONDS,
) -> DataFrame:
    """Join headers and lines that arrive within a short window, allocate the payment, and return the wide rows."""
    wide_df = _join_feeds(
        JobContext(spark, output, progress, options), data_dir, wait_seconds, WIDE_TOPIC
    )
    return wide_df.select(
        "order_detail_id",
        "order_id",
        "user_id",
        "province_id",
        "create_time",
        "sku_id",
        "sku_price",
        "sku_num",
        "original_total_amount",
        "final_total_amount",
        "final_detail_amount",
    )


def join_orders_patiently(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = RUN_TO_END,
    wait_seconds: int = LONG_WAIT_SECONDS,
) -> DataFrame:
    """Join headers and lines that arrive within a long window.

    Return each line's allocated amount, its join time and whether it arrived before its header.
    """
    wide_df = _join_feeds(
        JobContext(spark, output, progress, options),
        data_dir,
        wait_seconds,
        LONG_WAIT_WIDE_TOPIC,
    )
    return wide_df.select(
        "order_detail_id",
        "order_id",
        "user_id",
        "sku_id",
        F.greatest("arrived_at", "header_arrived_at").alias("joined_at"),
        (F.col("arrived_at") < F.col("header_arrived_at")).alias("line_waited"),
        "final_detail_amount",
    )


def _join_feeds(
    context: JobContext, data_dir: str, wait_seconds: int, topic: Topic
) -> DataFrame:
    orders, lines = (
        context.broker.feed(data_dir, name) for name in ("order_info", "order_detail")
    )
    joiner = WideOrderJoiner(context, orders, lines, wait_seconds, topic)
    joiner.run()
    return cast_decimals_to_double(joiner.published())
