"""The application data layer (ADS): running revenue metrics for the dashboard."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstream.defaults import LONG_WAIT_SECONDS, STATS_WINDOW_SECONDS
from retailstream.functions.money import gross, cast_decimals_to_double, total
from retailstream.functions.times import format_date, floor_time, seconds
from retailstream.operators.allocation import build_revision_rows
from retailstream.operators.joins import join_dimension
from retailstream.operators.offsets import (
    OFFSET_KEY,
    merge_offset_ranges,
    compute_offset_ranges,
    filter_unconsumed,
)
from retailstream.operators.orders import with_day_and_hour
from retailstream.operators.series import top_n_per_key
from retailstream.operators.versions import sum_per_key, union_all
from retailstream.plans.shop import Shop
from retailstream.schemas import (
    INT,
    LONG,
    OFFSETS_SCHEMA,
    POSITION_SCHEMA,
    TABLE_SCHEMAS,
    TEXT,
    TIMESTAMP,
    MONEY_TOTAL,
    record,
)
from retailstream.sinks.keyed import KeyedTable
from retailstream.storage import Folder
from retailstream.streaming.dimensions import preload_dimensions
from retailstream.streaming.job import (
    RUN_TO_END,
    JobContext,
    MicroBatch,
    StreamJob,
    StreamOptions,
)
from retailstream.streaming.orders import DimensionStoreProvider
from retailstream.streaming.tables import UpsertOutput, SeenIds, SideOutput
from retailstream.streaming.wide import (
    WIDE_TOPIC,
    WideOrderConsumer,
    get_latest_revisions,
)

TRADEMARK_AMOUNT_SCHEMA = record(
    stat_time=TIMESTAMP,
    tm_id=LONG,
    tm_name=TEXT,
    last_seq=LONG,
    line_count=LONG,
    amount=MONEY_TOTAL,
)
HOURLY_TOTAL_SCHEMA = record(
    create_date=TEXT,
    create_hour=TEXT,
    order_count=LONG,
    amount=MONEY_TOTAL,
    late_orders=LONG,
    late_amount=MONEY_TOTAL,
)
DAILY_GROSS_SCHEMA = record(create_date=TEXT, tm_id=LONG, gross_amount=MONEY_TOTAL)
LEADERBOARD_SCHEMA = record(
    create_date=TEXT, place=INT, tm_id=LONG, gross_amount=MONEY_TOTAL
)
SECONDS_PER_HOUR = 3600


class TrademarkAmounts:
    """Stores the paid amount per trademark and arrival-time window, along with the consumed wide topic offsets.

    A batch's amounts, per-SKU totals and offsets are committed atomically in a single write.
    """

    GROUP = "trademark_amounts"

    def __init__(self, output: Folder):
        schema = record(OFFSETS_SCHEMA, TRADEMARK_AMOUNT_SCHEMA, sku_id=LONG)
        key = [*OFFSET_KEY, "stat_time", "tm_id", "sku_id"]
        self._table = KeyedTable(
            output / self.GROUP / "amounts", schema, key, self._combine
        )

    def add(self, lines: DataFrame, batch_number: int) -> None:
        """Add wide order lines to the totals. The lines must include their topic, partition and offset."""
        amounts = lines.select(
            floor_time(F.col("arrived_at"), STATS_WINDOW_SECONDS).alias("stat_time"),
            "tm_id",
            "tm_name",
            F.col("seq").alias("last_seq"),
            (F.col("revision") == 0).cast("long").alias("line_count"),
            F.col("amount_change").alias("amount"),
            "sku_id",
        )
        sku_amounts = amounts.select("sku_id", "line_count", "amount")
        self._table.upsert(
            union_all(
                [
                    amounts.drop("sku_id"),
                    sku_amounts,
                    compute_offset_ranges(lines, self.GROUP),
                ]
            ),
            batch_number,
        )

    def amounts(self) -> DataFrame:
        """Return the windowed amounts, attributing each sale to the trademark it was published with."""
        return (
            self._table.read()
            .where(F.col("stat_time").isNotNull())
            .select(*TRADEMARK_AMOUNT_SCHEMA.names)
        )

    def by_current_trademark(self, skus: DataFrame) -> DataFrame:
        """Return the all-time ``line_count`` and ``amount``, grouped by the current ``tm_id`` in ``skus``."""
        sku_totals = (
            self._table.read()
            .where(F.col("sku_id").isNotNull())
            .select("sku_id", "line_count", "amount")
        )
        return sum_per_key(
            sku_totals.join(
                skus.select(F.col("id").alias("sku_id"), "tm_id"), "sku_id"
            ).drop("sku_id"),
            "tm_id",
        )

    def offsets(self, before: int | None = None) -> DataFrame:
        return (
            self._table.read(before)
            .where(F.col("group_id") == self.GROUP)
            .select(*OFFSETS_SCHEMA.names)
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self._table.key).agg(
            F.max_by("tm_name", "last_seq").alias("tm_name"),
            F.max("last_seq").alias("last_seq"),
            F.sum("line_count").alias("line_count"),
            F.sum("amount").alias("amount"),
            *merge_offset_ranges(),
        )


class TrademarkAggregator(WideOrderConsumer):
    """Aggregates the allocated amounts of wide order lines into ``TrademarkAmounts``.

    Rows before the committed offsets are skipped, so nothing is double-counted even if the checkpoint is lost.
    """

    knows_what_it_has_read = True

    def __init__(self, context: JobContext):
        required_columns = [
            "seq",
            "arrived_at",
            "order_detail_id",
            "sku_id",
            "tm_id",
            "tm_name",
            "final_detail_amount",
        ]
        lines = context.broker.stream(WIDE_TOPIC, positions=True)
        lines = lines.select(
            *required_columns, "revision", "amount_change", *POSITION_SCHEMA.names
        )
        super().__init__(context, TrademarkAmounts.GROUP, lines)
        self.table = TrademarkAmounts(context.output)

    def process(self, batch: MicroBatch) -> None:
        lines = batch.keep(
            filter_unconsumed(batch.rows, self.table.offsets(before=batch.number))
        )
        self.table.add(self.each_line_once(lines, batch), batch.number)


class HourlyOrderTotals(StreamJob):
    """Maintains order totals per creation hour. Orders arriving after the grace period are counted and stored separately."""

    knows_what_it_has_read = True

    def __init__(
        self,
        context: JobContext,
        orders: DataFrame,
        grace_seconds: int = LONG_WAIT_SECONDS,
    ):
        super().__init__(context, "hourly_order_totals", orders)
        key = ["create_date", "create_hour"]
        self.totals = KeyedTable(
            self.folder / "totals",
            HOURLY_TOTAL_SCHEMA,
            key,
            lambda df: sum_per_key(df, *key),
        )
        self.late_orders = SideOutput(
            self.folder / "late_orders", TABLE_SCHEMAS["order_info"]
        )
        self._seen = SeenIds(self.folder / "seen")
        self._grace_seconds = grace_seconds

    def process(self, batch: MicroBatch) -> None:
        orders = self._seen.first_deliveries(batch.rows, batch).where(
            F.col("create_time").isNotNull()
        )
        hour_start = floor_time(F.col("create_time"), SECONDS_PER_HOUR)
        is_late = F.col("arrived_at") > hour_start + seconds(
            SECONDS_PER_HOUR + self._grace_seconds
        )
        paid_amount = F.col("final_total_amount")
        aggregations = [
            F.count_if(~is_late).alias("order_count"),
            total(F.when(~is_late, paid_amount)).alias("amount"),
            F.count_if(is_late).alias("late_orders"),
            total(F.when(is_late, paid_amount)).alias("late_amount"),
        ]
        batch.meanwhile(self.late_orders.append, orders.where(is_late), batch)
        self.totals.upsert(
            with_day_and_hour(orders).groupBy(self.totals.key).agg(*aggregations),
            batch.number,
        )


class TrademarkLeaderboard(StreamJob):
    """Maintains the daily top trademarks by gross sales.

    Totals are stored for all trademarks, so one that drops out of the top N can re-enter with its full total.
    Each batch re-ranks only the affected days. Names are joined at read time, so a rename applies to all days.
    """

    knows_what_it_has_read = True

    def __init__(
        self,
        context: JobContext,
        lines: DataFrame,
        dimensions: DimensionStoreProvider,
        places: int,
    ):
        sales = lines.select(
            "seq",
            "id",
            "sku_id",
            format_date(F.col("create_time")).alias("create_date"),
            gross("order_price", "sku_num").alias("gross_amount"),
        )
        super().__init__(context, "trademark_leaderboard", sales)
        self._sums = KeyedTable(
            self.folder / "sums",
            DAILY_GROSS_SCHEMA,
            ["create_date"],
            lambda df: sum_per_key(df, "create_date", "tm_id"),
        )
        self._board = UpsertOutput(
            self.folder / "board", LEADERBOARD_SCHEMA, ["create_date", "place"]
        )
        self._seen = SeenIds(self.folder / "seen")
        self._dimensions = dimensions
        self._places = places

    def process(self, batch: MicroBatch) -> None:
        store = self._dimensions()
        lines = self._seen.first_deliveries(batch.rows, batch)
        skus = store.rows_for("sku_info", lines, "sku_id").select(
            F.col("id").alias("sku_id"), "tm_id"
        )
        self._sums.upsert(
            join_dimension(lines, skus, "sku_id").dropna(
                subset=["create_date", "tm_id"]
            ),
            batch.number,
        )

        affected_totals = self._sums.only_rows_for(lines)
        self._board.write(
            top_n_per_key(
                affected_totals,
                "create_date",
                [F.desc("gross_amount"), "tm_id"],
                self._places,
            ),
            batch,
        )

    def board(self) -> DataFrame:
        leaderboard = join_dimension(
            self._board.read(),
            self._dimensions().read("base_trademark"),
            "tm_id",
            "left",
        )
        return leaderboard.select(
            "create_date", "place", "tm_id", "tm_name", "gross_amount"
        )


def _publish_new_history(context: JobContext, shop: Shop) -> None:
    """Incrementally publish feed data added since the last load, allocating only the affected orders.

    Each load records its end offsets first, so if it is interrupted, the next run retries it over the same rows. The
    full history is diffed against the topic only if new messages have appeared below the last load's offsets.
    """
    loads_dir = context.output / "history_loads"

    def publish_load(load_number: int, offsets_json: str) -> None:
        snapshot = shop.up_to(
            json.loads((loads_dir / str(load_number)).remember(offsets_json))
        )
        previous_offsets = (
            json.loads((loads_dir / str(load_number - 1)).remember(offsets_json))
            if load_number > 1
            else None
        )
        if previous_offsets is None:
            published = None
        elif (
            shop.up_to(previous_offsets).positions(*previous_offsets)
            == previous_offsets
        ):
            snapshot = snapshot.of_orders(
                snapshot.orders_changed_since(previous_offsets)
            )
            published = snapshot.up_to(previous_offsets).allocated_sales()
        else:
            published = get_latest_revisions(context.broker.read(WIDE_TOPIC))
        revisions = build_revision_rows(
            snapshot.allocated_sales(), published, load_number
        )
        context.broker.publish(
            shop.with_trademark_name(revisions),
            WIDE_TOPIC,
            producer="history",
            batch=load_number,
        )
        (loads_dir / str(load_number) / "_published").create()

    last_load = len(loads_dir.names())
    offsets_json = json.dumps(shop.positions("order_info", "order_detail", "sku_info"))
    if last_load and not (loads_dir / str(last_load) / "_published").exists():
        publish_load(last_load, offsets_json)
    if (
        not last_load
        or (loads_dir / str(last_load)).remember(offsets_json) != offsets_json
    ):
        publish_load(last_load + 1, offsets_json)


def backfill_trademark_amounts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = RUN_TO_END,
) -> DataFrame:
    """Backfill and return the trademark amounts by publishing the allocated order history to the wide topic.

    Reruns process new feed data incrementally. Each line keeps the trademark it was published with.
    """
    context = JobContext(spark, output, progress, options)
    _publish_new_history(context, Shop(spark, data_dir))
    job = TrademarkAggregator(context)
    job.run()
    return cast_decimals_to_double(
        job.table.amounts().select("stat_time", "tm_id", "tm_name", "amount")
    )


def keep_hourly_order_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = RUN_TO_END,
    grace_seconds: int = LONG_WAIT_SECONDS,
) -> DataFrame:
    """Update and return the hourly order totals, counting orders that arrive after the grace period separately."""
    context = JobContext(spark, output, progress, options)
    job = HourlyOrderTotals(
        context, context.broker.feed(data_dir, "order_info"), grace_seconds
    )
    job.run()
    return cast_decimals_to_double(job.totals.read())


def keep_trademark_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = RUN_TO_END,
    places: int = 10,
) -> DataFrame:
    """Update the daily best-selling trademarks from the order line stream and return the leaderboard."""
    context = JobContext(spark, output, progress, options)
    store = preload_dimensions(context, data_dir, ["sku_info", "base_trademark"])
    job = TrademarkLeaderboard(
        context, context.broker.feed(data_dir, "order_detail"), lambda: store, places
    )
    job.run()
    return cast_decimals_to_double(job.board())
