"""Detail layer (DWD): enriches order headers and lines with dimensions, and maintains the buyer registry."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailstream.defaults import AS_OF, STATS_WINDOW_SECONDS
from retailstream.functions.money import cast_decimals_to_double
from retailstream.functions.times import floor_time
from retailstream.operators.dimensions import SKU_PARENTS
from retailstream.operators.joins import join_dimension
from retailstream.operators.orders import (
    rename_header_columns,
    by_arrival,
    get_first_orders,
    enrich_headers,
    enrich_lines,
    flag_first_orders,
)
from retailstream.operators.versions import first_per_key, union_all
from retailstream.schemas import (
    CDC_SCHEMAS,
    HEADER_ATTRIBUTES_SCHEMA,
    LONG,
    ORIGIN_SCHEMA,
    SKU_ATTRIBUTES_SCHEMA,
    TABLE_SCHEMAS,
    record,
)
from retailstream.sinks.dimensions import DimensionStore
from retailstream.sinks.keyed import KeyedTable
from retailstream.sources.feeds import read_feed
from retailstream.sources.topics import Topic
from retailstream.storage import Folder
from retailstream.streaming.dimensions import preload_dimensions
from retailstream.streaming.job import (
    RUN_TO_END,
    JobContext,
    MicroBatch,
    StreamJob,
    StreamOptions,
)
from retailstream.streaming.tables import SeenIds
from retailstream.streaming.waiting import BufferedStreamJob, BatchInput

HEADER_TOPIC = Topic(
    "dwd_order_info",
    record(ORIGIN_SCHEMA, CDC_SCHEMAS["order_info"], HEADER_ATTRIBUTES_SCHEMA),
    key="id",
)
LINE_TOPIC = Topic(
    "dwd_order_detail",
    record(ORIGIN_SCHEMA, CDC_SCHEMAS["order_detail"], SKU_ATTRIBUTES_SCHEMA),
    key="id",
)

DimensionStoreProvider = Callable[[], DimensionStore]
"""Returns the dimension store once it is fresh enough for the current batch."""


class BuyerRegistry:
    """Tracks users who have ordered. Seeded from ``user_status``; new buyers are added with their first order."""

    def __init__(self, folder: Folder, user_status: DataFrame | None = None):
        self.table = KeyedTable(
            folder,
            record(TABLE_SCHEMAS["user_status"], first_order_id=LONG),
            ["user_id"],
        )
        if user_status is not None and self.table.is_empty():
            self.table.upsert(user_status, batch=0)

    def add(self, first_orders: DataFrame, batch: MicroBatch) -> None:
        """Insert users not yet in the registry. Any registered user counts as a buyer, regardless of ``is_consumed``."""
        new_buyers = self.table.absent(first_orders, before=batch.number)
        self.table.upsert(
            new_buyers.withColumn("is_consumed", F.lit(True)), batch.number
        )


def dimension_arrivals(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Union the dimension streams into one stream of arrivals identified by ``dim_table`` and ``dim_id``."""
    return union_all(
        stream.select(
            "seq",
            "arrived_at",
            F.lit(table).alias("dim_table"),
            F.col("id").alias("dim_id"),
        )
        for table, stream in streams.items()
    )


class PendingFacts:
    """Stores facts awaiting a late-arriving dimension record. They never expire and are read only when it arrives.

    ``foreign_keys`` maps each dimension table to the fact column that references it.
    """

    def __init__(
        self, folder: Folder, schema: StructType, foreign_keys: Mapping[str, str]
    ):
        self._references = foreign_keys
        self._parked = {
            table: KeyedTable(folder / table, schema, [column])
            for table, column in foreign_keys.items()
        }
        self._released = SeenIds(folder / "released")

    def with_woken(
        self, facts: DataFrame, arrivals: DataFrame, batch: MicroBatch
    ) -> DataFrame:
        """Union ``facts`` with pending facts whose dimension record is in ``arrivals``, flagged by ``was_parked``."""

        def lookup_pending(table: str) -> DataFrame:
            keys = arrivals.where(F.col("dim_table") == table).select(
                F.col("dim_id").alias(self._references[table])
            )
            return self._parked[table].only_rows_for(keys, before=batch.number)

        facts = facts.withColumn("was_parked", F.lit(False))
        if all(table.is_empty(before=batch.number) for table in self._parked.values()):
            return facts
        facts_to_retry = self._released.unseen(
            union_all(map(lookup_pending, self._parked)).distinct(), batch
        )
        return facts.unionByName(
            batch.land(facts_to_retry).withColumn("was_parked", F.lit(True))
        )

    def park_lacking(
        self,
        facts: DataFrame,
        dimension_rows: Mapping[str, DataFrame],
        batch: MicroBatch,
    ) -> DataFrame:
        """Store facts as pending under each foreign key missing from ``dimension_rows``, and return the rest.

        The result is derived from stored state, so a replay returns the same facts even if it finds more dimension rows.
        """
        resolved = facts = facts.dropna(subset=list(self._references.values()))
        for table, column in self._references.items():
            dimension_keys = dimension_rows[table].select(F.col("id").alias(column))
            self._parked[table].upsert(
                join_dimension(facts, dimension_keys, column, "left_anti"), batch.number
            )
            resolved = resolved.join(
                self._parked[table].added_by(batch.number), "id", "left_anti"
            )
        self._released.add(resolved.where("was_parked"), batch)
        return resolved


class HeaderEnricher(BufferedStreamJob):
    """Publishes each order once, enriched with its province, user segments and a first-order flag.

    Among a user's orders in the same arrival window, the oldest counts as the first. Each window is therefore buffered
    until it closes, so that the flag does not depend on micro-batch boundaries.

    Orders with an unknown user or province are dropped. If ``arrivals`` (see ``dimension_arrivals``) is provided, they
    are deferred until the dimension record arrives instead.
    """

    def __init__(
        self,
        context: JobContext,
        orders: DataFrame,
        store_provider: DimensionStoreProvider,
        user_status: DataFrame | None = None,
        keep_undated: bool = False,
        arrivals: DataFrame | None = None,
    ):
        super().__init__(
            context,
            "order_headers",
            {"orders": orders} | ({"arrivals": arrivals} if arrivals else {}),
        )
        self._references = {"base_province": "province_id", "user_info": "user_id"}
        self._parked = (
            PendingFacts(self.folder / "parked", orders.schema, self._references)
            if arrivals
            else None
        )
        self.buyers = BuyerRegistry(self.folder / "user_status", user_status)
        self._seen = SeenIds(self.folder / "seen")
        self._dimensions = store_provider
        self._keep_undated = keep_undated

    def decide(
        self, batch: MicroBatch, inputs: Mapping[str, BatchInput], flush: bool
    ) -> Mapping[str, DataFrame]:
        orders = self._seen.first_deliveries(inputs["orders"].new, batch).unionByName(
            inputs["orders"].held
        )
        if not self._keep_undated:
            orders = orders.where(F.col("create_time").isNotNull())
        in_closed_window = (
            F.col("arrived_at")
            < floor_time(inputs["orders"].complete_before, STATS_WINDOW_SECONDS)
        ) | flush
        ready_orders = orders.where(in_closed_window)
        if self._parked:
            ready_orders = self._parked.with_woken(
                ready_orders, inputs["arrivals"].new, batch
            )

        store = self._dimensions()
        dimension_rows = {
            table: store.rows_for(table, ready_orders, column)
            for table, column in self._references.items()
        }
        if self._parked:
            ready_orders = self._parked.park_lacking(
                ready_orders, dimension_rows, batch
            )
        headers = batch.land(
            enrich_headers(
                ready_orders,
                dimension_rows["base_province"],
                dimension_rows["user_info"],
            )
        )
        # Derive the flags from the stored buyers so that a replayed batch publishes the same values.
        self.buyers.add(
            get_first_orders(rename_header_columns(headers), by_arrival()), batch
        )
        flagged = flag_first_orders(
            headers, self.buyers.table.added_by(batch.number), "id"
        )
        batch.meanwhile(self.publish, flagged, HEADER_TOPIC, batch)
        return {"orders": orders.where(~in_closed_window)}


class LineEnricher(StreamJob):
    """Publishes order lines with their SKU's parent dimensions, without deduplicating. Drops lines with unknown SKUs."""

    def __init__(
        self,
        context: JobContext,
        lines: DataFrame,
        store_provider: DimensionStoreProvider,
    ):
        super().__init__(context, "order_lines", lines)
        self._dimensions = store_provider

    def process(self, batch: MicroBatch) -> None:
        lines = batch.keep(batch.rows)
        skus = self._dimensions().rows_for("sku_info", lines, "sku_id")
        self.publish(enrich_lines(lines, skus), LINE_TOPIC, batch)


class BufferedLineEnricher(LineEnricher):
    """Publishes each line once, as soon as its SKU is available. ``arrivals`` is the SKU ``dimension_arrivals`` stream."""

    def __init__(
        self,
        context: JobContext,
        lines: DataFrame,
        store_provider: DimensionStoreProvider,
        arrivals: DataFrame,
    ):
        super().__init__(context, union_all([lines, arrivals]), store_provider)
        self._columns = lines.columns
        self._seen = SeenIds(self.folder / "seen")
        self._parked = PendingFacts(
            self.folder / "parked", lines.schema, {"sku_info": "sku_id"}
        )

    def process(self, batch: MicroBatch) -> None:
        rows = batch.keep(batch.rows)
        lines = self._seen.first_deliveries(
            rows.where(F.col("dim_table").isNull()).select(*self._columns), batch
        )
        lines = self._parked.with_woken(lines, rows, batch)
        skus = self._dimensions().rows_for("sku_info", lines, "sku_id")
        lines = self._parked.park_lacking(lines, {"sku_info": skus}, batch)
        self.publish(enrich_lines(lines, skus), LINE_TOPIC, batch)


class BuyerRecorder(StreamJob):
    """Adds each new buyer to the registry with their first delivered order."""

    knows_what_it_has_read = True

    def __init__(self, context: JobContext, orders: DataFrame, user_status: DataFrame):
        user_orders = orders.select(
            "seq", "user_id", F.col("id").alias("first_order_id")
        ).dropna(subset="user_id")
        super().__init__(context, "buyers", user_orders)
        self.buyers = BuyerRegistry(self.folder / "user_status", user_status)

    def process(self, batch: MicroBatch) -> None:
        self.buyers.add(first_per_key(batch.rows, "user_id"), batch)


def enrich_order_headers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = RUN_TO_END,
    as_of: str = AS_OF,
) -> DataFrame:
    """Enrich orders with province, user attributes and a first-order flag, and return the published headers."""
    context = JobContext(spark, output, progress, options)
    store = preload_dimensions(context, data_dir, ["base_province", "user_info"], as_of)
    orders = context.broker.feed(data_dir, "order_info")
    HeaderEnricher(
        context, orders, lambda: store, read_feed(spark, data_dir, "user_status")
    ).run()
    published = context.broker.read(HEADER_TOPIC)
    return cast_decimals_to_double(
        published.select(
            "id",
            "user_id",
            "province_id",
            "final_total_amount",
            *HEADER_ATTRIBUTES_SCHEMA.names
        )
    )


def enrich_order_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = RUN_TO_END,
) -> DataFrame:
    """Enrich order lines with product, trademark and category, and return the published lines."""
    context = JobContext(spark, output, progress, options)
    store = preload_dimensions(context, data_dir, ["sku_info", *SKU_PARENTS])
    LineEnricher(
        context, context.broker.feed(data_dir, "order_detail"), lambda: store
    ).run()
    return cast_decimals_to_double(
        context.broker.read(LINE_TOPIC).drop("arrived_at", "element_no")
    )


def record_buyers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = RUN_TO_END,
) -> DataFrame:
    """Merge first-time buyers from the order stream into a copy of ``user_status``, and return that copy."""
    context = JobContext(spark, output, progress, options)
    orders = context.broker.feed(data_dir, "order_info")
    recorder = BuyerRecorder(context, orders, read_feed(spark, data_dir, "user_status"))
    recorder.run()
    return recorder.buyers.table.read()
