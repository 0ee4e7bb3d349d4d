"""Deduplicated shop data for batch plans: the first delivery of each fact and the latest version of each dimension."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstream.functions.money import gross, total
from retailstream.functions.times import in_date_range
from retailstream.operators.allocation import allocate
from retailstream.operators.dimensions import SKU_PARENTS, with_parent_names
from retailstream.operators.joins import filter_by_keys, join_dimension
from retailstream.operators.orders import rename_header_columns, rename_line_columns
from retailstream.operators.versions import first_per_key, last_per_key, union_all
from retailstream.schemas import get_primary_key
from retailstream.sources.feeds import read_feed

Positions = dict[str, list[int | None]]
"""Maps each feed name to its maximum ``seq`` and its message count."""


class Shop:
    """Lazy views of the feeds in ``data_dir``. Unused columns are pruned at read time."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        feed_overrides: Mapping[str, DataFrame] | None = None,
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._narrowed = dict(feed_overrides or {})

    def feed(self, name: str) -> DataFrame:
        """Return a raw feed, including duplicates."""
        return (
            self._narrowed[name]
            if name in self._narrowed
            else read_feed(self._spark, self._data_dir, name)
        )

    def positions(self, *feeds: str) -> Positions:
        offsets_df = union_all(
            self.feed(name).select(F.lit(name).alias("feed"), "seq") for name in feeds
        )
        feed_stats = (
            offsets_df.groupBy("feed").agg(F.max("seq"), F.count("*")).collect()
        )
        return dict.fromkeys(feeds, [None, 0]) | {
            name: position for name, *position in feed_stats
        }

    def up_to(self, positions: Positions) -> "Shop":
        """Return a snapshot of the shop as of the given feed ``positions``."""
        return self._with(
            **{
                name: self.feed(name).where(~_after_position(position))
                for name, position in positions.items()
            }
        )

    def of_orders(self, order_ids_df: DataFrame) -> "Shop":
        """Filter the shop to the orders in the single-column ``order_ids_df`` to avoid shuffling other orders.

        All deliveries of their headers and lines are kept, since a redelivery may differ from the record that
        deduplication selects. The result can therefore include lines of other orders, without their headers.
        """
        order_filter = filter_by_keys(order_ids_df.toDF("order_id"))
        lines_df = self.feed("order_detail")
        headers_df = order_filter(
            self.feed("order_info").withColumnRenamed("id", "order_id")
        )
        lines_df = lines_df.transform(
            filter_by_keys(order_filter(lines_df).select("id"))
        )
        return self._with(
            order_info=headers_df.withColumnRenamed("order_id", "id"),
            order_detail=lines_df,
        )

    def around_days(self, first_day: str, last_day: str) -> "Shop":
        """Apply ``of_orders`` to orders with any header version created in the date range.

        The version that deduplication selects may fall outside the range.
        """
        in_range_df = self.feed("order_info").where(
            in_date_range(F.col("create_time"), first_day, last_day)
        )
        return self.of_orders(in_range_df.select("id"))

    def orders_changed_since(self, positions: Positions) -> DataFrame:
        """Return the IDs of orders for which a header, a line or a SKU's first version arrived after ``positions``."""
        orders_df, lines_df, skus_df = (
            self.feed(name).where(_after_position(positions[name]))
            for name in ("order_info", "order_detail", "sku_info")
        )
        new_skus_df = skus_df.join(
            self.up_to(positions).feed("sku_info"), "id", "left_anti"
        ).select("id")
        new_sku_lines_df = self.feed("order_detail").transform(
            filter_by_keys(new_skus_df.toDF("sku_id"))
        )
        return (
            orders_df.select("id")
            .union(lines_df.select("order_id"))
            .union(new_sku_lines_df.select("order_id"))
        )

    def current(self, dimension: str, id_alias: str = "id") -> DataFrame:
        """Return the latest version of each record, with ``id`` renamed to the fact-side join key ``id_alias``."""
        latest_df = last_per_key(self.feed(dimension), get_primary_key(dimension))
        return latest_df.drop("seq", "arrived_at").withColumnRenamed("id", id_alias)

    def buyers(self) -> DataFrame:
        """Return the ``current`` users referenced by an order, keyed by ``user_id``."""
        versions_df = self.feed("user_info").transform(
            filter_by_keys(self.feed("order_info").select("user_id").toDF("id"))
        )
        return self._with(user_info=versions_df).current("user_info", "user_id")

    def named_skus(self) -> DataFrame:
        """Return the current SKUs enriched with names from their parent dimensions."""
        return with_parent_names(
            self.current("sku_info"),
            {table: self.current(table) for table in SKU_PARENTS},
        )

    def headers(self) -> DataFrame:
        return rename_header_columns(first_per_key(self.feed("order_info"), "id"))

    def buyer_headers(self) -> DataFrame:
        """Return the order headers with a non-null ``user_id`` and ``create_time``."""
        return self.headers().dropna(subset=["user_id", "create_time"])

    def lines(self, keyword: str | None = None) -> DataFrame:
        """Return order lines with ``gross``, optionally filtered by ``keyword`` in the SKU name (ignoring ASCII case)."""
        raw_df = self.feed("order_detail")
        if keyword is not None:
            # Filter after deduplication so a non-matching line still takes precedence over its redeliveries.
            # Null out its name first to reduce shuffle size.
            sku_name = F.col("sku_name")
            raw_df = raw_df.withColumn(
                "sku_name",
                F.when(sku_name.rlike(f"(?i){re.escape(keyword)}"), sku_name),
            )
        lines_df = rename_line_columns(first_per_key(raw_df, "id")).withColumn(
            "gross", gross("sku_price", "sku_num")
        )
        return (
            lines_df
            if keyword is None
            else lines_df.where(F.col("sku_name").isNotNull())
        )

    def line_totals(self) -> DataFrame:
        """Aggregate order lines into ``line_count``, ``sku_num`` and ``line_gross`` per non-null ``order_id``."""
        lines_by_order = (
            self.lines().where(F.col("order_id").isNotNull()).groupBy("order_id")
        )
        return lines_by_order.agg(
            F.count("*").alias("line_count"),
            total("sku_num").alias("sku_num"),
            total("gross").alias("line_gross"),
        )

    def orders_with_lines(self) -> DataFrame:
        """Return the order headers that have at least one line, joined with their ``line_totals``."""
        return self.headers().join(self.line_totals(), "order_id")

    def lines_with_sku(self) -> DataFrame:
        """Inner join order lines to the current SKUs, adding ``spu_id``, ``tm_id`` and ``category3_id``."""
        parent_ids_df = self.current("sku_info", "sku_id").select(
            "sku_id", "spu_id", "tm_id", "category3_id"
        )
        return join_dimension(self.lines(), parent_ids_df, "sku_id")

    def sales(self) -> DataFrame:
        """Return the order lines that have a matching SKU and order, with the order header columns."""
        return join_dimension(self.lines_with_sku(), self.headers(), "order_id")

    def allocated_sales(self) -> DataFrame:
        """Return ``sales`` with each line's allocated share of the payment in ``final_detail_amount``."""
        return allocate(
            self.lines_with_sku(), self.headers(), census=self.feed("order_detail")
        )

    def with_trademark_name(self, df: DataFrame) -> DataFrame:
        """Add ``tm_name``, which is null for an unknown trademark."""
        return join_dimension(df, self.current("base_trademark"), "tm_id", "left")

    def _with(self, **feeds: DataFrame) -> "Shop":
        return Shop(self._spark, self._data_dir, self._narrowed | feeds)


def _after_position(position: list[int | None]) -> Column:
    last_seq, message_count = position
    return F.col("seq") > last_seq if message_count else F.lit(True)
