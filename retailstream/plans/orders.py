"""Backfills of the order tables from historical data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstream.defaults import AS_OF
from retailstream.functions.money import (
    cast_decimals_to_double,
    share_in_whole_units,
    share_to_the_cent,
    total,
)
from retailstream.functions.times import format_date, in_date_range
from retailstream.functions.users import age
from retailstream.operators.allocation import allocate
from retailstream.operators.dimensions import with_user_demographics
from retailstream.operators.joins import filter_by_keys, join_dimension
from retailstream.operators.orders import (
    enrich_headers,
    enrich_lines,
    flag_first_orders_in_history,
    with_operate_time,
)
from retailstream.plans.shop import Shop
from retailstream.schemas import (
    INT,
    LONG,
    ORDER_WIDE,
    TEXT,
    MONEY_TOTAL,
    conform_to_schema,
    record,
)
from retailstream.sinks.folders import overwrite_daily_partitions
from retailstream.storage import resolve_folder, materialize

SALE_DETAIL_SCHEMA = record(
    record(
        dt=TEXT,
        user_id=LONG,
        sku_id=LONG,
        user_gender=TEXT,
        user_age=INT,
        user_level=TEXT,
        sku_name=TEXT,
    ),
    record(
        spu_id=LONG,
        sku_tm_id=LONG,
        sku_category2_id=LONG,
        sku_category3_id=LONG,
        sku_category3_name=TEXT,
    ),
    record(sku_num=LONG, order_count=LONG, order_amount=MONEY_TOTAL),
)


def backfill_order_wide(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: str = AS_OF,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Rebuild and return the date-partitioned wide order table with dimensions, first-order flags and allocations.

    Each line requires a known SKU and a dated order with a known province and user. First orders are determined only
    among orders that meet these requirements. If ``first_day`` or ``last_day`` is set, only that day or date range
    is rebuilt, using the order history of the buyers in that range.
    """
    shop = Shop(spark, data_dir)
    date_filter = F.lit(True)
    if first_day or last_day:
        date_filter = in_date_range(
            F.col("create_time"), first_day or last_day, last_day or first_day
        )
        orders = shop.feed("order_info")
        shop = shop.of_orders(
            orders.transform(
                filter_by_keys(orders.where(date_filter).select("user_id"))
            ).select("id")
        )
    lines = materialize(
        enrich_lines(shop.lines().drop("gross", "arrived_at"), shop.named_skus())
    )
    headers = shop.buyer_headers().join(
        lines.select("order_id").distinct(), "order_id", "left_semi"
    )
    headers = enrich_headers(
        headers,
        shop.current("base_province"),
        with_user_demographics(shop.current("user_info"), as_of),
    )
    headers = flag_first_orders_in_history(
        materialize(headers), shop.feed("user_status")
    )
    order_wide = with_operate_time(allocate(lines, headers.where(date_filter)))
    stored = overwrite_daily_partitions(
        conform_to_schema(order_wide, ORDER_WIDE),
        resolve_folder(spark, output, "order_wide"),
        "create_date",
    )
    return cast_decimals_to_double(stored)


def backfill_first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each user's earliest order, unless ``user_status`` records a prior purchase."""
    shop = Shop(spark, data_dir)
    flagged = flag_first_orders_in_history(shop.headers(), shop.feed("user_status"))
    return flagged.select("order_id", "user_id", "create_time", "is_first_order")


def line_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's paid amount across its lines to the cent, including the running totals used."""
    shop = Shop(spark, data_dir)
    allocations = allocate(
        shop.lines(), shop.headers(), census=shop.feed("order_detail")
    )
    audit_columns = [
        "gross",
        "earlier_gross",
        F.col("earlier_final_detail_amount").alias("earlier_shares"),
        "is_last",
    ]
    return cast_decimals_to_double(
        allocations.select(
            "order_detail_id", "order_id", *audit_columns, "final_detail_amount"
        )
    )


def whole_unit_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each line's cent-precision allocation with the legacy rule that truncates to whole currency units."""
    shop = Shop(spark, data_dir)
    rules = {
        "cent_amount": share_to_the_cent,
        "whole_unit_amount": share_in_whole_units,
    }
    allocations = allocate(
        shop.lines(), shop.headers(), rules=rules, census=shop.feed("order_detail")
    )
    drift_cents = ((F.col("whole_unit_amount") - F.col("cent_amount")) * 100).cast(
        "long"
    )
    return cast_decimals_to_double(
        allocations.select(
            "order_detail_id", "order_id", *rules, drift_cents.alias("drift_cents")
        )
    )


def build_sale_details(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate sales by day, buyer and SKU, write the result partitioned by day, and return it."""
    shop = Shop(spark, data_dir)
    purchases = (
        join_dimension(shop.lines(), shop.buyer_headers(), "order_id")
        .groupBy(F.col("create_time").cast("date").alias("day"), "user_id", "sku_id")
        .agg(
            total("sku_num").alias("sku_num"),
            F.count_distinct("order_id").alias("order_count"),
            total("gross").alias("order_amount"),
        )
    )
    skus = shop.current("sku_info", "sku_id")
    skus = join_dimension(
        skus, shop.current("base_category3", "category3_id"), "category3_id", "left"
    )
    details = join_dimension(
        join_dimension(purchases, shop.current("user_info", "user_id"), "user_id"),
        skus,
        "sku_id",
    ).select(
        format_date(F.col("day")).alias("dt"),
        "user_id",
        "sku_id",
        F.col("gender").alias("user_gender"),
        age(F.col("birthday"), F.col("day")).alias("user_age"),
        "user_level",
        "sku_name",
        "spu_id",
        F.col("tm_id").alias("sku_tm_id"),
        F.col("category2_id").alias("sku_category2_id"),
        F.col("category3_id").alias("sku_category3_id"),
        F.col("name").alias("sku_category3_name"),
        "sku_num",
        "order_count",
        "order_amount",
    )
    stored = overwrite_daily_partitions(
        conform_to_schema(details, SALE_DETAIL_SCHEMA),
        resolve_folder(spark, output, "sale_details"),
        "dt",
    )
    return cast_decimals_to_double(stored)
