"""Metrics for each dashboard panel, computed from the feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstream.defaults import (
    AS_OF,
    CHART_END,
    CHART_START,
    REPORT_DAY,
    STATS_WINDOW_SECONDS,
)
from retailstream.functions.money import total
from retailstream.functions.times import (
    floor_time,
    timestamp_literal,
    millis_in_date_range,
    in_date_range,
    seconds,
)
from retailstream.functions.users import age_group
from retailstream.operators import panels
from retailstream.operators.joins import MAX_BROADCAST_ROWS, join_dimension
from retailstream.operators.logs import first_startups, filter_valid_startups
from retailstream.plans.shop import Shop

DEFAULT_KEYWORD = "lamp"


def headline_figures(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY
) -> DataFrame:
    """Return the active device count, new device count and order amount for ``day``."""
    shop = Shop(spark, data_dir)
    startups = shop.feed("startup_log")
    active_device_ids = startups.where(
        millis_in_date_range(F.col("ts"), day, day)
    ).select("mid")
    # Prefilter only if the IDs can be broadcast; otherwise it is cheaper to filter after partial aggregation by device.
    if active_device_ids.count() <= MAX_BROADCAST_ROWS:
        startups = startups.join(F.broadcast(active_device_ids), "mid", "left_semi")
    return panels.headline_figures(
        filter_valid_startups(startups), _payments(shop.around_days(day, day)), day
    )


def hourly_comparison(
    spark: SparkSession,
    data_dir: str,
    day: str = REPORT_DAY,
    metrics: Sequence[str] = panels.HOURLY_METRICS,
) -> DataFrame:
    """Compare newly active devices and order amount by hour between ``day`` and the previous day."""
    shop = Shop(spark, data_dir)
    startups = shop.feed("startup_log").where(
        millis_in_date_range(F.col("ts"), panels.day_before(day), day)
    )
    if "order_amount" in metrics:
        shop = shop.around_days(panels.day_before(day), day)
    return panels.hourly_comparison(
        first_startups(startups), _payments(shop), day, metrics
    )


def top_trademarks(
    spark: SparkSession,
    data_dir: str,
    start: str = CHART_START,
    end: str = CHART_END,
    limit: int = 10,
) -> DataFrame:
    """Return a chart series of the top trademarks by paid amount for order lines that arrived in the time range."""
    shop = Shop(spark, data_dir)
    in_range = F.col("arrived_at").between(
        timestamp_literal(start), timestamp_literal(end) + seconds(STATS_WINDOW_SECONDS)
    )
    shop = shop.of_orders(shop.feed("order_detail").where(in_range).select("order_id"))
    amounts = shop.allocated_sales().select(
        floor_time(F.col("arrived_at"), STATS_WINDOW_SECONDS).alias("stat_time"),
        "tm_id",
        F.col("final_detail_amount").alias("amount"),
    )
    return panels.top_trademarks(
        amounts, shop.current("base_trademark"), start, end, limit
    )


def sale_search_page(
    spark: SparkSession,
    data_dir: str,
    day: str = REPORT_DAY,
    keyword: str = DEFAULT_KEYWORD,
    page: int = 2,
    size: int = 10,
) -> DataFrame:
    """Search a day's sales by SKU name and return one page (1-based) of rows per buyer and SKU, with their total."""
    grouped_matches = _search(Shop(spark, data_dir), day, keyword).groupBy(
        "user_id", "sku_id", F.col("gender").alias("user_gender"), "user_level"
    )
    results = grouped_matches.agg(
        F.min_by("sku_name", "order_detail_id").alias("sku_name"),
        total("sku_num").alias("sku_num"),
        F.count_distinct("order_id").alias("order_count"),
        total("gross").alias("order_amount"),
    )
    return panels.paginate_search_results(
        results.where(F.col("sku_id").isNotNull()), page, size
    )


def buyer_shares(
    spark: SparkSession,
    data_dir: str,
    day: str = REPORT_DAY,
    keyword: str = DEFAULT_KEYWORD,
    as_of: str = AS_OF,
) -> DataFrame:
    """Return the gender and age group distribution of buyers whose purchases on ``day`` match ``keyword``."""
    buyers = (
        _search(Shop(spark, data_dir), day, keyword)
        .select("user_id", "gender", "birthday")
        .distinct()
    )
    return panels.buyer_shares(
        buyers.withColumn("age_group", age_group(F.col("birthday"), as_of))
    )


def province_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, quantity sold and paid amount per province, including provinces with no sales."""
    shop = Shop(spark, data_dir)
    return panels.province_map(
        shop.orders_with_lines(), shop.current("base_province", "province_id")
    )


def _payments(shop: Shop) -> DataFrame:
    return panels.to_payments(shop.orders_with_lines(), "final_total_amount")


def _search(shop: Shop, day: str, keyword: str) -> DataFrame:
    """Return lines matching ``keyword`` by SKU name that known users ordered on ``day``, joined to order and user."""
    shop = shop.around_days(day, day)
    orders = shop.headers().where(in_date_range(F.col("create_time"), day, day))
    return join_dimension(
        join_dimension(shop.lines(keyword), orders, "order_id"),
        shop.buyers(),
        "user_id",
    )
