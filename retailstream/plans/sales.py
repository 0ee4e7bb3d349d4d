"""Sales reports over the full order history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstream.functions.money import cast_decimals_to_double, total
from retailstream.functions.times import format_date, hour_label
from retailstream.operators.joins import join_dimension
from retailstream.operators.orders import flag_first_orders_in_history
from retailstream.operators.series import fill_missing_hours, top_n_per_key
from retailstream.plans.shop import Shop


def daily_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily order amount alongside the legacy metric that counts each order once per line."""
    counts = [
        F.count("*").alias("order_count"),
        F.sum("line_count").alias("line_count"),
    ]
    return cast_decimals_to_double(
        _read_dated_orders(spark, data_dir)
        .groupBy(_create_date())
        .agg(*counts, *_order_amount_aggregates())
    )


def hourly_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order amount and legacy per-line amount for all 24 hours of each day, with a daily running total."""
    orders_by_hour = _read_dated_orders(spark, data_dir).groupBy(
        _create_date(), F.hour("create_time").alias("hour")
    )
    hourly_amounts = fill_missing_hours(
        orders_by_hour.agg(*_order_amount_aggregates()), "create_date"
    ).select(
        "create_date",
        hour_label(F.col("hour")).alias("create_hour"),
        "order_amount",
        "per_line_amount",
        F.sum("order_amount")
        .over(Window.partitionBy("create_date").orderBy("hour"))
        .alias("amount_so_far"),
    )
    return cast_decimals_to_double(hourly_amounts)


def first_and_repeat_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order counts, revenue and discounts per province, split into first and repeat orders."""
    shop = Shop(spark, data_dir)
    flagged = flag_first_orders_in_history(
        shop.buyer_headers(), shop.feed("user_status")
    )
    revenue = flagged.groupBy(_create_date(), "province_id", "is_first_order").agg(
        F.count("*").alias("order_count"),
        total("final_total_amount").alias("amount"),
        total("benefit_reduce_amount").alias("discount"),
    )
    return cast_decimals_to_double(revenue).withColumn(
        "mean_amount", F.col("amount") / F.col("order_count")
    )


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up allocated sales over the category hierarchy, with a distinct order count at each level."""
    shop = Shop(spark, data_dir)
    sales = join_dimension(
        shop.allocated_sales(),
        shop.current("base_category3", "category3_id"),
        "category3_id",
        "left",
    )
    tier = F.when(F.grouping("category2_id") == 1, "total").when(
        F.grouping("category3_id") == 1, "category2"
    )
    category_rollup = sales.rollup("category2_id", "category3_id").agg(
        tier.otherwise("category3").alias("tier"),
        F.sum("final_detail_amount").alias("amount"),
        total("sku_num").alias("sku_num"),
        F.count_distinct("order_id").alias("order_count"),
    )
    return cast_decimals_to_double(
        category_rollup.select(
            "tier", "category2_id", "category3_id", "amount", "sku_num", "order_count"
        )
    )


def top_trademarks_per_province(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` trademarks by sales amount in each province, with their share of province sales."""
    sales = (
        Shop(spark, data_dir).allocated_sales().dropna(subset=["province_id", "tm_id"])
    )
    amounts = sales.groupBy("province_id", "tm_id").agg(
        F.sum("final_detail_amount").alias("amount")
    )
    amounts = amounts.withColumn(
        "province_amount", F.sum("amount").over(Window.partitionBy("province_id"))
    )
    top_trademarks = cast_decimals_to_double(
        top_n_per_key(amounts, "province_id", [F.desc("amount"), "tm_id"], top_n)
    )
    share = F.try_divide("amount", "province_amount").alias("province_share")
    return top_trademarks.select("province_id", "place", "tm_id", "amount", share)


def trademark_repurchase_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number and share of each trademark's buyers who purchased it in more than one order."""
    shop = Shop(spark, data_dir)
    sales = shop.sales().dropna(subset=["user_id", "tm_id"])
    buyers = sales.groupBy("tm_id", "user_id").agg(
        (F.min("order_id") < F.max("order_id")).alias("came_back")
    )
    counts = buyers.groupBy("tm_id").agg(
        F.count("*").alias("buyers"), F.count_if("came_back").alias("repeat_buyers")
    )
    rate = (F.col("repeat_buyers") / F.col("buyers")).alias("repurchase_rate")
    return shop.with_trademark_name(counts).select(
        "tm_id", "tm_name", "buyers", "repeat_buyers", rate
    )


def _read_dated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Shop(spark, data_dir)
        .orders_with_lines()
        .where(F.col("create_time").isNotNull())
    )


def _create_date() -> Column:
    return format_date(F.col("create_time")).alias("create_date")


def _order_amount_aggregates() -> list[Column]:
    paid_amount = F.col("final_total_amount")
    return [
        total(paid_amount).alias("order_amount"),
        total(paid_amount * F.col("line_count")).alias("per_line_amount"),
    ]
