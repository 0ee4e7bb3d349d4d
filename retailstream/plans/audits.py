"""Data quality audits for the feeds and for records that the streaming jobs drop or misclassify."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstream.defaults import LONG_WAIT_SECONDS, DEDUP_WINDOW_SECONDS
from retailstream.functions.money import cast_decimals_to_double, coalesce_zero, total
from retailstream.functions.times import (
    MICROS_PER_SECOND,
    format_date,
    to_epoch_micros,
    is_within_seconds,
)
from retailstream.operators.joins import join_dimension
from retailstream.operators.orders import by_arrival, by_order_time
from retailstream.operators.versions import first_per_key, union_all
from retailstream.plans.shop import Shop

DEDUP_WINDOWS_SECONDS = (DEDUP_WINDOW_SECONDS, LONG_WAIT_SECONDS)


def unreconciled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose header and lines do not reconcile, so their payment cannot be fully allocated."""
    shop = Shop(spark, data_dir)
    original_amount = coalesce_zero("original_total_amount")
    amount_due = (
        original_amount
        - coalesce_zero("benefit_reduce_amount")
        + coalesce_zero("feight_fee")
    )
    problem = (
        F.when(F.col("header_seq").isNull(), "no_header")
        .when(F.col("line_count").isNull(), "no_lines")
        .when(F.col("line_gross") < original_amount, "lines_short")
        .when(F.col("line_gross") > original_amount, "lines_over")
        .when(coalesce_zero("final_total_amount") != amount_due, "paid_mismatch")
    )
    orders = (
        shop.headers()
        .join(shop.line_totals(), "order_id", "full_outer")
        .where(problem.isNotNull())
    )
    line_metrics = (
        coalesce_zero(name).alias(name) for name in ("line_count", "line_gross")
    )
    return cast_decimals_to_double(
        orders.select(
            "order_id",
            problem.alias("problem"),
            *line_metrics,
            "original_total_amount",
            "final_total_amount",
        )
    )


def enrichment_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the line count and gross amount kept or dropped by the enrichment joins, by arrival date and cause."""
    shop = Shop(spark, data_dir)

    def with_match_flag(facts: DataFrame, dimension: str, join_key: str) -> DataFrame:
        return join_dimension(
            facts,
            shop.current(dimension, join_key).select(
                join_key, F.lit(True).alias(dimension)
            ),
            join_key,
            "left",
        )

    orders = with_match_flag(
        with_match_flag(shop.headers(), "user_info", "user_id"),
        "base_province",
        "province_id",
    )
    lines = join_dimension(
        with_match_flag(shop.lines(), "sku_info", "sku_id"), orders, "order_id", "left"
    )
    outcome = (
        F.when(F.col("sku_info").isNull(), "no_sku")
        .when(F.col("header_seq").isNull(), "no_order")
        .when(F.col("base_province").isNull(), "no_province")
        .when(F.col("user_info").isNull(), "no_user")
        .otherwise("kept")
    )
    outcome_totals = lines.groupBy(_arrival_date(), outcome.alias("outcome")).agg(
        F.count("*").alias("line_count"), total("gross").alias("gross_amount")
    )
    share = F.col("line_count") / F.sum("line_count").over(
        Window.partitionBy("arrival_date")
    )
    return cast_decimals_to_double(outcome_totals.withColumn("line_share", share))


def join_window_coverage(
    spark: SparkSession, data_dir: str, windows: Sequence[int] = (3, 24, 60, 600, 3600)
) -> DataFrame:
    """Count the lines and complete orders matched by each candidate window, in seconds, to tune the join window."""
    shop = Shop(spark, data_dir)
    order_aggs = [F.count("*").alias("lines")]
    window_summaries = []
    for window_seconds in sorted(set(windows)):
        is_outside_window = ~is_within_seconds(
            F.col("arrived_at"), F.col("header_arrived_at"), window_seconds
        )
        lost_count_col = f"lost_{window_seconds}"
        lost_gross_col = f"gross_lost_{window_seconds}"
        order_aggs += [
            F.count_if(is_outside_window).alias(lost_count_col),
            F.sum(F.when(is_outside_window, F.col("gross"))).alias(lost_gross_col),
        ]
        window_summaries.append(
            F.struct(
                F.lit(window_seconds).alias("window_seconds"),
                total(F.col("lines") - F.col(lost_count_col)).alias("lines_caught"),
                total(lost_count_col).alias("lines_lost"),
                total(lost_gross_col).alias("gross_lost"),
                F.count_if(F.col(lost_count_col) == 0).alias("orders_whole"),
            )
        )
    orders = (
        join_dimension(shop.lines(), shop.headers(), "order_id")
        .groupBy("order_id")
        .agg(*order_aggs)
    )
    return cast_decimals_to_double(
        orders.agg(F.array(*window_summaries).alias("windows")).select(
            F.inline("windows")
        )
    )


def misplaced_first_order_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose streaming first-order flag is on the wrong order because an earlier order arrived late."""
    shop = Shop(spark, data_dir)
    sort_keys = {"flagged": by_arrival(), "true": by_order_time()}
    first_orders = (
        shop.buyer_headers()
        .groupBy("user_id")
        .agg(*(F.min(sort_key).alias(name) for name, sort_key in sort_keys.items()))
    )
    mismatches = first_orders.where(
        F.col("flagged")["order_id"] != F.col("true")["order_id"]
    )
    flattened_cols = (
        F.col(name)[field].alias(f"{name}_{field}")
        for name in sort_keys
        for field in ("order_id", "create_time")
    )
    return mismatches.join(shop.feed("user_status"), "user_id", "left_anti").select(
        "user_id", *flattened_cols
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per feed and day that were duplicated, invalid, future-dated or later than the dedup windows."""
    shop = Shop(spark, data_dir)
    create_time_micros = to_epoch_micros(F.col("create_time"))
    return union_all(
        [
            _feed_health_metrics(
                shop,
                "startup_log",
                "seq",
                "mid",
                F.col("ts").cast("decimal(19, 0)") * 1000,
            ),
            _feed_health_metrics(
                shop, "order_info", "id", "user_id", create_time_micros
            ),
            _feed_health_metrics(
                shop, "order_detail", "id", "order_id", create_time_micros
            ),
        ]
    )


def _feed_health_metrics(
    shop: Shop, feed: str, dedup_key: str, required_col: str, event_micros: Column
) -> DataFrame:
    delay_micros = F.when(
        F.col(required_col).isNotNull(),
        to_epoch_micros(F.col("arrived_at")) - event_micros,
    )
    quality_flags = {
        "unusable": delay_micros.isNull(),
        **{
            f"late_{window_seconds}s": delay_micros > window_seconds * MICROS_PER_SECOND
            for window_seconds in DEDUP_WINDOWS_SECONDS
        },
        "from_future": delay_micros < 0,
    }
    messages = shop.feed(feed)
    delivery_counts = messages.groupBy(_arrival_date()).agg(
        F.count("*").alias("delivered")
    )
    deduplicated_by_day = first_per_key(
        messages.withColumns(quality_flags), dedup_key
    ).groupBy(_arrival_date())
    deduplicated_by_day = deduplicated_by_day.agg(
        F.count("*").alias("firsts"),
        *(F.count_if(name).alias(name) for name in quality_flags),
    )
    return delivery_counts.join(deduplicated_by_day, "arrival_date", "left").select(
        F.lit(feed).alias("feed"),
        "arrival_date",
        "delivered",
        (F.col("delivered") - coalesce_zero("firsts")).alias("repeats"),
        *(coalesce_zero(name).alias(name) for name in quality_flags),
    )


def _arrival_date() -> Column:
    return format_date(F.col("arrived_at")).alias("arrival_date")
