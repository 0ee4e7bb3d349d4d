"""Approximate metrics from mergeable sketches. Tasks shuffle bounded-size sketches instead of raw keys."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstream.functions.times import format_date
from retailstream.operators.logs import filter_valid_startups
from retailstream.operators.versions import union_all
from retailstream.plans.shop import Shop
from retailstream.sinks.folders import overwrite_daily_partitions
from retailstream.sources.feeds import read_feed
from retailstream.storage import resolve_folder

HLL_LG_CONFIG_K = 14
"""Limits each HyperLogLog sketch to about 8 KB, with a standard error of 0.8%."""

QUANTILE_ACCURACY = 10_000
"""Approximate quantiles have a relative rank error of about ``1 / QUANTILE_ACCURACY``."""

TRACKED_KEYS_PER_SHARE = 100
"""Capacity of the hot-key sketch, as a multiple of the number of keys that can reach the requested share."""

HOT_KEY_FEEDS = {
    "mid": "startup_log",
    "user_id": "order_info",
    "sku_id": "order_detail",
}


def devices_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active devices per day and channel."""
    groups = filter_valid_startups(read_feed(spark, data_dir, "startup_log")).groupBy(
        "day", "ch"
    )
    counts = groups.agg(
        F.hll_sketch_estimate(_device_sketch()).alias("devices"),
        F.count("*").alias("delivered"),
    )
    return counts.select(
        format_date(F.col("day")).alias("log_date"), "ch", "devices", "delivered"
    )


def weekly_devices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a device sketch per day and area, then estimate weekly active devices from the stored sketches alone."""
    startups = filter_valid_startups(read_feed(spark, data_dir, "startup_log"))
    daily_sketches = startups.groupBy("day", "ar").agg(_device_sketch().alias("sketch"))
    return merge_sketches_by_week(
        overwrite_daily_partitions(
            daily_sketches, resolve_folder(spark, output, "device_sketches"), "day"
        )
    )


def merge_sketches_by_week(sketches: DataFrame) -> DataFrame:
    """Return the estimated device count and the active days per week (starting Monday), by area and overall."""
    weekly = sketches.withColumn("week_start", format_date(F.trunc("day", "week")))
    merged = weekly.groupingSets(
        [["week_start", "ar"], ["week_start"]], "week_start", "ar"
    ).agg(
        F.when(F.grouping("ar") == 1, "all").otherwise("area").alias("scope"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("devices"),
        # Count distinct days using a bitmask with one bit per day of the week.
        F.bit_count(
            F.bit_or(F.call_function("shiftleft", F.lit(1), F.weekday("day")))
        ).alias("active_days"),
    )
    return merged.select("week_start", "scope", "ar", "devices", "active_days")


def order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 paid amount per province."""
    paid_amount = F.col("final_total_amount").cast("double").alias("value")
    amounts = Shop(spark, data_dir).headers().select("province_id", paid_amount)
    return _approx_quantiles(
        amounts, "order_count", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def loading_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate startup loading time percentiles per app version and OS to detect slow releases."""
    startups = read_feed(spark, data_dir, "startup_log")
    loading_times = (
        startups.select(
            "seq", "vc", "os", F.col("start_info.loading_time").alias("value")
        )
        .distinct()
        .drop("seq")
    )
    return _approx_quantiles(
        loading_times, "startups", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    )


def hot_keys(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Find every device, user and SKU that accounts for at least ``share`` of its feed's rows, in a single pass.

    Count error is at most a few percent of that share, so the reporting threshold is lowered to 75% of ``share``.
    """
    share_threshold = 0.75 * share
    top_k = math.ceil(1 / share_threshold)
    max_tracked_keys = math.ceil(TRACKED_KEYS_PER_SHARE / share)

    def find_feed_hot_keys(key: str, feed: str) -> DataFrame:
        keys = read_feed(spark, data_dir, feed).where(F.col(key).isNotNull())
        frequent_keys = F.call_function(
            "approx_top_k", F.col(key), F.lit(top_k), F.lit(max_tracked_keys)
        )
        counts = keys.agg(
            frequent_keys.alias("frequent"), F.count("*").alias("total_rows")
        )
        counts = counts.select(
            F.inline("frequent").alias("key", "estimated_rows"), "total_rows"
        )
        return counts.where(
            F.col("estimated_rows") >= share_threshold * F.col("total_rows")
        ).select(
            F.lit(key).alias("kind"),
            F.col("key").cast("string").alias("key_value"),
            "estimated_rows",
            "total_rows",
        )

    return union_all(
        find_feed_hot_keys(key, feed) for key, feed in HOT_KEY_FEEDS.items()
    )


def _device_sketch() -> Column:
    # Hash the ID first: the sketch ignores empty strings, but an empty ID still counts as a device.
    return F.hll_sketch_agg(F.xxhash64("mid"), HLL_LG_CONFIG_K)


def _approx_quantiles(
    df: DataFrame, count_alias: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the count and approximate quantiles of non-null ``value`` entries, grouped by all other columns."""
    group_columns = [name for name in df.columns if name != "value"]
    estimates = F.percentile_approx(
        "value", list(quantiles.values()), QUANTILE_ACCURACY
    ).alias("estimates")
    aggregated = (
        df.where(F.col("value").isNotNull())
        .groupBy(group_columns)
        .agg(F.count("*").alias(count_alias), estimates)
    )
    return aggregated.select(
        *group_columns,
        count_alias,
        *(F.col("estimates")[i].alias(name) for i, name in enumerate(quantiles)),
    )
