"""Reports on active, new and returning devices. Dates use device timestamps, uncorrected for clock skew."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstream.functions.money import cast_decimals_to_double, total
from retailstream.functions.times import (
    MILLIS_PER_HOUR,
    millis_to_date,
    format_date,
    to_epoch_micros,
    hour_label,
)
from retailstream.operators.joins import join_as_of
from retailstream.operators.logs import (
    first_startups,
    parse_startups,
    filter_valid_startups,
    with_log_day_and_hour,
)
from retailstream.operators.series import fill_missing_hours
from retailstream.plans.shop import Shop
from retailstream.schemas import LOG_COMMON_SCHEMA
from retailstream.sources.feeds import read_feed

SEGMENT_COLUMNS = ("ch", "ar", "ba", "os", "vc")
ROLLING_DAYS = {"dau": 1, "active_7d": 7, "active_28d": 28}


def parsed_startups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw startup logs into typed records with date, hour and a ``usable`` flag."""
    startups = with_log_day_and_hour(
        parse_startups(read_feed(spark, data_dir, "app_log"))
    )
    is_valid = F.col("reason").isNull().alias("usable")
    return startups.select(
        "seq", *LOG_COMMON_SCHEMA.names, "ts", "log_date", "log_hour", is_valid
    )


def daily_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct devices, signed-in users and startups per day."""
    by_day = filter_valid_startups(read_feed(spark, data_dir, "startup_log")).groupBy(
        "day"
    )
    counts = by_day.agg(
        F.count_distinct("mid").alias("dau"),
        F.count_distinct("uid").alias("signed_in_users"),
        F.count_distinct("seq").alias("startups"),
    )
    return _format_day_column(counts)


def hourly_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's active devices by the hour of their first delivered startup, with a running total."""
    daily_first_startups = first_startups(read_feed(spark, data_dir, "startup_log"))
    hourly_counts = fill_missing_hours(
        daily_first_startups.groupBy("day", "hour").agg(F.count("*").alias("devices")),
        "day",
    )
    running_total = (
        F.sum("devices")
        .over(Window.partitionBy("day").orderBy("hour"))
        .alias("devices_so_far")
    )
    return _format_day_column(
        hourly_counts.select(
            "day", hour_label(F.col("hour")).alias("log_hour"), "devices", running_total
        )
    )


def new_and_returning_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning devices per day, with a cumulative device count."""
    is_new = F.col("day") == F.col("first_day")
    agg_exprs = [
        F.count_if(is_new).alias("new_devices"),
        F.count_if(~is_new).alias("returning_devices"),
    ]
    daily_counts = (
        _with_first_day(_load_device_days(spark, data_dir))
        .groupBy("day")
        .agg(*agg_exprs)
    )
    # The unpartitioned window is safe: there is only one row per calendar day.
    return _format_day_column(
        daily_counts.withColumn(
            "devices_to_date", F.sum("new_devices").over(Window.orderBy("day"))
        )
    )


def active_devices_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment daily active devices by the channel, area, brand, OS and app version of their first startup that day."""
    daily_first_startups = first_startups(read_feed(spark, data_dir, "startup_log"))
    by_segment = daily_first_startups.unpivot(
        "day", SEGMENT_COLUMNS, "facet", "segment"
    ).groupBy("day", "facet", "segment")
    share = F.col("devices") / F.sum("devices").over(Window.partitionBy("day", "facet"))
    return _format_day_column(
        by_segment.agg(F.count("*").alias("devices")).withColumn("share", share)
    )


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for device cohorts defined by first active day."""
    cohort_activity = (
        _with_first_day(_load_device_days(spark, data_dir))
        .groupBy("first_day", "day")
        .count()
    )
    # Every device is active on its cohort's first day, so the maximum count is the cohort size.
    cohort_size = F.max("count").over(Window.partitionBy("first_day"))
    return cohort_activity.select(
        format_date(F.col("first_day")).alias("cohort_date"),
        F.datediff("day", "first_day").alias("days_after"),
        cohort_size.alias("cohort_size"),
        F.col("count").alias("active_devices"),
        (F.col("count") / cohort_size).alias("retention"),
    )


def rolling_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct device counts over the trailing 1, 7 and 28 days ending on each day.

    Each active day counts a device until the window expires or the device's next active day. Every count is thus
    a running sum of entries minus exits, which avoids exploding each device into 28 windows.
    """
    day, next_day = F.col("day"), F.col("next_day")
    device_days = _load_device_days(spark, data_dir).withColumn(
        "next_day", F.lead("day").over(Window.partitionBy("mid").orderBy("day"))
    )
    interval_counts = device_days.groupBy("day", "next_day").count()
    event_dates = {"entries": day} | {
        name: F.least(next_day, F.date_add(day, days))
        for name, days in ROLLING_DAYS.items()
    }
    daily_events = (
        interval_counts.withColumns(event_dates)
        .unpivot("count", list(event_dates), "event", "on")
        .groupBy(F.col("on").alias("day"))
        .agg(
            *(
                total(F.when(F.col("event") == name, F.col("count"))).alias(name)
                for name in event_dates
            )
        )
    )
    # The unpartitioned window is safe: there is only one row per calendar day.
    rolling_cols = {
        name: F.sum(F.col("entries") - F.col(name)).over(Window.orderBy("day"))
        for name in ROLLING_DAYS
    }
    counts = (
        daily_events.withColumns(rolling_cols)
        .where(F.col("entries") > 0)
        .drop("entries")
    )
    return _format_day_column(
        counts.withColumn("stickiness", F.col("dau") / F.col("active_28d"))
    )


def active_user_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily conversion rate from signed-in app users to same-day buyers."""
    shop = Shop(spark, data_dir)
    visits = shop.feed("startup_log").select(
        millis_to_date(F.col("ts")), "uid", F.lit(False)
    )
    purchases = shop.headers().select(
        F.col("create_time").cast("date"), "user_id", F.lit(True)
    )
    user_days = (
        visits.union(purchases)
        .toDF("day", "user_id", "is_order")
        .dropna()
        .groupBy("day", "user_id")
        .agg(
            F.bool_or(~F.col("is_order")).alias("active"),
            F.bool_or("is_order").alias("bought"),
        )
    )
    counts = user_days.groupBy("day").agg(
        F.count_if("active").alias("active_users"),
        F.count_if("bought").alias("buyers"),
        F.count_if(F.col("active") & F.col("bought")).alias("active_buyers"),
    )
    return _format_day_column(
        counts.withColumn("conversion", F.try_divide("active_buyers", "active_users")),
        "activity_date",
    )


def channel_attribution(
    spark: SparkSession, data_dir: str, lookback_hours: int = 24
) -> DataFrame:
    """Attribute each order to the channel and entry point of its buyer's last startup within ``lookback_hours``."""
    shop = Shop(spark, data_dir)
    startups = shop.feed("startup_log").withColumnRenamed("uid", "user_id")
    order_time_millis = (
        to_epoch_micros(F.col("create_time")).cast("decimal(19, 0)") / 1000
    )
    orders = join_as_of(
        shop.headers().select(
            "order_id", "user_id", "create_time", "final_total_amount"
        ),
        startups,
        key="user_id",
        fact_id="order_id",
        fact_time=F.floor(order_time_millis).cast("long"),
        version_time=F.col("ts"),
        version=F.struct("ts", "seq", "ch", "start_info.entry"),
        census=startups.select("user_id").union(
            shop.feed("order_info").select("user_id")
        ),
    )
    last_touch = F.when(
        F.col("version.ts") >= order_time_millis - lookback_hours * MILLIS_PER_HOUR,
        F.col("version"),
    )
    by_channel = orders.groupBy(
        last_touch.isNotNull().alias("attributed"),
        last_touch["ch"].alias("ch"),
        last_touch["entry"].alias("entry"),
    )
    return cast_decimals_to_double(
        by_channel.agg(
            F.count("*").alias("order_count"),
            total("final_total_amount").alias("amount"),
        )
    )


def _load_device_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per device and active day, which bounds per-device windows by the number of calendar days."""
    return (
        filter_valid_startups(read_feed(spark, data_dir, "startup_log"))
        .select("mid", "day")
        .distinct()
    )


def _with_first_day(device_days: DataFrame) -> DataFrame:
    return device_days.withColumn(
        "first_day", F.min("day").over(Window.partitionBy("mid"))
    )


def _format_day_column(df: DataFrame, output_col: str = "log_date") -> DataFrame:
    return df.withColumn("day", format_date(F.col("day"))).withColumnRenamed(
        "day", output_col
    )
