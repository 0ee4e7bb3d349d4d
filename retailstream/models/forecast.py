"""Forecast hourly order volume for the coming week."""

from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstream.defaults import MODEL_CUTOFF
from retailstream.functions.money import coalesce_zero
from retailstream.functions.times import (
    MICROS_PER_SECOND,
    to_epoch_micros,
    from_epoch_micros,
)
from retailstream.models.reports import write_report
from retailstream.operators.versions import union_all
from retailstream.plans.shop import Shop
from retailstream.storage import cached, materialize

HOURS_PER_DAY, HOURS_PER_WEEK = 24, 168
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND

NEARBY_DAYS = 3
SALE_FACTOR, CLOSED_FACTOR = 2.0, 0.25
"""Thresholds for sale days (above) and closed days (below), as multiples of the median of nearby days with orders."""

PAUSE_DAYS = 7
"""A longer gap between orders counts as a closure, as does an isolated day between two such gaps."""

HALF_LIFE_WEEKS = 8
TREND_WEEKS = 26
"""Sample weights halve every ``HALF_LIFE_WEEKS``, and the trend saturates about ``TREND_WEEKS`` from the cutoff."""

PRIOR_HOURS = 0.5
"""Weight of the synthetic flat history that regularizes the model when the real history is short."""


def forecast_hourly_orders(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = MODEL_CUTOFF,
    report: str | None = None,
) -> DataFrame:
    """Forecast hourly orders for the week starting at ``cutoff``, alongside the actual and previous week's counts.

    A Poisson regression fits hour-of-day, day-of-week and trend effects on all hours since the first order. Sales and
    closures have separate indicators so they don't bias the other coefficients. The report compares the mean absolute
    error against a seasonal naive baseline that repeats the previous week.
    """
    cutoff_hour = (datetime.fromisoformat(cutoff) - datetime(1970, 1, 1)) // timedelta(
        hours=1
    )
    order_hour = F.floor(to_epoch_micros(F.col("create_time")) / MICROS_PER_HOUR).alias(
        "hour"
    )
    counts = materialize(
        Shop(spark, data_dir)
        .headers()
        .groupBy(order_hour)
        .agg(F.count("*").alias("orders"))
        .dropna()
    )

    baseline = counts.select(
        (F.col("hour") + HOURS_PER_WEEK).alias("hour"),
        F.col("orders").alias("last_week"),
    )
    horizon = _with_order_counts(
        spark.range(cutoff_hour, cutoff_hour + HOURS_PER_WEEK, numPartitions=1).toDF(
            "hour"
        ),
        counts,
    )
    horizon = horizon.join(baseline, "hour", "left")
    forecast = _predict(
        counts.where(F.col("hour") < cutoff_hour), horizon, cutoff_hour
    ).select(
        from_epoch_micros(F.col("hour") * MICROS_PER_HOUR).alias("hour_start"),
        F.col("orders").alias("actual_orders"),
        coalesce_zero("last_week").alias("last_week_orders"),
        F.col("prediction").alias("forecast_orders"),
    )
    mae_exprs = (
        F.avg(F.abs(F.col(f"{name}_orders") - F.col("actual_orders"))).alias(
            f"{name}_error"
        )
        for name in ("forecast", "last_week")
    )
    write_report(forecast.agg(*mae_exprs), "hourly_orders", report)
    return forecast


def _predict(history: DataFrame, horizon: DataFrame, cutoff_hour: int) -> DataFrame:
    """Fit the model on ``history`` and add a ``prediction`` column to ``horizon``, assuming no sales or closures."""
    days = materialize(_summarize_order_days(history, cutoff_hour))
    base_rate = days.agg(F.max_by("usual", "day") / HOURS_PER_DAY).first()[0]
    if base_rate is None:
        return horizon.withColumn("prediction", F.lit(0.0))

    prior = horizon.sparkSession.range(
        cutoff_hour - 2 * HOURS_PER_WEEK, cutoff_hour, numPartitions=1
    ).toDF("hour")
    prior = prior.withColumns(
        {
            "orders": F.lit(base_rate),
            "weight": F.lit(PRIOR_HOURS / (2 * HOURS_PER_WEEK)),
        }
    )
    prior = prior.withColumn("kind", F.explode(F.lit(["ordinary", "sale", "closed"])))
    hours = union_all(
        [_with_order_counts(_build_weighted_hours(days, cutoff_hour), history), prior]
    ).hint("rebalance")
    regression = GeneralizedLinearRegression(
        family="poisson", labelCol="orders", weightCol="weight", tol=1e-3
    )
    with cached(hours.withColumn("features", _build_features(cutoff_hour))) as training:
        model = regression.fit(training)
    return model.transform(
        horizon.withColumn("kind", F.lit("ordinary")).withColumn(
            "features", _build_features(cutoff_hour)
        )
    )


def _summarize_order_days(history: DataFrame, cutoff_hour: int) -> DataFrame:
    """Return each day with orders, its rolling median (``usual``), its ``kind`` and the ``next`` day with orders.

    The windows are unpartitioned, but process at most one row per calendar day.
    """
    day = F.col("day")
    orders = F.col("orders")
    window = Window.orderBy("day")
    end_day = -(-cutoff_hour // HOURS_PER_DAY)
    days = history.groupBy(_day()).agg(F.sum("orders").alias("orders"))
    days = days.withColumn("next", F.lead(day, default=end_day).over(window))
    follows_gap = F.coalesce(day - F.lag(day).over(window) > PAUSE_DAYS, F.lit(True))
    days = days.withColumn("is_lone", follows_gap & (F.col("next") - day > PAUSE_DAYS))
    window_counts = F.collect_list(F.when(~F.col("is_lone"), orders)).over(
        window.rowsBetween(-NEARBY_DAYS, NEARBY_DAYS)
    )
    days = days.withColumn(
        "usual",
        F.coalesce(
            F.get(F.sort_array(window_counts), F.shiftright(F.size(window_counts), 1)),
            orders,
        ),
    )
    return days.withColumn(
        "kind", F.when(F.col("is_lone"), "closed").otherwise(_classify_day(orders))
    )


def _build_weighted_hours(days: DataFrame, cutoff_hour: int) -> DataFrame:
    """Return one row per ``hour`` from the first day onward, with its ``kind`` and sample ``weight``.

    A gap longer than ``PAUSE_DAYS`` is collapsed into a single row that carries its total weight.
    """
    day_start, day_end, next_start = (
        (day * HOURS_PER_DAY) for day in (F.col("day"), F.col("day") + 1, F.col("next"))
    )
    next_start = F.least(next_start, F.lit(cutoff_hour))
    precedes_gap = F.col("next") - F.col("day") > PAUSE_DAYS
    growth = 2 ** (1 / (HALF_LIFE_WEEKS * HOURS_PER_WEEK))

    def weight(hour: Column) -> Column:
        return F.pow(growth, hour - cutoff_hour)

    hours = days.withColumn(
        "hour",
        F.explode(
            F.sequence(
                day_start, F.when(precedes_gap, day_end).otherwise(next_start) - 1
            )
        ),
    )
    kind = F.when(F.col("hour") < day_end, F.col("kind")).otherwise(
        _classify_day(F.lit(0))
    )
    gaps = days.where(precedes_gap).select(
        day_end, F.lit("closed"), (weight(next_start) - weight(day_end)) / (growth - 1)
    )
    return hours.select(
        "hour", kind.alias("kind"), weight(F.col("hour")).alias("weight")
    ).union(gaps)


def _classify_day(orders: Column) -> Column:
    """Classify a day as sale, closed or ordinary. A one-order tolerance absorbs noise in low-volume shops."""
    median_orders = F.col("usual")
    is_sale = orders - 1 > SALE_FACTOR * median_orders
    is_closed = orders + 1 < CLOSED_FACTOR * median_orders
    return F.when(is_sale, "sale").when(is_closed, "closed").otherwise("ordinary")


def _build_features(cutoff_hour: int) -> Column:
    """Build the feature vector: hour of day, day of week, trend, and the sale and closure indicators.

    Closed hours have a constant rate with no seasonality or trend, so their other features are zeroed.
    """
    is_sale, is_closed = (
        (F.col("kind") == kind).cast("double") for kind in ("sale", "closed")
    )
    trend = F.tanh((F.col("hour") - cutoff_hour) / (TREND_WEEKS * HOURS_PER_WEEK))
    features = F.concat(
        _one_hot(F.col("hour"), HOURS_PER_DAY),
        _one_hot(_day(), 7),
        F.array(trend, is_sale),
    )
    return array_to_vector(
        F.array_append(
            F.transform(features, lambda value: value * (1 - is_closed)), is_closed
        )
    )


def _with_order_counts(hours: DataFrame, counts: DataFrame) -> DataFrame:
    return hours.join(counts, "hour", "left").fillna({"orders": 0})


def _day() -> Column:
    return F.floor(F.col("hour") / HOURS_PER_DAY).alias("day")


def _one_hot(value: Column, period: int) -> Column:
    """One-hot encode ``value`` modulo ``period``, dropping the first category because the intercept covers it."""
    category = F.pmod(value, F.lit(period))
    return F.transform(
        F.sequence(F.lit(1), F.lit(period - 1)),
        lambda position: (position == category).cast("double"),
    )
