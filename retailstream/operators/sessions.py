"""Sessionize device startups using an inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_sessions(intervals: DataFrame, gap_millis: int) -> DataFrame:
    """Merge intervals (``mid``, ``first_ts``, ``last_ts``, ``startups``) that are at most ``gap_millis`` apart.

    An interval is either a single startup or a session, so late-arriving startups can be merged into stored sessions.
    Intervals that start in the same ``gap_millis``-wide time bucket always share a session and are pre-aggregated.
    The window therefore processes at most one row per bucket, regardless of how many startups a device sends.
    """
    session_aggs = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("startups").alias("startups"),
    ]
    buckets = intervals.groupBy(
        "mid", F.floor(F.col("first_ts") / gap_millis).alias("slot")
    ).agg(*session_aggs)

    device_window = Window.partitionBy("mid").orderBy("first_ts")
    previous_end_ts = F.max("last_ts").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "after_silence",
            F.col("first_ts") > F.try_add(previous_end_ts, F.lit(gap_millis)),
        )
        .withColumn("session", F.count_if("after_silence").over(device_window))
        .groupBy("mid", "session")
        .agg(*session_aggs)
        .drop("session")
    )
