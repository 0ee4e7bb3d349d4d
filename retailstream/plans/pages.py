"""Clickstream analysis of page navigation in the app event logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstream.functions.money import total
from retailstream.operators.logs import parse_page_views, with_log_day_and_hour
from retailstream.operators.ordered import OrderedGroups, running_min
from retailstream.sources.feeds import read_feed
from retailstream.storage import materialize

PAGE_GAP_SECONDS = 1800


def page_flow(
    spark: SparkSession, data_dir: str, gap_seconds: int = PAGE_GAP_SECONDS
) -> DataFrame:
    """Aggregate daily views, distinct devices and dwell time by page and next page.

    Each device's views are ordered by event time, regardless of when they arrive. A view with no subsequent view
    within ``gap_seconds`` ends the session and has no next page.
    """
    views = materialize(parse_page_views(read_feed(spark, data_dir, "app_log")))
    sort_columns = ["ts", "seq"]
    transitions = (
        OrderedGroups.of(views, "mid", sort_columns)
        .following(next=running_min(F.struct(*sort_columns, "page_id")))
        .rows()
    )
    next_page = F.when(
        F.col("next.ts") - F.col("ts") <= gap_seconds * 1000, F.col("next.page_id")
    )
    per_transition = with_log_day_and_hour(transitions).groupBy(
        "log_date", "page_id", next_page.alias("next_page_id")
    )
    return per_transition.agg(
        F.count("*").alias("views"),
        F.count_distinct("mid").alias("devices"),
        total("stay_ms").alias("stay_ms"),
    )
