"""Build live dashboard panels from either the source feeds or the tables maintained by the streaming jobs.

``devices`` must have ``mid``, ``day`` and ``hour`` columns; ``payments`` must have ``day``, ``hour`` and ``amount``.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from retailstream.functions.money import cast_decimals_to_double, coalesce_zero, total
from retailstream.functions.times import hour_label, timestamp_literal
from retailstream.functions.users import gender_name
from retailstream.operators.series import explode_hours, with_row_number, paginate
from retailstream.operators.versions import union_all
from retailstream.schemas import TEXT, conform_to_schema, record
from retailstream.storage import materialize

# Maps each headline metric ID to its dashboard label.
HEADLINE_LABELS = {
    "dau": "新增日活",
    "new_mid": "新增设备",
    "order_amount": "新增交易额",
}
HOURLY_METRICS = ("dau", "order_amount")
PANEL_SCHEMA = record(panel=TEXT, id=TEXT, name=TEXT, value=DoubleType())


def day_before(day: str) -> str:
    return str(date.fromisoformat(day) - timedelta(days=1))


def to_payments(orders: DataFrame, amount_col: str) -> DataFrame:
    """Convert orders or wide rows to payments, deriving ``day`` and ``hour`` from ``create_time``."""
    create_time = F.col("create_time")
    return orders.select(
        create_time.cast("date"), F.hour(create_time), amount_col
    ).toDF("day", "hour", "amount")


def headline_figures(devices: DataFrame, payments: DataFrame, day: str) -> DataFrame:
    """Return the day's active devices, new devices and order amount as ``id``, ``name`` and ``value`` rows."""
    today = F.lit(date.fromisoformat(day))
    devices_to_date = devices.where(F.col("day") <= today)
    activity_ranges = devices_to_date.groupBy("mid").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    device_counts = activity_ranges.agg(
        F.count_if(F.col("last_day") == today).alias("dau"),
        F.count_if(F.col("first_day") == today).alias("new_mid"),
    )
    order_total = payments.where(F.col("day") == today).agg(
        total("amount").alias("order_amount")
    )

    metrics = union_all(
        df.unpivot([], df.columns, "id", "value") for df in (device_counts, order_total)
    )
    label_map = F.create_map(
        [F.lit(text) for entry in HEADLINE_LABELS.items() for text in entry]
    )
    return metrics.select(
        "id", label_map[F.col("id")].alias("name"), F.col("value").cast("double")
    )


def hourly_comparison(
    devices: DataFrame, payments: DataFrame, day: str, metrics: Sequence[str]
) -> DataFrame:
    """Compare ``today`` and ``yesterday`` in 24 rows per metric. ``devices`` must be unique per device and day."""
    if not metrics or set(metrics) - set(HOURLY_METRICS):
        raise ValueError(f"metrics must be some of {HOURLY_METRICS}, not {metrics!r}")
    metric_sources = {
        "dau": devices.select("day", "hour", F.lit(1).alias("amount")),
        "order_amount": payments,
    }
    days = {
        "today": date.fromisoformat(day),
        "yesterday": date.fromisoformat(day_before(day)),
    }
    all_hours = devices.sparkSession.range(1, numPartitions=1).select(
        explode_hours().alias("hour")
    )

    def aggregate_by_hour(metric: str) -> DataFrame:
        df = union_all(
            [metric_sources[metric].where(F.col("day").isin(*days.values())), all_hours]
        )
        agg_exprs = {
            name: total(F.when(F.col("day") == target_date, F.col("amount")))
            for name, target_date in days.items()
        }
        hourly_totals = df.groupBy("hour").agg(
            *(expr.cast("double").alias(name) for name, expr in agg_exprs.items())
        )
        return hourly_totals.select(
            F.lit(metric).alias("metric"),
            hour_label(F.col("hour")).alias("hour_of_day"),
            *days,
        )

    return union_all(map(aggregate_by_hour, dict.fromkeys(metrics)))


def top_trademarks(
    amounts: DataFrame, trademarks: DataFrame, start: str, end: str, limit: int
) -> DataFrame:
    """Return the top trademarks by total ``amount`` for ``stat_time`` between ``start`` and ``end``, inclusive.

    The chart expects the name in ``x``, the total in ``y`` and the series number (always 1) in ``s``.
    """
    in_range = amounts.where(
        F.col("stat_time").between(timestamp_literal(start), timestamp_literal(end))
        & F.col("tm_id").isNotNull()
    )
    totals = in_range.groupBy("tm_id").agg(F.sum("amount").alias("y"))
    ranked = paginate(
        totals.join(trademarks, "tm_id", "left"),
        [F.desc("y"), "tm_id"],
        0,
        limit,
        "place",
    )
    return cast_decimals_to_double(
        ranked.select(
            "place", "tm_id", F.col("tm_name").alias("x"), "y", F.lit(1).alias("s")
        )
    )


def paginate_search_results(results: DataFrame, page: int, page_size: int) -> DataFrame:
    """Return a 1-based page ordered by ``user_id`` and ``sku_id``, with ``row_no`` and the ``total`` result count."""
    results = materialize(results)
    page_rows = paginate(
        results, ["user_id", "sku_id"], (page - 1) * page_size, page_size, "row_no"
    )
    total_count = F.lit(results.count()).cast("long").alias("total")
    return cast_decimals_to_double(
        page_rows.select(F.col("row_no").cast("long"), *results.columns, total_count)
    )


def buyer_shares(buyers: DataFrame) -> DataFrame:
    """Compute the count and share of ``buyers`` in each ``gender`` segment and each ``age_group`` segment."""
    segments = buyers.select(
        *(segment.alias(facet) for facet, segment in _buyer_demographics().items())
    )
    by_segment = segments.unpivot([], segments.columns, "facet", "band").groupBy(
        "facet", "band"
    )
    counts = by_segment.agg(F.count("*").alias("buyers"))
    return counts.withColumn(
        "share", F.col("buyers") / F.sum("buyers").over(Window.partitionBy("facet"))
    )


def build_search_view(
    results: DataFrame, page_size: int, page: int | None = None
) -> DataFrame:
    """Return one or all pages of search results, with each row's gender and age segments and their ``buyer_shares``."""
    if page_size < 1:
        raise ValueError("a page needs a size of at least 1")
    results = materialize(results)
    order = ["user_id", "sku_id"]
    if page is None:
        numbered_rows = with_row_number(results, order, "row_no")
    else:
        numbered_rows = paginate(
            results, order, (page - 1) * page_size, page_size, "row_no"
        )
    row_no = F.col("row_no").cast("long")
    derived_cols = {
        "row_no": row_no,
        "page": F.call_function("div", row_no - 1, F.lit(page_size)) + 1,
        "total": F.lit(results.count()).cast("long"),
    }
    # Safe to collect: there are at most six segments.
    shares = buyer_shares(
        results.select("user_id", "gender", "age_group").distinct()
    ).collect()
    for facet, segment in _buyer_demographics().items():
        share = F.lit(None).cast("double")
        for row in (row for row in shares if row.facet == facet):
            share = F.when(segment == row.band, row.share).otherwise(share)
        derived_cols |= {f"{facet}_band": segment, f"{facet}_share": share}
    return cast_decimals_to_double(numbered_rows.withColumns(derived_cols))


def province_map(orders: DataFrame, provinces: DataFrame) -> DataFrame:
    """Aggregate order count, quantity and paid amount per province, including provinces with no sales."""
    agg_exprs = {
        "order_count": F.count("*"),
        "sku_num": F.sum("sku_num"),
        "amount": F.sum("final_total_amount"),
    }
    sales = orders.groupBy("province_id").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    province_attributes = provinces.select(
        "province_id", F.col("name").alias("province_name"), "iso_code"
    )
    province_sales = province_attributes.join(sales, "province_id", "left").withColumns(
        {name: coalesce_zero(name) for name in agg_exprs}
    )
    return cast_decimals_to_double(province_sales)


def union_panels(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Union three-column panels into one DataFrame with ``panel``, ``id``, ``name`` and ``value`` columns."""

    def normalize_panel(panel_name: str, df: DataFrame) -> DataFrame:
        return conform_to_schema(
            df.toDF("id", "name", "value").withColumn("panel", F.lit(panel_name)),
            PANEL_SCHEMA,
        )

    return union_all(
        normalize_panel(panel_name, df) for panel_name, df in panels.items()
    )


def _buyer_demographics() -> dict[str, Column]:
    return {
        "gender": gender_name(F.col("gender")),
        "age": F.coalesce("age_group", F.lit("unknown")),
    }
