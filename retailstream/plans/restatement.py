"""Daily order totals, loaded incrementally and restated for late-arriving orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstream.functions.money import cast_decimals_to_double, total
from retailstream.functions.times import format_date, timestamp_literal
from retailstream.operators.versions import first_per_key, sum_per_key
from retailstream.schemas import LONG, MONEY, TEXT, TIMESTAMP, MONEY_TOTAL, record
from retailstream.sinks.keyed import KeyedTable
from retailstream.sources.feeds import read_feed
from retailstream.storage import Folder, resolve_folder

COUNTED_ORDER_SCHEMA = record(
    id=LONG, arrived_at=TIMESTAMP, create_time=TIMESTAMP, final_total_amount=MONEY
)
DAILY_TOTAL_SCHEMA = record(
    create_date=TEXT,
    order_count=LONG,
    late_orders=LONG,
    amount_at_close=MONEY_TOTAL,
    final_amount=MONEY_TOTAL,
)


class DailyTotals:
    """Order totals by creation date. An order is late if it arrives after the end of the day it was created."""

    def __init__(self, folder: Folder):
        self.days = KeyedTable(
            folder / "days",
            DAILY_TOTAL_SCHEMA,
            ["create_date"],
            lambda df: sum_per_key(df, "create_date"),
        )
        self._counted = KeyedTable(
            folder / "counted_orders", COUNTED_ORDER_SCHEMA, ["id"]
        )

    def merge(self, orders: DataFrame, load: int) -> None:
        """Add orders not seen in earlier loads to the daily totals. Replaying a committed ``load`` is a no-op."""
        self._counted.upsert(
            first_per_key(self._counted.absent(orders, before=load), "id"), load
        )
        create_date = F.col("create_time").cast("date")
        is_late = F.col("arrived_at").cast("date") > create_date
        new_orders_by_day = (
            self._counted.added_by(load)
            .where(create_date.isNotNull())
            .groupBy(format_date(create_date).alias("create_date"))
        )
        increments = new_orders_by_day.agg(
            F.count("*").alias("order_count"),
            F.count_if(is_late).alias("late_orders"),
            total(F.when(~is_late, F.col("final_total_amount"))).alias(
                "amount_at_close"
            ),
            total("final_total_amount").alias("final_amount"),
        )
        self.days.upsert(increments, load)


def restate_daily_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_load_until: str = "2025-03-19 00:00:00",
) -> DataFrame:
    """Write daily totals from an initial load, merge later arrivals, and return the closing and restated amounts.

    A rerun on the same ``output`` merges the later arrivals again, adding only orders not yet counted.
    """
    totals = DailyTotals(resolve_folder(spark, output, "daily_totals"))
    orders = read_feed(spark, data_dir, "order_info")
    in_first_load = F.col("arrived_at") < timestamp_literal(first_load_until)
    if totals.days.is_empty():
        totals.merge(orders.where(in_first_load), load=1)
    totals.merge(orders.where(~in_first_load), load=totals.days.next_batch())
    return cast_decimals_to_double(totals.days.read())
