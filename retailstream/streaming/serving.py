"""Live dashboard panels, served from the tables maintained by the warehouse jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstream.defaults import (
    AS_OF,
    CHART_END,
    CHART_START,
    JOIN_WINDOW_SECONDS,
    REPORT_DAY,
)
from retailstream.operators import panels
from retailstream.operators.logs import filter_valid_startups
from retailstream.operators.versions import union_all
from retailstream.sinks.dimensions import DimensionStore
from retailstream.storage import Folder
from retailstream.streaming.devices import DeviceRegistry
from retailstream.streaming.dimensions import DIMENSION_JOB
from retailstream.streaming.job import RUN_TO_END, JobContext, StreamOptions
from retailstream.streaming.layers import run_layers
from retailstream.streaming.logs import device_index
from retailstream.streaming.trademarks import TrademarkLedgerWriter, TrademarkLedger
from retailstream.streaming.warehouse import OrderPipeline, Warehouse
from retailstream.streaming.wide import get_current_lines, open_wide_table


class LiveDashboard:
    """Queries the ``output`` of a warehouse, which may be running in this or another Spark session."""

    def __init__(self, spark: SparkSession, output: str):
        self._output = Folder(spark, output)

    def headline_figures(self, day: str) -> DataFrame:
        return self._headlines(self._payments(day), day)

    def overview(self, day: str) -> DataFrame:
        """Return the day's ``totals`` and the ``map`` of quantities sold per province.

        An order with at least one stored line contributes its full amount to the totals.
        """
        orders = (
            open_wide_table(self._output)
            .read_days(day)
            .select("order_id", "final_total_amount")
            .distinct()
        )
        payments = orders.select(
            F.lit(day).cast("date").alias("day"),
            F.col("final_total_amount").alias("amount"),
        )
        totals = self._headlines(payments, day).withColumn("name", F.lit(None))
        quantities = self.province_map().select(
            "province_id", "province_name", "sku_num"
        )
        return panels.union_panels({"totals": totals, "map": quantities})

    def hourly_comparison(
        self, day: str, metrics: Sequence[str] = panels.HOURLY_METRICS
    ) -> DataFrame:
        days = (panels.day_before(day), day)
        return panels.hourly_comparison(
            self._devices(*days), self._payments(*days), day, metrics
        )

    def top_trademarks(self, start: str, end: str, limit: int = 10) -> DataFrame:
        trademarks = DimensionStore(self._output / DIMENSION_JOB).read("base_trademark")
        return panels.top_trademarks(
            TrademarkLedger(self._output).amounts(start, end),
            trademarks,
            start,
            end,
            limit,
        )

    def province_map(self) -> DataFrame:
        lines = get_current_lines(open_wide_table(self._output).read())
        orders = lines.groupBy("order_id", "province_id", "final_total_amount").agg(
            F.sum("sku_num").alias("sku_num")
        )
        provinces = DimensionStore(self._output / DIMENSION_JOB).read("base_province")
        return panels.province_map(
            orders, provinces.withColumnRenamed("id", "province_id")
        )

    def _headlines(self, payments: DataFrame, day: str) -> DataFrame:
        devices = self._devices(day)
        first_seen_days = DeviceRegistry(self._output).first_days(devices)
        return panels.headline_figures(
            union_all([devices, first_seen_days]), payments, day
        )

    def _devices(self, *days: str) -> DataFrame:
        return filter_valid_startups(device_index(self._output).read_days(*days))

    def _payments(self, *days: str) -> DataFrame:
        """Return the allocated line amounts. Summing the header amount would count an order once per line."""
        return panels.to_payments(
            open_wide_table(self._output).read_days(*days), "amount_change"
        )


def refresh_hourly_comparison(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = RUN_TO_END,
    day: str = REPORT_DAY,
) -> DataFrame:
    """Refresh the warehouse from the raw feeds, then compare ``day`` with the previous day by hour."""
    return _refresh_and_open_dashboard(
        JobContext(spark, output, progress, options), data_dir
    ).hourly_comparison(day)


def refresh_dashboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = RUN_TO_END,
    day: str = REPORT_DAY,
) -> DataFrame:
    """Refresh the warehouse and return the day's headline metrics and top trademarks, plus the province map."""
    dashboard = _refresh_and_open_dashboard(
        JobContext(spark, output, progress, options), data_dir
    )
    panels_by_name = {
        "headlines": dashboard.headline_figures(day),
        "top_trademarks": dashboard.top_trademarks(day, f"{day} 23:59:59").select(
            "tm_id", "x", "y"
        ),
        "province_map": dashboard.province_map().select(
            "province_id", "province_name", "amount"
        ),
    }
    return panels.union_panels(panels_by_name)


def overview_panels(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = RUN_TO_END,
    day: str = REPORT_DAY,
    update: bool = True,
) -> DataFrame:
    """Return the day's headline metrics and the quantities sold per province from the warehouse at ``output``.

    If ``update`` is true, ingest new records from the raw feeds first. Otherwise, the feeds are not read.
    """
    if not update:
        return _open_existing_dashboard(spark, output).overview(day)
    return _refresh_and_open_dashboard(
        JobContext(spark, output, progress, options), data_dir
    ).overview(day)


def trademark_chart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = RUN_TO_END,
    start: str = CHART_START,
    end: str = CHART_END,
    limit: int = 10,
    update: bool = True,
) -> DataFrame:
    """Return the top trademarks by paid amount in a time range from the warehouse at ``output``.

    If ``update`` is true, ingest new records from the CDC feed first. Otherwise, the feed is not read.
    """
    if update:
        context = JobContext(spark, output, progress, options)
        pipeline = OrderPipeline(
            context,
            context.broker.feed(data_dir, "cdc_feed"),
            AS_OF,
            JOIN_WINDOW_SECONDS,
        )
        run_layers(*pipeline.layers_to_wide, [TrademarkLedgerWriter(context)])
        output = context.output.path
    return _open_existing_dashboard(spark, output).top_trademarks(start, end, limit)


def _open_existing_dashboard(spark: SparkSession, output: str | None) -> LiveDashboard:
    """Open the dashboard, raising if ``output`` does not exist so a mistyped path is not reported as zero sales."""
    if not output or not Folder(spark, output).exists():
        raise ValueError(f"output must be the location of a warehouse, not {output!r}")
    return LiveDashboard(spark, output)


def _refresh_and_open_dashboard(context: JobContext, data_dir: str) -> LiveDashboard:
    run_layers(*Warehouse(context, data_dir).layers)
    return LiveDashboard(context.spark, context.output.path)
