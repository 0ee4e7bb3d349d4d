"""The end-to-end warehouse pipeline, from the two raw feeds to the dashboard's serving tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstream.defaults import AS_OF, JOIN_WINDOW_SECONDS
from retailstream.functions.money import cast_decimals_to_double
from retailstream.operators.changes import ANY_ENVELOPE, extract_creation_date
from retailstream.operators.joins import join_dimension
from retailstream.operators.versions import union_all
from retailstream.schemas import DIMENSIONS, MONEY_TOTAL
from retailstream.sinks.dimensions import DimensionStore
from retailstream.streaming.amounts import TrademarkAggregator
from retailstream.streaming.changes import ChangeSplitter, read_ods_stream
from retailstream.streaming.devices import DeviceRegistryUpdater
from retailstream.streaming.dimensions import DIMENSION_JOB, DimensionLoader
from retailstream.streaming.job import RUN_TO_END, JobContext, StreamOptions
from retailstream.streaming.layers import await_next_batch, run_layers, run_concurrently
from retailstream.streaming.logs import LogRouter, RawLogIndexer, read_startup_stream
from retailstream.streaming.orders import (
    HEADER_TOPIC,
    LINE_TOPIC,
    HeaderEnricher,
    BufferedLineEnricher,
    dimension_arrivals,
)
from retailstream.streaming.trademarks import TrademarkLedgerWriter
from retailstream.streaming.wide import (
    WideOrderJoiner,
    WideOrderWriter,
    get_latest_revisions,
)


class OrderPipeline:
    """The jobs that transform CDC messages into trademark amounts.

    Each job reads only topics and tables written by upstream layers, and has its own checkpoint.
    """

    def __init__(
        self, context: JobContext, messages: DataFrame, as_of: str, wait_seconds: int
    ):
        self.splitter = ChangeSplitter(context, "split_changes", messages, ANY_ENVELOPE)
        dim_streams = {table: read_ods_stream(context, table) for table in DIMENSIONS}
        self.loader = DimensionLoader(context, DIMENSION_JOB, dim_streams, as_of)
        header_dim_arrivals = dimension_arrivals(
            {table: dim_streams[table] for table in ("base_province", "user_info")}
        )
        orders = read_ods_stream(
            context, "order_info", extract_creation_date().alias("create_date")
        )
        self.headers = HeaderEnricher(
            context,
            orders,
            self._dimensions,
            keep_undated=True,
            arrivals=header_dim_arrivals,
        )
        sku_arrivals = dimension_arrivals({"sku_info": dim_streams["sku_info"]})
        self.lines = BufferedLineEnricher(
            context,
            read_ods_stream(context, "order_detail"),
            self._dimensions,
            sku_arrivals,
        )
        headers = context.broker.stream(HEADER_TOPIC)
        lines = context.broker.stream(LINE_TOPIC)
        self.joiner = WideOrderJoiner(context, headers, lines, wait_seconds)
        self.trademarks = TrademarkAggregator(context)
        self.layers_to_wide = [
            [self.splitter],
            [self.loader],
            [self.headers, self.lines],
            [self.joiner],
        ]
        self.layers = [*self.layers_to_wide, [self.trademarks]]

    def _dimensions(self) -> DimensionStore:
        """Return the store, first waiting for a running loader to persist all dimension records the fact jobs have seen."""
        await_next_batch(self.loader)
        return self.loader.store


class Warehouse:
    """The log pipeline, order pipeline and wide table that together supply the live dashboard."""

    def __init__(
        self,
        context: JobContext,
        data_dir: str,
        as_of: str = AS_OF,
        wait_seconds: int = JOIN_WINDOW_SECONDS,
    ):
        self._broker = context.broker
        self.router = LogRouter(context, context.broker.feed(data_dir, "app_log"))
        self.indexer = RawLogIndexer(context)
        self.registrar = DeviceRegistryUpdater(context, read_startup_stream(context))
        self.orders = OrderPipeline(
            context, context.broker.feed(data_dir, "cdc_feed"), as_of, wait_seconds
        )
        self.wide_writer = WideOrderWriter(context)
        ods_jobs, dim_jobs, dwd_jobs, dws_jobs, ads_jobs = self.orders.layers
        device_jobs = [self.indexer, self.registrar]
        serving_jobs = [*ads_jobs, self.wide_writer, TrademarkLedgerWriter(context)]
        self.layers = [
            [*ods_jobs, self.router],
            [*dim_jobs, *device_jobs],
            dwd_jobs,
            dws_jobs,
            serving_jobs,
        ]

    def summary(self) -> DataFrame:
        """Return the row count and, where applicable, the total amount of each layer's outputs."""
        orders = self.orders
        summaries = [
            _summarize_output("log", "archive", self.router.archive()),
            _summarize_output(
                "log",
                "quarantine",
                self.router.quarantine.read().union(self.indexer.quarantine.read()),
            ),
            _summarize_output("log", "device_index", self.indexer.index.read()),
            _summarize_output(
                "log", "device_registry", self.registrar.registry.devices()
            ),
            _summarize_output("ods", "records", orders.splitter.published()),
            _summarize_output("ods", "quarantine", orders.splitter.quarantine.read()),
            *(
                _summarize_output("dim", table, orders.loader.store.read(table))
                for table in DIMENSIONS
            ),
            _summarize_output("dwd", "user_status", orders.headers.buyers.table.read()),
            _summarize_output(
                "dwd",
                "order_info",
                self._broker.read(HEADER_TOPIC),
                "final_total_amount",
            ),
            _summarize_output("dwd", "order_detail", self._broker.read(LINE_TOPIC)),
            _summarize_output(
                "dws",
                "order_wide",
                get_latest_revisions(self.wide_writer.table.read()),
                "final_detail_amount",
            ),
            _summarize_output(
                "ads", "trademark_amounts", orders.trademarks.table.amounts(), "amount"
            ),
        ]
        return cast_decimals_to_double(union_all(summaries))


def _summarize_output(
    layer: str, name: str, df: DataFrame, amount_column: str | None = None
) -> DataFrame:
    total_amount = F.sum(amount_column) if amount_column else F.lit(None)
    metrics = df.agg(
        F.count("*").alias("row_count"), total_amount.cast(MONEY_TOTAL).alias("amount")
    )
    return metrics.select(F.lit(layer).alias("layer"), F.lit(name).alias("output"), "*")


def changes_to_trademark_amounts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = RUN_TO_END,
    as_of: str = AS_OF,
    wait_seconds: int = JOIN_WINDOW_SECONDS,
) -> DataFrame:
    """Run the CDC feed through each layer sequentially and return the line count and paid amount per trademark.

    Sales are attributed to each SKU's current trademark, so the result doesn't depend on where earlier runs stopped.
    """
    context = JobContext(spark, output, progress, options)
    pipeline = OrderPipeline(
        context, context.broker.feed(data_dir, "cdc_feed"), as_of, wait_seconds
    )
    run_layers(*pipeline.layers)
    totals = pipeline.trademarks.table.by_current_trademark(
        pipeline.loader.store.read("sku_info")
    )
    enriched_totals = join_dimension(
        totals, pipeline.loader.store.read("base_trademark"), "tm_id", "left"
    )
    return cast_decimals_to_double(
        enriched_totals.select("tm_id", "tm_name", "line_count", "amount")
    )


def run_warehouse(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = RUN_TO_END,
    as_of: str = AS_OF,
    wait_seconds: int = JOIN_WINDOW_SECONDS,
) -> DataFrame:
    """Run all log, dimension, order and trademark jobs concurrently and return each output's row count and amount.

    Facts are enriched with the dimension values that are current when their batch runs.
    """
    warehouse = Warehouse(
        JobContext(spark, output, progress, options), data_dir, as_of, wait_seconds
    )
    run_concurrently(*warehouse.layers)
    return warehouse.summary()
