"""The source table for the trademark chart, which attributes each sale to its SKU's current trademark."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstream.defaults import STATS_WINDOW_SECONDS
from retailstream.functions.times import format_date, floor_time
from retailstream.operators.joins import join_dimension
from retailstream.operators.versions import last_per_key, sum_per_key, union_all
from retailstream.schemas import INT, LONG, TEXT, TIMESTAMP, MONEY_TOTAL, record
from retailstream.sinks.keyed import DailyIndex, KeyedTable
from retailstream.storage import Folder
from retailstream.streaming.changes import read_ods_stream
from retailstream.streaming.job import JobContext, MicroBatch
from retailstream.streaming.wide import WIDE_TOPIC, WideOrderConsumer

SALES_METRICS_SCHEMA = record(line_count=LONG, amount=MONEY_TOTAL)
LEDGER_ENTRY_SCHEMA = record(
    record(stat_date=TEXT, stat_time=TIMESTAMP, tm_id=LONG), SALES_METRICS_SCHEMA
)
SKU_SALES_SCHEMA = record(
    record(sku_id=LONG, stat_time=TIMESTAMP), SALES_METRICS_SCHEMA
)
SKU_TRADEMARK_SCHEMA = record(sku_id=LONG, seq=LONG, element_no=INT, tm_id=LONG)


class TrademarkLedger:
    """Paid amounts per trademark and arrival-time window, partitioned by day. Corrections are added as new entries."""

    JOB = "trademark_ledger"

    def __init__(self, output: Folder):
        self._entries = DailyIndex(
            output / self.JOB / "days",
            LEDGER_ENTRY_SCHEMA,
            ["stat_date", "stat_time", "tm_id"],
        )

    def book(self, sales: DataFrame, batch_id: int) -> None:
        key = ["stat_time", "tm_id"]
        totals = sum_per_key(
            sales.dropna(subset=key).select(*key, *SALES_METRICS_SCHEMA.names), *key
        )
        self._entries.upsert(
            totals.withColumn("stat_date", format_date(F.col("stat_time"))), batch_id
        )

    def amounts(self, start: str, end: str) -> DataFrame:
        """Return trademark totals for windows with sales, covering the full days from ``start`` through ``end``."""
        entries = self._entries.read_between(
            *(str(datetime.fromisoformat(time).date()) for time in (start, end))
        )
        return sum_per_key(entries.drop("stat_date"), "stat_time", "tm_id").where(
            F.col("line_count") > 0
        )


class TrademarkLedgerWriter(WideOrderConsumer):
    """Writes allocated line amounts to the ``TrademarkLedger`` and reassigns a SKU's sales when its trademark changes.

    This makes the ledger independent of batch and run boundaries. Historical sales are read only for reassigned SKUs.
    """

    def __init__(self, context: JobContext):
        columns = [
            "seq",
            "arrived_at",
            "order_detail_id",
            "sku_id",
            "final_detail_amount",
            "revision",
            "amount_change",
        ]
        lines = context.broker.stream(WIDE_TOPIC).select(
            *columns, F.lit(True).alias("is_sale")
        )
        skus = read_ods_stream(context, "sku_info").withColumnRenamed("id", "sku_id")
        skus = skus.select(*SKU_TRADEMARK_SCHEMA.names, F.lit(False).alias("is_sale"))
        super().__init__(context, TrademarkLedger.JOB, union_all([lines, skus]))
        self.ledger = TrademarkLedger(context.output)
        self._sales = KeyedTable(
            self.folder / "sku_sales", SKU_SALES_SCHEMA, ["sku_id"]
        )
        self._skus = KeyedTable(
            self.folder / "skus",
            SKU_TRADEMARK_SCHEMA,
            ["sku_id"],
            lambda df: last_per_key(df, "sku_id"),
        )

    def process(self, batch: MicroBatch) -> None:
        batch_df = batch.land(batch.rows)
        sales = batch.keep(
            _aggregate_by_sku_and_window(
                self.each_line_once(batch_df.where("is_sale"), batch)
            )
        )
        sku_updates = batch_df.where(~F.col("is_sale")).select(
            *SKU_TRADEMARK_SCHEMA.names
        )
        batch.meanwhile(self._sales.upsert, sales, batch.number)
        batch.meanwhile(self._skus.upsert, sku_updates, batch.number)

        stored_skus = self._skus.only_rows_for(batch_df, before=batch.number)
        skus = last_per_key(sku_updates.unionByName(stored_skus), "sku_id").select(
            "sku_id", "tm_id"
        )
        skus = batch.keep(
            skus.join(
                stored_skus.select("sku_id", F.col("tm_id").alias("former_tm_id")),
                "sku_id",
                "left",
            )
        )
        changed_skus = skus.where(~F.col("tm_id").eqNullSafe(F.col("former_tm_id")))
        reassigned_sales = join_dimension(
            self._sales.rows_for(changed_skus, before=batch.number),
            changed_skus,
            "sku_id",
        )
        retraction_exprs = {"tm_id": F.col("former_tm_id")} | {
            name: -F.col(name) for name in SALES_METRICS_SCHEMA.names
        }
        entries = [
            join_dimension(sales, skus, "sku_id"),
            reassigned_sales,
            reassigned_sales.withColumns(retraction_exprs),
        ]
        self.ledger.book(union_all(entries), batch.number)


def _aggregate_by_sku_and_window(lines: DataFrame) -> DataFrame:
    grouped = lines.groupBy(
        "sku_id",
        floor_time(F.col("arrived_at"), STATS_WINDOW_SECONDS).alias("stat_time"),
    )
    return grouped.agg(
        F.count_if(F.col("revision") == 0).alias("line_count"),
        F.sum("amount_change").alias("amount"),
    )
