"""Daily order totals that reflect inserts, updates and deletes. The warehouse layers only process order inserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstream.functions import json
from retailstream.functions.money import cast_decimals_to_double, coalesce_zero
from retailstream.operators import changes
from retailstream.operators.versions import last_per_key, sum_per_key
from retailstream.schemas import CDC_PRICE, INT, LONG, TEXT, record
from retailstream.sinks.keyed import KeyedTable
from retailstream.streaming.changes import ROW_CHANGE_TYPES
from retailstream.streaming.job import (
    RUN_TO_END,
    JobContext,
    MicroBatch,
    StreamJob,
    StreamOptions,
)

STATUS_KEY = ["create_date", "order_status"]
STATUS_TOTAL_SCHEMA = record(
    create_date=TEXT, order_status=TEXT, order_count=LONG, amount=CDC_PRICE
)
ORDER_STATE_SCHEMA = record(
    record(id=LONG, seq=LONG, element_no=INT), STATUS_TOTAL_SCHEMA
)


class StatusTotals(StreamJob):
    """Maintains totals per day and status. Each change retracts the order's previous state and adds its new one.

    A deleted order is kept as a zero-valued tombstone, so an older change that arrives late cannot restore it.
    """

    knows_what_it_has_read = True

    def __init__(self, context: JobContext, messages: DataFrame):
        super().__init__(context, "status_totals", messages)
        self._orders = KeyedTable(
            self.folder / "orders",
            ORDER_STATE_SCHEMA,
            ["id"],
            lambda df: last_per_key(df, "id"),
        )
        self._totals = KeyedTable(
            self.folder / "totals",
            STATUS_TOTAL_SCHEMA,
            STATUS_KEY,
            lambda df: sum_per_key(df, *STATUS_KEY),
        )

    def process(self, batch: MicroBatch) -> None:
        updates = batch.land(last_per_key(_parse_order_states(batch.rows), "id"))
        previous_states = batch.keep(
            self._orders.only_rows_for(updates, before=batch.number)
        )
        current_states = batch.keep(
            last_per_key(updates.unionByName(previous_states), "id")
        )
        retractions = previous_states.withColumns(
            {name: -F.col(name) for name in ("order_count", "amount")}
        )
        batch.meanwhile(self._orders.upsert, current_states, batch.number)
        self._totals.upsert(current_states.unionByName(retractions), batch.number)

    def totals(self) -> DataFrame:
        """Return the totals for each day and status that currently has at least one order."""
        return self._totals.read().where(F.col("order_count") > 0)


def _parse_order_states(messages: DataFrame) -> DataFrame:
    """Parse each order change in ``messages`` into the resulting order state."""
    records = changes.parse_table_changes(messages, ["order_info"]).where(
        F.col("change_type").isin(*ROW_CHANGE_TYPES)
    )
    fields = F.col("fields")
    exists = F.col("change_type") != "delete"
    states = records.select(
        changes.record_id().alias("id"),
        "seq",
        "element_no",
        changes.extract_creation_date().alias("create_date"),
        json.text(fields["order_status"]).alias("order_status"),
        exists.cast("long").alias("order_count"),
        coalesce_zero(
            F.when(exists, json.typed(fields["final_total_amount"], CDC_PRICE))
        ).alias("amount"),
    )
    return states.dropna(subset=["id"])


def keep_totals_by_status(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = RUN_TO_END,
) -> DataFrame:
    """Maintain and return daily order counts and paid amounts by current status, applying updates and deletes."""
    context = JobContext(spark, output, progress, options)
    job = StatusTotals(context, context.broker.feed(data_dir, "cdc_feed"))
    job.run()
    return cast_decimals_to_double(job.totals())
