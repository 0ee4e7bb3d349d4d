"""Batch jobs over the raw CDC feed: typed records, the SKU dimension, and feed profiling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from retailstream.functions import json
from retailstream.functions.money import cast_decimals_to_double
from retailstream.functions.times import (
    MICROS_PER_SECOND,
    to_epoch_micros,
    extract_date_string,
)
from retailstream.operators.changes import (
    is_forwarded,
    parse_table_changes,
    extract_typed_fields,
    typed_records,
    parse_changes,
)
from retailstream.operators.dimensions import SKU_PARENTS
from retailstream.operators.versions import first_per_key
from retailstream.schemas import (
    LONG,
    ORIGIN_SCHEMA,
    RECORD_SCHEMAS,
    TEXT,
    TIMESTAMP,
    record,
)
from retailstream.sinks.dimensions import DimensionStore
from retailstream.sinks.folders import overwrite_partitions
from retailstream.sources.feeds import read_feed
from retailstream.storage import cached, resolve_folder

AMOUNT = DoubleType()
TYPED_HEADER_SCHEMA = record(
    id=LONG,
    user_id=LONG,
    province_id=LONG,
    order_status=TEXT,
    final_total_amount=AMOUNT,
    benefit_reduce_amount=AMOUNT,
    original_total_amount=AMOUNT,
    feight_fee=AMOUNT,
    create_time=TEXT,
)
REQUIRED_HEADER_COLUMNS = (
    "id",
    "user_id",
    "province_id",
    "final_total_amount",
    "original_total_amount",
)
TYPED_LINE_SCHEMA = record(
    id=LONG, order_id=LONG, sku_id=LONG, sku_num=LONG, order_price=AMOUNT, sku_name=TEXT
)
REQUIRED_LINE_COLUMNS = ("id", "order_id", "sku_id", "sku_num", "order_price")


def typed_order_headers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse CDC order inserts into typed headers, write them with invalid rows quarantined, and return all rows."""
    create_time = F.col("create_time")
    create_date = extract_date_string(create_time)
    derived_columns = {
        "create_date": create_date,
        "create_hour": F.when(create_date.isNotNull(), F.substring(create_time, 12, 2)),
    }
    parsed_time = json.matching(create_time, json.TIMESTAMP_PATTERN, TIMESTAMP)
    headers = _read_typed_records(
        spark, data_dir, "order_info", TYPED_HEADER_SCHEMA
    ).withColumns(derived_columns)
    return _validate_and_store(
        headers,
        _rejection_reason(REQUIRED_HEADER_COLUMNS, create_time=parsed_time),
        output,
    )


def typed_order_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse CDC order lines, add gross amounts, write them with invalid rows quarantined, and return all rows."""
    lines = _read_typed_records(spark, data_dir, "order_detail", TYPED_LINE_SCHEMA)
    gross_cents = _gross_amount_cents(
        json.extract_decimal_string(F.col("fields")["order_price"]), F.col("sku_num")
    )
    return _validate_and_store(
        lines.withColumn("gross_cents", gross_cents),
        _rejection_reason(REQUIRED_LINE_COLUMNS),
        output,
    )


def sku_dimension_from_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the SKU, product, category and trademark tables directly from CDC messages and return the SKUs."""
    tables = ["sku_info", *SKU_PARENTS]
    store = DimensionStore(resolve_folder(spark, output, "dimensions"))
    records = parse_table_changes(read_feed(spark, data_dir, "cdc_feed"), tables).where(
        is_forwarded()
    )
    with cached(
        records.select(*ORIGIN_SCHEMA.names, "source_table", "fields")
    ) as records:
        store.load(
            {
                table: typed_records(
                    records.where(F.col("source_table") == table), table
                )
                for table in tables
            }
        )
    sku_columns = [
        name for name in RECORD_SCHEMAS["sku_info"].names if name != "create_time"
    ]
    return cast_decimals_to_double(
        store.read("sku_info").select(
            *sku_columns, "spu_name", "category3_name", "tm_name"
        )
    )


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each CDC table's fields by JSON type and first and last arrival time to detect schema drift."""
    records = parse_changes(read_feed(spark, data_dir, "cdc_feed"))
    fields = records.select(
        "topic",
        "source_table",
        "arrived_at",
        F.explode("fields").alias("field_name", "value"),
    )
    fields = json.with_parsed_column(fields, "kind", json.kind(F.col("value")))
    return fields.groupBy("topic", "source_table", "field_name").agg(
        F.count("*").alias("records"),
        *(
            F.count_if(F.col("kind") == kind).alias(f"as_{kind}")
            for kind in ("null", "string", "number")
        ),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )


def order_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and the mean and maximum duration of each status transition."""
    records = parse_table_changes(
        read_feed(spark, data_dir, "cdc_feed"), ["order_info"]
    )
    upserts = records.where(
        F.col("change_type").isin("insert", "bootstrap-insert", "update")
    )
    statuses = upserts.select(
        *ORIGIN_SCHEMA.names, *extract_typed_fields(record(id=LONG, order_status=TEXT))
    )
    # Deduplicate repeated updates to one row per order and status.
    first_per_status = first_per_key(statuses, "id", "order_status").dropna()

    order_window = Window.partitionBy("id").orderBy("seq", "element_no")
    arrival_micros = to_epoch_micros(F.col("arrived_at"))
    transitions = first_per_status.select(
        F.lag("order_status").over(order_window).alias("from_status"),
        F.col("order_status").alias("to_status"),
        (arrival_micros - F.lag(arrival_micros).over(order_window))
        .cast("decimal(20, 0)")
        .alias("micros"),
    )
    return (
        transitions.where(F.col("from_status").isNotNull())
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("order_count"),
            (F.sum("micros").cast("double") / F.count("*") / MICROS_PER_SECOND).alias(
                "mean_seconds"
            ),
            (F.max("micros").cast("double") / MICROS_PER_SECOND).alias("max_seconds"),
        )
    )


def _read_typed_records(
    spark: SparkSession, data_dir: str, table: str, schema: StructType
) -> DataFrame:
    records = parse_table_changes(
        read_feed(spark, data_dir, "cdc_feed"), [table], with_text=True
    ).where(is_forwarded())
    return records.select(
        "seq", "element_no", *extract_typed_fields(schema), "fields", "record"
    )


def _rejection_reason(required_columns: Sequence[str], **checks: Column) -> Column:
    """Build a rejection reason listing the ``required_columns`` and ``checks`` that are null, or null if none are."""
    values = {name: F.col(name) for name in required_columns} | checks
    missing = F.concat_ws(
        ", ", *(F.when(value.isNull(), name) for name, value in values.items())
    )
    return F.concat(F.lit("unreadable: "), F.nullif(missing, F.lit("")))


def _validate_and_store(
    records: DataFrame, reason: Column, output: str | None
) -> DataFrame:
    """Write ``records`` to ``status=accepted`` or, with their raw text and the reason, to ``status=quarantined``."""
    columns = [name for name in records.columns if name not in ("fields", "record")]
    is_valid = F.col("reason").isNull()
    validated = records.withColumn("reason", reason).select(
        *columns,
        "reason",
        F.when(~is_valid, F.col("record")).alias("raw"),
        F.when(is_valid, "accepted").otherwise("quarantined").alias("status"),
    )
    stored = overwrite_partitions(
        validated,
        resolve_folder(records.sparkSession, output, "typed_records"),
        "status",
    )
    return stored.select(*columns, is_valid.alias("valid"))


def _gross_amount_cents(price_text: Column, quantity: Column) -> Column:
    """Return price times quantity in cents, rounded half up once. CDC prices can have more than two decimal places.

    The integer and fractional parts are multiplied separately because Spark rounds products that exceed 38 digits.
    """
    price = price_text.try_cast("decimal(36, 17)")
    fractional_price = (price % 1).cast("decimal(17, 17)")
    integer_amount = F.try_multiply(price.try_cast("long"), quantity)
    return ((integer_amount + F.round(fractional_price * quantity, 2)) * 100).try_cast(
        "long"
    )
