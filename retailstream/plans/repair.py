"""Repair of the stored wide order table by backfilling lines that the streaming join missed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstream.functions.money import cast_decimals_to_double
from retailstream.operators.allocation import allocate
from retailstream.operators.joins import filter_by_keys, join_dimension
from retailstream.operators.orders import with_day_and_hour, with_operate_time
from retailstream.operators.versions import first_per_key, union_all
from retailstream.plans.shop import Shop
from retailstream.schemas import ORDER_WIDE, conform_to_schema
from retailstream.sinks.folders import overwrite_daily_partitions
from retailstream.storage import Folder, materialize

LINE = "order_detail_id"
SHARE = "final_detail_amount"


def repair_order_wide(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Add missing lines to the wide ``table``, reallocate their orders' payments, and report the action per line.

    The table is partitioned by ``create_date``. Only partitions with added or corrected lines are overwritten, so a
    rerun writes nothing. Corrections change only the allocated amount. Added lines are populated from the order
    feeds and have no dimension attributes.
    """
    order_wide = spark.read.schema(ORDER_WIDE).parquet(table)
    repairs = materialize(_build_repair_rows(Shop(spark, data_dir), order_wide))
    repairs_per_day = dict(repairs.groupBy("create_date").count().collect())
    repair_count = sum(repairs_per_day.values())
    if repair_count:
        create_date = F.col("create_date")
        partition_filter = create_date.isin(list(repairs_per_day)) | (
            create_date.isNull() & F.lit(None in repairs_per_day)
        )
        unchanged = join_dimension(
            order_wide.where(partition_filter),
            repairs.select(LINE),
            LINE,
            "left_anti",
            dimension_rows=repair_count,
        )
        order_wide = overwrite_daily_partitions(
            unchanged.unionByName(conform_to_schema(repairs, ORDER_WIDE)),
            Folder(spark, table),
            "create_date",
        )

    report = join_dimension(
        order_wide,
        repairs.select(LINE, "old_amount", "action"),
        LINE,
        "left",
        dimension_rows=repair_count,
    )
    old_amount = (
        F.when(F.col("action").isNull(), F.col(SHARE))
        .otherwise(F.col("old_amount"))
        .alias("old_amount")
    )
    action = F.coalesce("action", F.lit("kept")).alias("action")
    return cast_decimals_to_double(
        report.select(LINE, "order_id", "create_date", old_amount, SHARE, action)
    )


def to_wide_rows(allocated_lines: DataFrame) -> DataFrame:
    """Conform allocated lines, which already include their order header columns, to the wide table schema."""
    return conform_to_schema(
        with_operate_time(with_day_and_hour(allocated_lines)), ORDER_WIDE
    )


def _build_repair_rows(shop: Shop, order_wide: DataFrame) -> DataFrame:
    """Return the rows to upsert, with their ``action`` and ``old_amount``. Only IDs are read for complete orders."""
    line_messages = shop.feed("order_detail").select(
        "seq", F.col("id").alias(LINE), "order_id"
    )
    missing_lines = first_per_key(
        line_messages.join(order_wide.select(LINE), LINE, "left_anti"), LINE
    )
    incomplete_order_ids = materialize(
        missing_lines.select("order_id").dropna().distinct()
    )
    shop = shop.of_orders(incomplete_order_ids)
    stored = order_wide.transform(filter_by_keys(incomplete_order_ids))
    recomputed = materialize(to_wide_rows(allocate(shop.lines(), shop.headers())))

    added = recomputed.join(stored, LINE, "left_anti")
    comparison = stored.withColumnRenamed(SHARE, "old_amount").join(
        recomputed.select(LINE, SHARE), LINE
    )
    corrected = comparison.where(~F.col(SHARE).eqNullSafe(F.col("old_amount")))
    return union_all(
        [
            added.withColumn("action", F.lit("added")),
            corrected.withColumn("action", F.lit("corrected")),
        ]
    )
