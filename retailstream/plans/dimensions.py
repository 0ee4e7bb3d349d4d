"""Batch dimension builds and point-in-time dimension lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstream.functions.money import cast_decimals_to_double, coalesce_zero
from retailstream.operators.joins import join_as_of, join_dimension
from retailstream.operators.ordered import (
    OrderedGroups,
    running_max,
    running_min,
    running_sum,
)
from retailstream.plans.shop import Shop
from retailstream.schemas import RECORD_SCHEMAS
from retailstream.sinks.folders import overwrite_partitions
from retailstream.sources.feeds import read_feed
from retailstream.storage import resolve_folder

USER_ATTRIBUTES = ("user_level", "birthday", "gender")


def denormalised_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current SKUs with their product, category and trademark names, excluding SKUs with a missing parent."""
    skus = Shop(spark, data_dir).named_skus().where("has_parents")
    return cast_decimals_to_double(
        skus.select(
            *RECORD_SCHEMAS["sku_info"].names, "category3_name", "spu_name", "tm_name"
        )
    )


def build_user_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history from the user feed, write it partitioned by ``is_current``, and return it."""
    attributes = F.struct(*USER_ATTRIBUTES)
    versions = (
        OrderedGroups.of(read_feed(spark, data_dir, "user_info"), "id", ["seq"])
        .preceding(
            previous=running_max(F.struct("seq", attributes.alias("attributes")))
        )
        .where(~attributes.eqNullSafe(F.col("previous.attributes")))
        .preceding(earlier_versions=running_sum(F.lit(1)))
        .following(successor=running_min(F.struct("seq", "arrived_at")))
        .rows()
    )
    history = versions.select(
        "id",
        (coalesce_zero("earlier_versions") + 1).cast("int").alias("version_no"),
        *USER_ATTRIBUTES,
        F.col("arrived_at").alias("valid_from"),
        F.col("successor.arrived_at").alias("valid_to"),
        F.col("successor").isNull().alias("is_current"),
    )
    return overwrite_partitions(
        history, resolve_folder(spark, output, "user_history"), "is_current"
    )


def sku_versions_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order line to the SKU version as of its arrival and flag whether the trademark has since changed."""
    shop = Shop(spark, data_dir)
    versions = shop.feed("sku_info").withColumnRenamed("id", "sku_id")
    lines = join_as_of(
        shop.lines().select("order_detail_id", "sku_id", "arrived_at"),
        versions,
        key="sku_id",
        fact_id="order_detail_id",
        fact_time=F.col("arrived_at"),
        version_time=F.col("arrived_at"),
        version=F.struct("seq", "price", "tm_id", "category3_id"),
        census=shop.feed("order_detail")
        .select("sku_id")
        .union(versions.select("sku_id")),
    )
    current_skus = shop.current("sku_info", "sku_id").select(
        "sku_id", F.struct("tm_id").alias("today")
    )
    is_matched = F.col("version").isNotNull()
    status = (
        F.when(is_matched, "matched")
        .when(F.col("today").isNotNull(), "sku_late")
        .otherwise("sku_unknown")
    )
    comparison = join_dimension(lines, current_skus, "sku_id", "left").select(
        "order_detail_id",
        "sku_id",
        status.alias("status"),
        F.col("version.seq").alias("sku_seq"),
        F.col("version.price").alias("list_price"),
        "version.tm_id",
        "version.category3_id",
        (is_matched & ~F.col("version.tm_id").eqNullSafe(F.col("today.tm_id"))).alias(
            "trademark_changed"
        ),
    )
    return cast_decimals_to_double(comparison)
