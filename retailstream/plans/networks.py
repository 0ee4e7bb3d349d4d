"""Graph analyses: identity resolution through shared devices, and product co-purchase networks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstream.functions.money import coalesce_zero
from retailstream.operators.baskets import Baskets
from retailstream.operators.components import connected_components
from retailstream.operators.joins import join_dimension
from retailstream.plans.shop import Shop
from retailstream.sources.feeds import read_feed
from retailstream.storage import materialize


def identity_groups(
    spark: SparkSession, data_dir: str, max_users_per_device: int = 20
) -> DataFrame:
    """Group accounts transitively linked by shared devices, so a household isn't counted as several new buyers.

    Devices with more than ``max_users_per_device`` users are treated as placeholder IDs or public devices and ignored.
    """
    signed_in_startups = read_feed(spark, data_dir, "startup_log").where(
        F.col("uid").isNotNull()
    )
    user_devices = materialize(signed_in_startups.select("uid", "mid").distinct())
    per_device = user_devices.where(F.col("mid") != "").groupBy("mid")
    devices = per_device.agg(F.count("*").alias("users"), F.min("uid").alias("owner"))
    devices = devices.where(F.col("users") <= max_users_per_device)
    # Linking a device's users to one representative yields the same connected components as linking every pair.
    components = connected_components(
        join_dimension(user_devices, devices, "mid").select("uid", "owner")
    ).toDF("uid", "root")

    device_counts = devices.groupBy(F.col("owner").alias("uid")).agg(
        F.count("*").alias("devices")
    )
    users = (
        user_devices.select("uid")
        .distinct()
        .join(components, "uid", "left")
        .withColumn("group_id", F.coalesce("root", "uid"))
    )
    size_aggregates = [
        F.count("*").alias("group_users"),
        F.sum(coalesce_zero("devices")).alias("group_devices"),
    ]
    group_sizes = (
        users.join(device_counts, "uid", "left")
        .groupBy("group_id")
        .agg(*size_aggregates)
    )
    return join_dimension(users, group_sizes, "group_id").select(
        "uid", "group_id", "group_users", "group_devices"
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, top_n: int = 5, min_support_count: int = 2
) -> DataFrame:
    """Return the most frequently co-purchased products for each product, with confidence and lift."""
    top_pairs = _product_baskets(spark, data_dir).top_partners(top_n, min_support_count)
    return top_pairs.withColumnsRenamed({"item": "spu_id", "other": "other_spu_id"})


def product_centrality(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score products by their PageRank in the co-purchase graph."""
    baskets = _product_baskets(spark, data_dir)
    scores = baskets.neighbour_counts().join(
        baskets.page_rank(iterations, damping), "item"
    )
    return scores.withColumnRenamed("item", "spu_id")


def _product_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    lines = Shop(spark, data_dir).lines_with_sku()
    return Baskets(
        lines.select(
            F.col("order_id").alias("basket"), F.col("spu_id").alias("item")
        ).dropna()
    )
