"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstream.defaults import AS_OF
from retailstream.functions.money import cast_decimals_to_double, total
from retailstream.models.reports import write_report
from retailstream.plans.shop import Shop
from retailstream.storage import materialize

SEED = 7
RFM_COLUMNS = ("recency_days", "order_count", "amount")


def segment_buyers(
    spark: SparkSession,
    data_dir: str,
    as_of: str = AS_OF,
    num_segments: int = 5,
    report: str | None = None,
) -> DataFrame:
    """Cluster buyers with k-means on their RFM features and report each segment's centroid.

    Order counts and amounts are long-tailed, so they are log-transformed. All three features are then standardised.
    """
    orders_by_buyer = Shop(spark, data_dir).buyer_headers().groupBy("user_id")
    buyers = orders_by_buyer.agg(
        F.datediff(F.lit(as_of).cast("date"), F.max("create_time").cast("date")).alias(
            "recency_days"
        ),
        F.count("*").alias("order_count"),
        total("final_total_amount").alias("amount"),
    )
    buyers = materialize(cast_decimals_to_double(buyers))
    features = F.array(
        "recency_days",
        F.log1p("order_count"),
        F.log1p(F.greatest("amount", F.lit(0.0))),
    )
    segmented = _assign_segments(buyers.withColumn("point", features), num_segments)

    centroid = F.array(
        *(F.avg(F.col("point")[axis]) for axis in range(len(RFM_COLUMNS)))
    )
    means = (F.avg(name).alias(f"mean_{name}") for name in RFM_COLUMNS)
    summary = segmented.groupBy("segment").agg(
        F.count("*").alias("buyers"), centroid.alias("centre"), *means
    )
    write_report(summary, "buyer_segments", report)
    return segmented.select("user_id", *RFM_COLUMNS, "segment")


def _assign_segments(buyers: DataFrame, num_segments: int) -> DataFrame:
    """Add a ``segment`` column by clustering the feature arrays in ``point``."""
    distinct_points = sorted(
        point for (point,) in buyers.select("point").distinct().take(num_segments + 1)
    )
    if len(distinct_points) <= num_segments:
        # k-means needs more distinct points than clusters, so assign each point its own segment.
        position = F.array_position(
            F.lit(distinct_points).cast("array<array<double>>"), F.col("point")
        )
        return buyers.withColumn("segment", (position - 1).cast("int"))
    vectors = buyers.withColumn("vector", array_to_vector("point"))
    scaled = (
        StandardScaler(inputCol="vector", outputCol="features", withMean=True)
        .fit(vectors)
        .transform(vectors)
    )
    return (
        KMeans(k=num_segments, seed=SEED, predictionCol="segment")
        .fit(scaled)
        .transform(scaled)
    )
