"""SKU recommendations for each buyer."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstream.defaults import MODEL_CUTOFF
from retailstream.functions.money import coalesce_zero
from retailstream.functions.times import timestamp_literal
from retailstream.models.reports import write_report
from retailstream.operators.joins import join_dimension
from retailstream.operators.ordered import OrderedGroups, running_sum
from retailstream.operators.series import top_n_per_key
from retailstream.operators.versions import union_all
from retailstream.plans.shop import Shop
from retailstream.storage import materialize

SEED = 7
ITERATIONS = 8
REGULARISATION = 0.1
CONFIDENCE = 5.0
MIN_PURCHASES_PER_BLOCK = 50_000
POPULARITY_WEIGHT = 0.05
"""Weight of overall popularity (buyers across all segments) in a SKU's score."""

GLOBAL_SEGMENT = -1


def recommend_skus(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = MODEL_CUTOFF,
    top_n: int = 10,
    num_segments: int = 8,
    report: str | None = None,
) -> DataFrame:
    """Recommend SKUs that each buyer has not yet purchased, based on purchases before ``cutoff``.

    Non-negative matrix factorisation assigns buyers to ``num_segments`` taste segments, and the full catalogue is
    ranked once per segment from its buyers' purchases. This scales linearly, unlike scoring every buyer-SKU pair.
    The report counts hits on the holdout purchases for both the model and a popularity baseline.
    """
    shop = Shop(spark, data_dir)
    lines = join_dimension(
        shop.lines().where(F.col("sku_id").isNotNull()),
        _force_shuffle_join(shop.buyer_headers()),
        "order_id",
    )
    is_history = (F.col("create_time") < timestamp_literal(cutoff)).alias("is_history")
    purchases = materialize(lines.select("user_id", "sku_id", is_history).distinct())
    history, holdout = (
        purchases.where(F.col("is_history") == value).drop("is_history")
        for value in (True, False)
    )

    buyers = materialize(_assign_taste_segments(history, num_segments))
    rankings = materialize(_rank_skus(history, buyers, num_segments))
    recommendations = materialize(
        _select_top_unpurchased(buyers, rankings, history, top_n)
    )

    baseline = _select_top_unpurchased(
        buyers.withColumn("taste", F.lit(GLOBAL_SEGMENT)), rankings, history, top_n
    )
    combined = union_all(
        [
            recommendations.withColumn("learned", F.lit(True)),
            baseline.withColumn("learned", F.lit(False)),
        ]
    )
    hits = combined.join(
        _force_shuffle_join(holdout), ["user_id", "sku_id"], "left_semi"
    )
    counts = hits.agg(
        F.count_if("learned").alias("hits"),
        F.count_if(~F.col("learned")).alias("baseline_hits"),
    )
    write_report(counts, "sku_recommendations", report)
    return recommendations


def _assign_taste_segments(history: DataFrame, num_segments: int) -> DataFrame:
    """Return each buyer's purchased SKU count (``bought``) and the index of their largest ALS factor (``taste``)."""
    buyers = history.groupBy("user_id").agg(F.count("*").alias("bought"))
    num_purchases = history.count()
    if not num_purchases:
        return buyers.withColumn("taste", F.lit(GLOBAL_SEGMENT))
    # ALS requires 32-bit ids. Ids whose hashes collide share factors, which adds noise but drops no rows.
    ratings = history.select(F.hash("user_id"), F.hash("sku_id"), F.lit(1.0)).toDF(
        "user", "item", "rating"
    )
    # Every user block exchanges data with every item block, so use only enough blocks to keep the executors busy.
    num_partitions = int(history.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = min(num_purchases // MIN_PURCHASES_PER_BLOCK + 1, num_partitions)
    model = ALS(
        rank=num_segments,
        maxIter=ITERATIONS,
        regParam=REGULARISATION,
        alpha=CONFIDENCE,
        implicitPrefs=True,
        nonnegative=True,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=SEED,
    ).fit(ratings)
    dominant_factor = (F.array_position("features", F.array_max("features")) - 1).cast(
        "int"
    )
    user_segments = model.userFactors.select(
        F.col("id").alias("user"), dominant_factor.alias("taste")
    )
    return (
        buyers.withColumn("user", F.hash("user_id"))
        .join(_force_shuffle_join(user_segments), "user")
        .drop("user")
    )


def _rank_skus(history: DataFrame, buyers: DataFrame, num_segments: int) -> DataFrame:
    """Return every SKU's ``score`` and ``rank`` per segment. ``GLOBAL_SEGMENT`` is ranked by popularity alone."""
    buyer_counts = (
        join_dimension(history, _force_shuffle_join(buyers), "user_id")
        .groupBy("sku_id", "taste")
        .agg(F.count("*").alias("buyers"))
    )
    buyers_by_segment = F.map_from_entries(F.collect_list(F.struct("taste", "buyers")))
    skus = buyer_counts.groupBy("sku_id").agg(
        F.sum("buyers").alias("buyers"), buyers_by_segment.alias("by_taste")
    )
    score = coalesce_zero(
        F.col("by_taste")[F.col("taste")]
    ) + POPULARITY_WEIGHT * F.col("buyers")
    scores = skus.withColumn(
        "taste", F.explode(F.sequence(F.lit(GLOBAL_SEGMENT), F.lit(num_segments - 1)))
    )
    scores = scores.select(
        "taste", "sku_id", score.alias("score"), (-score).alias("shortfall")
    )
    ranked = (
        OrderedGroups.of(scores, "taste", ["shortfall", "sku_id"])
        .preceding(better=running_sum(F.lit(1)))
        .rows()
    )
    return ranked.select(
        "taste", (coalesce_zero("better") + 1).alias("rank"), "sku_id", "score"
    )


def _select_top_unpurchased(
    buyers: DataFrame, rankings: DataFrame, history: DataFrame, top_n: int
) -> DataFrame:
    """Return each buyer's top unpurchased SKUs. These always fall within the segment's top ``bought + top_n``."""
    ranks = F.explode(F.sequence(F.lit(1).cast("long"), F.col("bought") + top_n)).alias(
        "rank"
    )
    candidates = join_dimension(
        buyers.select("user_id", "taste", ranks),
        _force_shuffle_join(rankings),
        ["taste", "rank"],
    )
    unpurchased = candidates.join(
        _force_shuffle_join(history), ["user_id", "sku_id"], "left_anti"
    )
    return top_n_per_key(unpurchased, "user_id", ["rank"], top_n).select(
        "user_id", "place", "sku_id", "score"
    )


def _force_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to ``df`` so that neither side is broadcast through the driver.

    Spark decides to broadcast based on file size, which is misleading here: an id compresses to a byte or two, and
    each buyer row explodes into many candidate rows.
    """
    return df.hint("merge")
