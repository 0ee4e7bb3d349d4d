"""Repeat purchase propensity model."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstream.defaults import MODEL_CUTOFF
from retailstream.functions.money import coalesce_zero, total
from retailstream.functions.times import timestamp_literal
from retailstream.models.reports import write_report
from retailstream.operators.versions import last_per_key
from retailstream.plans.shop import Shop
from retailstream.storage import cached, materialize

REGULARISATION = 0.01
MAX_ITERATIONS = 25


def score_repeat_purchases(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = MODEL_CUTOFF,
    horizon_days: int = 7,
    report: str | None = None,
) -> DataFrame:
    """Score each buyer with the probability of ordering again within ``horizon_days`` of the ``cutoff``.

    The model is trained on features from one horizon earlier, so all training labels are known by the cutoff. The
    report gives the area under the ROC curve for the holdout period after the cutoff.
    """
    shop = Shop(spark, data_dir)
    horizon = timedelta(days=horizon_days)
    cutoff_time = datetime.fromisoformat(cutoff)
    with cached(
        _build_buyer_features(shop, cutoff_time - horizon, horizon)
    ) as training:
        predictions = _fit_and_score(
            training, _build_buyer_features(shop, cutoff_time, horizon)
        )
        scores = materialize(
            predictions.select("user_id", "past_orders", "ordered_again", "score")
        )

    scores_and_labels = scores.select(
        "score", F.col("ordered_again").cast("double").alias("label")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
        scores_and_labels
    )
    counts = scores.agg(
        F.count("*").alias("buyers"), F.count_if("ordered_again").alias("ordered_again")
    )
    write_report(
        counts.withColumn("area_under_roc", F.lit(auc)), "repeat_purchase", report
    )
    return scores


def _build_buyer_features(shop: Shop, as_of: datetime, horizon: timedelta) -> DataFrame:
    """Build point-in-time ``features`` and the ``ordered_again`` label for buyers with an order before ``as_of``."""
    as_of_ts = timestamp_literal(str(as_of))
    create_time = F.col("create_time")
    is_history = create_time < as_of_ts
    history = (
        shop.buyer_headers()
        .where(create_time < timestamp_literal(str(as_of + horizon)))
        .groupBy("user_id")
        .agg(
            F.count_if(is_history).alias("past_orders"),
            F.count_if(
                is_history & (create_time >= timestamp_literal(str(as_of - horizon)))
            ).alias("recent_orders"),
            F.datediff(
                as_of_ts.cast("date"),
                F.max(F.when(is_history, create_time.cast("date"))),
            ).alias("idle_days"),
            total(F.when(is_history, F.col("final_total_amount"))).alias("spent"),
            F.bool_or(~is_history).alias("ordered_again"),
        )
        .where(F.col("past_orders") > 0)
    )
    users = last_per_key(
        shop.feed("user_info").where(F.col("arrived_at") < as_of_ts), "id"
    )
    levels = users.select(
        F.col("id").alias("user_id"), F.col("user_level").try_cast("int").alias("level")
    )
    status_flags = shop.feed("user_status").select("user_id", F.lit(1).alias("listed"))

    feature_cols = [
        "past_orders",
        "recent_orders",
        "idle_days",
        F.col("spent") / F.col("past_orders"),
        "level",
        "listed",
    ]
    features = F.array(
        *(
            F.log1p(F.greatest(coalesce_zero(feature), F.lit(0)))
            for feature in feature_cols
        )
    )
    buyers = history.join(levels, "user_id", "left").join(
        status_flags, "user_id", "left"
    )
    return buyers.select(
        "user_id",
        "past_orders",
        "ordered_again",
        array_to_vector(features).alias("features"),
    )


def _fit_and_score(training: DataFrame, buyers: DataFrame) -> DataFrame:
    num_examples, num_positives = training.agg(
        F.count("*"), F.count_if("ordered_again")
    ).first()
    if num_positives in (0, num_examples):
        # A classifier needs both classes, so fall back to the Laplace-smoothed positive rate.
        return buyers.withColumn(
            "score", F.lit((num_positives + 1) / (num_examples + 2))
        )
    labelled = training.withColumn("label", F.col("ordered_again").cast("double"))
    model = LogisticRegression(regParam=REGULARISATION, maxIter=MAX_ITERATIONS).fit(
        labelled
    )
    return model.transform(buyers).withColumn(
        "score", vector_to_array("probability")[1]
    )
