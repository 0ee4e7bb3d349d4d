import numpy as np
import pytest
from pyspark.sql import functions as F

from retailstream.llm.boosting import BoostingConfig
from retailstream.llm.frames import bounded_sample


def examples(seed, count=3000):
    features = np.random.default_rng(seed).random((count, 3))
    return features, (
        features[:, 0] + 0.3 * np.sin(12 * features[:, 0]) > features[:, 1]
    ).astype(float)


def test_learns_nonlinear_decision_boundary():
    model, (test_features, labels) = BoostingConfig().fit(*examples(1)), examples(2)
    assert np.mean((model.probability(test_features) > 0.5) == labels) > 0.96


def test_enforces_monotonic_constraints():
    def compute_score_deltas(model, feature_index):
        grid = np.repeat(examples(3, 40)[0][:, None], 200, axis=1)
        grid[:, :, feature_index] = np.linspace(0, 1, 200)
        return np.diff(model.log_odds(grid.reshape(-1, 3)).reshape(40, 200))

    unconstrained = BoostingConfig().fit(*examples(1))
    constrained = BoostingConfig().fit(*examples(1), [1, -1, 0])
    assert compute_score_deltas(unconstrained, 0).min() < -0.1
    assert (
        compute_score_deltas(constrained, 0).min() > -1e-12
        and compute_score_deltas(constrained, 0).max() > 0.1
    )
    assert (
        compute_score_deltas(constrained, 1).max() < 1e-12
        and compute_score_deltas(constrained, 1).min() < -0.1
    )


def test_single_class_or_empty_training_set_gives_constant_score():
    features, _ = examples(4, 50)
    assert BoostingConfig().fit(features, np.ones(50)).probability(features).min() > 0.9
    assert set(
        BoostingConfig().fit(features[:0], np.ones(0)).probability(features)
    ) == {0.5}


def test_column_expression_scores_match_numpy_scores(spark):
    model, (features, _) = BoostingConfig(trees=8).fit(*examples(1)), examples(5, 100)
    features_df = spark.createDataFrame(
        features.tolist(), "a double, b double, c double"
    )
    scores = features_df.select(
        model.probability_column([F.col(name) for name in "abc"])
    ).collect()
    assert [score for (score,) in scores] == pytest.approx(model.probability(features))


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(0, 5000, 1, num_partitions), 100).collect()
        for num_partitions in (1, 7)
    )
    assert first == second and len(first) == 100
