"""Evaluate the models on held-out data and check for data leakage."""

import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from retailstream.defaults import MODEL_CUTOFF
from retailstream.models.forecast import forecast_hourly_orders
from retailstream.models.recommendations import recommend_skus
from retailstream.models.repeat_purchase import score_repeat_purchases
from retailstream.models.segments import segment_buyers
from tests.compare import query
from tests.feeds import header, line, write_feeds

CUTOFF = datetime.fromisoformat(MODEL_CUTOFF)


@pytest.fixture(scope="module")
def past_dir(sample_dir, tmp_path_factory):
    """Return a directory of sample tables that excludes orders and user versions at or after the cutoff."""
    names = ("order_info", "order_detail", "user_info", "user_status")
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in names
    }
    holdout_ids = {
        order_id
        for (order_id,) in query(
            sample_dir, f"SELECT id FROM $orders WHERE create_time >= '{CUTOFF}'"
        )
    }
    tables["order_info"] = [
        row for row in tables["order_info"] if row["id"] not in holdout_ids
    ]
    tables["user_info"] = [
        row for row in tables["user_info"] if row["arrived_at"] < CUTOFF
    ]
    return write_feeds(tmp_path_factory.mktemp("past"), **tables)


def to_sorted_pandas(df, *sort_cols):
    return pd.DataFrame(df.collect(), columns=df.columns).sort_values(
        list(sort_cols), ignore_index=True
    )


def read_report(report_dir: Path):
    return [
        json.loads(text)
        for part in report_dir.glob("*.json")
        for text in part.read_text().splitlines()
    ]


def test_repeat_purchase_scores(spark, sample_dir, past_dir, tmp_path):
    scores = to_sorted_pandas(
        score_repeat_purchases(spark, sample_dir, report=str(tmp_path)), "user_id"
    )
    expected_sql = f"""
        SELECT user_id, count(*) FILTER (create_time < '{CUTOFF}') AS past_orders,
               bool_or(create_time >= '{CUTOFF}' AND create_time < TIMESTAMP '{CUTOFF}' + INTERVAL 7 DAY)
        FROM $orders WHERE user_id IS NOT NULL AND create_time IS NOT NULL GROUP BY 1 HAVING past_orders > 0 ORDER BY 1
    """
    assert list(
        scores.drop(columns="score").itertuples(index=False, name=None)
    ) == query(sample_dir, expected_sql)
    assert scores.score.between(0, 1).all()

    num_positives = scores.ordered_again.sum()
    auc = (
        scores.score.rank()[scores.ordered_again].mean() - (num_positives + 1) / 2
    ) / (len(scores) - num_positives)
    assert auc >= 0.6
    assert read_report(tmp_path)[0]["area_under_roc"] == pytest.approx(auc, abs=0.005)
    assert np.allclose(
        to_sorted_pandas(score_repeat_purchases(spark, past_dir), "user_id").score,
        scores.score,
    )


def test_recommendations_outperform_popularity_baseline(
    spark, sample_dir, past_dir, tmp_path
):
    history, holdout = defaultdict(set), set()
    purchases_sql = f"""
        SELECT user_id, sku_id, o.create_time < '{CUTOFF}' AS is_history FROM $lines l JOIN $orders o ON o.id = order_id
        WHERE user_id IS NOT NULL AND sku_id IS NOT NULL AND is_history IS NOT NULL
    """
    for user, sku, is_history in query(sample_dir, purchases_sql):
        if is_history:
            history[user].add(sku)
        else:
            holdout.add((user, sku))
    buyer_counts = Counter(sku for skus in history.values() for sku in skus)
    popular_skus = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    baseline = {
        (user, sku)
        for user, seen in history.items()
        for sku in [s for s in popular_skus if s not in seen][:10]
    }

    recommendations = to_sorted_pandas(
        recommend_skus(spark, sample_dir, report=str(tmp_path)), "user_id", "place"
    )
    assert set(recommendations.user_id) == set(history)
    for user, user_recs in recommendations.groupby("user_id"):
        assert (
            list(user_recs.place) == list(range(1, 11))
            and user_recs.score.is_monotonic_decreasing
        )
        assert len(set(user_recs.sku_id) & (buyer_counts.keys() - history[user])) == 10
    hits = len(set(zip(recommendations.user_id, recommendations.sku_id)) & holdout)
    assert hits >= 1.2 * len(baseline & holdout)
    (report,) = read_report(tmp_path)
    assert (report["hits"], report["baseline_hits"]) == (hits, len(baseline & holdout))
    assert to_sorted_pandas(recommend_skus(spark, past_dir), "user_id", "place").equals(
        recommendations
    )


def test_recommendations_avoid_broadcast_even_for_small_files(
    spark, tmp_path, configure
):
    orders = [header(user, user, user_id=user) for user in range(20)]
    lines = [line(user, user, user, sku_id=user % 4) for user in range(20)]
    data_dir = write_feeds(tmp_path, order_info=orders, order_detail=lines)
    configure("spark.sql.maxBroadcastTableSize", 1)
    recommendations = (
        recommend_skus(spark, data_dir).select("user_id", "sku_id").collect()
    )
    assert sorted(recommendations) == [
        (user, sku) for user in range(20) for sku in range(4) if sku != user % 4
    ]


def test_forecast_outperforms_seasonal_naive_baseline(
    spark, sample_dir, past_dir, tmp_path
):
    forecast = to_sorted_pandas(
        forecast_hourly_orders(spark, sample_dir, report=str(tmp_path)), "hour_start"
    )
    hourly_counts_sql = (
        "SELECT date_trunc('hour', create_time), count(*) FROM $orders GROUP BY 1"
    )
    counts = Counter(dict(query(sample_dir, hourly_counts_sql)))
    assert list(forecast.hour_start) == list(
        pd.date_range(CUTOFF, periods=168, freq="h")
    )
    assert list(forecast.actual_orders) == [
        counts[hour] for hour in forecast.hour_start
    ]
    assert list(forecast.last_week_orders) == [
        counts[hour - pd.Timedelta(days=7)] for hour in forecast.hour_start
    ]

    mae = (forecast.forecast_orders - forecast.actual_orders).abs().mean()
    assert (forecast.forecast_orders >= 0).all()
    assert (
        mae <= 0.8 * (forecast.last_week_orders - forecast.actual_orders).abs().mean()
    )
    assert read_report(tmp_path)[0]["forecast_error"] == pytest.approx(mae)
    forecast_without_holdout = to_sorted_pandas(
        forecast_hourly_orders(spark, past_dir), "hour_start"
    )
    assert np.allclose(
        forecast_without_holdout.forecast_orders, forecast.forecast_orders
    )


def test_forecast_ignores_orders_with_outlier_dates(spark, sample_dir, tmp_path):
    orders = pq.read_table(f"{sample_dir}/order_info.parquet").to_pylist()
    outlier_dates = [
        datetime(1, 1, 1),
        datetime(1970, 1, 1),
        datetime(2024, 3, 18),
        datetime(9999, 12, 31),
    ] * 90
    outliers = [
        header(-i, -i, create_time=create_time)
        for i, create_time in enumerate(outlier_dates)
    ]
    forecast = to_sorted_pandas(
        forecast_hourly_orders(
            spark, write_feeds(tmp_path, order_info=orders + outliers)
        ),
        "hour_start",
    )
    baseline = to_sorted_pandas(forecast_hourly_orders(spark, sample_dir), "hour_start")
    assert np.allclose(forecast.forecast_orders, baseline.forecast_orders)


def test_forecast_trains_on_history_before_long_gap(spark, sample_dir, tmp_path):
    orders = pq.read_table(f"{sample_dir}/order_info.parquet").to_pylist()
    for order in orders:
        if order["create_time"] and order["create_time"] < datetime(2025, 3, 23):
            order["create_time"] -= timedelta(weeks=3)
    errors_with_gap, baseline_errors = (
        to_sorted_pandas(forecast_hourly_orders(spark, data_dir), "hour_start").eval(
            "abs(forecast_orders - actual_orders)"
        )
        for data_dir in (write_feeds(tmp_path, order_info=orders), sample_dir)
    )
    assert errors_with_gap.mean() < 1.1 * baseline_errors.mean()


def test_forecast_tracks_exponential_growth(spark, tmp_path):
    ages = [
        hours for hours in range(1, 673) for _ in range(round(40 / 2 ** (hours / 168)))
    ]
    orders = [
        header(n, n, create_time=datetime(2025, 3, 24) - timedelta(hours=age))
        for n, age in enumerate(ages)
    ]
    forecast = to_sorted_pandas(
        forecast_hourly_orders(spark, write_feeds(tmp_path, order_info=orders)),
        "hour_start",
    )
    assert np.allclose(
        forecast.forecast_orders, 40 * 2 ** (np.arange(168) / 168), rtol=0.05
    )


def test_segments_have_low_within_cluster_variance(spark, sample_dir, tmp_path):
    buyers = to_sorted_pandas(
        segment_buyers(spark, sample_dir, report=str(tmp_path)), "user_id"
    )
    expected_sql = """
        SELECT user_id, DATE '2025-03-31' - max(create_time)::DATE, count(*),
               coalesce(sum(final_total_amount), 0)::DOUBLE
        FROM $orders WHERE user_id IS NOT NULL AND create_time IS NOT NULL GROUP BY 1 ORDER BY 1
    """
    assert list(
        buyers.drop(columns="segment").itertuples(index=False, name=None)
    ) == query(sample_dir, expected_sql)

    features = pd.concat(
        [buyers.recency_days, np.log1p(buyers.order_count), np.log1p(buyers.amount)],
        axis=1,
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(buyers.segment).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.35 * (features**2).to_numpy().sum()
    assert sorted(set(buyers.segment)) == [0, 1, 2, 3, 4]
    assert {row["segment"]: row["buyers"] for row in read_report(tmp_path)} == Counter(
        buyers.segment
    )


def test_models_handle_single_order(spark, tmp_path):
    write_feeds(tmp_path, user_info=[], user_status=[])
    data_dir = write_feeds(
        tmp_path, order_info=[header(0, 1)], order_detail=[line(0, 1, 1)]
    )
    assert score_repeat_purchases(spark, data_dir).collect() == [(1, 1, False, 0.5)]
    assert recommend_skus(spark, data_dir).collect() == []
    assert segment_buyers(spark, data_dir).collect() == [(1, 13, 1, 10.0, 0)]
    assert all(
        0 <= row.forecast_orders <= 1
        for row in forecast_hourly_orders(spark, data_dir).collect()
    )
