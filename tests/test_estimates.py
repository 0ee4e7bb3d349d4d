"""Tests that compare sketch-based estimates with exact results."""

from collections import defaultdict

import pytest

from retailstream.plans import estimates
from tests.compare import query


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_counts_close(result, exact):
    """Assert that rows of (*key, estimated count, exact metric) match, allowing a tolerance on the count only."""
    actual = {tuple(row[:-2]): row[-2:] for row in result.collect()}
    assert actual.keys() == {row[:-2] for row in exact}
    for *key, count, exact_metric in exact:
        assert actual[tuple(key)] == (
            pytest.approx(count, rel=0.05, abs=2),
            exact_metric,
        )


def assert_ranks_close(result, quantiles, exact):
    values_by_key = defaultdict(list)
    for *key, value in exact:
        values_by_key[tuple(key)].append(value)
    rows = result.collect()
    assert len(rows) == len(values_by_key)
    for *key, count, low, middle, high in rows:
        group = values_by_key[tuple(key)]
        assert count == len(group) and low <= middle <= high
        for quantile, estimate in zip(quantiles, (low, middle, high)):
            assert estimate in group
            assert (
                sum(value <= estimate for value in group)
                >= (quantile - 0.005) * count - 1
            )
            assert (
                sum(value < estimate for value in group)
                <= (quantile + 0.005) * count + 1
            )


def test_devices_by_channel(spark, data_dir):
    exact = query(
        data_dir,
        "SELECT log_date, ch, count(DISTINCT mid), count(*) FROM $startups GROUP BY ALL",
    )
    assert_counts_close(estimates.devices_by_channel(spark, data_dir), exact)


def test_weekly_devices(spark, data_dir):
    exact = query(
        data_dir,
        """
        WITH weekly AS (SELECT *, strftime(date_trunc('week', day), '%Y-%m-%d') AS week_start FROM $startups)
        SELECT week_start, 'area', ar, count(DISTINCT mid), count(DISTINCT day) FROM weekly GROUP BY ALL
        UNION ALL SELECT week_start, 'all', NULL, count(DISTINCT mid), count(DISTINCT day) FROM weekly GROUP BY ALL
        """,
    )
    assert_counts_close(estimates.weekly_devices(spark, data_dir), exact)


def test_order_amount_quantiles(spark, data_dir):
    amounts_sql = "SELECT province_id, final_total_amount::DOUBLE AS paid FROM $orders WHERE paid IS NOT NULL"
    exact = query(data_dir, amounts_sql)
    assert_ranks_close(
        estimates.order_amount_quantiles(spark, data_dir), (0.5, 0.9, 0.99), exact
    )


def test_loading_time_quantiles(spark, data_dir):
    exact = query(
        data_dir,
        "SELECT vc, os, start_info.loading_time AS ms FROM (SELECT DISTINCT * FROM startup_log) WHERE ms IS NOT NULL",
    )
    assert_ranks_close(
        estimates.loading_time_quantiles(spark, data_dir), (0.5, 0.95, 0.99), exact
    )


def test_hot_keys(spark, data_dir):
    actual = estimates.hot_keys(spark, data_dir).collect()
    for key_column, feed in estimates.HOT_KEY_FEEDS.items():
        counts_sql = f"SELECT {key_column}::VARCHAR, count(*) FROM {feed} WHERE {key_column} IS NOT NULL GROUP BY ALL"
        counts = dict(query(data_dir, counts_sql))
        total = sum(counts.values())
        reported = {row.key_value: row for row in actual if row.kind == key_column}
        assert reported.keys() >= {
            key for key, count in counts.items() if count >= 0.01 * total
        }
        for key, row in reported.items():
            assert row.total_rows == total and counts[key] >= 0.005 * total
            assert abs(row.estimated_rows - counts[key]) <= 0.005 * total
