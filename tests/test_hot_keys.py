"""Tests for data skew: a hot key holding a third of all rows must not be processed by a single task."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from retailstream.operators.joins import join_first_match, join_dimension
from retailstream.operators.ordered import (
    SLICE_ROWS_SETTING,
    OrderedGroups,
    running_max,
    running_min,
    running_sum,
)
from retailstream.operators.versions import first_per_key, last_per_key
from retailstream.plans import activity, dashboard
from retailstream.plans.shop import Shop
from tests.feeds import NOON, header, line, write_feeds


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 1000)
    return spark.range(30_000, numPartitions=8).select(
        F.col("id").alias("seq"), key.alias("key")
    )


def get_query_plan(df, capsys, mode="simple"):
    df.explain(mode)
    return capsys.readouterr().out


def test_first_per_key_partially_deduplicates_before_shuffle(skewed, capsys):
    plan = get_query_plan(first_per_key(skewed, "key"), capsys)
    assert "row_number(), 1, Partial" in plan[plan.index("Exchange") :]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_uses_skew_join_when_dimension_is_too_large_to_broadcast(
    skewed, configure, capsys, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    dimension = last_per_key(skewed, "key").withColumnRenamed("seq", "version")
    joined = (
        join_dimension(skewed, dimension, "key", how).groupBy("key").agg(F.sum("seq"))
    )
    joined.collect()
    assert "skew=true" in get_query_plan(joined, capsys)


def test_hot_groups_are_sliced_and_match_unsliced_results(skewed, configure):
    def compute_running_aggregates():
        value = F.when(F.col("seq") % 5 > 0, F.hash("seq") % 100)
        groups = OrderedGroups.of(skewed, "key", ["seq"]).preceding(
            sum=running_sum(value), max=running_max(value)
        )
        return groups.following(min=running_min(F.col("sum")))

    unsliced_groups = compute_running_aggregates()
    configure(SLICE_ROWS_SETTING, 500)
    sliced_groups = compute_running_aggregates()

    assert unsliced_groups.sliced is None
    slice_counts = sliced_groups.sliced.groupBy("key", "_slice").count().collect()
    assert {row.key for row in slice_counts} == {7, None}
    assert max(row["count"] for row in slice_counts) <= 500
    assert sorted(sliced_groups.rows().collect()) == sorted(
        unsliced_groups.rows().collect()
    )


@pytest.mark.parametrize("slice_rows", [50, 50_000])
def test_join_first_match_agrees_with_range_join_for_any_arrival_order(
    spark, configure, slice_rows
):
    configure(SLICE_ROWS_SETTING, slice_rows)
    rng = random.Random(1)
    schema = "seq long, key long, arrived_at timestamp_ntz"
    left, right = (
        [
            (
                n,
                rng.choice([1, 1, None, rng.randrange(9)]),
                NOON + timedelta(seconds=rng.randrange(300)),
            )
            for n in seqs
        ]
        for seqs in (range(600), range(150))
    )
    expected = {
        seq: min(
            (
                s
                for s, k, t in right
                if key == k is not None and abs(t - time).seconds <= 5
            ),
            default=None,
        )
        for seq, key, time in left
    }
    joined = join_first_match(
        spark.createDataFrame(left, schema),
        spark.createDataFrame(right, schema),
        "key",
        5,
    )
    assert sorted(joined.select("seq", "partner.seq").collect()) == sorted(
        expected.items()
    )


@pytest.mark.parametrize(
    "panel", ["headline_figures", "hourly_comparison", "top_trademarks", "buyer_shares"]
)
def test_panel_pushes_down_time_filter_to_order_scan(spark, sample_dir, capsys, panel):
    plan = get_query_plan(
        getattr(dashboard, panel)(spark, sample_dir), capsys, "formatted"
    )
    assert (
        "GreaterThanOrEqual(create_time,2025-03-1" in plan
        or "GreaterThanOrEqual(arrived_at,2025-03-10" in plan
    )


def test_panel_ignores_redeliveries_with_different_date_or_order_id(spark, tmp_path):
    orders = [
        header(0, 1, create_time=NOON - timedelta(days=5)),
        header(1, 1),
        header(2, 2, paid="7"),
        header(3, 3),
    ]
    lines = [line(0, 10, 1), line(2, 20, 2), line(3, 30, 9), line(4, 30, 3)]
    data_dir = write_feeds(
        tmp_path, order_info=orders, order_detail=lines, startup_log=[]
    )
    assert (
        dashboard.headline_figures(spark, data_dir)
        .where("id = 'order_amount'")
        .first()
        .value
        == 7
    )


def test_scans_prune_columns_and_push_down_date_filters(spark, sample_dir, capsys):
    assert "sku_name" not in get_query_plan(
        Shop(spark, sample_dir).line_totals(), capsys, "formatted"
    )
    retention_plan = get_query_plan(
        activity.device_retention(spark, sample_dir), capsys, "formatted"
    )
    assert "ReadSchema: struct<mid:string,ts:bigint>" in retention_plan
    hourly_plan = get_query_plan(
        dashboard.hourly_comparison(spark, sample_dir, metrics=["dau"]),
        capsys,
        "formatted",
    )
    assert (
        "GreaterThanOrEqual(ts,1742169600000)" in hourly_plan
        and "order_info" not in hourly_plan
    )
