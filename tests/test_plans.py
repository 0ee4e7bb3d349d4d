"""Check each batch plan against its expected SQL."""

import pytest

from retailstream.catalog import discover_entry_points
from retailstream.expected import load_expected_sql, has_expected_sql
from retailstream.operators.ordered import SLICE_ROWS_SETTING
from tests.compare import assert_matches_sql
from tests.feeds import at, write_feeds

PLANS = {
    name: plan
    for name, plan in discover_entry_points("plans").items()
    if has_expected_sql(plan)
}
SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.mark.parametrize("name", PLANS)
def test_plan_on_sample_tables(spark, sample_dir, name, capsys):
    result_df = PLANS[name](spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, load_expected_sql(PLANS[name]))
    result_df.explain()
    physical_plan = capsys.readouterr().out
    assert not [operator for operator in SLOW_OPERATORS if operator in physical_plan]


@pytest.mark.parametrize("name", PLANS)
def test_plan_on_messy_tables_with_hot_keys_sliced(spark, messy_dir, configure, name):
    configure(SLICE_ROWS_SETTING, 7)
    assert_matches_sql(
        PLANS[name](spark, messy_dir), messy_dir, load_expected_sql(PLANS[name])
    )


def test_date_range_backfill_matches_filtered_full_backfill(spark, sample_dir):
    backfill = PLANS["backfill_order_wide"]
    result_df = backfill(
        spark, sample_dir, first_day="2025-03-17", last_day="2025-03-18"
    )
    expected_sql = f"FROM ({load_expected_sql(backfill)}) WHERE create_date IN ('2025-03-17', '2025-03-18')"
    assert_matches_sql(result_df, sample_dir, expected_sql)


def test_cdc_price_preserves_precision(spark, tmp_path):
    change = at(
        0,
        payload='{"table":"sku_info","type":"insert","data":{"id":1,"price":"19.995"}}',
    )
    assert (
        PLANS["sku_dimension_from_changes"](
            spark, write_feeds(tmp_path, cdc_feed=[change])
        )
        .first()
        .price
        == 19.995
    )
