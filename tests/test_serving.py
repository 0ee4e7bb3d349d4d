"""Tests for dashboard panels served from stored tables, using hand-computed expected values."""

import pytest

from retailstream.plans.search import stored_search_screen
from retailstream.storage import Folder
from retailstream.streaming.serving import overview_panels, trademark_chart
from retailstream.streaming.trademarks import TrademarkLedger
from tests.compare import query
from tests.feeds import change_message, write_feeds

SECONDS_PER_DAY = 86_400


def sale(seconds: int, order_id: int, create_time: str) -> list[dict]:
    """Build CDC messages for an order (original total 20, final total 18) and only one of its lines."""
    totals = {"original_total_amount": 20, "final_total_amount": 18}
    return [
        change_message(
            seconds,
            "order_info",
            id=order_id,
            user_id=1,
            province_id=1,
            create_time=create_time,
            **totals,
        ),
        change_message(
            seconds + 1,
            "order_detail",
            id=order_id,
            order_id=order_id,
            sku_id=1,
            order_price=5,
            sku_num=2,
        ),
    ]


def test_stored_sales_reflect_sku_updates_and_are_served_without_feeds(spark, tmp_path):
    output = str(tmp_path / "warehouse")
    dimensions = [
        change_message(0, "user_info", id=1),
        change_message(1, "base_province", id=1, name="North"),
        change_message(2, "base_province", id=2, name="South"),
        change_message(3, "base_trademark", tm_id=1, tm_name="Acme"),
        change_message(4, "sku_info", id=1, tm_id=1),
    ]
    sales = sale(10, 1, "2025-03-18T12") + sale(
        SECONDS_PER_DAY, 2, "2025-03-19 12:00:00"
    )
    data_dir = write_feeds(tmp_path, app_log=[], cdc_feed=dimensions + sales)
    expected_metrics = {
        ("totals", "dau", None, 0),
        ("totals", "new_mid", None, 0),
        ("totals", "order_amount", None, 18),
        ("map", "1", "North", 4),
        ("map", "2", "South", 0),
    }
    assert set(overview_panels(spark, data_dir, output).collect()) == expected_metrics
    assert trademark_chart(spark, "nowhere", output, update=False).collect() == [
        (1, 1, "Acme", 9, 1)
    ]

    write_feeds(
        tmp_path,
        cdc_feed=[
            change_message(2 * SECONDS_PER_DAY, "sku_info", "update", id=1, tm_id=2)
        ],
    )
    assert trademark_chart(spark, data_dir, output).collect() == [(1, 2, None, 9, 1)]
    assert (
        set(overview_panels(spark, "nowhere", output, update=False).collect())
        == expected_metrics
    )
    files = (
        TrademarkLedger(Folder(spark, output))
        .amounts("2025-03-10", "2025-03-18 20:00:00")
        .inputFiles()
    )
    assert files and all("stat_date=2025-03-18" in file for file in files)


def test_overview_panels_rejects_missing_warehouse(spark, tmp_path):
    with pytest.raises(ValueError, match="warehouse"):
        overview_panels(spark, "nowhere", str(tmp_path / "missing"), update=False)


def test_search_page_matches_slice_of_full_results(spark, messy_dir, tmp_path):
    search_params = {"table": str(tmp_path / "details"), "keyword": "", "size": 3}
    all_rows = sorted(stored_search_screen(spark, messy_dir, **search_params).collect())
    rows_with_sku_name = query(
        messy_dir, "FROM $sale_details WHERE dt = '2025-03-18' AND sku_name IS NOT NULL"
    )
    assert len(all_rows) == len(rows_with_sku_name) > 6
    assert (
        sorted(
            stored_search_screen(spark, "nowhere", page=2, **search_params).collect()
        )
        == all_rows[3:6]
    )
    assert stored_search_screen(
        spark, "nowhere", day="2030-01-01", **search_params
    ).isEmpty()
