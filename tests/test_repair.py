from datetime import timedelta

from retailstream.plans.repair import repair_order_wide
from tests.feeds import NOON, header, line, write_feeds


def test_repair_upserts_lines_and_rewrites_only_affected_partitions(spark, tmp_path):
    table_dir = tmp_path / "wide"
    table_dir.mkdir()
    orders = [
        header(0, 1, original="120", paid="100"),
        header(1, 2, create_time=NOON - timedelta(days=1)),
        header(2, 3, create_time=None),
    ]
    lines = [
        line(4, 11, 1, "40"),
        line(5, 12, 1, "40"),
        line(6, 20, 2),
        line(7, 90, 9),
        line(8, 91, None),
    ]
    data_dir = write_feeds(tmp_path, order_info=orders, order_detail=lines)
    assert {
        row.action
        for row in repair_order_wide(spark, data_dir, str(table_dir)).collect()
    } == {"added"}
    unaffected_files = set(table_dir.glob("create_date=2025-03-17/*.parquet"))

    # Line 90 is redelivered under an existing order, but deduplication keeps its first delivery.
    write_feeds(
        tmp_path, order_detail=[line(3, 10, 1, "40"), line(9, 30, 3), line(10, 90, 2)]
    )
    assert sorted(repair_order_wide(spark, data_dir, str(table_dir)).collect()) == [
        (10, 1, "2025-03-18", None, 33.33, "added"),
        (11, 1, "2025-03-18", 33.33, 33.33, "kept"),
        (12, 1, "2025-03-18", 33.33, 33.34, "corrected"),
        (20, 2, "2025-03-17", 10.0, 10.0, "kept"),
        (30, 3, None, None, 10.0, "added"),
    ]
    files = set(table_dir.glob("create_date=*/*.parquet"))
    assert unaffected_files and unaffected_files < files

    assert {
        row.action
        for row in repair_order_wide(spark, data_dir, str(table_dir)).collect()
    } == {"kept"}
    assert set(table_dir.glob("create_date=*/*.parquet")) == files
