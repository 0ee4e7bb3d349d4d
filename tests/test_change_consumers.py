"""Tests for jobs that apply CDC updates and deletes, using hand-computed expected results."""

import pytest
from pyspark.errors import StreamingQueryException

from retailstream.sources.database import connect
from retailstream.streaming.dimension_database import DatabaseLoader
from retailstream.streaming.job import JobContext
from retailstream.streaming.statuses import keep_totals_by_status
from tests.feeds import change_message, write_feeds


def order(
    seconds: int,
    change_type: str,
    order_id: int,
    status: str | None,
    paid: str = "0.105",
) -> dict:
    values = {
        "order_status": status,
        "final_total_amount": paid,
        "create_time": "2025-03-18T12",
    }
    return change_message(seconds, "order_info", change_type, id=order_id, **values)


def test_status_totals_retract_previous_values_and_ignore_stale_changes(
    spark, tmp_path
):
    def apply_changes(*changes: dict) -> set:
        data_dir = write_feeds(tmp_path, cdc_feed=list(changes))
        return set(
            keep_totals_by_status(spark, data_dir, str(tmp_path / "output")).collect()
        )

    assert apply_changes(
        order(1, "insert", 1, "unpaid"), order(2, "INSERT", 2, "unpaid")
    ) == {("2025-03-18", "unpaid", 2, 0.21)}
    expected = {("2025-03-18", "paid", 1, 7.0), (None, None, 1, 0.0)}
    malformed_order = change_message(
        7, "order_info", id="3", create_time="2025-03-18", final_total_amount="n/a"
    )
    assert (
        apply_changes(
            order(5, "update", 1, "paid", "7"),
            order(6, "delete", 2, "unpaid"),
            malformed_order,
        )
        == expected
    )
    assert (
        apply_changes(order(3, "update", 1, "cancelled"), order(4, "update", 2, "paid"))
        == expected
    )


def test_database_loader_upserts_latest_records_then_commits_offsets(spark, tmp_path):
    first_batch = [
        change_message(1, "spu_info", id=1, spu_name="Lamp"),
        change_message(2, "base_category3", id=1, name="Light"),
        change_message(3, "base_trademark", tm_id=1, tm_name="Acme"),
        change_message(
            4, "sku_info", id=1, spu_id=1, category3_id=1, tm_id=1, price="19.995"
        ),
        change_message(6, "user_info", id=1, gender="F", birthday="2000-01-01"),
    ]
    second_batch = [
        change_message(5, "user_info", "update", partition=1, id=1, gender="M"),
        change_message(7, "base_trademark", "update", tm_id=1, tm_name="Zed"),
        change_message(8, "user_info", "delete", id=1),
        change_message(0, "user_info", id=2),
    ]
    with connect(spark) as database:

        def make_loader() -> DatabaseLoader:
            return DatabaseLoader(JobContext(spark), str(tmp_path), database)

        def fail_load(changes: dict) -> None:
            raise OSError("made up for the test")

        write_feeds(tmp_path, cdc_feed=first_batch)
        failing_loader = make_loader()
        failing_loader.tables.load = fail_load
        with pytest.raises(StreamingQueryException):
            failing_loader.run()
        assert failing_loader.offsets.read() == {}

        make_loader().run()
        write_feeds(tmp_path, cdc_feed=second_batch)
        restarted_loader = make_loader()
        restarted_loader.run()
        assert restarted_loader.offsets.read() == {
            ("db_object", 0): 8_000_001,
            ("db_object", 1): 5_000_001,
        }
        users = restarted_loader.tables.read("user_info").select(
            "id", "gender_name", "age_group"
        )
        assert users.collect() == [(1, "女", "21岁到 30 岁")]
        skus = restarted_loader.tables.read("sku_info").selectExpr(
            "double(price)", "spu_name", "category3_name", "tm_name"
        )
        assert skus.collect() == [(19.995, "Lamp", "Light", "Zed")]
