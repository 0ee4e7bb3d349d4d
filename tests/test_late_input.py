"""Input that comes out of order, after a run to the end, or before its dimensions changes no result."""

import json
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from retailstream.expected import load_expected_sql
from retailstream.sinks import keyed
from retailstream.streaming import amounts, delivery, monitors, orders, warehouse, wide
from retailstream.streaming.job import JobContext, StreamOptions
from tests import messy_shop
from tests.compare import assert_matches_sql
from tests.feeds import CAUGHT_UP, NOON, at, header, line, write_feeds

BUFFERED_JOBS = (
    wide.join_orders_in_window,
    monitors.watch_order_rate,
    monitors.watch_unmatched_rows,
    monitors.watch_order_completion,
    delivery.hold_orders_for_late_users,
)


def run_on_each_delivery(spark, folder, jobs, deliveries):
    """Run each job with default options after every delivery, and compare its last result with its SQL."""

    def check(job):
        own = folder / job.__name__
        for tables in deliveries:
            result = job(spark, write_feeds(own, **tables), str(own / "output"))
        assert_matches_sql(result, own, load_expected_sql(job))

    with ThreadPoolExecutor(len(jobs)) as pool:
        list(pool.map(check, jobs))


def change_message(seconds, table, **data):
    payload = json.dumps({"table": table, "type": "insert", "data": data})
    return at(seconds, topic="db_object", partition_id=0, payload=payload)


def test_a_delivery_far_out_of_order_is_merged_in(spark, tmp_path):
    on_time = {
        "order_info": [header(0, 1, "30", "10"), header(5, 2), header(9000, 9)],
        "order_detail": [
            line(2, 11, 1),
            line(3, 12, 1),
            line(7, 30, 3),
            line(9001, 90, 9),
        ],
        "user_info": [at(9000, id=2)],
    }
    late = {
        "order_info": [header(6, 3)],
        "order_detail": [line(1, 10, 1), line(8, 20, 2)],
        "user_info": [at(4, id=1, user_level="1")],
    }
    later = {
        "order_info": [header(9100, 1, "30", "10")],
        "order_detail": [line(9101, 13, 1, price="0")],
    }
    run_on_each_delivery(spark, tmp_path, BUFFERED_JOBS, [on_time, late, later])


def test_the_joins_give_the_same_rows_if_the_feeds_come_back_to_front(spark, tmp_path):
    feeds = {
        name: list(messy_shop.tables()[name]) for name in ("order_info", "order_detail")
    }
    feeds["order_info"] += [
        header(9e5, 7001),
        header(9e5 + 1, 7002, paid="7"),
        header(9e5 + 2, 7001, paid="99"),
    ]
    feeds["order_detail"] += [
        line(9e5, 7010, 7001),
        line(9e5 + 1, 7010, 7002),
        line(9e5 + 2, 7020, 7002),
    ]
    deliveries = [
        {name: rows[::-1][part::3] for name, rows in feeds.items()} for part in range(3)
    ]
    jobs = [wide.join_orders_patiently, *BUFFERED_JOBS[:3]]
    run_on_each_delivery(spark, tmp_path, jobs, deliveries)


def test_a_run_to_the_end_can_be_resumed(spark, tmp_path):
    feeds = {
        name: messy_shop.tables()[name]
        for name in ("order_info", "order_detail", "user_info")
    }
    halves = [{name: rows[: len(rows) // 2] for name, rows in feeds.items()}]
    halves += [{name: rows[len(rows) // 2 :] for name, rows in feeds.items()}]
    run_on_each_delivery(spark, tmp_path, BUFFERED_JOBS, halves)


def test_the_memory_of_lines_survives_a_run_to_the_end(spark, tmp_path):
    for delivered in (line(0, 1, 1), line(10, 1, 1)):
        data_dir = write_feeds(tmp_path, order_detail=[delivered])
        assert (
            delivery.filter_redelivered_lines(
                spark, data_dir, str(tmp_path / "output")
            ).count()
            == 1
        )


def test_a_line_takes_its_first_pair_wherever_the_batches_end(spark, tmp_path):
    copies = [
        header(0, 3, paid=paid) | {"seq": seq}
        for seq, paid in enumerate(["10", "99", "10"])
    ]
    lines = [line(0, 30, 3), line(1, 10, 1), line(5, 10, 2), line(6, 20, 2)]
    data_dir = write_feeds(
        tmp_path, order_info=[*copies[::-1], header(4, 2, paid="7")], order_detail=lines
    )
    output = str(tmp_path / "output")
    assert (
        wide.join_orders_in_window(spark, data_dir, output, options=CAUGHT_UP).count()
        == 1
    )
    joined = wide.join_orders_in_window(
        spark, write_feeds(tmp_path, order_info=[header(20, 1)]), output
    )
    shares = joined.select("order_detail_id", "order_id", "final_detail_amount")
    assert sorted(shares.collect()) == [(10, 1, 10), (20, 2, 7), (30, 3, 10)]
    assert JobContext(spark, output).broker.read(wide.WIDE_TOPIC).count() == 3


def test_the_chain_waits_for_late_dimensions_and_follows_a_change_of_trademark(
    spark, tmp_path
):
    def order(second, number, user_id, skus):
        totals = {"original_total_amount": 10 * len(skus), "final_total_amount": 10}
        yield change_message(
            second, "order_info", id=number, user_id=user_id, province_id=1, **totals
        )
        for place, sku_id in enumerate(skus, second + 1):
            yield change_message(
                place,
                "order_detail",
                id=place,
                order_id=number,
                sku_id=sku_id,
                order_price=10,
                sku_num=1,
            )

    first = [
        change_message(0, "base_province", id=1),
        change_message(1, "user_info", id=1),
    ]
    first += [
        change_message(2, "sku_info", id=1, tm_id=1),
        change_message(3, "sku_info", id=3, tm_id=3),
    ]
    first += [
        *order(10, 1, 1, [1, 2, 3]),
        *order(20, 2, 2, [1]),
        *order(900, 3, 1, [3]),
    ]
    second = [
        change_message(2000, "sku_info", id=2, tm_id=2),
        change_message(2001, "user_info", id=2),
    ]
    second += [change_message(2002, "sku_info", id=1, tm_id=7)]
    for messages in (first, second):
        data_dir = write_feeds(tmp_path, cdc_feed=messages)
        totals = warehouse.changes_to_trademark_amounts(
            spark, data_dir, str(tmp_path / "output")
        )
    assert sorted(totals.drop("tm_name").collect()) == [
        (2, 1, 3.33),
        (3, 2, 13.34),
        (7, 2, 13.33),
    ]


def test_the_sample_changes_in_two_or_five_parts_give_what_they_give_whole(
    spark, sample_dir, tmp_path
):
    messages = (
        pq.read_table(f"{sample_dir}/cdc_feed.parquet").sort_by("seq").to_pylist()
    )

    def check(parts):
        cuts = pairwise(len(messages) * part // parts for part in range(parts + 1))
        deliveries = [{"cdc_feed": messages[start:end]} for start, end in cuts]
        run_on_each_delivery(
            spark,
            tmp_path / str(parts),
            [warehouse.changes_to_trademark_amounts],
            deliveries,
        )

    with ThreadPoolExecutor(2) as pool:
        list(pool.map(check, (2, 5)))


def test_a_backfill_takes_in_a_late_sku_and_a_line_behind_its_position(spark, tmp_path):
    first = {
        "order_info": [header(0, 1, "30", "10")],
        "order_detail": [
            line(10 * sku_id, sku_id, 1, sku_id=sku_id) for sku_id in (1, 2, 3)
        ],
        "sku_info": [at(0, id=1, tm_id=1), at(1, id=3, tm_id=3)],
        "base_trademark": [],
    }
    deliveries = [
        first,
        {"sku_info": [at(99, id=2, tm_id=2)]},
        {},
        {"order_detail": [line(5, 4, 1, price="0")]},
    ]
    run_on_each_delivery(
        spark, tmp_path, [amounts.backfill_trademark_amounts], deliveries
    )


@pytest.mark.parametrize("small_table_bytes", [0, keyed.SMALL_TABLE_BYTES])
def test_a_renamed_trademark_shows_on_every_day_of_the_leaderboard(
    spark, tmp_path, monkeypatch, small_table_bytes
):
    monkeypatch.setattr(keyed, "SMALL_TABLE_BYTES", small_table_bytes)
    write_feeds(tmp_path, sku_info=[at(0, id=1, tm_id=1)])
    for day, name in enumerate(["old", "new"]):
        sale = line(day, day, day, create_time=NOON + timedelta(days=day))
        data_dir = write_feeds(
            tmp_path,
            order_detail=[sale],
            base_trademark=[at(day, tm_id=1, tm_name=name)],
        )
        board = amounts.keep_trademark_leaderboard(
            spark, data_dir, str(tmp_path / "output")
        )
    assert sorted(board.collect()) == [
        ("2025-03-18", 1, 1, "new", 10),
        ("2025-03-19", 1, 1, "new", 10),
    ]


def test_a_quiet_user_feed_holds_up_no_order(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path,
        user_info=[at(0, id=1)],
        order_info=[header(900 * n, n) for n in range(1, 51)],
    )
    assert (
        delivery.hold_orders_for_late_users(spark, data_dir, options=CAUGHT_UP).count()
        == 49
    )


def test_a_live_job_publishes_a_lone_order_while_its_feed_is_idle(spark, tmp_path):
    dimensions = {
        "user_info": [at(0, id=1)],
        "base_province": [at(0, id=1)],
        "user_status": [],
    }
    data_dir = write_feeds(tmp_path, order_info=[header(0, 1)], **dimensions)
    output = str(tmp_path / "output")
    live = StreamOptions(until="stopped", batch_seconds=0.2)
    job = threading.Thread(
        target=orders.enrich_order_headers,
        args=(spark, data_dir, output, None, live),
        daemon=True,
    )
    job.start()
    broker = JobContext(spark, output).broker
    deadline = time.monotonic() + 120
    while broker.read(orders.HEADER_TOPIC).isEmpty() and time.monotonic() < deadline:
        time.sleep(0.5)
    for query in spark.streams.active:
        query.processAllAvailable()
        query.stop()
    job.join(30)
    assert [row.id for row in broker.read(orders.HEADER_TOPIC).collect()] == [1]
