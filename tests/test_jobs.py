"""Tests for streaming side outputs, buffering, state eviction and concurrent execution."""

import threading
import time
from datetime import timedelta

import pytest

from retailstream.expected import load_expected_sql
from retailstream.operators.changes import ANY_ENVELOPE, MALFORMED_REASON
from retailstream.operators.ordered import SLICE_ROWS_SETTING
from retailstream.plans.changes import typed_order_lines
from retailstream.schemas import TABLE_SCHEMAS
from retailstream.streaming import (
    amounts,
    changes,
    delivery,
    devices,
    dimensions,
    layers,
    monitors,
    offsets,
    orders,
    serving,
    wide,
)
from retailstream.streaming.job import JobContext, StreamJob, StreamOptions
from retailstream.streaming.tables import SideOutput
from retailstream.streaming.warehouse import changes_to_trademark_amounts, run_warehouse
from tests.compare import assert_matches_sql, open_tables, query
from tests.feeds import CAUGHT_UP, NOON, at, header, line, write_feeds


@pytest.fixture
def context(spark, tmp_path):
    return JobContext(spark, str(tmp_path / "output"), options=CAUGHT_UP)


@pytest.fixture
def feed(context, tmp_path):
    """Return a helper that appends rows to a feed and opens it as a stream."""
    return lambda name, *rows: context.broker.feed(
        write_feeds(tmp_path, **{name: list(rows)}), name
    )


def test_invalid_cdc_messages_are_quarantined_with_raw_payload(
    spark, context, feed, tmp_path
):
    # Both messages are synthetic.
    truncated = '{"table":"order_detail","ty'
    invalid_key = '{"table":"order_detail","type":"insert","data":{"id":"n/a"}}'
    rows = [
        at(second, topic="t", partition_id=0, payload=text)
        for second, text in enumerate([truncated, invalid_key])
    ]
    messages = feed("cdc_feed", *rows)
    splitter = changes.ChangeSplitter(context, "split", messages, ANY_ENVELOPE)
    mirror = changes.TableMirror(context, messages)
    layers.run_layers([splitter, mirror])
    assert splitter.quarantine.read().select("raw", "reason").collect() == [
        (truncated, MALFORMED_REASON)
    ]
    assert dict(mirror.quarantine.read().select("raw", "reason").collect()) == {
        truncated: MALFORMED_REASON,
        '{"id":"n/a"}': "no readable key",
    }

    typed_order_lines(spark, str(tmp_path), str(tmp_path / "typed"))
    quarantined_df = spark.read.parquet(
        str(tmp_path / "typed" / "status=quarantined")
    ).select("raw", "reason")
    assert quarantined_df.collect() == [
        ('{"id":"n/a"}', "unreadable: id, order_id, sku_id, sku_num, order_price")
    ]


def test_dimension_loader_rejects_unknown_topic(context, feed):
    with pytest.raises(ValueError, match="order_info"):
        dimensions.DimensionLoader(
            context, "dimensions", {"order_info": feed("order_info")}
        )


def test_first_order_flag_is_unaffected_by_batch_boundary_within_slice(spark, tmp_path):
    write_feeds(
        tmp_path, user_info=[at(0, id=1)], base_province=[at(0, id=1)], user_status=[]
    )
    write_feeds(tmp_path, order_info=[header(0, 1)])
    data_dir = write_feeds(
        tmp_path, order_info=[header(2.9, 2, create_time=NOON - timedelta(hours=1))]
    )
    published_df = orders.enrich_order_headers(
        spark, data_dir, options=StreamOptions(max_per_batch=1)
    )
    assert dict(published_df.select("id", "is_first_order").collect()) == {
        1: False,
        2: True,
    }


def test_late_startup_event_merges_two_sessions(context, feed):
    job = devices.DeviceSessions(
        context, feed("startup_log", at(1, mid="a", ts=0), at(2, mid="a", ts=3_600_000))
    )
    job.run()
    assert job.sessions.read().count() == 2
    feed("startup_log", at(2, mid="a", ts=3_600_000), at(0, mid="a", ts=1_800_000))
    job.run()
    assert job.sessions.read().collect() == [("a", 0, 3_600_000, 3)]


@pytest.mark.parametrize("max_per_batch", [1, None])
def test_join_evicts_expired_rows_from_state(spark, tmp_path, max_per_batch):
    for start in (0, 1000, 2000):
        write_feeds(tmp_path, order_info=[header(start, start)])
        data_dir = write_feeds(tmp_path, order_detail=[line(start + 1, start, start)])
    context = JobContext(
        spark, options=StreamOptions(until="caught_up", max_per_batch=max_per_batch)
    )
    streams = (
        context.broker.feed(data_dir, name) for name in ("order_info", "order_detail")
    )
    job = wide.WideOrderJoiner(context, *streams, wait_seconds=600)
    job.run()
    assert job.published().count() == 3
    buffered_df = job.held().where("seq IS NOT NULL").select("input", "order_id")
    assert buffered_df.collect() == [("orders", 2000)]


def test_joins_match_sql_with_hot_keys_sliced(spark, messy_dir, configure):
    configure(SLICE_ROWS_SETTING, 7)
    for job in (wide.join_orders_in_window, monitors.watch_unmatched_rows):
        assert_matches_sql(job(spark, messy_dir), messy_dir, load_expected_sql(job))


def test_unmatched_rows_go_to_side_output_on_timeout(context, feed):
    headers = feed("order_info", header(0, 1), header(1, 2), header(700, 3))
    job = monitors.UnmatchedRowMonitor(
        context, headers, feed("order_detail", line(2, 10, 1), line(701, 11, None)), 600
    )
    job.run()
    assert job.timed_out.read().select("side", "id").collect() == [("header", 2)]
    job.tick(str(NOON + timedelta(hours=1)))
    job.run()
    assert sorted(job.timed_out.read().select("side", "id").collect()) == [
        ("header", 2),
        ("header", 3),
        ("line", 11),
    ]


def test_matched_row_does_not_time_out_after_its_match_expires(context, feed):
    job = monitors.UnmatchedRowMonitor(
        context,
        feed("order_info", header(0, 1)),
        feed("order_detail", line(500, 10, 1)),
        600,
    )
    for seconds in (700, 1200):
        job.tick(str(NOON + timedelta(seconds=seconds)))
        job.run()
    assert (
        job.timed_out.read().collect()
        == job.held().where("seq IS NOT NULL").collect()
        == []
    )


def test_orders_after_grace_period_go_to_side_output(context, feed):
    job = amounts.HourlyOrderTotals(
        context, feed("order_info", header(4200, 1), header(4201, 2), header(4300, 2))
    )
    job.run()
    assert job.late_orders.read().select("id", "seq").collect() == [(2, 4201_000_000)]
    assert job.totals.read().collect() == [("2025-03-18", "12", 1, 10, 1, 10)]


def test_consumer_uses_starting_offsets_and_records_batch_ranges(context, tmp_path):
    for seqs in (range(6), range(6, 9)):
        messages = [
            at(seq, topic="a", partition_id=seq % 2) | {"seq": seq} for seq in seqs
        ]
        job = offsets.LedgerConsumer(
            context, write_feeds(tmp_path, cdc_feed=messages), "ods", {("a", 0): 3}
        )
        job.run()
    ranges_df = job.batch_ranges.read().select(
        "batch", "partition_id", "first_offset", "partition_offset", "messages"
    )
    assert sorted(ranges_df.collect()) == [
        (1, 0, 4, 5, 1),
        (1, 1, 1, 6, 3),
        (2, 0, 6, 9, 2),
        (2, 1, 7, 8, 1),
    ]


def test_redelivery_filter_evicts_state_for_idle_orders(context, feed):
    job = delivery.RedeliveryFilter(
        context,
        feed("order_detail", line(0, 1, 1), line(50, 2, 2), line(100, 3, 3)),
        60,
    )
    job.run()
    assert {row.order_id for row in job.held().where("seq IS NOT NULL").collect()} == {
        2,
        3,
    }


def test_completion_monitor_emits_complete_orders_and_buffers_incomplete_orders(
    context, feed
):
    headers = feed("order_info", header(0, 1), header(1, 2, original="20"))
    job = monitors.OrderCompletionMonitor(
        context, headers, feed("order_detail", line(2, 1, 1), line(3, 2, 2)), 600
    )
    job.run()
    assert job.verdicts.read().select("order_id", "outcome").collect() == [
        (1, "complete")
    ]
    buffered_df = job.held().where("seq IS NOT NULL").select("input", "order_id")
    assert sorted(buffered_df.collect()) == [("lines", 2), ("orders", 2)]


def test_concurrent_jobs_match_sequential_results(spark, messy_dir, tmp_path):
    summary = {
        (row.layer, row.output): row
        for row in run_warehouse(spark, messy_dir, str(tmp_path)).collect()
    }
    assert spark.streams.active == []
    with open_tables(messy_dir) as database:
        trademarks = database.sql(
            load_expected_sql(changes_to_trademark_amounts)
        ).fetchall()
    expected_amount = pytest.approx(sum(amount for *_, amount in trademarks))
    assert (
        summary["dws", "order_wide"].amount
        == summary["ads", "trademark_amounts"].amount
        == expected_amount
    )
    invalid_logs_sql = """
        SELECT seq FROM $routed_logs WHERE route = 'rejected' UNION SELECT seq FROM $parsed_startups WHERE NOT usable
    """
    assert summary["log", "quarantine"].row_count == len(
        query(messy_dir, invalid_logs_sql)
    )

    dashboard = serving.LiveDashboard(spark, str(tmp_path))
    hourly_df = dashboard.hourly_comparison("2025-03-18")
    assert_matches_sql(
        hourly_df, messy_dir, load_expected_sql(serving.refresh_hourly_comparison)
    )
    metrics = dict(
        dashboard.headline_figures("2025-03-18").select("id", "value").collect()
    )
    new_devices_sql = "SELECT mid FROM $parsed_startups WHERE usable GROUP BY mid HAVING min(log_date) = '2025-03-18'"
    assert metrics.pop("new_mid") == len(query(messy_dir, new_devices_sql)) > 0
    assert metrics == pytest.approx(
        dict(hourly_df.groupBy("metric").sum("today").collect())
    )
    top_trademark = max(
        (amount, tm_id) for tm_id, *_, amount in trademarks if tm_id is not None
    )
    assert dashboard.top_trademarks("2025-01-01", "2026-01-01", 1).select(
        "y", "tm_id"
    ).collect() == [top_trademark]
    order_count_sql = "WITH $captured_sales SELECT count(DISTINCT order_id) FROM kept"
    assert dashboard.province_map().groupBy().sum("order_count").collect() == query(
        messy_dir, order_count_sql
    )


def test_live_job_restarts_after_failure(spark, tmp_path):
    class FailOnceJob(StreamJob):
        failures = [OSError("made up for the test")]

        def process(self, batch):
            if self.failures:
                raise self.failures.pop()
            sink.append(batch.rows, batch)

    context = JobContext(
        spark, options=StreamOptions(until="stopped", batch_seconds=0.2)
    )
    sink = SideOutput(context.output / "copies", TABLE_SCHEMAS["app_log"])
    job = FailOnceJob(
        context,
        "copy",
        context.broker.feed(write_feeds(tmp_path, app_log=[at(0)]), "app_log"),
    )
    supervisor = threading.Thread(target=layers.run_layers, args=([job],), daemon=True)
    supervisor.start()
    deadline = time.monotonic() + 60
    while sink.read().isEmpty() and time.monotonic() < deadline:
        time.sleep(0.2)
    job.stop()
    supervisor.join(30)
    assert sink.read().count() == 1 and not supervisor.is_alive()
