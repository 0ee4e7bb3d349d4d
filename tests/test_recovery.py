"""Tests for recovery after mid-batch crashes, checkpoint loss and parameter changes."""

from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from retailstream.sinks.keyed import KeyedTable
from retailstream.sources.topics import FolderBroker
from retailstream.streaming import amounts, dimensions, logs, offsets, orders, wide
from retailstream.streaming.job import JobContext
from retailstream.streaming.layers import run_layers
from retailstream.streaming.tables import SideOutput
from tests.feeds import NOON, at, header, line, write_feeds


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def crash(monkeypatch):
    """Return a helper that runs a job with one method patched to raise and asserts that the job fails."""

    def raise_error(*args, **kwargs):
        raise OSError("crash")

    def run_with_failure(target, method_name, run_job):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(target, method_name, raise_error)
            run_job()

    return run_with_failure


def publish_line(spark, output, line_id, batch):
    schema = "seq long, order_detail_id long, arrived_at timestamp_ntz, final_detail_amount decimal(16, 2)"
    line_df = spark.createDataFrame([(line_id, line_id, NOON, Decimal("2.50"))], schema)
    JobContext(spark, output).broker.publish(line_df, wide.WIDE_TOPIC, "test", batch)


def test_first_order_flags_survive_crash_between_state_write_and_publish(
    spark, tmp_path, output, crash
):
    dimensions = {
        "user_info": [at(0, id=1)],
        "base_province": [at(0, id=1)],
        "user_status": [],
    }
    data_dir = write_feeds(
        tmp_path, order_info=[header(0, 1), header(10, 2)], **dimensions
    )
    crash(
        FolderBroker,
        "publish",
        lambda: orders.enrich_order_headers(spark, data_dir, output),
    )
    published_df = orders.enrich_order_headers(spark, data_dir, output)
    assert sorted(published_df.select("id", "is_first_order").collect()) == [
        (1, True),
        (2, False),
    ]


def test_line_is_published_once_when_sku_arrives_between_crash_and_replay(
    spark, tmp_path, output, crash
):
    def run_enricher(**feeds):
        context = JobContext(spark, output)
        data_dir = write_feeds(tmp_path, **feeds)
        store = dimensions.preload_dimensions(context, data_dir, ["sku_info"])
        arrivals = orders.dimension_arrivals(
            {"sku_info": context.broker.feed(data_dir, "sku_info")}
        )
        lines = context.broker.feed(data_dir, "order_detail")
        orders.BufferedLineEnricher(context, lines, lambda: store, arrivals).run()
        return context.broker.read(orders.LINE_TOPIC)

    crash(
        FolderBroker,
        "publish",
        lambda: run_enricher(order_detail=[line(0, 1, 1)], sku_info=[]),
    )
    assert run_enricher(sku_info=[at(5, id=1)]).count() == 1


def test_amounts_and_offsets_commit_atomically_and_survive_checkpoint_loss(
    spark, tmp_path, output, crash
):
    def read_committed_state(job):
        amount_rows = job.table.amounts().select("amount").collect()
        return (
            amount_rows,
            job.table.offsets()
            .select("topic", "partition_offset", "messages")
            .collect(),
        )

    job = amounts.TrademarkAggregator(JobContext(spark, output))
    publish_line(spark, output, line_id=1, batch=1)
    job.run()
    publish_line(spark, output, line_id=2, batch=2)
    crash(KeyedTable, "upsert", job.run)
    assert read_committed_state(job) == ([(2.5,)], [("dws_order_wide", 2, 1)])

    restarted_job = amounts.TrademarkAggregator(
        JobContext(spark, output, str(tmp_path / "new_progress"))
    )
    restarted_job.run()
    assert read_committed_state(restarted_job) == ([(5,)], [("dws_order_wide", 3, 2)])


def test_redelivered_line_is_counted_once(spark, output, monkeypatch):
    monkeypatch.setattr(FolderBroker, "exactly_once", False)
    context = JobContext(spark, output)
    aggregator = amounts.TrademarkAggregator(context)
    writer = wide.WideOrderWriter(context)
    for batch in (1, 2):
        publish_line(spark, output, line_id=1, batch=batch)
        run_layers([aggregator, writer])
    assert aggregator.table.amounts().select("line_count", "amount").collect() == [
        (1, 2.5)
    ]
    assert writer.table.read().count() == 1


def test_offsets_are_committed_per_group_only_after_output_is_written(
    spark, tmp_path, output, crash
):
    data_dir = write_feeds(tmp_path, cdc_feed=[at(1, topic="a", partition_id=0)])
    failing_job, healthy_job = (
        offsets.LedgerConsumer(JobContext(spark, output), data_dir, group)
        for group in ("one", "two")
    )
    crash(SideOutput, "append", failing_job.run)
    healthy_job.run()
    assert failing_job.ledger.read().collect() == []
    assert healthy_job.ledger.read().collect() == [
        ("two", "a", 0, 1_000_000, 1_000_001, 1)
    ]


def test_consumer_resumes_from_saved_offsets_of_its_group(spark, tmp_path):
    messages = [
        at(second, topic="a", partition_id=second % 3) | {"seq": second}
        for second in range(9)
    ]
    offsets_df = spark.sql(
        "VALUES ('ods', 'a', 0L, 4L), ('ods', 'a', 1L, 8L), ('other', 'a', 2L, 9L)"
    )
    offsets_df.toDF(
        "group_id", "topic", "partition_id", "partition_offset"
    ).write.parquet(str(tmp_path / "saved"))
    report_df = offsets.take_over_consumer(
        spark, write_feeds(tmp_path, cdc_feed=messages), str(tmp_path / "saved")
    )
    assert sorted(report_df.collect()) == [
        ("a", 0, 4, 6, 7, 1),
        ("a", 1, 8, None, 8, 0),
        ("a", 2, None, 2, 9, 3),
    ]


def test_device_indexer_is_idempotent_on_full_replay(spark, tmp_path, output):
    def run_indexer(checkpoint_name, *startups):
        context = JobContext(spark, output, str(tmp_path / checkpoint_name))
        data_dir = write_feeds(tmp_path, startup_log=startups)
        indexer = logs.DeviceIndexer(
            context, context.broker.feed(data_dir, "startup_log")
        )
        indexer.run()
        return indexer

    run_indexer("progress", at(1, mid="a", ts=5), at(2, mid="b", ts=5))
    indexer = run_indexer("new_progress", at(3, mid="a", ts=1), at(4, mid="c", ts=1))
    assert sorted(indexer.index.read().select("mid", "ts").collect()) == [
        ("a", 5),
        ("b", 5),
        ("c", 1),
    ]
    assert [
        row.devices for row in indexer.additions.read().orderBy("batch").collect()
    ] == [2, 1]


def test_restart_preserves_original_starting_timestamp(spark, tmp_path, output):
    data_dir = write_feeds(
        tmp_path, startup_log=[at(-1, mid="a", ts=0), at(0, mid="b", ts=0)]
    )
    logs.index_active_devices_since(spark, data_dir, output, since=str(NOON))
    write_feeds(tmp_path, startup_log=[at(1, mid="a", ts=0)])
    assert logs.index_active_devices_since(
        spark, data_dir, output, since="now"
    ).collect() == [("1970-01-01", "00", 2)]


def test_job_rejects_new_checkpoint_that_would_duplicate_output(
    spark, tmp_path, output
):
    data_dir = write_feeds(tmp_path, app_log=[at(0, body="{}")])
    logs.collect_and_route_logs(spark, data_dir, output)
    with pytest.raises(ValueError, match="other progress"):
        logs.collect_and_route_logs(
            spark, data_dir, output, str(tmp_path / "new_progress")
        )


def test_join_rejects_changed_wait_seconds_for_existing_state(spark, tmp_path, output):
    data_dir = write_feeds(
        tmp_path, order_info=[header(0, 1)], order_detail=[line(0, 1, 1)]
    )
    context = JobContext(spark, output)
    streams = [
        context.broker.feed(data_dir, name) for name in ("order_info", "order_detail")
    ]
    wide.WideOrderJoiner(context, *streams, wait_seconds=24)
    with pytest.raises(ValueError, match="24 seconds"):
        wide.WideOrderJoiner(context, *streams, wait_seconds=30)
