"""Tests for concurrent job execution."""

import time

from retailstream.schemas import TABLE_SCHEMAS
from retailstream.sources.topics import Topic
from retailstream.streaming.job import JobContext, StreamJob
from retailstream.streaming.layers import run_concurrently
from retailstream.streaming.wide import WideOrderJoiner
from tests.feeds import CAUGHT_UP, header, line, write_feeds


class Forwarder(StreamJob):
    def __init__(self, context, data_dir, feed_name, delay_seconds):
        super().__init__(context, feed_name, context.broker.feed(data_dir, feed_name))
        self.topic = Topic(feed_name, TABLE_SCHEMAS[feed_name])
        self._delay_seconds = delay_seconds

    def process(self, batch):
        time.sleep(self._delay_seconds)
        self.publish(batch.rows, self.topic, batch)


def test_join_consumes_both_backlogs_in_one_batch_while_producers_are_active(
    spark, tmp_path
):
    ids = range(50)
    data_dir = write_feeds(
        tmp_path,
        order_info=[header(n, n) for n in ids],
        order_detail=[line(n, n, n) for n in ids],
    )
    context = JobContext(spark, str(tmp_path / "output"), options=CAUGHT_UP)
    producers = [
        Forwarder(context, data_dir, "order_info", 3),
        Forwarder(context, data_dir, "order_detail", 0),
    ]
    batches = []

    class SpyJoiner(WideOrderJoiner):
        def decide(self, batch, inputs, flush):
            batches.append(
                (
                    [side.new.count() for side in inputs.values()],
                    [job.query.isActive for job in producers],
                )
            )
            return super().decide(batch, inputs, flush)

    joiner = SpyJoiner(
        context, *(context.broker.stream(job.topic) for job in producers), 24
    )
    run_concurrently(producers, [joiner])
    assert batches == [([50, 50], [True, True])]
    assert joiner.published().count() == 50
