"""Check the write volume of the joins between order headers and order lines."""

import gzip
import json

import pytest

from retailstream.streaming import wide
from tests.feeds import header, line, write_feeds


@pytest.mark.parametrize(
    "join", [wide.join_orders_patiently, wide.join_orders_in_window]
)
def test_wide_messages_are_compressed_on_disk(spark, tmp_path, join):
    ids = list(range(2000))
    data_dir = write_feeds(
        tmp_path,
        order_info=[header(n, n) for n in ids],
        order_detail=[line(n, n, n) for n in ids],
    )
    assert join(spark, data_dir, str(tmp_path / "output")).count() == len(ids)
    compressed_parts = [
        part.read_bytes() for part in tmp_path.glob("output/topics/*/*/part-*")
    ]
    messages = b"".join(map(gzip.decompress, compressed_parts))
    assert (
        sorted(
            json.loads(message)["order_detail_id"] for message in messages.splitlines()
        )
        == ids
    )
    assert sum(map(len, compressed_parts)) < len(messages) / 5
