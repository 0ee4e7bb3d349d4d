"""Helpers for writing test rows to feeds and simulating crashes by editing checkpoints."""

import json
import os
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from retailstream.schemas import TABLE_SCHEMAS
from retailstream.streaming.job import StreamOptions

NOON = datetime(2025, 3, 18, 12)
CAUGHT_UP = StreamOptions(until="caught_up")


def at(seconds: float, **fields: object) -> dict:
    """Build a message that arrives ``seconds`` after ``NOON``."""
    return {
        "seq": round(seconds * 1_000_000),
        "arrived_at": NOON + timedelta(seconds=seconds),
        **fields,
    }


def header(
    seconds: float,
    order_id: int,
    original: str = "10",
    paid: str = "10",
    **overrides: object,
) -> dict:
    amounts = {
        "original_total_amount": Decimal(original),
        "final_total_amount": Decimal(paid),
    }
    return (
        at(seconds, id=order_id, user_id=1, province_id=1, create_time=NOON, **amounts)
        | overrides
    )


def line(
    seconds: float,
    line_id: int,
    order_id: int | None,
    price: str = "10",
    **overrides: object,
) -> dict:
    line_fields = {
        "sku_id": 1,
        "order_price": Decimal(price),
        "sku_num": 1,
        "create_time": NOON,
    }
    return at(seconds, id=line_id, order_id=order_id, **line_fields) | overrides


def change_message(
    seconds: float,
    table: str,
    kind: str = "insert",
    partition: int = 0,
    **record: object,
) -> dict:
    """Build a CDC message containing a single record."""
    payload = json.dumps({"table": table, "type": kind, "data": record})
    return at(seconds, topic="db_object", partition_id=partition, payload=payload)


def write_feeds(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named feed and return the data directory."""
    for name, rows in tables.items():
        feed_dir = data_dir / f"{name}.parquet"
        feed_dir.mkdir(parents=True, exist_ok=True)
        part_index = len(list(feed_dir.iterdir()))
        part_path = feed_dir / f"part-{part_index}.parquet"
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name])), part_path
        )
        # The streaming file source processes files in modification time order.
        os.utime(part_path, (NOON.timestamp() + part_index,) * 2)
    return str(data_dir)


def drop_last_commits(progress_dir: Path) -> None:
    """Delete each job's latest checkpoint commit to simulate a crash between writing and committing a batch."""
    for commits_dir in progress_dir.glob("*/checkpoint/commits"):
        batch_ids = [int(commit.name) for commit in commits_dir.glob("[0-9]*")]
        if batch_ids:
            (commits_dir / str(max(batch_ids))).unlink()
            (commits_dir / f".{max(batch_ids)}.crc").unlink(missing_ok=True)
