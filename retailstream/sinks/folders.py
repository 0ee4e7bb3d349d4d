"""Atomic directory writes.

Rows are written to a hidden staging directory and then renamed into place, so the file system must support atomic
directory renames. The write-once functions leave an existing directory unchanged: replaying a micro-batch is a
no-op, and downstream jobs never see the same rows under new file names.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter

from retailstream.storage import NO_SUCCESS_MARKER_OPTIONS, Folder

Writer = Callable[[DataFrame], DataFrameWriter]


def as_parquet(rows: DataFrame) -> DataFrameWriter:
    return rows.write.format("parquet")


def write_once(
    rows: DataFrame, root: Folder, name: str, writer: Writer = as_parquet
) -> bool:
    """Write ``rows`` to ``root/name`` unless it exists, and return whether the directory was created."""
    if (root / name).exists():
        return False
    with root.scratch() as staging_dir:
        writer(rows).options(**NO_SUCCESS_MARKER_OPTIONS).save(staging_dir.path)
        return _move_if_absent(staging_dir, root / name)


def write_split_once(
    rows: DataFrame, root: Folder, by: str, name: str, writer: Writer = as_parquet
) -> list[str]:
    """Write ``rows`` to ``root/<by>=<value>/name`` in one pass, and return the partitions where ``name`` is new."""
    with root.scratch() as staging_dir:
        writer(rows).options(**NO_SUCCESS_MARKER_OPTIONS).partitionBy(by).save(
            staging_dir.path
        )
        return [
            partition
            for partition in staging_dir.names()
            if _move_if_absent(
                staging_dir / partition, (root / partition).create() / name
            )
        ]


def overwrite_partitions(rows: DataFrame, root: Folder, by: str) -> DataFrame:
    """Write ``rows`` partitioned by the column ``by``, overwriting matching partitions, and return the full table.

    Other partitions are unchanged. Overwritten partitions are backed up under ``_replaced``, which readers ignore,
    so a bad rerun can be rolled back.
    """
    backup_dir = root / "_replaced" / f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    with root.scratch() as staging_dir:
        rows.write.partitionBy(by).parquet(staging_dir.path)
        existing_partitions = set(root.names())
        for partition in staging_dir.names():
            if partition in existing_partitions:
                (root / partition).rename(backup_dir.create() / partition)
            (staging_dir / partition).rename(root / partition)
    return root.spark.read.schema(rows.schema).parquet(root.path).select(*rows.columns)


def overwrite_daily_partitions(
    rows: DataFrame, root: Folder, date_column: str
) -> DataFrame:
    """Run ``overwrite_partitions`` on ``date_column``.

    Rebalancing writes a low-volume day as one file and spreads a high-volume day across many tasks.
    """
    return overwrite_partitions(rows.hint("rebalance", date_column), root, date_column)


def _move_if_absent(staging_dir: Folder, target_dir: Folder) -> bool:
    if target_dir.exists():
        return False
    staging_dir.rename(target_dir)
    return True
