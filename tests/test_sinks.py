from collections import Counter

import pytest

from retailstream.operators.versions import sum_per_key
from retailstream.plans.restatement import DailyTotals
from retailstream.schemas import LONG, TEXT, record
from retailstream.sinks import keyed
from retailstream.sinks.folders import overwrite_partitions, write_once
from retailstream.sinks.keyed import DailyIndex, KeyedTable
from retailstream.sources.feeds import read_feed
from retailstream.storage import Folder
from tests.feeds import header, write_feeds


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "table"))


def values(spark, columns, *rows):
    return spark.sql(
        f"VALUES {', '.join(map(repr, rows)).replace('None', 'NULL')}"
    ).toDF(*columns.split())


def make_counter_table(folder):
    return KeyedTable(
        folder, record(id=LONG, n=LONG), ["id"], lambda df: sum_per_key(df, "id")
    )


def test_write_once_is_atomic_and_idempotent(spark, folder, tmp_path):
    with pytest.raises(Exception, match="on purpose"):
        write_once(
            spark.range(2).selectExpr(
                "if(id = 1, raise_error('on purpose'), id) AS id"
            ),
            folder,
            "part",
        )
    assert folder.names() == []
    assert write_once(spark.range(2), folder, "part")
    assert not write_once(spark.range(5), folder, "part")
    assert spark.read.parquet((folder / "part").path).count() == 2


def test_rerun_overwrites_only_affected_partitions(spark, folder, tmp_path):
    overwrite_partitions(values(spark, "day n", ("a", 1), ("b", 2)), folder, "day")
    result_df = overwrite_partitions(
        values(spark, "day n", ("b", 3), (None, 4)), folder, "day"
    )
    assert set(result_df.collect()) == {("a", 1), ("b", 3), (None, 4)}
    (backup_dir,) = (tmp_path / "table" / "_replaced").iterdir()
    assert spark.read.parquet(str(backup_dir)).collect() == [(2, "b")]


def test_replayed_batch_reads_previous_snapshot_and_is_idempotent(spark, folder):
    table = make_counter_table(folder)
    for batch_id in (1, 2, 2):
        table.upsert(values(spark, "id n", (1, 1), (1, 1), (batch_id, 5)), batch_id)
    assert dict(table.read(before=2).collect()) == {1: 7}
    assert dict(table.read().collect()) == {1: 9, 2: 5}


def test_compaction_preserves_rows_and_removes_only_current_run_folders(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(keyed, "COMPACT_AFTER", 2)
    make_counter_table(folder).upsert(values(spark, "id n", (0, 1)), 1)
    previous_run_folders = folder.names()

    table = make_counter_table(folder)
    expected = Counter({0: 1})
    for batch_id in range(2, 11):
        table.upsert(values(spark, "id n", (batch_id % 3, batch_id)), batch_id)
        assert dict(table.read(before=batch_id).collect()) == expected
        expected[batch_id % 3] += batch_id
    assert dict(make_counter_table(folder).read().collect()) == expected
    assert len({path.rsplit("/", 2)[1] for path in table.read().inputFiles()}) <= 4
    assert (
        set(previous_run_folders) < set(folder.names())
        and "batches-2-2-0" not in folder.names()
    )


def test_large_table_is_filtered_to_requested_keys(spark, folder, monkeypatch):
    monkeypatch.setattr(keyed, "SMALL_TABLE_BYTES", 0)
    table = make_counter_table(folder)
    for batch_id in (1, 2):
        table.upsert(spark.range(100).selectExpr("id", "1 AS n"), batch_id)
    keys_df = values(spark, "id x", (3, 0), (3, 0), (40, 0), (500, 0), (None, 0))
    assert sorted(table.rows_for(keys_df).collect()) == [(3, 2), (40, 2)]
    assert {row.id for row in table.absent(keys_df).collect()} == {500, None}
    assert table.rows_for(keys_df.limit(0)).collect() == []


def test_key_lookup_scan_stays_bounded_as_table_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "SMALL_TABLE_BYTES", 0)

    def count_scanned_rows(table_size):
        table = KeyedTable(
            Folder(spark, str(tmp_path / str(table_size))), record(id=LONG), ["id"]
        )
        table.upsert(spark.range(table_size), 1)
        keys_df = spark.range(0, table_size, table_size // 20)
        assert table.rows_for(keys_df).count() == 20
        pages_df = table._pages_for(table.changes(), keys_df)
        pages_df.collect()
        return (
            pages_df._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .longMetric("numOutputRows")
            .value()
        )

    assert (
        count_scanned_rows(100_000)
        <= count_scanned_rows(1_000_000)
        <= 20 * keyed.PAGE_ROWS
    )


def test_daily_index_partitions_by_day_and_reads_only_requested_days(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(keyed, "COMPACT_AFTER", 2)
    index = DailyIndex(folder, record(day=TEXT, id=LONG), ["day", "id"])
    rows = [
        (day, batch_id)
        for batch_id in range(4)
        for day in ("2025-03-01", "+57159-01-01", None)
    ]
    for batch_id in range(4):
        index.upsert(
            values(spark, "day id", *(row for row in rows if row[1] == batch_id)),
            batch_id,
        )
    assert "day=2025-03-01" in folder.names()
    assert Counter(index.read().collect()) == Counter(rows)
    result_df = index.rows_for(values(spark, "day id", ("+57159-01-01", 1)))
    assert {row.day for row in result_df.collect()} == {"+57159-01-01"}


def test_daily_totals_merge_is_idempotent(spark, folder, tmp_path):
    data_dir = write_feeds(
        tmp_path, order_info=[header(0, 1), header(86_400, 2), header(86_401, 1)]
    )
    orders_df = read_feed(spark, data_dir, "order_info")
    totals = DailyTotals(folder)
    totals.merge(orders_df.where("seq = 0"), load=1)
    for load_id in (2, 2, 3):
        totals.merge(orders_df.where("seq > 0"), load_id)
    assert totals.days.read().collect() == [("2025-03-18", 2, 1, 10, 20)]
