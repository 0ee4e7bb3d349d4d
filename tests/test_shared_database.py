"""Tests for the embedded database in cluster mode. Tasks open it from separate processes, even in a local session."""

import sqlite3
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailstream.expected import load_expected_sql
from retailstream.plans.exports import export_order_wide, fetch_users_of_orders
from retailstream.schemas import DIMENSIONS
from retailstream.sources.database import connect
from retailstream.streaming.dimension_database import DatabaseLoader
from retailstream.streaming.job import JobContext
from tests.compare import assert_matches_sql
from tests.feeds import at, change_message, header, write_feeds


@pytest.fixture(autouse=True)
def on_a_cluster(spark, monkeypatch):
    # Dummy master URL; nothing connects to it.
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster.invalid:7077")


@pytest.fixture
def database(spark):
    with connect(spark) as database:
        yield database


def test_cluster_without_url_preserves_dimensions_across_restarts_and_replays(
    spark, database, tmp_path
):
    def run_loader(consumer_group: str) -> DatabaseLoader:
        loader = DatabaseLoader(
            JobContext(spark), str(tmp_path), database, consumer_group
        )
        loader.run()
        return loader

    def collect_dimensions(loader: DatabaseLoader) -> dict:
        return {name: loader.tables.read(name).collect() for name in DIMENSIONS}

    initial_changes = [
        change_message(1, "spu_info", id=1, spu_name="Lamp"),
        change_message(2, "base_category3", id=1, name="Light"),
        change_message(3, "base_trademark", tm_id=1, tm_name="Acme"),
        change_message(
            4, "sku_info", id=1, spu_id=1, category3_id=1, tm_id=1, price="19.995"
        ),
        change_message(6, "user_info", id=1, gender="F", birthday="2000-01-01"),
    ]
    later_changes = [
        change_message(5, "user_info", "update", partition=1, id=1, gender="M"),
        change_message(7, "base_trademark", "update", tm_id=1, tm_name="Zed"),
        change_message(8, "user_info", "delete", id=1),
    ]
    write_feeds(tmp_path, cdc_feed=initial_changes)
    assert run_loader("live").offsets.read() == {("db_object", 0): 6_000_001}
    write_feeds(tmp_path, cdc_feed=later_changes)
    restarted_loader = run_loader("live")
    assert restarted_loader.offsets.read() == {
        ("db_object", 0): 8_000_001,
        ("db_object", 1): 5_000_001,
    }
    dimensions = collect_dimensions(restarted_loader)
    assert [
        (user.id, user.gender_name, user.age_group) for user in dimensions["user_info"]
    ] == [(1, "女", "21岁到 30 岁")]
    assert [
        (float(sku.price), sku.spu_name, sku.tm_name) for sku in dimensions["sku_info"]
    ] == [(19.995, "Lamp", "Zed")]
    assert collect_dimensions(run_loader("replay")) == dimensions


def test_serialized_upserts_keep_latest_version_of_each_row(spark, database):
    df = spark.range(50_000)
    database.upsert(
        df.selectExpr("id", "1 AS seq", "1 AS place", "'old' AS name"),
        "ITEMS",
        "id",
        ["seq", "place"],
    )
    database.upsert(
        df.selectExpr("id", "id % 3 AS seq", "id % 2 * 2 AS place"),
        "ITEMS",
        "id",
        ["seq", "place"],
    )
    stored_df = database.read_table("ITEMS", split_by="id", readers=4)
    latest_versions = [
        max((1, 1, "old"), (n % 3, n % 2 * 2, None)) for n in range(50_000)
    ]
    assert sorted(stored_df.collect()) == [
        (n, *version) for n, version in enumerate(latest_versions)
    ]
    assert [
        row_count
        for _, row_count in stored_df.groupBy(F.spark_partition_id()).count().collect()
    ] == [12_500] * 4


def test_statements_execute_atomically(database):
    with pytest.raises(sqlite3.OperationalError):
        database.execute("CREATE TABLE NUMBERS (N BIGINT)", "DROP TABLE ABSENT")
    assert not database.has_table("NUMBERS")


def test_unmounted_work_folder_requires_database_url(spark, monkeypatch):
    monkeypatch.setattr(
        "retailstream.storage.Folder.uri", lambda folder: "hdfs://cluster.invalid/work"
    )
    with pytest.raises(ValueError, match="database.url"), connect(spark):
        pass


def test_cluster_without_url_fetches_users_for_batch(spark, tmp_path):
    users = [
        at(1, id=1, user_level="old"),
        at(2, id=1, user_level="007 ", birthday=date(1902, 1, 16), gender=""),
        at(3, id=2**63 - 1),
        at(4, id=3, user_level="idle"),
    ]
    orders = [
        header(n, n, user_id=user_id)
        for n, user_id in enumerate([1, 1, 2**63 - 1, 4, None])
    ]
    data_dir = write_feeds(tmp_path, user_info=users, order_info=orders)
    users_df = fetch_users_of_orders(spark, data_dir)
    assert users_df.columns == ["id", "user_level", "birthday", "gender", "batch_rows"]
    assert sorted(users_df.collect()) == [
        (1, "007 ", date(1902, 1, 16), "", 2),
        (2**63 - 1, None, None, None, 1),
    ]
    assert fetch_users_of_orders(spark, data_dir, day="2025-03-19").collect() == []


def test_data_types_are_preserved_in_reads_and_comparisons(spark, database):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 500_000)
    large_decimal = Decimal("12345678901234567890.12345678901")
    rows = [
        (
            -(2**63),
            1,
            True,
            0.5,
            large_decimal,
            "O'H\0\N{GRINNING FACE} ",
            b"\0\xff",
            date(1, 1, 1),
            timestamp,
        ),
        (
            0,
            2,
            False,
            2.0,
            Decimal(9),
            "1e3",
            b"",
            date(2025, 3, 18),
            datetime(2025, 3, 18),
        ),
        (1, *[None] * 8),
    ]
    numeric_ddl = "id long, place int, flag boolean, share double, price decimal(31,11)"
    input_df = spark.createDataFrame(
        rows, f"{numeric_ddl}, name string, raw binary, day date, moment timestamp_ntz"
    )
    database.upsert(input_df, "THINGS", "id")
    stored_df = database.read_table("THINGS")
    assert stored_df.dtypes == input_df.dtypes
    assert sorted(stored_df.collect()) == rows
    for column, value in [
        ("price >", 10),
        ("name LIKE", "O'H%"),
        ("day <", date(2000, 1, 1)),
        ("moment =", timestamp),
    ]:
        filtered_df = database.read_query(
            f"SELECT id, price FROM THINGS WHERE {column} {{value}}", value=value
        )
        assert filtered_df.collect() == [(-(2**63), large_decimal)]
    computed_df = database.read_query(
        "SELECT place + 1 AS NEXT, COALESCE(share, 1) AS SHARE FROM THINGS ORDER BY id"
    )
    assert computed_df.dtypes == [("next", "bigint"), ("share", "double")]
    assert computed_df.collect() == [(2, 0.5), (3, 2.0), (None, 1.0)]


def test_cluster_without_url_exports_all_wide_rows(spark, messy_dir):
    assert_matches_sql(
        export_order_wide(spark, messy_dir),
        messy_dir,
        load_expected_sql(export_order_wide),
    )


def test_repeated_append_inserts_only_missing_rows(spark, database):
    for row_count in (5, 99):
        df = spark.range(row_count).withColumn("size", F.lit(row_count))
        database.append(df, "NUMBERS", "id", rows_per_write=7, writers=3)
    assert sorted(database.read_table("NUMBERS").collect()) == [
        (n, 5 if n < 5 else 99) for n in range(99)
    ]
