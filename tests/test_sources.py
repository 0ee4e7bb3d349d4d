import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailstream.schemas import LONG, MONEY, TABLE_SCHEMAS, TEXT, TIMESTAMP, record
from retailstream.sources import kafka
from retailstream.sources.database import connect, sql_literal
from retailstream.sources.topics import FolderBroker, Topic
from retailstream.storage import Folder
from retailstream.streaming.job import StreamOptions
from retailstream.streaming.logs import collect_and_route_logs

TOPIC = Topic("things", record(id=LONG, name=TEXT, price=MONEY, at=TIMESTAMP))
THINGS = [
    (
        2**63 - 1,
        ' "a"\\\n\r💡 ',
        Decimal("99999999999999.99"),
        datetime(2025, 3, 9, 2, 30, 0, 1),
    ),
    (1, "", None, None),
    (2, None, Decimal("0.10"), datetime(1899, 12, 31)),
]


def as_kafka_source(messages_df):
    """Convert rows of ``topic`` and ``value`` to the format returned by Spark's Kafka source."""
    received_at = datetime(2025, 3, 18, tzinfo=UTC)
    metadata_columns = {
        "partition": F.lit(3),
        "offset": F.lit(5).cast("long"),
        "timestamp": F.lit(received_at),
    }
    return messages_df.withColumns(
        metadata_columns | {"value": F.col("value").cast("binary")}
    )


def test_folder_topic_round_trips_json_lines(spark, tmp_path):
    broker = FolderBroker(Folder(spark, str(tmp_path)))
    assert broker.read(TOPIC).collect() == []
    for _ in range(2):
        broker.publish(spark.createDataFrame(THINGS, TOPIC.schema), TOPIC, "maker", 1)
    assert sorted(broker.read(TOPIC).collect()) == sorted(THINGS)
    lines = [
        line
        for part in tmp_path.glob("topic=things/*/*.json")
        for line in part.read_bytes().splitlines()
    ]
    assert sorted(json.loads(line)["id"] for line in lines) == sorted(
        row[0] for row in THINGS
    )


def test_kafka_messages_round_trip(spark):
    kafka_df = as_kafka_source(
        kafka.encode(spark.createDataFrame(THINGS, TOPIC.schema), TOPIC)
    )
    assert kafka.decode_topic(kafka_df, TOPIC, positions=True).collect() == [
        (*row, "things", 3, 5) for row in THINGS
    ]


def test_kafka_messages_decode_to_feed_schema(spark):
    kafka_df = as_kafka_source(
        spark.sql("""SELECT 'db_array' AS topic, '{"id":4,"spu_name":"x"}' AS value""")
    )
    expected_metadata = ((76 * 86_400_000 << 23) + (3 << 13) + 5, datetime(2025, 3, 18))
    assert kafka.decode_feed(kafka_df, "spu_info").collect() == [
        (*expected_metadata, 4, "x")
    ]
    cdc_row = kafka.decode_feed(kafka_df, "cdc_feed", positions=True).first()
    assert cdc_row == (*expected_metadata, "db_array", 3, '{"id":4,"spu_name":"x"}', 5)
    for name in TABLE_SCHEMAS.keys() - {"user_status"}:
        assert (
            kafka.decode_feed(kafka_df, name).schema.simpleString()
            == TABLE_SCHEMAS[name].simpleString()
        )


def test_kafka_messages_are_ordered_by_arrival_then_topic_partition_and_offset(spark):
    ordered_rows = [
        (0, "db_object", 7, 9_000_000_000),
        (1, "db_array", 0, 5),
        (1, "db_array", 0, 6),
        (1, "db_array", 1, 0),
    ]
    ordered_rows += [(1, "db_object", 0, 5), (2, "db_array", 0, 7)]
    kafka_df = spark.createDataFrame(
        ordered_rows, "millis long, topic string, partition int, offset long"
    )
    kafka_columns = {
        "timestamp": F.timestamp_millis(F.col("millis") + 1_700_000_000_000),
        "value": F.lit(b""),
    }
    seqs = [
        row.seq
        for row in kafka.decode_feed(
            kafka_df.withColumns(kafka_columns), "cdc_feed"
        ).collect()
    ]
    assert seqs == sorted(set(seqs))


def test_kafka_messages_are_keyed_by_topic_key_column(spark):
    kafka_df = kafka.encode(
        spark.createDataFrame(THINGS[1:], TOPIC.schema),
        Topic("things", TOPIC.schema, key="id"),
    )
    assert [row.key for row in kafka_df.collect()] == ["1", "2"]


def test_kafka_stream_starts_from_saved_offsets(spark):
    saved_offsets = {("db_array", 2): 40, ("db_array", 0): 7, ("db_object", 0): 1}
    options = kafka.KafkaBroker(spark, "broker.invalid:9092").source_options(
        "cdc_feed", offsets=saved_offsets
    )
    assert json.loads(options["startingOffsets"]) == {
        "db_array": {"0": 7, "1": -2, "2": 40},
        "db_object": {"0": 1},
    }


def test_kafka_subscriptions(spark):
    options = kafka.KafkaBroker(spark, "broker.invalid:9092", 500).source_options(
        "cdc_feed", since="1970-01-02"
    )
    assert options["subscribe"] == "db_array,db_object"
    assert (options["startingTimestamp"], options["maxOffsetsPerTrigger"]) == (
        "86400000",
        "500",
    )


def test_log_files_are_routed_and_printed_to_console(spark, tmp_path, capsys):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    (log_dir / "app.log").write_text(
        '{"start":{}}\n{"page":{}}\n{"page":{}}\nnot json\n'
    )
    routed_df = collect_and_route_logs(
        spark,
        str(tmp_path),
        options=StreamOptions(print_rows=9),
        log_files=str(log_dir),
    )
    assert sorted(row.route for row in routed_df.collect()) == [
        "event",
        "event",
        "rejected",
        "startup",
    ]
    stdout = capsys.readouterr().out
    assert (
        "log_router, batch 1" in stdout
        and stdout.count('{"page":{}}') == 2
        and "not json" in stdout
    )


@pytest.fixture(scope="module")
def users():
    return [
        (1, "O'Hara ", date(1902, 1, 16)),
        (2, "", None),
        (2**63 - 1, None, date(2026, 5, 5)),
    ]


@pytest.fixture(scope="module")
def database(spark, users):
    with connect(spark) as database:
        for rows in (users[:2], users):
            database.append(
                spark.createDataFrame(rows, "id long, name string, born date"),
                "USERS",
                "id",
            )
        yield database


def test_database_append_inserts_only_missing_rows(database, users):
    users_df = database.read_table("USERS", split_by="id")
    assert users_df.columns == ["id", "name", "born"]
    assert sorted(users_df.collect()) == users


def test_task_retry_does_not_duplicate_committed_rows(spark, database, monkeypatch):
    database.append(spark.range(5), "NUMBERS", "id")
    # Hide the existing rows from the first attempt to simulate a task that is retried after committing.
    side_effects = iter([lambda *_: {}, database._ranges])
    with monkeypatch.context() as patch:
        patch.setattr(database, "_ranges", lambda *args: next(side_effects)(*args))
        database.append(spark.range(9), "NUMBERS", "id", writers=1)
    assert sorted(row.id for row in database.read_table("NUMBERS").collect()) == list(
        range(9)
    )
    database.execute("DROP TABLE NUMBERS")


def test_upsert_replaces_matched_rows_and_preserves_unmatched_rows(spark, database):
    for rows in ([(1, "old"), (2, "kept")], [(1, "new"), (3, None)]):
        database.upsert(
            spark.createDataFrame(rows, "id long, name string"), "PEOPLE", "id"
        )
    assert sorted(database.read_table("PEOPLE").collect()) == [
        (1, "new"),
        (2, "kept"),
        (3, None),
    ]
    database.execute("DROP TABLE PEOPLE")


def test_read_query_accepts_parameters(database):
    sql = "SELECT id FROM users WHERE name LIKE {name} AND born < {day} AND id > {id}"
    assert database.read_query(
        sql, name="O'H%", day=date(2000, 1, 1), id=-1
    ).collect() == [(1,)]
    with pytest.raises(ValueError):
        sql_literal("back\\slash")


def test_key_lookup_fetches_only_matching_rows(spark, database, users):
    keys_df = spark.createDataFrame([(2,), (2,), (7,), (None,)], "id long")
    assert database.rows_for("USERS", keys_df).collect() == [users[1]]
    assert database.rows_for("USERS", keys_df.limit(0)).collect() == []
    assert database.read_query(
        "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    ).collect() == [("USERS",)]
