"""Kafka-backed feeds and topics. Requires Spark's Kafka connector on the classpath."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailstream.functions.times import from_epoch_micros, parse_epoch_millis
from retailstream.schemas import (
    DELIVERY_SCHEMA,
    POSITION_SCHEMA,
    TABLE_SCHEMAS,
    TEXT,
    conform_to_schema,
    record,
)
from retailstream.sources.topics import JSON_OPTIONS, Offsets, Topic

# Topics of feeds not subscribed to by their own name, and payload columns of feeds whose messages stay raw text.
SUBSCRIPTIONS = {"cdc_feed": ("db_array", "db_object")}
PAYLOAD_COLUMNS = {"app_log": "body", "cdc_feed": "payload"}

# Widths of the low-order fields of ``seq``. The other 41 bits hold the arrival time in ms, SEQ_EPOCH +/- 34 years.
TOPIC_BITS, PARTITION_BITS, OFFSET_BITS = 1, 9, 13
SEQ_EPOCH = "2025-01-01"
EARLIEST_OFFSET = -2


class KafkaBroker:
    """Kafka broker for JSON messages. Replayed batches are republished, so delivery is at-least-once."""

    exactly_once = False

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        max_messages: int | None = None,
    ):
        self._spark = spark
        self._connection = {"kafka.bootstrap.servers": bootstrap_servers}
        self._max_messages = max_messages

    def source_options(
        self, name: str, since: str | None = None, offsets: Offsets | None = None
    ) -> dict[str, str]:
        """Build the Kafka source options for subscribing to a feed or topic when there is no checkpoint.

        Spark needs a starting offset for every partition, so ``offsets`` must include each topic's highest partition.
        """
        options = {
            **self._connection,
            "subscribe": ",".join(_get_feed_topics(name)),
            "startingOffsets": "earliest",
        }
        if offsets:
            max_partitions = dict(sorted(offsets))
            starting_offsets = {
                topic: {
                    n: offsets.get((topic, n), EARLIEST_OFFSET)
                    for n in range(max_partitions[topic] + 1)
                }
                for topic in max_partitions
            }
            options["startingOffsets"] = json.dumps(starting_offsets)
        if since:
            options |= {
                "startingTimestamp": str(parse_epoch_millis(since)),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        if self._max_messages:
            options["maxOffsetsPerTrigger"] = str(self._max_messages)
        return options

    def feed(
        self,
        data_dir: str,
        name: str,
        *,
        since: str | None = None,
        offsets: Offsets | None = None,
        positions: bool = False,
    ) -> DataFrame:
        messages_df = (
            self._spark.readStream.format("kafka")
            .options(**self.source_options(name, since, offsets))
            .load()
        )
        return decode_feed(messages_df, name, positions)

    def stream(self, topic: Topic, *, positions: bool = False) -> DataFrame:
        messages_df = (
            self._spark.readStream.format("kafka")
            .options(**self.source_options(topic.name))
            .load()
        )
        return decode_topic(messages_df, topic, positions)

    def read(self, topic: Topic) -> DataFrame:
        messages_df = (
            self._spark.read.format("kafka")
            .options(subscribe=topic.name, **self._connection)
            .load()
        )
        return decode_topic(messages_df, topic)

    def publish(
        self,
        df: DataFrame,
        topic: Topic,
        producer: str,
        batch: int,
        route: Column | None = None,
    ) -> None:
        encode(df, topic, route).write.format("kafka").options(
            **self._connection
        ).save()


def encode(df: DataFrame, topic: Topic, route: Column | None = None) -> DataFrame:
    """Serialize ``df`` into the ``topic``, ``key`` and JSON ``value`` columns that the Kafka sink expects."""
    routed_df = df.withColumn("topic", F.lit(topic.name) if route is None else route)
    messages_df = conform_to_schema(routed_df, record(topic.schema, topic=TEXT))
    key = (F.col(topic.key) if topic.key else F.lit(None)).cast("string").alias("key")
    return messages_df.select(
        "topic",
        key,
        F.to_json(F.struct(*topic.schema.names), JSON_OPTIONS).alias("value"),
    )


def decode_topic(
    messages_df: DataFrame, topic: Topic, positions: bool = False
) -> DataFrame:
    """Deserialize Kafka records into the topic's schema."""
    return _select_output_columns(
        _parse_json_fields(messages_df, topic.schema), topic.schema, positions
    )


def decode_feed(
    messages_df: DataFrame, name: str, positions: bool = False
) -> DataFrame:
    """Deserialize Kafka records into the feed's schema."""
    if name in PAYLOAD_COLUMNS:
        decoded_df = messages_df.withColumn(
            PAYLOAD_COLUMNS[name], F.col("value").cast("string")
        )
    else:
        decoded_df = _parse_json_fields(
            messages_df, TABLE_SCHEMAS[name][len(DELIVERY_SCHEMA) :]
        )
    delivery_columns = {
        "seq": _sequence_number(_get_feed_topics(name)),
        "arrived_at": from_epoch_micros(F.unix_micros("timestamp")),
    }
    return _select_output_columns(
        decoded_df.withColumns(delivery_columns), TABLE_SCHEMAS[name], positions
    )


def _get_feed_topics(name: str) -> Sequence[str]:
    return SUBSCRIPTIONS.get(name, (name,))


def _sequence_number(topics: Sequence[str]) -> Column:
    """Build a sequence number that orders messages by arrival time, then by topic, partition and offset.

    The offset only breaks ties within one partition and millisecond, so its low bits are enough.
    """
    partition_error = F.raise_error(
        F.lit(f"a topic may have {1 << PARTITION_BITS} partitions at most")
    )
    bit_fields = (
        (
            TOPIC_BITS,
            F.greatest(
                F.array_position(F.lit(list(topics)), F.col("topic")) - 1, F.lit(0)
            ),
        ),
        (
            PARTITION_BITS,
            F.when(
                F.col("partition") < 1 << PARTITION_BITS, F.col("partition")
            ).otherwise(partition_error),
        ),
        (OFFSET_BITS, F.col("offset") % (1 << OFFSET_BITS)),
    )
    seq = F.unix_millis("timestamp") - parse_epoch_millis(SEQ_EPOCH)
    for bits, value in bit_fields:
        seq = seq * (1 << bits) + value
    return seq


def _parse_json_fields(messages_df: DataFrame, schema: StructType) -> DataFrame:
    payload = F.from_json(F.col("value").cast("string"), schema, JSON_OPTIONS)
    return messages_df.withColumn("members", payload).select(
        "topic", "partition", "offset", "timestamp", "members.*"
    )


def _select_output_columns(
    df: DataFrame, schema: StructType, positions: bool
) -> DataFrame:
    position_columns = [
        name for name in POSITION_SCHEMA.names if positions and name not in schema.names
    ]
    return df.withColumn("partition_id", F.col("partition").cast("long")).select(
        *schema.names, *position_columns
    )
