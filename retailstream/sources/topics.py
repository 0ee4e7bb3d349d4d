"""Topics that connect the warehouse layers, and a file-based broker that stores them in folders."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from retailstream.functions.times import timestamp_literal
from retailstream.schemas import TEXT, conform_to_schema, record
from retailstream.sinks.folders import write_once, write_split_once
from retailstream.sources.feeds import stream_feed
from retailstream.storage import Folder

JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
FAST_GZIP_OPTIONS = {"zlib.compress.level": "BEST_SPEED"}
BATCH_FILE_PATTERN = r"/([^/]+)-([0-9]+)/[^/]+$"

Offsets = Mapping[tuple[str, int], int]
"""The next offset to read, by topic and partition."""


@dataclass(frozen=True)
class Topic:
    """A topic's name and message schema. File-based topics use ``file_format``, which defaults to JSON Lines.

    Ordering is preserved for messages with the same value in the ``key`` field. ``compression`` is the codec used
    to write files; readers accept any codec.
    """

    name: str
    schema: StructType
    file_format: str = "json"
    key: str | None = None
    compression: str | None = None


class Broker(Protocol):
    """Message broker interface. ``positions`` adds ``topic``, ``partition_id`` and ``offset`` columns to a stream."""

    exactly_once: bool
    """Whether publishing a batch is idempotent."""

    def feed(
        self,
        data_dir: str,
        name: str,
        *,
        since: str | None = None,
        offsets: Offsets | None = None,
        positions: bool = False,
    ) -> DataFrame:
        """Stream an input feed from the beginning, from the timestamp ``since`` or from ``offsets``."""

    def stream(self, topic: Topic, *, positions: bool = False) -> DataFrame:
        """Read a topic as a stream."""

    def read(self, topic: Topic) -> DataFrame:
        """Read the current contents of a topic as a batch DataFrame."""

    def publish(
        self,
        df: DataFrame,
        topic: Topic,
        producer: str,
        batch: int,
        route: Column | None = None,
    ) -> None:
        """Publish one batch. If set, ``route`` names each row's target topic, which must share ``topic``'s schema."""


class FolderBroker:
    """File-based broker that stores each topic at ``<root>/topic=<name>``, with one subfolder per published batch.

    Batch writes are atomic and idempotent, so delivery between layers is exactly-once. Each producer acts as a
    partition of the topic, with its increasing batch IDs as the offsets.
    """

    exactly_once = True

    def __init__(self, root: Folder, max_files: int | None = None):
        self._root = root
        self._max_files = max_files

    def feed(
        self,
        data_dir: str,
        name: str,
        *,
        since: str | None = None,
        offsets: Offsets | None = None,
        positions: bool = False,
    ) -> DataFrame:
        df = stream_feed(self._root.spark, data_dir, name, self._max_files)
        if since:
            df = df.where(F.col("arrived_at") >= timestamp_literal(since))
        for (topic, partition), offset in (offsets or {}).items():
            is_other_partition = (F.col("topic") != topic) | (
                F.col("partition_id") != partition
            )
            df = df.where(is_other_partition | (F.col("seq") >= offset))
        return _with_position(df, name, F.lit(0), F.col("seq")) if positions else df

    def stream(self, topic: Topic, *, positions: bool = False) -> DataFrame:
        df = self._load(self._root.spark.readStream, topic)
        producer, batch = (
            F.regexp_extract("_metadata.file_path", BATCH_FILE_PATTERN, group)
            for group in (1, 2)
        )
        return (
            _with_position(df, topic.name, F.crc32(producer), batch)
            if positions
            else df
        )

    def read(self, topic: Topic) -> DataFrame:
        return self._load(self._root.spark.read, topic)

    def publish(
        self,
        df: DataFrame,
        topic: Topic,
        producer: str,
        batch: int,
        route: Column | None = None,
    ) -> None:
        def build_writer(messages_df: DataFrame) -> DataFrameWriter:
            writer = messages_df.write.format(topic.file_format).options(**JSON_OPTIONS)
            return (
                writer.options(compression=topic.compression, **FAST_GZIP_OPTIONS)
                if topic.compression
                else writer
            )

        batch_name = f"{producer}-{batch}"
        if route is None:
            write_once(
                conform_to_schema(df, topic.schema),
                self.folder(topic),
                batch_name,
                build_writer,
            )
        else:
            routed_df = conform_to_schema(
                df.withColumn("topic", route), record(topic.schema, topic=TEXT)
            )
            write_split_once(routed_df, self._root, "topic", batch_name, build_writer)

    def folder(self, topic: Topic) -> Folder:
        return self._root / f"topic={topic.name}"

    def _load(
        self, reader: DataFrameReader | DataStreamReader, topic: Topic
    ) -> DataFrame:
        reader = reader.format(topic.file_format).schema(topic.schema)
        reader = reader.options(
            recursiveFileLookup=True, mode="FAILFAST", **JSON_OPTIONS
        )
        return reader.load(self.folder(topic).create().path)


def _with_position(
    df: DataFrame, topic: str, partition: Column, offset: Column
) -> DataFrame:
    """Add the ``topic``, ``partition_id`` and ``offset`` columns, preserving any that the feed already has."""
    position_columns = {
        "topic": F.lit(topic),
        "partition_id": partition.cast("long"),
        "offset": offset.cast("long"),
    }
    return df.withColumns(
        {
            name: value
            for name, value in position_columns.items()
            if name not in df.columns
        }
    )
