"""Keyed merge-on-read Parquet tables for micro-batch upserts.

Each batch writes only its own changes to a segment directory, so upsert cost scales with the batch size, not the
table size. Changes to the same key are merged at read time, and permanently when small segments are compacted.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.types import StructType

from retailstream.operators.joins import filter_by_keys, join_dimension
from retailstream.operators.versions import union_all
from retailstream.schemas import conform_to_schema, empty_dataframe
from retailstream.session import KEYS_PER_SCAN
from retailstream.sinks.folders import as_parquet, write_once, write_split_once
from retailstream.storage import Folder

COMPACT_AFTER = 16
"""Segment count at which a generation is compacted into one segment of the next. Rows are rewritten once per generation."""

SMALL_TABLE_BYTES = 4 << 20

MAX_POINT_LOOKUP_KEYS = 16 * KEYS_PER_SCAN
PAGE_ROWS = 1000
"""Limits on point lookup keys and rows per Parquet page. Files are sorted by key, so each key reads one page per file."""


class _Batches(NamedTuple):
    """A table segment: the range of batches it covers and the number of times its rows have been compacted."""

    first: int
    last: int
    generation: int = 0

    @classmethod
    def parse(cls, name: str) -> "_Batches":
        return cls(*map(int, name.split("-")[1:]))

    @property
    def name(self) -> str:
        return f"batches-{self.first}-{self.last}-{self.generation}"


class KeyedTable:
    """A single-writer table with monotonically increasing batch IDs.

    ``combine`` reduces rows of the table's schema to their current state, such as the latest row or the sum per key,
    and must be associative. If it is omitted, all stored rows are kept.

    A batch that reads the table passes its own ID as ``before``. On replay, it then sees the same snapshot as on
    its first attempt, excluding its own writes.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.folder = folder
        self.schema = schema
        self.key = list(key)
        self._combine = combine
        self._written: set[_Batches] = set()

    def upsert(self, rows: DataFrame, batch: int) -> None:
        """Merge ``rows`` into the table, unless this batch ID has already been written."""
        self._write(
            self._combined(conform_to_schema(rows, self.schema)), _Batches(batch, batch)
        )
        self._compact(before=batch)

    def read(self, before: int | None = None) -> DataFrame:
        segment_dirs = self._parts(before)
        return (
            self._combined(self._scan(segment_dirs))
            if len(segment_dirs) > 1
            else self._scan(segment_dirs)
        )

    def changes(self, before: int | None = None) -> DataFrame:
        """Return the stored rows without merging them by key, which avoids a shuffle."""
        return self._scan(self._parts(before))

    def rows_for(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return a superset of the rows whose key is in ``keys_df``, for use in a join.

        A small table is returned in full. For a large table, only pages that may contain the keys are read. Beyond
        the point lookup limit most pages would be read anyway, so the files in the key range are scanned and
        filtered by key before any shuffle.
        """
        lookup_keys_df = keys_df.select(*self.key)
        segment_dirs = self._parts(before, lookup_keys_df)
        candidates_df = self._scan(segment_dirs)
        if sum(segment_dir.size() for segment_dir in segment_dirs) > SMALL_TABLE_BYTES:
            candidates_df = self._pages_for(candidates_df, lookup_keys_df).transform(
                filter_by_keys(lookup_keys_df)
            )
        return self._combined(candidates_df) if len(segment_dirs) > 1 else candidates_df

    def only_rows_for(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return exactly the rows whose key is in ``keys_df``."""
        lookup_keys_df = keys_df.select(*self.key).distinct()
        return join_dimension(
            self.rows_for(keys_df, before), lookup_keys_df, self.key, "left_semi"
        )

    def absent(self, rows: DataFrame, before: int | None = None) -> DataFrame:
        """Return the ``rows`` whose key is not in the table."""
        if self.is_empty(before):
            return rows
        return join_dimension(rows, self.rows_for(rows, before), self.key, "left_anti")

    def added_by(self, batch: int) -> DataFrame:
        """Return the rows written by a recent batch. On replay, these are the rows from its first attempt."""
        segment_dir = self.folder / _Batches(batch, batch).name
        return self._scan([segment_dir] if segment_dir.exists() else [])

    def is_empty(self, before: int | None = None) -> bool:
        """Return True if no batch has been written."""
        return not self._current(before)

    def next_batch(self) -> int:
        return max((segment.last for segment in self._current()), default=0) + 1

    @property
    def _sorted_by(self) -> str:
        return self.key[0]

    def _pages_for(self, rows: DataFrame, keys_df: DataFrame) -> DataFrame:
        sorted_keys = sorted(
            key
            for (key,) in keys_df.select(self._sorted_by)
            .dropna()
            .distinct()
            .take(MAX_POINT_LOOKUP_KEYS + 1)
        )
        if not 0 < len(sorted_keys) <= MAX_POINT_LOOKUP_KEYS:
            return rows
        key_chunks = (
            sorted_keys[start : start + KEYS_PER_SCAN]
            for start in range(0, len(sorted_keys), KEYS_PER_SCAN)
        )
        return union_all(
            rows.where(_build_in_predicate(self._sorted_by, keys))
            for keys in key_chunks
        )

    def _parts(
        self, before: int | None, keys_df: DataFrame | None = None
    ) -> list[Folder]:
        return [self.folder / segment.name for segment in self._current(before)]

    def _current(self, before: int | None = None) -> list[_Batches]:
        """Return the segments not superseded by compaction, oldest first."""
        active_segments: list[_Batches] = []
        for segment in sorted(
            map(_Batches.parse, self.folder.names()), key=lambda s: (s.first, -s.last)
        ):
            if (before is None or segment.last < before) and (
                not active_segments or segment.first > active_segments[-1].last
            ):
                active_segments.append(segment)
        return active_segments

    def _scan(self, segment_dirs: list[Folder]) -> DataFrame:
        if not segment_dirs:
            return empty_dataframe(self.folder.spark, self.schema)
        reader = self.folder.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(
            *(segment_dir.path for segment_dir in segment_dirs)
        ).select(*self.schema.names)

    def _combined(self, rows: DataFrame) -> DataFrame:
        return (
            conform_to_schema(self._combine(rows), self.schema)
            if self._combine
            else rows
        )

    def _write(self, rows: DataFrame, segment: _Batches) -> None:
        if write_once(
            rows.sortWithinPartitions(*self.key),
            self.folder,
            segment.name,
            _small_page_writer,
        ):
            self._written.add(segment)

    def _compact(self, before: int) -> None:
        active_segments = self._current(before)
        for generation in sorted({segment.generation for segment in active_segments}):
            segments = [
                segment
                for segment in active_segments
                if segment.generation == generation
            ]
            if len(segments) < COMPACT_AFTER:
                continue
            if generation == 0:
                self._remove_covered()
            compacted_df = self._combined(
                self._scan([self.folder / segment.name for segment in segments])
            )
            compacted_segment = _Batches(
                segments[0].first, segments[-1].last, generation + 1
            )
            self._write(compacted_df.repartitionByRange(*self.key), compacted_segment)

    def _remove_covered(self) -> None:
        """Delete segments this run wrote and compacted many batches ago. The delay gives readers time to finish."""
        for obsolete_segment in self._written - set(self._current()):
            (self.folder / obsolete_segment.name).remove()
            self._written.remove(obsolete_segment)


class DailyIndex(KeyedTable):
    """An insert-only table partitioned by day, its leading key column. A batch reads only the partitions for its days."""

    def __init__(self, folder: Folder, schema: StructType, key: Sequence[str]):
        super().__init__(folder, schema, key)
        self._days: dict[str, KeyedTable] = {}

    def upsert(self, rows: DataFrame, batch: int) -> None:
        segment = _Batches(batch, batch)
        partitioned_df = (
            conform_to_schema(rows, self.schema)
            .hint("rebalance", self.key[0])
            .sortWithinPartitions(*self.key)
        )
        for partition in write_split_once(
            partitioned_df, self.folder, self.key[0], segment.name, _small_page_writer
        ):
            self._day(partition)._written.add(segment)
            self._day(partition)._compact(before=batch)

    def read_days(self, *days: str) -> DataFrame:
        return self._scan(
            [
                segment_dir
                for day in days
                for segment_dir in self._day(f"{self.key[0]}={day}")._parts(None)
            ]
        )

    def read_between(self, first_day: str, last_day: str) -> DataFrame:
        stored_days = (
            partition.removeprefix(f"{self.key[0]}=")
            for partition in self.folder.names()
        )
        return self.read_days(
            *(day for day in stored_days if first_day <= day <= last_day)
        )

    def is_empty(self, before: int | None = None) -> bool:
        return all(
            self._day(partition).is_empty(before) for partition in self.folder.names()
        )

    def next_batch(self) -> int:
        return max(
            (self._day(partition).next_batch() for partition in self.folder.names()),
            default=1,
        )

    @property
    def _sorted_by(self) -> str:
        return self.key[1]

    def _parts(
        self, before: int | None, keys_df: DataFrame | None = None
    ) -> list[Folder]:
        if keys_df is None:
            partitions = self.folder.names()
        else:
            partitions = [
                f"{self.key[0]}={day}"
                for (day,) in keys_df.select(self.key[0]).distinct().collect()
            ]
        return [
            segment_dir
            for partition in partitions
            for segment_dir in self._day(partition)._parts(before)
        ]

    def _day(self, name: str) -> KeyedTable:
        if name not in self._days:
            data_schema = StructType(
                [field for field in self.schema if field.name != self.key[0]]
            )
            self._days[name] = KeyedTable(self.folder / name, data_schema, self.key[1:])
        return self._days[name]


def _build_in_predicate(column: str, keys: Sequence[int | str]) -> str:
    """Build a SQL ``IN`` predicate, since ``isin`` makes one JVM call per key. Strings are hex-encoded to avoid escaping."""
    literals = (
        f"string(X'{key.encode().hex()}')" if isinstance(key, str) else f"{key:d}L"
        for key in keys
    )
    return f"`{column}` IN ({', '.join(literals)})"


def _small_page_writer(rows: DataFrame) -> DataFrameWriter:
    return as_parquet(rows).option("parquet.page.row.count.limit", PAGE_ROWS)
