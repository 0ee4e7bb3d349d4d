"""A two-level index from URLs to records in web archives.

Captures are sorted by a key that starts with the reversed host, so a domain and its subdomains are stored together.
Each shard is a file of gzip blocks with one line per capture, plus a sparse block index with one line per block.
A lookup binary-searches the block index, reads only the blocks that may contain its keys, and binary-searches those.
"""

import json
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from retailstream.llm.files import open_random_access, write_file
from retailstream.llm.warc import CAPTURE_SCHEMA, GZIP_WBITS, iter_rows
from retailstream.llm.web import url_host, url_path, url_query
from retailstream.storage import Folder

SHARD_SCHEMA = pa.schema(
    {
        "first": pa.string(),
        "last": pa.string(),
        "blocks": pa.string(),
        "directory": pa.string(),
    }
)
PROBE_SCHEMA = pa.schema(
    {
        "low": pa.string(),
        "high": pa.string(),
        "blocks": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def url_key(url: Column) -> Column:
    """Build a SURT-style sort key, replacing spaces and control characters with ``%20``.

    For example, ``https://Blog.example.org/a?b#c`` becomes ``org,example,blog)/a?b``.
    """
    key = F.concat(
        _reverse_host(url_host(url)), F.lit(")"), url_path(url), url_query(url)
    )
    return F.regexp_replace(key, r"[\x00-\x20]", "%20")


@dataclass(frozen=True)
class CaptureIndex:
    """A capture index stored in ``folder``. Lookups return ``CAPTURE_SCHEMA`` rows for use with ``read_records``."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls, captures: DataFrame, folder: str, block_lines: int = 1000
    ) -> "CaptureIndex":
        """Index every capture, writing at most one shard per shuffle partition.

        Captures of one URL may span multiple blocks and shards. URLs that are null or have no host share a key.
        """
        spark = captures.sparkSession
        sort_cols = ("key", "timestamp", "filename", "offset")
        fields_json = F.to_json(
            F.struct(*(name for name in CAPTURE_SCHEMA.names if name != "timestamp"))
        )
        keyed_df = captures.select(
            *CAPTURE_SCHEMA.names, url_key(F.col("url")).alias("key")
        )
        sorted_df = keyed_df.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        lines_df = sorted_df.select(
            "key", F.concat_ws(" ", "key", "timestamp", fields_json).alias("line")
        )
        write_partition = partial(
            _write_shard, Folder(spark, folder).uri(), block_lines
        )
        # Spark commits the shard manifest, so files from failed task attempts never become part of the index.
        lines_df.mapInArrow(
            write_partition, from_arrow_schema(SHARD_SCHEMA)
        ).write.parquet(f"{folder}/shards")
        return cls(spark, folder)

    def of_urls(self, urls: DataFrame, url: str = "url") -> DataFrame:
        """Return the captures whose key matches any of ``urls``. Each capture is returned once."""
        key = url_key(F.col(url).cast("string"))
        return self._search(
            urls.select(key.alias("low"), F.concat(key, F.lit(" ")).alias("high"))
        )

    def of_domains(self, domains: DataFrame, domain: str = "domain") -> DataFrame:
        """Return the distinct captures of ``domains`` and their subdomains."""
        prefix = _reverse_host(url_host(F.concat(F.lit("://"), F.col(domain))))
        key_ranges = [
            F.struct(
                F.concat(prefix, F.lit(sep)).alias("low"),
                F.concat(prefix, F.lit(chr(ord(sep) + 1))).alias("high"),
            )
            for sep in "),"
        ]
        return self._search(
            domains.dropna(subset=[domain]).select(F.inline(F.array(*key_ranges)))
        ).distinct()

    def _search(self, key_ranges: DataFrame) -> DataFrame:
        """Return captures with ``low <= key < high``, partitioning by block to spread wide ranges across tasks."""
        folder = Folder(self.spark, self.folder).uri()
        manifest_df = self.spark.read.schema(from_arrow_schema(SHARD_SCHEMA)).parquet(
            f"{self.folder}/shards"
        )
        shards = sorted(map(tuple, manifest_df.collect()))
        sorted_ranges = (
            key_ranges.distinct().repartitionByRange("low").sortWithinPartitions("low")
        )
        probes = sorted_ranges.mapInArrow(
            partial(_find_blocks, folder, shards), from_arrow_schema(PROBE_SCHEMA)
        )
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        probes_by_block = probes.repartition(
            num_partitions, "blocks", "offset"
        ).sortWithinPartitions("blocks", "offset")
        return probes_by_block.mapInArrow(
            partial(_search_blocks, folder), from_arrow_schema(CAPTURE_SCHEMA)
        )


def _reverse_host(host: Column) -> Column:
    hostname = F.regexp_replace(F.substring_index(host, "@", -1), r":\d*\z", "")
    return F.array_join(F.reverse(F.split(hostname, r"\.")), ",")


def _write_shard(
    folder: str, block_lines: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_index = []

    def compress_blocks() -> Iterator[bytes]:
        offset = 0
        for rows in batched(iter_rows(batches), block_lines):
            block = zlib.compress(
                "".join(row["line"] + "\n" for row in rows).encode(), wbits=GZIP_WBITS
            )
            block_index.append((rows[0]["key"], rows[-1]["key"], offset, len(block)))
            offset += len(block)
            yield block

    data_file = write_file(folder, ".cdxj.gz", compress_blocks())
    if block_index:
        index_file = write_file(
            folder,
            ".idx",
            (json.dumps(entry).encode() + b"\n" for entry in block_index),
        )
        yield pa.record_batch(
            [[block_index[0][0]], [block_index[-1][1]], [data_file], [index_file]],
            SHARD_SCHEMA,
        )


def _find_overlapping_entries(
    entries: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    """Return the ``(first_key, last_key, ...)`` entries that overlap ``[low, high)``. ``entries`` must be sorted."""
    return entries[
        bisect_left(entries, low, key=lambda e: e[1]) : bisect_left(
            entries, high, key=lambda e: e[0]
        )
    ]


def _find_blocks(
    folder: str, shards: Sequence[tuple], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    @lru_cache(maxsize=2)
    def load_block_index(filename: str) -> list:
        with open_random_access(f"{folder}/{filename}") as reader:
            return [json.loads(line) for line in reader.read().splitlines()]

    probes = (
        key_range | {"blocks": data_file, "offset": offset, "length": length}
        for key_range in iter_rows(batches)
        for _, _, data_file, index_file in _find_overlapping_entries(
            shards, **key_range
        )
        for _, _, offset, length in _find_overlapping_entries(
            load_block_index(index_file), **key_range
        )
    )
    return _to_record_batches(probes, PROBE_SCHEMA)


def _search_blocks(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_captures() -> Iterator[dict]:
        probes_by_block = groupby(
            iter_rows(batches),
            key=lambda probe: (probe["blocks"], probe["offset"], probe["length"]),
        )
        for (data_file, offset, length), probes in probes_by_block:
            with open_random_access(f"{folder}/{data_file}") as reader:
                block = zlib.decompress(
                    reader.read_at(length, offset), wbits=GZIP_WBITS
                )
            lines = [line.decode().split(" ", 2) for line in block.splitlines()]
            keys = [key for key, _, _ in lines]
            for probe in probes:
                for _, timestamp, fields_json in lines[
                    bisect_left(keys, probe["low"]) : bisect_left(keys, probe["high"])
                ]:
                    yield json.loads(fields_json) | {"timestamp": timestamp}

    return _to_record_batches(iter_captures(), CAPTURE_SCHEMA)


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(batch), schema)
        for batch in batched(rows, 10_000)
    )
