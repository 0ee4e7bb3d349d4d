"""List the captures in existing WARC files so that archives from any crawler can be indexed."""

import re
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from retailstream.llm.files import open_random_access
from retailstream.llm.frames import stored
from retailstream.llm.warc import (
    BATCH_BYTES,
    CAPTURE_SCHEMA,
    GZIP_WBITS,
    extract_record_metadata,
    iter_rows,
    split_header,
)
from retailstream.storage import Folder

CAPTURE_TYPES = ("response", "revisit", "resource")
BLANK_LINE = b"\r\n\r\n"
INFLATE_BYTES = 1 << 15


class GzipMember(NamedTuple):
    """A gzip member's byte range, its content through at least the first blank line, and the size of the remainder."""

    offset: int
    length: int
    head: bytes
    skipped: int


def list_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively scan the ``.warc.gz`` files in ``folder`` into ``CAPTURE_SCHEMA`` rows for ``CaptureIndex.build``.

    Requests, metadata and other non-page records are skipped. Each task streams its files and holds one header in
    memory at a time. A file that is truncated or not compressed per record raises an error.
    """
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(folder)
    )
    scan_partition = partial(_scan, Folder(spark, folder).uri())
    return stored(
        files.select("path").mapInArrow(
            scan_partition, from_arrow_schema(CAPTURE_SCHEMA)
        )
    )


def _scan(folder: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in iter_rows(batches):
        filename = file["path"].removeprefix(f"{folder}/")
        with pa.BufferedInputStream(
            open_random_access(file["path"]), BATCH_BYTES
        ) as archive:
            for captures in batched(_iter_captures(archive, filename), 10_000):
                yield pa.RecordBatch.from_pylist(list(captures), CAPTURE_SCHEMA)


def _iter_captures(archive: pa.NativeFile, filename: str) -> Iterator[dict]:
    for member in _members(archive, filename):
        fields, body_prefix = split_header(member.head)
        block_bytes = len(body_prefix) + member.skipped - len(BLANK_LINE)
        if (
            not member.head.startswith(b"WARC/1.")
            or int(fields.get("content-length", -1)) != block_bytes
        ):
            raise ValueError(
                f"the gzip member at {member.offset} of {filename} is not one whole WARC record"
            )
        if fields["warc-type"] in CAPTURE_TYPES:
            location = {
                "filename": filename,
                "offset": member.offset,
                "length": member.length,
            }
            yield extract_record_metadata(fields) | location | {
                "timestamp": re.sub("[^0-9]", "", fields["warc-date"])[:14]
            }


def _members(archive: pa.NativeFile, filename: str) -> Iterator[GzipMember]:
    offset, buffer = 0, b""
    while buffer := buffer or archive.read(INFLATE_BYTES):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        head = b""
        member_size = 0
        content_size = 0
        while not decompressor.eof:
            if not (chunk := buffer or archive.read(INFLATE_BYTES)):
                raise ValueError(f"{filename} ends inside the record at {offset}")
            content = decompressor.decompress(chunk)
            if BLANK_LINE not in head:
                head += content
            buffer = decompressor.unused_data
            member_size = member_size + len(chunk) - len(buffer)
            content_size = content_size + len(content)
        yield GzipMember(offset, member_size, head, content_size - len(head))
        offset += member_size
