"""Write pages to WARC 1.1 archives and read individual records back by offset.

Each record is a separate gzip member, so it can be fetched with a single range read.
"""

import base64
import hashlib
import re
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from retailstream.llm.files import open_random_access, write_file
from retailstream.llm.frames import left_join_as_struct, stored
from retailstream.storage import Folder

GZIP_WBITS = 31
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
PLACEHOLDER_URL = "about:invalid"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SHA1_DIGEST_PATTERN = re.compile("sha1:([A-Z2-7]{32})")
RECORDS_PER_FILE = 100_000
BATCH_BYTES = 8 << 20

CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "timestamp": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "filename": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    id_column: str = "page_id",
    url: str = "url",
    payload: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one WARC record per row to ``folder`` and return the record locations as ``CAPTURE_SCHEMA`` rows.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest integer id is
    written as a response and the rest as revisit records. Rows tied for that id, or in a group with no ids, are all
    responses. A null payload is treated as empty. Spaces, control characters and non-ASCII characters in a record's
    URL are percent-encoded, and an empty URL is read back as null. A failed task may leave an orphaned file.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        F.col(url).cast("string").alias("url"),
        body.alias("payload"),
    )
    # Deduplicate on SHA-256: the records store SHA-1 digests, but SHA-1 collisions can be crafted.
    content_hash = F.unhex(F.sha2("payload", 256))
    groups = rows.where(F.length("payload") >= min_revisit_bytes).groupBy(
        content_hash.alias("content")
    )
    groups = groups.agg(
        F.count("*").alias("copies"),
        F.max(F.struct("page_id", "url")).alias("original"),
    )
    rows, match_column = left_join_as_struct(
        rows,
        content_hash,
        stored(groups.where("copies > 1").select("content", "original.*")),
    )
    original = F.when(
        F.col(match_column).page_id.isNotNull()
        & ~F.col(match_column).page_id.eqNullSafe(F.col("page_id")),
        F.col(match_column),
    )

    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    write_partition = partial(
        _write, Folder(pages.sparkSession, folder).uri(), capture_time, file_bytes
    )
    rows = rows.select("page_id", "url", "payload", original.alias("original"))
    return stored(rows.mapInArrow(write_partition, from_arrow_schema(CAPTURE_SCHEMA)))


def read_records(
    captures: DataFrame, folder: str, with_payload: bool = True
) -> DataFrame:
    """Read the record at each capture's ``filename``, ``offset`` and ``length`` as a ``RECORD_SCHEMA`` row.

    A response's size and digest are computed from the bytes read. A revisit has no payload and reports the size and
    digest of the original. A corrupt record raises an error.
    """
    offset_bucket = F.floor(F.col("offset") / BATCH_BYTES)
    locations = captures.select("filename", "offset", "length")
    # Set the partition count explicitly: the rows are tiny but trigger large reads, so size must not drive parallelism.
    num_partitions = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    locations = locations.repartition(
        num_partitions, "filename", offset_bucket
    ).sortWithinPartitions("filename", "offset")
    read_partition = partial(
        _read, Folder(captures.sparkSession, folder).uri(), with_payload
    )
    return locations.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def format_record(page: dict, digest: str, moment: datetime, record_id: str) -> bytes:
    """Serialize a page's ``page_id``, ``url`` and ``payload`` as a response, or a revisit if ``original`` is set."""
    original = page["original"]
    block = HTTP_HEADER % len(page["payload"]) + (b"" if original else page["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<urn:uuid:{record_id}>",
        "WARC-Date": f"{moment:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": _as_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To-Target-URI": _as_uri(original["url"]),
            "WARC-Refers-To-Date": fields["WARC-Date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, b"\r\n\r\n"])


def parse_record(record: bytes) -> dict:
    fields, body = split_header(record)
    size = int(fields.get("content-length", -1))
    if not record.startswith(b"WARC/1.") or body[size:] != b"\r\n\r\n":
        raise ValueError("not a whole WARC record")
    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, payload = split_header(body[:size]) if is_http else ({}, body[:size])
    metadata = extract_record_metadata(fields)
    if metadata["record_type"] == "revisit":
        return metadata | {
            "payload_bytes": _parse_int(http_headers.get("content-length")),
            "payload": None,
        }
    digest = payload_digest(payload)
    if metadata["payload_digest"] not in (None, digest):
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not match its digest"
        )
    return metadata | {
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "payload": payload,
    }


def extract_record_metadata(fields: dict[str, str]) -> dict:
    """Extract page metadata from WARC header fields. A digest that isn't a base32 SHA-1 is treated as missing."""
    url = fields.get("warc-target-uri", PLACEHOLDER_URL)
    digest = SHA1_DIGEST_PATTERN.fullmatch(fields.get("warc-payload-digest", ""))
    return {
        "page_id": _parse_int(fields.get("page-id")),
        # WARC 1.0 wraps the URI in angle brackets.
        "url": None if url == PLACEHOLDER_URL else re.sub(r"^<(.+)>$", r"\1", url),
        "record_type": fields["warc-type"],
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "payload_digest": digest and digest[1],
    }


def split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its header fields, keyed by lowercase name, and its body."""
    header, _, body = message.partition(b"\r\n\r\n")
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch[start : start + 256].to_pylist()


def _as_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else PLACEHOLDER_URL


def _parse_int(value: str | None) -> int | None:
    return int(value) if re.fullmatch("-?[0-9]+", value or "") else None


def _write(
    folder: str, moment: datetime, file_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    timestamp = f"{moment:%Y%m%d%H%M%S}"

    def iter_gzip_members(
        pages: Iterator[dict], captures: list[dict]
    ) -> Iterator[bytes]:
        offset = 0
        for page in pages:
            digest = payload_digest(page["payload"])
            member = zlib.compress(
                format_record(page, digest, moment, str(uuid.uuid4())), wbits=GZIP_WBITS
            )
            capture = {
                "page_id": page["page_id"],
                "url": page["url"],
                "timestamp": timestamp,
                "payload_digest": digest,
            }
            record_type = "revisit" if page["original"] else "response"
            captures.append(
                capture
                | {"record_type": record_type, "offset": offset, "length": len(member)}
            )
            yield member
            offset += len(member)
            if offset >= file_bytes or len(captures) >= RECORDS_PER_FILE:
                return

    pages = iter_rows(batches)
    for first_page in pages:
        captures = []
        filename = write_file(
            folder, ".warc.gz", iter_gzip_members(chain([first_page], pages), captures)
        )
        yield pa.RecordBatch.from_pylist(
            [capture | {"filename": filename} for capture in captures], CAPTURE_SCHEMA
        )


def _read(
    folder: str, with_payload: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for filename, locations in groupby(
        iter_rows(batches), key=lambda location: location["filename"]
    ):
        with open_random_access(f"{folder}/{filename}") as archive:
            for location in locations:
                record = zlib.decompress(
                    archive.read_at(location["length"], location["offset"]),
                    wbits=GZIP_WBITS,
                )
                records.append(
                    parse_record(record) | ({} if with_payload else {"payload": None})
                )
                buffered_bytes += len(record)
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
