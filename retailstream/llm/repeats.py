"""Remove all long duplicate byte substrings from a corpus using a distributed sparse suffix array.

Each window of ``min_length`` bytes has an anchor: the position of its minimizer, the lowest-hashing substring of a
quarter of that length. Identical windows have the same anchor offset, so only suffixes at anchors need sorting, and
only within a bucket of those with the same minimizer. A piece is the span of text whose windows share an anchor.

1. List the anchors of every text in one pass. Extract only pieces whose bucket has more than one member.
2. Shuffle pieces by bucket and suffix-sort them to find the repeated span around each anchor.
3. Sort buckets too large for one task in shards. Split their pieces into narrower ones, which share more bytes and
   so fall into smaller buckets, then repeat. Identical pieces are deduplicated before the shuffle.

Shared word passages are found with the same algorithm, after encoding each word as a fixed-width code.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstream.llm.arrays import (
    HIGH_32_BITS_MASK,
    counts_to_offsets,
    byte_view,
    chunks,
    expand_runs,
    to_list_array,
    run_starts,
    mix64,
    hash_windows,
    hash_words,
)
from retailstream.llm.frames import (
    Materializer,
    left_join_as_struct,
    row_key,
    stored,
    text_or_empty,
    working_tables,
)
from retailstream.llm.suffix_sort import PrefixHashes, find_repeats_at_anchors
from retailstream.operators.joins import join_dimension
from retailstream.operators.versions import union_all

SCAN_WINDOWS = 1 << 16
SORT_BATCH_ROWS = 4096
NARROWING = 8
WORD_CODE_BYTES = 6

# Rows with a bucket are pieces still to be sorted. Rows with a null bucket are confirmed repeated spans.
FINDINGS_SCHEMA = (
    "key {key}, start long, end long, bucket long, anchor long, piece binary"
)


class Pieces(NamedTuple):
    """Byte ranges in a buffer, each with its source row index."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    buckets: np.ndarray

    def take(self, selection: np.ndarray) -> "Pieces":
        return Pieces(*(column[selection] for column in self))


def remove_repeats(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    min_length: int = 400,
    passage_words: int | None = None,
    bucket_pieces: int = SORT_BATCH_ROWS,
) -> DataFrame:
    """Add ``removed``, the maximal repeated byte spans as ``start`` and ``end``, and ``kept``, the remaining bytes.

    A byte of the UTF-8 text is repeated if it lies in a ``min_length``-byte window that also occurs elsewhere, in the
    same text or another. All occurrences are removed. Removal may split a character, so ``kept`` is binary.
    Null text is treated as empty. Ids may be null or duplicated: every row is processed, and duplicate rows count as
    repeats. ``bucket_pieces`` limits memory per task and does not affect the result.

    Copied passages can evade the byte threshold if their words are short or their whitespace differs. Setting
    ``passage_words`` adds a ``shared`` column with the maximal word spans, as ``start`` and ``end``, covered by
    windows of that many words that also occur in another row. These are reported but not removed. Words are compared
    by 48-bit hash, and a passage repeated within a text is reported at its first occurrence.
    """
    if min_length < 1 or bucket_pieces < 2:
        raise ValueError("min_length must be at least 1 and bucket_pieces at least 2")
    if passage_words is not None and passage_words < 1:
        raise ValueError("passage_words must be at least 1")
    key = row_key(id_column, text)
    texts = docs.select(key.alias("key"), text_or_empty(text).alias("text"))
    with working_tables(docs.sparkSession) as materialize:
        spans = stored(
            _merge_spans(
                _find_repeated_spans(texts, min_length, bucket_pieces, materialize)
            )
        )
    if passage_words:
        with working_tables(docs.sparkSession) as materialize:
            passages = _merge_spans(
                _find_shared_word_spans(
                    texts, passage_words, bucket_pieces, materialize
                )
            )
            spans = stored(
                spans.join(
                    passages.withColumnRenamed("runs", "passages"), "key", "full"
                )
            )
    joined, struct_column = left_join_as_struct(docs, key, spans)
    removed = F.coalesce(F.col(struct_column).runs, F.array())
    remaining_bytes = F.arrow_udf(_remove_spans, "binary")(text_or_empty(text), removed)
    passage_columns = (
        {"shared": F.coalesce(F.col(struct_column).passages, F.array())}
        if passage_words
        else {}
    )
    return joined.withColumns(
        {"removed": removed, "kept": remaining_bytes, **passage_columns}
    ).drop(struct_column)


def _find_shared_word_spans(
    texts: DataFrame, width: int, bucket_pieces: int, materialize: Materializer
) -> DataFrame:
    key_type = texts.schema["key"].dataType.simpleString()
    encoded = texts.mapInArrow(
        partial(_encode_words, width),
        f"key struct<owner: {key_type}, place: long>, text binary",
    )
    # Round inward to whole words, since a match may extend a few bytes into the codes of adjacent non-matching words.
    return _find_repeated_spans(
        encoded, width * WORD_CODE_BYTES, bucket_pieces, materialize
    ).select(
        F.col("key.owner").alias("key"),
        (F.col("key.place") + F.ceil(F.col("start") / WORD_CODE_BYTES)).alias("start"),
        (F.col("key.place") + F.floor(F.col("end") / WORD_CODE_BYTES)).alias("end"),
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, bucket_pieces: int, materialize: Materializer
) -> DataFrame:
    key_type = texts.schema["key"].dataType.simpleString()
    anchor_lists = materialize(
        texts.mapInArrow(
            partial(_list_anchors, length), f"key {key_type}, buckets array<long>"
        )
    )
    anchors = anchor_lists.select("key", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        anchors.groupBy("bucket").count().where(F.col("count") > 1).select("bucket")
    )
    candidates = materialize(
        join_dimension(anchors, shared_buckets, "bucket")
        .groupBy("key")
        .agg(F.collect_set("bucket").alias("buckets"))
    )

    schema = FINDINGS_SCHEMA.format(key=key_type)
    findings = [
        materialize(
            texts.join(candidates, "key").mapInArrow(
                partial(_extract_pieces, length), schema
            )
        )
    ]
    cell = length
    while not (pieces := findings[-1].where(F.col("bucket").isNotNull())).isEmpty():
        groups = _repartition_by_bucket(pieces, bucket_pieces, materialize)
        cell = max(cell // NARROWING, 1)
        findings.append(
            materialize(
                groups.mapInArrow(
                    partial(_find_repeats_in_groups, length, cell), schema
                )
            )
        )
    return union_all(findings).where(F.col("bucket").isNull())


def _repartition_by_bucket(
    pieces: DataFrame, bucket_pieces: int, materialize: Materializer
) -> DataFrame:
    """Repartition and sort by ``group``: a whole bucket, or one shard of a skewed bucket (flagged ``crowded``)."""
    shard_counts = pieces.groupBy("bucket").agg(
        F.ceil(F.count("*") / bucket_pieces).alias("shards")
    )
    skewed_buckets = materialize(shard_counts.where(F.col("shards") > 1))
    shard = F.pmod(F.xxhash64("key", "start"), F.col("shards"))
    grouped = join_dimension(
        pieces, skewed_buckets, "bucket", "left", skewed_buckets.count()
    ).select(
        "key",
        "start",
        "anchor",
        "piece",
        F.xxhash64("bucket", shard).alias("group"),
        F.col("shards").isNotNull().alias("crowded"),
    )
    return grouped.repartition("group").sortWithinPartitions("group")


def _merge_spans(spans: DataFrame) -> DataFrame:
    window = Window.partitionBy("key").orderBy("start", "end")
    max_prior_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.select("key", "start", "end")
        .distinct()
        .withColumn("after_gap", F.col("start") > max_prior_end)
        .withColumn("run", F.count_if("after_gap").over(window))
        .groupBy("key", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("span")).alias("runs"))
    )


def _encode_words(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each text as segments of word codes, deduplicating its ``width``-word windows to prevent self-matches."""
    for batch in batches:
        for rows in (batch[chunk] for chunk in chunks(batch["text"])):
            hashes, counts = hash_words(rows["text"])
            text_indices, positions = expand_runs(counts)
            window_starts = np.flatnonzero(positions + width <= counts[text_indices])
            salted_hashes = hash_windows(hashes, width)[window_starts] ^ mix64(
                text_indices[window_starts]
            )
            first_occurrences = window_starts[~pd.Index(salted_hashes).duplicated()]
            is_segment_start = run_starts(
                first_occurrences - np.arange(len(first_occurrences))
            ) | run_starts(text_indices[first_occurrences])
            starts, ends = (
                first_occurrences[is_segment_start],
                first_occurrences[np.roll(is_segment_start, -1)] + width,
            )

            codes = np.ascontiguousarray(
                hashes.view(np.uint8).reshape(-1, hashes.itemsize)[:, :WORD_CODE_BYTES]
            )
            segments = pa.array(
                [codes[start:end].tobytes() for start, end in zip(starts, ends)],
                pa.binary(),
            )
            key = pa.StructArray.from_arrays(
                [rows["key"].take(text_indices[starts]), positions[starts]],
                ["owner", "place"],
            )
            yield pa.record_batch({"key": key, "text": segments})


def _split_by_anchor(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[Pieces]:
    """Split the texts in ``data`` into pieces, one bounded chunk at a time. Each window belongs to exactly one piece."""
    minimizer_length = max(length // 4, 1)
    for chunk_start in range(0, len(data) - length + 1, SCAN_WINDOWS):
        hashes = PrefixHashes(
            data[chunk_start : chunk_start + SCAN_WINDOWS + length - 1]
        ).rolling(minimizer_length)
        minimizers = hashes & HIGH_32_BITS_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        n_covered = 1
        while step := min(n_covered, length - minimizer_length + 1 - n_covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            n_covered = n_covered + step

        is_piece_start = run_starts(minimizers)
        is_piece_start[
            offsets[
                (offsets >= chunk_start) & (offsets < chunk_start + len(minimizers))
            ]
            - chunk_start
        ] = True
        starts = np.flatnonzero(is_piece_start)
        anchors = (minimizers[starts] & ~HIGH_32_BITS_MASK).astype(np.int64)
        rows = np.searchsorted(offsets, chunk_start + starts, "right") - 1
        ends = np.minimum(
            chunk_start + np.append(starts[1:], len(minimizers)) + length - 1,
            offsets[rows + 1],
        )
        pieces = Pieces(
            rows,
            chunk_start + starts,
            ends,
            chunk_start + anchors,
            hashes[anchors].view(np.int64),
        )
        yield pieces.take(pieces.ends - pieces.starts >= length)


def _list_anchors(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pieces in _split_by_anchor(*byte_view(batch["text"]), length):
            # Periodic text has the same minimizer in every period. Two occurrences suffice to mark its bucket as shared.
            is_run_start = run_starts(pieces.rows) | run_starts(pieces.buckets)
            pieces = pieces.take(is_run_start | np.roll(is_run_start, 1))
            rows, counts = np.unique(pieces.rows, return_counts=True)
            buckets = to_list_array(pieces.buckets, counts_to_offsets(counts))
            yield pa.record_batch({"key": batch["key"].take(rows), "buckets": buckets})


def _extract_pieces(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in (batch[chunk] for chunk in chunks(batch["text"])):
            data, offsets = byte_view(rows["text"])
            shared_buckets = np.sort(rows["buckets"].flatten().to_numpy())
            for pieces in _split_by_anchor(data, offsets, length):
                is_shared = (
                    shared_buckets.take(
                        np.searchsorted(shared_buckets, pieces.buckets), mode="clip"
                    )
                    == pieces.buckets
                )
                yield from _deduplicate_pieces(
                    pieces.take(is_shared), data, rows["key"], offsets[:-1]
                )


def _find_repeats_in_groups(
    length: int, cell: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_group(batches):
        data, offsets = byte_view(batch["piece"])
        base_offsets = offsets[:-1] - batch["start"].to_numpy()
        anchors = base_offsets + batch["anchor"].to_numpy()
        groups = batch["group"].to_numpy()
        group_sizes = np.diff(np.flatnonzero(run_starts(groups)), append=len(groups))
        starts, ends = find_repeats_at_anchors(
            data, offsets, anchors, group_sizes, length
        )
        repeats = Pieces(np.arange(len(batch)), starts, ends, anchors, groups)
        yield _build_span_batch(repeats.take(ends > starts), batch["key"], base_offsets)

        skewed_rows = np.flatnonzero(batch["crowded"].to_numpy(zero_copy_only=False))
        pending = repeats._replace(starts=offsets[:-1], ends=offsets[1:]).take(
            skewed_rows
        )
        yield from _deduplicate_pieces(
            _narrowed(pending, data, length, cell), data, batch["key"], base_offsets
        )


def _rebatch_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of about ``SORT_BATCH_ROWS`` rows, split at group boundaries."""
    buffered = []
    for batch in batches:
        for offset in range(0, len(batch), SORT_BATCH_ROWS):
            rows = pa.concat_batches(
                [*buffered, batch[offset : offset + SORT_BATCH_ROWS]]
            )
            last_group_start = int(
                np.flatnonzero(run_starts(rows["group"].to_numpy()))[-1]
            )
            if last_group_start:
                yield rows[:last_group_start]
            buffered = [rows[last_group_start:]]
    yield from buffered


def _narrowed(pieces: Pieces, data: np.ndarray, length: int, cell: int) -> Pieces:
    """Split pieces by binning their windows on distance from the anchor, with a bin width of ``cell``.

    All windows in a bin overlap on the same ``length - cell + 1`` bytes, whose hash becomes the new bucket key.
    """
    max_distances = pieces.anchors - pieces.starts
    min_distances = pieces.anchors - pieces.ends + length
    parent_indices, bin_offsets = expand_runs(
        max_distances // cell - min_distances // cell + 1
    )
    pieces = pieces.take(parent_indices)
    distances = (max_distances[parent_indices] // cell - bin_offsets) * cell
    overlap_starts = pieces.anchors - distances
    buckets = [
        xxhash.xxh3_64_intdigest(data[start : start + length - cell + 1], seed=distance)
        for start, distance in zip(overlap_starts.tolist(), distances.tolist())
    ]
    return pieces._replace(
        starts=np.maximum(pieces.starts, overlap_starts - cell + 1),
        ends=np.minimum(pieces.ends, overlap_starts + length),
        buckets=np.array(buckets, np.uint64).view(np.int64),
    )


def _deduplicate_pieces(
    pieces: Pieces, data: np.ndarray, keys: pa.Array, base_offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Emit byte-identical pieces as repeated spans, then emit one copy of each distinct piece for sorting."""
    view, first_index_by_bytes = memoryview(data), {}
    indexed_spans = enumerate(zip(pieces.starts.tolist(), pieces.ends.tolist()))
    first_indices = np.array(
        [
            first_index_by_bytes.setdefault(bytes(view[start:end]), i)
            for i, (start, end) in indexed_spans
        ],
        np.int64,
    )
    if len(first_index_by_bytes) < len(first_indices):
        yield _build_span_batch(
            pieces.take(np.bincount(first_indices)[first_indices] > 1),
            keys,
            base_offsets,
        )
    if first_index_by_bytes:
        distinct_pieces = pieces.take(np.unique(first_indices))
        yield _build_findings_batch(
            distinct_pieces,
            keys,
            base_offsets,
            pa.array(distinct_pieces.buckets),
            pa.array(list(first_index_by_bytes), pa.binary()),
        )


def _build_span_batch(
    pieces: Pieces, keys: pa.Array, base_offsets: np.ndarray
) -> pa.RecordBatch:
    """Build a batch of repeated spans from ``pieces``, merging overlaps. The pieces must be sorted by position."""
    is_span_start = np.ones(len(pieces.starts), bool)
    is_span_start[1:] = pieces.starts[1:] >= pieces.ends[:-1]
    merged = pieces.take(is_span_start)._replace(
        ends=pieces.ends[np.roll(is_span_start, -1)]
    )
    count = len(merged.rows)
    return _build_findings_batch(
        merged,
        keys,
        base_offsets,
        pa.nulls(count, pa.int64()),
        pa.nulls(count, pa.binary()),
    )


def _build_findings_batch(
    pieces: Pieces,
    keys: pa.Array,
    base_offsets: np.ndarray,
    buckets: pa.Array,
    data: pa.Array,
) -> pa.RecordBatch:
    """Build a ``FINDINGS_SCHEMA`` batch. ``base_offsets`` gives the buffer offset where each row's text would start."""
    start, end, anchor = (
        positions - base_offsets[pieces.rows]
        for positions in (pieces.starts, pieces.ends, pieces.anchors)
    )
    key = keys.take(pieces.rows)
    return pa.record_batch(
        {
            "key": key,
            "start": start,
            "end": end,
            "bucket": buckets,
            "anchor": anchor,
            "piece": data,
        }
    )


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    data, offsets = byte_view(texts)
    spans = removed.flatten()
    rows = removed.value_parent_indices().to_numpy()
    starts, ends = (
        offsets[rows] + spans.field(name).to_numpy() for name in ("start", "end")
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    output_offsets = offsets - counts_to_offsets(
        np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    )
    buffers = [None, pa.py_buffer(output_offsets), pa.py_buffer(data[keep_mask])]
    return pa.Array.from_buffers(pa.large_binary(), len(texts), buffers).cast(
        pa.binary()
    )
