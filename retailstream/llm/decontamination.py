"""Detect benchmark contamination in documents using only built-in Spark functions.

1. Assign each item a window size and stride that fit within the run of words its edited copies keep intact.
2. Compute SimHash fingerprints of item and text windows, and pair near-duplicates with a multi-index Hamming search.
3. For each candidate pair, score every passage exactly in one sweep over the shingles the text and item share.

Items whose intact run is too short for a window are looked up by their anchors: their rarest shingles, chosen so
that the remaining ones cannot reach the similarity threshold (the prefix filter of Chaudhuri et al., "A primitive
operator for similarity joins in data cleaning", ICDE 2006).
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstream.llm.frames import (
    Materializer,
    left_join_as_struct,
    row_key,
    stored,
    text_or_empty,
    working_tables,
)
from retailstream.operators.joins import MAX_BROADCAST_ROWS, join_dimension
from retailstream.operators.versions import union_all

WINDOW_LENGTH_RATIO = 0.8
SIZE_CLASS_RATIO = 1.5
MAX_WINDOW = 63

MIN_INTACT_WORDS = 10
"""Minimum intact run for SimHash matching. Shorter windows have so few features that unrelated texts match."""

SHORT_WORD_BYTES = 4
"""Words up to this size are hashed with the next word. Otherwise, stop words would make all windows look similar."""

CHUNK_WORDS = 192
"""Stride, in words, between the overlapping chunks in which texts are fingerprinted."""

UNSPACED_SCRIPT_RANGES = (
    r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u1950-\u19DF\u1A20-\u1AAF\u1B00-\u1B7F\u3000-\u312F\u31A0-\u31FF"
    r"\u3400-\uA4CF\uA980-\uA9FF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}"
)
"""Scripts without spaces between words: Chinese, Japanese, Yi, Thai, Lao, Tai, Burmese, Khmer, Balinese, Javanese."""


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for treating a passage as a copy of a benchmark item.

    Words are lowercased runs of letters and digits; in scripts without spaces, each character is a word. Similarity
    is weighted containment: the weight of the item's shingles found in the passage, divided by the item's total
    weight. Shingles are IDF-weighted across items, so benchmark boilerplate contributes little. Insertions make a
    copy longer, so the passage is extended by ``margin`` times the item length on each side.

    A text is scored if one of its SimHash windows is within Hamming distance ``radius`` of one of the item's. This
    holds for every copy that meets ``similarity`` after word substitutions, deletions, insertions or moves. For a copy
    assembled from short, overlapping quotations it is likely but not guaranteed. If ``radius`` is None, all items
    are looked up by their anchors, which also finds all such copies.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int | None = 9
    margin: float = 0.25


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    matching: MatchConfig = MatchConfig(),
    index_rows: int = MAX_BROADCAST_ROWS,
    into: str = "leaks",
) -> DataFrame:
    """Add an array column ``into`` listing the ``benchmark`` (item_id, text) items found in each document.

    Each entry has the ``similarity`` and zero-based word offset ``start`` of the item's best match. Texts are searched
    in full. Null text is treated as empty, and documents with no match get an empty array. An item shorter than a
    shingle is treated as one shingle: it matches wherever its words appear consecutively, however common they are.
    Items with no words never match. Null and duplicate ids are allowed on both sides; items are deduplicated.

    The index is broadcast in shards of about ``index_rows`` rows. Document hashes are computed once and reused
    across all shards.
    """
    join_key = row_key(id_column, text)
    texts = docs.select(join_key.alias("key"), text_or_empty(text).alias("text"))
    items = benchmark.select("item_id", "text").distinct()
    items = items.select(
        F.xxhash64("item_id", "text").alias("item"),
        "item_id",
        _tokenize("text").alias("words"),
    )
    with working_tables(docs.sparkSession) as materialize:
        width = F.least(F.size("words"), F.lit(matching.shingle_words))
        items = materialize(items.where(F.size("words") > 0).withColumn("width", width))
        widths = sorted(
            row.width for row in items.select("width").distinct().collect()
        ) or [matching.shingle_words]
        weights = materialize(_compute_shingle_weights(items, widths))
        to_shingles = partial(_shingle_texts, widths=widths)
        if matching.radius is None:
            candidates = _find_anchor_candidates(
                to_shingles(texts),
                weights,
                matching.similarity,
                index_rows,
                materialize,
            )
        else:
            item_runs = materialize(
                items.join(_compute_intact_run_lengths(weights, matching), "item")
            )
            fits_window = F.col("intact") >= MIN_INTACT_WORDS
            simhash_matches = near_windows(
                texts,
                item_runs.where(fits_window),
                matching.radius,
                index_rows,
                materialize,
                F.col("intact"),
            )
            candidates = simhash_matches.select("key", "item")
            if not item_runs.where(~fits_window).isEmpty():
                fallback_weights = weights.join(
                    item_runs.where(~fits_window), "item", "left_semi"
                )
                candidates = candidates.union(
                    _find_anchor_candidates(
                        to_shingles(texts),
                        fallback_weights,
                        matching.similarity,
                        index_rows,
                        materialize,
                    )
                )
        candidate_pairs = candidates.select("key", "item").distinct()
        candidate_texts = join_dimension(
            texts, candidate_pairs.select("key"), "key", "left_semi", candidates.count()
        )
        matches = stored(
            _verify_candidates(
                candidate_pairs, to_shingles(candidate_texts), weights, matching
            )
        )
    match_list = F.sort_array(
        F.collect_list(F.struct("item_id", "similarity", "start"))
    ).alias("leaks")
    joined_df, struct_col = left_join_as_struct(
        docs, join_key, matches.groupBy("key").agg(match_list), matches.count()
    )
    return joined_df.withColumn(
        into, F.coalesce(F.col(struct_col).leaks, F.array())
    ).drop(struct_col)


def compute_window_strides(lengths: Iterable[int]) -> dict[int, int]:
    """Map each window size needed for these item lengths to its stride. Sizes are odd to avoid majority-vote ties."""
    strides, class_min_length = {}, 0
    for length in sorted(lengths):
        if length >= SIZE_CLASS_RATIO * class_min_length:
            size = min(int(WINDOW_LENGTH_RATIO * length) - 1 | 1, MAX_WINDOW)
            class_min_length = length
            strides.setdefault(size, length - size)
    return strides


def near_windows(
    texts: DataFrame,
    items: DataFrame,
    radius: int,
    index_rows: int,
    materialize: Materializer = stored,
    intact_length: Column | None = None,
) -> DataFrame:
    """Return ``key``, ``item``, ``start`` and ``length`` of passages with a window within ``radius`` of an item's.

    ``intact_length`` is the number of consecutive item words a copy preserves (all by default). Items with similar run
    lengths share a window size and stride that sum to the shortest run, so a copy always contains a window aligned
    with one of the item's. Two fingerprints within the radius differ by at most one bit in some block, so indexing
    the items' blocks and their one-bit neighbours finds every match (Norouzi et al., "Fast search in
    Hamming space with multi-index hashing", CVPR 2012).
    """
    length = F.size("words")
    max_length = math.ceil(MAX_WINDOW / WINDOW_LENGTH_RATIO)
    intact_length = length if intact_length is None else intact_length
    lengths = [
        row[0]
        for row in items.select(F.least(intact_length, F.lit(max_length)))
        .distinct()
        .collect()
    ]
    strides = compute_window_strides(lengths or [max_length])
    stride_map = F.create_map(
        *(F.lit(value) for pair in strides.items() for value in pair)
    )

    window_size = F.array_max(
        F.map_keys(
            F.map_filter(
                stride_map, lambda size, stride: size + stride <= intact_length
            )
        )
    )
    sized_items = items.select(
        F.struct("item", length.alias("length")),
        "words",
        F.create_map(window_size, F.lit(1)),
    )
    # Periodic items produce duplicate windows. Keeping the first per stride phase is enough to align any copy.
    phase = F.col("start") % stride_map[F.col("size")]
    index = materialize(
        compute_fingerprints(sized_items.toDF("key", "words", "strides"), max(strides))
        .groupBy("key", "size", F.col("fingerprint").alias("item_fingerprint"), phase)
        .agg(F.min("start").alias("offset"))
        .select(
            "key.*",
            "offset",
            "item_fingerprint",
            _explode_block_keys("item_fingerprint", radius, flips=True),
        )
        .sortWithinPartitions("block")
    )
    num_shards = max(math.ceil(index.count() / index_rows), 1)

    tokenized_df = texts.select(
        "key", _tokenize("text").alias("words"), stride_map.alias("strides")
    )
    windows = compute_fingerprints(tokenized_df, max(strides))
    if num_shards > 1:
        windows = materialize(windows)
    probes = windows.select(
        "key",
        "start",
        "fingerprint",
        _explode_block_keys("fingerprint", radius, flips=False),
    )
    shard_id = F.pmod(F.xxhash64("item_fingerprint", "item"), F.lit(num_shards))
    within_radius = (
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
        <= radius
    )
    passage_cols = (
        "key",
        "item",
        (F.col("start") - F.col("offset")).alias("start"),
        "length",
    )
    nonempty_shards = (
        [n for (n,) in index.select(shard_id).distinct().collect()]
        if num_shards > 1
        else [0]
    )
    # Materialize each shard's matches before broadcasting the next shard.
    shard_matches = (
        probes.join(F.broadcast(index.where(shard_id == n)), "block").where(
            within_radius
        )
        for n in nonempty_shards
    )
    return union_all(
        materialize(df.select(*passage_cols).distinct()) for df in shard_matches
    )


def compute_fingerprints(texts: DataFrame, max_window_size: int) -> DataFrame:
    """Return ``key``, ``size``, ``start`` and the SimHash ``fingerprint`` for each sliding window of ``texts``.

    ``texts`` must have ``key``, ``words`` and ``strides`` (a map from window size to stride). Every word except the
    last contributes one feature hash.
    """
    words = F.col("words")
    last_pos = F.greatest(F.size("words") - 2, F.lit(0))

    def hash_feature(pos: Column) -> Column:
        word = F.get(words, pos)
        return F.xxhash64(
            word,
            F.when(F.octet_length(word) <= SHORT_WORD_BYTES, F.get(words, pos + 1)),
        )

    def hash_chunk(start: Column) -> Column:
        return F.transform(
            F.sequence(
                start, F.least(start + CHUNK_WORDS + max_window_size - 2, last_pos)
            ),
            hash_feature,
        )

    chunks = F.transform(F.sequence(F.lit(0), last_pos, F.lit(CHUNK_WORDS)), hash_chunk)
    hashes = F.col("hashes")
    size = F.col("size")
    offset = F.col("offset")
    chunk_start = F.col("stretch") * CHUNK_WORDS
    stride = F.col("stride")
    min_offset = F.pmod(-chunk_start, stride)
    max_offset = F.least(F.size(hashes) - size, F.lit(CHUNK_WORDS - 1))
    windows = (
        texts.select("key", "strides", F.posexplode(chunks).alias("stretch", "hashes"))
        .select("*", F.explode("strides").alias("size", "stride"))
        .withColumn(
            "offset",
            F.explode(
                F.when(
                    min_offset <= max_offset, F.sequence(min_offset, max_offset, stride)
                )
            ),
        )
        .select("key", "size", chunk_start + offset, F.slice(hashes, offset + 1, size))
        .toDF("key", "size", "start", "hashes")
    )
    # Pad with alternating all-zero and all-one values, which cancel out, so one adder circuit handles all window sizes.
    padding = [
        F.lit(-(n % 2)).cast("long")
        for n in range(2 ** max_window_size.bit_length() - 1)
    ]
    padded_hashes = [
        F.coalesce(F.get(hashes, n), padding[n]) for n in range(max_window_size)
    ] + padding[max_window_size:]
    return _bitwise_majority(
        _break_codegen_stage(windows),
        ["key", "size", "start"],
        padded_hashes,
        "fingerprint",
    )


def _bitwise_majority(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    values: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Compute the majority of 2 ** k - 1 longs at each of the 64 bit positions.

    Carry-save adders count all bit positions at once: three values of one weight become a sum of that weight and a
    carry of the next. The most significant bit of the count is the majority.
    """
    planes = [[f"vote_{n}" for n in range(len(values))]] + [
        [] for _ in range(len(values).bit_length() - 1)
    ]
    df = _break_codegen_stage(
        df.select(
            *passthrough_cols,
            *(value.alias(column) for value, column in zip(values, planes[0])),
        )
    )
    while not planes[-1]:
        adder_exprs = [[] for _ in planes]
        for weight, plane in enumerate(planes):
            while len(plane) >= 3:
                a, b, c, *plane = plane
                adder_exprs[weight].append(f"{a} ^ {b} ^ {c}")
                adder_exprs[weight + 1].append(f"({a} & {b}) | ({c} & ({a} ^ {b}))")
            adder_exprs[weight] += plane
        planes = [
            [f"bits_{weight}_{n}" for n in range(len(plane))]
            for weight, plane in enumerate(adder_exprs)
        ]
        df = df.selectExpr(
            *passthrough_cols,
            *(
                f"{e} AS {n}"
                for pair in zip(adder_exprs, planes)
                for e, n in zip(*pair)
            ),
        )
    return _break_codegen_stage(
        df.select(*passthrough_cols, F.col(planes[-1][0]).alias(output_col))
    )


def _break_codegen_stage(df: DataFrame) -> DataFrame:
    """End a whole-stage codegen stage without a shuffle. The JVM would not compile all steps as one method."""
    return df.coalesce(2**31 - 1)


def _explode_block_keys(fingerprint_col: str, radius: int, flips: bool) -> Column:
    """Emit a key (window size, block index, bits) per block, plus one per one-bit neighbour if ``flips`` is set."""
    num_blocks = max(radius // 2 + 1, 2)
    keys = []
    for block_idx, (low, high) in enumerate(
        pairwise(64 * n // num_blocks for n in range(num_blocks + 1))
    ):
        bits = F.shiftrightunsigned(fingerprint_col, low).bitwiseAND(
            (1 << high - low) - 1
        )
        key = F.shiftleft(
            F.col("size").cast("long") * num_blocks + block_idx,
            math.ceil(64 / num_blocks),
        ).bitwiseOR(bits)
        keys += [key, *(key.bitwiseXOR(1 << bit) for bit in range(high - low) if flips)]
    return F.explode(F.array(*keys)).alias("block")


def _compute_shingle_weights(items: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return the first ``offset``, IDF ``weight`` and item's ``total`` weight for each ``item`` and ``shingle``."""
    length = F.size("words").alias("length")
    shingles = F.coalesce(
        *(F.when(F.col("width") == width, _hash_shingles(width)) for width in widths)
    )
    item_shingles = (
        items.select(
            "item", "item_id", length, F.posexplode(shingles).alias("offset", "shingle")
        )
        .groupBy("item", "item_id", "length", "shingle")
        .agg(F.min("offset").alias("offset"))
    )
    # Use integer weights so sums do not depend on aggregation order.
    idf = F.round(1000 * F.log1p(items.count() / F.count("*"))).cast("long")
    weights = join_dimension(
        item_shingles,
        item_shingles.groupBy("shingle").agg(idf.alias("weight")),
        "shingle",
    )
    return weights.withColumn("total", F.sum("weight").over(Window.partitionBy("item")))


def _compute_intact_run_lengths(weights: DataFrame, matching: MatchConfig) -> DataFrame:
    """Compute how many consecutive words of each ``item`` stay ``intact`` in any copy meeting the similarity threshold.

    Taking shingles by descending weight gives the minimum number a copy must retain. Each contiguous run also needs
    the words that complete its last shingle, which bounds the number of runs. The longest run is at least the average.
    """
    weight_desc_window = Window.partitionBy("item").orderBy(F.desc("weight"), "shingle")
    ranked_df = weights.withColumn(
        "share", F.sum("weight").over(weight_desc_window) / F.col("total")
    )
    min_counts = ranked_df.groupBy("item", "length").agg(
        (F.count_if(F.col("share") < matching.similarity) + 1).alias("kept")
    )
    min_shingles = F.col("kept")
    trailing_words = F.least(F.lit(matching.shingle_words), "length") - 1
    max_runs = F.least(
        min_shingles,
        F.floor(F.try_divide(F.col("length") - min_shingles, trailing_words)),
    )
    return min_counts.select(
        "item", (F.ceil(min_shingles / max_runs) + trailing_words).alias("intact")
    )


def _find_anchor_candidates(
    text_shingles: DataFrame,
    weights: DataFrame,
    threshold: float,
    index_rows: int,
    materialize: Materializer,
) -> DataFrame:
    """Return the (``key``, ``item``) pairs where the text contains one of the item's anchor shingles."""
    weight_asc_window = Window.partitionBy("item").orderBy("weight", "shingle")
    ranked_df = weights.withColumn(
        "share", F.sum("weight").over(weight_asc_window) / F.col("total")
    )
    index = materialize(
        ranked_df.where(F.col("share") >= threshold).select("item", "shingle")
    )
    num_shards = max(math.ceil(index.count() / index_rows), 1)
    if num_shards > 1:
        text_shingles = materialize(text_shingles)
    probes = text_shingles.select("key", F.explode("shingles").alias("shingle"))
    shard_id = F.pmod(F.xxhash64("item", "shingle"), F.lit(num_shards))
    # Materialize each shard's matches before broadcasting the next shard.
    shard_matches = (
        probes.join(F.broadcast(index.where(shard_id == n)), "shingle")
        for n in range(num_shards)
    )
    return union_all(
        materialize(df.select("key", "item").distinct()) for df in shard_matches
    )


def _verify_candidates(
    candidate_pairs: DataFrame,
    text_shingles: DataFrame,
    weights: DataFrame,
    matching: MatchConfig,
) -> DataFrame:
    """Return ``key``, ``item_id``, ``similarity`` and ``start`` of each pair's best passage that meets the threshold."""
    num_weights = weights.count()
    positions = text_shingles.select(
        "key", F.posexplode("shingles").alias("place", "shingle")
    )
    matched_positions = join_dimension(
        positions, weights.select("shingle"), "shingle", "left_semi", num_weights
    ).distinct()
    candidate_shingles = join_dimension(
        candidate_pairs,
        weights.drop("item_id", "total"),
        "item",
        dimension_rows=num_weights,
    )
    matches = matched_positions.join(
        candidate_shingles, ["key", "shingle"]
    ).repartition("key", "item")
    matches = matches.withColumn(
        "before",
        F.lag("place").over(
            Window.partitionBy("key", "item", "shingle").orderBy("place")
        ),
    )
    pos = F.col("place")
    weight = F.col("weight")
    length = F.col("length")
    last_offset = F.greatest(length - matching.shingle_words, F.lit(0))
    score_cols = "shared", "inner", "aligned"

    def build_delta(start: Column, score_col: str, delta: Column) -> Column:
        fields = (
            (delta if name == score_col else F.lit(0)).cast("long").alias(name)
            for name in score_cols
        )
        return F.struct(start.alias("start"), *fields)

    def build_range_deltas(score_col: str, margin: Column) -> list[Column]:
        """Build deltas that add a match's weight to each passage where it is the shingle's first occurrence."""
        first_start = F.greatest(
            pos - last_offset - margin, F.col("before") + margin + 1
        )
        return [
            build_delta(first_start, score_col, weight),
            build_delta(pos + margin + 1, score_col, -weight),
        ]

    deltas = F.array(
        *build_range_deltas("shared", F.ceil(length * matching.margin).cast("int")),
        *build_range_deltas("inner", F.lit(0)),
        build_delta(pos - F.col("offset"), "aligned", F.lit(1)),
    )
    cumulative_window = Window.partitionBy("key", "item").orderBy("start")
    passages = (
        matches.select("key", "item", F.inline(deltas))
        .groupBy("key", "item", "start")
        .agg(*(F.sum(name).alias(name) for name in score_cols))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in ("shared", "inner")}
        )
    )
    # Adjacent start offsets cover the same copy. Break ties by least reliance on the margins, then by best alignment.
    rank = F.struct(*score_cols, (-F.col("start")).alias("earliness"))
    best_passages = passages.groupBy("key", "item").agg(F.max(rank).alias("best"))
    totals = weights.where(F.col("offset") == 0).select("item", "item_id", "total")
    scored_df = join_dimension(
        best_passages, totals, "item", dimension_rows=num_weights
    ).select(
        "key",
        "item_id",
        (F.col("best.shared") / F.col("total")).alias("similarity"),
        F.greatest(-F.col("best.earliness"), F.lit(0)).alias("start"),
    )
    return scored_df.where(F.col("similarity") >= matching.similarity)


def _shingle_texts(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return ``key`` and ``shingles``, with one row per text and shingle width."""
    tokenized_df = texts.select("key", _tokenize("text").alias("words"))
    # Emit the shingles from a generator so the filter Spark infers from a later explode cannot recompute them.
    return tokenized_df.select(
        "key", F.explode(F.array(*map(_hash_shingles, widths))).alias("shingles")
    )


def _hash_shingles(width: int) -> Column:
    """Hash each run of ``width`` consecutive ``words``, so row counts bound broadcast size for any word length."""
    words = F.col("words")
    positions = F.when(
        F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width)
    )
    return F.transform(
        positions,
        lambda pos: F.xxhash64(*(F.get(words, pos + n) for n in range(width))),
    )


def _tokenize(text: str) -> Column:
    word_pattern = rf"[a-z[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED_SCRIPT_RANGES}]]]+|[\p{{L}}\p{{N}}]\p{{M}}*"
    return F.regexp_extract_all(F.lower(text_or_empty(text)), F.lit(word_pattern), 0)
