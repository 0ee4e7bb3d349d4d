import math
import random
import uuid
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailstream.llm.decontamination import (
    MatchConfig,
    find_contamination,
    compute_fingerprints,
    near_windows,
)
from retailstream.llm.queries import contaminated_documents
from retailstream.storage import Folder
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    replace_words,
    generate_text,
    table,
    words,
)

ITEM_SCHEMA = "item_id long, text string"


def reference_simhashes(spark, text, window_size):
    """Compute the SimHash of every sliding window by per-bit majority vote."""
    features = [
        (word, None if len(word.encode()) > 4 else next_word)
        for word, next_word in pairwise(text.split())
    ]
    hashes = (
        spark.createDataFrame(features, "a string, b string")
        .select(F.xxhash64("a", "b"))
        .collect()
    )
    bits = np.unpackbits(np.array(hashes).view(np.uint8)).reshape(-1, 64)
    bit_counts = np.lib.stride_tricks.sliding_window_view(
        bits, window_size, axis=0
    ).sum(axis=2)
    return np.packbits(2 * bit_counts > window_size).view(np.int64)


def test_fingerprints_match_reference_simhashes(spark):
    strides = {1: 1, 11: 7, 47: 1}
    texts = spark.createDataFrame(
        [(1, words(1, 500), strides)],
        "key int, words array<string>, strides map<int, int>",
    )
    actual = (
        compute_fingerprints(texts, 47).select("size", "start", "fingerprint").collect()
    )
    windows_by_size = {
        size: list(enumerate(reference_simhashes(spark, generate_text(1, 500), size)))
        for size in strides
    }
    expected = [
        (size, *window)
        for size, stride in strides.items()
        for window in windows_by_size[size][::stride]
    ]
    assert sorted(actual) == expected


def test_sharded_index_finds_exactly_the_windows_within_hamming_radius(spark):
    item = generate_text(1, 20)
    window_size = 15
    stride = 5
    radius = 9
    text = " ".join(
        f"{replace_words(item, n % 20, n * 7 % 20, mark=f'x{n}')} {generate_text(50 + n, 3)}"
        for n in range(60)
    )
    differing_bits = reference_simhashes(spark, text, window_size)[
        ::stride, None
    ] ^ reference_simhashes(spark, item, window_size)
    distances = np.bitwise_count(differing_bits.view(np.uint64))
    assert {radius, radius + 1} <= set(distances.ravel())
    items = spark.createDataFrame([(1, item.split())], "item long, words array<string>")
    matches = near_windows(
        spark.createDataFrame([(1, text)], "key int, text string"),
        items,
        radius,
        index_rows=300,
    )
    expected = {
        window * stride - offset for window, offset in np.argwhere(distances <= radius)
    }
    assert {row.start for row in matches.collect()} == expected


def test_detects_contamination_at_any_offset_without_flagging_clean_texts(spark):
    items = {
        length: generate_text(length, length) for length in (5, 9, 14, 29, 58, 300)
    }
    common_prefix = "which of the following is"
    items |= {
        1: f"{common_prefix} {generate_text(1, 30)}",
        2: f"{common_prefix} {generate_text(2, 30)}",
        3: "too short",
        4: None,
        None: generate_text(4, 20),
    }
    cases = [
        (
            f"{generate_text(400, offset)} {items[item_id]} {generate_text(401, offset % 2)}",
            [(item_id, 1.0, offset)],
        )
        for item_id in (5, 9, 14, 29, 58, 300, None)
        for offset in (0, 1, 2, 7, 150, 191, 192, 383)
    ]
    common_weight, rare_weight = (
        round(1000 * math.log1p(10 / item_frequency)) for item_frequency in (2, 1)
    )
    cases += [
        (f"{generate_text(402, 60_000)} {items[14]}", [(14, 1.0, 60_000)]),
        (
            f"«{items[9].upper()}»\n{items[14].replace(' ', ', ')}",
            [(9, 1.0, 0), (14, 1.0, 9)],
        ),
        (replace_words(items[300], 100, 200), [(300, pytest.approx(286 / 296), 0)]),
        (
            replace_words(items[1], 0),
            [
                (
                    1,
                    pytest.approx(
                        30 * rare_weight / (30 * rare_weight + common_weight)
                    ),
                    0,
                )
            ],
        ),
        ("too short", [(3, 1.0, 0)]),
        *[
            (text, [])
            for text in (
                None,
                "",
                "short too",
                common_prefix,
                generate_text(300, 150),
                " ".join(words(29, 29)[::-1]),
            )
        ],
    ]
    docs = table(spark, [(None, text) for text, _ in cases + cases[:3]])
    rows = find_contamination(
        docs, table(spark, list(items.items()) * 2, ITEM_SCHEMA)
    ).collect()
    assert len(rows) == len(cases) + 3
    assert {row.text: row.leaks for row in rows} == dict(cases)
    assert_extra_columns_unchanged(rows)


def test_insertion_reduces_similarity_only_by_affected_shingles(spark):
    item, insertion = words(1, 300), words(2, 70)
    docs = [
        (
            position,
            " ".join(words(3, 90) + item[:position] + insertion + item[position:]),
        )
        for position in (100, 150, 200)
    ]
    rows = find_contamination(
        table(spark, docs), table(spark, [(1, generate_text(1, 300))], ITEM_SCHEMA)
    ).collect()
    assert [[leak.similarity for leak in row.leaks] for row in rows] == [
        [pytest.approx(292 / 296)]
    ] * 3


def reference_similar_passages(texts, items):
    """Return the best passage similarity for each (text, item) pair scoring at least 0.8, by brute force."""

    def build_shingles(tokens):
        return set(zip(*(tokens[n:] for n in range(5))))

    item_frequencies = Counter(
        shingle for item in items for shingle in build_shingles(item)
    )
    similarities = {}
    for item_id, item in enumerate(items):
        weights = {
            shingle: round(1000 * math.log1p(len(items) / item_frequencies[shingle]))
            for shingle in build_shingles(item)
        }
        window_size = len(item) + 2 * math.ceil(len(item) / 4)
        for doc_id, text in enumerate(texts):
            overlaps = (
                build_shingles(text[start : start + window_size]) & weights.keys()
                for start in range(len(text))
            )
            similarities[doc_id, item_id] = max(
                sum(map(weights.get, overlap)) for overlap in overlaps
            ) / sum(weights.values())
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def test_detects_all_edited_copies_meeting_similarity_threshold(spark):
    rng = random.Random(1)
    items = [words(length, length) for length in (24, 36, 54)]
    items += [words(1, 12) + words(2, 20), words(1, 12) + words(3, 20), words(4, 7) * 4]
    copies = [
        item[:position] + words(100 + position, n_added) + item[position + n_removed :]
        for item in items
        for position in range(0, len(item), 3)
        for n_added, n_removed in ((4, 0), (len(item) // 2, 0), (1, 1), (0, 2))
    ]
    copies += [
        item[position:] + item[:position]
        for item in items
        for position in (8, len(item) // 2)
    ]
    copies += [item[: len(item) // 2] * 3 for item in items] + [
        item[:15] + words(5, 60) + item[15:] for item in items
    ]
    texts = [
        words(6, rng.randrange(13)) + copy + words(7, rng.randrange(3))
        for copy in copies
    ]
    docs, benchmark = (
        [(n, " ".join(tokens)) for n, tokens in enumerate(token_lists)]
        for token_lists in (texts, items)
    )
    rows = find_contamination(
        table(spark, docs), table(spark, benchmark, ITEM_SCHEMA)
    ).collect()
    actual = {
        (row.doc_id, leak.item_id): leak.similarity
        for row in rows
        for leak in row.leaks
    }
    assert actual == reference_similar_passages(texts, items)


def test_report_uses_hamming_search_for_candidate_generation(
    spark, tmp_path, monkeypatch
):
    item = words(1, 44)
    copies = [
        item,
        item[22:] + item[:22],
        item[:15] + words(2, 4) + item[15:30] + words(3, 4) + item[30:],
    ]
    texts = [
        " ".join(words(4, prefix_length) + copy)
        for copy in copies
        for prefix_length in range(5)
    ]
    table(spark, enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, [(1, " ".join(item))], ITEM_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    def collect_contamination_flags():
        return [
            row.contaminated
            for row in contaminated_documents(spark, str(tmp_path)).collect()
        ]

    assert collect_contamination_flags() == [True] * len(texts)
    monkeypatch.setattr(
        "retailstream.llm.decontamination.near_windows",
        lambda *args: near_windows(*args).limit(0),
    )
    assert collect_contamination_flags() == [False] * len(texts)


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(radius=9)])
def test_detects_short_items_and_cjk_text(spark, matching):
    # The questions are synthetic test data.
    chinese = "小明有三个苹果又买了五个现在一共有几个"
    japanese = "りんごはぜんぶでいくつありますか"
    items = table(
        spark,
        enumerate(["quorvex", "name the largest moon", chinese, japanese, "?!"]),
        ITEM_SCHEMA,
    )
    cases = {
        "A Quorvex.": [(0, 1.0, 1)],
        "So, name the largest moon!": [(1, 1.0, 1)],
        f"请问{chinese}呢": [(2, 1.0, 2)],
        f"quizでは{japanese}ね": [(3, 1.0, 3)],
        f"quorvexes name the largest planet?! {chinese[:9]}": [],
    }
    rows = find_contamination(
        table(spark, enumerate(cases)), items, matching=matching
    ).collect()
    assert {row.text: row.leaks for row in rows} == cases


@pytest.mark.parametrize("index_rows", [3, 500])
def test_sharding_preserves_results_and_cleans_up_intermediate_files(
    spark, tmp_path, monkeypatch, index_rows
):
    def make_temp_work_folder(spark, label):
        return Folder(spark, tmp_path) / f"{label}-{uuid.uuid4().hex}"

    for module in ("retailstream.storage", "retailstream.llm.frames"):
        monkeypatch.setattr(f"{module}.work_folder", make_temp_work_folder)
    items = table(spark, [(n, generate_text(n, 20)) for n in range(2)], ITEM_SCHEMA)
    docs = table(
        spark,
        [
            (n, f"{generate_text(50 + n, 30 + n)} {generate_text(n, 20)}")
            for n in range(3)
        ],
    )
    result_df = find_contamination(docs, items, index_rows=index_rows)
    assert {row.doc_id: row.leaks for row in result_df.collect()} == {
        0: [(0, 1.0, 30)],
        1: [(1, 1.0, 31)],
        2: [],
    }
    assert len({file.parent for file in tmp_path.rglob("*.parquet")}) == 1


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [(1, generate_text(1, 5))]), ([(1, generate_text(1, 90))], [])],
)
def test_handles_empty_input(spark, docs, items):
    rows = find_contamination(
        table(spark, docs), table(spark, items, ITEM_SCHEMA)
    ).collect()
    assert [row.leaks for row in rows] == [[]] * len(docs)
