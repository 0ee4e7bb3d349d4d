import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from retailstream.llm.near_duplicates import (
    drop_near_duplicates,
    cluster_near_duplicates,
)
from retailstream.llm.order_minhash import OrderMinHash, has_alignment
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    replace_words,
    generate_text,
    table,
    words,
)


def lcs_length(left, right):
    """Return the length of the longest common subsequence, using unbanded dynamic programming."""
    row = np.zeros(len(right) + 1, int)
    for symbol in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right == symbol))
        )
    return row[-1]


def reference_clusters(texts):
    token_lists = [text.lower().split() for text in texts]
    shingles = [
        np.array(
            [hash(tuple(tokens[n : n + 5])) for n in range(max(len(tokens) - 4, 1))]
        )
        for tokens in token_lists
    ]
    cluster_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
        if min_id != max_id and np.isin(shingles[i], shingles[j]).any():
            matches = lcs_length(shingles[i], shingles[j])
            if 5 * matches >= 4 * (len(shingles[i]) + len(shingles[j]) - matches):
                cluster_ids = [
                    min_id if cluster_id == max_id else cluster_id
                    for cluster_id in cluster_ids
                ]
    return cluster_ids


def test_banded_alignment_matches_full_lcs():
    rng = np.random.default_rng(1)
    for _ in range(200):
        left = rng.integers(0, rng.integers(2, 60), rng.integers(1, 120))
        right = np.roll(left, rng.integers(0, 50))[rng.random(len(left)) < 0.9]
        max_matches = lcs_length(left, right)
        assert has_alignment(left, right, max_matches) and not has_alignment(
            left, right, max_matches + 1
        )


def test_sketches_are_sensitive_to_order_and_repetition():
    minhash = OrderMinHash(shingle_words=1, sketches=400)
    original = [f"w{n}" for n in range(900)]
    variants = [original, original[100:] + words(1, 100), original[::-1], original * 2]
    original_sketch, *variant_sketches = minhash.sketch(
        *minhash.shingle(pa.array([" ".join(tokens) for tokens in variants]))
    )
    edited_similarity, reversed_similarity, doubled_similarity = (
        np.mean(original_sketch == sketch) for sketch in variant_sketches
    )
    assert (
        abs(edited_similarity - 0.8**4) < 0.08
        and reversed_similarity == 0
        and doubled_similarity < 0.12
    )


def test_clusters_match_all_pairs_reference_when_buckets_are_split(spark):
    rng = random.Random(2)
    hub_text = generate_text(1, 150)
    chain_text = generate_text(2, 150)
    passage = generate_text(3, 100)
    texts = [
        replace_words(hub_text, *rng.sample(range(0, 150, 7), rng.randint(2, 5)))
        for _ in range(90)
    ]
    texts += [replace_words(chain_text, *range(0, 12 * step, 6)) for step in range(10)]
    texts += [f"{passage} {generate_text(10 + n, 30)}" for n in range(20)]
    texts += [
        f"{generate_text(4, 80)} {generate_text(5, 80)}",
        f"{generate_text(5, 80)} {generate_text(4, 80)}",
        generate_text(6, 104),
        generate_text(6, 84),
    ]
    texts += [generate_text(7, 104), generate_text(7, 83), *texts[:5]]
    rng.shuffle(texts)
    expected = reference_clusters(texts)
    assert 30 < len(set(expected)) < 110
    rows = cluster_near_duplicates(
        table(spark, enumerate(texts)), block_texts=4
    ).collect()
    assert [row.class_id for row in sorted(rows)] == expected


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two  WORDS"),
        (6, "two others"),
        (6, "two others"),
    ]
    rows += [
        (None, "Two words"),
        (8, long_text),
        (-9, replace_words(long_text, *range(0, 100_000, 999))),
    ]
    rows += [(10, f"{generate_text(1, 50_000)} {generate_text(2, 50_000)}")]
    deduplicated = drop_near_duplicates(table(spark, rows)).collect()
    assert sorted((row.doc_id for row in deduplicated), key=str) == [
        -9,
        1,
        10,
        4,
        6,
        None,
    ]
    assert_extra_columns_unchanged(deduplicated)


def test_handles_skewed_doc_ids(spark):
    rows = [(7, generate_text(1, 100))] * 30_000 + [
        (7, generate_text(n, 100)) for n in range(2, 300)
    ]
    rows += [
        (8, replace_words(generate_text(1, 100), 50)),
        (9, replace_words(generate_text(2, 100), 50)),
        (10, generate_text(300, 100)),
    ]
    clusters = (
        cluster_near_duplicates(table(spark, rows))
        .select("doc_id", "class_id")
        .distinct()
    )
    assert sorted(clusters.collect()) == [(7, 7), (8, 7), (9, 7), (10, 10)]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []
