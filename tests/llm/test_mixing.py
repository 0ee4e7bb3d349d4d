from collections import Counter

import pytest

from retailstream.llm.mixing import build_cyclic_weights, plan_mixture
from tests.llm.corpus import assert_extra_columns_unchanged, generate_text, table

DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def reference_capped_targets(sizes, weights):
    """Compute per-source targets by iteratively capping sources at their limit and redistributing the excess."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if scale * weights[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped


def sum_by_key(pairs):
    sums = Counter()
    for key, value in pairs:
        sums[key] += value
    return sums


def test_each_source_contributes_its_exact_target_word_count(spark):
    counts = {"B": 300, "a": 200, "z": 5, "é": 90, None: 60}
    weights = {"B": 3, "a": 1, "z": 2, "é": 3, None: 1}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, source, f"\t{generate_text(n, n % 40)}\n")
        for n, source in enumerate(sources)
    ]
    rows += [(-1, "a", None), (-2, "a", ""), (None, "a", "no\xa0id here")]
    docs = table(spark, rows, DOCUMENT_SCHEMA)
    texts = {doc_id: text or "" for doc_id, _, text in rows}
    assert dict(build_cyclic_weights(docs, (3, 1, 2)).collect()) == weights
    weights_df = spark.createDataFrame(
        list(weights.items()), "source string, weight int"
    )

    mixture = plan_mixture(docs, weights_df)
    allocation = mixture.allocation().collect()
    mixed_rows = mixture.rows().collect()
    targets = reference_capped_targets(
        sum_by_key(
            (source, len((text or "").encode().split())) for _, source, text in rows
        ),
        weights,
    )
    assert {row.source: row.target for row in allocation} == pytest.approx(targets)
    assert sum_by_key((row.source, row.taken) for row in allocation) == {
        s: int(t + 0.5) for s, t in targets.items()
    }
    assert len(allocation) == len(rows) and all(
        0 <= row.taken <= 2 * row["size"] for row in allocation
    )

    assert sum_by_key((row.doc_id, row.n_words) for row in mixed_rows) == sum_by_key(
        (row.id, row.taken) for row in allocation
    )
    assert all(
        len(row.text.encode().split()) == row.n_words
        and texts[row.doc_id].startswith(row.text)
        for row in mixed_rows
    )
    assert_extra_columns_unchanged(mixed_rows)
    assert set(
        plan_mixture(docs.repartition(5), weights_df).allocation().collect()
    ) == set(allocation)


def test_truncates_long_text_and_splits_allocation_across_duplicate_rows(spark):
    rows = [
        (1, "long", generate_text(1, 199_970)),
        *[(2, "twins", generate_text(2, 10))] * 2,
        (3, "out", generate_text(3, 10)),
    ]
    weights_df = spark.createDataFrame(
        [("long", 99_994), ("twins", 2), ("twins", 4), ("out", None)], "s string, w int"
    )
    mixed_df = plan_mixture(
        table(spark, rows, DOCUMENT_SCHEMA), weights_df, total_share=0.5
    ).rows()
    assert sorted(mixed_df.select("doc_id", "text").collect()) == [
        (1, generate_text(1, 99_994)),
        (2, generate_text(2, 3)),
        (2, generate_text(2, 3)),
    ]


def test_handles_empty_input(spark):
    docs = table(spark, [], DOCUMENT_SCHEMA)
    mixture = plan_mixture(docs, build_cyclic_weights(docs, (1,)))
    assert mixture.allocation().collect() == mixture.rows().collect() == []
