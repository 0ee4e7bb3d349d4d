import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from retailstream.llm import arrays
from retailstream.llm.frames import read_table
from retailstream.llm.quality import (
    score_quality,
    compute_text_statistics,
    train_quality_model,
)
from tests.llm.corpus import assert_extra_columns_unchanged, generate_text, table


def reference_quality_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                n + offset
                for n, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(8)
            }
        ),
        "n_stutters": sum(
            word == next_word for word, next_word in zip(words, words[1:])
        ),
    }


def test_text_statistics_match_reference(monkeypatch):
    monkeypatch.setattr(arrays, "CHUNK_BYTES", 900)
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b\n",
        "b\n",
        "\n",
        " \t\n",
        "é#",
        "😀",
        "\xa0",
        "\r\n",
        "\x1c",
        "\x85",
        "<|>",
        "\0",
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(1, 15)], k=rng.randint(0, 90)))
        for _ in range(400)
    ]
    texts += [
        None,
        "",
        generate_text(1, 8),
        generate_text(1, 8),
        generate_text(2, 100_000) + " " + generate_text(2, 50),
    ]
    actual = compute_text_statistics(pa.array(texts))
    for index, text in enumerate(texts):
        expected = reference_quality_metrics(text or "")
        assert {name: actual[name][index] for name in expected} == expected


def test_model_is_accurate_on_held_out_documents(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    scored_df = score_quality(
        docs, train_quality_model(docs, labels.where(~is_held_out)), into="verdict"
    )
    rows = (
        scored_df.join(labels.where(is_held_out), "doc_id")
        .select("quality", "verdict.*")
        .collect()
    )
    positives_kept, negatives_kept = (
        [row.kept for row in rows if row.quality == label and not row.base_failed]
        for label in (1, 0)
    )
    assert sum(positives_kept) > 0.98 * len(positives_kept) and sum(
        negatives_kept
    ) < 0.1 * len(negatives_kept)


def test_falls_back_to_heuristic_rules_without_usable_labels(spark):
    at_threshold = (
        f"{generate_text(1, 15)} {generate_text(2, 70)} {generate_text(1, 15)}"
    )
    texts = [
        None,
        "",
        generate_text(3, 19),
        generate_text(3, 20),
        generate_text(3, 20),
        at_threshold,
        at_threshold.replace(generate_text(2, 70), generate_text(2, 69)),
    ]
    docs = table(spark, [(None, text) for text in texts])
    model = train_quality_model(
        docs, spark.createDataFrame([(None, 1), (1, None)], "doc_id long, quality int")
    )
    rows = score_quality(docs, model).collect()
    assert [row.quality.kept for row in rows] == [
        False,
        False,
        False,
        True,
        True,
        True,
        False,
    ]
    assert_extra_columns_unchanged(rows)
    assert score_quality(docs.limit(0), model).collect() == []
