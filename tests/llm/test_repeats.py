import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from retailstream.llm.frames import read_table
from retailstream.llm.queries import repeated_passages
from retailstream.llm.repeats import remove_repeats
from retailstream.llm.suffix_sort import Suffixes
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    replace_words,
    generate_text,
    table,
)


def reference_remove_repeats(texts, min_length):
    """Yield the removed byte spans and the remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    windows_by_doc = [
        [
            hash(data[start : start + min_length])
            for start in range(len(data) - min_length + 1)
        ]
        for data in encoded
    ]
    window_counts = Counter(
        window for doc_windows in windows_by_doc for window in doc_windows
    )
    for data, doc_windows in zip(encoded, windows_by_doc):
        repeat_mask = bytearray(len(data))
        for start in (
            start
            for start, window in enumerate(doc_windows)
            if window_counts[window] > 1
        ):
            repeat_mask[start : start + min_length] = b"\1" * min_length
        remaining = b"".join(
            data[slice(*match.span())] for match in re.finditer(b"\0+", repeat_mask)
        )
        yield [match.span() for match in re.finditer(b"\1+", repeat_mask)], remaining


def reference_shared_spans(texts, ngram_size):
    """Yield, for each text, the word spans covered by its first occurrence of each n-gram shared with another text."""
    token_lists = [(text or "").encode().split() for text in texts]
    first_offsets_by_doc = [
        {
            hash(tuple(words[start : start + ngram_size])): start
            for start in reversed(range(len(words) - ngram_size + 1))
        }
        for words in token_lists
    ]
    doc_frequencies = Counter(
        ngram for first_offsets in first_offsets_by_doc for ngram in first_offsets
    )
    for words, first_offsets in zip(token_lists, first_offsets_by_doc):
        shared_mask = bytearray(len(words))
        for start in (
            start
            for ngram, start in first_offsets.items()
            if doc_frequencies[ngram] > 1
        ):
            shared_mask[start : start + ngram_size] = b"\1" * ngram_size
        yield [match.span() for match in re.finditer(b"\1+", shared_mask)]


def assert_matches_reference(docs, min_length, **options):
    rows = remove_repeats(docs, min_length=min_length, **options).collect()
    assert len(rows) == docs.count()
    assert [(row.removed, row.kept) for row in rows] == list(
        reference_remove_repeats([row.text for row in rows], min_length)
    )
    assert_extra_columns_unchanged(rows)


@pytest.mark.parametrize(
    "base", [0x9E3779B97F4A7C15, 1], ids=["good hash", "colliding hash"]
)
def test_suffixes_are_sorted_within_their_groups(base):
    rng = np.random.default_rng(1)
    data = rng.integers(0, 2, 900, np.uint8)
    starts = rng.integers(0, 800, 300)
    lengths = rng.integers(0, 99, 300)
    order, lcp_lengths = Suffixes(data, starts, lengths, base).sort(
        np.array([1, 200, 2, 97])
    )
    suffixes = [
        data[start : start + length].tobytes() for start, length in zip(starts, lengths)
    ]
    for first, stop in ((0, 1), (1, 201), (201, 203), (203, 300)):
        assert [suffixes[n] for n in order[first:stop]] == sorted(
            suffixes[first:stop]
        ) and lcp_lengths[first] == 0
    for left, right, length in zip(order[1:200], order[2:201], lcp_lengths[2:201]):
        assert suffixes[left][:length] == suffixes[right][:length]
        assert (
            len(suffixes[left]) == length
            or suffixes[left][length] != suffixes[right][length]
        )


@pytest.mark.parametrize(("min_length", "bucket_pieces"), [(14, 4096), (17, 20)])
def test_removes_overlapping_repeats_with_two_letter_alphabet(
    spark, min_length, bucket_pieces
):
    rng = random.Random(min_length)
    texts = ["".join(rng.choices("aé", k=rng.randint(0, 60))) for _ in range(80)]
    assert_matches_reference(
        table(spark, enumerate(texts)), min_length, bucket_pieces=bucket_pieces
    )


def test_handles_edge_case_rows_and_skewed_buckets(spark):
    passage = generate_text(1, 120)
    ascii_text = generate_text(2, 300).replace("é", "e")
    rows = [
        (
            n,
            f"{generate_text(100 + n, 40)} {replace_words(passage, n)} {generate_text(300 + n, 40)}",
        )
        for n in range(150)
    ]
    rows += [
        (200, None),
        (201, ""),
        (None, generate_text(3, 90)),
        (None, generate_text(3, 90)),
        (1, generate_text(4, 90)),
    ]
    rows += [
        (202, "a" * 401),
        (203, "b" * 400),
        (204, "ha " * 30_000),
        (205, f"{generate_text(5, 40_000)} {generate_text(5, 90)}"),
    ]
    rows += [(206, f"<{ascii_text[:400]}>"), (207, f"({ascii_text[:400]})")]
    rows += [(208, f"<{ascii_text[400:799]}>"), (209, f"({ascii_text[400:799]})")]
    rows += [
        (210, ascii_text[800:1100]),
        (211, ascii_text[1100:1400]),
        (212, ascii_text[800:1400]),
    ]
    assert_matches_reference(table(spark, rows), 400, bucket_pieces=16)


def test_handles_empty_input(spark):
    assert_matches_reference(table(spark, []), 400)


@pytest.mark.parametrize(("passage_words", "bucket_pieces"), [(1, 4096), (11, 20)])
def test_detects_shared_passages_in_texts_with_internal_repeats(
    spark, passage_words, bucket_pieces
):
    rng = random.Random(passage_words)
    rows = [
        (n, " ".join(rng.choices(["a", "éh"], k=rng.randint(0, 60)))) for n in range(80)
    ]
    rows += [
        (80, None),
        (81, " \n"),
        (82, "ha " * 500),
        (None, generate_text(1, 30)),
        (None, generate_text(1, 30)),
        (1, generate_text(2, 30)),
    ]
    actual = remove_repeats(
        table(spark, rows), passage_words=passage_words, bucket_pieces=bucket_pieces
    ).collect()
    assert len(actual) == len(rows)
    assert [row.shared for row in actual] == list(
        reference_shared_spans([row.text for row in actual], passage_words)
    )
    assert_extra_columns_unchanged(actual)


def test_report_flags_shared_passages_over_50_words_below_removal_threshold(
    spark, tmp_path
):
    long_words, short_words, unshared_words = (
        [f"{prefix}{n}" for n in range(count)]
        for prefix, count in (("a", 51), ("b", 50), ("c", 60))
    )
    passages = [
        " ".join(long_words),
        "\n".join(long_words),
        " ".join(short_words),
        " ".join(short_words),
        " ".join(unshared_words * 2),
    ]
    rows = [(n, f"before{n} {passage} after{n}") for n, passage in enumerate(passages)]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = repeated_passages(spark, str(tmp_path)).orderBy("doc_id")
    actual = report.select("n_removed", "shares_passage", "n_shared_words").collect()
    assert actual == [(0, True, 51)] * 2 + [(0, False, 0)] * 3


def test_report_matches_reference_on_sample_documents(spark, sample_dir):
    ids, texts = zip(
        *read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, text, (spans, remaining) in zip(
            ids, texts, reference_remove_repeats(texts, 400)
        )
    ]
    expected = [
        (*row, bool(spans), sum(end - start for start, end in spans))
        for row, spans in zip(expected, reference_shared_spans(texts, 51))
    ]
    assert sorted(repeated_passages(spark, sample_dir).collect()) == sorted(expected)
