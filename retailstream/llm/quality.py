"""Score document quality from text statistics: two fixed rules, then boosted trees with monotonic constraints.

Statistics and scores are computed in one pass over each text, without a shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstream.llm.arrays import (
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
from retailstream.llm.boosting import BoostingConfig, Forest
from retailstream.llm.frames import bounded_sample, text_or_empty

REPEAT_WINDOW = 8

# Statistics computed by counting UTF-8 bytes. Each character is counted by its leading byte.
COUNTED_BYTES = {
    "word_chars": bytes(
        b for b in range(256) if b & 0xC0 != 0x80 and chr(b) not in string.whitespace
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
    "n_exclamations": b"!",
}
STATISTICS = (
    "n_words",
    *COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
)

# Ratio features as (numerator, denominator, monotonic constraint), where 0 means unconstrained.
FEATURES = (
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_symbols", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_punctuation", "word_chars", 0),
    ("n_exclamations", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_stutters", "n_words", -1),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Documents with too few words or too many repeated words fail regardless of score."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_score: float = 0.5


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = 20_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Train boosted trees on at most ``max_examples`` documents marked good (1) or bad (0) in ``labels``.

    Labels with a null id or value are ignored, and the rest are deduplicated. If an id has several texts, the
    lexicographically smallest is used. With no examples the model scores 0.5, which passes the default threshold.
    """
    valid_labels = labels.select(
        F.col(id_column).alias("id"), (F.col(label).cast("int") > 0).alias("good")
    ).dropna()
    sample = F.broadcast(bounded_sample(valid_labels.distinct(), max_examples))
    texts = docs.select(
        F.col(id_column).alias("id"), text_or_empty(text).alias("text")
    ).join(sample, "id")

    @F.arrow_udf("array<double>")
    def extract_features(column: pa.Array) -> pa.Array:
        matrix = build_feature_matrix(compute_text_statistics(column))
        return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * len(FEATURES))

    deduplicated = texts.groupBy("id", "good").agg(F.min("text").alias("text"))
    examples = sorted(
        deduplicated.select(
            extract_features("text").alias("features"), "good"
        ).collect()
    )
    matrix = np.array([row.features for row in examples]).reshape(-1, len(FEATURES))
    return boosting.fit(
        matrix,
        np.array([row.good for row in examples], float),
        [constraint for *_, constraint in FEATURES],
    )


def score_quality(
    docs: DataFrame,
    model: Forest,
    *,
    text: str = "text",
    rules: QualityRules = QualityRules(),
    into: str = "quality",
) -> DataFrame:
    """Add the struct column ``into`` with all ``STATISTICS``, ``base_failed``, the model ``score`` and a ``kept`` flag.

    Each row is scored independently on its full text, so duplicate rows get the same result. Null text is treated
    as empty and fails the minimum word count.
    """
    stats_schema = ", ".join(f"{name} long" for name in STATISTICS)

    @F.arrow_udf(f"{stats_schema}, base_failed boolean, score double, kept boolean")
    def score_texts(column: pa.Array) -> pa.Array:
        stats = compute_text_statistics(column)
        too_repetitive = (
            100 * stats["n_repeat_words"] > rules.max_repeat_percent * stats["n_words"]
        )
        failed = (stats["n_words"] < rules.min_words) | too_repetitive
        score = model.probability(build_feature_matrix(stats))
        stats |= {
            "base_failed": failed,
            "score": score,
            "kept": ~failed & (score >= rules.min_score),
        }
        return pa.StructArray.from_arrays(list(stats.values()), list(stats))

    # Mark the UDF nondeterministic, or Spark would evaluate it once for a filter on its result and again for the output.
    return docs.withColumn(into, score_texts.asNondeterministic()(text_or_empty(text)))


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for each text.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those equal to an earlier line. ``n_repeat_words`` counts
    words in a window of ``REPEAT_WINDOW`` words that occurs more than once. ``n_stutters`` counts words equal to the
    preceding word.
    """
    stats = {name: np.zeros(len(texts), np.int64) for name in STATISTICS}
    for chunk in chunks(texts):
        for count_fn in (_count_bytes, _count_lines, _count_words):
            for name, values in count_fn(texts[chunk]).items():
                stats[name][chunk] = values
    return stats


def build_feature_matrix(stats: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            stats[numerator] / np.maximum(stats[denominator], 1)
            for numerator, denominator, _ in FEATURES
        ]
    )


def _count_bytes(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = byte_view(texts)
    counts = {}
    for name, byte_values in COUNTED_BYTES.items():
        is_counted = np.zeros(256, bool)
        is_counted[list(byte_values)] = True
        counts[name] = np.diff(
            np.searchsorted(np.flatnonzero(is_counted[data]), offsets)
        )
    return counts


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_by_text.flatten()
    has_word = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0)
    text_indices = pc.list_parent_indices(lines_by_text).filter(has_word).to_numpy()
    codes = lines.filter(has_word).dictionary_encode().indices.to_numpy()
    n_lines = np.bincount(text_indices, minlength=len(texts))
    n_distinct = np.bincount(
        np.unique(text_indices << 32 | codes) >> 32, minlength=len(texts)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _count_words(texts: pa.Array) -> dict[str, np.ndarray]:
    hashes, n_words = hash_words(texts)
    text_indices, positions = expand_runs(n_words)
    hashes ^= mix64(np.arange(len(texts)))[text_indices]

    starts = np.flatnonzero(positions + REPEAT_WINDOW <= n_words[text_indices])
    window_hashes = hash_windows(hashes, REPEAT_WINDOW)[starts]
    order = np.argsort(window_hashes)
    is_run_start = run_starts(window_hashes[order])
    repeat_starts = starts[order[~(is_run_start & np.roll(is_run_start, -1))]]
    is_repeated = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(counts_to_offsets(mask)[counts_to_offsets(n_words)])

    return {
        "n_words": n_words,
        "n_repeat_words": count_per_text(is_repeated),
        "n_stutters": count_per_text(~run_starts(hashes)),
    }
