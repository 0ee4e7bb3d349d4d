"""Order MinHash sketches of word shingles, with banded alignment to verify candidate matches.

Marçais et al., "Locality-sensitive hashing for the edit distance" (Bioinformatics, 2019).
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from retailstream.llm.arrays import (
    HIGH_32_BITS_MASK,
    counts_to_offsets,
    expand_runs,
    run_starts,
    mix64,
    hash_windows,
    hash_words,
)

INITIAL_BAND_WIDTH = 16
OVERLAP_COLUMNS = 2048


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold and sketching scheme for near-duplicate detection.

    Each text is represented as a sequence of shingles of ``shingle_words`` words, lowercased and stripped of
    surrounding punctuation; a shorter text yields one shingle. Similarity is the fraction of matching columns in the
    optimal alignment using only insertions and deletions. This is the Jaccard similarity of the shingles, counting
    only shared shingles that appear in the same order.

    Two texts with similarity s collide in a sketch with probability about s ** ``picks``. With the defaults, three in
    100,000 pairs at the threshold collide in none of the ``sketches``; false negatives are far rarer above it.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    picks: int = 4
    sketches: int = 20

    @property
    def match_share(self) -> float:
        """Required matches as a fraction of two texts' combined length, less a small tolerance for rounding error."""
        return self.similarity / (1 + self.similarity) * (1 - 1e-12)

    def shingle(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated shingle hashes of all texts and the shingle count per text."""
        hashes, n_words = hash_words(pc.utf8_lower(texts), trim=string.punctuation)
        offsets = counts_to_offsets(np.maximum(n_words, self.shingle_words))
        padded = np.zeros(offsets[-1], np.uint64)
        text_indices, positions = expand_runs(n_words)
        padded[offsets[text_indices] + positions] = hashes
        counts = np.diff(offsets) - self.shingle_words + 1
        text_indices, positions = expand_runs(counts)
        return (
            hash_windows(padded, self.shingle_words)[offsets[text_indices] + positions],
            counts,
        )

    def sketch(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return one row per text. Each value hashes the lowest-ranked shingles under one permutation, in text order."""
        occurrence_hashes = hash_occurrences(shingles, counts)
        offsets = counts_to_offsets(counts)[:-1]
        positions = np.arange(len(shingles), dtype=np.uint64)
        columns = []
        for multiplier in mix64(np.arange(self.sketches)) | 1:
            # Pack the position into the low 32 bits so the minimum also gives the argmin.
            ranks = (occurrence_hashes * multiplier) & HIGH_32_BITS_MASK | positions
            min_positions = []
            for _ in range(self.picks):
                min_positions.append(
                    (np.minimum.reduceat(ranks, offsets) & ~HIGH_32_BITS_MASK).astype(
                        np.intp
                    )
                )
                ranks[min_positions[-1]] |= HIGH_32_BITS_MASK
            column = np.full(len(counts), multiplier)
            for position in np.sort(min_positions, axis=0):
                column = mix64(column ^ shingles[position])
            columns.append(column)
        return np.column_stack(columns).view(np.int64)

    def merge_classes(
        self, texts: Sequence[np.ndarray], cluster_ids: np.ndarray
    ) -> np.ndarray:
        """Merge the clusters of similar ``texts``, keeping the lowest cluster id.

        Only texts that share enough shingles and are still in different clusters are aligned, so n near duplicates
        require n - 1 alignments.
        """
        lengths = np.array([len(text) for text in texts])
        min_matches = np.ceil(np.add.outer(lengths, lengths) * self.match_share).astype(
            np.int64
        )
        is_candidate = np.triu(
            _count_pairwise_overlaps(np.concatenate(texts), lengths) >= min_matches, 1
        )
        cluster_ids = cluster_ids.copy()
        for i in np.flatnonzero(is_candidate.any(axis=1)):
            for j in np.flatnonzero(is_candidate[i] & (cluster_ids != cluster_ids[i])):
                low_id, high_id = sorted((cluster_ids[i], cluster_ids[j]))
                if low_id != high_id and has_alignment(
                    texts[i], texts[j], min_matches[i, j]
                ):
                    cluster_ids[cluster_ids == high_id] = low_id
        return cluster_ids


def hash_occurrences(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Hash each shingle together with its number of prior occurrences in the same text."""
    salted_shingles = shingles ^ np.repeat(mix64(np.arange(len(counts))), counts)
    order = np.argsort(salted_shingles, kind="stable")
    positions = np.arange(len(order), dtype=np.uint64)
    prior_counts = np.empty(len(order), np.uint64)
    prior_counts[order] = positions - np.maximum.accumulate(
        positions * run_starts(salted_shingles[order])
    )
    return mix64(shingles + prior_counts)


def has_alignment(left: np.ndarray, right: np.ndarray, min_matches: int) -> bool:
    """Return whether two sequences have an alignment with at least ``min_matches`` matches.

    Symbols found in only one sequence are removed first, along with the common prefix and suffix. The band is then
    widened until it yields enough matches or covers every alignment that could.
    """
    left, right = left[np.isin(left, right)], right[np.isin(right, left)]
    for _ in ("head", "tail"):
        min_length = min(len(left), len(right))
        prefix_length = int(
            np.append(left[:min_length] != right[:min_length], True).argmax()
        )
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
        min_matches = min_matches - prefix_length
    if min_matches <= 0:
        return True
    left, right = sorted((left, right), key=len)
    max_band = len(left) - min_matches
    band = INITIAL_BAND_WIDTH
    while max_band >= 0:
        if count_banded_matches(left, right, min(band, max_band)) >= min_matches:
            return True
        if band >= max_band:
            break
        band *= 8
    return False


def count_banded_matches(shorter: np.ndarray, longer: np.ndarray, band: int) -> int:
    """Return the longest common subsequence length within ``band`` of the diagonals through the start and end cells."""
    lcs_lengths = np.zeros(len(longer) + 1, np.int32)
    end_offset = len(longer) - len(shorter) + band + 1
    for row, symbol in enumerate(shorter):
        low = max(row - band, 0)
        high = min(row + end_offset, len(longer))
        cells = lcs_lengths[low + 1 : high + 1]
        np.maximum.accumulate(
            np.maximum(cells, lcs_lengths[low:high] + (longer[low:high] == symbol)),
            out=cells,
        )
    return int(lcs_lengths[-1])


def _count_pairwise_overlaps(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of distinct texts, ignoring order: an upper bound on alignment matches."""
    occurrence_hashes = hash_occurrences(shingles, counts)
    order = np.argsort(occurrence_hashes)
    is_run_start = run_starts(occurrence_hashes[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    text_indices = expand_runs(counts)[0][order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    overlaps = np.zeros((len(counts), len(counts)))
    block_starts = np.flatnonzero(run_starts(columns // OVERLAP_COLUMNS))
    for block_rows, block_columns in zip(
        np.split(text_indices, block_starts)[1:],
        np.split(columns % OVERLAP_COLUMNS, block_starts)[1:],
    ):
        incidence = np.zeros((len(counts), block_columns[-1] + 1), np.float32)
        incidence[block_rows, block_columns] = 1
        overlaps += incidence @ incidence.T
    return overlaps
