"""Build a sparse suffix array using hash comparisons and use it to find repeated substrings.

Prefix hashes test substring equality in constant time, so a binary search finds the longest common prefix (LCP) of
two suffixes, and the next byte determines their order. Every step is vectorized over arrays of suffixes.
"""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from retailstream.llm.arrays import HASH_MULTIPLIER, expand_runs


class PrefixHashes:
    """Polynomial hashes, modulo 2 ** 64, of every prefix of a byte array."""

    def __init__(self, data: np.ndarray, base: int = int(HASH_MULTIPLIER)):
        self.base = base
        self.powers = np.cumprod(np.full(len(data) + 1, base, np.uint64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self.powers[:-1], out=self.sums[1:])

    def equal(
        self, left: np.ndarray, right: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        """Return whether the ``length``-byte substrings at offsets ``left`` and ``right`` have equal hashes."""
        sums, powers = self.sums, self.powers
        return (sums[left + length] - sums[left]) * powers[right] == (
            sums[right + length] - sums[right]
        ) * powers[left]

    def rolling(self, length: int) -> np.ndarray:
        """Return the rolling hash of every ``length``-byte window."""
        scaled = self.sums[length:] - self.sums[:-length]
        inverse = np.uint64(pow(self.base, -1, 1 << 64))
        return scaled * np.cumprod(np.full(len(scaled), inverse)) * np.uint64(self.base)


class Suffixes:
    """The suffixes of ``data`` at offsets ``starts``, truncated to their respective ``lengths``."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        base: int = int(HASH_MULTIPLIER),
    ):
        self.starts, self.lengths = starts, lengths
        self.width = int(lengths.max()) + 1
        self.data = np.concatenate([data, np.zeros(self.width, np.uint8)])
        self.hashes = PrefixHashes(data, base)

    def sort(self, group_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort each group of consecutive suffixes and return the suffix array and each entry's LCP with the previous.

        Adjacent entries are verified byte by byte. If a hash collision broke the order, the whole sort is rerun with
        byte comparisons.
        """
        non_first = np.flatnonzero(expand_runs(group_sizes)[1] > 0)
        lcp = np.zeros(len(self.starts), np.int64)
        for lcp_fn in (self.extension_by_hash, self.extension_by_bytes):
            order = self._merge_sort(group_sizes, lcp_fn)
            lcp[non_first] = self.extension_by_bytes(
                order[non_first - 1], order[non_first]
            )
            if self._in_order(
                order[non_first - 1], order[non_first], lcp[non_first]
            ).all():
                break
        return order, lcp

    def extension_by_hash(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        low = np.zeros(len(left), np.int64)
        high = np.minimum(self.lengths[left], self.lengths[right])
        left = self.starts[left]
        right = self.starts[right]
        while (low < high).any():
            middle = (low + high + 1) // 2
            is_equal = self.hashes.equal(left, right, middle)
            low = np.where(is_equal, middle, low)
            high = np.where(is_equal, high, middle - 1)
        return low

    def extension_by_bytes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        windows = sliding_window_view(self.data, self.width)
        mismatches = windows[self.starts[left]] != windows[self.starts[right]]
        mismatches[:, -1] = True
        return np.minimum(
            mismatches.argmax(axis=1),
            np.minimum(self.lengths[left], self.lengths[right]),
        )

    def _in_order(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        is_smaller = (
            self.data[self.starts[left] + lcp] < self.data[self.starts[right] + lcp]
        )
        return (lcp == self.lengths[left]) | (lcp < self.lengths[right]) & is_smaller

    def _merge_sort(self, group_sizes: np.ndarray, lcp_fn: Callable) -> np.ndarray:
        """Run a bottom-up merge sort, binary searching the left run for each right-run suffix's insertion point."""
        group_offsets = expand_runs(group_sizes)[1]
        order, width = np.arange(len(group_offsets)), 1
        while width < group_sizes.max():
            in_right_run = group_offsets & width > 0
            right_indices = np.flatnonzero(in_right_run)
            low = right_indices - group_offsets[right_indices] % (2 * width)
            high = low + width
            while (active := np.flatnonzero(low < high)).size:
                middle = (low[active] + high[active]) // 2
                left = order[middle]
                right = order[right_indices[active]]
                is_ordered = self._in_order(left, right, lcp_fn(left, right))
                low[active[is_ordered]] = middle[is_ordered] + 1
                high[active[~is_ordered]] = middle[~is_ordered]
            # Sort the insertion points so target indices stay unique even if a collision made comparisons inconsistent.
            from_right = np.zeros(len(order), bool)
            from_right[np.sort(low) + group_offsets[right_indices] % width] = True
            merged = np.empty_like(order)
            merged[from_right], merged[~from_right] = (
                order[right_indices],
                order[~in_right_run],
            )
            order, width = merged, 2 * width
        return order


def find_repeats_at_anchors(
    data: np.ndarray,
    bounds: np.ndarray,
    anchors: np.ndarray,
    group_sizes: np.ndarray,
    min_length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of the span that each segment of ``data`` shares with other segments in its group.

    Two segments match if, aligned at their anchors, they share at least ``min_length`` bytes around them. Segments
    that share d bytes to the right form an LCP interval of the suffix array. Within that interval, a segment's longest
    match to the left is a neighbour in the suffix array of the reversed data. Unmatched segments get an empty span.
    """
    count = len(anchors)
    order, right_lcp = Suffixes(data, anchors, bounds[1:] - anchors).sort(group_sizes)
    reverse_order, left_lcp = Suffixes(
        data[::-1], len(data) - anchors, anchors - bounds[:-1]
    ).sort(group_sizes)
    reverse_rank = np.argsort(reverse_order)[order]
    min_left_lcp = _build_range_min_query(left_lcp)

    starts, ends = anchors.copy(), anchors.copy()
    for right_length in np.unique(right_lcp[right_lcp > 0]):
        intervals = np.cumsum(right_lcp < right_length)
        is_branching = np.zeros(count + 1, bool)
        is_branching[intervals[right_lcp == right_length]] = True
        mask = is_branching[intervals]
        interval, rank = np.divmod(
            np.sort(intervals[mask] * count + reverse_rank[mask]), count
        )
        same_interval = interval[1:] == interval[:-1]
        lower = rank[:-1][same_interval]
        upper = rank[1:][same_interval]
        left_lengths = min_left_lcp(lower + 1, upper + 1)
        is_match = left_lengths + right_length >= min_length
        for ranks in (lower, upper):
            segments = reverse_order[ranks[is_match]]
            starts[segments] = np.minimum(
                starts[segments], anchors[segments] - left_lengths[is_match]
            )
            ends[segments] = anchors[segments] + right_length
    return starts, ends


def _build_range_min_query(
    values: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a sparse table and return a vectorized function that looks up the minimum of ``values[start:stop]``."""
    levels = [values]
    for level in range(len(values).bit_length() - 1):
        levels.append(np.minimum(levels[-1], np.roll(levels[-1], -(1 << level))))
    sparse_table = np.array(levels)

    def query_range_min(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        level = np.frexp(stop - start)[1] - 1
        return np.minimum(
            sparse_table[level, start], sparse_table[level, stop - (1 << level)]
        )

    return query_range_min
