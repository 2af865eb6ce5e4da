"""A compressed FM-index over one shard of passages, with vectorized search over many passages.

Symbols are word ids starting at 1; 0 terminates a passage. The index stores only the
Burrows-Wheeler transform, in a wavelet tree, and the compact longest common prefix (LCP) array.
The text and its suffix array are discarded.
"""

import numpy as np

from footfall.llm.text import lengths_to_offsets

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.pad(bits, (0, 64 - len(bits) % 64))
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before_word = lengths_to_offsets(
            np.bitwise_count(self.words)
        ).astype(np.uint32)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word = positions >> 6
        word_rank = np.bitwise_count(
            self.words.take(word) & _LOW_BIT_MASKS.take(positions & 63)
        )
        return self._ones_before_word.take(word) + word_rank


class WaveletTree:
    """A frequency-balanced wavelet tree, which stores a sequence in about its entropy in bits.

    All nodes share one bit vector. Every symbol up to the maximum must occur in the sequence, and
    the maximum must be at least 1.
    """

    def __init__(self, symbols: np.ndarray):
        self.smaller = offsets = lengths_to_offsets(np.bincount(symbols))
        low = np.array([0])
        high = np.array([len(offsets) - 1])
        levels, num_nodes = [], 1
        self._depths = np.zeros(len(offsets) - 1, np.uint8)
        while len(low):
            medians = np.searchsorted(offsets, (offsets[low] + offsets[high]) // 2)
            splits = np.clip(medians, low + 1, high - 1)
            sizes = offsets[high] - offsets[low]
            bits = symbols >= np.repeat(splits, sizes)
            low = np.concatenate([low, splits])
            high = np.concatenate([splits, high])
            internal = high - low > 1
            children = np.where(
                internal, num_nodes + np.cumsum(internal) - 1, -1
            ).reshape(2, -1)
            levels.append((bits, sizes, splits, children.T.ravel()))
            self._depths[low] = len(levels)
            active = np.repeat(internal, offsets[high] - offsets[low])
            symbols = np.concatenate([symbols[~bits], symbols[bits]])[active]
            low = low[internal]
            high = high[internal]
            num_nodes = num_nodes + internal.sum()

        bits, sizes, self._splits, self._children = map(np.concatenate, zip(*levels))
        self.bits = BitVector(bits)
        self._starts = lengths_to_offsets(sizes)
        self._ones_before = self.bits.rank(self._starts).astype(np.int64)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of `symbols[i]` before each position in `positions[:, i]`."""
        # Sort by leaf depth so that the active queries at each level form a contiguous slice.
        order = np.argsort(self._depths[symbols], kind="stable")
        symbols = symbols[order]
        sorted_ranks = positions.take(order, axis=1)
        nodes = np.zeros(len(symbols), np.int64)
        pos = sorted_ranks
        for num_done in np.bincount(self._depths[symbols])[:-1]:
            symbols = symbols[num_done:]
            nodes = nodes[num_done:]
            pos = pos[:, num_done:]
            right = symbols >= self._splits.take(nodes)
            ones = self.bits.rank(
                self._starts.take(nodes) + pos
            ) - self._ones_before.take(nodes)
            pos -= ones
            pos += right * (ones - pos)
            nodes = self._children.take(2 * nodes + right)
        ranks = np.empty_like(positions)
        ranks[:, order] = sorted_ranks
        return ranks


class FmIndex:
    """An FM-index over 0-terminated passages. Occurrences flagged in `doubled` count twice."""

    def __init__(self, symbols: np.ndarray, doubled: np.ndarray):
        suffix_array, lcp = _build_suffix_array(symbols)
        self._doubled = BitVector(doubled[suffix_array])
        self.size = len(symbols)
        self.transform = WaveletTree(symbols[suffix_array - 1])
        # Build a range-minimum segment tree over the LCP array, stored in heap order.
        self._width = width = 1 << self.size.bit_length()
        self._minima = np.zeros(2 * width, np.min_scalar_type(lcp.max(initial=0)))
        self._minima[width + 1 : width + self.size] = lcp
        while width > 1:
            level = self._minima[width : 2 * width]
            width = width // 2
            self._minima[width : 2 * width] = np.minimum(level[::2], level[1::2])

    def matching_statistics(
        self, symbols: np.ndarray, occurrences: int = 1
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position.

        A match must appear in the index at least `occurrences` times. `symbols` holds 0-terminated
        passages over the index's alphabet, each matched by backward search. When a match cannot be
        extended to the left, it is truncated on the right until its suffix array interval widens
        (Ohlebusch et al., 2010).
        """
        statistics = np.zeros(len(symbols), np.int64)
        pos = np.flatnonzero(symbols == 0) - 1
        lengths = np.zeros(len(pos), np.int64)
        ranges = np.tile([[0], [self.size]], len(pos))
        while len(active := np.flatnonzero(symbols[pos])):
            pos = pos[active]
            lengths = lengths[active]
            ranges = ranges.take(active, axis=1)
            word_ids = symbols[pos]
            narrowed = self.transform.smaller[word_ids] + self.transform.rank(
                word_ids, ranges
            )
            weighted_start, weighted_end = narrowed + self._doubled.rank(narrowed)
            can_extend = weighted_end - weighted_start >= occurrences
            ranges = np.where(can_extend, narrowed, ranges)
            lengths = lengths + can_extend
            statistics[pos] = lengths
            must_widen = ~can_extend & (lengths > 0)
            ranges[:, must_widen], lengths[must_widen] = self._widened(
                ranges[:, must_widen]
            )
            pos -= ~must_widen
        return statistics

    def _widened(self, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP interval of each range and the length of its common prefix."""
        lengths = self._minima[self._width + ranges].max(axis=0)
        parents = np.tile([[0], [self.size]], len(lengths))
        non_root = lengths > 0
        for side, direction in enumerate((-1, 1)):
            starts = ranges[side, non_root]
            parents[side, non_root] = self._first_below(
                starts, lengths[non_root], direction
            )
        return parents, lengths

    def _first_below(
        self, starts: np.ndarray, bounds: np.ndarray, direction: int
    ) -> np.ndarray:
        """Find the nearest leaf below each bound: skip subtrees of growing size, then descend."""
        nodes = starts + self._width
        nearer_child = int(direction < 0)
        while (skipped := self._minima[nodes] >= bounds).any():
            nodes += direction * skipped
            nodes >>= skipped & (nodes % 2 == nearer_child)
        while (internal := nodes < self._width).any():
            nodes = np.where(internal, 2 * nodes + nearer_child, nodes)
            nodes += direction * (self._minima[nodes] >= bounds)
        return nodes - self._width


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix and LCP arrays by prefix doubling. Common prefixes stop at passage ends."""
    size, is_end = len(symbols), symbols == 0
    ranks = np.where(is_end, np.cumsum(is_end), symbols + is_end.sum()).astype(np.int32)
    rank_levels: list[np.ndarray] = []
    while not rank_levels or ranks.max() < size:
        prefix_length = 1 << len(rank_levels)
        rank_levels.append(ranks)
        keys = ranks.astype(np.int64) << 32
        keys[:-prefix_length] += ranks[prefix_length:]
        order = np.argsort(keys)
        ranks = np.empty(size, np.int32)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=0) > 0)

    lcp = np.zeros(size - 1, np.int64)
    while rank_levels:
        ranks = rank_levels.pop()
        lcp += (ranks[order[:-1] + lcp] == ranks[order[1:] + lcp]) << len(rank_levels)
    return order, lcp
