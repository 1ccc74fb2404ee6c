"""A compressed FM-index over the words of one shard (Ferragina and Manzini, 2000).

A text is an array of symbols from a contiguous alphabet starting at 1, with each passage terminated by ``SEPARATOR``.
The index stores neither the text nor its suffix array, only the Burrows-Wheeler transform in a wavelet tree and the
longest common prefix (LCP) data needed to shorten a match. Search is vectorized, so each step advances all passages
of a query at once.
"""

import numpy as np

from tallyfold.llm.bits import RankBitVector

SEPARATOR = 0
LEAF = -1


class WaveletTree:
    """Wavelet tree for rank queries over a sequence with at least two distinct symbols.

    Each node splits its symbol range by frequency rather than at the midpoint. Frequent symbols are therefore near the
    root, and the tree uses at most two bits per symbol more than the entropy. All nodes share one bit vector.
    """

    def __init__(self, symbols: np.ndarray):
        self.n_lower = cum_counts = np.append(0, np.bincount(symbols).cumsum())
        low = np.array([0])
        high = np.array([len(cum_counts) - 1])
        n_nodes = 1
        levels = []
        while len(low):
            sizes = cum_counts[high] - cum_counts[low]
            splits = (
                cum_counts.searchsorted(cum_counts[low] + sizes // 2)
                .clip(low + 1, high - 1)
                .astype(symbols.dtype)
            )
            goes_right = symbols >= splits.repeat(sizes)
            low = np.append(low, splits)
            high = np.append(splits, high)
            is_internal = high - low > 1
            children = (
                np.where(is_internal, n_nodes + is_internal.cumsum() - 1, LEAF)
                .reshape(2, -1)
                .T.ravel()
            )
            levels.append((goes_right, sizes, splits, children))
            symbols = np.append(
                symbols.compress(~goes_right), symbols.compress(goes_right)
            )
            symbols = symbols[is_internal.repeat(cum_counts[high] - cum_counts[low])]
            low = low[is_internal]
            high = high[is_internal]
            n_nodes = n_nodes + is_internal.sum()
        bits, sizes, self.splits, self.children = map(np.concatenate, zip(*levels))
        self.bits = RankBitVector(bits)
        self.offsets = sizes.cumsum() - sizes
        self.ones_before = self.bits.rank(self.offsets)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before the given positions. ``positions`` has one column per symbol."""
        counts, active, nodes = (
            np.empty_like(positions),
            np.arange(len(symbols)),
            np.zeros(len(symbols), np.intp),
        )
        while len(active):
            goes_right = symbols >= self.splits.take(nodes)
            ones = self.bits.rank(
                self.offsets.take(nodes) + positions
            ) - self.ones_before.take(nodes)
            positions = positions - ones + goes_right * (2 * ones - positions)
            nodes = self.children.take(2 * nodes + goes_right)
            if len(done := np.flatnonzero(nodes == LEAF)):
                counts[:, active[done]] = positions[:, done]
                pending = np.flatnonzero(nodes != LEAF)
                active, symbols, nodes, positions = (
                    arr.take(pending, -1) for arr in (active, symbols, nodes, positions)
                )
        return counts


class FMIndex:
    """FM-index of a text with at least one word. A phrase's occurrences are represented as a suffix array range."""

    def __init__(self, text: np.ndarray):
        suffix_array, lcp = _build_suffix_array(text)
        self.size = len(text)
        self.transform = WaveletTree(text[suffix_array - 1])
        # For each boundary between adjacent suffixes, store the LCP length and the enclosing LCP interval.
        self.shared = np.concatenate([[0], lcp, [0]]).astype(
            np.min_scalar_type(lcp.max())
        )
        intervals = [
            _previous_smaller_indices(self.shared),
            self.size - _previous_smaller_indices(self.shared[::-1])[::-1],
        ]
        self.around = np.array(intervals, np.min_scalar_type(self.size))

    def prepend(self, symbols: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Prepend a symbol to each match (one backward search step). Ranges are a row of starts and a row of ends."""
        return self.transform.n_lower[symbols] + self.transform.rank(symbols, ranges)

    def matching_statistics(self, query: np.ndarray, min_count: int = 1) -> np.ndarray:
        """Return the length of the longest phrase from each query position that occurs at least ``min_count`` times.

        The query uses the same layout and alphabet as the text. Each passage is scanned right to left. A match that
        cannot be extended left is shortened from the right until it has more occurrences (Ohlebusch et al., 2010).
        """
        lengths, positions = (
            np.zeros(len(query), np.int64),
            np.flatnonzero(query == SEPARATOR) - 1,
        )
        n_matched, ranges = np.zeros_like(positions), np.repeat(
            [[0], [self.size]], len(positions), axis=1
        )
        while len(active := np.flatnonzero(query[positions] != SEPARATOR)):
            positions, n_matched, ranges = (
                arr.take(active, -1) for arr in (positions, n_matched, ranges)
            )
            extended = self.prepend(query[positions], ranges)
            can_extend = extended[1] - extended[0] >= min_count
            should_advance = can_extend | (n_matched == 0)
            boundary = np.where(
                self.shared[ranges[0]] >= self.shared[ranges[1]], *ranges
            )
            lengths[positions] = n_matched = np.where(
                can_extend, n_matched + 1, self.shared[boundary]
            )
            positions, ranges = positions - should_advance, np.where(
                can_extend, extended, self.around.take(boundary, 1)
            )
        return lengths


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling and return it with the LCP length of each adjacent pair of suffixes.

    Each separator is treated as a unique symbol, so the number of rounds depends on passage length, not text length.
    """
    is_separator = text == SEPARATOR
    levels = [
        np.where(is_separator, is_separator.cumsum(), text + is_separator.sum()).astype(
            np.int32
        )
        - 1
    ]
    while True:
        keys = levels[-1].astype(np.int64) * len(text) + np.roll(
            levels[-1], -(2 ** (len(levels) - 1))
        )
        suffix_array = keys.argsort()
        is_new_rank = np.diff(keys[suffix_array]) > 0
        if is_new_rank.all():
            break
        levels.append(np.empty_like(levels[0]))
        levels[-1][suffix_array] = np.append(0, is_new_rank.cumsum())
    lcp = np.zeros(len(text) - 1, np.int64)
    for power, ranks in reversed(list(enumerate(levels))):
        lcp += (
            ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]
        ) * 2**power
    return suffix_array, lcp


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or 0 for zeros. The first element must be 0."""
    indices = np.where(values > 0, np.arange(len(values)) - 1, 0)
    pending = np.flatnonzero(values > 0)
    while len(pending := pending[values[indices[pending]] >= values[pending]]):
        indices[pending] = indices[indices[pending]]
    return indices
