"""Minimizer anchors (Roberts et al., 2004), used as blocking keys to group identical word windows.

A window's anchor is the minimum hash of its word n-grams. Identical windows have the same anchor regardless of
position, and adjacent windows usually share one, so a text splits into a few overlapping passages with one anchor each.
Anchors only select candidates for comparison, so hash collisions do not affect results.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tallyfold.llm.words import Words

# Odd 64-bit hash constants with well-mixed bits.
RADIX = 0x9E3779B97F4A7C15
MIXER = 0xBF58476D1CE4E5B9


class AnchoredWindows:
    """All windows of ``window_words`` words in a batch of texts, with minimizers over n-grams of ``anchor_words``."""

    def __init__(self, texts: list[bytes], window_words: int, anchor_words: int):
        self.words = Words.of(texts)
        self.window_words = window_words
        self.n_runs = window_words - anchor_words + 1
        text_ids, positions, lengths = self.words.windows(window_words)
        self.owners = text_ids[lengths == window_words]
        self.places = positions[lengths == window_words]
        self.hashes = _rolling_hashes(self.words, anchor_words)
        self.anchors = _sliding_reduce(np.minimum, self.hashes, self.n_runs)[
            self.places
        ]

    def anchors_by_text(self) -> pa.Array:
        """Return each text's anchors, one per minimizer position. Duplicate windows produce duplicate anchors."""
        padded_anchors = np.full(
            len(self.hashes) + self.n_runs - 1, np.iinfo(np.int64).min
        )
        padded_anchors[self.places + self.n_runs - 1] = self.anchors
        positions = np.flatnonzero(
            _sliding_reduce(np.maximum, padded_anchors, self.n_runs) == self.hashes
        )
        return pa.ListArray.from_arrays(
            positions.searchsorted(self.words.firsts), self.hashes[positions]
        )

    def passages(self, target_anchors: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
        """Merge windows whose anchor is in ``target_anchors`` into passages. Each belongs to exactly one passage.

        A passage is shorter than twice the window size. ``owner`` is the index of its source text, and ``start`` is
        its word offset within that text.
        """
        mask = np.isin(self.anchors, target_anchors)
        text_ids = self.owners[mask]
        positions = self.places[mask]
        anchors = self.anchors[mask]
        indices = np.arange(len(positions))
        is_continuation = (np.diff(positions + text_ids, prepend=-2) == 1) & (
            np.roll(anchors, 1) == anchors
        )
        starts = np.flatnonzero(
            (indices - np.maximum.accumulate(indices * ~is_continuation)) % self.n_runs
            == 0
        )
        lengths = np.diff(starts, append=len(positions)) + self.window_words - 1
        text_ids = text_ids[starts]
        positions = positions[starts]
        texts = pa.array(map(self.words.phrase, positions, lengths), pa.binary())
        return {
            "owner": text_ids,
            "start": positions - self.words.firsts[text_ids],
            "anchor": anchors[starts],
            "text": texts,
        }


def _rolling_hashes(words: Words, length: int) -> np.ndarray:
    """Compute a polynomial hash over the bytes of each n-gram of ``length`` words, using prefix sum differences."""

    def compute_powers(base: int) -> np.ndarray:
        return np.full(len(words.data) + 1, base, np.uint64).cumprod()

    sums = compute_powers(RADIX)
    sums[1:] *= np.frombuffer(words.data, np.uint8)
    sums = sums.cumsum()[words.starts]
    hashes = (sums[length:] - sums[:-length]) * compute_powers(pow(RADIX, -1, 2**64))[
        words.starts[:-length]
    ]
    return ((hashes ^ hashes >> 32) * MIXER).view(np.int64)


def _sliding_reduce(
    reducer: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    width: int,
) -> np.ndarray:
    """Compute the minimum or maximum over a sliding window of ``width`` values."""
    span = 1
    while step := min(span, width - span):
        values = reducer(values[:-step], values[step:])
        span = span + step
    return values
