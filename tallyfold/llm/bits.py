"""Packed bit vector with constant-time rank queries."""

import numpy as np

WORD_BITS = 64


class RankBitVector:
    """Bit vector packed into 64-bit ``words``, least significant bit first, with a prefix popcount for each word."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(WORD_BITS - len(bits) % WORD_BITS, bool))
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.append(0, np.bitwise_count(self.words).cumsum(dtype=np.int64))
        self._lower = (
            np.uint64(1) << np.arange(WORD_BITS, dtype=np.uint64)
        ) - np.uint64(1)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position. A position may equal the vector's length."""
        word_idx = positions >> 6
        return self.before.take(word_idx) + np.bitwise_count(
            self.words.take(word_idx) & self._lower.take(positions & 63)
        )
