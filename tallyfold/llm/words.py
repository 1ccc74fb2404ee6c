"""Vectorized tokenization of text batches within a task, without allocating a Python object per word."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = b" \t\n\v\f\r"
SPACE = ord(" ")
# Intermediate arrays use about 20 times the memory of the input text, so batches are processed in slices.
SLICE_BYTES = 2**20


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in one buffer with a single space after each word.

    Word ``i`` starts at byte ``starts[i]``, and text ``t`` at word ``firsts[t]``. Both arrays end with the total.
    """

    data: bytes
    starts: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(
        cls, texts: list[bytes], separators: bytes = WHITESPACE, lower: bool = False
    ) -> "Words":
        """Split UTF-8 texts on runs of ASCII ``separators``, which include the space. ``lower`` lowercases A to Z."""
        upper = string.ascii_uppercase.encode() if lower else b""
        table = bytes.maketrans(
            separators + upper, b" " * len(separators) + upper.lower()
        )
        raw = np.frombuffer(b" ".join([*texts, b""]).translate(table), np.uint8)
        in_word = raw != SPACE
        is_word_end = np.roll(in_word, 1) & ~in_word
        data = raw[in_word | is_word_end]
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        word_starts = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
        return cls(
            data.tobytes(),
            word_starts,
            np.searchsorted(np.flatnonzero(is_word_end), text_starts),
        )

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.firsts, positions, side="right") - 1

    def phrase(self, position: int, length: int) -> bytes:
        """Return ``length`` consecutive words starting at ``position``, joined by spaces."""
        return self.data[self.starts[position] : self.starts[position + length] - 1]

    def spellings(self) -> pa.DictionaryArray:
        """Return the words as a dictionary-encoded array."""
        offsets_and_data = self.starts - np.arange(
            len(self.starts)
        ), self.data.translate(None, b" ")
        buffers = [None, *map(pa.py_buffer, offsets_and_data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start position and length of every n-gram of ``length`` words.

        A shorter text with at least one word yields a single, shorter n-gram.
        """
        lengths = np.minimum(self.counts, length)
        n_windows = np.where(lengths > 0, self.counts - lengths + 1, 0)
        text_indices = np.repeat(np.arange(len(lengths)), n_windows)
        offsets = self.firsts[:-1] - (np.cumsum(n_windows) - n_windows)
        return (
            text_indices,
            np.arange(len(text_indices)) + offsets[text_indices],
            lengths[text_indices],
        )


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[list[bytes]]:
    """Yield slices of whole UTF-8 texts, each at most ``slice_bytes`` plus one text. Nulls become empty texts."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    bounds = [
        0,
        *(np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // slice_bytes)) + 1),
        len(texts),
    ]
    for start, end in zip(bounds, bounds[1:]):
        yield [
            text or b"" for text in texts[start:end].cast(pa.large_binary()).to_pylist()
        ]


def map_texts(
    text: Column | str, function: Callable[[list[bytes]], pa.Array], result_type: str
) -> Column:
    """Apply ``function`` to slices of a text column in an Arrow UDF. It must return one value per text."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(text_slice) for text_slice in iter_text_slices(texts)]
        )

    return F.arrow_udf(apply_to_slices, result_type)(text)
