"""Conversions between Arrow list columns and NumPy arrays, for use on executors."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def _combine_chunks(list_array: pa.Array | pa.ChunkedArray) -> pa.Array:
    return (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return (
        _combine_chunks(list_array)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), -1)
    )


def to_vectors(list_array: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert a column of non-null, variable-length lists to one NumPy array per list."""
    list_array = _combine_chunks(list_array)
    values = list_array.values.to_numpy(zero_copy_only=False)
    offsets = list_array.offsets.to_numpy()
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]


def list_offsets(lengths: Sequence[int] | np.ndarray) -> pa.Array:
    """Build Arrow offsets from list lengths: the start of each list, followed by the end of the last."""
    return pa.array(
        np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), pa.int32()
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        list_offsets(np.full(len(matrix), matrix.shape[1])), matrix.ravel()
    )


def from_vectors(vectors: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert a non-empty sequence of vectors to an Arrow list array with one list per vector."""
    return pa.ListArray.from_arrays(
        list_offsets([len(vector) for vector in vectors]), np.concatenate(vectors)
    )
