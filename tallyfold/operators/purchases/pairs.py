"""Map-side aggregation of product pairs within bounded-length lists.

Each task dictionary-encodes the products of many lists at a time and aggregates their pairs by integer key. Only the
partial sums are emitted as rows, which Spark then aggregates by pair.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Batch sizes that bound memory usage per task.
LINES_PER_CHUNK = 1_000_000
PAIRS_PER_STEP = 1_000_000
# Use a dense accumulator for up to this many possible pairs, and sort-based aggregation beyond that.
MAX_DENSE_CELLS = 2**22

# A batch of pairs: the positions of the first and second products within a chunk's lines, and the values to sum.
Pairs = tuple[np.ndarray, np.ndarray, Sequence[np.ndarray | float]]


def sums_by_distance(segments: DataFrame, window: int) -> DataFrame:
    """Return partial sums of ``weight`` (1 / distance) and ``n_pairs`` for products up to ``window`` positions apart.

    A pair is counted if it starts within the first ``window`` positions of its ``products`` list. The same pair may
    appear in multiple rows, with ``first`` and ``second`` in either order.
    """

    def generate_pairs(batch: pa.RecordBatch) -> Iterator[Pairs]:
        for distance, positions in _pair_starts_by_distance(batch["products"], window):
            yield positions, positions + distance, (1 / distance, 1.0)

    return _partial_sums(
        segments.select("products"),
        generate_pairs,
        ["weight", "n_pairs"],
        ordered=False,
    )


def sum_co_occurrence_lines(baskets: DataFrame) -> DataFrame:
    """Return partial sums of the ``n_lines`` of product ``second`` over baskets containing product ``first``.

    Each input row lists distinct ``products`` and their ``n_lines``. Self-pairs are included, and the same pair may
    appear in multiple rows.
    """

    def generate_pairs(batch: pa.RecordBatch) -> Iterator[Pairs]:
        n_lines = batch["n_lines"].flatten().to_numpy().astype(float)
        all_positions = np.arange(len(n_lines))
        yield all_positions, all_positions, [n_lines]
        for distance, left_positions in _pair_starts_by_distance(
            batch["products"], len(n_lines)
        ):
            right_positions = left_positions + distance
            yield left_positions, right_positions, [n_lines[right_positions]]
            yield right_positions, left_positions, [n_lines[left_positions]]

    return _partial_sums(
        baskets.select("products", "n_lines"), generate_pairs, ["n_lines"], ordered=True
    )


def _partial_sums(
    df: DataFrame,
    generate_pairs: Callable[[pa.RecordBatch], Iterator[Pairs]],
    measure_names: Sequence[str],
    ordered: bool,
) -> DataFrame:
    def encode_pairs(
        chunk: pa.RecordBatch, products: pa.DictionaryArray
    ) -> Iterator[Sequence[np.ndarray | float]]:
        codes = products.indices.to_numpy()
        for first_positions, second_positions, measures in generate_pairs(chunk):
            first = codes[first_positions]
            second = codes[second_positions]
            if not ordered:
                first, second = np.minimum(first, second), np.maximum(first, second)
            yield first * np.int64(len(products.dictionary)) + second, *measures

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buffered_batches in _batch_by_size(
            batches, lambda batch: len(batch["products"].flatten()), LINES_PER_CHUNK
        ):
            chunk = pa.concat_batches(buffered_batches)
            products = (
                chunk["products"].flatten().dictionary_encode(null_encoding="encode")
            )
            dictionary = products.dictionary
            for cells, sums in _sum_by_cell(
                encode_pairs(chunk, products), len(dictionary) ** 2, len(measure_names)
            ):
                pair_columns = map(dictionary.take, np.divmod(cells, len(dictionary)))
                yield pa.record_batch(
                    [*pair_columns, *sums], ["first", "second", *measure_names]
                )

    element_type = df.schema["products"].dataType.elementType.simpleString()
    return df.mapInArrow(
        aggregate_partition,
        ", ".join(
            [
                f"first {element_type}, second {element_type}",
                *(f"{name} double" for name in measure_names),
            ]
        ),
    )


def _pair_starts_by_distance(
    lists: pa.ListArray, window: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distance up to ``window`` with the flattened start positions of the pairs at that distance.

    A pair must start within the first ``window`` positions of a list and end within the same list.
    """
    lengths = lists.value_lengths().to_numpy()
    end_offsets = lengths.cumsum().repeat(lengths)
    positions = np.flatnonzero(
        np.arange(len(end_offsets)) - end_offsets + lengths.repeat(lengths) < window
    )
    for distance in range(1, window + 1):
        if not len(
            positions := positions[positions + distance < end_offsets[positions]]
        ):
            return
        yield distance, positions


def _sum_by_cell(
    pairs: Iterator[Sequence[np.ndarray | float]], n_cells: int, n_measures: int
) -> Iterator[tuple[np.ndarray, Sequence[np.ndarray]]]:
    """Sum ``(cells, *measures)`` batches by cell index and yield ``(cells, sums)``. Measures must be positive."""
    if n_cells <= MAX_DENSE_CELLS:
        sums = np.zeros((n_measures, n_cells))
        for cells, *measures in pairs:
            for accumulator, measure in zip(sums, measures):
                np.add.at(accumulator, cells, measure)
        cells = np.flatnonzero(sums[0])
        yield cells, [accumulator[cells] for accumulator in sums]
        return
    for buffered_batches in _batch_by_size(
        (np.broadcast_arrays(*batch) for batch in pairs),
        lambda batch: len(batch[0]),
        PAIRS_PER_STEP,
    ):
        cells, *measures = map(np.concatenate, zip(*buffered_batches))
        cells, inverse_indices = np.unique(cells, return_inverse=True)
        yield cells, [np.bincount(inverse_indices, measure) for measure in measures]


def _batch_by_size(
    items: Iterable, size_of: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Group items into lists, yielding each list as soon as its total size reaches ``target_size``."""
    buffer, size = [], 0
    for item in items:
        buffer.append(item)
        if (size := size + size_of(item)) >= target_size:
            yield buffer
            buffer, size = [], 0
    if size:
        yield buffer
