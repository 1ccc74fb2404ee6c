"""Exact moments and quantiles of integer-valued series, either many in one batch or one stored in many chunks.

The moments of a series are its count, sum, minimum and maximum, the sums of its squared and cubed deviations from the
mean, and then its interpolated quantiles. Statistics that are undefined for an empty series are NaN.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.batches import from_vectors, to_vectors
from tallyfold.operators.core.joins import lookup
from tallyfold.workspace import materialize

MOMENTS = ("n", "total", "low", "high", "squares", "cubes")


def sort_series(
    values: np.ndarray, series_ids: np.ndarray, n_series: int
) -> tuple[np.ndarray, np.ndarray]:
    """Drop NaNs and sort within each series, returning values and series IDs. ``series_ids`` must already be sorted."""
    if (is_missing := np.isnan(values)).any():
        values = values[~is_missing]
        series_ids = series_ids[~is_missing]
    span = 2 * int(np.abs(values).max(initial=0)) + 1
    if span * (n_series + 1) >= 2**63:
        return values[np.lexsort((values, series_ids))], series_ids
    offsets = series_ids * span
    return (np.sort(values.astype(np.int64) + offsets) - offsets).astype(
        float
    ), series_ids


def compute_moments(
    ascending: np.ndarray,
    series_ids: np.ndarray,
    n_series: int,
    probabilities: Sequence[float],
) -> np.ndarray:
    """Return one row of moments per series in the output of ``sort_series``, with quantiles at ``probabilities``."""
    bounds = series_ids.searchsorted(np.arange(n_series + 1))
    n = np.diff(bounds)
    total = np.bincount(series_ids, ascending, n_series)
    padded = np.append(ascending, np.nan)

    def select_by_rank(rank: np.ndarray | int) -> np.ndarray:
        return padded[np.where(n > 0, bounds[:-1] + rank, -1).astype(np.intp)]

    deviations = ascending - (total / np.maximum(n, 1)).repeat(n)
    squares = deviations * deviations
    power_sums = [
        np.bincount(series_ids, power, n_series)
        for power in (squares, squares * deviations)
    ]
    positions = [(n - 1) * p for p in probabilities]
    quantiles = [
        _interpolate(select_by_rank(np.floor(pos)), select_by_rank(np.ceil(pos)), pos)
        for pos in positions
    ]
    return np.column_stack(
        [n, total, select_by_rank(0), select_by_rank(n - 1), *power_sums, *quantiles]
    )


def compute_chunked_moments(
    chunks: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Compute each series' ``moments`` from a materialized table in which each ``piece`` is a buffer of sorted doubles.

    A chunk of m values is first summarized as about sqrt(m) blocks. A series' block statistics give its mean and lower
    and upper bounds for each quantile, so only the values between those bounds need to be collected.
    """

    @F.arrow_udf("array<double>")
    def compute_block_stats(serialized: pa.Array) -> pa.Array:
        return from_vectors(
            [
                _block_stats(np.frombuffer(chunk.as_buffer())).ravel()
                for chunk in serialized
            ]
        )

    @F.arrow_udf("array<double>")
    def summarize_series(stats: pa.Array) -> pa.Array:
        return from_vectors(
            [
                _summarize_blocks(blocks.reshape(-1, 4), probabilities)
                for blocks in to_vectors(stats)
            ]
        )

    @F.arrow_udf(
        "struct<powers: array<double>, passed: array<bigint>, inside: array<array<double>>>"
    )
    def compute_partials(serialized: pa.Array, summaries: pa.Array) -> pa.Array:
        values = (np.frombuffer(chunk.as_buffer()) for chunk in serialized)
        return pa.array(list(map(_chunk_partials, values, to_vectors(summaries))))

    @F.arrow_udf("array<double>")
    def finalize(summaries: pa.Array, partials: pa.Array) -> pa.Array:
        return from_vectors(
            [
                _finalize_moments(*pair, probabilities)
                for pair in zip(to_vectors(summaries), partials)
            ]
        )

    chunk_blocks = chunks.select(*keys, compute_block_stats("piece").alias("blocks"))
    series_blocks = chunk_blocks.groupBy(*keys).agg(
        F.flatten(F.collect_list("blocks")).alias("blocks")
    )
    summaries = materialize(
        series_blocks.select(*keys, summarize_series("blocks").alias("summary"))
    )
    chunk_partials = lookup(chunks, summaries, keys).select(
        *keys, "summary", compute_partials("piece", "summary").alias("details")
    )
    series_partials = chunk_partials.groupBy(*keys, "summary").agg(
        F.collect_list("details").alias("details")
    )
    return series_partials.select(
        *keys, finalize("summary", "details").alias("moments")
    )


def _interpolate(
    lower: np.ndarray, upper: np.ndarray, position: np.ndarray
) -> np.ndarray:
    return lower + (upper - lower) * (position % 1)


def _block_stats(ascending: np.ndarray) -> np.ndarray:
    """Return the count, sum, minimum and maximum of each block in a sorted chunk."""
    starts = np.arange(0, len(ascending), math.isqrt(len(ascending)))
    ends = np.append(starts[1:], len(ascending))
    return np.column_stack(
        [
            ends - starts,
            np.add.reduceat(ascending, starts),
            ascending[starts],
            ascending[ends - 1],
        ]
    )


def _summarize_blocks(blocks: np.ndarray, probabilities: Sequence[float]) -> np.ndarray:
    """Return a series' count, sum, minimum and maximum, followed by its quantiles' lower bounds, then upper bounds.

    Replacing every value with its block's minimum gives a lower bound at each rank; the maximum gives an upper bound.
    """
    counts, totals, mins, maxes = blocks.T
    positions = (counts.sum() - 1) * np.array(probabilities)

    def select_by_rank(values: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        order = values.argsort()
        return values[order][counts[order].cumsum().searchsorted(ranks, "right")]

    stats = [counts.sum(), math.fsum(totals), mins.min(), maxes.max()]
    return np.concatenate(
        [
            stats,
            select_by_rank(mins, np.floor(positions)),
            select_by_rank(maxes, np.ceil(positions)),
        ]
    )


def _chunk_partials(ascending: np.ndarray, summary: np.ndarray) -> dict:
    """Compute a chunk's partial aggregates.

    ``powers`` holds the sums of squared and cubed deviations. For each quantile, ``passed`` counts the values at or
    below the lower bound, and ``inside`` holds the values strictly between the bounds.
    """
    deviations, (lower_bounds, upper_bounds) = ascending - summary[1] / summary[
        0
    ], np.split(summary[4:], 2)
    starts = ascending.searchsorted(lower_bounds, "right")
    squares = deviations * deviations
    candidates = [
        ascending[start:end]
        for start, end in zip(starts, ascending.searchsorted(upper_bounds))
    ]
    return {
        "powers": [squares.sum(), (squares * deviations).sum()],
        "passed": starts,
        "inside": candidates,
    }


def _finalize_moments(
    summary: np.ndarray, partials: pa.ListScalar, probabilities: Sequence[float]
) -> np.ndarray:
    power_sums, rank_offsets, candidates = partials.values.flatten()
    rank_offsets = sum(to_vectors(rank_offsets))
    candidates = to_vectors(candidates.flatten())
    quantiles = []
    for i, (p, lower, upper) in enumerate(
        zip(probabilities, *np.split(summary[4:], 2))
    ):
        sorted_candidates = np.sort(
            np.concatenate([[lower, upper], *candidates[i :: len(probabilities)]])
        )
        position = (summary[0] - 1) * p
        ranks = (
            np.array([math.floor(position), math.ceil(position)]) - rank_offsets[i] + 1
        )
        quantiles.append(
            _interpolate(*sorted_candidates.take(ranks, mode="clip"), position)
        )
    return np.array(
        [*summary[:4], *map(math.fsum, zip(*to_vectors(power_sums))), *quantiles]
    )
