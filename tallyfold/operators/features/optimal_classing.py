"""Optimal binning (coarse classing) of every feature in a matrix, with no monotonicity constraint on the event rate.

Each feature is split into approximately equal-frequency fine classes using exact ranks. Information value (IV) is
additive over bins, so dynamic programming finds the best way to merge adjacent fine classes from their label counts
alone. All features share one scan and one large shuffle, in which their values are packed as sorted arrays.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.arrays import array_sum, constant_array
from tallyfold.functions.batches import to_matrix, to_vectors
from tallyfold.functions.numbers import TOLERANCE, is_present, snap_to_zero
from tallyfold.operators.core.groups import repartition_for_compute, max_group_rows
from tallyfold.operators.core.running import add_running_aggregates, total
from tallyfold.operators.features.matrix import VALUES_PER_TASK
from tallyfold.operators.features.preprocessing import MISSING_VALUE
from tallyfold.workspace import materialize

# Values equal to this many decimals differ only by floating-point summation order, so they share a rank.
VALUE_DECIMALS = 6
# Number of values in sorted arrays that cost a task as much as one regular row of a group.
VALUES_PER_ROW = 16
SAMPLES_PER_RANGE = 64
BIN_TYPE = "struct<first: int, last: int, n_positive: bigint, n_negative: bigint, woe: double, iv: double>"


def optimal_classes(
    df: DataFrame,
    feature_names: Sequence[str],
    n_fine: int = 20,
    max_bins: int = 5,
    fill_value: float = MISSING_VALUE,
) -> DataFrame:
    """Bin each feature with ``find_optimal_splits``, given a ``features`` array and a 0/1 ``label`` per row.

    Returns one row per ``feature`` and ``bin`` (numbered from 0 in ascending value order) with the bin's min and max
    values, label counts and weight of evidence, and the feature's IV. Missing values are replaced with ``fill_value``,
    which is ranked like any other value. If either label is absent, a feature has one bin, a null ``woe`` and IV 0.
    """
    if min(n_fine, max_bins) < 1:
        raise ValueError("A feature needs at least one fine class and one bin.")

    @F.arrow_udf(f"array<{BIN_TYPE}>")
    def build_bins(positives: pa.Array, negatives: pa.Array) -> pa.Array:
        return pa.array(
            [
                _build_scored_bins(*counts, max_bins)
                for counts in zip(to_vectors(positives), to_vectors(negatives))
            ]
        )

    fine_df = repartition_for_compute(fine_classes(df, n_fine, fill_value), "place")
    classes_df = fine_df.groupBy("place").agg(
        F.sort_array(F.collect_list(F.struct(*fine_df.columns[1:]))).alias("classes")
    )
    binned_df = classes_df.withColumn(
        "bins", build_bins("classes.n_positive", "classes.n_negative")
    )
    return binned_df.select("*", F.posexplode("bins").alias("bin", "own")).select(
        constant_array(feature_names, "string")[F.col("place")].alias("feature"),
        "bin",
        F.expr("classes[own.first].min_value AS min_value"),
        F.expr("classes[own.last].max_value AS max_value"),
        "own.n_positive",
        "own.n_negative",
        snap_to_zero(F.nanvl("own.woe", F.lit(None))).alias("woe"),
        snap_to_zero(array_sum(F.col("bins.iv"))).alias("feature_iv"),
    )


def fine_classes(
    df: DataFrame, n_fine: int, fill_value: float = MISSING_VALUE
) -> DataFrame:
    """Return the min and max values and label counts per feature index (``place``) and non-empty ``fine`` class.

    Given ``n`` rows, a row whose value exceeds that of ``r`` others is assigned to class ``floor(n_fine * r / n)``.
    """
    n_rows = max(df.count(), 1)
    runs_df = _value_runs(df, n_rows, n_fine, float(fill_value))
    rounded_value = F.round("min_value", VALUE_DECIMALS).alias("level")
    aggs = {
        "min_value": F.min,
        "max_value": F.max,
        "n_positive": F.sum,
        "n_negative": F.sum,
    }
    aggs = [agg_fn(name).alias(name) for name, agg_fn in aggs.items()]
    levels_df = materialize(runs_df.groupBy("place", rounded_value).agg(*aggs))
    ranked_df = add_running_aggregates(
        levels_df,
        ["place"],
        ["level"],
        through=total(F.col("n_positive") + F.col("n_negative")),
    )
    fine_class = F.expr(
        f"{n_fine} * (through - n_positive - n_negative) div {n_rows}"
    ).alias("fine")
    return ranked_df.groupBy("place", fine_class).agg(*aggs)


def find_optimal_splits(
    positives: np.ndarray, negatives: np.ndarray, max_bins: int
) -> list[int]:
    """Return the split indices over ordered classes that maximize IV, with both labels present in every bin.

    The result starts with 0 and ends with the number of classes. Ties within floating-point tolerance are broken by
    the fewest bins, then the lowest first split, the lowest second split, and so on.
    """
    n_classes = len(positives)
    if not positives.any() or not negatives.any():
        return [0, n_classes]
    prefix_sums = [np.append(0, counts.cumsum()) for counts in (positives, negatives)]
    pos_share, neg_share = ((sums - sums[:, None]) / sums[-1] for sums in prefix_sums)
    is_valid = (pos_share > 0) & (neg_share > 0)
    bin_iv = np.full(is_valid.shape, -np.inf)
    bin_iv[is_valid] = (pos_share - neg_share)[is_valid] * np.log(
        pos_share[is_valid] / neg_share[is_valid]
    )
    # best_iv[k][i] is the maximum IV from splitting the classes from index i onward into exactly k bins.
    best_iv = [np.append(np.full(n_classes, -np.inf), 0)]
    for _ in range(max_bins):
        best_iv.append((bin_iv + best_iv[-1]).max(axis=1))

    target_iv = max(iv[0] for iv in best_iv) - TOLERANCE
    splits = [0]
    for suffix_iv in reversed(
        best_iv[: np.argmax([iv[0] >= target_iv for iv in best_iv])]
    ):
        splits.append(int(np.argmax(bin_iv[splits[-1]] + suffix_iv >= target_iv)))
        target_iv -= bin_iv[splits[-2], splits[-1]]
    return splits


def _value_runs(
    df: DataFrame, n_rows: int, n_fine: int, fill_value: float
) -> DataFrame:
    """Return the min, max and label counts of runs of sorted feature values guaranteed to share a fine class.

    A feature with too many values for one task is range-partitioned. For each range, every batch emits its value counts
    and its number of rows ``below`` the range, which together determine the global ranks.
    """
    range_boundaries = _sample_range_boundaries(df, n_rows, fill_value)
    boundary_ranks = -(-np.arange(1, n_fine) * n_rows // n_fine)
    column_types = {
        "place": "long",
        "range": "long",
        "below": "long",
        "values": "binary",
        "counts": "binary",
    }

    def transpose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            chunks = []
            labels = batch["label"].to_numpy(zero_copy_only=False)
            for feature_index, column in enumerate(to_matrix(batch["features"]).T):
                values, counts = _sum_counts_by_value(
                    np.where(np.isnan(column), fill_value, column) + 0.0,
                    [labels == 1, labels == 0],
                )
                offsets = [
                    0,
                    *values.searchsorted(range_boundaries.get(feature_index, [])),
                    len(values),
                ]
                counts = counts.astype(np.int32)
                for range_index, (start, end) in enumerate(zip(offsets, offsets[1:])):
                    buffers = (
                        values[start:end].tobytes(),
                        counts[:, start:end].tobytes(),
                    )
                    chunks.append(
                        (
                            feature_index,
                            range_index,
                            int(counts[:, :start].sum()),
                            *buffers,
                        )
                    )
            if chunks:
                yield pa.record_batch(list(map(list, zip(*chunks))), list(column_types))

    schema = ", ".join(map(" ".join, column_types.items()))
    chunks_df = df.selectExpr(
        "int(label)", "cast(features AS array<double>)"
    ).mapInArrow(transpose, schema)
    n_values = sum(n_rows * size for (size,) in df.select(F.size("features")).take(1))
    range_groups = repartition_for_compute(
        chunks_df, "place", "range", min_tasks=n_values // VALUES_PER_TASK
    ).groupBy("place", "range")
    schema = "place int, min_value double, max_value double, n_positive long, n_negative long"
    return range_groups.applyInArrow(
        lambda chunks: _value_runs_in_range(chunks, boundary_ranks), schema
    )


def _sample_range_boundaries(
    df: DataFrame, n_rows: int, fill_value: float
) -> dict[int, np.ndarray]:
    """Estimate range boundaries per feature index from a sample. They affect only load balancing, not the result."""
    n_ranges = math.ceil(n_rows / (VALUES_PER_ROW * max_group_rows(df.sparkSession)))
    if n_ranges == 1:
        return {}
    sample_df = df.sample(
        min(1.0, SAMPLES_PER_RANGE * n_ranges / n_rows), seed=0
    ).select(F.posexplode("features"))
    value = F.when(is_present(F.col("col")), F.col("col")).otherwise(fill_value)
    boundaries_df = sample_df.groupBy("pos").agg(
        F.percentile_approx(value, [i / n_ranges for i in range(1, n_ranges)])
    )
    return {
        feature_index: np.array(boundaries)
        for feature_index, boundaries in boundaries_df.collect()
    }


def _value_runs_in_range(chunks: pa.Table, boundary_ranks: np.ndarray) -> pa.Table:
    """Merge the chunks of one range into runs of consecutive values.

    A value gets its own run if, after rounding, it could tie with the value at a boundary rank or at a range endpoint.
    """
    values = np.frombuffer(b"".join(chunks["values"].to_pylist()))
    counts = np.hstack(
        [
            np.frombuffer(buffer, np.int32).reshape(2, -1)
            for buffer in chunks["counts"].to_pylist()
        ]
    )
    values, counts = _sum_counts_by_value(values, counts)
    cumulative_counts = chunks["below"].to_numpy().sum() + counts.sum(axis=0).cumsum()
    is_split = np.zeros(len(values) + 1, bool)
    boundary_indices = cumulative_counts.searchsorted(boundary_ranks, "right")
    margin = 2 * 10.0**-VALUE_DECIMALS
    for value in [
        *values[:1],
        *values[boundary_indices[boundary_indices < len(values)]],
        *values[-1:],
    ]:
        is_split[
            values.searchsorted(value - margin) : values.searchsorted(
                value + margin, "right"
            )
            + 1
        ] = True
    splits = np.flatnonzero(is_split)
    positives, negatives = (
        np.diff(np.append(0, label_counts.cumsum())[splits]) for label_counts in counts
    )
    runs = {"place": np.full(len(positives), chunks["place"][0].as_py(), np.int32)}
    runs |= {"min_value": values[splits[:-1]], "max_value": values[splits[1:] - 1]}
    return pa.table(runs | {"n_positive": positives, "n_negative": negatives})


def _sum_counts_by_value(
    values: np.ndarray, counts: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each row of ``counts`` summed by value."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    return unique_values, np.array(
        [np.bincount(inverse, label_counts) for label_counts in counts], np.int64
    )


def _build_scored_bins(
    positives: np.ndarray, negatives: np.ndarray, max_bins: int
) -> list[dict]:
    splits = np.array(find_optimal_splits(positives, negatives, max_bins), np.int32)
    counts = [
        np.add.reduceat(label_counts, splits[:-1])
        for label_counts in (positives, negatives)
    ]
    pos_share, neg_share = (
        label_counts / (label_counts.sum() or np.nan) for label_counts in counts
    )
    columns = {
        "first": splits[:-1],
        "last": splits[1:] - 1,
        "n_positive": counts[0],
        "n_negative": counts[1],
    }
    columns |= {
        "woe": np.log(pos_share / neg_share),
        "iv": np.nan_to_num((pos_share - neg_share) * np.log(pos_share / neg_share)),
    }
    return [dict(zip(columns, row)) for row in zip(*columns.values())]
