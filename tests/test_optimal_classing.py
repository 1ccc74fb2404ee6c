"""Tests comparing optimal binning (coarse classing) with exhaustive search."""

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyfold.operators.features.optimal_classing import (
    find_optimal_splits,
    fine_classes,
    optimal_classes,
)
from tallyfold.plans.propensity.labels import feature_matrix_classing
from tests.support import collect_sorted_rows, shuffled


def brute_force_binning(
    positives: np.ndarray, negatives: np.ndarray, max_bins: int
) -> tuple[list[int], float]:
    candidates = []
    for n_splits in range(max_bins):
        for splits in combinations(range(1, len(positives)), n_splits):
            pos, neg = (
                np.add.reduceat(counts, [0, *splits])
                for counts in (positives, negatives)
            )
            if pos.all() and neg.all():
                pos, neg = pos / pos.sum(), neg / neg.sum()
                candidates.append(
                    ([0, *splits, len(positives)], (pos - neg) @ np.log(pos / neg))
                )
    max_iv = max((iv for _, iv in candidates), default=0)
    return next(
        (candidate for candidate in candidates if candidate[1] >= max_iv - 1e-9),
        ([0, len(positives)], 0),
    )


@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.integers(0, 4)).filter(any),
        min_size=1,
        max_size=9,
    ),
    st.integers(1, 5),
)
def test_optimal_splits_match_brute_force(bin_counts, max_bins):
    positives, negatives = np.array(bin_counts).T
    assert (
        find_optimal_splits(positives, negatives, max_bins)
        == brute_force_binning(positives, negatives, max_bins)[0]
    )


def test_binning_preserves_peak_of_non_monotonic_event_rate(spark, either_way):
    values = [None] * 4 + [1.0, 1.0, 1.0000001, 1.0000002] + [5.0] * 4
    labels = [1, 0, 0, 0, 1, 1, 1, 0, 1, 0, 0, 0]
    df = spark.createDataFrame(
        pa.table({"features": [[value, 7.0] for value in values], "label": labels})
    )
    columns = ("feature", "bin", "min_value", "max_value", "n_positive", "n_negative")
    assert collect_sorted_rows(optimal_classes(df, ["peaked", "flat"]), *columns) == [
        ("flat", 0, 7, 7, 5, 7),
        ("peaked", 0, -2, -2, 1, 3),
        ("peaked", 1, 1, 1.0000002, 3, 1),
        ("peaked", 2, 5, 5, 1, 3),
    ]
    single_label_bins = optimal_classes(df.where("label = 0"), ["peaked", "flat"])
    assert (
        collect_sorted_rows(single_label_bins, "bin", "woe", "feature_iv")
        == [(0, None, 0)] * 2
    )


def test_fine_classes_match_exact_ranks_without_shuffling_every_value(
    spark, either_way
):
    rng, n_rows = np.random.default_rng(0), 3000
    labels = rng.integers(0, 2, n_rows)
    values = rng.normal(size=(n_rows, 8))
    values[:, 0] = values[:, 0].round(1) + 1e-8 * values[:, 1]
    values[rng.random(n_rows) < 0.6, 1] = np.nan
    values[:, 2] *= 1e-5
    df = spark.createDataFrame(
        pa.table({"features": values.tolist(), "label": labels})
    ).coalesce(2)
    with shuffled(spark) as shuffle_metrics:
        actual = sorted(map(tuple, fine_classes(df, 20).collect()))
    expected = [
        (
            feature_index,
            bin_index,
            bin_values.min(),
            bin_values.max(),
            labels[bin_values.index].sum(),
            (1 - labels[bin_values.index]).sum(),
        )
        for feature_index, column in pd.DataFrame(values).fillna(-2).items()
        for bin_index, bin_values in column.groupby(
            20 * (column.round(6).rank(method="min") - 1) // n_rows
        )
    ]
    assert actual == expected and shuffle_metrics["rows"] < values.size / 2
