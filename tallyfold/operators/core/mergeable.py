"""Custom Python aggregations that scale to groups of any size by merging partial states."""

import pickle
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Generic, TypeVar

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.core.groups import repartition_for_compute, max_group_rows

# A group's partial states are merged into at most this many intermediate states before the final merge.
MERGE_FAN_IN = 256

State = TypeVar("State")


@dataclass(frozen=True)
class MergeableStatistic(Generic[State]):
    """A statistic defined as a three-phase aggregation, for use in a rule.

    ``partial`` aggregates a chunk of a group's values, passed as a possibly empty pandas Series without nulls. Its
    state should be small and made of plain Python, NumPy or pandas values. ``merge`` combines two states, in any order,
    and ``finish`` converts the state of a whole group to a value of ``result_type``, or None.
    """

    partial: Callable[[pd.Series], State]
    merge: Callable[[State, State], State]
    finish: Callable[[State], object]
    result_type: str = "double"

    def of_values(self, value_col: str) -> Column:
        """Return the single-pass aggregate for groups that fit in one task."""

        def aggregate_group(group: pd.Series) -> object:
            return self.finish(self.partial(group.dropna()))

        return F.pandas_udf(aggregate_group, self.result_type)(value_col)

    def state_of_values(self, value_col: str) -> Column:
        """Return the aggregate that computes a chunk's serialized partial state."""

        def compute_partial_state(chunk: pd.Series) -> bytes:
            return pickle.dumps(self.partial(chunk.dropna()))

        return F.pandas_udf(compute_partial_state, "binary")(value_col)

    def of_states(self, state_col: str, final: bool) -> Column:
        """Return the aggregate that merges partial states into one state or, if ``final``, into the result."""

        def merge_states(states: pd.Series) -> object:
            return (self.finish if final else pickle.dumps)(
                reduce(self.merge, map(pickle.loads, states))
            )

        return F.pandas_udf(merge_states, self.result_type if final else "binary")(
            state_col
        )


def aggregate_mergeable(
    non_skewed: DataFrame,
    skewed: DataFrame | None,
    keys: Sequence[str],
    statistics: Mapping[str, tuple[str, MergeableStatistic]],
) -> DataFrame:
    """Compute each named statistic over its input column, returning one row per group.

    Each ``non_skewed`` group is aggregated in a single task. The ``skewed`` groups are split by row position into
    chunks of at most ``max_group_rows``, so that table must be materialized for task retries to get the same chunks.
    """

    def aggregate(
        grouped, build_expr: Callable[[str, str, MergeableStatistic], Column]
    ) -> DataFrame:
        return grouped.agg(
            *[build_expr(name, *spec).alias(name) for name, spec in statistics.items()]
        )

    result = aggregate(
        repartition_for_compute(non_skewed, *keys).groupBy(*keys),
        lambda _, column, stat: stat.of_values(column),
    )
    if skewed is None:
        return result
    chunk_id = F.expr(
        f"monotonically_increasing_id() div {max_group_rows(skewed.sparkSession)}"
    )
    chunks = repartition_for_compute(
        skewed.withColumn("_piece", chunk_id), *keys, "_piece"
    ).groupBy(*keys, "_piece")
    states = aggregate(chunks, lambda _, column, stat: stat.state_of_values(column))
    buckets = states.withColumn(
        "_piece", F.pmod(F.xxhash64("_piece"), MERGE_FAN_IN)
    ).groupBy(*keys, "_piece")
    states = aggregate(buckets, lambda name, _, stat: stat.of_states(name, final=False))
    return result.union(
        aggregate(
            states.groupBy(*keys),
            lambda name, _, stat: stat.of_states(name, final=True),
        )
    )
