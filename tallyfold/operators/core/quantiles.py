"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module first uses a mergeable
sketch to find lower and upper bounds for each quantile. A second pass builds one bucket per gap between those intervals
and one per distinct value inside them (a few in ten thousand), then looks up the target ranks in the buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.numbers import is_present
from tallyfold.operators.core.groups import null_safe_join
from tallyfold.workspace import materialize

QUARTILES = (0.25, 0.5, 0.75)
SKETCH_ACCURACY = 10_000
# Half-width of each quantile's interval as a fraction of the group: three times the sketch's guaranteed rank error.
BRACKET_MARGIN = 3 / SKETCH_ACCURACY


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Sequence[float] = QUARTILES,
) -> DataFrame:
    """Return the keys, count ``n`` and ``quantiles`` array of each group that has a value, ignoring nulls and NaN."""
    value = F.col("_value")
    values_df = df.select(*keys, F.col(column).cast("double").alias("_value")).filter(
        is_present(value)
    )
    bound_probs = [
        min(1.0, max(0.0, p + sign * BRACKET_MARGIN))
        for p in probabilities
        for sign in (-1, 1)
    ]
    bounds_df = materialize(
        values_df.groupBy(*keys).agg(
            F.percentile_approx(value, bound_probs, SKETCH_ACCURACY).alias("_at")
        )
    )

    bounds = [
        (F.col("_at")[2 * index], F.col("_at")[2 * index + 1])
        for index in range(len(probabilities))
    ]
    n_lower_reached = sum((value >= low).cast("int") for low, _ in bounds)
    n_upper_exceeded = sum((value > high).cast("int") for _, high in bounds)
    buckets_df = (
        null_safe_join(values_df, bounds_df, keys)
        .groupBy(
            *keys,
            n_upper_exceeded.alias("_gap"),
            F.when(n_lower_reached > n_upper_exceeded, value).alias("_inside"),
        )
        .agg(
            F.count("*").alias("_count"),
            F.min(value).alias("_min"),
            F.max(value).alias("_max"),
        )
    )
    window = Window.partitionBy(*keys).orderBy("_min")
    ranked_df = buckets_df.withColumns(
        {
            "_end": F.sum("_count").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "_n": F.sum("_count").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    return ranked_df.groupBy(*keys).agg(
        F.max("_n").alias("n"), quantiles_from_buckets(probabilities)
    )


def quantiles_from_buckets(probabilities: Sequence[float]) -> Column:
    """Build the aggregate expression that computes ``quantiles`` from a group's sorted value buckets.

    Each bucket needs its ``_count``, ``_min``, ``_max``, inclusive cumulative count ``_end`` and group size ``_n``.
    """
    return F.array(
        *[_interpolate_quantile(probability) for probability in probabilities]
    ).alias("quantiles")


def quartile_columns(quantiles_col: str = "quantiles") -> list[Column]:
    """Split an array of three quartiles into the columns ``q1``, ``median`` and ``q3``."""
    return [
        F.col(quantiles_col)[index].alias(name)
        for index, name in enumerate(("q1", "median", "q3"))
    ]


def _interpolate_quantile(probability: float) -> Column:
    rank = (F.col("_n") - 1) * probability
    lower = _value_at_rank(F.floor(rank))
    upper = _value_at_rank(F.ceil(rank))
    return lower + (upper - lower) * F.max(rank - F.floor(rank))


def _value_at_rank(rank: Column) -> Column:
    """Return the value at a 0-based rank. Only the minimum and maximum of a multi-value bucket can be resolved."""
    first_rank = F.col("_end") - F.col("_count")
    last_rank = F.col("_end") - 1
    value = (
        F.when((rank == first_rank) | (F.col("_min") == F.col("_max")), F.col("_min"))
        .when(rank == last_rank, F.col("_max"))
        .otherwise(F.raise_error("A quantile lies outside the bracket of its sketch."))
    )
    return F.max(F.when(rank.between(first_rank, last_rank), value))
