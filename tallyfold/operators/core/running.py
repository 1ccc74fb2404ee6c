"""Skew-aware running sums, minima, maxima, row numbers and previous values.

A plain window sorts each group in a single task, so skewed groups are range-partitioned on the order column instead.
Each range is reduced to a partial aggregate, and a small window over those aggregates computes each range's carry: the
aggregate of all preceding ranges. The carry is prepended to the range as an extra row. The result is identical to that
of a plain window, regardless of the range boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyfold.functions.arrays import search_sorted
from tallyfold.operators.core.groups import (
    IS_SKEWED_COLUMN,
    GROUP_PART_COLUMN,
    SkewAwareGroups,
    max_group_rows,
    sample_fraction,
    shuffle_partitions,
)

RANGES_PER_TASK = 4
MAX_RANGES = 65_536
SAMPLES_PER_RANGE = 16


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of ``value`` within a group using ``combine``, including the current row if ``inclusive``."""

    value: Column
    combine: Callable[[Column], Column]
    inclusive: bool = True

    def summary(self, sort_key: Column) -> Column:
        """Return the partial aggregate expression for a range of rows."""
        if self.combine is _last_non_null:
            return F.max_by(self.value, F.when(F.isnotnull(self.value), sort_key))
        return self.combine(self.value)


def total(value: Column) -> RunningAggregate:
    """Return the running sum, including the current row."""
    return RunningAggregate(value, F.sum)


def position() -> RunningAggregate:
    """Return the 1-based row number within the group."""
    return RunningAggregate(F.lit(1), F.sum)


def highest(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Return the running maximum."""
    return RunningAggregate(value, F.max, inclusive)


def lowest(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Return the running minimum."""
    return RunningAggregate(value, F.min, inclusive)


def previous(value: Column) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return RunningAggregate(value, _last_non_null, inclusive=False)


def add_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within the groups defined by ``keys``. ``order_by`` must be unique within a group.

    The input is read more than once, so materialize it first if it is expensive to compute.
    """
    return (
        OrderedGroups(rows, keys, order_by)
        .accumulate(rows, aggregates)
        .drop(IS_SKEWED_COLUMN, GROUP_PART_COLUMN)
    )


class OrderedGroups(SkewAwareGroups):
    """Groups of ordered rows, with skewed groups range-partitioned on the first order column."""

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        probe: DataFrame | None = None,
    ):
        super().__init__(rows, keys, probe, also=order_by[:1])
        self.order_by = list(order_by)
        self.range_number = self._cut() if self.heavy_rows else F.lit(0)

    def accumulate(
        self,
        rows: DataFrame,
        aggregates: Mapping[str, RunningAggregate],
        source_df: DataFrame | None = None,
    ) -> DataFrame:
        """Add running aggregates and the skew flag.

        The result is partitioned by the keys, and also by ``GROUP_PART_COLUMN`` if any group is skewed. Pass
        ``source_df`` to compute the carries from a cheaper DataFrame with the same rows and the aggregates' inputs.
        """
        if not self.heavy_rows:
            return _add_windows(
                self.mark(rows.drop(GROUP_PART_COLUMN)),
                self.keys,
                self.order_by,
                aggregates,
            )
        carry_df = self.carries(
            self.ranged(rows if source_df is None else source_df), aggregates
        )
        carry_df = carry_df.withColumn("_is_row", F.lit(False))
        combined_df = (
            self.ranged(rows)
            .withColumn("_is_row", F.lit(True))
            .unionByName(carry_df, allowMissingColumns=True)
        )
        is_data_row = F.col("_is_row")
        aggregates_with_carry = {
            name: RunningAggregate(
                F.when(is_data_row, agg.value).otherwise(F.col(f"_carry.{name}")),
                agg.combine,
                agg.inclusive,
            )
            for name, agg in aggregates.items()
        }
        result = _add_windows(
            combined_df,
            [*self.keys, GROUP_PART_COLUMN],
            ["_is_row", *self.order_by],
            aggregates_with_carry,
        )
        return result.filter(is_data_row).drop("_is_row", "_carry")

    def ranged(self, rows: DataFrame) -> DataFrame:
        """Add the skew flag and, for skewed groups, each row's range number as ``GROUP_PART_COLUMN``."""
        return self.mark(rows).withColumn(
            GROUP_PART_COLUMN, F.when(F.col(IS_SKEWED_COLUMN), self.range_number)
        )

    def carries(
        self,
        ranged_df: DataFrame,
        aggregates: Mapping[str, RunningAggregate],
        extra_keys: Sequence[str] = (),
    ) -> DataFrame:
        """Return one row per range of each skewed group, with the aggregate of its preceding ranges as ``_carry``.

        ``extra_keys`` names additional grouping columns in ``ranged_df``; each combination of their values gets a row.
        """
        sort_key = (
            F.col(self.order_by[0])
            if len(self.order_by) == 1
            else F.struct(*self.order_by)
        )
        keys = [*self.keys, *extra_keys]
        by_range = ranged_df.filter(IS_SKEWED_COLUMN).groupBy(*keys, GROUP_PART_COLUMN)
        partials_df = by_range.agg(
            *[agg.summary(sort_key) for agg in aggregates.values()]
        ).toDF(*keys, GROUP_PART_COLUMN, *aggregates)
        preceding_aggs = {
            name: RunningAggregate(F.col(name), agg.combine, inclusive=False)
            for name, agg in aggregates.items()
        }
        return _add_windows(
            partials_df, keys, [GROUP_PART_COLUMN], preceding_aggs
        ).select(*keys, GROUP_PART_COLUMN, F.struct(*aggregates).alias("_carry"))

    def _cut(self) -> Column:
        """Map the first order column to a range number, with bounds from a capped sample as in range partitioning."""
        column = self.order_by[0]
        spark = self.probe.sparkSession
        n_ranges = min(RANGES_PER_TASK * shuffle_partitions(spark), MAX_RANGES)
        n_samples = self.heavy_rows * sample_fraction(max_group_rows(spark))
        stride = max(1, min(SAMPLES_PER_RANGE, int(n_samples // n_ranges)))
        sample_df = (
            self.only_heavy(self.probe)
            .select(column)
            .sample(min(1.0, n_ranges * stride / n_samples), seed=1)
        )
        bounds_expr = F.filter(
            F.sort_array(F.collect_list(column)),
            lambda _, index: index % stride == stride - 1,
        )
        n_bounds, bounds_json = sample_df.agg(
            F.size(bounds_expr), F.to_json(bounds_expr)
        ).first()
        bounds = F.from_json(
            F.lit(bounds_json), ArrayType(self.probe.schema[column].dataType)
        )
        return search_sorted(bounds, F.col(column), n_bounds)


def _add_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    if keys:
        # Repartition and sort explicitly, or Spark computes the window inputs first and shuffles and sorts them too.
        rows = rows.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    frames = {
        inclusive: window.rowsBetween(Window.unboundedPreceding, inclusive - 1)
        for inclusive in (True, False)
    }
    return rows.withColumns(
        {
            name: agg.combine(agg.value).over(frames[agg.inclusive])
            for name, agg in aggregates.items()
        }
    )


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)
