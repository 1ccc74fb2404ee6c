"""Rule-based aggregation, where a rule has the form ``{column: [statistic, ...]}``.

A statistic is one of:

* a name: ``mean``, ``max``, ``min``, ``sum``, ``count``, ``std``, ``skew``, ``median``, ``range``, ``iqr`` for numeric
  columns, and ``nunique``, ``first``, ``last`` for any column;
* a function from a column to a Spark aggregate, or an aggregating pandas or Arrow UDF;
* a ``QuantileStatistic``, computed from exact quantiles;
* a ``MergeableStatistic``, written in Python and computed by merging partial aggregates.

All named statistics are computed in one aggregation. Quantiles and distinct counts need the raw values, so groups that
fit in one task collect them into an array. The few skewed groups that do not fit use ``exact_quantiles`` and a
distributed distinct count instead, with the same results.
"""

import itertools
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    NumericType,
)

from tallyfold.functions.arrays import array_sum, let
from tallyfold.functions.numbers import TOLERANCE
from tallyfold.operators.core.groups import (
    IS_SKEWED_COLUMN,
    GROUP_PART_COLUMN,
    SkewAwareGroups,
    null_safe_join,
)
from tallyfold.operators.core.mergeable import MergeableStatistic, aggregate_mergeable
from tallyfold.operators.core.moments import MOMENTS
from tallyfold.operators.core.quantiles import exact_quantiles
from tallyfold.workspace import materialize

GENERAL_STATISTICS = ("nunique", "first", "last")
# Base aggregates of a numeric series, mapped to their Spark SQL functions.
AGGREGATES = {
    "n": "count",
    "total": "sum",
    "low": "min",
    "high": "max",
    "deviation": "stddev_samp",
    "skewness": "skewness",
}
# SQL template for each numeric statistic, in terms of the base aggregates, the quartiles and the scale factor ``unit``.
FORMULAS = {
    "mean": "try_divide({total}, {n}) / {unit}",
    "max": "{high} / {unit}",
    "min": "{low} / {unit}",
    "sum": "coalesce({total}, 0) / {unit}",
    "count": "{n}",
    "std": "{deviation} / {unit}",
    "skew": "if({n} > 2, if({low} = {high}, 0, try_divide({skewness} * sqrt({n} * ({n} - 1D)), {n} - 2)), NULL)",
    "median": "{median} / {unit}",
    "range": "({high} - {low}) / {unit}",
    "iqr": "({upper} - {lower}) / {unit}",
}
NUMERIC_STATISTICS = tuple(FORMULAS)
QUARTILES = {"lower": 0.25, "median": 0.5, "upper": 0.75}
# Batch size for passing rows of skewed groups through the aggregation of the non-skewed groups.
BUNDLE_ROWS = 128


@dataclass(frozen=True)
class QuantileStatistic:
    """A statistic computed by calling ``finish`` with one exact quantile per entry in ``probabilities``."""

    probabilities: tuple[float, ...]
    finish: Callable[..., Column]


CustomStatistic = QuantileStatistic | MergeableStatistic | Callable[[Column], Column]


@dataclass(frozen=True)
class NamedStatistic:
    """A statistic and the name used for its output column."""

    name: str
    compute: str | CustomStatistic


Statistic = str | CustomStatistic | NamedStatistic
Rule = Mapping[str, Sequence[Statistic]]


def custom_statistic(name: str, compute: CustomStatistic) -> NamedStatistic:
    """Name a custom statistic. Unnamed ones are numbered ``custom_0``, ``custom_1``, ... across the whole rule."""
    return NamedStatistic(name, compute)


def value_range(value: Column) -> Column:
    """Return the maximum minus the minimum."""
    return (F.max(value) - F.min(value)).cast("double")


interquartile_range = QuantileStatistic(
    (0.25, 0.75), lambda lower, upper: upper - lower
)


def feature_names(rule: Rule, prefix: str = "") -> list[str]:
    """Return a rule's output column names in order, formatted as ``{prefix}{column}_{statistic}``."""
    return [prefix + name for name in _expand_rule(rule)]


def decimal_scale_factor(kind: DataType) -> float:
    """Return the factor that scales a decimal type to integers, which doubles sum exactly, or 1 for other types."""
    return 10.0 ** kind.scale if isinstance(kind, DecimalType) else 1.0


def to_scaled_double(column: str, unit: float) -> Column:
    """Cast a numeric column to double and multiply it by ``unit``, its ``decimal_scale_factor``."""
    return F.expr(
        f"double(`{column}`)" if unit == 1 else f"rint(double(`{column}`) * {unit}D)"
    )


def aggregate_features(
    rows: DataFrame,
    keys: Sequence[str],
    rule: Rule,
    prefix: str = "",
    order_by: str | None = None,
) -> DataFrame:
    """Return one row per group with the rule's statistics, named by ``feature_names``.

    Nulls are ignored, as is NaN in numeric statistics. For a group with no values, ``sum``, ``count`` and ``nunique``
    are 0 and the other named statistics are null. ``std`` is the sample standard deviation. ``skew`` is bias-corrected,
    null for fewer than three values and 0 for constant values. ``first`` and ``last`` follow ``order_by``. A pandas or
    Arrow UDF always receives a whole group, so use a ``MergeableStatistic`` if groups can be very large.
    """
    return Aggregation(rule, prefix, order_by).apply(rows, keys)


class Aggregation:
    """An aggregation plan built from a rule.

    ``scale_factors`` gives the ``decimal_scale_factor`` of double columns that hold decimal amounts, so that they are
    also summed exactly.
    """

    def __init__(
        self,
        rule: Rule,
        prefix: str = "",
        order_by: str | None = None,
        scale_factors: Mapping[str, float] | None = None,
    ):
        self.prefix = prefix
        self.order_by = order_by
        self.units = scale_factors or {}
        self.features = _expand_rule(rule)
        self.mergeable = {
            name: spec
            for name, spec in self.features.items()
            if isinstance(spec[1], MergeableStatistic)
        }
        self.general = {
            name: spec
            for name, spec in self.features.items()
            if spec[1] in GENERAL_STATISTICS
        }
        # Give each numeric series a numbered alias and record the base aggregates and quantiles it needs.
        self.series = {}
        self.parts = {}
        self.probabilities = {}
        for column, statistic in self.features.values():
            if statistic in ("first", "last") and not order_by:
                raise ValueError(f"The statistic {statistic!r} needs order_by.")
            if statistic in GENERAL_STATISTICS or _has_own_aggregate(statistic):
                continue
            series = self.series.setdefault(column, f"_series{len(self.series)}")
            placeholders = (
                re.findall(r"{(\w+)}", FORMULAS[statistic])
                if isinstance(statistic, str)
                else []
            )
            self.parts[series] = [
                term
                for term in AGGREGATES
                if term in (*placeholders, *self.parts.get(series, ()))
            ]
            quartiles = [
                probability
                for term, probability in QUARTILES.items()
                if term in placeholders
            ]
            for probability in getattr(statistic, "probabilities", quartiles):
                self.probabilities.setdefault(series, set()).add(float(probability))
        self.shares = sorted(set().union(*self.probabilities.values()))
        self.layout = list(self.probabilities | self.parts)

    @property
    def gathers_values(self) -> bool:
        """Whether any statistic needs a group's raw values, which makes skew handling necessary."""
        return bool(self.probabilities or self.mergeable or self._named("nunique"))

    def apply(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        groups: SkewAwareGroups | None = None,
    ) -> DataFrame:
        """Aggregate the rows by ``keys``. Pass ``groups`` if the skewed groups have already been detected.

        Only the rows of skewed groups are materialized. This takes an extra pass unless ``groups`` has already flagged
        the rows and partitioned them by ``GROUP_PART_COLUMN``, which is worthwhile when they are expensive to compute.
        """
        dtypes = {column: rows.schema[column].dataType for column in self.series}
        non_numeric = [
            column
            for column, dtype in dtypes.items()
            if not isinstance(dtype, NumericType)
        ]
        if non_numeric:
            raise ValueError(
                f"The rule asks for numeric statistics of {non_numeric}, which are not numbers."
            )
        scale_factors = {
            column: self.units.get(column) or decimal_scale_factor(dtype)
            for column, dtype in dtypes.items()
        }
        scaled = {
            self.series[c]: F.nanvl(to_scaled_double(c, factor), F.lit(None))
            for c, factor in scale_factors.items()
        }
        custom_features = {
            name: spec
            for name, spec in self.features.items()
            if _has_own_aggregate(spec[1])
        }
        raw_cols = [
            column
            for column, statistic in self.features.values()
            if statistic in GENERAL_STATISTICS
        ]
        raw_cols += [column for column, _ in custom_features.values()] + [
            self.order_by
        ] * bool(self.order_by)
        skew_cols = (
            [IS_SKEWED_COLUMN, GROUP_PART_COLUMN]
            if groups and GROUP_PART_COLUMN in rows.columns
            else []
        )
        rows = rows.withColumns(scaled).select(
            *dict.fromkeys([*keys, *raw_cols, *scaled, *skew_cols])
        )

        groups = (
            (groups or SkewAwareGroups(rows, keys)) if self.gathers_values else None
        )
        if not (groups and groups.heavy_rows):
            non_skewed_df = rows
            skewed_df = None
            result = self._light(rows, keys)
        elif skew_cols:
            non_skewed_df, (skewed_df, result) = rows.where(
                ~F.col(IS_SKEWED_COLUMN)
            ), self._set_heavy_aside(rows, keys)
        else:
            non_skewed_df = groups.mark(rows).where(~F.col(IS_SKEWED_COLUMN))
            skewed_df = materialize(groups.only_heavy(rows))
            result = self._light(non_skewed_df, keys)
        if skewed_df:
            result = result.unionByName(self._heavy(skewed_df, keys))
        if self.series:
            result = result.withColumn("_statistics", self._statistics(scale_factors))
        # Run custom aggregates separately: Spark cannot mix Python UDF aggregates with built-in ones, and a
        # user-supplied distinct aggregate would slow down all the others.
        for is_python_udf in (False, True):
            agg_exprs = [
                statistic(F.col(column)).alias(name)
                for name, (column, statistic) in custom_features.items()
                if callable(statistic)
                and hasattr(statistic, "evalType") == is_python_udf
            ]
            if agg_exprs:
                result = null_safe_join(
                    result, rows.groupBy(*keys).agg(*agg_exprs), keys
                )
        if self.mergeable:
            result = null_safe_join(
                result,
                aggregate_mergeable(non_skewed_df, skewed_df, keys, self.mergeable),
                keys,
            )
        outputs = [self._output(name, dtypes) for name in self.features]
        return result.select(*keys, *outputs).toDF(
            *keys, *[self.prefix + name for name in self.features]
        )

    def from_moments(self, moments_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute the features from each group's precomputed ``general`` statistics and ``_moments`` array.

        The array holds the ``MOMENTS`` and quantiles of each series in ``layout`` order. Amounts must already be scaled
        to integers by ``self.units``.
        """
        width = len(MOMENTS) + len(self.shares)
        n, total, low, high, m2, m3, *quantiles = (
            f"_moments[start + {index}]" for index in range(width)
        )
        std_and_skew = [f"if({n} > 1, sqrt({m2} / ({n} - 1)), NULL)"]
        std_and_skew += [f"try_divide(sqrt({n}) * {m3}, pow({m2}, 1.5D))"]
        offsets = ", ".join(str(index * width) for index in range(len(self.layout)))
        base_stats = f"transform(array({offsets}), start -> array({', '.join([n, total, low, high, *std_and_skew, *quantiles])}))"
        statistics = self._statistics(
            {column: self.units[column] for column in self.series}
        )
        result = moments_df.withColumn("_figures", F.expr(base_stats)).withColumn(
            "_statistics", statistics
        )
        first_last = self._named("first") | self._named("last")
        result = result.withColumns(
            {
                name: F.col(name) / self.units[column]
                for name, column in first_last.items()
            }
        )
        outputs = [
            self._output(name, dict.fromkeys(self.series, DoubleType()))
            for name in self.features
        ]
        return result.select(*keys, *outputs).toDF(
            *keys, *[self.prefix + name for name in self.features]
        )

    def _set_heavy_aside(
        self, partitioned_df: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Materialize and return the skewed groups' rows and the other groups' aggregates in one pass with no shuffle.

        Batches are built and written within one task, so it is safe for a retried task to batch the rows differently.
        """
        is_skewed = F.col(IS_SKEWED_COLUMN)
        value_cols = [
            name
            for name in partitioned_df.columns
            if name not in (*keys, IS_SKEWED_COLUMN, GROUP_PART_COLUMN)
        ]
        split_exprs = {
            name: F.when(~is_skewed, F.col(f"`{name}`")) for name in value_cols
        }
        split_exprs["_row"] = F.when(
            is_skewed, F.struct(*[f"`{name}`" for name in value_cols])
        )
        split_exprs["_bundle"] = F.when(
            is_skewed, F.expr(f"monotonically_increasing_id() div {BUNDLE_ROWS}")
        )
        combined_df = self._light(
            partitioned_df.withColumns(split_exprs),
            [*keys, GROUP_PART_COLUMN, "_bundle"],
            ["collect_list(_row) AS _rows"],
        )
        combined_df = materialize(combined_df.drop(GROUP_PART_COLUMN))
        skewed_df = combined_df.where("_bundle IS NOT NULL").select(
            *keys, F.inline("_rows")
        )
        return skewed_df, combined_df.where("_bundle IS NULL").drop("_bundle", "_rows")

    def _light(
        self, rows: DataFrame, keys: Sequence[str], extra_aggs: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate non-skewed groups.

        A series collected for its quantiles also gets its base aggregates from that array, which is much cheaper.
        """
        collect_aggs = [
            f"sort_array(collect_list({series})) AS {series}"
            for series in self.probabilities
        ]
        collect_aggs += [
            f"bigint(size(collect_set(`{c}`))) AS `{name}`"
            for name, c in self._named("nunique").items()
        ]
        non_quantile_series = [
            series for series in self.parts if series not in self.probabilities
        ]
        sorted_values = F.array(*self.probabilities).cast("array<array<double>>")
        base_stats = F.transform(
            sorted_values, lambda ascending: _sorted_array_stats(ascending, self.shares)
        )
        result = self._aggregate(
            rows, keys, non_quantile_series, [*collect_aggs, *extra_aggs]
        )
        return result.withColumn(
            "_figures", F.concat(base_stats, F.array(*non_quantile_series))
        ).drop(*self.parts)

    def _heavy(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        result = self._aggregate(rows, keys, list(self.parts))
        if distinct_aggs := [
            F.count_distinct(column).alias(name)
            for name, column in self._named("nunique").items()
        ]:
            result = null_safe_join(
                result, rows.groupBy(*keys).agg(*distinct_aggs), keys
            )
        base_stats = {series: F.col(series) for series in self.layout}
        if self.probabilities:
            values_df = rows.unpivot(
                list(keys), list(self.probabilities), "_series", "_observed"
            )
            quantiles_df = exact_quantiles(
                values_df, [*keys, "_series"], "_observed", self.shares
            )
            by_series = F.map_from_entries(
                F.collect_list(F.struct("_series", "quantiles"))
            ).alias("_quantiles")
            result = null_safe_join(
                result, quantiles_df.groupBy(*keys).agg(by_series), keys, "left"
            )
            for series in self.probabilities:
                base_stats[series] = F.concat(
                    series,
                    F.coalesce(
                        F.try_element_at("_quantiles", F.lit(series)), F.array()
                    ),
                )
        return result.withColumn("_figures", F.array(*base_stats.values())).drop(
            "_quantiles", *self.parts
        )

    def _aggregate(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        series: Sequence[str],
        extra_aggs: Sequence[str] = (),
    ) -> DataFrame:
        """Compute ``first``, ``last`` and an array of ``AGGREGATES`` per series.

        These use partial aggregation, so they work for groups of any size.
        """
        agg_exprs = ["count(*) AS _n_rows", *extra_aggs]
        for name in series:
            base_aggs = [
                f"{func}({name})" if term in self.parts[name] else "NULL"
                for term, func in AGGREGATES.items()
            ]
            agg_exprs.append(
                f"cast(array({', '.join(base_aggs)}) AS array<double>) AS {name}"
            )
        for statistic, func in (("first", "min_by"), ("last", "max_by")):
            for name, column in self._named(statistic).items():
                agg_exprs.append(
                    f"{func}(`{column}`, nvl2(`{column}`, `{self.order_by}`, NULL)) AS `{name}`"
                )
        return rows.groupBy(*keys).agg(*map(F.expr, agg_exprs))

    def _statistics(self, scale_factors: Mapping[str, float]) -> Column:
        """Build a flat array of each series' ``FORMULAS`` and quantiles from ``_figures``.

        Values within ``TOLERANCE`` of zero become 0, and NaN becomes null. All series share one expression because
        hundreds of separate ones take longer to compile than to run.
        """
        base_stats = {
            name: f"get(figures, {index})"
            for index, name in enumerate([*AGGREGATES, *self.shares])
        }
        terms = {
            term: base_stats.get(QUARTILES.get(term, term), "NULL")
            for term in (*AGGREGATES, *QUARTILES)
        }
        formulas = [
            formula.format(unit="unit", **terms) for formula in FORMULAS.values()
        ]
        values_sql = ", ".join(
            [
                *formulas,
                *(f"{base_stats[probability]} / unit" for probability in self.shares),
            ]
        )
        cleaned_sql = f"transform(array({values_sql}), x -> if(abs(x) <= {TOLERANCE}D, 0D, nanvl(x, double(NULL))))"
        factor_by_series = {
            self.series[column]: f"{factor}D"
            for column, factor in scale_factors.items()
        }
        factors_sql = ", ".join(map(factor_by_series.get, self.layout))
        return F.expr(
            f"flatten(zip_with(_figures, array({factors_sql}), (figures, unit) -> {cleaned_sql}))"
        )

    def _output(self, name: str, dtypes: Mapping[str, DataType]) -> Column | str:
        column, statistic = self.features[name]
        if statistic in GENERAL_STATISTICS or _has_own_aggregate(statistic):
            return name
        stat_keys = [*FORMULAS, *self.shares]
        offset = self.layout.index(self.series[column]) * len(stat_keys)

        def get_statistic(stat_key: str | float) -> Column:
            return F.expr(f"get(_statistics, {offset + stat_keys.index(stat_key)})")

        if isinstance(statistic, QuantileStatistic):
            return statistic.finish(*map(get_statistic, statistic.probabilities))
        is_integral = statistic == "count" or (
            statistic == "sum" and isinstance(dtypes[column], IntegralType)
        )
        return (
            get_statistic(statistic).cast("long")
            if is_integral
            else get_statistic(statistic)
        )

    def _named(self, statistic_name: str) -> dict[str, str]:
        """Map each output name of the given statistic to its source column."""
        return {
            name: column
            for name, (column, statistic) in self.features.items()
            if statistic == statistic_name
        }


def _has_own_aggregate(statistic: Statistic) -> bool:
    return callable(statistic) or isinstance(statistic, MergeableStatistic)


def _sorted_array_stats(ascending: Column, probabilities: Sequence[float]) -> Column:
    """Return the ``AGGREGATES`` of a sorted array, followed by its interpolated quantiles."""
    n = F.size(ascending).cast("double")

    def get_value(index: Column) -> Column:
        return F.get(ascending, index.cast("int"))

    def compute_quantile(probability: float) -> Column:
        rank = (n - 1) * probability
        return get_value(F.floor(rank)) + (
            get_value(F.ceil(rank)) - get_value(F.floor(rank))
        ) * (rank % 1)

    def compute_std_and_skew(deviations: Column) -> Column:
        sum_squares = F.aggregate(deviations, F.lit(0.0), lambda acc, x: acc + x * x)
        sum_cubes = F.aggregate(deviations, F.lit(0.0), lambda acc, x: acc + x * x * x)
        dof = F.when(n > 1, n - 1)
        return let(
            sum_squares,
            lambda m2: F.array(
                F.sqrt(m2 / dof), F.try_divide(F.sqrt(n) * sum_cubes, m2**1.5)
            ),
        )

    def compute_base_stats(total: Column) -> Column:
        summary = F.array(n, total, get_value(F.lit(0)), get_value(n - 1))
        deviations = let(
            F.try_divide(total, n),
            lambda mean: F.transform(ascending, lambda value: value - mean),
        )
        return F.concat(
            summary,
            let(deviations, compute_std_and_skew),
            F.array(*map(compute_quantile, probabilities)),
        )

    return let(array_sum(ascending), compute_base_stats)


def _expand_rule(rule: Rule) -> dict[str, tuple[str, Statistic]]:
    """Validate a rule and map each output name to its source column and statistic."""
    if not isinstance(rule, Mapping) or not any(rule.values()):
        raise ValueError(
            "A rule maps column names to lists of statistics and needs at least one."
        )
    custom_counter = itertools.count()
    features = {}
    for column, statistics in rule.items():
        for statistic in statistics:
            if isinstance(statistic, str):
                if statistic not in NUMERIC_STATISTICS + GENERAL_STATISTICS:
                    raise ValueError(
                        f"Unknown statistic {statistic!r} for column {column!r}."
                    )
                statistic = NamedStatistic(statistic, statistic)
            elif not isinstance(statistic, NamedStatistic):
                statistic = NamedStatistic(f"custom_{next(custom_counter)}", statistic)
            features[f"{column}_{statistic.name}"] = (column, statistic.compute)
    return features
