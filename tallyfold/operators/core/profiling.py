"""Data profiling: column statistics, histograms, tail counts, class balance and key coverage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, NumericType

from tallyfold.functions.numbers import is_present, snap_to_zero
from tallyfold.operators.core.groups import null_safe_join
from tallyfold.operators.core.quantiles import (
    QUARTILES,
    quantiles_from_buckets,
    quartile_columns,
)
from tallyfold.operators.core.running import add_running_aggregates, total
from tallyfold.workspace import materialize

# 2**14 HyperLogLog registers give a standard error of 0.8 percent and are exact for small counts.
DISTINCT_SKETCH_BITS = 14


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of summary statistics per column.

    Every column gets non-null, null and distinct counts. Numeric columns also get moments and exact quartiles. Other
    types get their most frequent value, with ties going to the lowest value.
    """
    numeric_columns = [
        name for name in columns if isinstance(df.schema[name].dataType, NumericType)
    ]
    names_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )
    counts_df = materialize(_value_counts(df, columns, numeric_columns))
    present = F.col("present")
    frequency = F.col("_count")
    text = F.col("text")
    mode = F.min(F.when(text.isNotNull(), F.struct((-frequency).alias("rarity"), text)))
    totals_df = counts_df.groupBy("column_name").agg(
        F.sum(F.when(present, frequency)).alias("n"),
        F.sum(F.when(~present, frequency)).alias("n_null"),
        F.count_if(present).alias("n_distinct"),
        (F.sum(F.col("number") * frequency) / F.sum(F.when(present, frequency))).alias(
            "mean"
        ),
        mode["text"].alias("top_value"),
        (-mode["rarity"]).alias("top_count"),
    )
    # Safe to broadcast: both DataFrames have at most one row per profiled column.
    totals_df = F.broadcast(totals_df)
    stats_df = F.broadcast(
        _numeric_stats(counts_df.dropna(subset=["number"]), totals_df)
    )
    count_cols = ["n", "n_null", "n_distinct"]
    profile_df = (
        names_df.join(totals_df, "column_name", "left")
        .join(stats_df, "column_name", "left")
        .fillna(0, count_cols)
    )
    return profile_df.select(
        "column_name",
        *count_cols,
        "mean",
        "std",
        "min",
        *quartile_columns(),
        "max",
        "top_value",
        "top_count",
    )


def _value_counts(
    df: DataFrame, columns: Sequence[str], numeric_columns: Sequence[str]
) -> DataFrame:
    """Return each column's distinct values, as ``number`` or ``text``, and their ``_count`` in a single scan.

    Values are grouped before casting, so large integers that map to the same double stay distinct.
    """
    column_name = F.coalesce(*[F.when(F.grouping(name) == 0, name) for name in columns])
    number = F.coalesce(
        *[F.col(name).cast("double") for name in numeric_columns],
        F.lit(None).cast("double"),
    )
    text = F.coalesce(
        *[
            F.col(name).cast("string")
            for name in columns
            if name not in numeric_columns
        ],
        F.lit(None),
    )
    counts_df = df.groupingSets([[name] for name in columns], *columns).agg(
        column_name.alias("_name"), F.count("*").alias("_count")
    )
    values_df = counts_df.select(
        "_name", F.nanvl(number, F.lit(None)), text.cast("string"), "_count"
    )
    values_df = values_df.toDF("column_name", "number", "text", "_count")
    return values_df.withColumn(
        "present", F.col("number").isNotNull() | F.col("text").isNotNull()
    )


def _numeric_stats(counts_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Compute each numeric column's standard deviation, minimum, maximum and quartiles from its value counts."""
    number = F.col("number")
    frequency = F.col("_count")
    merged_df = counts_df.groupBy("column_name", number).agg(
        F.sum(frequency).alias("_count")
    )
    buckets_df = add_running_aggregates(
        merged_df, ["column_name"], ["number"], _end=total(frequency)
    ).join(totals_df, "column_name")
    sum_squares = F.sum(frequency * F.pow(number - F.col("mean"), 2))
    return (
        buckets_df.withColumns({"_min": number, "_max": number, "_n": F.col("n")})
        .groupBy("column_name")
        .agg(
            snap_to_zero(F.sqrt(F.try_divide(sum_squares, F.max("n") - 1))).alias(
                "std"
            ),
            F.min(number).alias("min"),
            F.max(number).alias("max"),
            quantiles_from_buckets(QUARTILES),
        )
    )


def approximate_quartiles(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quartiles in one pass, returning one row per group and column with the exact count ``n``."""

    def build_summary(name: str) -> Column:
        quantiles = F.percentile_approx(
            F.col(name).cast("double"), list(QUARTILES), round(1 / rank_error)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n"),
            quantiles.alias("quantiles"),
        )

    sketches_df = df.groupBy(*by).agg(
        F.array(*map(build_summary, columns)).alias("_sketches")
    )
    return sketches_df.select(*by, F.inline("_sketches")).select(
        *by, "column_name", "n", *quartile_columns()
    )


def distinct_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the exact count of distinct non-null values in each column as ``{column}_nunique``."""
    return df.groupBy(*by).agg(
        *[F.count_distinct(name).alias(f"{name}_nunique") for name in columns]
    )


def approximate_distinct_counts(
    df: DataFrame, columns: Sequence[str], by: str
) -> DataFrame:
    """Return estimated ``{column}_nunique`` and exact ``n_rows`` per value of ``by``, and overall (``is_overall``).

    HyperLogLog sketches are built once per group and merged for the overall estimates.
    """
    sketches_df = df.groupBy(by).agg(
        F.count("*").alias("n_rows"),
        *[F.hll_sketch_agg(name, DISTINCT_SKETCH_BITS).alias(name) for name in columns],
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_nunique")
        for name in columns
    ]
    agg_exprs = [F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"), *estimates]
    overall_df = sketches_df.agg(*agg_exprs).withColumn("is_overall", F.lit(True))
    per_group_df = (
        sketches_df.groupBy(by).agg(*agg_exprs).withColumn("is_overall", F.lit(False))
    )
    return per_group_df.unionByName(overall_df, allowMissingColumns=True)


def count_above(df: DataFrame, column: str, cutoffs: Sequence[float]) -> DataFrame:
    """Return one row per ``cutoff`` with the count strictly above it (``n_above``) and the column max (``largest``)."""
    count_exprs = [
        F.struct(
            F.lit(cutoff).alias("cutoff"),
            F.count_if(F.col(column) > cutoff).alias("n_above"),
        )
        for cutoff in cutoffs
    ]
    counts_df = df.agg(
        F.array(*count_exprs).alias("counts"), F.max(column).alias("largest")
    )
    return counts_df.select(F.inline("counts"), "largest")


def histogram(
    df: DataFrame, column: str, bins: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return equal-width bins between each group's minimum and maximum, with their edges and count ``n``.

    Empty bins are kept, and the last bin includes the maximum. Decimals and integers are binned with exact arithmetic.
    """
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    values_df = df.select(*by, F.col(column).alias("_value")).filter(is_present(value))
    if by:
        bounds = values_df.groupBy(*by).agg(
            F.min(value).alias("_low"), F.max(value).alias("_high")
        )
        with_bounds_df = null_safe_join(values_df, bounds, by)
    else:
        bounds = values_df.agg(
            F.struct(F.min(value).alias("_low"), F.max(value).alias("_high"))
        ).scalar()
        with_bounds_df = values_df.select(value, bounds.alias("_bounds")).select(
            value, "_bounds.*"
        )

    if isinstance(df.schema[column].dataType, DecimalType | IntegralType):
        raw_index = F.call_function("div", (value - low) * bins, high - low)
    else:
        raw_index = F.floor((value - low) * bins / (high - low))
    bin_index = (
        F.when(value == high, bins - 1)
        .otherwise(F.least(raw_index, F.lit(bins - 1)))
        .cast("int")
    )
    binned = with_bounds_df.withColumn("_bin", bin_index).groupBy(*by, low, high)
    binned = binned.agg(
        F.array(*[F.count_if(F.col("_bin") == index) for index in range(bins)]).alias(
            "_counts"
        )
    )

    def get_edge(index: Column) -> Column:
        return (low * bins + (high - low) * index.cast("short")).cast("double") / bins

    return binned.select(
        *by, low, high, F.posexplode("_counts").alias("bin", "n")
    ).select(
        *by,
        "bin",
        get_edge(F.col("bin")).alias("lower_edge"),
        get_edge(F.col("bin") + 1).alias("upper_edge"),
        "n",
    )


def class_balance(
    df: DataFrame, class_counts: dict[str, int], entity_col: str
) -> DataFrame:
    """Return the row count, distinct ``entity_col`` count and row share per ``target`` column and ``label``.

    ``class_counts`` maps each label column to its number of classes. Labels with no rows are included.
    """
    labels_df = df.unpivot([entity_col], list(class_counts), "target", "label")
    counts_df = labels_df.groupBy("target", "label").agg(
        F.count("*").alias("n_rows"), F.count_distinct(entity_col).alias("n_units")
    )
    grid = F.array(
        *[
            F.struct(F.lit(name), F.sequence(F.lit(0), F.lit(n - 1)))
            for name, n in class_counts.items()
        ]
    )
    all_labels_df = (
        df.sparkSession.range(1, numPartitions=1)
        .select(F.inline(grid).alias("target", "labels"))
        .select("target", F.explode("labels").alias("label"))
    )
    filled_df = all_labels_df.join(counts_df, ["target", "label"], "left").fillna(0)
    return filled_df.withColumn(
        "share",
        F.try_divide("n_rows", F.sum("n_rows").over(Window.partitionBy("target"))),
    )


def key_coverage(
    left: DataFrame,
    right: DataFrame,
    key: str,
    names: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """Return the non-null keys found in only one DataFrame, with ``side`` set to ``{name}_only``."""
    keys_df = (
        left.select(key, F.lit(0).alias("side"))
        .union(right.select(key, F.lit(1).alias("side")))
        .dropna()
    )
    coverage_df = keys_df.groupBy(key).agg(
        F.min("side").alias("lowest"), F.max("side").alias("highest")
    )
    side = F.get(F.lit([f"{name}_only" for name in names]), "lowest")
    return coverage_df.filter(F.col("lowest") == F.col("highest")).select(
        key, side.alias("side")
    )
