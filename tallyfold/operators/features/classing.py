"""Weight of evidence (WoE), information value (IV) and monotonic coarse classing for a binary ``label``."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.core.running import OrderedGroups
from tallyfold.workspace import materialize

CLASS_COLUMNS = ("first_fine", "last_fine", "n_positive", "n_negative")


def information_value(df: DataFrame, bin_exprs: Mapping[str, Column]) -> DataFrame:
    """Compute label counts and WoE per ``feature`` and non-empty ``bin``, along with the feature's total IV.

    ``bin_exprs`` maps each feature name to its binning expression. A bin with no positives or no negatives has a null
    ``woe`` and does not contribute to ``feature_iv``.
    """
    bin_structs = [
        F.struct(F.lit(name).alias("feature"), expr.alias("bin"))
        for name, expr in bin_exprs.items()
    ]
    binned_df = df.select("label", F.inline(F.array(*bin_structs)))
    counts = materialize(binned_df.groupBy("feature", "bin").agg(*_label_counts()))
    # Both broadcast tables are small: one row per feature.
    totals = counts.groupBy("feature").agg(*_label_totals())
    woe_df = counts.join(F.broadcast(totals), "feature").withColumn(
        "woe", _weight_of_evidence()
    )
    bin_iv = (
        _safe_ratio("n_positive", "positives") - _safe_ratio("n_negative", "negatives")
    ) * F.col("woe")
    iv_df = woe_df.groupBy("feature").agg(
        F.coalesce(F.sum(bin_iv), F.lit(0.0)).alias("feature_iv")
    )
    return woe_df.join(F.broadcast(iv_df), "feature").drop("positives", "negatives")


def coarse_classes(df: DataFrame, fine_class: Column) -> DataFrame:
    """Merge adjacent fine classes until the positive rate is strictly increasing by ``bin``.

    This is isotonic regression, so the result does not depend on merge order. Large sets of fine classes are therefore
    merged within ranges in parallel before a final global merge. Few classes reach that step, because merged classes
    have distinct positive rates: at most about ``n ** (2 / 3)`` for ``n`` rows.
    """
    fine_df = df.groupBy(fine_class.cast("long").alias("first_fine")).agg(
        *_label_counts()
    )
    fine_df = classes_df = materialize(
        fine_df.withColumn("last_fine", F.col("first_fine"))
    )
    ordered_groups = OrderedGroups(fine_df, [], ["first_fine"])
    if ordered_groups.heavy_rows:
        classes_df = _merge_within_partitions(classes_df, ordered_groups.range_number)
    totals = fine_df.agg(F.struct(*_label_totals())).scalar()
    merged_df = (
        _merge_within_partitions(classes_df, F.lit(0))
        .withColumn("totals", totals)
        .select("*", "totals.*")
    )
    return merged_df.select("bin", *CLASS_COLUMNS, _weight_of_evidence().alias("woe"))


def pool_adjacent_violators(
    classes: Iterable[tuple[int, int, int, int]],
) -> list[tuple[int, int, int, int]]:
    """Merge sorted ``(first, last, positives, negatives)`` classes until the positive rate is strictly increasing."""
    pooled = []
    for first, last, positives, negatives in classes:
        while pooled and pooled[-1][2] * negatives >= positives * pooled[-1][3]:
            first, _, prev_positives, prev_negatives = pooled.pop()
            positives = positives + prev_positives
            negatives = negatives + prev_negatives
        pooled.append((first, last, positives, negatives))
    return pooled


def _merge_within_partitions(classes_df: DataFrame, partition_key: Column) -> DataFrame:
    def merge(table: pa.Table) -> pa.Table:
        pooled = pool_adjacent_violators(
            sorted(zip(*[table[name].to_pylist() for name in CLASS_COLUMNS]))
        )
        columns = [pa.array(values, pa.int64()) for values in zip(*pooled)]
        return pa.table(
            [pa.array(range(len(pooled)), pa.int32()), *columns],
            ["bin", *CLASS_COLUMNS],
        )

    schema = ", ".join(["bin int", *[f"{name} bigint" for name in CLASS_COLUMNS]])
    return (
        classes_df.select(*CLASS_COLUMNS, partition_key.alias("part"))
        .groupBy("part")
        .applyInArrow(merge, schema)
    )


def _label_counts() -> list[Column]:
    return [
        F.count_if(F.col("label") == 1).alias("n_positive"),
        F.count_if(F.col("label") == 0).alias("n_negative"),
    ]


def _label_totals() -> list[Column]:
    return [
        F.sum("n_positive").alias("positives"),
        F.sum("n_negative").alias("negatives"),
    ]


def _safe_ratio(count_col: str, total_col: str) -> Column:
    return F.try_divide(count_col, total_col)


def _weight_of_evidence() -> Column:
    return F.log(
        F.try_divide(
            _safe_ratio("n_positive", "positives"),
            _safe_ratio("n_negative", "negatives"),
        )
    )
