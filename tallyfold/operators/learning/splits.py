"""Cross-validation folds, hold-out splits and oversampling.

Randomness comes from hashing a key with a seed, so results are deterministic regardless of row order or task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.core.groups import null_safe_join
from tallyfold.operators.core.joins import fits_broadcast
from tallyfold.operators.core.running import position, add_running_aggregates
from tallyfold.workspace import materialize

DEFAULT_SEED = 42


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a deterministic pseudo-random number in [0, 1) derived from the seed and keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)


def stratified_folds(
    df: DataFrame,
    key: str,
    strata: Sequence[str] = ("label",),
    k: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign a random ``fold`` to each distinct key and stratum. Within a stratum, fold sizes differ by at most one."""
    distinct_keys = materialize(df.select(key, *strata).distinct()).withColumn(
        "_draw", uniform(seed, key)
    )
    ranked = add_running_aggregates(
        distinct_keys, strata, ["_draw", key], _place=position()
    )
    return ranked.select(
        key, *strata, ((F.col("_place") - 1) % k).cast("int").alias("fold")
    )


def with_folds(
    df: DataFrame,
    key: str,
    strata: Sequence[str] = ("label",),
    k: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``fold`` column using ``stratified_folds``. Rows with the same key and stratum get the same fold."""
    folds = materialize(stratified_folds(df, key, strata, k, seed))
    # Avoid a sort-merge join because the input rows may be very wide.
    return df.join(
        folds.hint("broadcast" if fits_broadcast(folds) else "shuffle_hash"),
        [key, *strata],
    )


def holdout_split(
    df: DataFrame, group_col: str, fraction: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``side`` column: ``valid`` for about ``fraction`` of the groups and ``train`` for the rest.

    All rows in a group are assigned to the same split.
    """
    return df.withColumn(
        "side", F.when(uniform(seed, group_col) < fraction, "valid").otherwise("train")
    )


def oversample(df: DataFrame, label_col: str, min_rows: int = 5000) -> DataFrame:
    """Replicate each class's rows evenly to reach at least ``min_rows``; ``copy_no`` numbers the copies from 1."""
    replication_factors = materialize(
        df.groupBy(label_col).agg(
            F.ceil(min_rows / F.count("*")).cast("int").alias("_copies")
        )
    )
    copy_no = F.explode(F.sequence(F.lit(1), "_copies")).alias("copy_no")
    return null_safe_join(df, replication_factors, [label_col]).select(
        *df.columns, copy_no
    )
