"""Broadcast and salted joins for DataFrames with skewed join keys."""

import pickle
from collections.abc import Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators.core.groups import (
    null_safe_join,
    max_group_rows,
    sample_fraction,
    shuffle_partitions,
)

MAX_BROADCAST_SETTING = "spark.tallyfold.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 * 2**20
# Per-row hash table overhead, excluding the row's values.
ROW_OVERHEAD_BYTES = 32
# Any key outside the 4,096 most frequent accounts for less than 1/4,096 of the rows.
MAX_HOT_KEYS = 4096


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Join ``df`` to a materialized lookup table, broadcasting it if small enough and salting hot keys otherwise.

    The join is null-safe. ``max_rows`` lowers the hot key threshold, which is useful for wide rows.
    """
    if fits_broadcast(lookup_df):
        return null_safe_join(df, F.broadcast(lookup_df), keys, how)
    return join_salted(df, lookup_df, keys, find_hot_keys(df, keys, max_rows), how)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` fits in ``max_broadcast_bytes``, based on its values rather than compressed file size."""
    budget_bytes = (
        max_broadcast_bytes(df.sparkSession) - ROW_OVERHEAD_BYTES * df.count()
    )
    return budget_bytes >= 0 and budget_bytes >= (
        df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(MAX_BROADCAST_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)))


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, together with its class definition."""

    class PickleByValue:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(PickleByValue())


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> list[int]:
    """Return the hashes of keys with too many rows for one task.

    Key counts are estimated from a small sample. They affect only the query plan, never the result.
    """
    threshold = max_group_rows(df.sparkSession)
    threshold = min(threshold, max_rows or threshold)
    fraction = sample_fraction(threshold)
    key_counts = (
        df.select(F.xxhash64(*keys).alias("key"))
        .sample(fraction, seed=0)
        .groupBy("key")
        .count()
    )
    hot_keys = (
        key_counts.filter(F.col("count") > threshold * fraction)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return [row.key for row in hot_keys.collect()]


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_keys: Sequence[int],
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join, salting the keys from ``find_hot_keys`` by input partition so their rows stay distributed."""
    if not hot_keys:
        return null_safe_join(df, lookup_df, keys, how)
    n_salts = F.when(
        F.xxhash64(*keys).isin(*hot_keys), shuffle_partitions(df.sparkSession)
    ).otherwise(1)
    salted = df.withColumn("_salt", F.spark_partition_id() % n_salts)
    # Hashes are type-dependent, so the key types must match on both sides.
    cast_lookup = lookup_df.withColumns(
        {key: F.col(key).cast(df.schema[key].dataType.simpleString()) for key in keys}
    )
    replicated = cast_lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return null_safe_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")
