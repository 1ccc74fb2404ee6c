"""Skewed group detection, null-safe joins on group keys, and repartitioning helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.workspace import materialize

MAX_GROUP_ROWS_CONF_KEY = "spark.tallyfold.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 65_536
# This many samples estimate the size of a group at the limit with an error of about 6 percent.
SAMPLES_PER_FULL_GROUP = 256
# Flags the rows that belong to a skewed group.
IS_SKEWED_COLUMN = "_heavy"
# Holds the salt that splits a skewed group into parts; null for all other groups.
GROUP_PART_COLUMN = "_group_part"


class SkewAwareGroups:
    """Groups of a table by key, tracking which are skewed (larger than ``max_group_rows``).

    Sizes are estimated from a small random sample of the keys. They only select between equally exact execution
    strategies, so they never affect results. The methods work on any table with the same groups. To analyze one table
    under several sets of keys, materialize ``sample_rows`` once and pass it to each instance.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        sample: DataFrame | None = None,
        also: Sequence[str] = (),
    ):
        self.keys = list(keys)
        self.probe = sample_rows(rows, [*keys, *also]) if sample is None else sample
        self.heavy_rows = self._heavy_groups().agg(F.sum("_size")).first()[0] or 0
        if self.heavy_rows:
            self.probe = materialize(self.probe) if sample is None else sample
            self._heavy_keys = materialize(
                self._heavy_groups().select(*keys, F.lit(True).alias(IS_SKEWED_COLUMN))
            )

    def mark(self, rows: DataFrame) -> DataFrame:
        """Set ``IS_SKEWED_COLUMN`` to whether each row belongs to a skewed group."""
        if not self.heavy_rows or not self.keys:
            return rows.withColumn(IS_SKEWED_COLUMN, F.lit(self.heavy_rows > 0))
        return null_safe_join(
            rows.drop(IS_SKEWED_COLUMN), self._heavy_keys, self.keys, "left"
        ).fillna(False, [IS_SKEWED_COLUMN])

    def only_heavy(self, rows: DataFrame) -> DataFrame:
        """Flag the rows and keep only those in skewed groups."""
        return self.mark(rows).filter(IS_SKEWED_COLUMN)

    def deal(self, rows: DataFrame, salt_by: str) -> DataFrame:
        """Flag the rows and repartition them by the keys and ``GROUP_PART_COLUMN``.

        Skewed groups are salted with a hash of the ``salt_by`` column.
        """
        salt = F.when(
            F.col(IS_SKEWED_COLUMN),
            F.pmod(F.xxhash64(salt_by), shuffle_partitions(rows.sparkSession)),
        )
        return (
            self.mark(rows)
            .withColumn(GROUP_PART_COLUMN, salt)
            .repartition(*self.keys, GROUP_PART_COLUMN)
        )

    def _heavy_groups(self) -> DataFrame:
        spark = self.probe.sparkSession
        sizes = self.probe.groupBy(*self.keys).agg(
            (F.count("*") / sample_fraction(max_group_rows(spark))).alias("_size")
        )
        return sizes.filter(F.col("_size") > max_group_rows(spark))


def sample_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sample just enough rows to detect skewed groups and choose their split points."""
    return rows.select(*dict.fromkeys(columns)).sample(
        sample_fraction(max_group_rows(rows.sparkSession)), seed=0
    )


def sample_fraction(group_size: int) -> float:
    """Return the sampling fraction needed to detect groups of this size."""
    return min(1.0, SAMPLES_PER_FULL_GROUP / group_size)


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may sort or collect. Larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS_CONF_KEY, str(DEFAULT_MAX_GROUP_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on group keys with null-safe equality, so null keys match as they do in ``groupBy``."""
    if not keys:
        raise ValueError(
            "Give at least one group key; without one this would be a cross join."
        )
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def repartition_for_compute(
    rows: DataFrame, *keys: Column | str, min_tasks: int = 1
) -> DataFrame:
    """Repartition to the session's full shuffle partition count before a compute-intensive step.

    Adaptive query execution sizes partitions by input bytes and would give such a step too few tasks. ``min_tasks``
    raises the partition count further, for data that would otherwise spill.
    """
    return rows.repartition(
        max(shuffle_partitions(rows.sparkSession), min_tasks), *keys
    )


def repartition_small_scan(scan: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a file scan across all cores if it has fewer splits than cores. Larger scans are unchanged."""
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(n_cores, *keys)
        if scan.rdd.getNumPartitions() < n_cores
        else scan
    )
