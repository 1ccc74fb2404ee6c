"""Top-k ranking, pagination and equal-frequency bucketing of sorted keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.arrays import constant_array, search_sorted
from tallyfold.operators.core.groups import shuffle_partitions
from tallyfold.operators.core.joins import find_hot_keys
from tallyfold.operators.core.running import position, add_running_aggregates
from tallyfold.workspace import materialize


def top_k(
    df: DataFrame, measure: Column | str, k: int, tie_break: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` rows with the highest measure, overall or per group, with a 1-based ``rank``.

    Ties go to the lower ``tie_break``. Only a group's top ``k`` rows from each partition reach the final ranking task,
    so groups can be any size. Spark applies this optimization itself for ``k`` up to ``windowGroupLimitThreshold``;
    above that, this function salts the groups.
    """
    order = [F.desc(measure), F.asc(tie_break)]
    if not by:
        return _add_row_numbers(
            df.orderBy(*order).limit(k),
            [F.negative(measure), F.col(tie_break)],
            "rank",
            1,
        )
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = F.pmod(F.xxhash64(tie_break), F.lit(shuffle_partitions(df.sparkSession)))
        salted_rank = F.row_number().over(Window.partitionBy(*by, salt).orderBy(*order))
        df = df.withColumn("rank", salted_rank).filter(F.col("rank") <= k)
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def assign_shuffled_positions(
    df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    priority_cols: Sequence[str] = (),
    seed: int = 0,
    unique: bool = False,
) -> DataFrame:
    """Add ``place``, a 0-based row number within each group, ordered by ``priority_cols`` and then by a seeded hash.

    The hash of ``id_cols`` is uniform, so its leading bits split a group of any size into buckets that are ranked
    independently. The result does not depend on the number of buckets. Rows with the same ID, including null, get
    consecutive positions in arbitrary order, and hot IDs are ranked across multiple tasks. Set ``unique`` if the IDs
    have no duplicates to skip hot key detection. ``keys`` and ``priority_cols`` must not be null, and ``priority_cols``
    should have low cardinality. The input is read up to three times.
    """
    bucket_bits = shuffle_partitions(df.sparkSession).bit_length() + 2
    seeded_df = df.withColumn("_seed", F.lit(seed))
    hashed_df = seeded_df.withColumn("_draw", F.xxhash64("_seed", *id_cols))
    hashed_df = hashed_df.withColumn("_cell", F.shiftright("_draw", 64 - bucket_bits))
    if not unique and (hot_hashes := find_hot_keys(seeded_df, ["_seed", *id_cols])):
        hashed_df = _split_hot_buckets(hashed_df, sorted(hot_hashes))
    bucket_keys = [*keys, *priority_cols, "_cell"]
    running_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy(*priority_cols, "_cell")
    )
    offsets_df = (
        hashed_df.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, (running_count - F.col("count")).alias("_before"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("_draw", *id_cols)
    )
    ranked_df = hashed_df.withColumn("_within", rank_in_bucket).join(
        offsets_df, bucket_keys
    )
    return ranked_df.select(
        *df.columns, (F.col("_before") + F.col("_within") - 1).alias("place")
    )


def lookup_rows(
    df: DataFrame, filters: Mapping[str, object], columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Select ``columns`` from the rows that match every column-value pair in ``filters``."""
    for name, value in filters.items():
        df = df.filter(F.col(name) == F.lit(value))
    return df.select(*columns)


def sorted_page(
    df: DataFrame, order_by: Sequence[str], offset: int, limit: int
) -> DataFrame:
    """Sort ascending, skip ``offset`` rows and return the next ``limit`` with their overall 1-based ``row_no``."""
    page_df = df.orderBy(*order_by).offset(offset).limit(limit)
    return _add_row_numbers(
        page_df, [F.col(name) for name in order_by], "row_no", offset + 1
    )


def key_deciles(
    df: DataFrame, columns: Sequence[str], n_buckets: int = 10
) -> DataFrame:
    """Split each column's sorted distinct values into equal buckets and return each one's size, first and last key.

    With ``n`` values, bucket ``i`` starts at position ``floor(n * i / n_buckets)``. Empty buckets are omitted.
    """
    keys_df = materialize(
        df.unpivot([], list(columns), "key_name", "key").dropna().distinct()
    )
    counts_df = keys_df.groupBy("key_name").agg(F.count("*").alias("n"))
    # Safe to broadcast: there is only one count per requested column.
    ranked_df = add_running_aggregates(
        keys_df, ["key_name"], ["key"], place=position()
    ).join(F.broadcast(counts_df), "key_name")
    decile = F.expr(f"(place * {n_buckets} - 1) div n").cast("int").alias("decile")
    return ranked_df.groupBy("key_name", decile).agg(
        F.count("*").alias("n_keys"),
        F.min("key").alias("first_key"),
        F.max("key").alias("last_key"),
    )


def _split_hot_buckets(hashed_df: DataFrame, hot_hashes: Sequence[int]) -> DataFrame:
    """Split the buckets at each hot hash and salt that hash's rows by input partition, preserving hash order."""
    row_hash = F.col("_draw")
    is_hot = row_hash.isin(*hot_hashes)
    range_id = 2 * search_sorted(
        constant_array(hot_hashes, "bigint"), row_hash, len(hot_hashes)
    ) - is_hot.cast("int")
    salt = F.when(
        is_hot, F.spark_partition_id() % shuffle_partitions(hashed_df.sparkSession)
    ).otherwise(0)
    # Materialize so that counting and ranking see the same salt for each row, even if a task is retried.
    return materialize(
        hashed_df.withColumn(
            "_cell", F.struct("_cell", range_id.alias("stretch"), salt.alias("part"))
        )
    )


def _add_row_numbers(
    limited_df: DataFrame, order: Sequence[Column], output_col: str, start: int
) -> DataFrame:
    """Add row numbers to a small DataFrame that has already been reduced by ``limit``."""
    entries = F.sort_array(
        F.collect_list(
            F.struct(F.struct(*order).alias("order"), F.struct("*").alias("row"))
        )
    )
    exploded_df = limited_df.agg(entries.alias("entries")).select(
        F.posexplode("entries").alias("index", "entry")
    )
    return exploded_df.select("entry.row.*", (F.col("index") + start).alias(output_col))
