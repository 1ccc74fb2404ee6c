"""Descriptors of a network's feature maps, and distances between them.

A feature map is a flat array in channel-major order, with the same number of positions in each channel.
Descriptors are computed per row, without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.arrays import all_finite, array_sum, dot, let, squared_distance
from tallyfold.operators.core.groups import repartition_for_compute
from tallyfold.operators.core.joins import lookup
from tallyfold.workspace import materialize

N_CHANNELS = 8
STYLE_WEIGHT = 1000.0
PAIR_TILE_ROWS = 256


def is_feature_map(values: Column, channels: int = N_CHANNELS) -> Column:
    """Check that all values are finite and the array length is a multiple of ``channels``."""
    return all_finite(values) & (F.pmod(F.size(values), F.lit(channels)) == 0)


def split_channels(values: Column, channels: int = N_CHANNELS) -> Column:
    """Split a feature map into one array per channel."""
    channel_size = (F.size(values) / channels).cast("int")
    return F.array(
        *[
            F.slice(values, channel_size * channel + 1, channel_size)
            for channel in range(channels)
        ]
    )


def gem_pool(
    values: Column, channels: int = N_CHANNELS, p: float = 3.0, eps: float = 1e-6
) -> Column:
    """Compute each channel's generalized mean of order ``p`` (Radenovic et al., 2018).

    Values are clamped to a minimum of ``eps``.
    """

    def pool_channel(channel: Column) -> Column:
        powers = F.transform(
            channel,
            lambda value: F.pow(F.greatest(value.cast("double"), F.lit(eps)), p),
        )
        return F.pow(array_sum(powers) / F.size(channel), 1 / p)

    return F.transform(split_channels(values, channels), pool_channel)


def gram_matrix(values: Column, channels: int = N_CHANNELS) -> Column:
    """Compute the uncentred Gram matrix of the channels, averaged over positions, as an array of rows."""

    def compute_gram(vectors: Column) -> Column:
        return F.transform(
            vectors,
            lambda left: F.transform(
                vectors, lambda right: dot(left, right) / F.size(left)
            ),
        )

    return let(split_channels(values, channels), compute_gram)


def group_distances(
    df: DataFrame,
    group_col: str,
    key: str,
    value_col: str,
    channels: int = N_CHANNELS,
    tile_rows: int = PAIR_TILE_ROWS,
) -> DataFrame:
    """Compute ``style``, ``content`` and combined ``distance`` (Gatys et al., 2016) for keys ``a < b`` in each group.

    Style compares Gram matrices; content compares the maps element-wise and is null if their lengths differ. The
    output is inherently quadratic in group size, so large groups are split into shards of about ``tile_rows`` maps,
    and each pair of shards gets its own join key.
    """
    shard_counts = df.groupBy(group_col).agg(
        F.ceil(F.count("*") / tile_rows).alias("n_shards")
    )
    sharded = df.join(shard_counts, group_col).withColumn(
        "shard", F.pmod(F.xxhash64(key), "n_shards")
    )
    sharded = materialize(
        sharded.select(
            group_col,
            "shard",
            "n_shards",
            _feature_map_struct(key, value_col, channels).alias("item"),
        )
    )

    def replicate_shards(
        item_col: str, shard_col: str, paired_col: str, paired_shards: Column
    ) -> DataFrame:
        replicated = sharded.select(
            group_col,
            F.col("shard").alias(shard_col),
            F.explode(paired_shards).alias(paired_col),
            F.col("item").alias(item_col),
        )
        return repartition_for_compute(replicated, group_col, "low", "high")

    left = replicate_shards(
        "x", "low", "high", F.sequence("shard", F.col("n_shards") - 1)
    )
    right = replicate_shards("y", "high", "low", F.sequence(F.lit(0), "shard"))
    x, y = F.col("x"), F.col("y")
    # Force a sort-merge join: both sides are co-partitioned, and the planner underestimates their replicated size.
    tiles = left.join(right.hint("merge"), [group_col, "low", "high"])
    pairs = tiles.filter((F.col("low") < F.col("high")) | (x["key"] < y["key"]))
    keys = [
        F.least(x["key"], y["key"]).alias("a"),
        F.greatest(x["key"], y["key"]).alias("b"),
    ]
    return _distances(pairs, keys, channels)


def anchor_distances(
    df: DataFrame, group_col: str, key: str, value_col: str, channels: int = N_CHANNELS
) -> DataFrame:
    """Like ``group_distances``, but linear in group size: compare only each group's minimum key ``a`` to the rest."""
    items = materialize(
        df.select(group_col, _feature_map_struct(key, value_col, channels).alias("y"))
    )
    anchors = materialize(
        items.groupBy(group_col).agg(F.min_by("y", "y.key").alias("x"))
    )
    pairs = lookup(items, anchors, [group_col]).filter("x.key != y.key")
    return _distances(
        pairs, [F.col("x.key").alias("a"), F.col("y.key").alias("b")], channels
    )


def _feature_map_struct(key: str, value_col: str, channels: int) -> Column:
    gram = F.flatten(gram_matrix(F.col(value_col), channels))
    return F.struct(
        F.col(key).alias("key"), F.col(value_col).alias("map"), gram.alias("gram")
    )


def _distances(pairs: DataFrame, keys: list[Column], channels: int) -> DataFrame:
    x, y = F.col("x"), F.col("y")
    distances = pairs.select(
        *keys,
        (squared_distance(x["gram"], y["gram"]) / (4 * channels**2)).alias("style"),
        (squared_distance(x["map"], y["map"]) / F.size(x["map"])).alias("content"),
    )
    return distances.withColumn(
        "distance", STYLE_WEIGHT * F.col("style") + F.col("content")
    )
