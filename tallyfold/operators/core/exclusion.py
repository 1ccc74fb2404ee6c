"""Anti-join a wide table against an exclusion list without shuffling the whole table.

A list too large to broadcast is summarized in a Bloom filter of bounded size. Definite non-matches skip the shuffle,
and only possible matches go through an exact anti-join. False positives therefore affect the cost, never the result.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.core.groups import null_safe_join
from tallyfold.operators.core.joins import fits_broadcast, find_hot_keys, join_salted
from tallyfold.workspace import materialize

MAX_FILTER_BYTES_CONF_KEY = "spark.tallyfold.maxFilterBytes"
DEFAULT_MAX_FILTER_BYTES = 64 * 2**20
# Each key sets four bits in one 64-bit word. At two bytes per key, the false positive rate is about 1 in 200.
BITS_SET, BYTES_PER_KEY = 4, 2
# The filter is broadcast as rows of this many words.
BLOCK_WORDS = 64


def anti_join(df: DataFrame, exclusions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose ``keys`` are not in the materialized ``exclusions`` table, using null-safe equality.

    With a large exclusion list ``df`` is read more than once, so it should be a scan.
    """
    # Hashes are type-dependent, so the key types must match on both sides.
    exclusions = exclusions.select(
        *[
            F.col(key).cast(df.schema[key].dataType.simpleString()).alias(key)
            for key in keys
        ]
    )
    if fits_broadcast(exclusions):
        return null_safe_join(df, F.broadcast(exclusions), keys, "left_anti")
    unmatched, candidates = split_by_bloom_filter(df, exclusions, keys)
    return unmatched.union(
        join_salted(
            candidates, exclusions, keys, find_hot_keys(candidates, keys), "left_anti"
        )
    )


def split_by_bloom_filter(
    df: DataFrame, exclusions: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that are definitely not in ``exclusions`` and rows that may be.

    The filter grows with the list up to the size set by ``MAX_FILTER_BYTES_CONF_KEY``. Beyond that, its false positive
    rate gradually rises.
    """
    max_bytes = int(
        df.sparkSession.conf.get(
            MAX_FILTER_BYTES_CONF_KEY, str(DEFAULT_MAX_FILTER_BYTES)
        )
    )
    n_blocks = max(
        1,
        math.ceil(
            min(max_bytes, BYTES_PER_KEY * exclusions.count()) / (8 * BLOCK_WORDS)
        ),
    )
    block, word, mask = _place(keys, n_blocks)

    words = exclusions.groupBy(block.alias("_block"), word.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    blocks = words.groupBy("_block").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("filled")
    )
    dense_expr = f"transform(sequence(0, {BLOCK_WORDS - 1}), word -> coalesce(try_element_at(filled, word), 0L)) AS _words"
    bloom_filter = F.broadcast(materialize(blocks.selectExpr("_block", dense_expr)))
    might_contain = (block == F.col("_block")) & (
        F.get("_words", word).bitwiseAND(mask) == mask
    )
    return df.join(bloom_filter, might_contain, "left_anti"), df.join(
        bloom_filter, might_contain, "left_semi"
    )


def _place(keys: Sequence[str], n_blocks: int) -> tuple[Column, Column, Column]:
    """Return a key's block index, its word index within that block, and its bit mask within that word."""
    key_hash = F.xxhash64(*keys)

    def hash_to_bucket(seed: int, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(key_hash, F.lit(seed)), F.lit(n_buckets)).cast("int")

    masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), hash_to_bucket(2 + i, 64))
        for i in range(BITS_SET)
    ]
    return (
        hash_to_bucket(0, n_blocks),
        hash_to_bucket(1, BLOCK_WORDS),
        reduce(lambda acc, x: acc.bitwiseOR(x), masks),
    )
