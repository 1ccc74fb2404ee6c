"""Near-duplicate detection using SimHash fingerprints and a meet-in-the-middle Hamming distance search.

Two fingerprints within ``r`` bits of each other share a variant that is about ``r / 2`` bits from both. Each distinct
fingerprint is exploded into its variants, and a shuffle on the variant co-locates all similar pairs. Only fingerprints
in a variant's Hamming ball can emit it, so similar documents cause no hot keys: at most 2,081 rows each at ``r = 3``.

For an odd radius ``2h + 1``, one side must flip ``h + 1`` bits. Of two fingerprints at that distance, one has a 1 in
at least ``h + 1`` of the differing bits, so the extra variants only need to clear set bits. At ``r = 3`` this reduces
the average number of variants from 2,081 to 561 without missing any pair.
"""

import math
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.arrays import constant_array
from tallyfold.llm.columns import isolate_columns, restore_columns
from tallyfold.llm.words import Words, map_texts
from tallyfold.operators.core.components import connected_components
from tallyfold.operators.core.exclusion import anti_join
from tallyfold.operators.core.groups import shuffle_partitions
from tallyfold.operators.core.joins import lookup
from tallyfold.workspace import materialize, materialize_step

HASH_SEED = 42
# Beyond this distance a fingerprint has hundreds of thousands of variants.
MAX_DISTANCE = 6
# Target number of variants in each task's hash table, and the limit on such tasks per shuffle pass.
POINTS_PER_TASK = 1_000_000
TASKS_PER_PASS = 20_000


def add_simhash(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a 64-bit ``simhash`` of the full ``text``, computed as the bitwise majority of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Repeated shingles count each time, and tied bits are 0.
    Text shorter than a shingle is treated as one shingle. Null text and text without words get the fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    simhash = map_texts(
        "text", lambda texts: _compute_fingerprints(texts, shingle_words), "bigint"
    )
    return restore_columns(
        isolate_columns(docs, "text").withColumn("simhash", simhash), docs, "simhash"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's ``doc_id``, ``simhash`` and ``component_id`` (the lowest id in its connected component).

    Fingerprints are linked if they differ in at most ``max_distance`` bits. Null and empty texts share the fingerprint
    0 and therefore a group. Duplicate rows and ids are preserved. Rows with null ids are linked normally but never
    supply the group id, so a group with only null ids has a null ``component_id``. Other columns are ignored.
    """
    members = _fingerprint_members(docs, shingle_words)
    grouped = lookup(
        members, _select_representatives(members, max_distance), ["simhash"], "left"
    )
    return grouped.select(
        "member.doc_id",
        "simhash",
        F.coalesce("leader", "member").doc_id.alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the row with the lowest id in each group defined by ``find_near_duplicate_groups``.

    Null ids sort last. Ties are broken by text hash. If both the id and the hash match, an arbitrary row is kept.
    """
    duplicates = materialize_step(
        _find_duplicate_members, docs, shingle_words, max_distance
    )
    keyed_docs = _with_member_key(isolate_columns(docs, "doc_id", "text"))
    deduped = anti_join(keyed_docs, duplicates, ["member"])
    repeated_leaders = duplicates.filter("leads").select("member")
    if not repeated_leaders.isEmpty():
        deduped = deduped.unionByName(
            lookup(
                keyed_docs, repeated_leaders, ["member"], "left_semi"
            ).dropDuplicates(["member"])
        )
    return restore_columns(deduped, docs)


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3
) -> DataFrame:
    """Return edges (``simhash``, ``other``) between similar values in a materialized table of distinct fingerprints.

    Every similar pair is connected, though not always by a direct edge. Fingerprints that share a variant are linked
    only to the lowest fingerprint within half the radius of that variant, which is similar to all of them. If there
    are too many variants for one shuffle, they are hash-partitioned and processed in multiple passes.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must lie between 0 and {MAX_DISTANCE} bits.")
    half_radius, extra_bit = divmod(max_distance, 2)
    inner_masks = _generate_bit_masks(half_radius)
    all_masks = _generate_bit_masks(half_radius + extra_bit)
    required_tasks = max(
        1, math.ceil(fingerprints.count() * len(inner_masks) / POINTS_PER_TASK)
    )
    n_passes = math.ceil(required_tasks / TASKS_PER_PASS)
    n_tasks = max(
        shuffle_partitions(fingerprints.sparkSession),
        math.ceil(required_tasks / n_passes),
    )
    partitioned = fingerprints.select("simhash").repartition(n_tasks, "simhash")
    simhash, mask = F.col("simhash"), F.col("mask")
    variant = simhash.bitwiseXOR(mask)

    def generate_variants(masks: list[int], pass_index: int) -> DataFrame:
        exploded = partitioned.withColumn(
            "mask", F.explode(constant_array(masks, "bigint"))
        )
        pruned = exploded.filter(
            (F.bit_count(mask) <= half_radius) | (simhash.bitwiseAND(mask) == mask)
        )
        pass_variants = pruned.filter(
            F.pmod(F.xxhash64(variant), F.lit(n_passes)) == pass_index
        )
        # A fingerprint and a sparse mask compress far better in the shuffle than the variant itself.
        return pass_variants.repartition(n_tasks, variant).withColumn(
            "variant", variant
        )

    def build_edges(pass_index: int) -> DataFrame:
        min_hashes = (
            generate_variants(inner_masks, pass_index)
            .groupBy("variant")
            .agg(F.min("simhash").alias("other"))
        )
        collisions = (
            generate_variants(all_masks, pass_index)
            .join(min_hashes.hint("shuffle_hash"), "variant")
            .filter("simhash != other")
        )
        pairs = collisions.select("simhash", "other").distinct()
        return pairs.filter(
            F.bit_count(simhash.bitwiseXOR(F.col("other"))) <= max_distance
        )

    return reduce(
        DataFrame.union,
        [materialize(build_edges(i)) for i in range(1, n_passes)],
        build_edges(0),
    )


def _fingerprint_members(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprinted = add_simhash(docs.select("doc_id", "text"), shingle_words)
    return materialize(_with_member_key(fingerprinted).select("member", "simhash"))


def _with_member_key(docs: DataFrame) -> DataFrame:
    """Add a composite ``member`` key that distinguishes documents with null or duplicate ids. Null ids sort last."""
    id_is_null = F.isnull("doc_id").alias("unnamed")
    text_hash = F.xxhash64("text").alias("text_hash")
    return docs.withColumn("member", F.struct(id_is_null, "doc_id", text_hash))


def _select_representatives(members: DataFrame, max_distance: int) -> DataFrame:
    """Map each fingerprint in a multi-row group to its representative (``leader``), the group's lowest member."""
    fingerprints = materialize(
        members.groupBy("simhash").agg(
            F.min("member").alias("first"), F.count("*").alias("n")
        )
    )
    components = connected_components(
        link_similar_fingerprints(fingerprints, max_distance)
    ).toDF("simhash", "root")
    duplicates = fingerprints.join(components, "simhash", "left").filter(
        "n > 1 OR root IS NOT NULL"
    )
    duplicates = materialize(
        duplicates.select(
            "simhash", "first", F.coalesce("root", "simhash").alias("root")
        )
    )
    leaders = materialize(
        duplicates.groupBy("root").agg(F.min("first").alias("leader"))
    )
    return materialize(
        lookup(duplicates, leaders, ["root"]).select("simhash", "leader")
    )


def _find_duplicate_members(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``member`` keys with rows to drop: non-representatives and repeated representatives (``leads`` is true)."""
    members = _fingerprint_members(docs, shingle_words)
    member_counts = (
        lookup(members, _select_representatives(members, max_distance), ["simhash"])
        .groupBy("member", "leader")
        .count()
    )
    is_leader = F.col("member") == F.col("leader")
    return member_counts.filter(~is_leader | (F.col("count") > 1)).select(
        "member", is_leader.alias("leads")
    )


def _generate_bit_masks(max_bits: int) -> list[int]:
    """Return all signed 64-bit integers with at most ``max_bits`` bits set."""
    bits = [2**bit for bit in range(63)] + [-(2**63)]
    return [
        sum(set_bits)
        for count in range(max_bits + 1)
        for set_bits in combinations(bits, count)
    ]


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> pa.Array:
    words = Words.of(texts, lower=True)
    text_indices, positions, lengths = words.windows(shingle_words)
    byte_ranges = map(
        slice,
        memoryview(words.starts[positions]),
        memoryview(words.starts[positions + lengths] - 1),
    )
    digests = map(
        xxhash.xxh64_intdigest,
        map(words.data.__getitem__, byte_ranges),
        repeat(HASH_SEED),
    )
    hash_bytes = (
        np.fromiter(digests, "<u8", len(positions)).view(np.uint8).reshape(-1, 8)
    )
    # Deriving bit counts from byte histograms takes an eighth of the work of counting bits directly.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    histograms = (
        np.bincount(text_indices * 256 + column, minlength=256 * len(texts))
        for column in hash_bytes.T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ byte_to_bits for histogram in histograms]
    )
    majority_bits = (
        2 * bit_counts > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )
