"""Co-locate linked documents in equal-sized shards using balanced label propagation (Ugander and Backstrom, 2013).

Each linked document starts with the lowest id among itself and its neighbours as its label, and documents with the
same label are placed contiguously. In each round, every one proposes a move to the shard with most of its neighbours,
subject to quotas: opposing moves are swapped one for one, and a shard's free capacity is split among the rest.
Unlinked documents can go anywhere, so they fill the remaining capacity at the end.
"""

import logging
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.arrays import constant_array, search_sorted
from tallyfold.llm.columns import isolate_columns, restore_columns
from tallyfold.operators.core.components import connected_components
from tallyfold.operators.core.joins import find_hot_keys, join_salted, lookup
from tallyfold.operators.core.ranking import assign_shuffled_positions
from tallyfold.operators.core.running import add_running_aggregates, total
from tallyfold.workspace import materialize, release_scratch_tables

log = logging.getLogger(__name__)

UNASSIGNED = -1
FLOWS_PER_TASK = 100_000


def link_by_key(docs: DataFrame, key: str) -> DataFrame:
    """Link each ``doc_id`` in a materialized table to the lowest id (``other_id``) with the same non-null key."""
    keyed = docs.select("doc_id", F.col(key).alias("key")).dropna()
    groups = keyed.groupBy("key").agg(
        F.min("doc_id").alias("other_id"), F.count("*").alias("size")
    )
    representatives = materialize(groups.filter("size > 1").drop("size"))
    return (
        lookup(keyed, representatives, ["key"]).filter("doc_id != other_id").drop("key")
    )


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    n_shards: int,
    min_gain: float = 0.001,
    max_rounds: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based ``shard`` and contiguous ``slot``, minimizing cross-shard ``links`` (``doc_id``, ``other_id``).

    Shard sizes differ by at most one row, so a group larger than a shard is split. Propagation stops when no link is
    cut, or when two consecutive rounds reduce the cut size by less than the fraction ``min_gain``.

    Every row gets its own slot. Links are undirected and deduplicated. Self-links and links to unknown, null or
    duplicate ids are ignored, and rows with such ids are treated as unlinked. Ties are broken by a hash of the id and
    ``seed``, independent of partitioning. ``docs`` is read several times, so pass a materialized table without the
    text column. Empty input gives empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    df = isolate_columns(docs, "doc_id")
    n_rows = df.count()
    capacities = [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]

    edges, hot_keys = _build_valid_edges(df, links)
    assignments = _start(edges, capacities, seed)
    assignments, free_capacity = _propagate_labels(
        edges, hot_keys, assignments, capacities, min_gain, max_rounds, seed
    )
    return restore_columns(
        _assign_slots(df, assignments, capacities, free_capacity, seed),
        docs,
        "shard",
        "slot",
    )


def _build_valid_edges(
    docs: DataFrame, links: DataFrame
) -> tuple[DataFrame, list[int]]:
    """Return deduplicated bidirectional edges between ids that are unique in ``docs``, and the hot endpoint keys."""
    both_directions = F.stack(
        F.lit(2), "doc_id", "other_id", "other_id", "doc_id"
    ).alias("doc_id", "other_id")
    edges = materialize(links.filter("doc_id != other_id").select(both_directions))
    hot_keys = find_hot_keys(edges, ["doc_id"])
    valid_ids = docs.groupBy("doc_id").count().filter("count = 1").select("doc_id")
    for endpoint in ("doc_id", "other_id"):
        edges = join_salted(
            edges, valid_ids.toDF(endpoint), [endpoint], hot_keys, "left_semi"
        )
    return materialize(edges.distinct()), hot_keys


def _start(edges: DataFrame, capacities: Sequence[int], seed: int) -> DataFrame:
    """Build initial assignments by placing label groups in sequence, each padded with its share of the free capacity.

    A small group that crosses a shard boundary can later consolidate into that capacity. A large group cannot, so it is
    aligned to the next boundary if it then spans one shard fewer and its padding allows it.
    """
    label = F.least(F.min("other_id"), F.col("doc_id")).alias("label")
    linked_docs = materialize(
        edges.groupBy("doc_id").agg(F.count("*").alias("degree"), label)
    )
    n_linked = max(linked_docs.count(), 1)
    shard_ends = constant_array(accumulate(capacities), "bigint")
    group_size = F.col("count")

    def find_shard(slot: Column) -> Column:
        return search_sorted(shard_ends, slot, len(capacities))

    def scale_to_slot(position_sql: str) -> Column:
        return F.expr(
            f"CAST({position_sql} AS DECIMAL(19)) * {sum(capacities)} div {n_linked}"
        )

    # Keep related groups adjacent: order by connected component, then by the label of each group's label document.
    components = linked_docs.selectExpr("doc_id AS node", "label AS family").join(
        connected_components(edges), "node"
    )
    components = components.select(
        F.col("node").alias("label"),
        "family",
        F.xxhash64(F.lit(seed), "root").alias("draw"),
    )
    groups = linked_docs.groupBy("label").count().join(components, "label")
    groups = materialize(
        groups.select(
            "label", "count", F.struct("draw", "family", "label").alias("order")
        )
    )
    running_totals = add_running_aggregates(
        groups, [], ["order"], through=total(group_size)
    )
    range_start = scale_to_slot("through - count")
    range_end = scale_to_slot("through")
    boundary = F.get(shard_ends, find_shard(range_start))
    is_large = range_end - range_start > capacities[0]
    spans_extra_shard = boundary - range_start <= (group_size - 1) % capacities[0]
    start = F.when(
        is_large & spans_extra_shard & (boundary + group_size <= range_end), boundary
    ).otherwise(range_start)
    group_starts = materialize(running_totals.select("label", start.alias("start")))
    members = lookup(
        assign_shuffled_positions(
            linked_docs, ["label"], ["doc_id"], seed=seed, unique=True
        ),
        group_starts,
        ["label"],
    )
    assignments = materialize(
        members.select(
            "doc_id", "degree", find_shard(F.expr("start + place")).alias("shard")
        )
    )
    release_scratch_tables(linked_docs, groups, group_starts)
    return assignments


def _propagate_labels(
    edges: DataFrame,
    hot_keys: Sequence[int],
    assignments: DataFrame,
    capacities: Sequence[int],
    min_gain: float,
    max_rounds: int,
    seed: int,
) -> tuple[DataFrame, list[int]]:
    """Run label propagation and return the assignments with the smallest cut, plus each shard's free capacity."""
    best_cut_size = math.inf
    best_assignments = assignments
    best_free_capacity = []
    stalled_rounds = 0
    for round_num in range(max_rounds + 1):
        proposals = materialize(
            _propose_moves(
                edges, assignments, hot_keys, towards_hubs=round_num % 2 == 0
            )
        )
        free_capacity, cut_size = _free_capacity_and_cut_size(proposals, capacities)
        log.info("After %d rounds of sharding, %d links are cut.", round_num, cut_size)
        stalled_rounds = (
            0 if cut_size < best_cut_size * (1 - min_gain) else stalled_rounds + 1
        )
        if cut_size < best_cut_size:
            best_cut_size = cut_size
            best_assignments = assignments
            best_free_capacity = free_capacity
        if cut_size == 0 or stalled_rounds == 2:
            break
        if round_num == max_rounds:
            log.warning(
                "The cut was still falling after %d rounds of sharding.", max_rounds
            )
        elif not (
            quotas := materialize(_compute_move_quotas(proposals, free_capacity))
        ).isEmpty():
            prev_assignments = assignments
            assignments = materialize(_apply_moves(proposals, quotas, seed + round_num))
            if prev_assignments is not best_assignments:
                release_scratch_tables(prev_assignments)
        elif stalled_rounds:
            break
        release_scratch_tables(proposals)
    return best_assignments, best_free_capacity


def _free_capacity_and_cut_size(
    proposals: DataFrame, capacities: Sequence[int]
) -> tuple[list[int], int]:
    shard_stats = (
        proposals.groupBy("shard").agg(F.count("*"), F.sum("cut")).coalesce(1).collect()
    )
    loads = {shard: load for shard, load, _ in shard_stats}
    free_capacity = [
        capacity - loads.get(shard, 0) for shard, capacity in enumerate(capacities)
    ]
    return free_capacity, sum(cut_endpoints for _, _, cut_endpoints in shard_stats) // 2


def _propose_moves(
    edges: DataFrame,
    assignments: DataFrame,
    hot_keys: Sequence[int],
    towards_hubs: bool,
) -> DataFrame:
    """Compute each linked document's ``cut`` link count, best alternative shard (``target``) and ``gain`` from moving.

    Neighbours that move towards each other would only swap shards. To prevent this, each round considers either shards
    with a higher-ranked neighbour (by degree, then id) or shards with a lower-ranked one.
    """
    rank = F.struct("degree", "doc_id")
    neighbours = assignments.select("doc_id", "shard", rank).toDF(
        "other_id", "target", "standing"
    )
    anchor = (F.max if towards_hubs else F.min)("standing").alias("anchor")
    edges_with_target = join_salted(edges, neighbours, ["other_id"], hot_keys)
    neighbour_counts = edges_with_target.groupBy("doc_id", "target").agg(
        F.count("*").alias("n"), anchor
    )

    is_current_shard = F.col("target") == F.col("shard")
    is_candidate = ~is_current_shard & (
        F.col("anchor") > rank if towards_hubs else F.col("anchor") < rank
    )
    doc_stats = (
        assignments.join(neighbour_counts, "doc_id")
        .groupBy("doc_id", "degree", "shard")
        .agg(
            F.sum(F.when(is_current_shard, F.col("n")).otherwise(0)).alias("home"),
            F.max(F.when(is_candidate, F.struct("n", "anchor", "target"))).alias(
                "best"
            ),
        )
    )
    return doc_stats.select(
        *assignments.columns,
        (F.col("degree") - F.col("home")).alias("cut"),
        "best.target",
        (F.col("best.n") - F.col("home")).alias("gain"),
        F.floor(F.log2("best.anchor.degree")).alias("size_class"),
    )


def _compute_move_quotas(
    proposals: DataFrame, free_capacity: Sequence[int]
) -> DataFrame:
    """Return the nonzero move quotas per shard pair: one-for-one swaps plus a share of the target's free capacity."""
    flows = (
        proposals.filter("gain > 0")
        .groupBy("shard", "target")
        .agg(F.count("*").alias("demand"))
    )
    # There is at most one flow per shard pair, so derive the partition count from the number of shards, not rows.
    flows = flows.coalesce(math.ceil(len(free_capacity) ** 2 / FLOWS_PER_TASK))
    pair_window = Window.partitionBy(
        F.least("shard", "target"), F.greatest("shard", "target")
    )
    demand = F.col("demand")
    flows = flows.withColumn(
        "exchanged", F.least(demand, F.sum(demand).over(pair_window) - demand)
    )

    excess = demand - F.col("exchanged")
    target_window = Window.partitionBy("target")
    free_slots = constant_array(free_capacity, "bigint")[F.col("target")]
    admit_rate = F.least(
        F.try_divide(free_slots + 0.5, F.sum(excess).over(target_window)), F.lit(1.0)
    )
    cumulative_excess = F.sum(excess).over(target_window.orderBy("shard"))
    admitted = F.floor(cumulative_excess * admit_rate) - F.floor(
        (cumulative_excess - excess) * admit_rate
    )
    return flows.select(
        "shard", "target", demand, (F.col("exchanged") + admitted).alias("quota")
    ).filter("quota > 0")


def _apply_moves(proposals: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Apply the proposed moves within their quotas and return the updated assignments.

    When demand exceeds a quota, prioritize high gains, then large groups, since small ones can consolidate elsewhere.
    """
    candidates = lookup(proposals, quotas, ["shard", "target"], "left")
    can_move = F.coalesce((F.col("gain") > 0) & (F.col("quota") > 0), F.lit(False))
    is_oversubscribed = can_move & (F.col("quota") < F.col("demand"))
    decisions = candidates.filter(~is_oversubscribed).withColumn("moves", can_move)
    if not quotas.filter("quota < demand").isEmpty():
        pending = candidates.filter(is_oversubscribed).withColumns(
            {"by_gain": -F.col("gain"), "by_size": -F.col("size_class")}
        )
        ranked = assign_shuffled_positions(
            pending,
            ["shard", "target"],
            ["doc_id"],
            ["by_gain", "by_size"],
            seed,
            unique=True,
        )
        decisions = decisions.union(
            ranked.select(*candidates.columns, F.col("place") < F.col("quota"))
        )
    return decisions.select(
        "doc_id", "degree", F.expr("if(moves, target, shard)").alias("shard")
    )


def _assign_slots(
    docs: DataFrame,
    assignments: DataFrame,
    capacities: list[int],
    free_capacity: list[int],
    seed: int,
) -> DataFrame:
    """Number the assigned documents within each shard, then fill the remaining slots with unassigned documents."""
    free_slot_ends = constant_array(accumulate(free_capacity), "bigint")
    docs_with_shard = lookup(
        docs, assignments.select("doc_id", "shard"), ["doc_id"], "left"
    ).fillna(UNASSIGNED, ["shard"])
    numbered = assign_shuffled_positions(
        docs_with_shard, ["shard"], ["doc_id"], seed=seed
    )

    position = F.col("place")
    fill_shard = F.col("gap")
    is_assigned = F.col("shard") != UNASSIGNED
    fill_slot = constant_array(capacities, "bigint")[fill_shard] - (
        free_slot_ends[fill_shard] - position
    )
    return numbered.withColumn(
        "gap",
        F.when(
            ~is_assigned, search_sorted(free_slot_ends, position, len(free_capacity))
        ),
    ).withColumns(
        {
            "shard": F.coalesce(fill_shard, "shard"),
            "slot": F.coalesce(fill_slot, position),
        }
    )
