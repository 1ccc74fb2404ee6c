"""Build a trie of shared conversation prefixes and count the tokens saved by computing each prefix only once.

Each node is keyed by a 128-bit digest of its turns, computed as a running aggregate so that no conversation is ever
collected. Nodes with too many turns below them form the spine. The small subtrees attached to it are hash-partitioned
intact into shards, and each shard is encoded as balanced parentheses: a subtree ends at its closing parenthesis, its
leaf count is a difference of ranks, and its savings are a difference of prefix sums. Subtree totals from all shards are
then merged into the spine. This bounds task size even for very common prefixes and very long conversations.
"""

import hashlib
import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.llm.columns import null_to_empty
from tallyfold.llm.parentheses import NO_PARENT, Parentheses
from tallyfold.operators.core.groups import (
    repartition_for_compute,
    max_group_rows,
    shuffle_partitions,
)
from tallyfold.operators.core.joins import lookup
from tallyfold.operators.core.running import (
    RunningAggregate,
    highest,
    position,
    add_running_aggregates,
    total,
)
from tallyfold.workspace import materialize, release_scratch_tables

# A node belongs to the spine if its subtree, including the node itself, has more turns than this.
SUBTREE_TURNS = 256
SHARDS_PER_TASK = 2
# IDs of conversations ending at a node are shuffled as strings of at most 2 ** 16 IDs; digests are emitted in batches.
ID_STRETCH_BITS, DIGESTS_PER_BATCH = 16, 10_000
NODE_COLUMNS = ("node", "parent", "depth", "role", "n_tokens")
TOTAL_COLUMNS = ("n_leaves", "saved_tokens")
NODE_SCHEMA = (
    "node binary, parent binary, depth long, role string, n_tokens long, conv_id long, n_convs long, "
    "parent_conv_id long, n_children long, n_leaves long, saved_tokens long"
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie's ``nodes``, with ``ends`` mapping each ``conv_id`` to its terminal ``node``.

    A node represents the first ``depth`` turns shared by ``n_convs`` conversations, and ``conv_id`` is their minimum ID.
    ``role`` and ``n_tokens`` describe the last of these turns. ``n_leaves`` counts the leaves of the node's subtree, and
    ``saved_tokens`` sums ``(n_convs - 1) * n_tokens`` over that subtree. Both include the node itself.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a digest of the sorted, comma-separated IDs that end at each node.

        IDs are hashed in chunks, so a node can have any number of them.
        """
        id_bucket = F.shiftright("conv_id", ID_STRETCH_BITS).alias("stretch")
        ids = F.array_join(
            F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
        ).alias("ids")
        chunks = (
            self.ends.groupBy("node", id_bucket)
            .agg(ids)
            .repartition("node")
            .sortWithinPartitions("node", "stretch")
        )
        digests = chunks.mapInArrow(_digest_pieces, "node binary, ends_sha256 string")
        return self.nodes.join(digests, "node", "left").fillna(
            hashlib.sha256().hexdigest(), ["ends_sha256"]
        )


def add_turn_depth(turns: DataFrame) -> DataFrame:
    """Return each turn's ``conv_id``, ``role`` and ``text``, with its one-based ``depth`` in the conversation.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and then text. Duplicate rows count as separate
    turns. A null role or text becomes an empty string. Rows with a null ``conv_id`` are dropped.
    """
    content_columns = [null_to_empty(name).alias(name) for name in ("role", "text")]
    valid_turns = turns.select(
        F.col("conv_id").cast("long"), "turn", *content_columns
    ).dropna(subset="conv_id")
    return add_running_aggregates(
        valid_turns, ["conv_id"], ["turn", "role", "text"], depth=position()
    ).drop("turn")


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    count_tokens: Callable[[Column], Column] = F.octet_length,
) -> PrefixTrie:
    """Build the prefix trie of ``turns``, ordered as in ``add_turn_depth``. Turns are equal if role and text match.

    ``conv_ids`` may list additional conversations without turns, which end at the root. The root has depth 0, no text
    and no parent; if there are no conversations, the trie has no nodes. Tokens are counted as UTF-8 bytes unless
    ``count_tokens`` is overridden. Texts are never truncated, and other columns are ignored.
    """
    paths = _build_paths(turns, conv_ids, count_tokens)
    max_turns = min(SUBTREE_TURNS, max_group_rows(turns.sparkSession))
    node_stats = paths.groupBy(*NODE_COLUMNS).agg(
        *_member_aggregates(), F.sum(F.col("n_later") + 1).alias("n_turns")
    )
    spine = materialize(
        node_stats.filter((F.col("n_turns") > max_turns) | (F.col("depth") == 0)).drop(
            "n_turns"
        )
    )
    flagged_paths = lookup(
        paths, spine.select("node", F.lit(True).alias("on_spine")), ["node"], "left"
    )
    subtree_nodes = materialize(
        _aggregate_shards(flagged_paths.filter("on_spine IS NULL"), paths.count())
    )

    subtree_roots = subtree_nodes.filter("parent_conv_id IS NULL").drop(
        "parent_conv_id"
    )
    upper_nodes = subtree_roots.unionByName(
        _merge_spine(spine, subtree_roots, flagged_paths.filter("on_spine"))
    )
    upper_nodes = lookup(
        upper_nodes,
        spine.selectExpr("node AS parent", "conv_id AS parent_conv_id"),
        ["parent"],
        "left",
    )
    nodes = subtree_nodes.filter("parent_conv_id IS NOT NULL").unionByName(upper_nodes)
    return PrefixTrie(nodes, paths.filter("n_later = 0").select("conv_id", "node"))


def _build_paths(
    turns: DataFrame,
    conv_ids: DataFrame | None,
    count_tokens: Callable[[Column], Column],
) -> DataFrame:
    """Materialize one row per conversation and depth from 0, with ``NODE_COLUMNS`` and ``n_later`` (remaining turns)."""
    digest = F.sha2(
        F.concat_ws(":", "depth", F.octet_length("role"), "role", "text"), 256
    )
    digest_halves = {
        "high": F.substring("digest", 1, 16),
        "low": F.substring("digest", 17, 16),
    }
    hashed_turns = add_turn_depth(turns).withColumns(
        {"digest": digest, "n_tokens": count_tokens(F.col("text")).cast("long")}
    )
    hashed_turns = hashed_turns.withColumns(
        {
            name: F.conv(half, 16, -10).cast("long")
            for name, half in digest_halves.items()
        }
    )

    turn_counts = turns.selectExpr("bigint(conv_id)", "1 AS length")
    if conv_ids is not None:
        turn_counts = turn_counts.union(conv_ids.selectExpr("bigint(conv_id)", "0"))
    roots = turn_counts.dropna().groupBy("conv_id").agg(F.sum("length").alias("length"))
    path_rows = hashed_turns.drop("text", "digest").unionByName(
        roots, allowMissingColumns=True
    )
    path_rows = materialize(path_rows.fillna(0, ["depth", "n_tokens", *digest_halves]))

    def to_bytes(high: Column, low: Column) -> Column:
        return F.unhex(
            F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0"))
        )

    running_xors = {
        f"all_{name}": RunningAggregate(F.col(name), F.bit_xor)
        for name in digest_halves
    }
    prefixes = add_running_aggregates(
        path_rows,
        ["conv_id"],
        ["depth"],
        n_turns=highest(F.col("length")),
        **running_xors,
    )
    node = to_bytes(*map(F.col, running_xors))
    parent = F.when(
        F.col("depth") > 0,
        to_bytes(*[F.expr(f"all_{name} ^ {name}") for name in digest_halves]),
    )
    keyed_prefixes = prefixes.withColumns(
        {"node": node, "parent": parent, "n_later": F.col("n_turns") - F.col("depth")}
    )
    paths = materialize(keyed_prefixes.select("conv_id", *NODE_COLUMNS, "n_later"))
    release_scratch_tables(path_rows)
    return paths


def _member_aggregates() -> list[Column]:
    return [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]


def _aggregate_shards(paths: DataFrame, n_rows: int) -> DataFrame:
    """Compute the nodes below the spine, shard by shard. Subtree roots have a null ``parent_conv_id``."""
    spark = paths.sparkSession
    n_shards = max(
        math.ceil(n_rows / max_group_rows(spark)),
        SHARDS_PER_TASK * shuffle_partitions(spark),
    )
    # Window partitions are bounded: a conversation's turns below the spine all belong to one subtree.
    subtree_root = F.first("node").over(Window.partitionBy("conv_id").orderBy("depth"))
    sharded_paths = repartition_for_compute(
        paths.withColumn("shard", F.pmod(F.xxhash64(subtree_root), n_shards)), "shard"
    )
    return (
        sharded_paths.groupBy("shard", *NODE_COLUMNS)
        .agg(*_member_aggregates())
        .groupBy("shard")
        .applyInArrow(_compute_node_metrics, NODE_SCHEMA)
    )


def _compute_node_metrics(nodes: pa.Table) -> pa.Table:
    parent_indices = pc.index_in(nodes["parent"], nodes["node"])
    parents = parent_indices.fill_null(NO_PARENT).to_numpy()
    forest, opens = Parentheses.of_forest(parents)
    closes = forest.find_close(opens)
    preorder = forest.opens.rank(opens)
    saved_tokens = np.zeros(len(nodes) + 1, np.int64)
    saved_tokens[preorder + 1] = (nodes["n_convs"].to_numpy() - 1) * nodes[
        "n_tokens"
    ].to_numpy()
    saved_tokens = saved_tokens.cumsum()
    metrics = {
        "parent_conv_id": nodes["conv_id"].take(parent_indices),
        "n_children": np.bincount(parents[parents != NO_PARENT], minlength=len(nodes)),
        "n_leaves": forest.leaves.rank(closes) - forest.leaves.rank(opens),
        "saved_tokens": saved_tokens[forest.opens.rank(closes)]
        - saved_tokens[preorder],
    }
    return pa.table(
        {name: nodes[name] for name in (*NODE_COLUMNS, "conv_id", "n_convs")} | metrics
    )


def _merge_spine(
    spine: DataFrame, subtree_roots: DataFrame, paths: DataFrame
) -> DataFrame:
    """Add child counts and ``TOTAL_COLUMNS`` to the spine nodes, using the ``subtree_roots`` from all shards.

    Each subtree's totals and each spine node's own contribution are attributed to its minimum ``conv_id``. A node's
    total is then the sum attributed to its conversations at that depth or deeper, which takes a single pass regardless
    of the spine's length.
    """
    child_counts = (
        subtree_roots.select("parent")
        .union(spine.select("parent"))
        .groupBy("parent")
        .count()
        .toDF("node", "n_children")
    )
    spine = materialize(
        spine.join(child_counts, "node", "left").fillna(0, ["n_children"])
    )
    spine_contributions = spine.selectExpr(
        "conv_id", "depth", "bigint(n_children = 0)", "(n_convs - 1) * n_tokens"
    )
    contributions = subtree_roots.select("conv_id", "depth", *TOTAL_COLUMNS).union(
        spine_contributions
    )
    entries = paths.select("conv_id", "depth", "node").unionByName(
        contributions, allowMissingColumns=True
    )
    entries = materialize(entries.withColumn("height", -F.col("depth")))
    running_sums = {f"all_{name}": total(F.col(name)) for name in TOTAL_COLUMNS}
    path_totals = add_running_aggregates(
        entries, ["conv_id"], ["height", "node"], **running_sums
    ).dropna(subset="node")
    return spine.join(
        path_totals.groupBy("node").agg(
            *[F.sum(f"all_{name}").alias(name) for name in TOTAL_COLUMNS]
        ),
        "node",
    )


def _digest_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_chunks(node: bytes, chunks: Iterator[tuple[bytes, str]]) -> dict:
        hasher = hashlib.sha256()
        for index, (_, ids) in enumerate(chunks):
            hasher.update((f",{ids}" if index else ids).encode())
        return {"node": node, "ends_sha256": hasher.hexdigest()}

    rows = (
        row
        for batch in batches
        for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
    )
    digests = itertools.starmap(
        hash_chunks, itertools.groupby(rows, lambda row: row[0])
    )
    while digest_batch := list(itertools.islice(digests, DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(digest_batch)
