"""Tests for balanced parentheses and the conversation trie against Python references. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfold.llm import jobs
from tallyfold.llm.parentheses import Parentheses
from tallyfold.llm.prefix_trie import build_prefix_trie
from tallyfold.llm.tables import CONVERSATION_SCHEMA
from tests.llm.corpus import read_sample_rows, table
from tests.support import assert_scalable_plan, collect_sorted_rows


def group_sorted_turns(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_id[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_id.items()
        if conv_id is not None
    }


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    ids_by_node = defaultdict(list)
    children = defaultdict(list)
    totals = {}
    rows = []
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_node[tuple(turns[:depth])].append(conv_id)
    for node in sorted(ids_by_node, key=len, reverse=True):
        child_totals, conv_ids = [
            totals[child] for child in children[node]
        ], ids_by_node[node]
        saved_tokens = (len(conv_ids) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = sum(
            leaves for leaves, _ in child_totals
        ) or 1, saved_tokens + sum(tokens for _, tokens in child_totals)
        children[node[:-1]].append(node)
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        parent = ids_by_node[node[:-1]][0] if node else None
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        rows.append(
            (
                conv_ids[0],
                len(node),
                parent,
                len(conv_ids),
                len(child_totals),
                *totals[node],
                digest,
            )
        )
    return sorted(rows)


@pytest.mark.parametrize(
    "n_nodes, reach", [(1, 1), (32, 1), (700, 1), (700, 3), (3000, 40), (3000, 3000)]
)
def test_parentheses_encode_subtree_sizes_and_leaf_counts(n_nodes, reach):
    parents = (
        np.arange(n_nodes) - np.random.default_rng(0).integers(1, reach + 1, n_nodes)
    ).clip(-1)
    subtree_sizes = np.ones(n_nodes + 1, int)
    leaf_counts = np.append(~np.isin(np.arange(n_nodes), parents), 0)
    for node in reversed(range(n_nodes)):
        subtree_sizes[parents[node]] += subtree_sizes[node]
        leaf_counts[parents[node]] += leaf_counts[node]
    forest, opens = Parentheses.of_forest(parents)
    closes = forest.find_close(opens)
    np.testing.assert_array_equal(closes - opens + 1, 2 * subtree_sizes[:-1])
    np.testing.assert_array_equal(
        forest.leaves.rank(closes) - forest.leaves.rank(opens), leaf_counts[:-1]
    )


@pytest.mark.parametrize("spine_is", ["short", "most of the trie"])
def test_trie_matches_brute_force_on_edge_cases_skew_and_long_conversations(
    spark, request, spine_is
):
    if spine_is != "short":
        request.getfixturevalue("shuffled_joins")
    rng = random.Random(0)
    long_text = "wörd " * 300_000
    rows = [
        (
            conv_id,
            rng.choice([None, *range(4)]),
            rng.choice(["user", "", None]),
            rng.choice(["hi", "é", "", None]),
        )
        for conv_id in range(-5, 80)
        for _ in range(rng.randrange(7))
    ]
    rows += [
        (1000 + 30_000 * i, turn, "user", "popular")
        for i in range(300)
        for turn in range(2)
    ]
    rows += [
        (conv_id, turn, "user", "on")
        for conv_id, length in [(101, 400), (102, 30)]
        for turn in range(length)
    ]
    rows += [
        (103, 0, "a", f"{long_text}1"),
        (104, 5, "a", f"{long_text}1"),
        (105, 0, "a", f"{long_text}2"),
    ]
    rows += [(106, 0, "a:", "b"), (107, 0, "a", ":b"), (None, 0, "user", "nobody's")]
    colliding_columns = dict.fromkeys(
        ["depth", "node", "parent", "length", "high", "n_tokens"], F.lit("mine")
    )
    turns_df = table(spark, rows, CONVERSATION_SCHEMA).withColumns(colliding_columns)
    report_df = jobs.build_trie_report(
        build_prefix_trie(
            turns_df, table(spark, [(-9,), (101,), (None,)], "conv_id long")
        )
    )
    assert_scalable_plan(report_df)
    assert collect_sorted_rows(report_df) == brute_force(
        group_sorted_turns(rows) | {-9: []}
    )


@pytest.mark.parametrize("turnless", [[], [3, 10]])
def test_trie_without_turns_has_at_most_a_root_node(spark, turnless):
    trie = build_prefix_trie(
        table(spark, [], CONVERSATION_SCHEMA),
        table(spark, list(zip(turnless)), "conv_id long"),
    )
    assert collect_sorted_rows(jobs.build_trie_report(trie)) == brute_force(
        dict.fromkeys(turnless, [])
    )


def test_trie_matches_brute_force_on_sample_conversations(spark, data_dir):
    rows = [tuple(row.values()) for row in read_sample_rows(data_dir, "conversations")]
    report_df = jobs.conversation_trie(spark, data_dir)
    assert {dtype for _, dtype in report_df.dtypes[:-1]} == {
        "bigint"
    } and collect_sorted_rows(report_df) == brute_force(group_sorted_turns(rows))
