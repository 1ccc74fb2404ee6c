"""Test that shards are balanced, slots are contiguous, and linked documents are co-located."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tallyfold.llm import jobs, sharding
from tallyfold.llm.sharding import assign_shards, link_by_key
from tallyfold.operators.core.ranking import assign_shuffled_positions
from tallyfold.workspace import materialize
from tests.llm.corpus import documents, read_sample_rows, table
from tests.support import collect_sorted_rows


def validate_and_collect_shards(sharded_df, n_shards: int) -> dict[int, int]:
    rows = sharded_df.select("doc_id", "shard", "slot").collect()
    shard_slots = [
        sorted(slot for _, shard, slot in rows if shard == shard_id)
        for shard_id in range(n_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in shard_slots) and sum(
        map(len, shard_slots)
    ) == len(rows)
    assert max(map(len, shard_slots)) - min(map(len, shard_slots)) <= 1
    return {doc_id: shard for doc_id, shard, _ in rows}


def test_duplicate_sample_texts_share_a_shard(spark, data_dir):
    result_df = jobs.balanced_shards(spark, data_dir)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_rows(data_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert (
        collect_sorted_rows(
            result_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
        == expected
    )
    shards_by_text = defaultdict(set)
    for doc_id, shard in validate_and_collect_shards(result_df, 40).items():
        shards_by_text[texts[doc_id]].add(shard)
    assert len(shards_by_text) < len(texts) and all(
        len(shards) == 1 for shards in shards_by_text.values()
    )


def test_oversized_group_fills_a_shard_without_splitting_pairs(spark, shuffled_joins):
    docs_df = table(
        spark,
        [(n, -1 if n < 100 else n // 2 if n < 160 else n) for n in range(303)],
        "doc_id long, kind long",
    )
    shard_by_doc = validate_and_collect_shards(
        assign_shards(docs_df, link_by_key(docs_df, "kind"), 6), 6
    )
    assert max(Counter(shard_by_doc[n] for n in range(100)).values()) >= 40
    assert all(shard_by_doc[n] == shard_by_doc[n + 1] for n in range(100, 160, 2))


def test_groups_span_minimum_number_of_shards_at_full_capacity(spark):
    docs_df = spark.range(4000).selectExpr(
        "id doc_id", "id % 800 AS five", "if(id % 10 = 0 AND id < 3000, 0, id) AS big"
    )
    shard_by_doc = validate_and_collect_shards(
        assign_shards(docs_df, link_by_key(docs_df, "five"), 40), 40
    )
    assert all(shard_by_doc[n] == shard_by_doc[n % 800] for n in range(4000))
    shard_by_doc = validate_and_collect_shards(
        assign_shards(docs_df, link_by_key(docs_df, "big"), 40), 40
    )
    assert len({shard_by_doc[n] for n in range(0, 3000, 10)}) == 3


def test_finds_minimum_balanced_cut_of_small_graph(spark):
    links = [
        *combinations([0, 3, 4, 7, 8], 2),
        *combinations([1, 2, 5, 6], 2),
        (0, 5),
        (1, 8),
        (6, 9),
    ]
    docs_df = spark.range(12).toDF("doc_id")
    shard_by_doc = validate_and_collect_shards(
        assign_shards(docs_df, table(spark, links, "doc_id long, other_id long"), 2), 2
    )
    min_cut = min(
        sum((a in half) != (b in half) for a, b in links)
        for half in combinations(range(12), 6)
    )
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in links) == min_cut


def test_null_text_is_sharded_as_empty_string(spark, tmp_path):
    documents(spark, [None, "a", "", "b"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = collect_sorted_rows(
        jobs.balanced_shards(spark, str(tmp_path), 2),
        "doc_id",
        "size",
        "text_crc32",
        "shard",
    )
    assert rows[0][1:3] == (16, 0) and rows[0][1:] == rows[2][1:]


@pytest.mark.parametrize("start", ["by labels", "scattered"])
def test_swaps_recover_communities_at_full_capacity(spark, monkeypatch, start):
    def assign_random_shards(edges, capacities, seed):
        shuffled_df = assign_shuffled_positions(
            edges.groupBy("doc_id").count(), [], ["doc_id"], seed=seed, unique=True
        )
        return materialize(
            shuffled_df.selectExpr(
                "doc_id", "count AS degree", f"int(place % {len(capacities)}) AS shard"
            )
        )

    if start == "scattered":
        monkeypatch.setattr(sharding, "_start", assign_random_shards)
    rng = random.Random(0)
    links = [
        (n, n // 30 * 30 + rng.randrange(30)) for n in range(120) for _ in range(6)
    ]
    docs_df = table(spark, [(n,) for n in range(120)], "doc_id long")
    sharded_df = assign_shards(
        docs_df, table(spark, links, "doc_id long, other_id long"), 4, max_rounds=7
    )
    shard_by_doc = validate_and_collect_shards(sharded_df, 4)
    # A random assignment cuts three quarters of the links.
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in links) < 0.35 * len(links)


def test_rows_with_duplicate_or_null_ids_each_get_a_slot(spark, split_groups):
    docs_df = spark.range(0, 600, 1, 4).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS doc_id"
    )
    sharded_df = assign_shards(
        docs_df, table(spark, [(1, 4)], "doc_id long, other_id long"), 7
    )
    shard_by_doc = validate_and_collect_shards(sharded_df, 7)
    assert shard_by_doc[1] == shard_by_doc[4] and collect_sorted_rows(
        sharded_df, "doc_id"
    ) == collect_sorted_rows(docs_df)


def test_ignores_invalid_links_and_input_partitioning(spark):
    docs_df = table(
        spark, [(1,), (2,), (2,), (None,), *((n,) for n in range(3, 9))], "doc_id long"
    )
    links_df = table(
        spark, [(1, 1), (1, 2), (1, 99), (None, 1)], "doc_id long, other_id long"
    )
    sharded_df = assign_shards(docs_df, links_df, 12)
    validate_and_collect_shards(sharded_df, 12)
    assert collect_sorted_rows(sharded_df) == collect_sorted_rows(
        assign_shards(docs_df.repartition(3), links_df.limit(0), 12)
    )
