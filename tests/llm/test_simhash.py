"""Test SimHash fingerprints, similarity links and connected components against brute-force implementations."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyfold.llm import jobs, simhash
from tallyfold.llm.simhash import (
    add_simhash,
    link_similar_fingerprints,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tallyfold.operators.core.components import connected_components
from tests.llm.corpus import (
    collect_column_by_id,
    documents,
    generate_text,
    read_sample_rows,
    table,
)
from tests.support import collect_sorted_rows


def brute_fingerprint(text: str | None, width: int = 3) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def label_connected_components(nodes, links) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in links:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_components(fingerprints: list[int]) -> list[int]:
    similar_pairs = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(fingerprints), 2)
        if (x ^ y).bit_count() <= 3
    ]
    return list(
        label_connected_components(range(len(fingerprints)), similar_pairs).values()
    )


@pytest.mark.parametrize("width", [1, 3])
def test_fingerprints_match_brute_force(spark, width):
    texts = [
        None,
        "",
        " \t",
        "One",
        "a  B",
        "a b c",
        "a b c d",
        "É é\u00a0😀\x0bx y",
        "a a a a a b",
        generate_text(0),
    ]
    actual = collect_column_by_id(
        add_simhash(documents(spark, texts), width), "simhash"
    )
    assert [value % 2**64 for value in actual] == [
        brute_fingerprint(text, width) for text in texts
    ]


@pytest.mark.parametrize(
    "distance, in_passes", [*((distance, False) for distance in range(5)), (3, True)]
)
def test_links_connect_exactly_the_fingerprints_within_hamming_distance(
    spark, monkeypatch, distance, in_passes
):
    if in_passes:
        monkeypatch.setattr(simhash, "POINTS_PER_TASK", 1000)
        monkeypatch.setattr(simhash, "TASKS_PER_PASS", 8)
    rng, fingerprints = random.Random(distance), {0, -1, 7, -8, -(2**63)}
    for _ in range(150):
        original = rng.getrandbits(64)
        perturbed = original ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
        )
        fingerprints |= {original - 2**63, perturbed - 2**63}
    similar_pairs = {
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }
    links = link_similar_fingerprints(
        table(spark, [(value,) for value in fingerprints], "simhash long"), distance
    ).collect()
    assert {tuple(sorted(link)) for link in links} <= similar_pairs
    assert label_connected_components(
        fingerprints, links
    ) == label_connected_components(fingerprints, similar_pairs)


def test_connected_components_of_chain_star_and_random_pairs(spark, shuffled_joins):
    rng = random.Random(0)
    links = (
        [(n, n + 1) for n in range(20)]
        + [(500, n) for n in range(400, 600) if n != 500]
        + [(7, 7), (3, 2)]
    )
    links += [tuple(rng.sample(range(1000, 1100), 2)) for _ in range(60)]
    expected = label_connected_components(
        {node for link in links for node in link}, links
    )
    assert collect_sorted_rows(
        connected_components(table(spark, links, "a long, b long"))
    ) == sorted(expected.items())


def test_deduplicates_large_near_duplicate_group_to_one_document(spark, shuffled_joins):
    texts = [generate_text(seed) for seed in range(20)] + [
        f"{generate_text(50, 2500)} {n % 15}" for n in range(60)
    ]
    texts += [None, " ", generate_text(3)]
    docs_df = documents(spark, texts)
    expected = brute_force_components(list(map(brute_fingerprint, texts)))
    assert (
        set(expected[20:80]) == {20}
        and collect_column_by_id(find_near_duplicate_groups(docs_df), "component_id")
        == expected
    )
    assert collect_column_by_id(drop_near_duplicates(docs_df), "text") == [
        texts[i] for i in sorted(set(expected))
    ]


def test_null_id_rows_are_grouped_without_determining_component_id(spark):
    docs_df = table(
        spark,
        [(None, "a"), (5, "A"), (5, "A"), (None, "b")],
        "doc_id long, text string",
    )
    assert collect_sorted_rows(
        find_near_duplicate_groups(docs_df), "doc_id", "component_id"
    ) == [(None, None), (None, 5), (5, 5), (5, 5)]


def test_job_matches_brute_force_on_sample_data(spark, data_dir):
    fingerprints = [
        brute_fingerprint(row["text"])
        for row in read_sample_rows(data_dir, "documents")
    ]
    expected = zip(
        range(len(fingerprints)),
        (f"{value:016x}" for value in fingerprints),
        brute_force_components(fingerprints),
    )
    assert collect_sorted_rows(jobs.simhash_groups(spark, data_dir)) == list(expected)
