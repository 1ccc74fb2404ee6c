"""Tests for the Wu-Manber search, using a brute-force sliding-window search as the reference."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from tallyfold.llm import jobs
from tallyfold.llm.decontamination import SEPARATORS, BenchmarkIndex, find_contamination
from tallyfold.llm.statements import BENCHMARK_CONTAMINATION_SQL
from tallyfold.llm.words import Words
from tests.llm.corpus import documents, generate_text, table
from tests.support import assert_matches_sql, collect_sorted_rows

ITEM_SCHEMA = "item_id long, text string"


def brute_force(text, items, window_size):
    def tokenize(raw_text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (raw_text or "").encode().lower()
        )

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        length = min(window_size, len(item))
        windows = [
            item[start : start + length]
            for start in range(len(item) - length + 1)
            if length
        ]
        for start in range(len(words)):
            if words[start : start + length] in windows:
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


short_text_strategy = st.text("aAb é,\n", max_size=60)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(short_text_strategy, max_size=5),
    st.lists(short_text_strategy, max_size=4),
    st.integers(1, 6),
)
def test_search_matches_brute_force(texts, items, window_size):
    index = BenchmarkIndex(
        [Row(item_id=str(i), text=text) for i, text in enumerate(items)], window_size
    )
    actual = [
        tuple(match.values())
        for match in index.search([text.encode() for text in texts]).to_pylist()
    ]
    assert actual == [
        brute_force(text, enumerate(items), window_size) for text in texts
    ]


@pytest.mark.parametrize("pass_bytes", [10**6, 400])
def test_results_are_independent_of_pass_count(spark, pass_bytes):
    rng = random.Random(0)
    items = [(i + 8, generate_text(i, 25)) for i in range(5)] + [
        (None, generate_text(5, 14)),
        (20, "Just two"),
        (21, "?!"),
        (22, None),
    ]
    items += [items[0], (30, items[1][1])]
    quotes = [
        " ".join(text.split()[rng.randrange(8) :][: rng.randint(11, 20)])
        for _, text in items[:7] * 3
    ]
    texts = [
        f"{generate_text(i + 50, rng.randrange(300))} {quote}; {rng.choice(quotes)}"
        for i, quote in enumerate(quotes)
    ]
    result_df = find_contamination(
        documents(spark, texts), table(spark, items, ITEM_SCHEMA), pass_bytes=pass_bytes
    )
    expected = [
        (doc_id, *brute_force(text, items, 13)) for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(result_df, "doc_id", "n_words", "hit_words", "item_ids")
        == expected
    )


def test_contamination_threshold_is_five_percent_of_words(spark):
    question = generate_text(1, 13)
    texts = [
        f"{question} {generate_text(2, 247)}",
        f"{question} {generate_text(2, 248)}",
        "",
    ]
    result_df = find_contamination(
        documents(spark, texts), table(spark, [(1, question)], ITEM_SCHEMA)
    )
    assert collect_sorted_rows(result_df, "n_words", "n_hit", "contaminated") == [
        (0, 0, False),
        (260, 13, True),
        (261, 13, False),
    ]


def test_hash_collisions_do_not_cause_false_matches():
    index = BenchmarkIndex([Row(item_id="1", text="abcdefghij")], 13)
    assert index.search([b"abcdefghXY abcdefghij"]).to_pylist()[0]["hit_words"] == [1]


def test_passage_shared_by_many_items_avoids_quadratic_comparisons(monkeypatch):
    instruction = generate_text(1, 13)
    index = BenchmarkIndex(
        [Row(item_id=f"{i:03}", text=f"{instruction} {i}") for i in range(300)], 13
    )
    calls, original_phrase = [], Words.phrase
    monkeypatch.setattr(
        Words, "phrase", lambda *args: calls.append(1) or original_phrase(*args)
    )
    actual = index.search([instruction.encode()] * 300).to_pylist()
    assert (
        actual
        == [{"n_words": 13, "hit_words": list(range(13)), "item_ids": index.item_ids}]
        * 300
    )
    assert len(calls) == 600


def test_shift_table_skips_most_positions_in_clean_text(monkeypatch):
    [window_table] = BenchmarkIndex(
        [Row(item_id=str(i), text=generate_text(i, 40)) for i in range(50)], 13
    ).tables
    lookup_counts = []
    original_slots = window_table._slots
    monkeypatch.setattr(
        window_table,
        "_slots",
        lambda words, positions: lookup_counts.append(len(positions))
        or original_slots(words, positions),
    )
    assert not list(
        window_table.occurrences(
            Words.of([generate_text(99, 20_000).encode()], SEPARATORS, lower=True)
        )
    )
    assert sum(lookup_counts) < 20_000 / 8


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        jobs.benchmark_contamination(spark, data_dir),
        BENCHMARK_CONTAMINATION_SQL,
        data_dir,
    )
