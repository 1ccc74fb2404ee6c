"""Test the transducer and the source divergence audit against plain Python implementations."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyfold.llm import jobs, source_divergence, vocabulary
from tallyfold.llm.source_divergence import audit_sources
from tallyfold.llm.transducer import Transducer
from tests.llm.corpus import generate_text, read_sample_rows, table
from tests.support import assert_scalable_plan, collect_sorted_rows

SCHEMA = "text string, lang string, source string"
TERMS = st.lists(st.sampled_from([0, 97, 98, 255]), max_size=5).map(bytes)


def brute_force(rows: list[tuple], min_docs: int) -> list[tuple]:
    def compute_smoothed_probs(counts, vocab):
        total = sum(counts[term] for term in vocab)
        return [
            1 + 10**9 * (counts[term] + 2) // (total + 2 * len(vocab)) for term in vocab
        ]

    def compute_contribution(p, q):
        return (p - q) ** 2 // (p + q)

    def rank_by_score(scores):
        sorted_entries = sorted(
            scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
        )
        return [(*entry, rank) for rank, entry in enumerate(sorted_entries, start=1)]

    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    result = []
    for text, lang, source in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    for lang, sources in term_counts.items():
        vocab = [term for term, count in doc_freqs[lang].items() if count >= min_docs]
        lang_probs, source_probs = compute_smoothed_probs(
            sum(sources.values(), Counter()), vocab
        ), {s: compute_smoothed_probs(sources[s], vocab) for s in sources}
        for source, counts in sources.items():
            divergences = {
                other: sum(
                    map(compute_contribution, source_probs[source], source_probs[other])
                )
                for other in sources
                if other != source
            }
            terms = {
                t: compute_contribution(p, q)
                for t, p, q in zip(vocab, source_probs[source], lang_probs)
                if counts[t] and p > q
            }
            result += [
                (lang, source, "pair", *row) for row in rank_by_score(divergences)
            ]
            result += [
                (lang, source, "term", *row) for row in rank_by_score(terms)[:10]
            ]
    return sorted(result)


@given(st.sets(TERMS), st.lists(TERMS))
def test_transducer_is_minimal_and_indexes_exactly_its_terms(terms, query_terms):
    terms = sorted(terms)
    transducer = Transducer.build(terms)
    actual = transducer.ordinals(
        pa.array([b"skipped", *terms, *query_terms], pa.binary())[1:]
    )
    assert actual.tolist() == [
        terms.index(term) if term in terms else -1 for term in terms + query_terms
    ]
    assert [transducer.term(ordinal) for ordinal in range(len(terms))] == terms
    prefixes = {term[:end] for term in terms for end in range(len(term) + 1)} | {b""}
    suffix_sets = {
        frozenset(term[len(prefix) :] for term in terms if term.startswith(prefix))
        for prefix in prefixes
    }
    assert len(transducer.final) == len(suffix_sets)


def test_transducer_rejects_unsorted_terms():
    with pytest.raises(ValueError, match="sorted"):
        Transducer.build([b"b", b"a"])


@pytest.mark.parametrize("vocabulary_is", ["broadcast", "shuffled"])
def test_audit_matches_brute_force_with_edge_cases_ties_and_many_sources(
    spark, request, monkeypatch, vocabulary_is
):
    if vocabulary_is == "shuffled":
        request.getfixturevalue("shuffled_joins")
    monkeypatch.setattr(vocabulary, "MIN_RANGE_TERMS", 16)
    monkeypatch.setattr(source_divergence, "TILE_SOURCES", 3)
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", 100)
    rng = random.Random(0)
    tied_text = "Zoo z É é 😀 ￮ a_b c1d e-f g h i j"
    rows = [
        (generate_text(seed, 40), rng.choice(["en", "e n"]), f"s{rng.randrange(9)}")
        for seed in range(80)
    ]
    rows += [
        (f"{generate_text(1, 200_000)} last", "en", "long"),
        ("last", "en", None),
        (None, "en", "silent"),
    ]
    rows += [
        (tied_text, None, "a"),
        (tied_text, "", "a"),
        *[("other " * 50, None, "é")] * 2,
        ("", None, ""),
        ("1 2", None, None),
    ]
    rows += [
        ("once", "rare", "a"),
        ("only", "rare", "b"),
        ("alone", "single", "a"),
        ("alone", "single", "a"),
    ]
    conflicting_cols = dict.fromkeys(
        ["count", "ordinal", "key", "total", "p", "rank", "value", "item"],
        F.lit("mine"),
    )
    result_df = audit_sources(
        table(spark, rows, SCHEMA).withColumns(conflicting_cols), min_docs=2
    )
    assert_scalable_plan(result_df)
    assert collect_sorted_rows(result_df) == brute_force(rows, 2)


@pytest.mark.parametrize("rows", [[], [("too rare", "en", "a"), (None, "en", "b")]])
def test_audit_handles_empty_table_or_vocabulary(spark, rows):
    assert collect_sorted_rows(
        audit_sources(table(spark, rows, SCHEMA))
    ) == brute_force(rows, 10)


def test_probabilities_are_exact_when_intermediates_exceed_64_bits(spark):
    large_counts_df = spark.range(1).selectExpr(
        "7000000000001 AS n", "20000000000003 AS total", "5L AS n_terms"
    )
    actual = large_counts_df.select(
        source_divergence._smoothed_probability_ppb("n", "total")
    ).first()[0]
    assert actual == 1 + 10**9 * 7_000_000_000_003 // 20_000_000_000_013


def test_job_matches_brute_force_on_sample_data(spark, data_dir):
    rows = [
        (row["text"], row["lang"], row["source"])
        for row in read_sample_rows(data_dir, "documents")
    ]
    result_df = jobs.source_divergence(spark, data_dir)
    assert result_df.dtypes[-2:] == [
        ("value", "bigint"),
        ("rank", "int"),
    ] and collect_sorted_rows(result_df) == brute_force(rows, 10)
