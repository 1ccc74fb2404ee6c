"""Tests for token IDs against the reference tokenizer, and for sequence packing against invariants and known optima."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, islice
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyfold.llm import jobs
from tallyfold.llm.packing import assemble_sequences, pack_pieces
from tallyfold.llm.packing_plan import (
    best_fit_decreasing,
    plan_packing,
    price_configurations,
    solve_program,
)
from tallyfold.llm.tokens import tokenize_and_chunk
from tests.llm.corpus import documents, generate_text, read_sample_rows
from tests.support import collect_sorted_rows


def brute_force(texts, capacity, tokenizer_file=None):
    tokenizer = Tokenizer.from_file(tokenizer_file or jobs.default_tokenizer_file())
    pieces = []
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        starts = sorted({0, *range(len(ids) - capacity, 0, -capacity)})
        for piece_index, (start, end) in enumerate(
            zip(starts, [*starts[1:], len(ids)])
        ):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    np.array(ids[start:end], "<u4").tobytes(),
                )
            )
    return pieces


def brute_force_min_sequences(lengths, capacity, loads=()) -> int:
    """Return the minimum number of sequences by trying each piece in every open sequence and in a new one."""
    if not lengths:
        return len(loads)
    bins = (*loads, 0)
    feasible_indices = [
        i for i, load in enumerate(bins) if load + lengths[0] <= capacity
    ]
    next_states = {
        tuple(sorted((*loads[:i], bins[i] + lengths[0], *loads[i + 1 :])))
        for i in feasible_indices
    }
    return min(
        brute_force_min_sequences(lengths[1:], capacity, state) for state in next_states
    )


def n_sequences(plan) -> int:
    return sum(count for _, count in plan)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_tokenization(spark, name):
    tokenizer_file = str(Path(jobs.default_tokenizer_file()).with_name(name))
    rng = random.Random(0)
    parts = [
        *"    \n\t\r\x1c\x85\u00a0\u2003\u3000aé😀1.'—£",
        "'s",
        "the",
        "\n\n",
        "<|endoftext|>",
    ]
    texts = [
        None,
        "",
        " ",
        *("".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1500)),
    ]
    assert collect_sorted_rows(
        tokenize_and_chunk(documents(spark, texts), tokenizer_file, 16)
    ) == brute_force(texts, 16, tokenizer_file)


def test_splits_only_oversized_documents_with_remainder_in_first_piece(spark):
    pieces_df = tokenize_and_chunk(
        documents(spark, [" a" * n for n in (3, 4, 7, 9)]),
        jobs.default_tokenizer_file(),
        4,
    )
    expected = [
        (0, 0, 4),
        (1, 0, 1),
        (1, 1, 4),
        (2, 0, 4),
        (2, 4, 4),
        (3, 0, 2),
        (3, 2, 4),
        (3, 6, 4),
    ]
    assert collect_sorted_rows(pieces_df, "doc_id", "start", "length") == expected


def test_assembled_sequences_contain_every_piece_at_its_offset(spark):
    docs_df = documents(
        spark, [generate_text(seed, seed) for seed in range(40)] + ["The same."] * 40
    )
    packed_df = pack_pieces(
        tokenize_and_chunk(docs_df, jobs.default_tokenizer_file(), 64), 64
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()
    for piece in pieces:
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
        assert piece.offset in sequences[piece.sequence_id].offsets
    assert sum(len(row.ids) for row in sequences.values()) == sum(
        len(piece.ids) for piece in pieces
    )


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.dictionaries(
        st.integers(1, 30), st.integers(1, 50) | st.integers(1, 10**10), min_size=1
    )
)
def test_plan_packs_every_piece_exactly_once(histogram):
    plan = plan_packing(histogram, 30)
    packed_counts = Counter()
    for configuration, count in plan:
        assert (
            count > 0
            and 0 < sum(length * copies for length, copies in configuration) <= 30
        )
        packed_counts.update(
            {length: copies * count for length, copies in configuration}
        )
    assert packed_counts == histogram
    assert all(
        lower_bound <= n_sequences(plan)
        for _, lower_bound in islice(solve_program(histogram, 30), 30)
    )


def test_small_plans_match_brute_force_optimum():
    rng, n_suboptimal_best_fit = random.Random(0), 0
    for _ in range(150):
        lengths = sorted(
            (rng.randint(6, 17) for _ in range(rng.randint(1, 10))), reverse=True
        )
        min_sequences = brute_force_min_sequences(lengths, 30)
        assert n_sequences(plan_packing(Counter(lengths), 30)) == min_sequences, lengths
        n_suboptimal_best_fit += (
            n_sequences(best_fit_decreasing(Counter(lengths), 30)) > min_sequences
        )
    assert n_suboptimal_best_fit > 0


def test_linear_program_is_near_optimal_where_best_fit_is_not():
    histogram = {1025: 6000, 514: 6000, 513: 6000, 510: 12_000}
    assert n_sequences(best_fit_decreasing(histogram, 2048)) == 11_000
    assert 9000 <= n_sequences(plan_packing(histogram, 2048)) <= 9005


def test_solver_runs_to_convergence_and_warns_at_max_trials(caplog):
    lengths = np.random.default_rng(0).integers(400, 901, 200_000)
    histogram = Counter(lengths.tolist())
    assert (
        n_sequences(plan_packing(histogram, 2048)) < 1.01 * lengths.sum() / 2048
        and not caplog.messages
    )
    plan_packing(histogram, 2048, max_trials=2)
    assert caplog.messages == ["The packing was still improving after 2 trials."]


def test_pricing_finds_highest_value_configuration():
    prices = np.zeros(11)
    prices[[3, 4, 7]] = 0.32, 0.45, 0.6
    configurations, best_value = price_configurations(prices)
    assert best_value == pytest.approx(1.09) and set(configurations) == {
        ((4, 1), (3, 2))
    }


def test_sample_documents_are_packed_contiguously_and_near_optimally(spark, data_dir):
    rows = jobs.packed_pieces(spark, data_dir).collect()
    expected_pieces = brute_force(
        [row["text"] for row in read_sample_rows(data_dir, "documents")], 2048
    )
    assert sorted(row[:5] for row in rows) == [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces
    ]
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for offsets, lengths in (zip(*sorted(spans)) for spans in sequences.values()):
        assert list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= 2048
    assert len(sequences) <= math.ceil(sum(row.length for row in rows) / 2048) + 1
