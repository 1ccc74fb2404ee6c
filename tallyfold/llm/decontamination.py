"""Benchmark contamination detection using word-level Wu-Manber multi-pattern search.

The search hashes the last block of words in the current window. A shift table gives how far the window can advance
before that block could be part of any pattern, so most words are skipped. When the shift is zero, the window's suffix
and prefix hashes select a bucket of candidate patterns, which are verified by byte comparison.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyfold.functions.arrays import once
from tallyfold.llm.columns import isolate_columns, restore_columns
from tallyfold.llm.words import Words, map_texts
from tallyfold.operators.core.joins import lookup
from tallyfold.workspace import materialize

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
BLOCK_WORDS = 3
# The search is vectorized over many cursors, each scanning a segment of this many words.
LANE_WORDS = 128
# 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MATCH_TYPE = "struct<n_words: bigint, hit_words: array<int>, item_ids: array<string>>"


def find_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    pass_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Search each ``text`` for all n-grams of ``window_words`` words from ``benchmark_df`` (``item_id``, ``text``).

    Text is split on ASCII punctuation, space and control characters, and ASCII letters are lowercased. An item shorter
    than the window is a single pattern. Adds ``n_words``, ``hit_words`` (sorted positions of matched words), ``n_hit``
    (their count), ``item_ids`` (sorted ids of matched items, as strings) and ``contaminated`` (true if at least one
    word and at least ``min_hit_percent`` percent of all words are matched).

    Null or empty texts have no words and are not contaminated. Null or empty items, or an empty benchmark, match
    nothing. Texts are never truncated. Duplicate documents are preserved and duplicate items count once. Items with a
    null id still match but are omitted from ``item_ids``. The benchmark's size is computed up front, and it is sent to
    the executors in chunks of about ``pass_bytes``, with one pass over the documents per chunk.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    items_df = (
        benchmark_df.select(F.col("item_id").cast("string"), "text")
        .filter(F.col("text") != "")
        .distinct()
    )
    n_passes = math.ceil(
        (items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / pass_bytes
    )
    chunks = [
        items_df.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_passes)) == i)
        for i in range(n_passes)
    ]

    df = (
        isolate_columns(docs, "text")
        .withColumn("match", once(_search_benchmark(chunks[0], window_words)))
        .select("*", "match.*")
    )
    if n_passes > 1:
        extra_hits_df = _collect_hits_by_digest(docs, chunks[1:], window_words)
        df = lookup(
            df.withColumn("digest", F.sha2("text", 256)),
            extra_hits_df,
            ["digest"],
            "left",
        )
        for name in ("hit_words", "item_ids"):
            df = df.withColumn(
                name,
                F.coalesce(F.sort_array(F.array_union(name, f"more_{name}")), name),
            )
    n_hit = F.size("hit_words").cast("long")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))
    df = df.withColumns({"n_hit": n_hit, "contaminated": is_contaminated})
    return restore_columns(
        df, docs, "n_words", "hit_words", "n_hit", "item_ids", "contaminated"
    )


class WindowTable:
    """Wu-Manber shift table and hash buckets for benchmark patterns of a single length."""

    def __init__(self, items: Words, positions: np.ndarray, length: int):
        self.items, self.length = items, length
        self.block = min(BLOCK_WORDS, (length + 1) // 2)
        n_offsets = length - self.block + 1
        n_blocks = min(len(positions) * n_offsets, len(items))
        self.shifts = np.full(
            2 ** (n_blocks.bit_length() + 3), n_offsets, np.min_scalar_type(n_offsets)
        )
        for offset in range(n_offsets):
            self.shifts[self._slots(items, positions + offset)] = n_offsets - 1 - offset
        keys = self._bucket_keys(items, positions)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.positions = positions[order]

    def occurrences(self, words: Words) -> Iterator[tuple[np.ndarray, list[int]]]:
        """Yield the positions in ``words`` and in the benchmark items of each distinct matching pattern.

        Each distinct phrase is compared with its bucket only once, so an instruction shared by thousands of items
        adds little cost even if it occurs at thousands of positions.
        """
        candidates = self._stops(words)
        candidates = candidates[
            words.text_of(candidates) == words.text_of(candidates + self.length - 1)
        ]
        keys = self._bucket_keys(words, candidates)
        starts = np.searchsorted(self.keys, keys)
        ends = np.searchsorted(self.keys, keys, side="right")
        candidates_by_phrase = defaultdict(list)
        for candidate, start, end in np.column_stack([candidates, starts, ends])[
            starts < ends
        ].tolist():
            candidates_by_phrase[
                words.phrase(candidate, self.length), start, end
            ].append(candidate)
        for (phrase, start, end), text_positions in candidates_by_phrase.items():
            bucket = self.positions[start:end].tolist()
            if matches := [
                position
                for position in bucket
                if self.items.phrase(position, self.length) == phrase
            ]:
                yield np.array(text_positions), matches

    def _stops(self, words: Words) -> np.ndarray:
        """Return the candidate window positions that the shift table cannot rule out."""
        n_positions = len(words) - self.length + 1
        cursors = np.arange(0, n_positions, LANE_WORDS)
        ends = np.minimum(cursors + LANE_WORDS, n_positions)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(words, cursors + self.length - self.block)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, ends = cursors[cursors < ends], ends[cursors < ends]
        return np.concatenate(candidates)

    def _slots(self, words: Words, positions: np.ndarray) -> np.ndarray:
        return self._block_hashes(words, positions) & np.uint64(len(self.shifts) - 1)

    def _bucket_keys(self, words: Words, positions: np.ndarray) -> np.ndarray:
        suffix_hashes = self._block_hashes(words, positions + self.length - self.block)
        return suffix_hashes << np.uint64(32) | self._block_hashes(words, positions)

    def _block_hashes(self, words: Words, positions: np.ndarray) -> np.ndarray:
        """Compute 32-bit hashes of the blocks at ``positions`` from each word's length and first eight bytes."""
        data = np.frombuffer(words.data, np.uint8)
        hashes = np.zeros(len(positions), np.uint64)
        for offset in range(self.block):
            starts, ends = (
                words.starts[positions + offset],
                words.starts[positions + offset + 1] - 1,
            )
            prefixes = np.stack(
                [data[np.minimum(starts + byte, ends)] for byte in range(8)], axis=1
            ).view(np.uint64)
            hashes = (
                hashes ^ hashes >> np.uint64(32) ^ prefixes.ravel()
            ) * HASH_MULTIPLIER
            hashes = (hashes + (ends - starts).astype(np.uint64)) * HASH_MULTIPLIER
        return hashes >> np.uint64(32)


class BenchmarkIndex:
    """Index of benchmark patterns, with one table per length so that a short item does not limit every shift."""

    def __init__(self, items: Sequence[Row], window_words: int):
        self.item_ids = [item.item_id for item in items]
        self.items = Words.of(
            [item.text.encode() for item in items], SEPARATORS, lower=True
        )
        _, positions, lengths = self.items.windows(window_words)
        self.tables = [
            WindowTable(self.items, positions[lengths == n], n)
            for n in np.unique(lengths).tolist()
        ]

    def search(self, texts: list[bytes]) -> pa.Array:
        """Search for benchmark patterns and return one ``MATCH_TYPE`` struct per text."""
        words = Words.of(texts, SEPARATORS, lower=True)
        is_hit = np.zeros(len(words), bool)
        item_ids_by_text = [set() for _ in texts]
        for table in self.tables:
            for positions, item_positions in table.occurrences(words):
                is_hit[positions[:, None] + np.arange(table.length)] = True
                matched_ids = {
                    self.item_ids[item_idx]
                    for item_idx in self.items.text_of(item_positions)
                }
                for text_idx in set(words.text_of(positions).tolist()):
                    item_ids_by_text[text_idx] |= matched_ids
        hits = np.flatnonzero(is_hit)
        relative_positions = pa.array(
            hits - words.firsts[words.text_of(hits)], pa.int32()
        )
        hit_words = pa.ListArray.from_arrays(
            np.searchsorted(hits, words.firsts), relative_positions
        )
        item_ids = pa.array(
            [sorted(ids - {None}) for ids in item_ids_by_text], pa.list_(pa.string())
        )
        return pa.StructArray.from_arrays(
            [words.counts, hit_words, item_ids], ["n_words", "hit_words", "item_ids"]
        )


def _search_benchmark(items_df: DataFrame, window_words: int) -> Column:
    return map_texts(
        "text", BenchmarkIndex(items_df.collect(), window_words).search, MATCH_TYPE
    )


def _collect_hits_by_digest(
    docs: DataFrame, chunks: Sequence[DataFrame], window_words: int
) -> DataFrame:
    """Run one search pass per benchmark chunk and aggregate the hits by the digest of the document text."""
    pass_results = []
    for chunk in chunks:
        matches_df = docs.select(
            F.sha2("text", 256).alias("digest"),
            once(_search_benchmark(chunk, window_words)).alias("match"),
        )
        pass_results.append(
            materialize(matches_df.filter(F.size("match.hit_words") > 0).distinct())
        )
    # Each pass contributes at most one row per distinct text.
    agg_exprs = [
        F.flatten(F.collect_list(f"match.{name}")).alias(f"more_{name}")
        for name in ("hit_words", "item_ids")
    ]
    return materialize(
        reduce(DataFrame.union, pass_results).groupBy("digest").agg(*agg_exprs)
    )
