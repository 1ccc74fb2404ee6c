"""Exact substring deduplication (Lee et al., 2022): remove long repeated word sequences using FM-indexes.

Querying every shard's index with every document would be quadratic. Instead, passages are sharded by anchor, so all
occurrences of a window land in the same shard and each passage queries only that shard's index. Matching statistics
give the length of the longest repeated sequence at each position, and matches at least one window long are reported.
Passages whose anchor occurs only once cannot match and are filtered out before the shuffle.

Identical passages are shuffled once, with a count. If an anchor still has too many passages, as in boilerplate lines,
they are repartitioned by individual window. This keeps duplicates from skewing shard sizes without missing any match.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.arrays import once
from tallyfold.llm.anchors import AnchoredWindows
from tallyfold.llm.columns import isolate_columns, null_to_empty, restore_columns
from tallyfold.llm.fm_index import SEPARATOR, FMIndex
from tallyfold.llm.words import Words, map_texts, iter_text_slices
from tallyfold.operators.core.groups import (
    repartition_for_compute,
    max_group_rows,
    shuffle_partitions,
)
from tallyfold.operators.core.joins import find_hot_keys, join_salted, lookup
from tallyfold.workspace import freeing_shuffles, materialize, release_scratch_tables

# Building an index needs memory of about 40 times the size of its passages.
SHARD_BYTES = 2 * 2**20
# Skew limits: maximum distinct passages per anchor in a shard, and maximum rows per join key in a task.
PASSAGES_PER_ANCHOR, ROWS_PER_KEY = 512, 1024


def remove_repeated_substrings(docs: DataFrame, window_words: int = 35) -> DataFrame:
    """Remove from each ``text`` every window of ``window_words`` words that is repeated within or across documents.

    Words are split on ASCII whitespace and compared exactly. Repeats are detected on the original input, and all
    occurrences are removed, including the first. Adds ``n_words``, ``n_removed``, ``removed`` (zero-based word spans
    [``start``, ``end``), merged if overlapping or adjacent) and ``kept_text`` (remaining words joined by single spaces).

    Null text is treated as empty. Texts shorter than a window keep all words, and long texts are not truncated.
    Duplicate rows count as repeats, so each copy loses its words. No id is needed. Empty input produces empty output.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    df = isolate_columns(docs, "text").withColumn(
        "text", null_to_empty("text").cast("binary")
    )
    with freeing_shuffles(docs.sparkSession):
        texts = df.select("text", F.lit(1).cast("long").alias("copies"))
        spans = _find_repeated_spans(texts, window_words, math.ceil(window_words / 3))
    df = _salted_shuffle_join(
        df.withColumn("key", _digest("text")), spans, "key", "left"
    )
    df = df.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("start", "end")}
    )
    df = df.withColumn("cut", once(_remove_spans("text", "start", "end")))
    df = df.select("*", "cut.*", F.arrays_zip("start", "end").alias("removed"))
    df = df.withColumn("kept_text", F.col("kept").cast("string"))
    return restore_columns(df, docs, "n_words", "n_removed", "removed", "kept_text")


def _find_repeated_spans(
    texts: DataFrame, window_words: int, anchor_words: int
) -> DataFrame:
    """Return ``key`` and span ``start``/``end`` arrays for each text with repeats. Rows are weighted by ``copies``."""
    passages = _find_candidate_passages(texts, window_words, anchor_words)
    distinct = materialize(
        passages.groupBy("anchor", "text").agg(F.sum("copies").alias("copies"))
    )
    max_passages = min(PASSAGES_PER_ANCHOR, max_group_rows(texts.sparkSession))
    hot_anchors = materialize(
        distinct.groupBy("anchor")
        .count()
        .filter(F.col("count") > max_passages)
        .select("anchor")
    )
    if anchor_words == window_words or hot_anchors.isEmpty():
        matches = materialize(_find_passage_matches(distinct, window_words))
    else:
        hot_matches = _find_repeated_spans(
            lookup(distinct, hot_anchors, ["anchor"], "left_semi"),
            window_words,
            window_words,
        )
        matches = materialize(
            _find_passage_matches(
                lookup(distinct, hot_anchors, ["anchor"], "left_anti"), window_words
            ).union(hot_matches)
        )
        release_scratch_tables(hot_matches)

    offsets = passages.select(
        F.col("key").alias("owner"),
        F.col("start").alias("offset"),
        _digest("text").alias("key"),
    )
    relative_spans = _salted_shuffle_join(offsets, matches, "key").select(
        "owner", "offset", F.inline(F.arrays_zip("start", "end"))
    )
    spans = materialize(
        _merge_spans(
            relative_spans.selectExpr(
                "owner AS key", "offset + start AS start", "offset + end AS end"
            )
        )
    )
    release_scratch_tables(passages, distinct, hot_anchors, matches)
    return spans


def _find_candidate_passages(
    texts: DataFrame, window_words: int, anchor_words: int
) -> DataFrame:
    """Materialize passages whose ``anchor`` is repeated, with their source text's ``key`` and their ``start`` offset."""

    def compute_anchors(text_slice: list[bytes]) -> pa.Array:
        return AnchoredWindows(text_slice, window_words, anchor_words).anchors_by_text()

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_deduplicate_batch, batches):
            for text_slice in iter_text_slices(batch["text"]):
                slice_rows, batch = batch[: len(text_slice)], batch[len(text_slice) :]
                columns = AnchoredWindows(
                    text_slice, window_words, anchor_words
                ).passages(slice_rows["anchors"].flatten().to_numpy())
                text_indices = columns.pop("owner")
                yield pa.record_batch(
                    {
                        name: slice_rows[name].take(text_indices)
                        for name in ("key", "copies")
                    }
                    | columns
                )

    # The hash is only a join key between a text and its anchors. A collision just adds extra anchors, which is harmless.
    texts = texts.select("text", "copies", F.xxhash64("text").alias("hash"))
    anchored = texts.withColumn(
        "anchors", map_texts("text", compute_anchors, "array<long>")
    )
    anchored = materialize(
        anchored.groupBy("hash", "anchors").agg(F.sum("copies").alias("copies"))
    )
    occurrences = anchored.select(
        "hash", "copies", F.explode("anchors").alias("anchor")
    )
    repeated = materialize(
        occurrences.groupBy("anchor")
        .agg(F.sum("copies").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    candidate_anchors = _salted_shuffle_join(
        occurrences.drop("copies"), repeated, "anchor", "left_semi"
    )
    candidate_anchors = materialize(
        candidate_anchors.groupBy("hash").agg(F.collect_set("anchor").alias("anchors"))
    )
    candidates = _salted_shuffle_join(texts, candidate_anchors, "hash").withColumn(
        "key", _digest("text")
    )
    passages = materialize(
        candidates.mapInArrow(
            extract_passages,
            "key binary, copies long, start long, anchor long, text binary",
        )
    )
    release_scratch_tables(anchored, repeated, candidate_anchors)
    return passages


def _deduplicate_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate a batch by ``key``, summing ``copies``."""
    key_ids = rows["key"].dictionary_encode().indices.to_numpy()
    copies = np.bincount(key_ids, rows["copies"].to_numpy()).astype(np.int64)
    return (
        rows.drop_columns("copies")
        .take(np.unique(key_ids, return_index=True)[1])
        .append_column("copies", copies)
    )


def _find_passage_matches(passages: DataFrame, window_words: int) -> DataFrame:
    """Return ``start`` and ``end`` arrays of matches at least one window long, per distinct passage ``key``."""

    def search_shard(shard: pa.Table) -> pa.Table:
        words = Words.of(shard["text"].to_pylist())
        word_ids = np.insert(
            words.spellings().indices.to_numpy() + 1, words.firsts[1:], SEPARATOR
        )
        # Every passage matches itself, so a repeat needs two occurrences. Indexing more than two copies is unnecessary.
        second_copies = word_ids[
            (shard["copies"].to_numpy() > 1).repeat(words.counts + 1)
        ]
        lengths = FMIndex(np.append(word_ids, second_copies)).matching_statistics(
            word_ids, min_count=2
        )
        positions = np.flatnonzero(
            (lengths >= window_words) & (lengths >= np.roll(lengths, 1))
        )
        passage_starts = words.firsts + np.arange(len(words.firsts))
        passage_indices = passage_starts.searchsorted(positions, "right") - 1
        starts = positions - passage_starts[passage_indices]
        offsets = positions.searchsorted(passage_starts)
        spans = [
            pa.ListArray.from_arrays(offsets, bounds)
            for bounds in (starts, starts + lengths[positions])
        ]
        return pa.table([shard["key"], *spans], ["key", "start", "end"]).take(
            np.unique(passage_indices)
        )

    n_bytes = passages.agg(F.sum(F.length("text"))).first()[0] or 0
    n_shards = max(
        math.ceil(n_bytes / SHARD_BYTES), shuffle_partitions(passages.sparkSession)
    )
    partitioned = repartition_for_compute(
        passages.select(F.pmod("anchor", n_shards).alias("shard"), "text", "copies"),
        "shard",
    )
    shards = partitioned.withColumn("key", _digest("text")).groupBy("shard")
    return shards.applyInArrow(
        search_shard, "key binary, start array<long>, end array<long>"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each key's spans into sorted start and end arrays. A new span begins where a start exceeds the previous end."""
    collected = spans.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    return collected.selectExpr(
        "key", "sort_array(spans.start) AS starts", "sort_array(spans.end) AS ends"
    ).selectExpr(
        "key",
        "filter(starts, (start, i) -> coalesce(start > get(ends, i - 1), true)) AS start",
        "filter(ends, (end, i) -> coalesce(get(starts, i + 1) > end, true)) AS end",
    )


def _remove_spans(text_col: str, starts_col: str, ends_col: str) -> Column:
    def remove_from_text(text: bytes, starts: list[int], ends: list[int]) -> dict:
        words = text.split()
        segments = [
            words[start:end]
            for start, end in zip([0, *ends], [*starts, len(words)])
            if start < end
        ]
        kept_text = b" ".join(map(b" ".join, segments))
        return {
            "n_words": len(words),
            "n_removed": len(words) - sum(map(len, segments)),
            "kept": kept_text,
        }

    @F.arrow_udf("struct<n_words: long, n_removed: long, kept: binary>")
    def remove_spans_udf(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        return pa.array(
            map(
                remove_from_text,
                (text.as_py() for text in texts),
                starts.to_pylist(),
                ends.to_pylist(),
            )
        )

    return remove_spans_udf(text_col, starts_col, ends_col)


def _salted_shuffle_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join with salted hot keys. Always uses a shuffle join because both sides grow with the corpus."""
    return join_salted(
        rows, lookup_df, [key], find_hot_keys(rows, [key], ROWS_PER_KEY), how
    )


def _digest(text_col: str) -> Column:
    return F.unhex(F.sha2(text_col, 256))
