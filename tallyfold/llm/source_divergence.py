"""Term distribution divergence between the sources of a language, and each source's most distinctive terms.

Distributions are compared by triangular discrimination, the sum of ``(p - q) ** 2 / (p + q)``. Probabilities are
smoothed and stored as integer parts per billion, so results are exact and reproducible on any cluster.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.llm.columns import null_to_empty
from tallyfold.llm.vocabulary import Vocabulary
from tallyfold.operators.core.groups import repartition_for_compute
from tallyfold.operators.core.joins import lookup
from tallyfold.operators.core.ranking import top_k
from tallyfold.workspace import materialize

SCALE, SMOOTHING = 1_000_000_000, 2
GROUP_KEYS = ["lang", "source"]
# Approximate sources per tile and terms per block. Each task compares two tiles over one block.
TILE_SOURCES, BLOCK_TERMS = 64, 2048


def audit_sources(
    docs: DataFrame, min_docs: int = 10, top_terms: int = 10
) -> DataFrame:
    """Compare the sources within each ``lang``, using terms that occur in at least ``min_docs`` of its rows.

    Returns ``lang, source, part, item, value, rank``. Rows with part ``pair`` list every other source in the language
    and the discrimination over its vocabulary, or 0 if that is empty. Rows with part ``term`` list the ``top_terms``
    most overrepresented in the source relative to its language, scored by their contribution to the discrimination.
    Ranks start at 1 and are ordered by descending value, with ties broken by ascending item in UTF-8 byte order.

    Null texts, languages and sources are treated as empty strings. Texts are not truncated, and sources with no terms
    are included. Duplicate rows count each time, other columns are ignored, and empty input produces empty output.
    """
    vocabulary = Vocabulary.build(docs, min_docs)
    counts = materialize(vocabulary.count(docs))
    zero_counts = docs.select(
        *[null_to_empty(name).alias(name) for name in GROUP_KEYS],
        F.lit(0).alias("count"),
    )
    sources = (
        zero_counts.union(counts.drop("ordinal"))
        .groupBy(*GROUP_KEYS)
        .agg(F.sum("count").alias("total"))
    )
    sources = lookup(sources, vocabulary.sizes, ["lang"], "left").fillna(0, ["n_terms"])
    # Window partitions are small relative to the output: one row per source rather than per source pair.
    lang_window = Window.partitionBy("lang")
    lang_stats = {
        "lang_total": F.sum("total").over(lang_window),
        "n_sources": F.count("*").over(lang_window),
    }
    sources = materialize(sources.withColumns(lang_stats))
    term_probs = lookup(counts, sources, GROUP_KEYS).withColumn(
        "p", _smoothed_probability_ppb("count", "total")
    )

    terms = materialize(_top_distinctive_terms(term_probs, top_terms))
    terms = lookup(
        terms, materialize(vocabulary.spell(terms)), ["ordinal"]
    ).withColumnRenamed("term", "item")
    parts = {"pair": _rank_source_pairs(sources, term_probs), "term": terms}
    results = [
        df.select(*GROUP_KEYS, F.lit(part).alias("part"), "item", "value", "rank")
        for part, df in parts.items()
    ]
    return results[0].union(results[1])


def _smoothed_probability_ppb(count: str, total: str) -> Column:
    """Return a smoothed probability in parts per billion, using decimals to avoid 64-bit overflow on large corpora."""
    smoothed_total = f"greatest({total} + {SMOOTHING} * n_terms, 1)"
    return F.expr(
        f"1 + CAST({count} + {SMOOTHING} AS DECIMAL(19)) * {SCALE} div {smoothed_total}"
    )


def _top_distinctive_terms(term_probs: DataFrame, count: int) -> DataFrame:
    """Return each source's most overrepresented terms. An ordinal is language-specific, with at most one row per source."""
    with_lang_counts = term_probs.withColumn(
        "lang_count", F.sum("count").over(Window.partitionBy("ordinal"))
    )
    overrepresented = with_lang_counts.withColumn(
        "q", _smoothed_probability_ppb("lang_count", "lang_total")
    ).filter("p > q")
    scored = overrepresented.selectExpr(
        *GROUP_KEYS, "ordinal", "(p - q) * (p - q) div (p + q) AS value"
    )
    return top_k(scored, "value", count, "ordinal", by=GROUP_KEYS)


def _rank_source_pairs(sources: DataFrame, term_probs: DataFrame) -> DataFrame:
    """Rank the source pairs in each language by triangular discrimination, summed over term blocks."""
    n_blocks = F.expr(f"n_terms div {BLOCK_TERMS} + 1")
    n_tiles = F.ceil(F.col("n_sources") / TILE_SOURCES)
    observed = term_probs.groupBy(
        *GROUP_KEYS, (F.col("ordinal") % n_blocks).alias("block")
    )
    observed = observed.agg(F.collect_list(F.struct("ordinal", "p")).alias("used"))
    blocks = sources.withColumn("block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
    blocks = blocks.join(observed, [*GROUP_KEYS, "block"], "left").withColumn(
        "unused", _smoothed_probability_ppb("0", "total")
    )
    tiled = blocks.withColumn("tile", F.pmod(F.xxhash64("source"), n_tiles))
    tiled = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
    tiled = tiled.withColumns(
        {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
    )

    partition_keys = ["lang", "block", "low", "high"]
    tile_pairs = repartition_for_compute(tiled, *partition_keys).groupBy(
        *partition_keys
    )
    partial_sums = tile_pairs.applyInArrow(
        _compare_block, "lang string, source string, item string, value long"
    )
    pairs = partial_sums.groupBy(*GROUP_KEYS, "item").agg(F.sum("value").alias("value"))
    return pairs.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy(*GROUP_KEYS).orderBy(F.desc("value"), "item")
        ),
    )


def _compare_block(rows: pa.Table) -> pa.Table:
    """Compute one term block's partial discrimination for source pairs across two tiles or within a single tile.

    Block 0 adds a baseline that treats every term as absent from both sources. Each block corrects for observed terms.
    """

    def term_divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    [metadata] = rows.select(["block", "low", "high", "n_terms"])[:1].to_pylist()
    observed = rows["used"].combine_chunks()
    default_probs = rows["unused"].to_numpy()
    tiles = rows["tile"].to_numpy()
    ordinals, observed_probs = (
        column.to_numpy() for column in observed.flatten().flatten()
    )
    unique_terms, term_indices = np.unique(ordinals, return_inverse=True)
    probs = np.repeat(default_probs[:, None], len(unique_terms), axis=1)
    probs[observed.value_parent_indices().to_numpy(), term_indices] = observed_probs

    pair_mask = np.triu(
        (tiles[:, None] != tiles) | (metadata["low"] == metadata["high"]), 1
    )
    sums = (
        pair_mask
        * term_divergence(default_probs[:, None], default_probs)
        * (metadata["n_terms"] * (metadata["block"] == 0) - len(unique_terms))
    )
    for i, row_mask in enumerate(pair_mask):
        sums[i, row_mask] += term_divergence(probs[i], probs[row_mask]).sum(axis=1)
    left, right = np.nonzero(pair_mask | pair_mask.T)
    keys = {
        "lang": rows["lang"].take(left),
        "source": rows["source"].take(left),
        "item": rows["source"].take(right),
    }
    return pa.table(keys | {"value": (sums + sums.T)[left, right]})
