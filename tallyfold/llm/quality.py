"""Filter out documents whose text statistics are multivariate outliers for their language and source.

Fixed thresholds do not generalize across languages and sources. Instead, the baseline is estimated robustly from the
corpus, so low-quality documents neither shift its center nor inflate its variance, even at nearly half of a source.
"""

import string
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.arrays import once
from tallyfold.llm.columns import isolate_columns, restore_columns
from tallyfold.llm.robust_covariance import (
    chi_squared_quantile,
    fit_estimates,
    squared_mahalanobis_sql,
)
from tallyfold.llm.words import Words, map_texts
from tallyfold.operators.core.exclusion import anti_join
from tallyfold.operators.core.joins import lookup
from tallyfold.workspace import materialize, materialize_step, release_scratch_tables

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
COUNTED_BYTES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": b"0123456789",
}
UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
STATISTICS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *COUNTED_BYTES,
)
# Each feature's expression, transformed to be roughly normal, and its standard deviation floor. The first three vary
# in any prose, so the fit sets their scale and the floor only keeps the covariance invertible. The rest are exactly 0
# in most documents, so a robust fit cannot estimate their scale; their floors are levels that are normal in any source.
FEATURES = {
    "length": ("ln(n_words)", 0.1),
    "word_length": ("ln(word_chars / n_words)", 0.005),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.01),
    "symbols": ("sqrt(n_symbols / n_words)", 0.06),
    "digits": ("sqrt(n_digits / word_chars)", 0.1),
    # In a cohort without duplicate lines, a ratio of 90% is an outlier on its own, while a third is well within bounds.
    "repeated_lines": ("sqrt(n_dup_lines / n_lines)", 0.12),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.2),
}
# Averages over short texts have more sampling noise: at 200 words, assume twice the variance of a long text.
NOISE_SCALES = dict.fromkeys(["word_length", "capitals"], "sqrt(1 + 200 / n_words)")
# Grouping keys of the cohorts used for scoring, most specific first, and the cohort size that gets a weight of 0.5.
COHORTS = (("lang", "source"), ("lang",), ())
HALF_WEIGHT_DOCS = 15


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns, computed over the full ``text`` tokenized on ASCII whitespace.

    ``word_chars`` counts code points. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an
    earlier line. ``n_repeat_words`` counts the words covered by any trigram that occurs more than once. All are 0 for
    null or empty text. Also adds ``text_hash``, to identify duplicates after the text has been dropped.
    """
    counts = map_texts(
        "text", _count, f"struct<{', '.join(f'{name}: bigint' for name in STATISTICS)}>"
    )
    df = (
        isolate_columns(docs, "text")
        .withColumn("text_hash", F.xxhash64("text"))
        .withColumn("counts", once(counts))
    )
    return restore_columns(df.select("*", "counts.*"), docs, *STATISTICS, "text_hash")


def evaluate_quality(statistics: DataFrame, tail: float = 1e-8) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to ``add_text_statistics`` output with ``lang`` and ``source``.

    A document fails the base rules if it has fewer than 50 words (including null or empty text) or if over half of its
    words are in repeated trigrams. The rest are used for fitting and get a Mahalanobis ``distance`` from the minimum
    covariance determinant estimate for their language and source. They are kept unless the tail probability of that
    distance, assuming normally distributed data, is below ``tail``.

    Estimates from small cohorts are noisy, so their weight grows smoothly with size: 50% at 15 documents and 98% at
    100. Distances are blended on a log scale. The remaining weight goes, by the same rule, to the language-level
    distance, then to the corpus-level distance, and finally to the distance expected of a typical document.

    Identical texts within a source are deduplicated before fitting so they cannot bias the estimate, and all get the
    same result. A null language or source forms its own group. The input is read twice and may be empty.
    """
    feature_names = list(FEATURES)
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    scaled_features = {
        name: F.when(~base_failed, F.expr(formula) / min_std)
        for name, (formula, min_std) in FEATURES.items()
    }
    df = isolate_columns(statistics, *COHORTS[0], *STATISTICS, "text_hash").withColumns(
        {"base_failed": base_failed, **scaled_features}
    )

    row_key = F.xxhash64("text_hash", *COHORTS[0]).alias("row_key")
    vectors = materialize(
        df.filter("NOT base_failed")
        .select(*COHORTS[0], row_key, *feature_names)
        .distinct()
    )
    df = lookup(df, _cohort_estimates_by_source(vectors), COHORTS[0], "left")
    release_scratch_tables(vectors)
    log_distance_sql = f"log1p({squared_mahalanobis_sql('judge.estimate', feature_names, NOISE_SCALES)})"
    blend_sql = (
        f"(wider, judge) -> judge.say * {log_distance_sql} + (1 - judge.say) * wider"
    )
    blended = F.expr(
        f"aggregate(reverse(judges), log1p({len(feature_names)}), {blend_sql})"
    )
    df = df.withColumn("distance", once(F.when(~base_failed, F.sqrt(F.expm1(blended)))))
    is_inlier = F.col("distance") ** 2 <= chi_squared_quantile(
        1 - tail, len(feature_names)
    )
    return restore_columns(
        df.withColumn("kept", ~base_failed & is_inlier),
        statistics,
        "base_failed",
        "distance",
        "kept",
    )


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, with all their original columns.

    Statistics are computed once per text and materialized without the text, using its SHA-256 digest as a join key.
    """
    join_keys = [*COHORTS[0], "digest"]
    df = isolate_columns(docs, "text", *COHORTS[0]).withColumn(
        "digest", once(F.unhex(F.sha2("text", 256)))
    )

    def find_rejected_keys() -> DataFrame:
        statistics = materialize(
            add_text_statistics(df.select("text", *join_keys)).drop("text")
        )
        return (
            evaluate_quality(statistics, **options)
            .filter("NOT kept")
            .select(*join_keys)
            .distinct()
        )

    return restore_columns(
        anti_join(df, materialize_step(find_rejected_keys), join_keys), docs
    )


def _cohort_estimates_by_source(vectors: DataFrame) -> DataFrame:
    """Return the cohort estimates per language and source, weighted (``say``) by how many documents each level adds."""
    cohorts = F.array(*map(_cohort_key, COHORTS))
    estimates = fit_estimates(
        vectors.select(F.explode(cohorts).alias("cohort"), "row_key", *FEATURES),
        list(FEATURES),
    )
    sources = (
        vectors.groupBy(*COHORTS[0])
        .count()
        .select("*", F.posexplode(cohorts).alias("level", "cohort"))
    )
    estimates_with_size = materialize(
        estimates.join(
            sources.groupBy("cohort").agg(F.sum("count").alias("size")), "cohort"
        )
    )
    n_added = F.col("size") - F.lag("size", 1, 0).over(
        Window.partitionBy(*COHORTS[0]).orderBy("level")
    )
    weighted_estimates = lookup(sources, estimates_with_size, ["cohort"]).withColumn(
        "say", n_added**2 / (n_added**2 + HALF_WEIGHT_DOCS**2)
    )
    estimates_by_level = F.sort_array(
        F.collect_list(F.struct("level", "say", "estimate"))
    ).alias("judges")
    return materialize(weighted_estimates.groupBy(*COHORTS[0]).agg(estimates_by_level))


def _cohort_key(keys: tuple[str, ...]) -> Column:
    return F.to_json(
        F.array(*[F.col(key).cast("string") for key in keys]).cast("array<string>")
    )


def _count(texts: list[bytes]) -> pa.Array:
    words = Words.of(texts)
    text_offsets = words.starts[words.firsts].tolist()

    def count_bytes(byte_values: bytes) -> np.ndarray:
        flags = words.data.translate(bytes(byte in byte_values for byte in range(256)))
        return np.array(
            [
                flags.count(1, start, end)
                for start, end in zip(text_offsets, text_offsets[1:])
            ],
            np.int64,
        )

    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    columns = [
        words.counts,
        np.diff(text_offsets) - words.counts - count_bytes(UTF8_CONTINUATIONS),
        [len(lines) for lines in lines_per_text],
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        _count_repeated_words(words),
        *map(count_bytes, COUNTED_BYTES.values()),
    ]
    return pa.StructArray.from_arrays(
        [pa.array(column, pa.int64()) for column in columns], STATISTICS
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that belong to a trigram repeated within that text."""

    def encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            pa.array(left.astype(np.int64) * len(words) + right)
            .dictionary_encode()
            .indices.to_numpy()
        )

    vocab_ids = words.spellings().indices.to_numpy()
    text_indices = np.repeat(np.arange(len(words.counts)), words.counts)
    # Token ids are scoped to their text, so a trigram that crosses a text boundary never repeats.
    token_ids = encode_pairs(text_indices, vocab_ids)
    trigram_ids = reduce(encode_pairs, (token_ids[:-2], token_ids[1:-1], token_ids[2:]))
    is_repeated = np.zeros(len(words), bool)
    is_repeated[
        np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)[:, None]
        + np.arange(3)
    ] = True
    return np.bincount(text_indices[is_repeated], minlength=len(words.counts))
