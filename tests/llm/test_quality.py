"""Test text statistics against plain Python, and robust estimates against known distributions and held-out labels."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallyfold.llm import jobs
from tallyfold.llm.quality import (
    STATISTICS,
    drop_low_quality,
    evaluate_quality,
    add_text_statistics,
)
from tallyfold.llm.robust_covariance import chi_squared_quantile, fit_estimates
from tallyfold.llm.tables import DOCUMENT_SCHEMA
from tests.llm.corpus import (
    collect_column_by_id,
    documents,
    generate_text,
    read_sample_rows,
    table,
)
from tests.support import collect_sorted_rows

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force(text: str | None) -> tuple[int, ...]:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    text = text or ""
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_statistics_match_brute_force(spark):
    texts = [
        None,
        "",
        " \n \n",
        "a b",
        "c",
        "a b",
        "c",
        "a a a a",
        "x\r\nx\nx\r\n\n\n",
        "é\u00a0😀 <|>\x1c\x0b\x00 a A a A a",
    ]
    rng = np.random.default_rng(0)
    texts += ["".join(rng.choice(list("ab  \n#é"), size)) for size in range(200)]
    actual = collect_sorted_rows(
        add_text_statistics(documents(spark, texts)), "doc_id", *BASE_METRICS
    )
    assert actual == [(doc_id, *brute_force(text)) for doc_id, text in enumerate(texts)]


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(n_words, n_repeated):
        return " ".join(
            ["again"] * n_repeated + [f"w{i}" for i in range(n_words - n_repeated)]
        )

    verdicts_df = evaluate_quality(
        add_text_statistics(
            documents(
                spark,
                [
                    make_text(49, 0),
                    make_text(50, 0),
                    make_text(50, 25),
                    make_text(50, 26),
                ],
            )
        )
    )
    expected = [
        (0, True, False, True),
        (1, False, True, False),
        (2, False, True, False),
        (3, True, False, True),
    ]
    assert (
        collect_sorted_rows(
            verdicts_df.selectExpr(
                "doc_id", "base_failed", "kept", "distance IS NULL AS unjudged"
            )
        )
        == expected
    )


def test_chi_squared_quantiles_match_reference_values():
    actual = [
        chi_squared_quantile(*args)
        for args in [(0.95, 1), (0.5, 2), (0.975, 7), (1 - 1e-8, 2)]
    ]
    assert actual == pytest.approx([3.8415, 1.3863, 16.0128, 36.8414], abs=1e-3)


def test_estimates_are_robust_to_one_third_outliers(spark, shuffled_joins):
    rng = np.random.default_rng(0)
    covariance = np.array([[400.0, 300.0], [300.0, 400.0]])
    points = np.vstack(
        [
            rng.multivariate_normal([100, -50], covariance, 8000),
            rng.normal([160, -110], 10, (4000, 2)),
        ]
    )
    rows = [("mixed", *point) for point in points.tolist()] + [
        ("constant", 3.0, 4.0)
    ] * 20
    keyed_rows = [(row_key, *row) for row_key, row in enumerate(rows)]
    vectors_df = table(
        spark, keyed_rows, "row_key long, cohort string, x double, y double"
    )
    estimates = dict(fit_estimates(vectors_df, ["x", "y"]).collect())
    whitener = np.reshape(estimates["mixed"].whitener, (2, 2))
    np.testing.assert_allclose(estimates["mixed"].center, [100, -50], atol=1)
    np.testing.assert_allclose(
        np.linalg.inv(whitener.T @ whitener), covariance, rtol=0.15
    )
    np.testing.assert_allclose(
        [*estimates["constant"].center, *estimates["constant"].whitener],
        [3, 4, 1, 0, 0, 1],
        atol=1e-9,
    )


def test_small_cohort_estimate_matches_exhaustive_search(spark):
    def estimate(subset, factor):
        return subset.mean(axis=0), factor * np.cov(subset.T, bias=True) + np.eye(2)

    rng = np.random.default_rng(1)
    points = np.vstack(
        [
            rng.normal(size=(9, 2)) @ [[30, 20], [0, 10]],
            rng.normal([90, -90], 40, (3, 2)),
        ]
    )
    # In two dimensions, the consistency factor for support fraction s is s / (s + (1 - s) ln(1 - s)).
    raw_factor, reweighted_factor = (
        s / (s + (1 - s) * np.log(1 - s)) for s in (0.5, 0.975)
    )
    candidates = (
        estimate(np.array(subset), raw_factor) for subset in combinations(points, 6)
    )
    center, covariance = min(candidates, key=lambda fit: np.linalg.det(fit[1]))
    distances = ((points - center) @ np.linalg.inv(covariance) * (points - center)).sum(
        axis=1
    )
    center, covariance = estimate(
        points[distances <= chi_squared_quantile(0.975, 2)], reweighted_factor
    )

    rows = [(row_key, "small", *point) for row_key, point in enumerate(points.tolist())]
    actual = fit_estimates(
        table(spark, rows, "row_key long, cohort string, x double, y double"),
        ["x", "y"],
    ).first()[1]
    whitener = np.reshape(actual.whitener, (2, 2))
    np.testing.assert_allclose(
        [actual.center, *np.linalg.inv(whitener.T @ whitener)],
        [center, *covariance],
        rtol=1e-4,
    )


def test_rejects_correlation_outlier_with_stable_distances_across_cohort_sizes(spark):
    def make_stats_row(source, doc_id, wordiness, formality):
        n_chars = round(5000 * np.exp(0.2 * wordiness))
        n_uppercase = round(n_chars * (0.3 + 0.15 * formality) ** 2)
        return doc_id, "en", source, 1000, n_chars, 10, 0, 0, 0, n_uppercase, 0, doc_id

    # Word length correlates with uppercase ratio. Document 0 is in range for each, but breaks the correlation.
    styles = [
        (0.7, -0.7),
        *((value, value) for value in np.random.default_rng(0).uniform(-1, 1, 49)),
    ]
    rows = [
        make_stats_row(str(size), i, *style)
        for size in (49, 50)
        for i, style in enumerate(styles[:size])
    ]
    stats_ddl = ", ".join(f"{name} long" for name in (*STATISTICS, "text_hash"))
    schema = f"doc_id long, lang string, source string, {stats_ddl}"
    verdicts = evaluate_quality(table(spark, rows, schema)).toPandas()
    assert (verdicts.kept == (verdicts.doc_id > 0)).all()
    distances = verdicts.pivot(
        index="doc_id", columns="source", values="distance"
    ).dropna()
    np.testing.assert_allclose(distances["49"], distances["50"], rtol=0.05, atol=0.3)


def test_outliers_are_detected_per_source(spark):
    def make_tabular_text(seed):
        return generate_text(seed).replace(" ", " | ")

    cases = [(generate_text(seed), "news", True) for seed in range(90)] + [
        (make_tabular_text(seed), "tables", True) for seed in range(60)
    ]
    cases += [(make_tabular_text(100), "news", False)] * 200 + [
        (generate_text(101), "tables", False),
        (generate_text(102).upper(), "news", False),
    ]
    cases += [(generate_text(103), None, True), (make_tabular_text(104), None, False)]
    docs_df = table(
        spark,
        [(i, text, "en", source, 0) for i, (text, source, _) in enumerate(cases)],
        DOCUMENT_SCHEMA,
    )
    assert collect_column_by_id(
        evaluate_quality(add_text_statistics(docs_df)), "kept"
    ) == [kept for _, _, kept in cases]


def test_duplicate_lines_alone_cause_rejection_only_at_extreme_ratios(spark):
    # Synthetic data: ten lines of prose, padded until a third and nine tenths of all lines are duplicates.
    def make_padded_text(seed, n_repeats):
        words = generate_text(seed, 600).split()
        lines = [
            " ".join(words[start : start + 60]) for start in range(0, len(words), 60)
        ]
        return "\n".join(lines + ["beci"] * (n_repeats + 1))

    texts = [make_padded_text(seed, 0) for seed in range(80)] + [
        make_padded_text(80, 6),
        make_padded_text(81, 99),
    ]
    actual = collect_sorted_rows(
        evaluate_quality(add_text_statistics(documents(spark, texts))),
        "doc_id",
        "base_failed",
        "kept",
    )
    assert actual == [(doc_id, False, doc_id != 81) for doc_id in range(82)]


def test_drop_low_quality_applies_verdicts_without_recomputing_statistics(
    spark, shuffled_joins
):
    noisy_text = generate_text(99).replace(" ", "### ")
    texts = [
        *(generate_text(seed, 100 + seed) for seed in range(40)),
        None,
        "",
        *[noisy_text] * 20,
    ]
    rows = [(doc_id, text, "en", None, "mine") for doc_id, text in enumerate(texts)]
    filtered_df = drop_low_quality(
        table(
            spark,
            rows,
            "doc_id long, text string, lang string, source string, digest string",
        )
    )
    assert collect_sorted_rows(filtered_df) == rows[:40]
    assert (
        "EvalPython" not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_sample_verdicts_agree_with_held_out_labels(spark, data_dir):
    results_by_id = {
        row.doc_id: row for row in jobs.quality_verdicts(spark, data_dir).collect()
    }
    for row in read_sample_rows(data_dir, "documents"):
        assert tuple(
            results_by_id[row["doc_id"]][name] for name in BASE_METRICS
        ) == brute_force(row["text"])
    labels = [
        row
        for row in read_sample_rows(data_dir, "labels")
        if not results_by_id[row["doc_id"]].base_failed
    ]
    confusion = Counter(
        (row["quality"], results_by_id[row["doc_id"]].kept) for row in labels
    )
    assert (
        confusion[0, False] > 20 * confusion[0, True]
        and confusion[1, True] > 200 * confusion[1, False]
    )
