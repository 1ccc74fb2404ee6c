"""Test distributed training of item embeddings against dense NumPy references."""

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallyfold.catalogue import get_job_sql
from tallyfold.operators.learning.embeddings import item2vec, skip_gram_examples
from tallyfold.operators.learning.factorization import (
    BIAS_RIDGE_SHARE,
    Factorization,
    PairTiles,
    factorize,
    logistic_deviance,
    squared_error,
)
from tallyfold.plans.shop import baskets
from tests.support import query

N_ITEMS = 30
SETTINGS = Factorization(3, squared_error, ridge=0.01, max_passes=8)


@pytest.fixture(scope="module")
def pairs():
    """Sample about half of all item pairs, with targets from rank-2 factors. Item 0 is paired with every other item."""
    rng = np.random.default_rng(0)
    latent_factors = rng.normal(size=(N_ITEMS, 2))
    item_ids, other_ids = np.nonzero(
        np.triu(
            (rng.random((N_ITEMS, N_ITEMS)) < 0.5) | (np.arange(N_ITEMS) == 0)[:, None],
            1,
        )
    )
    targets = (latent_factors[item_ids] * latent_factors[other_ids]).sum(axis=1) + 1
    return pd.DataFrame(
        {
            "id": item_ids,
            "other": other_ids,
            "weight": rng.uniform(0.1, 1, len(item_ids)),
            "target": targets,
        }
    )


def test_single_pass_matches_dense_weighted_least_squares(spark, pairs, either_way):
    tiles = PairTiles(spark.createDataFrame(pa.table(pairs)), SETTINGS)
    actual = tiles.solve(tiles.start()).toPandas().sort_values("id")
    factors = np.stack(actual.factors)
    symmetric_pairs = pd.concat(
        [pairs, pairs.rename(columns={"id": "other", "other": "id"})]
    )
    for row, (item_id, item_pairs) in zip(
        actual.itertuples(), symmetric_pairs.groupby("id"), strict=True
    ):
        sqrt_weights = np.sqrt(item_pairs.weight.to_numpy())
        design_matrix = np.column_stack(
            [factors[item_pairs.other, :3], np.ones(len(item_pairs))]
        )
        targets = item_pairs.target.to_numpy() - factors[item_pairs.other, 3]
        penalty = np.diag(
            np.sqrt(
                SETTINGS.ridge
                * item_pairs.weight.sum()
                * np.array([1, 1, 1, BIAS_RIDGE_SHARE])
            )
        )
        expected = np.linalg.lstsq(
            np.vstack([design_matrix * sqrt_weights[:, None], penalty]),
            np.append(targets * sqrt_weights, np.zeros(4)),
        )[0]
        np.testing.assert_allclose(row.solved, expected, atol=1e-10)
        assert row.n_partners == len(item_pairs)
        assert row.loss == pytest.approx(
            item_pairs.weight @ (design_matrix @ factors[item_id] - targets) ** 2
        )


def test_loss_decreases_monotonically_and_model_is_independent_of_partitioning(
    spark, pairs, caplog
):
    caplog.set_level("INFO", "tallyfold")
    model = (
        factorize(spark.createDataFrame(pa.table(pairs)), SETTINGS)
        .toPandas()
        .sort_values("id")
    )
    loss_history = [
        float(value) for value in re.findall(r"come to (\S+)\.\n", caplog.text)
    ]
    assert len(loss_history) > 3 and loss_history == sorted(loss_history, reverse=True)
    assert model.loss.sum() / 2 < 0.02 * pairs.weight @ (pairs.target - 1) ** 2

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    refitted_model = (
        factorize(session.createDataFrame(pa.table(pairs[::-1])), SETTINGS)
        .toPandas()
        .sort_values("id")
    )
    np.testing.assert_allclose(
        np.stack(refitted_model.vector), np.stack(model.vector), atol=1e-12
    )


def test_logistic_deviance_is_zero_at_target_and_derivatives_match_finite_differences():
    scores = np.array([-3.0, 0.0, np.log(3), 30.0])
    targets = np.array([0, 1, 0.75, 0.5])
    (loss_minus, gradient_minus, _), (loss_plus, gradient_plus, _) = (
        logistic_deviance(scores + h, targets) for h in (-1e-5, 1e-5)
    )
    loss, gradient, hessian = logistic_deviance(scores, targets)
    assert loss[2] == pytest.approx(0) and (loss[[0, 1, 3]] > 0).all()
    finite_differences = (
        np.array([loss_plus - loss_minus, gradient_plus - gradient_minus]) / 2e-5
    )
    np.testing.assert_allclose(finite_differences, [gradient, hessian], atol=1e-8)


def test_negative_sampling_is_exact_for_observed_pairs_and_unbiased_for_unobserved(
    spark,
):
    n_lines = np.array([1000, 10, 300, 80])
    context_pairs = [(0, 1, 7), (1, 2, 2), (2, 3, 40)]
    products_df = spark.createDataFrame(pa.table({"id": range(4), "n_lines": n_lines}))
    pair_counts_df = spark.createDataFrame(
        context_pairs, "id long, other long, n_pairs long"
    )
    examples = skip_gram_examples(
        pair_counts_df, products_df, negatives=5, draws=20_000
    ).collect()

    positive_counts = np.zeros((4, 4))
    for i, j, count in context_pairs:
        positive_counts[i, j] = positive_counts[j, i] = count
    negative_counts = 5 * np.outer(
        positive_counts.sum(axis=1), n_lines**0.75 / (n_lines**0.75).sum()
    )
    assert len(examples) == 6
    for i, j, weight, target in examples:
        assert weight * target == pytest.approx(positive_counts[i, j])
        assert weight * (1 - target) == pytest.approx(
            (negative_counts[i, j] + negative_counts[j, i]) / 2, rel=0.1
        )


def test_item2vec_respects_window_and_returns_zero_vectors_without_context(spark):
    def get_nonzero_vector_flags(distance):
        filler_products = [f"{30_000 + i}" for i in range(distance - 1)]
        lines = [("1", product) for product in ["10000", *filler_products, "20000"]] + [
            ("2", "10000"),
            ("3", "20000"),
        ]
        numbered_lines = [(line_no, *line) for line_no, line in enumerate(lines)]
        log_df = spark.createDataFrame(
            numbered_lines, "line_no long, order_id string, product_id string"
        )
        vectors_df = item2vec(
            log_df.selectExpr("*", "1 AS quantity", "1 AS total"),
            dim=2,
            min_lines=2,
            max_passes=1,
        )
        return [any(row.vector) for row in vectors_df.collect()]

    assert get_nonzero_vector_flags(541) == [True, True] and get_nonzero_vector_flags(
        542
    ) == [False, False]


def test_exported_model_reports_correct_loss_and_supports_similarity_search(
    spark, tiny_dir, tmp_path
):
    exported_df = baskets.co_occurrence_model_export(
        spark, tiny_dir, output_dir=str(tmp_path)
    )
    model = exported_df.toPandas().set_index("product")
    vectors = pd.DataFrame(
        [np.array(text.split(" "), float) for text in model.vector], model.index
    )
    pairs = query(get_job_sql("weighted_co_occurrence"), tiny_dir)
    product_columns = [pairs.product_a, pairs.product_b]
    scores = np.prod(
        [vectors.loc[products] for products in product_columns], axis=0
    ).sum(axis=1)
    scores += sum(model.bias[products].to_numpy() for products in product_columns)
    loss_weights = np.minimum(1, pairs.weight / 100) ** 0.75
    targets = np.log(pairs.weight)
    losses = pd.Series(np.tile(loss_weights * (scores - targets) ** 2, 2)).groupby(
        np.concatenate(product_columns)
    )
    assert (
        vectors.shape[1] == 128
        and model.n_partners.to_dict() == losses.size().to_dict()
    )
    np.testing.assert_allclose(model.loss, losses.sum()[model.index], atol=1e-9)
    assert (
        model.loss.sum() / 2
        < loss_weights @ (targets - np.average(targets, weights=loss_weights)) ** 2 / 8
    )

    product = model.n_partners.idxmax()
    unit_vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
    actual = (
        baskets.similar_products(spark, str(tmp_path / "vectors"), product)
        .toPandas()
        .sort_values("rank")
    )
    assert list(actual.neighbour) == list(
        (unit_vectors @ unit_vectors.loc[product]).drop(product).nlargest(20).index
    )
