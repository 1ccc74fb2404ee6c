"""Tests for model training jobs, covering held-out accuracy, brute-force comparisons and output structure."""

import functools
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallyfold.operators.evaluation.ensembles import fit_ensemble_weights
from tallyfold.operators.purchases.periods import Period
from tallyfold.plans.abuse import detection
from tallyfold.plans.photos import retrieval
from tallyfold.plans.shop import baskets, products
from tallyfold.sources.tables import read_table
from tests.support import pairwise_auc, query

PERIODS = (Period("m", 3, 0), Period("m", 22, 0))


@pytest.fixture(scope="module")
def november(data_dir):
    """Return the training customers with their labels and historical spend as a baseline score."""
    sql = """-- uses: customer_activity
        SELECT customer_id, label AS truth, sum_m::DOUBLE AS baseline, total::DOUBLE AS total
        FROM customer_activity WHERE year_month = '2011-11'"""
    return query(sql, data_dir)


@pytest.fixture(scope="module")
def december(data_dir):
    """Return the customers to score, with ground-truth labels derived from their spend in later exports."""
    sql = """-- uses: customer_activity, stream_export_upsert
        SELECT customer_id, sum_m::DOUBLE AS baseline, (coalesce(spent, 0) > 300)::INT AS truth
        FROM customer_activity LEFT JOIN (
            SELECT customer_id, sum(total) AS spent FROM stream_export_upsert
            WHERE strftime(order_date, '%Y-%m') = '2011-12' GROUP BY ALL
        ) USING (customer_id)
        WHERE year_month = '2011-12'"""
    return query(sql, data_dir)


def assert_auc_comparable_to_baseline(scored, score_col):
    assert scored[score_col].between(0, 1).all()
    assert (
        pairwise_auc(scored.truth, scored[score_col])
        > pairwise_auc(scored.truth, scored.baseline) - 0.05
    )


def assert_fills_template(submission, december, data_dir, score_col):
    template = query(
        "SELECT DISTINCT customer_id FROM spend_scores WHERE kind = 'template'",
        data_dir,
    )
    assert sorted(submission.customer_id) == sorted(template.customer_id)
    assert (
        submission[score_col].notna()
        == submission.customer_id.isin(december.customer_id)
    ).all()
    assert_auc_comparable_to_baseline(submission.merge(december), score_col)


@pytest.fixture(scope="module")
def strongest(data_dir):
    """Return each product's top 10 co-purchased products and its basket count."""
    sql = """-- uses: co_purchase_top, merchandise
        SELECT anchor AS product, item AS neighbour, n_baskets
        FROM co_purchase_top
        JOIN (SELECT product AS anchor, count(DISTINCT order_id) AS n_baskets FROM merchandise GROUP BY ALL)
            USING (anchor)
        WHERE item <> anchor
        QUALIFY row_number() OVER (PARTITION BY anchor ORDER BY rank) <= 10"""
    return query(sql, data_dir)


@pytest.fixture(scope="module")
def product_lines(data_dir):
    sql = "-- uses: merchandise\nSELECT product, count(*) AS n FROM merchandise GROUP BY ALL"
    return query(sql, data_dir).set_index("product").n


def assert_good_neighbours(neighbours, top_co_purchases, k):
    ordered = neighbours.sort_values(
        ["product", "similarity", "neighbour"], ascending=[True, False, True]
    )
    assert (ordered["rank"].to_numpy().reshape(-1, k) == np.arange(1, k + 1)).all()
    assert (
        neighbours.similarity.between(-1, 1).all()
        and (neighbours["product"] != neighbours.neighbour).all()
    )
    mutual = neighbours.merge(
        neighbours, left_on=["product", "neighbour"], right_on=["neighbour", "product"]
    )
    np.testing.assert_allclose(mutual.similarity_x, mutual.similarity_y, atol=1e-11)
    frequent = top_co_purchases[top_co_purchases.n_baskets >= 100]
    assert len(frequent.merge(neighbours)) / frequent["product"].nunique() >= 3


def test_word_vectors_find_co_purchases(spark, data_dir, strongest, product_lines):
    neighbours = baskets.basket_embedding_study(spark, data_dir).toPandas()
    assert set(neighbours["product"]) == set(product_lines[product_lines >= 5].index)
    joined = neighbours.merge(strongest, how="left")
    assert (joined.in_top_ten == joined.n_baskets.notna()).all()
    assert_good_neighbours(neighbours, strongest, 30)


def test_factorised_vectors_find_co_purchases(spark, data_dir, strongest):
    neighbours = baskets.co_occurrence_embedding(spark, data_dir).toPandas()
    assert set(neighbours["product"]) == set(strongest["product"])
    assert_good_neighbours(neighbours, strongest, 20)


def test_adjacent_basket_items_share_clusters_above_chance(
    spark, data_dir, product_lines, tmp_path
):
    cluster_map = (
        baskets.product_cluster_map(spark, data_dir, output_dir=str(tmp_path))
        .toPandas()
        .set_index("prod_id")
    )
    assert cluster_map.n_lines.to_dict() == product_lines[product_lines >= 5].to_dict()
    assert set(cluster_map.cluster_id) == set(range(1, 8))
    np.testing.assert_allclose(
        [
            cluster_map.pc1.mean(),
            cluster_map.pc2.mean(),
            cluster_map.pc1.corr(cluster_map.pc2),
        ],
        0,
        atol=1e-9,
    )
    assert cluster_map.pc1.var() >= cluster_map.pc2.var()

    sql = """-- uses: merchandise
        SELECT product, lag(product) OVER (PARTITION BY order_id ORDER BY line_no) AS before
        FROM merchandise QUALIFY product <> before"""
    transitions = (
        query(sql, data_dir)
        .apply(lambda column: column.map(cluster_map.cluster_id))
        .dropna()
    )
    chance_rate = (
        (cluster_map.groupby("cluster_id").n_lines.sum() / cluster_map.n_lines.sum())
        ** 2
    ).sum()
    assert (transitions["product"] == transitions.before).mean() > chance_rate + 0.15
    sales = products.cluster_monthly_sales(
        spark, data_dir, clusters_csv=str(tmp_path / "clusters")
    ).toPandas()
    assert set(range(1, 8)) < set(sales.cluster_id)


def test_linear_layer_classifies_unseen_subjects(spark, data_dir):
    predictions = retrieval.frozen_embedding_classifier(spark, data_dir).toPandas()
    sql = """-- uses: usable_embeddings, photo_dataset_labels
        SELECT photo_id, subject, class_id FROM usable_embeddings JOIN photo_dataset_labels USING (photo_id)"""
    photos = query(sql, data_dir)
    joined = predictions.merge(photos)
    assert len(predictions) == len(photos) == len(joined)
    assert (
        set(joined.fold) == set(range(5))
        and (joined.groupby("subject").fold.nunique() == 1).all()
    )
    assert joined.confidence.between(0, 1, inclusive="right").all()
    assert (joined.predicted_class == joined.class_id).mean() > 0.7


def test_approximate_gallery_search_meets_recall_target(spark, data_dir):
    result = retrieval.approx_gallery_search(spark, data_dir).toPandas()
    sql = """-- uses: usable_embeddings, photo_dataset_labels
        SELECT q.photo_id, g.photo_id AS neighbour_id, g.class_id AS neighbour_class,
               list_cosine_similarity(q.vector, g.vector) AS cosine,
               rank() OVER (PARTITION BY q.photo_id ORDER BY cosine DESC) AS true_rank
        FROM (FROM usable_embeddings JOIN face_photos USING (photo_id) WHERE path LIKE 'eval/%' AND norm > 0) q,
             (FROM usable_embeddings JOIN photo_dataset_labels USING (photo_id) WHERE norm > 0) g"""
    pairs = query(sql, data_dir)
    joined = result.merge(pairs).sort_values(["photo_id", "true_rank", "neighbour_id"])
    assert (
        len(joined) == len(result)
        and (joined["rank"] == joined.groupby("photo_id").cumcount() + 1).all()
    )
    np.testing.assert_allclose(joined.similarity, joined.cosine, atol=1e-11)
    assert (joined.true_rank <= 5).sum() >= 0.95 * 5 * pairs.photo_id.nunique()


def test_abuse_classifier_meets_auc_threshold(spark, data_dir):
    scored = (
        detection.abuse_session_classifier(spark, data_dir)
        .toPandas()
        .sort_values("session_id")
    )
    sql = """-- uses: scaled_ui_events
        SELECT session_id, max(label) FILTER (label IN (0, 1))::DOUBLE AS label
        FROM (SELECT DISTINCT session_id FROM scaled_ui_events) LEFT JOIN session_scores USING (session_id)
        GROUP BY ALL ORDER BY ALL"""
    np.testing.assert_array_equal(scored[["session_id", "label"]], query(sql, data_dir))
    assert scored.probability.between(0, 1).all()
    assert pairwise_auc(scored.dropna().label, scored.dropna().probability) > 0.82


def logistic_loss(signed_margins, weights):
    return np.logaddexp(0, -signed_margins @ np.asarray(weights)).mean()


def lowest_logistic_loss(signed_margins):
    loss = functools.partial(logistic_loss, signed_margins)
    weights = np.zeros(5)
    for _ in range(200):
        error_probs = np.exp(-np.logaddexp(0, signed_margins @ weights))
        newton_step = np.linalg.lstsq(
            signed_margins.T * (error_probs * (1 - error_probs)) @ signed_margins,
            signed_margins.T @ error_probs,
        )[0]
        weights = min(
            (weights + newton_step * 0.5**n_halvings for n_halvings in range(30)),
            key=loss,
        )
    return loss(weights)


@pytest.mark.parametrize("tables", ["tiny_dir", "data_dir", "rough_dir"])
def test_ensemble_weights_minimise_logistic_loss(spark, request, tables):
    table_dir = request.getfixturevalue(tables)
    fitted = (
        detection.ensemble_weight_fit(spark, table_dir).toPandas().sort_values("model")
    )
    sql = """
        SELECT max(label) FILTER (label IN (0, 1)) AS truth,
               list(logits[2]::DOUBLE - logits[1] ORDER BY model)
                   FILTER (model < 5 AND len(logits) = 2 AND isfinite(logits[1]) AND isfinite(logits[2])) AS margins
        FROM (SELECT DISTINCT * FROM session_scores)
        GROUP BY session_id HAVING truth IS NOT NULL AND len(margins) = 5"""
    sessions = query(sql, table_dir)
    signed_margins = np.stack(sessions.margins) * (
        2 * sessions.truth.to_numpy()[:, None] - 1
    )

    assert (
        list(fitted.start_weight) == [1, 1.1, 1.2, 1.3, 1.4]
        and (fitted.n_sessions == len(signed_margins)).all()
    )
    np.testing.assert_allclose(
        fitted.start_loss, logistic_loss(signed_margins, fitted.start_weight)
    )
    np.testing.assert_allclose(
        fitted.loss, logistic_loss(signed_margins, fitted.weight), atol=1e-12
    )
    assert fitted.loss.max() < lowest_logistic_loss(signed_margins) + 1e-6


@pytest.mark.parametrize(
    "trouble", ["huge and right", "huge and wrong", "separable", "repeated member"]
)
def test_ensemble_weights_minimise_logistic_loss_on_edge_case_margins(spark, trouble):
    signed_margins = np.random.default_rng(0).normal([2, 1, 0.5, 0, -1], 3, (300, 5))
    if trouble == "huge and right":
        signed_margins[:2] = [1e4, 1e4, 1e4, 1e4, -5e3]
    elif trouble == "huge and wrong":
        signed_margins[0] = -1e6
    elif trouble == "separable":
        signed_margins[:, 0] += 20
    else:
        signed_margins[:, 1], signed_margins[:, 3] = signed_margins[:, 0], 0
    examples = spark.createDataFrame(
        pa.table({"label": np.ones(300, int), "margins": signed_margins.tolist()})
    )
    weights = fit_ensemble_weights(examples, detection.INITIAL_WEIGHTS)
    assert (
        logistic_loss(signed_margins, weights)
        < lowest_logistic_loss(signed_margins) + 1e-6
    )
