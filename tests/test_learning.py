"""Tests for dataset splits, cross-fitting and nearest-neighbour search."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallyfold.operators.learning import neighbours, prototypes
from tallyfold.operators.learning.cross_fitting import fit_fold_models
from tallyfold.operators.learning.splits import holdout_split, stratified_folds
from tallyfold.plans.photos.datasets import subject_holdout_split
from tallyfold.plans.propensity.labels import stratified_customer_folds
from tests.support import pairwise_auc, query, collect_sorted_rows


def test_folds_are_balanced_and_shuffled(spark, data_dir):
    folds = (
        stratified_customer_folds(spark, data_dir).toPandas().sort_values("customer_id")
    )
    sql = """-- uses: customer_activity
        SELECT customer_id, label FROM customer_activity WHERE year_month = '2011-11' ORDER BY ALL"""
    np.testing.assert_array_equal(folds[["customer_id", "label"]], query(sql, data_dir))
    for _, stratum in folds.groupby("label"):
        assert np.ptp(np.bincount(stratum.fold, minlength=10)) <= 1
        assert np.bincount(np.diff(stratum.fold) % 10).max() < len(stratum) / 4


def test_folds_depend_only_on_keys_and_seed(spark, request):
    df = spark.range(300).withColumn("label", (F.col("id") < 40).cast("int"))
    assignments = collect_sorted_rows(stratified_folds(df, "id"))
    assert assignments != collect_sorted_rows(stratified_folds(df, "id", seed=1))
    request.getfixturevalue("split_groups")
    assert assignments == collect_sorted_rows(
        stratified_folds(df.orderBy(F.desc("id")).repartition(5), "id")
    )


def test_holdout_assigns_each_subject_to_one_split(spark, data_dir):
    splits_by_subject = (
        subject_holdout_split(spark, data_dir).toPandas().groupby("subject").side
    )
    assert (splits_by_subject.nunique() == 1).all() and set(
        splits_by_subject.first()
    ) == {"train", "valid"}
    assert holdout_split(spark.range(100_000), "id").where(
        "side = 'valid'"
    ).count() == pytest.approx(20_000, abs=500)


def test_out_of_fold_scores_do_not_leak_labels(spark):
    rng = np.random.default_rng(0)
    table = pa.table(
        {
            "features": rng.normal(size=(400, 5)).tolist(),
            "label": rng.integers(0, 2, 400),
            "fold": np.arange(400) % 2,
        }
    )
    df = spark.createDataFrame(table)
    models = fit_fold_models(
        df, RandomForestClassifier(maxDepth=12, numTrees=10, seed=0), 2
    )
    in_sample = models.averaged(df).toPandas()
    out_of_fold = models.held_out(df).toPandas()
    assert pairwise_auc(in_sample.label, in_sample.probability) > 0.8
    assert pairwise_auc(out_of_fold.label, out_of_fold.probabilities.str[1]) < 0.6


def test_models_work_in_a_session_that_has_used_an_observation(spark):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    df = session.range(40).selectExpr(
        "array(double(id)) AS features", "int(id >= 20) AS label", "int(id % 2) AS fold"
    )
    scored = (
        fit_fold_models(df, LogisticRegression(maxIter=5), 2).averaged(df).toPandas()
    )
    assert pairwise_auc(scored.label, scored.probability) == 1


def test_single_fold_yields_null_out_of_fold_scores(spark):
    df = spark.range(4).selectExpr(
        "array(double(id)) AS features", "int(id % 2) AS label", "0 AS fold"
    )
    held_out = fit_fold_models(df, LogisticRegression(maxIter=2), 2).held_out(df)
    assert collect_sorted_rows(held_out, "probabilities") == [(None,)] * 4


def make_vector_df(spark, vectors: np.ndarray):
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(vectors)), "vector": vectors.tolist()})
    )


def brute_force_neighbours(vectors: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    unit_vectors = vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300
    )
    cosines = (unit_vectors @ unit_vectors.T).round(9)
    np.fill_diagonal(cosines, -2)
    nearest = np.argsort(-cosines, axis=1, kind="stable")[:, :k]
    return [
        (query_id, rank + 1, neighbour_id)
        for query_id, neighbour_ids in enumerate(nearest.tolist())
        for rank, neighbour_id in enumerate(neighbour_ids)
    ]


@pytest.mark.parametrize("tile_rows", [neighbours.TILE_ROWS, 256, 48])
@pytest.mark.parametrize("spread", [0.1, 10.0])
def test_exact_search_matches_brute_force(spark, monkeypatch, tile_rows, spread):
    monkeypatch.setattr(neighbours, "BLOCK_COSINES", 5000)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6, 8))[rng.integers(0, 6, 600)] + spread * rng.normal(
        size=(600, 8)
    )
    vectors[::3] = vectors[0]
    vectors[1:60:3] = vectors[1] * np.arange(1, 21)[:, None]
    vectors[[5, 500]] = 0
    df = make_vector_df(spark, vectors)
    result = neighbours.nearest_neighbours(df, df, 7, decimals=9, tile_rows=tile_rows)
    assert collect_sorted_rows(
        result, "id", "rank", "neighbour_id"
    ) == brute_force_neighbours(vectors, 7)


def test_exact_search_prunes_most_pairs_for_clustered_vectors_with_outliers(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(20, 12))[rng.integers(0, 20, 4000)] + 0.1 * rng.normal(
        size=(4000, 12)
    )
    vectors[::50] = rng.normal(size=(80, 12))
    pair_counts = []
    original_matches = neighbours._GallerySearch.matches

    def spy_matches(search, queries, members):
        pair_counts.append(
            queries.select(F.explode("cells").alias("cell"))
            .join(members.select("cell"), "cell")
            .count()
        )
        return original_matches(search, queries, members)

    monkeypatch.setattr(neighbours._GallerySearch, "matches", spy_matches)
    df = make_vector_df(spark, vectors)
    result = neighbours.nearest_neighbours(df, df, 5, decimals=9, tile_rows=800)
    assert collect_sorted_rows(
        result, "id", "rank", "neighbour_id"
    ) == brute_force_neighbours(vectors, 5)
    assert sum(pair_counts) < 0.15 * len(vectors) ** 2


def test_candidate_blocks_are_pruned_by_similarity_lower_bound(monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_COSINES", 5000)
    angles = np.linspace(0, 1, 1000)
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    blocks = [
        cosines
        for *_, cosines in neighbours.candidate_blocks(
            unit_vectors, unit_vectors, np.full(1000, 0.9999)
        )
    ]
    assert (
        sum((block >= 0.9999).sum() for block in blocks)
        == (unit_vectors @ unit_vectors.T >= 0.9999).sum()
    )
    assert sum(block.size for block in blocks) < 0.08 * 1000**2


def test_approximate_search_meets_recall_target_on_unclustered_vectors(spark):
    vectors = np.random.default_rng(2).normal(size=(2000, 24))
    df = make_vector_df(spark, vectors)
    retrieved = set(
        collect_sorted_rows(
            neighbours.approximate_neighbours(df, df, 5), "id", "neighbour_id"
        )
    )
    exact = {
        (query_id, neighbour_id)
        for query_id, _, neighbour_id in brute_force_neighbours(vectors, 5)
    }
    assert 0.94 < len(retrieved & exact) / len(exact) < 1


def test_angular_margin_lowers_only_the_target_logit(spark):
    logits = [
        prototypes.angular_margin_logits(F.lit([cosine, 0.3]), F.lit(0), 10.0, 0.5)
        for cosine in (0.5, -0.95)
    ]
    near_logits, opposite_logits = spark.range(1).select(*logits).first()
    assert near_logits == pytest.approx([10 * math.cos(math.pi / 3 + 0.5), 3])
    assert opposite_logits == pytest.approx([10 * (-0.95 - 0.5 * math.sin(0.5)), 3])


def test_class_prototypes_rejects_too_many_classes(spark, monkeypatch):
    monkeypatch.setattr(prototypes, "MAX_PROTOTYPE_VALUES", 4)
    with pytest.raises(ValueError, match="More than 2 classes"):
        prototypes.class_prototypes(
            make_vector_df(spark, np.ones((3, 2))), "id", "vector", 2
        )
