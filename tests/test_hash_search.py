"""Tests comparing locality-sensitive hashing (LSH) search with brute-force search."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyfold.catalogue import get_job_sql
from tallyfold.operators.learning.hash_search import lsh_neighbours
from tallyfold.plans.photos import retrieval
from tests.support import query, read_csv_folder, collect_sorted_rows, shuffled


def make_vector_df(spark, vectors, groups):
    return spark.createDataFrame(
        pa.table(
            {"id": np.arange(len(vectors)), "vector": vectors.tolist(), "group": groups}
        )
    )


def exact_pairs(vectors, groups, k, query_ids):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = np.where(
        groups[query_ids, None] == groups,
        -2,
        (unit_vectors[query_ids] @ unit_vectors.T).round(9),
    )
    nearest = np.argsort(-cosines, kind="stable")[:, :k]
    return {
        (query_id, neighbour_id)
        for query_id, neighbour_ids in zip(query_ids, nearest.tolist())
        for neighbour_id in neighbour_ids
    }


def test_recall_generalises_beyond_calibration_when_skewed_bucket_is_split(spark):
    rng = np.random.default_rng(0)
    ids = np.arange(9000)
    vectors = rng.normal(size=(150, 16))[ids % 150] + 0.3 * rng.normal(size=(9000, 16))
    vectors[::3] = vectors[0] + 0.001 * vectors[::3]
    df = make_vector_df(spark, vectors, ids)
    result = lsh_neighbours(
        df, df, 5, decimals=9, calibration_queries=150, tile_rows=200
    )
    exact = exact_pairs(vectors, ids, 5, ids[::50])
    assert len(
        exact
        & set(
            collect_sorted_rows(result.rows.where("id % 50 = 0"), "id", "neighbour_id")
        )
    ) >= 0.9 * len(exact)
    # Without splitting, the skewed bucket alone would account for 1/9 of all pairs in every hash table.
    assert (
        result.rows.count() == 5 * 9000
        and result.n_tables > 1
        and result.share_compared < result.n_tables / 9 / 4
    )


def test_shuffle_rows_are_bounded_per_vector_and_hash_table(spark):
    ids = np.arange(3000)
    df = make_vector_df(spark, np.random.default_rng(2).normal(size=(3000, 16)), ids)
    with shuffled(spark) as shuffle_metrics:
        result = lsh_neighbours(df, df, 5)
    assert result.n_tables > 16 and shuffle_metrics["rows"] < 5 * result.n_tables * len(
        ids
    )


@pytest.mark.parametrize("max_tables", [1, 512])
def test_finds_all_neighbours_with_duplicates_and_large_groups(
    spark, max_tables, shuffled_joins
):
    rng, ids = np.random.default_rng(1), np.arange(60)
    vectors = rng.normal(size=(60, 4))
    groups = np.where(ids < 50, 0, ids)
    vectors[ids % 2 == 0] = vectors[0]
    df = make_vector_df(spark, vectors, groups)
    result = lsh_neighbours(
        df, df, 4, recall=1.0, decimals=9, max_tables=max_tables, tile_rows=16
    )
    assert set(collect_sorted_rows(result.rows, "id", "neighbour_id")) == exact_pairs(
        vectors, groups, 4, ids
    )
    assert (result.n_tables == 0) == (max_tables == 1)


def test_hashed_cosine_neighbours_meets_recall_target_on_sampled_queries(
    spark, data_dir
):
    result = retrieval.hashed_cosine_neighbours(spark, data_dir).toPandas()
    exact = query(get_job_sql("cosine_neighbours"), data_dir).query("vec_id % 50 == 0")
    matched = result.merge(exact, on=["vec_id", "neighbour_id"])
    assert len(result) == len(exact) and len(matched) >= 0.9 * len(exact)
    np.testing.assert_allclose(matched.similarity_x, matched.similarity_y, atol=1e-9)


@pytest.mark.parametrize("tables", ["data_dir", "rough_dir"])
def test_knn_classification_excludes_same_subject_photos(
    spark, request, tmp_path, tables
):
    table_dir = request.getfixturevalue(tables)
    result = retrieval.retrieval_cross_validation(
        spark, table_dir, output_dir=str(tmp_path)
    ).toPandas()
    sql = """-- uses: usable_embeddings, photo_dataset_labels
        WITH photos AS (
            SELECT photo_id, vector, subject, class_id
            FROM usable_embeddings JOIN face_photos USING (photo_id) LEFT JOIN photo_dataset_labels USING (photo_id)
            WHERE norm > 0
        )
        SELECT q.photo_id, g.photo_id AS other, g.class_id, round(list_cosine_similarity(q.vector, g.vector), 9) cosine
        FROM photos q JOIN photos g ON g.class_id IS NOT NULL AND q.subject IS DISTINCT FROM g.subject
        ORDER BY 1, cosine DESC, other"""
    candidates_by_photo = dict(list(query(sql, table_dir).groupby("photo_id")))
    assert sorted(result.photo_id) == sorted(candidates_by_photo)
    top_k_hits = []
    for row in result.itertuples():
        candidates = candidates_by_photo[row.photo_id]
        neighbour_ids = [int(text) for text in row.neighbours.split(" ")]
        retrieved = candidates[candidates.other.isin(neighbour_ids)]
        assert list(retrieved.other) == neighbour_ids and len(neighbour_ids) == len(
            candidates[:5]
        )
        assert row.best_similarity == pytest.approx(retrieved.cosine.iloc[0], abs=1e-8)
        assert (row.predicted_class, row.votes) == Counter(
            sorted(retrieved.class_id)
        ).most_common(1)[0]
        top_k_hits += list(retrieved.cosine >= candidates.cosine[:5].min())
    assert np.mean(top_k_hits) >= 0.92
    labelled = result.dropna()
    accuracy = (labelled.class_id == labelled.predicted_class).mean()
    assert read_csv_folder(tmp_path / "report").accuracy[0] == pytest.approx(accuracy)
