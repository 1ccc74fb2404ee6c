"""Tests comparing the merge tree with brute-force single-linkage clustering."""

import numpy as np
import pytest

from tallyfold.operators.learning.hierarchy import cut_tree, merge_tree
from tallyfold.plans.shop import baskets
from tests.support import read_csv_folder, collect_sorted_rows


def clusters_by_level(
    n_items: int, edges: list[tuple[int, int, float]]
) -> dict[float, np.ndarray]:
    """Return cluster labels for each distinct edge distance, labelling each cluster by its minimum item ID."""
    labels, levels = np.arange(n_items), {}
    for src, dst, distance in sorted(edges, key=lambda edge: edge[2]):
        low, high = sorted(labels[[src, dst]])
        labels = levels[distance] = np.where(labels == high, low, labels)
    return levels


def brute_force_tree(n_items: int, edges: list[tuple[int, int, float]]) -> list[tuple]:
    rows = {}
    for level, labels in clusters_by_level(n_items, edges).items():
        for item in np.flatnonzero(labels < np.arange(n_items)).tolist():
            if item not in rows:
                rows[item] = (item, labels[item], level, (labels == labels[item]).sum())
    return sorted(rows.values())


def test_tree_and_cuts_match_brute_force_with_ties_hubs_and_disconnected_components(
    spark, either_way
):
    rng, n_items = np.random.default_rng(0), 26
    edges = [
        (*rng.integers(0, 20, 2).tolist(), float(rng.integers(0, 5))) for _ in range(30)
    ]
    edges += [(19, dst, 2.0) for dst in range(0, 19, 3)] + [
        (21, 22, 1.0),
        (23, 22, 0.5),
        (22, 23, 7.0),
    ]
    tree = merge_tree(spark.createDataFrame(edges, "a long, b long, distance double"))
    assert collect_sorted_rows(tree) == brute_force_tree(n_items, edges)
    all_nodes_df = spark.range(n_items).join(tree, "id", "left")
    for level in (0.0, 2.0):
        cluster_ids = (
            np.unique(clusters_by_level(n_items, edges)[level], return_inverse=True)[1]
            + 1
        )
        assert collect_sorted_rows(cut_tree(all_nodes_df, level)) == list(
            enumerate(cluster_ids)
        )


def test_product_merge_tree_matches_brute_force_on_its_embeddings(
    spark, tiny_dir, tmp_path
):
    tree = baskets.product_merge_tree(
        spark, tiny_dir, level=0.2, output_dir=str(tmp_path)
    ).toPandas()
    tree = tree.sort_values("product", ignore_index=True)
    vectors = np.array([text.split(" ") for text in tree.vector], float)
    unit_vectors = vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300
    )
    distances = (1 - unit_vectors @ unit_vectors.T).round(9) + 9 * np.eye(
        len(unit_vectors)
    )
    nearest = np.argsort(distances, kind="stable")[:, :30]
    edges = [
        (src, dst, distances[src, dst])
        for src in range(len(unit_vectors))
        for dst in nearest[src]
    ]

    items, parents, heights, sizes = map(
        list, zip(*brute_force_tree(len(unit_vectors), edges))
    )
    assert vectors.shape[1] == 100 and list(tree.dropna().index) == items
    assert (
        list(tree.parent[items]) == list(tree["product"][parents])
        and list(tree.cluster_size[items]) == sizes
    )
    assert list(tree.height[items]) == pytest.approx(heights, abs=1e-12)
    written = read_csv_folder(tmp_path / "clusters", dtype={"prod_id": str})
    assert list(written.columns) == ["prod_id", "cluster_id"] and sorted(
        written.prod_id
    ) == list(tree["product"])
    assert set(written.cluster_id) == set(
        range(1, len(tree) - (tree.height <= 0.2).sum() + 1)
    )
