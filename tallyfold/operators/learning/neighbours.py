"""Cosine nearest-neighbour search between two tables of ``id`` and ``vector``, both of which may be large.

The gallery is partitioned into cells around k-means centroids. Each query probes a subset of the cells: exact search
probes those that could still contain a better neighbour, and approximate search probes the nearest few. Cells are split
into tiles of bounded size. Within a tile, rows are sorted by angle to the tile centroid, and the triangle inequality
limits each query to a range around its own angle. Each task outputs only its top matches.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallyfold.functions.arrays import is_valid_vector, l2_normalize
from tallyfold.functions.batches import from_matrix, list_offsets, to_matrix
from tallyfold.operators.core.groups import repartition_for_compute, shuffle_partitions
from tallyfold.operators.core.ranking import top_k
from tallyfold.operators.learning.fitting import training_table
from tallyfold.operators.learning.splits import DEFAULT_SEED
from tallyfold.workspace import materialize

# Large tiles reduce replication in the shuffle; within a tile, similarities are computed one block at a time.
TILE_ROWS = 32_768
BLOCK_COSINES = 1_000_000
# Up to this many tiles, searching the gallery directly is faster than partitioning it into cells.
TILES_WITHOUT_CELLS = 2
CELLS_PER_TILE = 8
# Bounds everything this module broadcasts or collects: centroids, cell radii and tile counts.
MAX_CELLS = 16_384
TRAINING_ROWS_PER_CELL = 64
# Similarities are rounded to this many decimals; smaller differences are floating-point noise from summation order.
COSINE_DECIMALS = 12
ANGLE_TOLERANCE = 1e-6


def is_searchable(vector: Column, length: int) -> Column:
    """Check that a vector has the expected length, contains only finite values and is non-zero."""
    return is_valid_vector(vector, length) & (
        (F.array_min(vector) != 0) | (F.array_max(vector) != 0)
    )


def nearest_neighbours(
    queries: DataFrame,
    gallery: DataFrame,
    k: int,
    decimals: int = COSINE_DECIMALS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each query's exact ``k`` nearest gallery rows as ``id, rank, neighbour_id, similarity``.

    Self-matches are excluded. Similarities are rounded to ``decimals`` for ranking, and ties are broken by lowest id.
    A zero vector has similarity 0.
    """
    return _exact_search(queries, gallery, k, decimals, tile_rows).drop(
        "visit", "level"
    )


def approximate_neighbours(
    queries: DataFrame,
    gallery: DataFrame,
    k: int,
    recall: float = 0.97,
    calibration_queries: int = 400,
) -> DataFrame:
    """Approximate ``nearest_neighbours`` by probing only the cells nearest to each query.

    The probe count is calibrated by running an exact search on a hash-based sample of ``calibration_queries`` queries.
    All queries then probe as many cells as the sample needed to reach the target ``recall``.
    A gallery with fewer than 16 rows forms a single cell and is searched exactly.
    """
    search = _GallerySearch(gallery, k, COSINE_DECIMALS, TILE_ROWS)
    n_cells = math.isqrt(search.size) // 2
    if n_cells < 2:
        return nearest_neighbours(queries, search.gallery, k)
    centroids, indexed_gallery = search.divide(n_cells)
    queries = materialize(queries.select("id", "vector", F.lit(-1.0).alias("floor")))

    query_sample = queries.orderBy(F.xxhash64("id"), "id").limit(calibration_queries)
    query_sample = materialize(
        query_sample.withColumn("cells", _nearest_cells(centroids, MAX_CELLS))
    )
    max_probe_index = (
        search.best(search.matches(query_sample, indexed_gallery))
        .agg(F.ceil(F.percentile("visit", recall)))
        .first()[0]
    )
    routed_queries = materialize(
        queries.withColumn(
            "cells", _nearest_cells(centroids, (max_probe_index or 0) + 1)
        )
    )
    return search.best(search.matches(routed_queries, indexed_gallery)).drop(
        "visit", "level"
    )


def similar_items(
    vectors: DataFrame, k: int, decimals: int = COSINE_DECIMALS
) -> DataFrame:
    """Return each vector's ``k`` nearest neighbours within the same table, excluding itself."""
    vectors = materialize(vectors.select("id", "vector"))
    return nearest_neighbours(vectors, vectors, k, decimals)


def neighbour_links(vectors: DataFrame, k: int, decimals: int) -> DataFrame:
    """Return the k-NN graph edges of a materialized table; ``distance`` is 1 minus the rounded cosine similarity."""
    neighbours = _exact_search(vectors, vectors, k, decimals, TILE_ROWS)
    return neighbours.select(
        "id",
        "neighbour_id",
        ((10**decimals - F.col("level")) / 10**decimals).alias("distance"),
    )


def retrieval_classify(
    queries: DataFrame, gallery: DataFrame, k: int, decimals: int = COSINE_DECIMALS
) -> DataFrame:
    """Assign each query the most frequent ``label`` among its ``k`` nearest gallery rows.

    Ties are broken by lowest label. Returns ``id, label, votes`` and the ``best_similarity`` among the neighbours.
    """
    return neighbour_vote(
        nearest_neighbours(queries, gallery, k, decimals), gallery
    ).drop("neighbours")


def neighbour_vote(neighbours: DataFrame, gallery: DataFrame) -> DataFrame:
    """Compute the ``retrieval_classify`` output from any search result, adding ``neighbours`` ids in rank order."""
    labelled_neighbours = neighbours.join(
        gallery.select(F.col("id").alias("neighbour_id"), "label"), "neighbour_id"
    )
    predictions = labelled_neighbours.groupBy("id").agg(
        F.mode("label", deterministic=True).alias("label"),
        F.sort_array(F.collect_list(F.struct("rank", "neighbour_id", "label"))).alias(
            "cast"
        ),
        F.max("similarity").alias("best_similarity"),
    )
    votes = F.size(F.filter("cast", lambda vote: vote.label == F.col("label"))).alias(
        "votes"
    )
    return predictions.select(
        "id",
        "label",
        votes,
        "best_similarity",
        F.col("cast.neighbour_id").alias("neighbours"),
    )


def _exact_search(
    queries: DataFrame, gallery: DataFrame, k: int, decimals: int, tile_rows: int
) -> DataFrame:
    search = _GallerySearch(gallery, k, decimals, tile_rows)
    queries = queries.select("id", "vector", F.lit(-1.0).alias("floor"))
    if search.size <= TILES_WITHOUT_CELLS * tile_rows:
        return search.best(
            search.matches(queries.withColumn("cells", F.lit([0])), search.gallery)
        )

    centroids, indexed_gallery = search.divide(
        math.ceil(CELLS_PER_TILE * search.size / tile_rows)
    )
    queries = materialize(queries.withColumn("cells", _nearest_cells(centroids, 1)))
    initial_matches = materialize(search.matches(queries, indexed_gallery))
    kth_best = search.best(initial_matches).filter(F.col("rank") == k)
    thresholds = kth_best.select(
        "id", (F.col("similarity") - 2 * 10.0**-decimals).alias("floor")
    )
    with_thresholds = (
        queries.drop("floor").join(thresholds, "id", "left").fillna(-1.0, ["floor"])
    )
    routed_queries = materialize(
        with_thresholds.withColumn(
            "cells", _candidate_cells(centroids, indexed_gallery)
        )
    )
    return search.best(
        initial_matches.unionByName(search.matches(routed_queries, indexed_gallery))
    )


class _GallerySearch:
    """Holds a gallery and its search settings. The gallery starts as a single cell."""

    def __init__(self, gallery: DataFrame, k: int, decimals: int, tile_rows: int):
        self.k = k
        self.decimals = decimals
        self.tile_rows = tile_rows
        # Ties are broken by lowest id, so keep the first k duplicates of a vector, plus one to allow for a self-match.
        copy_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
        numbered = gallery.select("id", "vector", copy_number.alias("copy"))
        self.gallery = materialize(
            numbered.filter(F.col("copy") <= k + 1).selectExpr(
                "id", "vector", "0 AS cell"
            )
        )
        self.size, self.n_cells = self.gallery.count(), 1

    def divide(self, n_cells: int) -> tuple[Broadcast, DataFrame]:
        """Partition the gallery into cells with k-means.

        Returns the broadcast centroids and the gallery with each row's ``cell`` and ``closeness`` (cosine similarity
        to its centroid).
        """
        self.n_cells = n_cells = min(n_cells, MAX_CELLS)
        training_sample = self.gallery.sample(
            min(1.0, n_cells * TRAINING_ROWS_PER_CELL / self.size), DEFAULT_SEED
        )
        features = training_sample.select(
            array_to_vector(l2_normalize(F.col("vector"))).alias("features")
        )
        model = KMeans(k=n_cells, initMode="random", maxIter=5, seed=DEFAULT_SEED).fit(
            training_table(features)
        )
        centroids = self.gallery.sparkSession.sparkContext.broadcast(
            normalize_rows(np.array(model.clusterCenters()))
        )

        def find_nearest_centroid(cosines: np.ndarray) -> pa.Array:
            fields = [cosines.argmax(axis=1).astype(np.int32), cosines.max(axis=1)]
            return pa.StructArray.from_arrays(fields, ["cell", "closeness"])

        @F.arrow_udf("struct<cell: int, closeness: double>")
        def assign_cell(vectors: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    find_nearest_centroid(cosines)
                    for _, cosines in _cosine_blocks(vectors, centroids.value)
                ]
            )

        assigned = self.gallery.withColumn("place", assign_cell("vector"))
        return centroids, materialize(assigned.select("id", "vector", "place.*"))

    def matches(self, queries: DataFrame, indexed_gallery: DataFrame) -> DataFrame:
        """Return each query's top matches that meet its ``floor`` threshold, for every tile of its probed ``cells``."""
        probes = queries.select(
            "id", "vector", "floor", F.posexplode("cells").alias("visit", "cell")
        )
        combined = probes.select("cell", F.lit(True).alias("is_query")).union(
            indexed_gallery.select("cell", F.lit(False))
        )
        n_probes = F.count_if("is_query")
        n_gallery_rows = F.count_if(~F.col("is_query"))
        # When there are few cells, split the queries further to avoid idle tasks.
        tasks_per_cell = math.ceil(
            2 * shuffle_partitions(queries.sparkSession) / self.n_cells
        )
        min_query_splits = F.least(
            n_probes * (n_gallery_rows / BLOCK_COSINES), F.lit(tasks_per_cell)
        )
        grid_shapes = combined.groupBy("cell").agg(
            F.ceil(F.greatest(n_probes / self.tile_rows, min_query_splits)).alias(
                "rows"
            ),
            F.ceil(n_gallery_rows / self.tile_rows).alias("columns"),
        )
        grid_shapes = F.broadcast(
            materialize(grid_shapes.filter("rows > 0 AND columns > 0"))
        )

        def group_by_tile(
            df: DataFrame, hash_axis: str, replicate_axis: str
        ) -> GroupedData:
            salted = df.join(grid_shapes, "cell").withColumn(
                hash_axis, F.pmod(F.xxhash64("id"), F.col(hash_axis))
            )
            replicated = salted.withColumn(
                replicate_axis,
                F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1)),
            )
            return repartition_for_compute(
                replicated, "cell", "rows", "columns"
            ).groupBy("cell", "rows", "columns")

        n_candidates, decimals = self.k + 1, self.decimals
        id_type = indexed_gallery.schema["id"].dataType.simpleString()
        candidates = (
            group_by_tile(probes, "rows", "columns")
            .cogroup(group_by_tile(indexed_gallery, "columns", "rows"))
            .applyInArrow(
                lambda query_tile, gallery_tile: top_k_in_tile(
                    query_tile, gallery_tile, n_candidates, decimals
                ),
                f"id {id_type}, visit int, neighbour_id {id_type}, similarity double, level bigint",
            )
        )
        return candidates.filter(F.col("id") != F.col("neighbour_id"))

    def best(self, matches: DataFrame) -> DataFrame:
        """Return the top ``k`` matches per query."""
        ranked = top_k(matches, "level", self.k, "neighbour_id", by=["id"])
        return ranked.select(
            "id", "rank", "neighbour_id", "similarity", "visit", "level"
        )


def top_k_in_tile(
    queries: pa.Table, gallery: pa.Table, k: int, decimals: int
) -> pa.Table:
    """Return each query's top ``k`` gallery rows that meet its ``floor`` threshold.

    ``level`` is the cosine similarity rounded to ``decimals`` and scaled to an integer.
    """
    gallery = gallery.sort_by("id")
    blocks = [
        (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0),
            np.empty(0, np.int64),
        )
    ]
    if len(queries) and len(gallery):
        thresholds = queries["floor"].to_numpy()
        query_vectors, gallery_vectors = (
            normalize_rows(to_matrix(table["vector"])) for table in (queries, gallery)
        )
        for rows, columns, cosines in candidate_blocks(
            query_vectors, gallery_vectors, thresholds
        ):
            matched_rows, *rest = top_k_in_block(
                cosines, columns, thresholds[rows], k, decimals
            )
            blocks.append((rows[matched_rows], *rest))
    rows, columns, similarity, quantized_similarity = map(np.concatenate, zip(*blocks))
    return pa.table(
        {
            "id": queries["id"].take(rows),
            "visit": queries["visit"].take(rows),
            "neighbour_id": gallery["id"].take(columns),
            "similarity": similarity.round(COSINE_DECIMALS) + 0.0,
            "level": quantized_similarity,
        }
    )


def candidate_blocks(
    query_vectors: np.ndarray, gallery_vectors: np.ndarray, thresholds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (query indices, gallery indices, cosines) blocks covering every pair that meets its query's threshold.

    Both sets of vectors must be L2-normalized.
    """
    centroid = normalize_rows(gallery_vectors.mean(axis=0, keepdims=True))[0]
    gallery_order = np.argsort(-gallery_vectors @ centroid)
    gallery_vectors = gallery_vectors[gallery_order]
    gallery_angles = _angles(gallery_vectors @ centroid)
    query_angles = _angles(query_vectors @ centroid)
    search_radii = _angles(thresholds) + ANGLE_TOLERANCE
    starts = np.searchsorted(gallery_angles, query_angles - search_radii)
    ends = np.searchsorted(gallery_angles, query_angles + search_radii, side="right")
    query_order = np.lexsort((ends, starts))
    query_order = query_order[(starts < ends)[query_order]]
    block_rows = math.ceil(BLOCK_COSINES / len(gallery_vectors))
    for offset in range(0, len(query_order), block_rows):
        rows = query_order[offset : offset + block_rows]
        gallery_slice = slice(starts[rows].min(), ends[rows].max())
        yield rows, gallery_order[gallery_slice], query_vectors[rows] @ gallery_vectors[
            gallery_slice
        ].T


def top_k_in_block(
    cosines: np.ndarray,
    gallery_indices: np.ndarray,
    thresholds: np.ndarray,
    k: int,
    decimals: int,
) -> tuple[np.ndarray, ...]:
    """Return the row index, gallery index, similarity and quantized similarity of each row's top ``k`` entries.

    Only entries near or above the cutoff are sorted.
    """
    if cosines.shape[1] > k:
        thresholds = np.maximum(thresholds, np.partition(cosines, -k, axis=1)[:, -k])
    rows, columns = np.nonzero(cosines >= (thresholds - 2 * 10.0**-decimals)[:, None])
    similarity = np.clip(cosines[rows, columns], -1.0, 1.0)
    quantized_similarity = np.rint(similarity * 10.0**decimals).astype(np.int64)
    rank_order = np.lexsort((gallery_indices[columns], -quantized_similarity, rows))
    selected = rank_order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return (
        rows[selected],
        gallery_indices[columns[selected]],
        similarity[selected],
        quantized_similarity[selected],
    )


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1.0, 1.0))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    matrix = matrix.astype(np.float64)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)


def _cosine_blocks(
    vectors: pa.Array | pa.ChunkedArray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield row slices of ``vectors`` and their cosine similarities to unit-length ``targets``, one block at a time."""
    unit_vectors = normalize_rows(to_matrix(vectors))
    block_rows = math.ceil(BLOCK_COSINES / len(targets))
    for start in range(0, len(unit_vectors), block_rows):
        row_slice = slice(start, start + block_rows)
        yield row_slice, unit_vectors[row_slice] @ targets.T


def _nearest_cells(centroids: Broadcast, count: int) -> Column:
    @F.arrow_udf("array<int>")
    def find_nearest_cells(vectors: pa.Array) -> pa.Array:
        ranked_cells = [
            np.argsort(-cosines)[:, :count].astype(np.int32)
            for _, cosines in _cosine_blocks(vectors, centroids.value)
        ]
        return from_matrix(np.concatenate(ranked_cells))

    return find_nearest_cells("vector")


def _candidate_cells(centroids: Broadcast, indexed_gallery: DataFrame) -> Column:
    """Return the unprobed cells that could contain a row meeting the query's ``floor`` threshold.

    Cells are pruned with two lower bounds on the angle between the query and any row in the cell: the angle to the
    cell's centroid minus its radius, and the angle to the hyperplane bisecting that centroid and the query's nearest
    centroid. The second bound is unaffected by outliers.
    """
    radii = np.zeros(len(centroids.value))
    for cell, min_similarity in (
        indexed_gallery.groupBy("cell").agg(F.min("closeness")).take(MAX_CELLS)
    ):
        radii[cell] = math.acos(max(-1.0, min(1.0, min_similarity)))

    @F.arrow_udf("array<int>")
    def find_candidate_cells(
        vectors: pa.Array, thresholds: pa.Array, probed_cells: pa.Array
    ) -> pa.Array:
        cell_lists = []
        for row_slice, cosines in _cosine_blocks(vectors, centroids.value):
            probed_index = np.arange(len(cosines)), probed_cells[row_slice].to_numpy()
            centroid_distances = np.sqrt(
                np.maximum(
                    2 - 2 * centroids.value[probed_index[1]] @ centroids.value.T,
                    ANGLE_TOLERANCE,
                )
            )
            boundary_angles = np.arcsin(
                np.clip(
                    (cosines[probed_index][:, None] - cosines) / centroid_distances,
                    0.0,
                    1.0,
                )
            )
            lower_bounds = np.maximum(_angles(cosines) - radii, boundary_angles)
            is_candidate = (
                lower_bounds - ANGLE_TOLERANCE
                <= _angles(thresholds[row_slice].to_numpy())[:, None]
            )
            is_candidate[probed_index] = False
            cells = np.nonzero(is_candidate)[1].astype(np.int32)
            cell_lists.append(
                pa.ListArray.from_arrays(list_offsets(is_candidate.sum(axis=1)), cells)
            )
        return pa.concat_arrays(cell_lists)

    return find_candidate_cells("vector", "floor", F.col("cells")[0])
