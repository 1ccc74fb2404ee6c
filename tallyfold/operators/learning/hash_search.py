"""Approximate cosine nearest-neighbour search using locality-sensitive hashing (LSH), for two large tables.

Each hash table assigns vectors to buckets using random hyperplanes (Charikar, 2002), and only vectors in the same
bucket are compared. The hyperplanes pass through the gallery median to balance bucket sizes. Skewed buckets are split
again by hyperplanes through their own median, and any that remain too large are partitioned into tiles.

The number of hash tables is data-dependent, so it is calibrated: a sample of queries is searched exactly, and tables
are added until the sample reaches the target recall. The full query set is then hashed and searched once.

A row present in both the queries and the gallery is shuffled to each bucket only once. The first few tables give each
query a similarity threshold (its k-th best match so far), which prunes the candidates from later tables.
"""

import logging
import math
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.batches import from_matrix, to_matrix
from tallyfold.operators.core.groups import repartition_for_compute
from tallyfold.operators.core.joins import lookup
from tallyfold.operators.core.ranking import top_k
from tallyfold.operators.learning.neighbours import (
    BLOCK_COSINES,
    COSINE_DECIMALS,
    TILE_ROWS,
    top_k_in_block,
    normalize_rows,
)
from tallyfold.operators.learning.splits import DEFAULT_SEED
from tallyfold.workspace import freeing_shuffles, materialize, release_scratch_tables

logger = logging.getLogger(__name__)

# The target bucket size is about sqrt(gallery size), capped where comparisons cost more than an extra hash table.
MAX_BUCKET_ROWS = 1024
# A bucket is skewed above CROWDING times its expected size. Capping their number bounds the data sent to each task.
CROWDING, MAX_CROWDED_PER_TABLE = 4, 256
# Hash tables are built and searched in batches of this size to limit vector replication per shuffle.
TABLES_PER_PASS = 32
TABLES_WITHOUT_THRESHOLDS = 4
# Number of replicated vectors a task can sort without spilling.
COPIES_PER_TASK = 400_000


@dataclass(frozen=True)
class LshSearchResult:
    """Result ``rows`` and metrics of an LSH search.

    ``recall`` is measured on the calibration queries. ``share_compared`` is the number of similarities computed,
    including calibration, divided by the total number of query-gallery pairs.
    """

    rows: DataFrame
    n_tables: int
    recall: float
    share_compared: float


def lsh_neighbours(
    queries: DataFrame,
    gallery: DataFrame,
    k: int,
    recall: float = 0.95,
    decimals: int = COSINE_DECIMALS,
    calibration_queries: int = 400,
    max_tables: int = 512,
    tile_rows: int = TILE_ROWS,
    seed: int = DEFAULT_SEED,
) -> LshSearchResult:
    """Find ``k`` approximate nearest gallery neighbours for each query, at roughly the target ``recall``.

    Both inputs need a unique ``id``, a ``vector`` and a ``group``. Rows in the same group never match, and a null group
    excludes nothing; use the id as the group to exclude only self-matches. Result rows have the same schema as
    ``nearest_neighbours``. Queries with fewer than ``k`` candidates in their buckets fall back to exact search, as do
    all queries if the target recall is not reached within ``max_tables``.
    """
    search = _BucketSearch(k, decimals, tile_rows)
    # All rows start in a single bucket, so searching them without hashing is exact.
    columns = ["id", "vector", "group", F.lit(0).alias("bucket")]
    queries = materialize(queries.select(*columns))
    gallery = materialize(_drop_excess_duplicates(gallery.select(*columns), k))
    query_sample = materialize(
        queries.orderBy(F.xxhash64("id"), "id").limit(calibration_queries)
    )
    ground_truth = search.best(
        search.matches(_combine_queries_and_gallery(query_sample, gallery))
    ).join(query_sample, "id")
    # Collects at most k rows per calibration query.
    ground_truth = ground_truth.join(
        gallery.selectExpr("id AS neighbour_id", "vector AS neighbour"), "neighbour_id"
    ).toArrow()
    table_batches, achieved_recall = _calibrate(
        gallery, ground_truth, recall, max_tables, seed
    )
    if achieved_recall < recall:
        logger.warning(
            "%d hash tables reach a recall of only %.3f, so the search is exact.",
            max_tables,
            achieved_recall,
        )
        table_batches, achieved_recall = [], 1.0

    neighbours = None
    members = _combine_queries_and_gallery(queries, gallery) if table_batches else None
    for batch_index, tables in enumerate(table_batches):
        n_initial = (
            len(tables.planes)
            if batch_index
            else min(TABLES_WITHOUT_THRESHOLDS, len(tables.planes))
        )
        for start, end in pairwise(sorted({0, n_initial, len(tables.planes)})):
            with_thresholds = (
                _with_similarity_thresholds(members, neighbours, k)
                if neighbours
                else None
            )
            buckets = F.explode(
                F.slice(tables.buckets_of("vector"), start + 1, end - start)
            )
            with freeing_shuffles(gallery.sparkSession):
                matches = search.matches(
                    (with_thresholds or members).withColumn("bucket", buckets)
                )
                previous, neighbours = neighbours, materialize(
                    search.best(matches, neighbours)
                )
            release_scratch_tables(*filter(None, [previous, with_thresholds]))
    fallback_queries = (
        queries.join(neighbours.filter(F.col("rank") == k), "id", "left_anti")
        if table_batches
        else queries
    )
    if not table_batches or not fallback_queries.isEmpty():
        neighbours = search.best(
            search.matches(_combine_queries_and_gallery(fallback_queries, gallery)),
            neighbours,
        )

    n_tables = sum(len(tables.planes) for tables in table_batches)
    share_compared = search.n_compared / max(queries.count() * gallery.count(), 1)
    logger.info(
        "%d hash tables reach a recall of %.3f with %.2f%% of all pairs.",
        n_tables,
        achieved_recall,
        100 * share_compared,
    )
    return LshSearchResult(
        neighbours.drop("level"), n_tables, achieved_recall, share_compared
    )


@dataclass
class HashTables:
    """Two-level random hyperplane hash tables, with ``planes`` indexed by table, level, axis and bit.

    First-level hyperplanes pass through ``centre``. Second-level hyperplanes split skewed buckets: ``crowded`` maps
    each skewed bucket's id to its centre and the number of second-level bits it needs.
    """

    planes: np.ndarray
    centre: np.ndarray
    crowded: dict[int, tuple[np.ndarray, int]] = field(default_factory=dict)

    @classmethod
    def draw(
        cls, rng: np.random.Generator, n_tables: int, n_bits: int, centre: np.ndarray
    ) -> "HashTables":
        """Sample random hyperplanes, orthogonalized as far as the dimension allows to balance bucket sizes."""
        dim = len(centre)
        bases = np.linalg.qr(
            rng.normal(
                size=(math.ceil(n_bits / dim), n_tables, 2, dim, min(n_bits, dim))
            )
        ).Q
        return cls(np.concatenate(bases, axis=-1)[..., :n_bits], centre)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id per table, packing the table index and the hash bits of both levels."""
        unit_vectors = normalize_rows(vectors)
        n_bits = self.planes.shape[3]
        bit_weights = 1 << np.arange(n_bits)
        bucket_ids = []
        for table_index, (coarse_planes, fine_planes) in enumerate(self.planes):
            coarse_ids = (
                (table_index << n_bits)
                + ((unit_vectors - self.centre) @ coarse_planes > 0) @ bit_weights
            ) << n_bits
            bucket_ids.append(coarse_ids.copy())
            for bucket in self.crowded.keys() & set(coarse_ids.tolist()):
                (centre, n_fine_bits), rows = self.crowded[bucket], np.flatnonzero(
                    coarse_ids == bucket
                )
                bucket_ids[-1][rows] += (
                    (unit_vectors[rows] - centre) @ fine_planes[:, :n_fine_bits] > 0
                ) @ bit_weights[:n_fine_bits]
        return np.column_stack(bucket_ids)

    def buckets_of(self, vector_col: str) -> Column:
        """Apply ``buckets`` to a vector column, returning an array of bucket ids per row."""

        @F.arrow_udf("array<long>")
        def hash_vectors(vectors: pa.Array) -> pa.Array:
            return from_matrix(self.buckets(to_matrix(vectors)))

        return hash_vectors(vector_col)

    def divide_crowded(self, gallery: DataFrame, expected_size: float) -> None:
        """Record skewed buckets with far more than ``expected_size`` gallery rows, so later hashing splits them."""
        members = gallery.withColumn("bucket", F.explode(self.buckets_of("vector")))
        skewed_sizes = (
            members.groupBy("bucket")
            .count()
            .filter(F.col("count") > CROWDING * expected_size)
        )
        skewed_sizes = dict(
            skewed_sizes.orderBy(F.desc("count"), "bucket").take(
                MAX_CROWDED_PER_TABLE * len(self.planes)
            )
        )
        if skewed_sizes:
            centres = _median_directions(
                members.filter(
                    F.expr(f"bucket IN ({', '.join(map(str, skewed_sizes))})")
                )
            )
            for bucket, size in skewed_sizes.items():
                self.crowded[bucket] = centres[bucket], math.floor(
                    math.log2(size / expected_size)
                )


def _calibrate(
    gallery: DataFrame,
    ground_truth: pa.Table,
    recall: float,
    max_tables: int,
    seed: int,
) -> tuple[list[HashTables], float]:
    """Add hash tables until ``recall`` or ``max_tables`` is reached; return the table batches and achieved recall."""
    if not len(ground_truth):
        return [], 1.0
    gallery_size = gallery.count()
    rng = np.random.default_rng(seed)
    n_bits = max(
        1,
        math.ceil(
            math.log2(gallery_size / min(math.sqrt(gallery_size), MAX_BUCKET_ROWS))
        ),
    )
    centre = _median_directions(gallery)[0]
    table_batches = []
    hits = np.zeros(len(ground_truth), bool)
    for n_built in range(0, max_tables, TABLES_PER_PASS):
        tables = HashTables.draw(
            rng, min(TABLES_PER_PASS, max_tables - n_built), n_bits, centre
        )
        tables.divide_crowded(gallery, gallery_size / 2**n_bits)
        collisions = tables.buckets(
            to_matrix(ground_truth["vector"])
        ) == tables.buckets(to_matrix(ground_truth["neighbour"]))
        cumulative_hits = np.logical_or.accumulate(collisions, axis=1) | hits[:, None]
        tables.planes = tables.planes[
            : cumulative_hits.mean(axis=0).searchsorted(recall) + 1
        ]
        table_batches.append(tables)
        hits = cumulative_hits[:, len(tables.planes) - 1]
        if hits.mean() >= recall:
            break
    return table_batches, float(hits.mean())


def _median_directions(members: DataFrame) -> dict[int, np.ndarray]:
    """Collect the approximate component-wise median of the unit vectors in each bucket.

    The number of buckets must be bounded. Unlike the mean, the median stays inside a dense cluster.
    """

    @F.arrow_udf("array<double>")
    def normalize_vectors(vectors: pa.Array) -> pa.Array:
        return from_matrix(normalize_rows(to_matrix(vectors)))

    components = members.select(
        "bucket", F.posexplode(normalize_vectors("vector")).alias("axis", "value")
    )
    medians = (
        components.groupBy("bucket", "axis")
        .agg(F.percentile_approx("value", 0.5, 100).alias("median"))
        .toArrow()
    )
    medians, buckets = medians.sort_by(
        [("bucket", "ascending"), ("axis", "ascending")]
    ), np.unique(medians["bucket"])
    return dict(
        zip(buckets.tolist(), medians["median"].to_numpy().reshape(len(buckets), -1))
    )


def _drop_excess_duplicates(gallery: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that cannot appear in any top ``k``.

    Ties are broken by lowest id, so only the first ``k`` duplicates outside any given group can match.
    """
    for partition_cols, max_copies in ((["vector", "group"], k), (["vector"], 2 * k)):
        copy_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy("id")
        )
        gallery = (
            gallery.withColumn("copy", copy_number)
            .filter(F.col("copy") <= max_copies)
            .drop("copy")
        )
    return gallery


def _combine_queries_and_gallery(queries: DataFrame, gallery: DataFrame) -> DataFrame:
    """Materialize the deduplicated union of the queries and the gallery.

    ``asks`` flags query rows and ``answers`` flags gallery rows. The similarity threshold ``floor`` starts at -1.
    """
    combined = queries.withColumn("asks", F.lit(True)).unionByName(
        gallery.withColumn("asks", F.lit(False))
    )
    role_flags = [
        F.bool_or("asks").alias("asks"),
        F.bool_or(~F.col("asks")).alias("answers"),
    ]
    return materialize(
        combined.groupBy(*gallery.columns)
        .agg(*role_flags)
        .withColumn("floor", F.lit(-1.0))
    )


def _with_similarity_thresholds(
    members: DataFrame, neighbours: DataFrame, k: int
) -> DataFrame:
    """Materialize ``members`` with ``floor`` set to the similarity of each row's ``k``-th match, or -1 if absent."""
    thresholds = neighbours.filter(F.col("rank") == k).selectExpr(
        "id", "similarity AS floor"
    )
    return materialize(
        members.drop("floor").join(thresholds, "id", "left").fillna(-1.0, ["floor"])
    )


class _BucketSearch:
    """Compares queries with gallery rows in the same ``bucket`` and counts the comparisons."""

    def __init__(self, k: int, decimals: int, tile_rows: int):
        self.k = k
        self.decimals = decimals
        self.tile_rows = tile_rows
        self.n_compared = 0

    def matches(self, members: DataFrame) -> DataFrame:
        """Return each query's top matches that meet its ``floor`` threshold, for every tile of its buckets."""
        counts = [
            F.count_if("asks").alias("n_asking"),
            F.count_if("answers").alias("n_answering"),
        ]
        bucket_sizes = materialize(
            members.groupBy("bucket")
            .agg(*counts)
            .filter("n_asking > 0 AND n_answering > 0")
        )
        totals = bucket_sizes.selectExpr(
            "sum(double(n_asking) * n_answering)",
            "sum(greatest(n_asking, n_answering))",
        )
        n_compared, n_copies = (total or 0 for total in totals.first())
        self.n_compared += n_compared

        # A bucket's tiles form a grid. Replicate each query across one grid row and each gallery row down one column.
        height, width = (
            F.ceil(F.col(count_col) / self.tile_rows)
            for count_col in ("n_asking", "n_answering")
        )
        grid_row, grid_column = (
            F.pmod(F.xxhash64("id"), length) for length in (height, width)
        )
        query_tiles = F.when(
            F.col("asks"), F.sequence(grid_row * width, (grid_row + 1) * width - 1)
        )
        gallery_tiles = F.when(
            F.col("answers"), F.sequence(grid_column, height * width - 1, width)
        )
        tiles = F.array_distinct(
            F.flatten(F.array_compact(F.array(query_tiles, gallery_tiles)))
        )
        replicated = lookup(members, bucket_sizes, ["bucket"]).withColumn(
            "tile", F.explode(tiles)
        )
        is_query = (F.col("asks") & (F.floor(F.col("tile") / width) == grid_row)).alias(
            "asks"
        )
        is_gallery = (F.col("answers") & (F.col("tile") % width == grid_column)).alias(
            "answers"
        )
        replicated = replicated.select(
            "bucket", "tile", "id", "vector", "group", "floor", is_query, is_gallery
        )

        k = self.k
        decimals = self.decimals
        id_type = members.schema["id"].dataType.simpleString()
        tiled = repartition_for_compute(
            replicated, "bucket", "tile", min_tasks=n_copies // COPIES_PER_TASK
        )
        return tiled.groupBy("bucket", "tile").applyInArrow(
            lambda tile: _top_k_from_other_groups(tile, k, decimals),
            f"id {id_type}, neighbour_id {id_type}, similarity double, level long",
        )

    def best(self, matches: DataFrame, previous: DataFrame | None = None) -> DataFrame:
        """Merge ``matches`` with any ``previous`` results, deduplicate pairs and return the top ``k`` per query."""
        if previous is not None:
            matches = matches.unionByName(previous.drop("rank"))
        scores = [F.max(name).alias(name) for name in ("similarity", "level")]
        pairs = matches.groupBy("id", "neighbour_id").agg(*scores)
        ranked = top_k(pairs, "level", self.k, "neighbour_id", by=["id"])
        return ranked.select("id", "rank", "neighbour_id", "similarity", "level")


def _top_k_from_other_groups(tile: pa.Table, k: int, decimals: int) -> pa.Table:
    queries = tile.filter(tile["asks"])
    gallery = tile.filter(tile["answers"]).sort_by("id")
    if not len(queries) or not len(gallery):
        empty_ids = dict.fromkeys(["id", "neighbour_id"], tile["id"][:0])
        return pa.table(
            empty_ids | {"similarity": np.empty(0), "level": np.empty(0, np.int64)}
        )
    query_vectors, gallery_vectors = (
        normalize_rows(to_matrix(table["vector"])) for table in (queries, gallery)
    )
    distinct_groups = gallery["group"].drop_null().unique()
    query_groups = (
        pc.index_in(queries["group"], distinct_groups).fill_null(-1).to_numpy()
    )
    gallery_groups = (
        pc.index_in(gallery["group"], distinct_groups).fill_null(-2).to_numpy()
    )
    blocks = []
    block_rows = math.ceil(BLOCK_COSINES / len(gallery_vectors))
    thresholds = queries["floor"].to_numpy()
    for start in range(0, len(query_vectors), block_rows):
        row_slice = slice(start, start + block_rows)
        cosines = np.where(
            query_groups[row_slice, None] == gallery_groups,
            -np.inf,
            query_vectors[row_slice] @ gallery_vectors.T,
        )
        rows, *rest = top_k_in_block(
            cosines, np.arange(len(gallery_vectors)), thresholds[row_slice], k, decimals
        )
        blocks.append((start + rows, *rest))
    rows, columns, similarity, quantized_similarity = map(np.concatenate, zip(*blocks))
    ids = {"id": queries["id"].take(rows), "neighbour_id": gallery["id"].take(columns)}
    return pa.table(
        ids
        | {
            "similarity": similarity.round(COSINE_DECIMALS) + 0.0,
            "level": quantized_similarity,
        }
    )
