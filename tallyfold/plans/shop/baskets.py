"""Market basket analysis using co-occurrence counts and product embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.arrays import to_space_delimited, l2_normalize
from tallyfold.functions.numbers import snap_to_zero
from tallyfold.operators.core.profiling import count_above
from tallyfold.operators.core.ranking import top_k
from tallyfold.operators.learning import embeddings, hierarchy
from tallyfold.operators.learning.neighbours import (
    nearest_neighbours,
    neighbour_links,
    similar_items,
)
from tallyfold.operators.purchases import baskets
from tallyfold.operators.purchases.sales import product_sales
from tallyfold.sources.sinks import write_and_read_table, write_csv
from tallyfold.sources.tables import read_table
from tallyfold.workspace import materialize, resolve_output_folder

# Products whose distances are equal to this many decimal places merge at the same level.
DISTANCE_DECIMALS = 9


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each order's base products in file order."""
    baskets_df = baskets.baskets(read_table(spark, data_dir, "purchase_log"))
    return baskets_df.withColumn("basket_size", F.col("basket_size").cast("int"))


def order_basket_pieces(
    spark: SparkSession, data_dir: str, *, length: int = 256
) -> DataFrame:
    """List each order's base products in file order, in bounded-length chunks to support orders of any size."""
    return baskets.basket_chunks(read_table(spark, data_dir, "purchase_log"), length)


def basket_size_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count baskets with more than 0, 50, ..., 500 lines, to help size the embedding context window."""
    tail_counts = count_above(
        baskets.basket_sizes(read_table(spark, data_dir, "purchase_log")),
        "basket_size",
        range(0, 501, 50),
    )
    return tail_counts.select(
        "cutoff",
        F.col("n_above").alias("n_baskets"),
        F.col("largest").cast("int").alias("largest_size"),
    )


def co_purchase_top(spark: SparkSession, data_dir: str, *, k: int = 30) -> DataFrame:
    """Return each product's top ``k`` co-purchases, ranked by line count in the orders that contain it."""
    co_purchases = baskets.top_co_purchases(
        read_table(spark, data_dir, "purchase_log"), k
    )
    return co_purchases.select("anchor", "rank", "item", "n_lines")


def best_seller_co_purchases(
    spark: SparkSession, data_dir: str, *, n_anchors: int = 3
) -> DataFrame:
    """List all co-purchases of the top ``n_anchors`` products by revenue, with their line counts."""
    purchases = read_table(spark, data_dir, "purchase_log")
    best_sellers = top_k(product_sales(purchases), "total", n_anchors, "product").take(
        n_anchors
    )
    return baskets.co_occurrence(purchases, [row["product"] for row in best_sellers])


def weighted_co_occurrence(
    spark: SparkSession, data_dir: str, *, window: int = baskets.CO_OCCURRENCE_WINDOW
) -> DataFrame:
    """Build a sparse product co-occurrence matrix, weighting pairs by their proximity within a basket."""
    return baskets.weighted_co_occurrence(
        read_table(spark, data_dir, "purchase_log"), window
    )


def basket_embedding_study(
    spark: SparkSession, data_dir: str, *, k: int = 30, max_passes: int = 48
) -> DataFrame:
    """Train item2vec embeddings and list each product's nearest neighbours.

    As a check against raw counts, ``in_top_ten`` flags neighbours that are among the product's top ten co-purchases.
    """
    purchases = read_table(spark, data_dir, "purchase_log")
    vectors = embeddings.item2vec(purchases, max_passes=max_passes)
    agreement = baskets.neighbour_agreement(
        _find_product_neighbours(vectors, k), purchases, 10
    )
    return agreement.select(
        "product",
        "rank",
        "neighbour",
        "similarity",
        F.col("co_purchased").alias("in_top_ten"),
    )


def co_occurrence_embedding(
    spark: SparkSession, data_dir: str, *, k: int = 20, max_passes: int = 48
) -> DataFrame:
    """Factorize the weighted co-occurrence matrix into embeddings, and list each product's nearest neighbours."""
    pairs = baskets.weighted_co_occurrence(read_table(spark, data_dir, "purchase_log"))
    return _find_product_neighbours(
        embeddings.factorize_co_occurrence(pairs, max_passes=max_passes), k
    )


def co_occurrence_model_export(
    spark: SparkSession,
    data_dir: str,
    *,
    dim: int = 128,
    max_passes: int = 48,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit product embeddings and biases to the weighted co-occurrence matrix, and export them with the final loss.

    The table is written to the ``vectors`` subdirectory and can be queried with ``similar_products``.
    """
    pairs = baskets.weighted_co_occurrence(read_table(spark, data_dir, "purchase_log"))
    model = embeddings.factorize_co_occurrence(
        pairs, dim, max_passes
    ).withColumnRenamed("id", "product")
    saved_model = write_and_read_table(
        model,
        f"{resolve_output_folder(spark, output_dir, 'co_occurrence_model')}/vectors",
    )
    return saved_model.withColumns(
        {"vector": to_space_delimited("vector"), "loss": snap_to_zero(F.col("loss"))}
    )


def similar_products(
    spark: SparkSession, vectors_dir: str, product: str, *, k: int = 20
) -> DataFrame:
    """Find a product's nearest neighbours by cosine similarity in a stored table of ``product`` and ``vector``."""
    vectors = spark.read.parquet(vectors_dir).selectExpr("product AS id", "vector")
    neighbours = nearest_neighbours(vectors.filter(F.col("id") == product), vectors, k)
    return neighbours.withColumnsRenamed({"id": "product", "neighbour_id": "neighbour"})


def product_merge_tree(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 30,
    level: float = 0.25,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the full product dendrogram from item2vec embeddings, so that it can be cut at any level.

    Uses single-linkage clustering on the ``k``-nearest-neighbour graph with cosine distance. The dendrogram is written
    to the ``tree`` subdirectory, and the flat clusters at ``level`` to ``clusters``.
    """
    vectors = materialize(
        embeddings.item2vec(read_table(spark, data_dir, "purchase_log"))
    )
    merges = hierarchy.merge_tree(neighbour_links(vectors, k, DISTANCE_DECIMALS))
    output_root = resolve_output_folder(spark, output_dir, "merge_tree")
    tree = write_and_read_table(
        vectors.join(merges, "id", "left").withColumnRenamed("id", "product"),
        f"{output_root}/tree",
    )
    cut_product_tree(spark, f"{output_root}/tree", level=level, output_dir=output_root)
    return tree.withColumn("vector", to_space_delimited("vector"))


def cut_product_tree(
    spark: SparkSession,
    tree_dir: str,
    *,
    level: float = 0.25,
    output_dir: str | None = None,
) -> DataFrame:
    """Cut a stored dendrogram at distance ``level``, and write the cluster map read by ``cluster_monthly_sales``."""
    tree = spark.read.parquet(tree_dir).withColumnRenamed("product", "id")
    clusters = materialize(
        hierarchy.cut_tree(tree, level).withColumnRenamed("id", "prod_id")
    )
    write_csv(
        clusters, f"{resolve_output_folder(spark, output_dir, 'cluster_map')}/clusters"
    )
    return clusters


def product_cluster_map(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 7,
    dim: int = 32,
    max_passes: int = 48,
    max_cluster_iterations: int = 80,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster products by their L2-normalized embeddings, and project them onto two principal components.

    Rarely sold products are excluded, and products only ever sold alone get a zero vector. The cluster map is written
    as CSV in the format expected by ``cluster_monthly_sales``.
    """
    purchases = read_table(spark, data_dir, "purchase_log")
    frequent_products = product_sales(purchases).filter(
        F.col("n_lines") >= embeddings.MIN_PRODUCT_LINES
    )
    vectors = embeddings.factorize_co_occurrence(
        baskets.weighted_co_occurrence(purchases), dim, max_passes
    )
    normalized_vector = F.coalesce(
        l2_normalize(F.col("vector")), F.array_repeat(F.lit(0.0), dim)
    )
    product_vectors = frequent_products.join(
        vectors, F.col("product") == F.col("id"), "left"
    ).select(
        F.col("product").alias("prod_id"), "n_lines", normalized_vector.alias("vector")
    )
    clustered = embeddings.cluster_items(
        materialize(product_vectors), k, max_cluster_iterations
    )
    products = materialize(embeddings.project_items(clustered).drop("vector"))
    write_csv(
        products.select("prod_id", "cluster_id"),
        f"{resolve_output_folder(spark, output_dir, 'cluster_map')}/clusters",
    )
    return products


def _find_product_neighbours(vectors: DataFrame, k: int) -> DataFrame:
    return similar_items(vectors, k).withColumnsRenamed(
        {"id": "product", "neighbour_id": "neighbour"}
    )
