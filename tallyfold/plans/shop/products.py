"""Sales reports by product and by product cluster."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfold.functions.dates import year_month
from tallyfold.functions.numbers import amount_to_double
from tallyfold.operators.core.profiling import count_above
from tallyfold.operators.core.ranking import top_k
from tallyfold.operators.core.statistics import feature_names
from tallyfold.operators.purchases import clusters, sales
from tallyfold.operators.purchases.periods import month_span
from tallyfold.sources.csv_files import read_side_table
from tallyfold.sources.sinks import write_rejected_rows
from tallyfold.sources.tables import read_table
from tallyfold.workspace import materialize, resolve_output_folder


def product_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly quantity and revenue per base product, along with its totals across all months."""
    product_window = Window.partitionBy("product")
    return sales.product_sales(
        read_table(spark, data_dir, "purchase_log"), monthly=True
    ).select(
        "product",
        year_month("month"),
        "quantity",
        amount_to_double("total").alias("total"),
        F.sum("quantity").over(product_window).alias("overall_quantity"),
        amount_to_double(F.sum("total").over(product_window)).alias("overall_total"),
    )


def top_products(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` base products by revenue and by quantity, with their latest descriptions."""
    purchases_df = read_table(spark, data_dir, "purchase_log")
    measures_df = sales.product_sales(purchases_df).unpivot(
        ["product", "quantity", "total"], ["total", "quantity"], "measure", "value"
    )
    top_df = top_k(measures_df, "value", k, "product", by=["measure"]).join(
        sales.product_names(purchases_df), "product"
    )
    return top_df.select(
        "measure",
        "rank",
        "product",
        "description",
        "quantity",
        amount_to_double("total").alias("total"),
    )


def product_revenue_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count base products with revenue above 0, 1, 10, ..., 1,000,000 to measure sales concentration."""
    cutoffs = [0, *[10**power for power in range(7)]]
    tail_df = count_above(
        sales.product_sales(read_table(spark, data_dir, "purchase_log")),
        "total",
        cutoffs,
    )
    return tail_df.select(
        "cutoff",
        F.col("n_above").alias("n_products"),
        F.col("largest").cast("double").alias("top_revenue"),
    )


def cluster_monthly_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters_csv: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return sales per product cluster for every month the log spans, and write out the unmapped products."""
    purchases_df = read_table(spark, data_dir, "purchase_log")
    code_sales_df = materialize(
        clusters.code_sales(
            purchases_df, _read_cluster_map(spark, data_dir, clusters_csv), monthly=True
        )
    )
    unmapped_by_product = code_sales_df.filter(F.col("cluster_id").isNull()).groupBy(
        F.col("code").alias("product")
    )
    write_rejected_rows(
        unmapped_by_product.agg(
            F.sum("n_lines").alias("n_lines"), F.sum("total").alias("total")
        ),
        f"{resolve_output_folder(spark, output_dir, 'cluster_sales')}/unmapped_products",
        "base products have no cluster",
    )
    monthly_df = clusters.cluster_monthly_sales(code_sales_df)
    dense_df = sales.dense_monthly_series(
        monthly_df,
        "cluster_id",
        ["total", "quantity"],
        month_span(code_sales_df, "month"),
    )
    return dense_df.select(
        "cluster_id",
        year_month("month"),
        amount_to_double("total").alias("total"),
        "quantity",
    )


def cluster_monthly_statistics(
    spark: SparkSession, data_dir: str, *, clusters_csv: str | None = None
) -> DataFrame:
    """Compute monthly order line statistics per product cluster for seasonality analysis."""
    purchases_df = read_table(spark, data_dir, "purchase_log")
    agg_spec = dict.fromkeys(["total", "quantity"], ("mean", "min", "median", "max"))
    stats_df = clusters.cluster_line_statistics(
        purchases_df, _read_cluster_map(spark, data_dir, clusters_csv), agg_spec
    )
    return stats_df.select("cluster_id", year_month("month"), *feature_names(agg_spec))


def negative_cluster_members(
    spark: SparkSession, data_dir: str, *, clusters_csv: str | None = None
) -> DataFrame:
    """List the product codes in clusters whose total revenue over the whole log is negative."""
    purchases_df = read_table(spark, data_dir, "purchase_log")
    code_sales_df = materialize(
        clusters.code_sales(
            purchases_df, _read_cluster_map(spark, data_dir, clusters_csv)
        )
    )
    return clusters.negative_clusters(code_sales_df).select(
        "code",
        "cluster_id",
        amount_to_double("cluster_total").alias("cluster_total"),
        "n_lines",
        amount_to_double("total").alias("code_total"),
    )


def _read_cluster_map(
    spark: SparkSession, data_dir: str, clusters_csv: str | None
) -> DataFrame:
    if clusters_csv:
        return read_side_table(spark, clusters_csv, "clusters")
    return read_table(spark, data_dir, "product_clusters")
