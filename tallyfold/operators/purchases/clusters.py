"""Sales by product cluster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.catalog import SERVICE_CODES, base_product_id
from tallyfold.functions.dates import truncate_to_month
from tallyfold.operators.core.statistics import Rule, aggregate_features
from tallyfold.operators.purchases.sales import sales_by

# Each service code gets its own cluster, numbered after the merchandise clusters.
FIRST_SERVICE_CLUSTER = 8


def assign_product_clusters(
    df: DataFrame, clusters: DataFrame, strict: bool = False
) -> DataFrame:
    """Add the ``cluster_id`` for each row's ``code``. Unmatched codes get null, or raise an error if ``strict``.

    Duplicate products in ``clusters`` are resolved by keeping the row with the highest ``row_no``.
    """
    cluster_lookup = clusters.groupBy(F.col("prod_id").alias("code")).agg(
        F.max_by("cluster_id", "row_no").alias("cluster_id")
    )
    service_position = F.array_position(F.lit(list(SERVICE_CODES)), F.col("code")).cast(
        "int"
    )
    cluster_id = F.when(
        service_position > 0, service_position - 1 + FIRST_SERVICE_CLUSTER
    ).otherwise(F.col("cluster_id"))
    if strict:
        cluster_id = F.coalesce(
            cluster_id,
            F.raise_error(F.format_string("Product %s has no cluster.", "code")),
        )
    return df.join(cluster_lookup, "code", "left").withColumn("cluster_id", cluster_id)


def code_sales(log: DataFrame, clusters: DataFrame, monthly: bool = False) -> DataFrame:
    """Aggregate sales per ``code`` (base product or service code), then join each code's ``cluster_id``."""
    return assign_product_clusters(sales_by(_with_code(log), "code", monthly), clusters)


def cluster_monthly_sales(monthly_code_sales: DataFrame) -> DataFrame:
    """Sum ``total`` and ``quantity`` per cluster and month, excluding codes with no cluster."""
    clustered = monthly_code_sales.filter(F.col("cluster_id").isNotNull())
    return clustered.groupBy("cluster_id", "month").agg(
        F.sum("total").alias("total"), F.sum("quantity").alias("quantity")
    )


def cluster_line_statistics(
    log: DataFrame, clusters: DataFrame, rule: Rule
) -> DataFrame:
    """Compute the statistics in ``rule`` over the order lines of each cluster and month."""
    lines = assign_product_clusters(_with_code(log), clusters).filter(
        F.col("cluster_id").isNotNull()
    )
    return aggregate_features(
        lines.withColumn("month", truncate_to_month("order_date")),
        ["cluster_id", "month"],
        rule,
    )


def negative_clusters(sales: DataFrame) -> DataFrame:
    """Return the ``code_sales`` rows whose cluster has a negative total, added as ``cluster_total``."""
    totals = sales.groupBy("cluster_id").agg(F.sum("total").alias("cluster_total"))
    return sales.join(totals.filter(F.col("cluster_total") < 0), "cluster_id")


def _with_code(log: DataFrame) -> DataFrame:
    return log.withColumn("code", base_product_id(F.col("product_id")))
