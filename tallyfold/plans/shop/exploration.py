"""Exploratory analysis of the purchase log: column profiles, key distributions and suspicious accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.dates import date_keys, truncate_to_month, year_month
from tallyfold.functions.numbers import amount_to_double
from tallyfold.operators.core import profiling, ranking
from tallyfold.operators.purchases import sales
from tallyfold.operators.purchases.periods import filter_months
from tallyfold.sources.tables import read_table

PROFILED_COLUMNS = (
    "order_id",
    "product_id",
    "description",
    "quantity",
    "price",
    "customer_id",
    "total",
)
KEY_COUNT_NAMES = {
    "customer_id": "n_customers",
    "order_id": "n_orders",
    "product_id": "n_products",
}
SUSPICIOUS_CODES = {
    "test_lines": ("TEST001", "TEST002"),
    "adjust_lines": ("ADJUST",),
    "post_lines": ("POST",),
}


def purchase_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the purchase log's columns: counts, moments and exact quartiles, or the mode for string columns."""
    return profiling.profile_columns(
        read_table(spark, data_dir, "purchase_log"), PROFILED_COLUMNS
    )


def approx_line_quartiles(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate monthly quartiles of quantity, price and total in a single pass."""
    purchases = read_table(spark, data_dir, "purchase_log").withColumn(
        "month", truncate_to_month("order_date")
    )
    quartiles = profiling.approximate_quartiles(
        purchases, ["quantity", "price", "total"], ["month"], rank_error
    )
    return quartiles.select(
        year_month("month"), "column_name", "n", "q1", "median", "q3"
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer, order and product counts per month and overall (``all``)."""
    purchases = read_table(spark, data_dir, "purchase_log").withColumn(
        "month", truncate_to_month("order_date")
    )
    return profiling.approximate_distinct_counts(
        purchases, list(KEY_COUNT_NAMES), "month"
    ).select(
        F.when(F.col("is_overall"), "all")
        .otherwise(year_month("month"))
        .alias("period"),
        F.col("n_rows").alias("n_lines"),
        *[F.col(f"{key}_nunique").alias(name) for key, name in KEY_COUNT_NAMES.items()],
    )


def daily_key_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    after: str | None = None,
    before: str | None = None,
) -> DataFrame:
    """Compute exact distinct customer, order and product counts per day, optionally filtered to a month range."""
    purchases = filter_months(
        read_table(spark, data_dir, "purchase_log"), after, before
    )
    daily_keys = purchases.withColumn("keys", date_keys("order_date")).select(
        "keys.*", *KEY_COUNT_NAMES
    )
    counts = profiling.distinct_counts(
        daily_keys, list(KEY_COUNT_NAMES), by=["year_month", "day"]
    )
    return counts.toDF("year_month", "day", *KEY_COUNT_NAMES.values())


def key_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the sorted distinct product and order ids into deciles to show the id formats in use."""
    return ranking.key_deciles(
        read_table(spark, data_dir, "purchase_log"), ["product_id", "order_id"]
    )


def purchase_lookup_pages(
    spark: SparkSession, data_dir: str, *, product_id: str = "M", page_size: int = 500
) -> DataFrame:
    """Return the first page of manual entries and the second page for the customer with most lines, in file order."""
    purchases = read_table(spark, data_dir, "purchase_log")
    columns = [
        "line_no",
        "order_id",
        "product_id",
        "order_date",
        "customer_id",
        "total",
    ]
    line_counts = sales.customer_spend(purchases).select("customer_id", "n_lines")
    # Collect the customer id so that the filter uses a literal and is pushed down to the scan.
    top_customer = ranking.top_k(line_counts, "n_lines", 1, "customer_id").first()

    def get_page(
        lookup_name: str, filters: dict[str, object], page_index: int
    ) -> DataFrame:
        page = ranking.sorted_page(
            ranking.lookup_rows(purchases, filters, columns),
            ["line_no"],
            page_index * page_size,
            page_size,
        )
        return page.select(F.lit(lookup_name).alias("lookup"), "row_no", *columns)

    customer_id = top_customer["customer_id"] if top_customer else None
    return get_page("manual", {"product_id": product_id}, 0).union(
        get_page("busiest", {"customer_id": customer_id}, 1)
    )


def monthly_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cancelled and non-cancelled orders by month."""
    summary = sales.cancellation_summary(read_table(spark, data_dir, "purchase_log"))
    count_columns = ["n_lines", "n_orders", "n_customers", "quantity"]
    return summary.select(
        year_month("month"),
        "cancelled",
        *count_columns,
        amount_to_double("total").alias("total"),
    )


def service_account_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List accounts that used test, adjustment or postage codes and so may not be real customers."""
    accounts = sales.service_code_customers(
        read_table(spark, data_dir, "purchase_log"), SUSPICIOUS_CODES
    )
    return accounts.withColumn("net_total", amount_to_double("net_total"))
