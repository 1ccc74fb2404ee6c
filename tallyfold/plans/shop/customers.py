"""Monthly customer spend, top spenders and cohort retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.dates import year_month
from tallyfold.functions.numbers import amount_to_double
from tallyfold.operators.core.profiling import histogram
from tallyfold.operators.core.ranking import top_k
from tallyfold.operators.core.statistics import aggregate_features
from tallyfold.operators.purchases import cohorts, sales
from tallyfold.operators.purchases.habits import HABIT_RULE
from tallyfold.operators.purchases.labels import SPEND_THRESHOLD
from tallyfold.operators.purchases.periods import month_span
from tallyfold.sources.tables import read_table
from tallyfold.workspace import materialize

# Number of subsequent months a customer must remain in the cohort for each retention metric.
RETENTION_HORIZONS = {"kept_next": 1, "kept_four": 3}


def customer_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense monthly series of merchandise spend per customer, and flag the top five by lifetime spend."""
    purchases = read_table(spark, data_dir, "purchase_log")
    monthly_spend = materialize(
        sales.customer_spend(sales.drop_service_codes(purchases), monthly=True)
    )
    lifetime_spend = monthly_spend.groupBy("customer_id").agg(
        F.sum("total").alias("total")
    )
    top_customer_ids = (
        top_k(lifetime_spend, "total", 5, "customer_id")
        .agg(F.collect_list("customer_id"))
        .scalar()
    )
    return sales.dense_monthly_series(
        monthly_spend, "customer_id", ["quantity", "total"], month_span(purchases)
    ).select(
        "customer_id",
        year_month("month"),
        "quantity",
        amount_to_double("total").alias("total"),
        F.array_contains(top_customer_ids, F.col("customer_id")).alias("top_five"),
    )


def account_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase regularity and amount distribution features per account, for bot detection.

    All guest purchases are grouped into one account with a null id.
    """
    return aggregate_features(
        read_table(spark, data_dir, "purchase_log"), ["customer_id"], HABIT_RULE
    )


def monthly_spend_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact monthly quartiles of spend per active customer, and the share above the spend threshold."""
    quartiles = sales.monthly_spend_quartiles(
        read_table(spark, data_dir, "purchase_log"), SPEND_THRESHOLD
    )
    share = F.col("share_over").alias(f"share_over_{SPEND_THRESHOLD}")
    return quartiles.select(
        year_month("month"), "n_customers", "q1", "median", "q3", share
    )


def monthly_spend_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 10
) -> DataFrame:
    """Compute a histogram of spend per active customer for each month."""
    monthly_spend = sales.customer_spend(
        read_table(spark, data_dir, "purchase_log"), monthly=True
    )
    counts = histogram(monthly_spend, "total", bins, by=["month"])
    return counts.select(
        year_month("month"),
        "bin",
        "lower_edge",
        "upper_edge",
        F.col("n").alias("n_customers"),
    )


def top_spenders_per_month(
    spark: SparkSession, data_dir: str, *, n: int = 200
) -> DataFrame:
    """Rank each month's top ``n`` spenders. ``stays`` flags those still ranked next month (null in the last month)."""
    purchases = read_table(spark, data_dir, "purchase_log")
    _, last_month = month_span(purchases)
    is_retained = F.when(F.col("month") < last_month, cohorts.is_retained_for(1))
    return cohorts.top_customers_per_month(purchases, n).select(
        year_month("month"),
        "rank",
        "customer_id",
        amount_to_double("total").alias("total"),
        is_retained.alias("stays"),
    )


def wholesale_cohort_retention(
    spark: SparkSession, data_dir: str, *, limit: float = 1000
) -> DataFrame:
    """Compute monthly cohort size and 1- and 3-month retention for wholesale candidates (spend above ``limit``)."""
    purchases = read_table(spark, data_dir, "purchase_log")
    return _compute_retention(cohorts.spend_cohorts(purchases, limit), purchases)


def top_spender_retention(
    spark: SparkSession, data_dir: str, *, n: int = 200
) -> DataFrame:
    """Count how many of each month's top ``n`` spenders remain in the top ``n`` for 1 and 3 months."""
    purchases = read_table(spark, data_dir, "purchase_log")
    return _compute_retention(cohorts.top_customers_per_month(purchases, n), purchases)


def _compute_retention(cohort_members: DataFrame, purchases: DataFrame) -> DataFrame:
    overlap = cohorts.cohort_overlap(
        cohort_members, RETENTION_HORIZONS, month_span(purchases)
    )
    return overlap.select(year_month("month"), "cohort_size", *RETENTION_HORIZONS)
