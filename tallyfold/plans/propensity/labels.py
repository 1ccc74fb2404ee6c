"""Spend labels, cross-validation folds, and exploratory analysis of predictors of high spend."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.catalog import SPEND_BAND_EDGES, bucketize
from tallyfold.operators.core.profiling import histogram
from tallyfold.operators.features import classing
from tallyfold.operators.features.matrix import feature_matrix
from tallyfold.operators.features.optimal_classing import optimal_classes
from tallyfold.operators.learning.splits import DEFAULT_SEED, stratified_folds
from tallyfold.operators.purchases import labels
from tallyfold.operators.purchases.periods import PERIOD_PRESETS
from tallyfold.plans.defaults import TEST_MONTH, TRAIN_MONTH
from tallyfold.sources.tables import read_table

RECENCY_ORIGIN = "2009-11-01"


def spend_label_backfill(
    spark: SparkSession, data_dir: str, *, threshold: float = labels.SPEND_THRESHOLD
) -> DataFrame:
    """Backfill labels (spend above ``threshold``) for each customer and every month after their first."""
    return labels.spend_label_history(
        read_table(spark, data_dir, "purchase_log"), threshold
    )


def months_over_threshold(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = TEST_MONTH,
    threshold: float = labels.SPEND_THRESHOLD
) -> DataFrame:
    """Count the months before ``month`` in which each customer's spend exceeded ``threshold``."""
    return labels.months_over_threshold(
        read_table(spark, data_dir, "purchase_log"), month, threshold
    )


def last_purchase_recency(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = TRAIN_MONTH,
    origin: str = RECENCY_ORIGIN
) -> DataFrame:
    """Return each customer's last purchase time with their spend and label for ``month``."""
    return labels.last_purchase_day(
        read_table(spark, data_dir, "purchase_log"), origin, month
    )


def recency_histogram(
    spark: SparkSession, data_dir: str, *, month: str = TRAIN_MONTH, bins: int = 10
) -> DataFrame:
    """Compute a histogram of customers' last purchase day for each label."""
    recency = last_purchase_recency(spark, data_dir, month=month)
    return histogram(recency, "days_from_origin", bins, by=["label"]).withColumnRenamed(
        "n", "n_customers"
    )


def stratified_customer_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = TRAIN_MONTH,
    folds: int = 10,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign the training customers to shuffled folds, stratified by label."""
    customers = labels.spend_labels(read_table(spark, data_dir, "purchase_log"), month)
    return stratified_folds(customers, "customer_id", k=folds, seed=seed)


def information_value(
    spark: SparkSession, data_dir: str, *, month: str = TRAIN_MONTH
) -> DataFrame:
    """Compute the information value of the active month count and the mean spend per active month."""
    profiles = labels.active_month_profile(
        read_table(spark, data_dir, "purchase_log"), [month]
    )
    bins = {
        "count_m": F.col("count_m"),
        "mean_m": bucketize(F.col("mean_m"), SPEND_BAND_EDGES),
    }
    return classing.information_value(profiles, bins)


def coarse_classing(
    spark: SparkSession, data_dir: str, *, month: str = TRAIN_MONTH, width: int = 10
) -> DataFrame:
    """Merge fine bins of historical spend into coarse bins with a monotonically increasing positive rate."""
    profiles = labels.active_month_profile(
        read_table(spark, data_dir, "purchase_log"), [month]
    )
    return classing.coarse_classes(profiles, F.floor(F.col("sum_m") / width))


def feature_matrix_classing(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = TRAIN_MONTH,
    n_fine: int = 20,
    max_bins: int = 5
) -> DataFrame:
    """Screen all 1,764 features with optimal binning, scoring each feature and its bins."""
    matrix = feature_matrix(
        read_table(spark, data_dir, "purchase_log"), [month], PERIOD_PRESETS["recent"]
    )
    return optimal_classes(matrix.rows, matrix.names, n_fine, max_bins)
