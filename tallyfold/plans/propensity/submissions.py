"""Validation, evaluation and blending of stored spend predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators.core.profiling import key_coverage
from tallyfold.operators.evaluation import metrics
from tallyfold.operators.evaluation.ensembles import average_predictions
from tallyfold.operators.purchases.labels import attach_spend_labels, known_customers
from tallyfold.plans.defaults import TEST_MONTH
from tallyfold.sources.csv_files import read_side_table
from tallyfold.sources.sinks import write_csv
from tallyfold.sources.tables import read_table
from tallyfold.workspace import materialize, resolve_output_folder


def submission_template(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = TEST_MONTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a submission template with probability 0 for every customer who can be scored for ``month``."""
    customers = known_customers(read_table(spark, data_dir, "purchase_log"), month)
    template = materialize(customers.withColumn("probability", F.lit(0.0)))
    write_csv(
        template, f"{resolve_output_folder(spark, output_dir, 'template')}/template"
    )
    return template


def template_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers that appear in either the purchase log or the submission template, but not both."""
    template = read_table(spark, data_dir, "spend_scores").filter(
        F.col("kind") == "template"
    )
    return key_coverage(
        read_table(spark, data_dir, "purchase_log"),
        template,
        "customer_id",
        ("log", "template"),
    )


def submission_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC, precision, recall and F1 for each stored submission against the actual spend labels."""
    return metrics.binary_report(
        _read_labelled_scores(spark, data_dir, "test"),
        by=["year_month", "model", "fold"],
    )


def evaluate_submission_files(
    spark: SparkSession, labels_csv: str, submission_csv: str
) -> DataFrame:
    """Evaluate a submission CSV against a label CSV, dropping duplicate rows and joining on ``customer_id``."""
    labels = read_side_table(spark, labels_csv, "labels").distinct()
    submission = read_side_table(spark, submission_csv, "predictions").distinct()
    return metrics.binary_report(submission.join(labels, "customer_id", "left"))


def fold_auc_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-fold, mean and pooled AUC for the stored out-of-fold predictions."""
    return metrics.fold_auc_report(
        _read_labelled_scores(spark, data_dir, "oof"), by=["year_month", "model"]
    )


def stored_prediction_blend(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Average stored test predictions over folds and then over models, and write one submission per month."""
    blend = materialize(
        average_predictions(
            _read_stored_scores(spark, data_dir, "test"), ["year_month", "customer_id"]
        )
    )
    output_path = f"{resolve_output_folder(spark, output_dir, 'blend')}/submission"
    write_csv(
        blend.select("year_month", "customer_id", "probability"),
        output_path,
        partition_by=["year_month"],
    )
    return blend


def _read_stored_scores(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "spend_scores")
        .filter(F.col("kind") == kind)
        .drop("kind")
        .distinct()
    )


def _read_labelled_scores(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return attach_spend_labels(
        _read_stored_scores(spark, data_dir, kind),
        read_table(spark, data_dir, "purchase_log"),
    )
