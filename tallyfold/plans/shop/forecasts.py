"""Monthly spend forecasts per customer, based on the preceding ten weeks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators.purchases.forecasting import (
    forecast_spend,
    forecast_with_changepoints,
    resample_spend,
)
from tallyfold.operators.purchases.labels import spend_targets
from tallyfold.plans.defaults import TRAIN_MONTH
from tallyfold.sources.sinks import write_csv
from tallyfold.sources.tables import read_table
from tallyfold.workspace import materialize, resolve_output_folder


def weekly_spend_series(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = TRAIN_MONTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Resample purchases into a gap-filled series of ten weekly points per customer, and write it as CSV."""
    series = materialize(
        resample_spend(read_table(spark, data_dir, "purchase_log"), month)
    )
    write_csv(
        series, f"{resolve_output_folder(spark, output_dir, 'weekly_spend')}/series"
    )
    return series


def spend_forecast_job(
    spark: SparkSession, data_dir: str, *, month: str = TRAIN_MONTH
) -> DataFrame:
    """Forecast each customer's 30-day spend from a linear trend in weekly spend, and attach the actuals."""
    purchases = read_table(spark, data_dir, "purchase_log")
    return attach_targets(
        forecast_spend(resample_spend(purchases, month)),
        spend_targets(purchases, month),
    )


def changepoint_spend_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = TRAIN_MONTH,
    flexibility: float = 0.5,
    weeks: int = 10,
) -> DataFrame:
    """Forecast spend like ``spend_forecast_job``, but with a piecewise linear trend per customer.

    Ten points are rarely enough to detect a changepoint; increase ``weeks`` for a longer series.
    """
    purchases = read_table(spark, data_dir, "purchase_log")
    forecasts = forecast_with_changepoints(
        resample_spend(purchases, month, n=weeks), flexibility=flexibility
    )
    return attach_targets(forecasts, spend_targets(purchases, month))


def attach_targets(forecasts: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each customer's ``actual`` spend and ``label``. The job fails if a customer appears in only one input."""
    error_message = F.format_string(
        "Series and targets do not both cover customer %s.", "customer_id"
    )
    is_matched = F.col("forecast").isNotNull() & F.col("label").isNotNull()
    joined = forecasts.join(targets, "customer_id", "full").filter(
        F.assert_true(is_matched, error_message).isNull()
    )
    return joined.withColumnRenamed("total", "actual")
