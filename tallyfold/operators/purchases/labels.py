"""Monthly spend threshold labels and features describing prior customer activity."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.catalog import spend_band
from tallyfold.functions.dates import (
    epoch_features,
    truncate_to_month,
    month_start,
    month_range,
    year_month,
)
from tallyfold.functions.numbers import amount_to_double, safe_divide
from tallyfold.operators.purchases.periods import is_before, is_in, month_span
from tallyfold.operators.purchases.sales import customer_lines, customer_spend

SPEND_THRESHOLD = 300
ACTIVITY_MONTHS = 10


def known_customers(log: DataFrame, month: str, inclusive: bool = False) -> DataFrame:
    """Return the distinct customers with an order line before ``month``, or through its end if ``inclusive``."""
    return (
        customer_lines(log)
        .filter(is_before(month, int(inclusive)))
        .select("customer_id")
        .distinct()
    )


def spend_labels(
    log: DataFrame, month: str, threshold: float = SPEND_THRESHOLD
) -> DataFrame:
    """Return the ``total`` in ``month`` for each customer seen before it, with ``label`` 1 if above ``threshold``."""
    lines = customer_lines(log).filter(is_before(month, 1))
    totals = lines.groupBy("customer_id").agg(
        F.bool_or(is_before(month)).alias("known"), _total_in(month)
    )
    return totals.filter("known").select(
        "customer_id", F.lit(month).alias("year_month"), *_label_columns(threshold)
    )


def spend_targets(
    log: DataFrame, month: str, threshold: float = SPEND_THRESHOLD
) -> DataFrame:
    """Build forecast targets like ``spend_labels``, but include new customers and use an inclusive threshold."""
    totals = (
        customer_lines(log)
        .filter(is_before(month, 1))
        .groupBy("customer_id")
        .agg(_total_in(month))
    )
    label = (F.col("total") >= threshold).cast("int")
    return totals.select(
        "customer_id", amount_to_double("total").alias("total"), label.alias("label")
    )


def spend_label_history(
    log: DataFrame, threshold: float = SPEND_THRESHOLD
) -> DataFrame:
    """Compute ``spend_labels`` for every month of the log at once."""
    _, last_month = month_span(log)
    months = F.explode(month_range(F.add_months("first_month", 1), last_month))
    customer_months = _spend_histories(log).select(
        "customer_id", "by_month", months.alias("month")
    )
    return customer_months.withColumn("total", _spend_in(F.col("month"))).select(
        year_month("month"), "customer_id", *_label_columns(threshold)
    )


def attach_spend_labels(
    df: DataFrame, log: DataFrame, threshold: float = SPEND_THRESHOLD
) -> DataFrame:
    """Add the ``label`` for each row's customer and ``year_month``; null if the customer has no earlier orders."""
    month = F.concat("year_month", F.lit("-01")).try_cast("date")
    label = F.when(
        F.col("first_month") < month, (_spend_in(month) > threshold).cast("int")
    )
    return df.join(_spend_histories(log), "customer_id", "left").select(
        *df.columns, label.alias("label")
    )


def active_month_profile(
    log: DataFrame,
    months: Sequence[str],
    lookback: int = ACTIVITY_MONTHS,
    threshold: float = SPEND_THRESHOLD,
) -> DataFrame:
    """Aggregate each existing customer's activity over the ``lookback`` months before each of ``months``.

    ``count_m`` is the number of active months, ``sum_m`` the spend, ``mean_m`` the spend per active month and ``band``
    its spend band. ``total`` and ``label`` describe the target month, as in ``spend_labels``, and are computed in the
    same pass.
    """
    month = F.col("month")
    target_month = F.col("target")
    monthly_spend = customer_spend(log.filter(is_before(max(months), 1)), monthly=True)
    target_months = F.explode(
        F.lit([month_start(month_str) for month_str in dict.fromkeys(months)])
    )
    in_lookback = (month >= F.add_months(target_month, -lookback)) & (
        month < target_month
    )
    profiles = (
        monthly_spend.select("*", target_months.alias("target"))
        .groupBy("target", "customer_id")
        .agg(
            F.min(month).alias("first_month"),
            F.count_if(in_lookback).cast("int").alias("count_m"),
            amount_to_double(F.sum(F.when(in_lookback, F.col("total")))).alias("sum_m"),
            F.coalesce(
                F.sum(F.when(month == target_month, F.col("total"))), F.lit(0)
            ).alias("total"),
        )
        .filter(F.col("first_month") < target_month)
        .withColumn("mean_m", safe_divide(F.col("sum_m"), F.col("count_m")))
    )
    band = spend_band(F.col("mean_m")).alias("band")
    return profiles.select(
        year_month(target_month),
        "customer_id",
        "count_m",
        "sum_m",
        "mean_m",
        band,
        *_label_columns(threshold),
    )


def months_over_threshold(
    log: DataFrame, month: str, threshold: float = SPEND_THRESHOLD
) -> DataFrame:
    """For each customer seen before ``month``, count the prior months with spend above ``threshold`` as ``n_months``.

    Only months after the most recent month with no sales at all, including guest orders, are counted.
    """
    prior_lines = log.filter(is_before(month))
    previous_month = F.lit(month_start(month, -1))
    active_months = prior_lines.select(
        truncate_to_month("order_date").alias("month")
    ).distinct()
    calendar = active_months.agg(F.collect_list("month").alias("open"))
    gap_candidates = F.array_append(
        F.transform("open", lambda active_month: F.add_months(active_month, -1)),
        previous_month,
    )
    last_gap_month = calendar.select(
        F.array_max(F.array_except(gap_candidates, "open"))
    ).scalar()
    monthly_spend = customer_spend(prior_lines, monthly=True).withColumn(
        "last_closed", last_gap_month
    )
    is_qualifying_month = (F.col("month") > F.col("last_closed")) & (
        F.col("total") > threshold
    )
    return monthly_spend.groupBy("customer_id").agg(
        F.count_if(is_qualifying_month).cast("int").alias("n_months")
    )


def last_purchase_day(
    log: DataFrame, origin: date | str, month: str, threshold: float = SPEND_THRESHOLD
) -> DataFrame:
    """Return each customer's last purchase as a timestamp, days since ``origin`` and log time, with their label."""
    last_purchase = F.col("last_purchase")
    customers = customer_lines(log).groupBy("customer_id")
    return customers.agg(
        F.max("order_date").alias("last_purchase"), _total_in(month)
    ).select(
        "customer_id",
        last_purchase,
        F.datediff(F.to_date(last_purchase), F.lit(str(origin)).cast("date")).alias(
            "days_from_origin"
        ),
        epoch_features(last_purchase)["log_time"].alias("log_time"),
        *_label_columns(threshold),
    )


def _total_in(month: str) -> Column:
    return F.coalesce(F.sum(F.when(is_in(month), F.col("total"))), F.lit(0)).alias(
        "total"
    )


def _label_columns(threshold: float) -> list[Column]:
    return [
        amount_to_double("total").alias("total"),
        (F.col("total") > threshold).cast("int").alias("label"),
    ]


def _spend_histories(log: DataFrame) -> DataFrame:
    """Return one row per customer with their ``first_month`` and a map from active month to total spend."""
    by_month = F.map_from_entries(F.collect_list(F.struct("month", "total")))
    monthly_spend = customer_spend(log, monthly=True)
    return monthly_spend.groupBy("customer_id").agg(
        F.min("month").alias("first_month"), by_month.alias("by_month")
    )


def _spend_in(month: Column) -> Column:
    return F.coalesce(F.try_element_at("by_month", month), F.lit(0))
