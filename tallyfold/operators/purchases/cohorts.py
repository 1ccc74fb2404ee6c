"""Monthly cohorts of high-spending customers and their retention."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.dates import month_range
from tallyfold.operators.core.ranking import top_k
from tallyfold.operators.purchases.sales import customer_spend


def spend_cohorts(log: DataFrame, threshold: float) -> DataFrame:
    """Return the (customer, month) pairs with total spend above ``threshold``."""
    return customer_spend(log, monthly=True).filter(F.col("total") > threshold)


def top_customers_per_month(log: DataFrame, n: int) -> DataFrame:
    """Return each month's top ``n`` customers by spend with their ``rank``; ties go to the lower id."""
    return top_k(
        customer_spend(log, monthly=True), "total", n, "customer_id", by=["month"]
    )


def is_retained_for(months: int) -> Column:
    """Return whether a customer in a cohort table remains a member in each of the next ``months`` months.

    A customer has at most one row per month, so the row ``months`` rows ahead is exactly ``months`` months later only
    if there are no gaps.
    """
    lead_month = F.lead("month", months).over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    return lead_month.eqNullSafe(F.add_months("month", months))


def cohort_overlap(
    cohorts: DataFrame, horizons: Mapping[str, int], span: tuple[Column, Column]
) -> DataFrame:
    """Return the ``cohort_size`` and the retained member count per named horizon for each month in ``span``.

    Horizons are in months. A count is null if its horizon extends past the end of the span.
    """
    _, last_month = span
    retention_flags = cohorts.select(
        "month",
        *[is_retained_for(months).alias(name) for name, months in horizons.items()]
    )
    retention_counts = retention_flags.groupBy("month").agg(
        F.count("*").alias("cohort_size"),
        *[F.count_if(name).alias(name) for name in horizons]
    )
    calendar = cohorts.sparkSession.range(1, numPartitions=1).select(
        F.explode(month_range(*span)).alias("month")
    )
    observable_counts = {
        name: F.when(F.add_months("month", months) <= last_month, F.col(name))
        for name, months in horizons.items()
    }
    return (
        calendar.join(retention_counts, "month", "left")
        .fillna(0)
        .withColumns(observable_counts)
    )
