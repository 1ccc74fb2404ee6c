"""Sales totals by product, customer and month. Amounts are kept as decimals, so sums are exact to the cent."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.catalog import (
    BASE_PRODUCT_LENGTH,
    SERVICE_CODES,
    is_cancellation,
)
from tallyfold.functions.dates import truncate_to_month, month_range
from tallyfold.operators.core.quantiles import exact_quantiles, quartile_columns
from tallyfold.workspace import materialize


def drop_service_codes(
    log: DataFrame, codes: Sequence[str] = SERVICE_CODES
) -> DataFrame:
    """Drop lines whose ``product_id`` exactly matches one of ``codes``."""
    return log.filter(~F.col("product_id").isin(*codes))


def merchandise_lines(log: DataFrame) -> DataFrame:
    """Return merchandise lines, adding the base product id (without its variant suffix) as ``product``."""
    return drop_service_codes(log).withColumn(
        "product", F.substring("product_id", 1, BASE_PRODUCT_LENGTH)
    )


def customer_lines(log: DataFrame) -> DataFrame:
    """Return lines with a non-null ``customer_id``, which excludes guest orders."""
    return log.filter(F.col("customer_id").isNotNull())


def sales_by(lines: DataFrame, key: str, monthly: bool = False) -> DataFrame:
    """Aggregate ``n_lines``, ``quantity`` and ``total`` by ``key``, and also by ``month`` if ``monthly``."""
    group_keys = (
        [key, truncate_to_month("order_date").alias("month")] if monthly else [key]
    )
    return lines.groupBy(*group_keys).agg(
        F.count("*").alias("n_lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("total").alias("total"),
    )


def product_sales(log: DataFrame, monthly: bool = False) -> DataFrame:
    """Aggregate sales per base product, overall or per month."""
    return sales_by(merchandise_lines(log), "product", monthly)


def customer_spend(log: DataFrame, monthly: bool = False) -> DataFrame:
    """Aggregate spend per customer, overall or per month."""
    return sales_by(customer_lines(log), "customer_id", monthly)


def product_names(log: DataFrame) -> DataFrame:
    """Return each base product's latest ``description`` by ``line_no``, even if it is null or empty."""
    descriptions = (
        merchandise_lines(log)
        .groupBy("product", "description")
        .agg(F.max("line_no").alias("line_no"))
    )
    return descriptions.groupBy("product").agg(
        F.max_by("description", "line_no").alias("description")
    )


def dense_monthly_series(
    totals: DataFrame, key: str, measures: Sequence[str], span: tuple[Column, Column]
) -> DataFrame:
    """Return one row per key and month in ``span``, filling missing measures with 0.

    ``totals`` must have at most one row per key and ``month``, which bounds each key's map by the number of months.
    Gaps are filled after the aggregation, so the added rows are never shuffled.
    """
    by_month = F.map_from_entries(
        F.collect_list(F.struct("month", F.struct(*measures)))
    )
    series = totals.groupBy(key).agg(by_month.alias("by_month"))
    dense = series.select(key, "by_month", F.explode(month_range(*span)).alias("month"))
    month_values = F.try_element_at("by_month", F.col("month"))
    return dense.select(
        key,
        "month",
        *[F.coalesce(month_values[name], F.lit(0)).alias(name) for name in measures],
    )


def monthly_spend_quartiles(log: DataFrame, threshold: float) -> DataFrame:
    """Return each month's active customer count, exact spend quartiles and share of customers above ``threshold``."""
    monthly_spend = materialize(
        customer_spend(log, monthly=True).select("month", "total")
    )
    shares = monthly_spend.groupBy("month").agg(
        F.avg((F.col("total") > threshold).cast("int")).alias("share_over")
    )
    quartiles = exact_quantiles(monthly_spend, ["month"], "total").join(shares, "month")
    return quartiles.select(
        "month", F.col("n").alias("n_customers"), *quartile_columns(), "share_over"
    )


def cancellation_summary(log: DataFrame) -> DataFrame:
    """Aggregate line, order and customer counts, quantity and total by month and cancellation status."""
    group_keys = [
        truncate_to_month("order_date").alias("month"),
        is_cancellation(F.col("order_id")).alias("cancelled"),
    ]
    # Pre-aggregate by order, because the two distinct counts make Spark expand each input row into three.
    orders = log.groupBy(*group_keys, "order_id", "customer_id").agg(
        F.count("*").alias("n_lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("total").alias("total"),
    )
    return orders.groupBy("month", "cancelled").agg(
        F.sum("n_lines").alias("n_lines"),
        F.count_distinct("order_id").alias("n_orders"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.sum("quantity").alias("quantity"),
        F.sum("total").alias("total"),
    )


def service_code_customers(
    log: DataFrame, code_groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return customers who used any of the codes, with line counts per code group and lifetime order statistics."""
    code_group_counts = [
        F.count_if(F.col("product_id").isin(*codes)).alias(name)
        for name, codes in code_groups.items()
    ]
    customer_summaries = (
        customer_lines(log)
        .groupBy("customer_id")
        .agg(
            *code_group_counts,
            F.count("*").alias("n_lines"),
            F.sum("total").alias("net_total"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
    )
    return customer_summaries.filter(sum(F.col(name) for name in code_groups) > 0)
