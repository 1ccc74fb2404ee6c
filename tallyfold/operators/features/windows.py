"""Per-customer statistics over time windows of the purchase log.

Within a window, every line first gets running totals and its differences from the customer's previous line, all in
``line_no`` order. A rule (see ``tallyfold.operators.core.statistics``) then aggregates these series per customer.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.dates import epoch_seconds, start_of_day
from tallyfold.operators.core.groups import (
    IS_SKEWED_COLUMN,
    GROUP_PART_COLUMN,
    SkewAwareGroups,
    sample_rows,
    repartition_small_scan,
)
from tallyfold.operators.core.running import OrderedGroups, previous, total
from tallyfold.operators.core.statistics import (
    NUMERIC_STATISTICS,
    Aggregation,
    Rule,
    to_scaled_double,
    decimal_scale_factor,
)
from tallyfold.operators.purchases.periods import Period, filter_period
from tallyfold.operators.purchases.sales import customer_lines
from tallyfold.workspace import materialize

# A window's start and end dates. Both bounds are exclusive and fall at the start of the day.
Bounds = tuple[date, date]

# Maps each running total to its source column and partition key.
RUNNING_TOTALS = {
    f"cumsum_{amount}_by_{label}": (amount, key)
    for label, key in {
        "cust_id": "customer_id",
        "prod_id": "product_id",
        "order_id": "order_id",
    }.items()
    for amount in ("total", "quantity", "price")
}
# Maps each lag difference to its source column.
DIFFERENCES = {
    f"{column}_diff": column for column in ("order_ts", "quantity", "price", "total")
}
AMOUNTS = {name: amount for name, (amount, _) in RUNNING_TOTALS.items()} | DIFFERENCES

# 160 statistics per window.
DEFAULT_RULE: Rule = {
    **dict.fromkeys(
        ["quantity", "price", "total", *RUNNING_TOTALS], NUMERIC_STATISTICS
    ),
    "order_id": ("nunique",),
    "product_id": ("nunique",),
    "order_ts": ("first", "last"),
    **dict.fromkeys(
        DIFFERENCES, tuple(name for name in NUMERIC_STATISTICS if name != "iqr")
    ),
}
BASIC_STATISTICS = ("mean", "max", "min", "sum", "count", "std", "skew")
# Rules that can be selected by name in the configuration.
RULE_PRESETS: dict[str, Rule] = {
    "default": DEFAULT_RULE,
    "amounts": dict.fromkeys(["quantity", "price", "total"], BASIC_STATISTICS),
    "spreads": dict.fromkeys(["quantity", "price", "total"], ("range", "iqr")),
    "running_totals": dict.fromkeys(RUNNING_TOTALS, BASIC_STATISTICS),
}


def running_totals(lines_df: DataFrame) -> DataFrame:
    """Add the nine ``RUNNING_TOTALS`` columns."""
    return with_series(lines_df, RUNNING_TOTALS)


def add_row_differences(lines_df: DataFrame) -> DataFrame:
    """Add the four ``DIFFERENCES`` columns, which are null on a customer's first line."""
    return with_series(lines_df, DIFFERENCES)


def with_series(lines_df: DataFrame, series_names: Collection[str]) -> DataFrame:
    """Add ``order_ts`` and the requested running totals and differences.

    Lines without a customer count toward product and order totals; their customer totals and differences are null.
    """
    df = lines_df = lines_df.withColumn("order_ts", epoch_seconds("order_date"))
    sample_df = materialize(
        sample_rows(lines_df, [*group_series_by_key(series_names), "line_no"])
    )
    for key, names in group_series_by_key(series_names).items():
        df = _add_series(
            OrderedGroups(lines_df, [key], ["line_no"], sample_df), df, lines_df, names
        )
    return df.drop(IS_SKEWED_COLUMN, GROUP_PART_COLUMN)


def features_by_window(
    log_df: DataFrame, windows: Sequence[Bounds], rule: Rule, prefix: str = ""
) -> DataFrame:
    """Compute the rule's statistics per ``window`` (an index into ``windows``) and customer with a line in it.

    Each line is replicated into the windows that contain it, so dozens of windows take the same three shuffles as one:
    by product, by order and by customer, each only if the rule needs it. The aggregation reuses the last shuffle. One
    sample detects skewed groups for all three keys, and each skewed key needs an extra scan for its carry-over values.
    """
    starts, ends = zip(*windows)
    lines_df = filter_period(log_df, min(starts), max(ends)).withColumn(
        "order_ts", epoch_seconds("order_date")
    )
    # Accumulate amounts as whole cents in doubles, which are as exact as decimals below 2**53 and much cheaper.
    series_by_key = group_series_by_key(rule)
    scale_factors = {
        name: decimal_scale_factor(lines_df.schema[AMOUNTS[name]].dataType)
        for names in series_by_key.values()
        for name in names
    }
    lines_df = lines_df.withColumns(
        {
            f"_{AMOUNTS[name]}": to_scaled_double(AMOUNTS[name], factor)
            for name, factor in scale_factors.items()
        }
    )
    windowed_df = assign_windows(lines_df, windows)
    df = (
        assign_windows(repartition_small_scan(lines_df, "line_no"), windows)
        if len(windows) > 1
        else windowed_df
    )

    keys = ["customer_id", "window"]
    aggregation = Aggregation(rule, prefix, "line_no", scale_factors)
    if not series_by_key:
        return aggregation.apply(customer_lines(df), keys)
    sample_df = materialize(
        sample_rows(windowed_df, [*series_by_key, *keys, "line_no"])
    )
    customer_series = series_by_key.pop("customer_id", None)
    for key, names in series_by_key.items():
        df = _add_series(
            OrderedGroups(windowed_df, [key, "window"], ["line_no"], sample_df),
            df,
            windowed_df,
            names,
            "_",
        )
    df, windowed_df, sample_df = map(customer_lines, (df, windowed_df, sample_df))
    if customer_series:
        customer_groups = OrderedGroups(windowed_df, keys, ["line_no"], sample_df)
        df = _add_series(customer_groups, df, windowed_df, customer_series, "_")
    else:
        customer_groups = SkewAwareGroups(windowed_df, keys, sample_df)
        needs_salting = customer_groups.heavy_rows and aggregation.gathers_values
        df = (
            customer_groups.deal(df, "line_no")
            if needs_salting
            else df.drop(GROUP_PART_COLUMN)
        )
    series_df = df.withColumns(
        {name: F.col(name) / factor for name, factor in scale_factors.items()}
    )
    return aggregation.apply(series_df, keys, customer_groups)


def fixed_window_features(
    log_df: DataFrame,
    month: str,
    start: date,
    end: date,
    rule: Rule = DEFAULT_RULE,
    prefix: str = "",
) -> DataFrame:
    """Compute the rule's statistics per customer between two dates, with ``year_month`` set to ``month``.

    Both bounds are exclusive and fall at the start of the day.
    """
    features_df = features_by_window(log_df, [(start, end)], rule, prefix)
    return features_df.withColumnRenamed("window", "year_month").withColumn(
        "year_month", F.lit(month)
    )


def window_features(
    log_df: DataFrame,
    month: str,
    period: Period,
    rule: Rule = DEFAULT_RULE,
    prefix: str = "",
) -> DataFrame:
    """Compute the rule's statistics per customer over one lookback period before ``month``."""
    return fixed_window_features(log_df, month, *period.bounds(month), rule, prefix)


def assign_windows(lines_df: DataFrame, windows: Sequence[Bounds]) -> DataFrame:
    # Exploding literal bounds keeps the generated code small enough for the JVM to compile; a condition per window does not.
    bounds = [
        F.struct(
            F.lit(index).alias("window"),
            start_of_day(start).alias("_start"),
            start_of_day(end).alias("_end"),
        )
        for index, (start, end) in enumerate(windows)
    ]
    exploded_df = lines_df.select("*", F.inline(F.array(*bounds)))
    return exploded_df.filter("_start < order_date AND order_date < _end").drop(
        "_start", "_end"
    )


def group_series_by_key(series_names: Collection[str]) -> dict[str, list[str]]:
    """Group the requested series by partition key."""
    key_by_series = {
        name: key for name, (_, key) in RUNNING_TOTALS.items()
    } | dict.fromkeys(DIFFERENCES, "customer_id")
    keys = ("product_id", "order_id", "customer_id")
    series_by_key = {
        key: [name for name in series_names if key_by_series.get(name) == key]
        for key in keys
    }
    return {key: names for key, names in series_by_key.items() if names}


def _add_series(
    groups: OrderedGroups,
    df: DataFrame,
    source_df: DataFrame,
    series_names: Sequence[str],
    amount_prefix: str = "",
) -> DataFrame:
    amounts = {name: F.col(amount_prefix + AMOUNTS[name]) for name in series_names}
    running_aggs = {
        name: previous(amount) if name in DIFFERENCES else total(amount)
        for name, amount in amounts.items()
    }
    values = {
        name: amount - F.col(name) if name in DIFFERENCES else F.col(name)
        for name, amount in amounts.items()
    }
    has_key = F.col(groups.keys[0]).isNotNull()
    accumulated_df = groups.accumulate(df, running_aggs, source_df)
    return accumulated_df.withColumns(
        {name: F.when(has_key, value) for name, value in values.items()}
    )
