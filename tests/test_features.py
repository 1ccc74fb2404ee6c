"""Test the feature matrix and feature preprocessing against brute-force references."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from tallyfold.operators.core import statistics as aggregation
from tallyfold.operators.core.mergeable import MergeableStatistic
from tallyfold.operators.features.windows import features_by_window
from tallyfold.plans.propensity import labels
from tallyfold.sources.tables import SCHEMAS, read_table
from tallyfold.workspace import materialize
from tests.support import query, collect_sorted_rows

DAY_SPANS = [(7, 0), (14, 7), (30, 14)]
MONTH_SPANS = [(2, 1), (3, 2), (6, 3), (6, 0), (9, 6), (12, 9), (15, 12), (22, 0)]
SPANS = [("days", *span) for span in DAY_SPANS] + [
    ("months", *span) for span in MONTH_SPANS
]


@pytest.mark.parametrize(
    "series", ["total", "cumsum_total_by_prod_id", "cumsum_total_by_cust_id"]
)
def test_only_hot_key_rows_are_materialized(spark, split_groups, monkeypatch, series):
    customers = [0] * 300 + list(range(1, 101)) * 4
    lines = [
        (i, f"p{customer}", datetime(2011, 5, 5), customer, Decimal(i % 17))
        for i, customer in enumerate(customers)
    ]
    schema = "line_no long, product_id string, order_date timestamp_ntz, customer_id long, total decimal(18, 2)"
    materialized_dfs = []
    monkeypatch.setattr(
        aggregation,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    n_values = MergeableStatistic(partial=len, merge=int.__add__, finish=float)
    rule = {series: ["median", "nunique", "last", n_values]}
    features_df = features_by_window(
        spark.createDataFrame(lines, schema),
        [(date(2011, 5, 1), date(2011, 6, 1))],
        rule,
    )

    totals = pd.Series(np.arange(len(lines)) % 17)
    values = totals if series == "total" else totals.groupby(customers).cumsum()
    expected = values.groupby(customers).agg(["median", "nunique", "last", "size"])
    assert collect_sorted_rows(features_df.drop("window")) == list(
        expected.itertuples(name=None)
    )
    assert sum(df.count() for df in materialized_dfs) <= 300


def make_skewed_log(spark, n_lines: int, include_outlier: bool = False):
    """Build a purchase log with unsorted dates, random nulls, order IDs shared across customers and one hot customer."""
    rng = random.Random(0)

    def make_random_line(line_no: int) -> list:
        customer = rng.choice([0, rng.randrange(40)])
        order_date = datetime(2011, 1, 1) + timedelta(rng.randrange(600) / 2)
        price, total = (Decimal(rng.randrange(-500, 9000)) / 100 for _ in range(2))
        quantity = 2**58 if include_outlier and line_no == 7 else rng.randrange(4)
        fields = [
            f"o{rng.randrange(90)}",
            f"p{rng.randrange(9)}",
            "",
            quantity,
            order_date,
            price,
            customer,
            total,
        ]
        return [line_no, *(None if rng.random() < 0.1 else field for field in fields)]

    return spark.createDataFrame(
        list(map(make_random_line, range(n_lines))), SCHEMAS["purchase_log"]
    )


@pytest.mark.parametrize("tables", ["data_dir", "rough_dir"])
def test_coarse_classing_matches_right_to_left_bin_merging(
    spark, request, either_way, tables
):
    input_dir = request.getfixturevalue(tables)
    sql = """-- uses: customer_activity
        SELECT floor(sum_m / 10)::BIGINT AS fine, fine AS last, sum(label)::INT, sum(1 - label)::INT
        FROM customer_activity WHERE year_month = '2011-11' GROUP BY ALL ORDER BY ALL"""
    bins = query(sql, input_dir).to_numpy().tolist()

    def violates_monotonicity(i):
        return bins[i][2] * bins[i - 1][3] <= bins[i - 1][2] * bins[i][3]

    while violations := list(filter(violates_monotonicity, range(1, len(bins)))):
        lower_bin = bins[violations[-1] - 1]
        upper_bin = bins.pop(violations[-1])
        lower_bin[1:] = (
            upper_bin[1],
            lower_bin[2] + upper_bin[2],
            lower_bin[3] + upper_bin[3],
        )
    actual = collect_sorted_rows(labels.coarse_classing(spark, input_dir))
    assert [list(row[:5]) for row in actual] == [
        [i, *coarse_bin] for i, coarse_bin in enumerate(bins)
    ]
    positives, negatives = np.sum(bins, axis=0)[2:]
    expected_woe = [
        math.log(p / positives * negatives / n) if p and n else None
        for _, _, p, n in bins
    ]
    assert [row[5] for row in actual] == pytest.approx(expected_woe)
