"""Tests for purchase operators against hand-computed results and brute-force references."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallyfold.catalogue import get_job_sql
from tallyfold.functions.catalog import base_product_id, spend_band
from tallyfold.functions.dates import epoch_features
from tallyfold.operators.features.windows import (
    add_row_differences,
    running_totals,
    window_features,
)
from tallyfold.operators.purchases import baskets, clusters, forecasting, labels, pairs
from tallyfold.operators.purchases.periods import Period, filter_lookback, filter_months
from tallyfold.plans.shop import exploration, forecasts
from tallyfold.sources.tables import SCHEMAS, read_table
from tests.rough_tables import make_purchase_line
from tests.support import assert_matches_sql, query, collect_sorted_rows, shuffled

LAST_MONTH = Period("m", 1, 0)


@pytest.fixture(scope="module")
def log(spark):
    lines = [
        make_purchase_line(1, "100", "85099B", "2011-08-10 09:00", 1, 400),
        make_purchase_line(2, "101", "85099C", "2011-10-01 00:00", 1, 50),
        make_purchase_line(3, "102", "22423", "2011-10-05 10:00", 1, 100),
        make_purchase_line(4, "102", "85099B", "2011-10-05 10:00", 1, 200),
        make_purchase_line(5, "102", "85099C", "2011-10-05 10:00", 1, 400),
        make_purchase_line(6, "103", "POST", "2011-10-25 12:00", 2, 18),
        make_purchase_line(7, "C104", "22423", "2011-10-28 08:00", 1, -100),
        make_purchase_line(8, "105", "22423", "2011-11-02 11:00", 1, 300),
        make_purchase_line(9, "106", "85099B", "2011-11-03 11:00", 2, 400),
        make_purchase_line(10, "107", "22423", "2011-11-04 11:00", 3, 500),
    ]
    return spark.createDataFrame(lines, SCHEMAS["purchase_log"]).coalesce(1).cache()


def test_labels_require_prior_purchase_and_spend_above_threshold(log):
    assert collect_sorted_rows(labels.spend_labels(log, "2011-11")) == [
        (1, "2011-11", 300, 0),
        (2, "2011-11", 400, 1),
    ]
    assert collect_sorted_rows(labels.spend_targets(log, "2011-11")) == [
        (1, 300, 1),
        (2, 400, 1),
        (3, 500, 1),
    ]
    assert collect_sorted_rows(
        labels.known_customers(log, "2011-11", inclusive=True)
    ) == [(1,), (2,), (3,)]


def test_time_filters(log):
    def collect_line_numbers(df):
        return [line_no for (line_no,) in collect_sorted_rows(df, "line_no")]

    assert collect_line_numbers(filter_lookback(log, "2011-11", LAST_MONTH)) == [
        3,
        4,
        5,
        6,
        7,
    ]
    assert collect_line_numbers(
        filter_lookback(log, "2011-11", Period("d", 14, 5))
    ) == [6]
    assert collect_line_numbers(
        filter_months(log, after="2011-08", before="2011-11")
    ) == [2, 3, 4, 5, 6, 7]
    assert collect_line_numbers(filter_months(log, equal="2011-08")) == [1]


@pytest.mark.parametrize("fields", [("w", 2, 1), ("d", 1, 1), ("m", 1, -1)])
def test_invalid_periods_are_rejected(fields):
    with pytest.raises(ValueError):
        Period(*fields)


def test_running_totals_and_diffs_start_within_lookback_window(log):
    series = add_row_differences(
        running_totals(filter_lookback(log, "2011-11", LAST_MONTH))
    ).where("customer_id = 1")
    expected = [(3, 100, None), (4, 300, 100), (5, 700, 200), (7, 600, -500)]
    assert (
        collect_sorted_rows(series, "line_no", "cumsum_total_by_cust_id", "total_diff")
        == expected
    )


def test_window_statistics_for_multi_row_and_single_row_groups(log):
    multi_row_stats, single_row_stats = (
        window_features(log, "2011-11", LAST_MONTH).orderBy("customer_id").collect()
    )
    names = ["sum", "mean", "std", "skew", "median", "range", "iqr"]
    assert [multi_row_stats[f"total_{name}"] for name in names] == pytest.approx(
        [600, 150, 208.1666, 0, 150, 500, 200]
    )
    names = ["std", "skew", "diff_sum", "diff_count", "diff_mean"]
    assert [single_row_stats[f"total_{name}"] for name in names] == [
        None,
        None,
        0,
        0,
        None,
    ]
    assert len(single_row_stats) == 2 + 160


def test_monthly_activity(log):
    profile = collect_sorted_rows(
        labels.active_month_profile(log, ["2011-11"]),
        "customer_id",
        "count_m",
        "sum_m",
        "mean_m",
        "band",
    )
    assert profile == [(1, 2, 1050, 525, "super high"), (2, 1, 18, 18, "very low")]


def test_months_over_threshold_ignores_history_before_month_without_sales(log):
    assert collect_sorted_rows(labels.months_over_threshold(log, "2011-11")) == [
        (1, 1),
        (2, 0),
    ]
    assert collect_sorted_rows(labels.months_over_threshold(log, "2011-10")) == [(1, 0)]


@pytest.mark.parametrize(
    "half_open, edge_day", [(False, []), (True, [(2, date(2011, 11, 1), 18)])]
)
def test_boundary_days_count_only_in_half_open_buckets(log, half_open, edge_day):
    series = forecasting.resample_spend(log, "2011-11", n=2, half_open=half_open)
    assert series.count() == 6
    assert collect_sorted_rows(series.where("y <> 0")) == [
        (1, date(2011, 11, 1), -100),
        *edge_day,
    ]


def test_duplicate_items_make_co_occurrence_asymmetric(log):
    expected = [
        ("22423", "22423", 4),
        ("22423", "85099", 2),
        ("85099", "22423", 1),
        ("85099", "85099", 5),
    ]
    assert (
        collect_sorted_rows(baskets.co_occurrence(log, ["22423", "85099"])) == expected
    )


@pytest.mark.parametrize(
    "tables, wide_items", [("rough_dir", 2), ("tiny_dir", 12), ("tiny_dir", 0)]
)
def test_wide_basket_top_counts_match_sql_without_pair_expansion(
    spark, request, tables, wide_items
):
    input_dir = request.getfixturevalue(tables)
    top_df = baskets.top_co_purchases(
        read_table(spark, input_dir, "purchase_log"), 30, wide_items
    )
    assert_matches_sql(
        top_df.select("anchor", "rank", "item", "n_lines"),
        get_job_sql("co_purchase_top"),
        input_dir,
    )


def test_wide_basket_leaders_are_partitioned_into_bounded_tiles(
    spark, tiny_dir, monkeypatch
):
    monkeypatch.setattr(baskets, "PAIRS_PER_TILE", 2000)
    items = spark.range(400).selectExpr("'hot' AS order_id", "string(id) AS item")
    sizes = (
        baskets.assign_leader_tiles(items, items.toDF("order_id", "leader"))
        .groupBy("tile")
        .count()
        .toPandas()["count"]
    )
    assert sizes.sum() == 400 and sizes.max() * 400 <= 3 * 2000
    top_df = baskets.top_co_purchases(
        read_table(spark, tiny_dir, "purchase_log"), 30, 12
    )
    assert_matches_sql(
        top_df.select("anchor", "rank", "item", "n_lines"),
        get_job_sql("co_purchase_top"),
        tiny_dir,
    )


@pytest.mark.parametrize("dense_cells", [0, pairs.MAX_DENSE_CELLS])
def test_pair_sums_are_exact_for_small_and_large_catalogues(
    spark, tiny_dir, monkeypatch, dense_cells
):
    for name, value in {
        "MAX_DENSE_CELLS": dense_cells,
        "LINES_PER_CHUNK": 200,
        "PAIRS_PER_STEP": 500,
    }.items():
        monkeypatch.setattr(pairs, name, value)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    log = read_table(session, tiny_dir, "purchase_log")
    assert_matches_sql(
        baskets.weighted_co_occurrence(log),
        get_job_sql("weighted_co_occurrence"),
        tiny_dir,
    )
    top_df = baskets.top_co_purchases(log, 30).select(
        "anchor", "rank", "item", "n_lines"
    )
    assert_matches_sql(top_df, get_job_sql("co_purchase_top"), tiny_dir)


def test_co_occurrence_shuffles_normal_sized_baskets_once(spark):
    columns = (
        "id AS line_no",
        "string(id div 20) AS order_id",
        "string(10000 + id % 2) AS product_id",
    )
    with shuffled(spark) as shuffle_metrics:
        actual = collect_sorted_rows(
            baskets.weighted_co_occurrence(
                spark.range(4000).selectExpr(*columns), window=3
            )
        )
    assert actual == [
        ("10000", "10001", pytest.approx(200 * (19 + 17 / 3)), 200 * (19 + 17))
    ]
    assert shuffle_metrics["rows"] < 1.1 * 4000


def test_strict_cluster_lookup_fails_on_an_unmapped_product(spark):
    lookup_df = spark.createDataFrame([(1, "22423", 3)], SCHEMAS["product_clusters"])
    codes_df = spark.createDataFrame([("22423",), ("POST",), ("85099",)], "code string")
    assert collect_sorted_rows(
        clusters.assign_product_clusters(codes_df, lookup_df)
    ) == [("22423", 3), ("85099", None), ("POST", 17)]
    with pytest.raises(SparkRuntimeException, match="85099 has no cluster"):
        clusters.assign_product_clusters(codes_df, lookup_df, strict=True).collect()


def test_scalar_function_edge_cases(spark):
    before_epoch = F.lit("1969-12-31 23:59:58.5").cast("timestamp_ntz")
    columns = [
        base_product_id(F.lit(code))
        for code in ("85099B", "BANK CHARGES", "bank charges")
    ]
    columns += [spend_band(F.lit(spend)) for spend in (-0.01, 0, 299.99, 300, 1000)]
    row = spark.range(1).select(*columns, epoch_features(before_epoch)).first()
    assert row == (
        "85099",
        "BANK CHARGES",
        "bank ",
        "minus",
        "very low",
        "hiigh",
        "veeery high",
        "epic high",
        (-2, None),
    )


def test_changepoints_are_detected_only_when_slope_changes(spark):
    weeks = np.arange(10)
    weekly_spend = {
        1: 3.0 + 14 * weeks,
        2: 100.0 + 70 * np.maximum(weeks - 5, 0),
        3: np.zeros(10),
        4: 100.0 + 30 * (-1) ** weeks,
    }
    start = datetime(2011, 8, 30).date()
    rows = [
        (key, start + timedelta(7 * week), y)
        for key, ys in weekly_spend.items()
        for week, y in enumerate(ys.tolist())
    ]
    series = spark.createDataFrame(rows, "customer_id long, ds date, y double")
    linear, piecewise, zero_spend, noisy = (
        forecasting.forecast_with_changepoints(series).orderBy("customer_id").collect()
    )
    assert tuple(linear) == pytest.approx((1, 2, 30 * (129 + 2 * 15.5), 0))
    assert (piecewise.slope, piecewise.forecast) == pytest.approx(
        (10, 30 * (380 + 10 * 15.5)), rel=0.02
    ) and piecewise.n_changepoints
    assert tuple(zero_spend) == (3, 0, 0, 0)
    assert tuple(noisy) == pytest.approx(
        (*forecasting.forecast_spend(series).where("customer_id = 4").first(), 0)
    )


def test_forecasts_and_targets_must_cover_the_same_customers(log):
    forecast = forecasting.forecast_spend(forecasting.resample_spend(log, "2011-11"))
    with pytest.raises(SparkRuntimeException, match="customer 3"):
        forecasts.attach_targets(
            forecast, labels.spend_targets(log, "2011-10")
        ).collect()


def test_approx_quartiles_are_within_rank_error(spark, data_dir):
    lines_by_month = query(
        "SELECT strftime(order_date, '%Y-%m') AS month, * FROM purchase_log", data_dir
    ).groupby("month")
    approx_quartiles = exploration.approx_line_quartiles(spark, data_dir).collect()
    assert len(approx_quartiles) == 3 * len(lines_by_month)
    for row in approx_quartiles:
        values = lines_by_month.get_group(row.year_month)[row.column_name].astype(float)
        assert row.n == len(values)
        for quantile, estimate in [(0.25, row.q1), (0.5, row.median), (0.75, row.q3)]:
            assert (values < estimate).mean() <= quantile + 0.003 and (
                values <= estimate
            ).mean() >= quantile - 0.003


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    statement = """
        SELECT coalesce(month, 'all') AS period, count(*) AS n_lines, count(DISTINCT customer_id) AS n_customers,
               count(DISTINCT order_id) AS n_orders, count(DISTINCT product_id) AS n_products
        FROM (SELECT strftime(order_date, '%Y-%m') AS month, * FROM purchase_log) GROUP BY ROLLUP (month)"""
    exact_counts = query(statement, data_dir).set_index("period").sort_index()
    approx_counts = (
        exploration.approx_distinct_keys(spark, data_dir)
        .toPandas()
        .set_index("period")
        .sort_index()
    )
    assert approx_counts.n_lines.equals(exact_counts.n_lines)
    np.testing.assert_allclose(approx_counts, exact_counts, rtol=0.025, atol=1)
