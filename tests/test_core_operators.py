"""Test the skew-aware core operators against pandas and NumPy."""

import math
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyfold.functions.arrays import search_sorted, prefix_sums
from tallyfold.operators.core import joins, profiling, ranking
from tallyfold.operators.core.groups import MAX_GROUP_ROWS_CONF_KEY, SkewAwareGroups
from tallyfold.operators.core.mergeable import MergeableStatistic
from tallyfold.operators.core.quantiles import exact_quantiles
from tallyfold.operators.core.running import (
    OrderedGroups,
    highest,
    lowest,
    position,
    previous,
    add_running_aggregates,
    total,
)
from tallyfold.operators.core.statistics import (
    NUMERIC_STATISTICS,
    QuantileStatistic,
    aggregate_features,
    custom_statistic,
    feature_names,
    interquartile_range,
    value_range,
)
from tests.support import compute_statistic, physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    """Return skewed data with null keys and missing values, where one hot key has about half of the rows."""
    rng = np.random.default_rng(0)
    keys = rng.choice(["hot"] * 30 + [None] * 5 + [f"key{i}" for i in range(25)], 400)
    values = np.where(rng.random(400) < 0.15, np.nan, rng.integers(-20, 50, 400))
    return pd.DataFrame(
        {
            "key": keys,
            "at": rng.permutation(400) ** 3,
            "value": np.where(keys == "key0", np.nan, values),
        }
    )


def test_running_aggregates_match_pandas(spark, skewed, either_way):
    value_col = F.col("value")
    aggregates = {
        "sum": total(value_col),
        "place": position(),
        "max": highest(value_col),
        "min": lowest(value_col, False),
        "last": previous(value_col),
    }
    actual = add_running_aggregates(
        spark.createDataFrame(pa.table(skewed)), ["key"], ["at"], **aggregates
    ).toPandas()
    for _, group in actual.sort_values("at").groupby("key", dropna=False):
        np.testing.assert_array_equal(group["sum"], group.value.cumsum().ffill())
        np.testing.assert_array_equal(group["place"], np.arange(len(group)) + 1)
        np.testing.assert_array_equal(group["max"], group.value.cummax().ffill())
        np.testing.assert_array_equal(
            group["min"], group.value.cummin().ffill().shift()
        )
        np.testing.assert_array_equal(group["last"], group.value.ffill().shift())
    assert len(actual) == len(skewed)


def test_hot_key_is_split_into_balanced_ranges(spark):
    assert spark.conf.get(MAX_GROUP_ROWS_CONF_KEY, None) is None
    df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "id * id * id AS at"
    )
    groups = OrderedGroups(df, ["key"], ["at"])
    range_sizes = (
        groups.only_heavy(df).groupBy("key", groups.range_number).count().toPandas()
    )
    assert set(range_sizes.key) == {-1} and range_sizes["count"].sum() == 200_000
    assert range_sizes["count"].max() < 20_000
    assert not SkewAwareGroups(df.where("key >= 0"), ["key"]).heavy_rows


def test_quantiles_are_exact_beyond_sketch_accuracy(spark):
    rng = np.random.default_rng(1)
    groups = {
        "wide": rng.lognormal(0, 6, 300_000),
        "rising": np.arange(200_001.0),
        "tied": rng.integers(0, 3, 100_000).astype(float),
        "two steps": np.repeat([1.0, 5.0], 50_000),
        **{
            f"small{size}": rng.normal(size=size)
            for size in [*range(1, 12), 1000, 3333, 10_001]
        },
    }
    pdf = pd.concat(
        [pd.DataFrame({"key": key, "value": values}) for key, values in groups.items()]
    )
    probabilities = [0.0, 0.001, 0.25, 0.5, 0.5001, 0.9, 1.0]
    actual = exact_quantiles(
        spark.createDataFrame(pa.table(pdf)), ["key"], "value", probabilities
    ).collect()
    assert len(actual) == len(groups)
    for key, n, quantiles in actual:
        assert n == len(groups[key])
        np.testing.assert_allclose(
            quantiles, np.quantile(groups[key], probabilities), rtol=1e-10
        )


def test_aggregate_features_matches_pandas(spark, skewed, either_way):
    rule = {"value": [*NUMERIC_STATISTICS, "nunique", "first", "last"]}
    actual = aggregate_features(
        spark.createDataFrame(pa.table(skewed)), ["key"], rule, "w_", "at"
    ).toPandas()
    actual = actual.fillna({"key": "none"}).set_index("key")
    assert list(actual.columns) == feature_names(rule, "w_")
    expected = skewed.fillna({"key": "none"}).sort_values("at").groupby("key").value
    assert len(actual) == len(expected)
    for key, values in expected:
        np.testing.assert_allclose(
            actual.loc[key],
            [compute_statistic(values, name) for name in rule["value"]],
            atol=1e-9,
        )


def test_unnamed_custom_statistics_are_numbered_across_columns(
    spark, skewed, either_way
):
    @F.pandas_udf("double")
    def mean_deviation(values: pd.Series) -> float:
        return (values - values.mean()).abs().mean()

    p90 = custom_statistic("p90", QuantileStatistic((0.9,), lambda quantile: quantile))
    rule = {
        "at": [value_range, "count"],
        "value": [interquartile_range, p90, mean_deviation, F.var_samp],
    }
    result_df = aggregate_features(
        spark.createDataFrame(pa.table(skewed)), ["key"], rule
    )
    assert result_df.columns[1:] == [
        "at_custom_0",
        "at_count",
        "value_custom_1",
        "value_p90",
        "value_custom_2",
        "value_custom_3",
    ]
    hot_rows = skewed[skewed.key == "hot"]
    expected = [
        np.ptp(hot_rows["at"]),
        len(hot_rows),
        compute_statistic(hot_rows.value, "iqr"),
        hot_rows.value.quantile(0.9),
    ]
    expected += [mean_deviation.func(hot_rows.value), hot_rows.value.var()]
    np.testing.assert_allclose(result_df.where("key = 'hot'").first()[1:], expected)


def test_mergeable_statistic_matches_pandas_and_processes_hot_keys_in_chunks(
    spark, skewed, split_groups
):
    def lowest_mode(counts):
        return counts.sort_index().idxmax() if len(counts) else None

    mode = MergeableStatistic(
        pd.Series.value_counts,
        lambda left, right: left.add(right, fill_value=0),
        lowest_mode,
    )
    max_chunk_size = MergeableStatistic(len, max, int, "long")
    rule = {"value": [mode, max_chunk_size, "count"]}
    result_df = aggregate_features(
        spark.createDataFrame(pa.table(skewed)), ["key"], rule
    )
    actual = result_df.toPandas().fillna({"key": "none"}).set_index("key").sort_index()
    expected = (
        skewed.fillna({"key": "none"})
        .groupby("key")
        .value.agg(lambda values: values.mode().min())
    )
    np.testing.assert_array_equal(actual.value_custom_0, expected)
    assert actual.value_custom_1.max() <= 6 < actual.value_count["hot"] / 10


@pytest.mark.parametrize(
    "rule",
    [
        {"name": ["nunique", "first", "last"]},
        {"name": [F.count_distinct, F.max, F.min]},
    ],
)
def test_rule_does_not_require_numeric_columns(spark, either_way, rule):
    df = spark.createDataFrame(
        [(1, i, name) for i, name in enumerate([None, *"cbbbbba", None])],
        "key int, at int, name string",
    )
    assert collect_sorted_rows(
        aggregate_features(df, ["key"], rule, order_by="at")
    ) == [(1, 3, "c", "a")]


def test_decimal_sums_are_exact(spark):
    amounts = [Decimal(text) for text in ("90000000000.10", "0.20", "-90000000000.30")]
    df = spark.createDataFrame(
        [(1, amount) for amount in amounts], "key int, amount decimal(18,2)"
    )
    assert collect_sorted_rows(
        aggregate_features(df, ["key"], {"amount": ["sum", "mean"]})
    ) == [(1, 0.0, 0.0)]


@pytest.mark.parametrize(
    "rule", [["sum"], {}, {"id": ["mode"]}, {"id": ["first"]}, {"text": ["mean"]}]
)
def test_invalid_rules_are_rejected(spark, rule):
    with pytest.raises(ValueError):
        aggregate_features(spark.range(3).withColumn("text", F.lit("x")), ["id"], rule)


def test_statistics_of_many_small_groups_match_pandas(spark):
    rng = np.random.default_rng(3)
    groups = [rng.choice([np.nan, -1000, 0, 0, 7, 999], i % 8 + 1) for i in range(300)]
    pdf = pd.concat(
        [
            pd.DataFrame({"key": key, "value": values})
            for key, values in enumerate(groups)
        ]
    )
    actual = collect_sorted_rows(
        aggregate_features(
            spark.createDataFrame(pa.table(pdf)), ["key"], {"value": NUMERIC_STATISTICS}
        )
    )
    expected = [
        [compute_statistic(pd.Series(values), name) for name in NUMERIC_STATISTICS]
        for values in groups
    ]
    np.testing.assert_allclose(
        np.array(actual, dtype=float)[:, 1:], expected, atol=1e-8
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_broadcast_lookup(spark, skewed, request, how):
    df = spark.createDataFrame(pa.table(skewed[["key", "at"]]))
    lookup_df = spark.createDataFrame(
        pa.table({"key": ["hot", None, "key3", "absent"], "number": [1, 2, 3, 4]})
    )
    broadcast_df = joins.lookup(df, lookup_df, ["key"], how)
    request.getfixturevalue("shuffled_joins")
    salted_df = joins.lookup(df, lookup_df, ["key"], how)
    assert "_salt" in physical_plan(salted_df) and "_salt" not in physical_plan(
        broadcast_df
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(broadcast_df)


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(0, 600_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    joined_df = joins.join_salted(
        df, session.range(1000).toDF("key"), ["key"], joins.find_hot_keys(df, ["key"])
    )
    key_partitions = joined_df.select("key", F.spark_partition_id().alias("task"))
    partition_sizes = key_partitions.where("key = 0").groupBy("task").count().toPandas()
    assert (
        partition_sizes["count"].sum() == 200_400
        and partition_sizes["count"].max() < 110_000
    )


def test_shuffled_positions_are_contiguous_and_independent_of_partitioning(spark):
    def collect_positions(session):
        df = session.range(500).selectExpr(
            "id", "int(id % 5 = 0) AS part", "id % 2 AS turn"
        )
        return collect_sorted_rows(
            ranking.assign_shuffled_positions(df, ["part"], ["id"], ["turn"]),
            "part",
            "place",
            "turn",
            "id",
        )

    actual = collect_positions(spark)
    other_session = spark.newSession()
    assert [row[1:3] for row in actual] == [(n, n // 200) for n in range(400)] + [
        (n, n // 50) for n in range(100)
    ]
    other_session.conf.set("spark.sql.shuffle.partitions", "37")
    assert collect_positions(other_session) == actual


def test_shuffled_positions_spread_duplicate_and_null_keys_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(0, 30_000, 1, 8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    unsplit_rows = collect_sorted_rows(
        ranking.assign_shuffled_positions(df, [], ["key"]), "place", "key"
    )
    session.conf.set(MAX_GROUP_ROWS_CONF_KEY, "1000")
    split_df = ranking.assign_shuffled_positions(df, [], ["key"])
    assert collect_sorted_rows(split_df, "place", "key") == unsplit_rows and [
        pos for pos, _ in unsplit_rows
    ] == list(range(30_000))
    key_partitions = split_df.select(
        F.coalesce("key", F.lit(-1)).alias("key"), F.spark_partition_id().alias("task")
    ).toPandas()
    assert key_partitions.value_counts().max() <= 5001


def test_prefix_sums_and_search_sorted_across_array_lengths(spark):
    arrays_df = spark.range(35).select(
        F.slice(F.sequence(F.lit(1), F.lit(40)), 1, F.col("id").cast("int")).alias(
            "values"
        )
    )
    result_df = arrays_df.select(
        "*", prefix_sums(arrays_df[0]), search_sorted(arrays_df[0], F.lit(17), 34)
    )
    for values, sums, count in result_df.collect():
        assert sums == np.cumsum(values).tolist() and count == min(len(values), 17)


def test_top_k_uses_salting_for_large_k(spark):
    df = spark.range(30_000).selectExpr(
        "id", "int(id < 10) AS part", "id * 7919 % 5000 AS n"
    )
    top_df = ranking.top_k(df, "n", 2000, "id", by=["part"])
    expected = sorted(range(10, 30_000), key=lambda key: (-(key * 7919 % 5000), key))[
        :2000
    ]
    assert (
        collect_sorted_rows(top_df.where("part = 0"), "rank", "id")
        == list(enumerate(expected, 1))
        and top_df.count() == 2010
    )
    assert "pmod(xxhash64" in physical_plan(top_df)


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame(
        [("x", "b", 5), ("x", "a", 5), ("x", "c", 9), ("y", "d", 1)],
        "part string, key string, n int",
    )
    assert collect_sorted_rows(ranking.top_k(df, "n", 2, "key"), "rank", "key") == [
        (1, "c"),
        (2, "a"),
    ]
    assert collect_sorted_rows(
        ranking.top_k(df, "n", 2, "key", by=["part"]), "key", "rank"
    ) == [("a", 2), ("c", 1), ("d", 1)]


def test_histogram_of_doubles_includes_the_maximum(spark):
    values = np.random.default_rng(2).normal(size=500)
    df = spark.createDataFrame(
        [(value,) for value in [*values.tolist(), None, math.nan]], "value double"
    )
    actual = profiling.histogram(df, "value", bins=7).orderBy("bin").toPandas()
    counts, edges = np.histogram(values, 7)
    assert list(actual.n) == list(counts)
    np.testing.assert_allclose([*actual.lower_edge, actual.upper_edge.iloc[-1]], edges)


@pytest.mark.parametrize(
    "column, expected", [("id", (3, 3, 1.0, None)), ("text", (3, 1, None, "x"))]
)
def test_profile_with_only_numeric_or_only_string_columns(spark, column, expected):
    profile_df = profiling.profile_columns(
        spark.range(3).withColumn("text", F.lit("x")), [column]
    )
    assert collect_sorted_rows(
        profile_df, "n", "n_distinct", "median", "top_value"
    ) == [expected]
