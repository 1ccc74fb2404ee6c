"""Test the Bloom filter anti join against set difference, and the cleanup of a step's scratch tables."""

from collections import Counter

import pytest

from tallyfold.operators.core.exclusion import (
    MAX_FILTER_BYTES_CONF_KEY,
    anti_join,
    split_by_bloom_filter,
)
from tallyfold.workspace import (
    list_folder,
    materialize,
    materialize_step,
    get_checkpoint_folder,
)

ROWS = [(n % 40 or None, [None, "a", "b"][n % 3], n % 7) for n in range(300)] + [
    (5, "b", 0),
    (6, "a", 0),
] * 100
EXCLUDED_KEYS = [(None, None), (None, "a"), (5, "b"), (5, "b"), (7, None), (999, "a")]


@pytest.fixture
def one_block(spark):
    spark.conf.set(MAX_FILTER_BYTES_CONF_KEY, "1")
    yield
    spark.conf.unset(MAX_FILTER_BYTES_CONF_KEY)


def list_scratch_tables(spark) -> set[str]:
    return set(list_folder(spark, f"{get_checkpoint_folder(spark)}/tallyfold/scratch"))


@pytest.mark.parametrize("long_list", [False, True])
@pytest.mark.parametrize("listed", [EXCLUDED_KEYS, []])
def test_anti_join_matches_set_difference_with_null_hot_and_duplicate_keys(
    spark, request, long_list, listed
):
    if long_list:
        request.getfixturevalue("shuffled_joins")
    df = spark.createDataFrame(ROWS, "id bigint, kind string, word int")
    result_df = anti_join(
        df, spark.createDataFrame(listed, "id int, kind string"), ["id", "kind"]
    )
    assert result_df.columns == df.columns
    assert Counter(map(tuple, result_df.collect())) == Counter(
        row for row in ROWS if row[:2] not in listed
    )


def test_bloom_filter_has_no_false_negatives_few_false_positives_and_no_shuffle(spark):
    unmatched_df, candidates_df = split_by_bloom_filter(
        spark.range(200_000), spark.range(0, 200_000, 10), ["id"]
    )
    n_candidates = candidates_df.count()
    assert (
        unmatched_df.filter("id % 10 = 0").isEmpty()
        and unmatched_df.count() + n_candidates == 200_000
    )
    assert n_candidates < 20_000 + 0.01 * 180_000
    assert (
        "hashpartitioning"
        not in unmatched_df._jdf.queryExecution().executedPlan().toString()
    )


def test_anti_join_is_correct_with_saturated_bloom_filter(
    spark, shuffled_joins, one_block
):
    result_df = anti_join(spark.range(20_000), spark.range(0, 20_000, 2), ["id"])
    assert sorted(row.id for row in result_df.collect()) == list(range(1, 20_000, 2))


def test_materialize_step_deletes_intermediate_tables_and_preserves_input(spark):
    input_df = materialize(spark.range(10))
    tables_before = list_scratch_tables(spark)

    def run_step():
        inner_df = materialize_step(
            lambda: materialize(input_df.filter("id > 1")).filter("id > 2")
        )
        return materialize(inner_df.filter("id > 3")).filter("id > 4")

    assert materialize_step(run_step).count() == 5 and input_df.count() == 10
    assert len(list_scratch_tables(spark) - tables_before) == 1


def test_materialize_step_cleans_up_on_failure(spark):
    def run_failing_step():
        materialize(spark.range(3))
        raise ValueError("no result")

    tables_before = list_scratch_tables(spark)
    with pytest.raises(ValueError, match="no result"):
        materialize_step(run_failing_step)
    assert list_scratch_tables(spark) == tables_before
