"""Tests for the physical plan properties that most affect performance at scale."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tallyfold.catalogue import discover_jobs
from tallyfold.operators.features.windows import DEFAULT_RULE, features_by_window
from tallyfold.operators.purchases.labels import spend_labels
from tallyfold.operators.purchases.periods import PERIOD_PRESETS
from tallyfold.operators.vision.masks import materialize_masks
from tallyfold.operators.vision.segmentation import (
    compute_class_sums,
    predict_ensemble_masks,
)
from tallyfold.plans.segmentation.annotations import build_ground_truth_masks
from tallyfold.sources.tables import read_table
from tests.support import physical_plan


def count_steps(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_labels_use_single_scan_with_column_pruning_and_predicate_pushdown(
    spark, data_dir
):
    plan = physical_plan(
        spend_labels(read_table(spark, data_dir, "purchase_log"), "2011-11")
    )
    assert "LessThan(order_date,2011-12-01T00:00)" in plan
    assert (
        "ReadSchema: struct<order_date:timestamp_ntz,customer_id:bigint,total:decimal(18,2)>"
        in plan
    )
    assert (count_steps(plan, "Scan"), count_steps(plan, "Exchange")) == (1, 1)


@pytest.mark.parametrize(
    "rule, shuffles",
    [(DEFAULT_RULE, 3), ({"total_diff": ["mean"]}, 1), ({"total": ["iqr"]}, 1)],
)
@pytest.mark.parametrize("n_windows", [1, 11])
def test_shuffle_count_depends_on_rule_not_window_count(
    spark, data_dir, rule, shuffles, n_windows
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    windows = [
        period.bounds("2011-11") for period in PERIOD_PRESETS["recent"][:n_windows]
    ]
    plan = physical_plan(
        features_by_window(read_table(session, data_dir, "purchase_log"), windows, rule)
    )
    assert (count_steps(plan, "Scan"), count_steps(plan, "Exchange")) == (1, shuffles)
    assert "description" not in plan and not re.search("Python|Arrow|Pandas", plan)


def test_moment_statistics_use_partial_aggregation_before_shuffle(spark, data_dir):
    window = PERIOD_PRESETS["recent"][6].bounds("2011-11")
    rule = {"total": ["sum", "mean", "max", "std", "count"]}
    plan = physical_plan(
        features_by_window(read_table(spark, data_dir, "purchase_log"), [window], rule)
    )
    plan_tree = plan.split("\n\n")[0]
    assert re.findall(r"\w*Aggregate|Exchange|Sort", plan_tree) == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]


def test_skew_on_all_three_keys_scans_purchase_log_five_times(
    spark, tiny_dir, split_groups, monkeypatch
):
    plans = []
    for action, decorator in (("write", property), ("collect", lambda method: method)):
        original = DataFrame.write.fget if action == "write" else DataFrame.collect
        monkeypatch.setattr(
            DataFrame,
            action,
            decorator(
                lambda df, run=original: plans.append(physical_plan(df)) or run(df)
            ),
        )
    window = PERIOD_PRESETS["recent"][6].bounds("2011-11")
    features_by_window(
        read_table(spark, tiny_dir, "purchase_log"), [window], DEFAULT_RULE
    ).collect()
    # One scan to detect skew, three for carry-over values (one per key), and one for the purchase lines.
    assert (
        len(re.findall(r"^Location: .*purchase_log", "".join(plans), re.MULTILINE)) == 5
    )
    assert not re.search("Python|Arrow|Pandas", "".join(plans))


def test_mask_ensemble_uses_single_shuffle(spark, data_dir):
    masks = predict_ensemble_masks(read_table(spark, data_dir, "segmenter_outputs"))
    assert count_steps(physical_plan(masks), "Exchange") == 1


def test_join_with_large_masks_does_not_sort_logits(spark, data_dir):
    ground_truth = materialize_masks(
        build_ground_truth_masks(read_table(spark, data_dir, "annotation_files")),
        max_bytes=0,
    )
    plan = physical_plan(
        compute_class_sums(
            read_table(spark, data_dir, "segmenter_outputs"), ground_truth
        )
    )
    assert "ShuffledHashJoin" in plan and not re.search(
        r"^\(\d+\) Sort\w*\nInput.*logits", plan, re.MULTILINE
    )


@pytest.mark.parametrize(
    "side, join", [(8, "BroadcastHashJoin"), (1000, "ShuffledHashJoin")]
)
def test_mask_join_strategy_depends_on_in_memory_size(spark, side, join):
    masks = spark.range(40).selectExpr("id", f"{side} AS height", f"{side} AS width")
    assert join in physical_plan(
        spark.range(10**9).join(materialize_masks(masks), "id")
    )


def test_top_spenders_are_limited_before_the_shuffle(spark, data_dir):
    assert "200, Partial" in physical_plan(
        discover_jobs()["top_spenders_per_month"](spark, data_dir)
    )


def test_backfilled_series_are_not_shuffled(spark, data_dir):
    plan = physical_plan(discover_jobs()["spend_label_backfill"](spark, data_dir))
    assert plan.index("Generate") < plan.index("Exchange")


@pytest.mark.parametrize(
    "name",
    [
        "photo_dataset_labels",
        "subject_holdout_split",
        "photo_batch_scoring",
        "gram_matrices",
    ],
)
def test_row_wise_jobs_do_not_shuffle(spark, data_dir, name):
    assert (
        count_steps(physical_plan(discover_jobs()[name](spark, data_dir)), "Exchange")
        == 0
    )


def test_labelling_does_not_read_pixels(spark, data_dir):
    assert "pixels" not in physical_plan(
        discover_jobs()["multiclass_report"](spark, data_dir)
    )
