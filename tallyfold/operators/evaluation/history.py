"""Apply early stopping and checkpoint selection rules to the validation history of training runs."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.numbers import is_present
from tallyfold.operators.core.groups import IS_SKEWED_COLUMN
from tallyfold.operators.core.joins import lookup
from tallyfold.operators.core.running import (
    OrderedGroups,
    RunningAggregate,
    highest,
    lowest,
    position,
    add_running_aggregates,
)
from tallyfold.workspace import materialize

SERIES = ("run_id", "head")


def latest_results(history_df: DataFrame, metric_columns: Sequence[str]) -> DataFrame:
    """Deduplicate the history to the latest entry for each series and epoch.

    Duplicates occur when a resumed run logs epochs again. An epoch is dropped if its latest entry is missing any of
    the given metrics.
    """
    latest_df = history_df.groupBy(*SERIES, "epoch").agg(
        *[F.max_by(name, "entry_no").alias(name) for name in metric_columns]
    )
    for name in metric_columns:
        latest_df = latest_df.filter(is_present(F.col(name)))
    return latest_df


def early_stop_epochs(
    history_df: DataFrame, patience: int = 7, min_delta: float = 0.0
) -> DataFrame:
    """Return the early stopping state per series and epoch: ``saved``, ``best_score``, ``counter`` and ``stopped``.

    An epoch is saved if it is the first or improves on the last saved score by at least ``min_delta``. ``counter`` is
    the number of epochs since the last save. Once it reaches ``patience``, ``stopped`` is true for that epoch and all
    later ones, even if the score improves again.
    """
    if min_delta < 0:
        raise ValueError("delta cannot be negative.")
    epochs_df = materialize(latest_results(history_df, ["score"]))
    series_groups = OrderedGroups(epochs_df, SERIES, ["epoch"])

    def apply_running_aggregates(
        df: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        result_df = series_groups.accumulate(df, aggregates)
        return materialize(result_df) if series_groups.heavy_rows else result_df

    score, is_saved = F.col("score"), F.col("saved")
    state_df = apply_running_aggregates(
        epochs_df, place=position(), record=highest(score)
    ).withColumn("saved", score == F.col("record"))
    if min_delta:
        state_df = _apply_min_delta(state_df, series_groups, min_delta)
    state_df = apply_running_aggregates(
        state_df,
        best_score=highest(F.when(is_saved, score)),
        last_save=highest(F.when(is_saved, F.col("place"))),
    )
    state_df = state_df.withColumn(
        "counter", (F.col("place") - F.col("last_save")).cast("int")
    )
    state_df = apply_running_aggregates(
        state_df, stopped=highest(F.col("counter") >= patience)
    )
    return state_df.select(
        *SERIES, "epoch", "saved", "best_score", "counter", "stopped"
    )


def _apply_min_delta(
    state_df: DataFrame, series_groups: OrderedGroups, min_delta: float
) -> DataFrame:
    """Clear ``saved`` on epochs that improve on the last saved score by less than ``min_delta``.

    Each decision depends on the previous one, but only epochs that match the running maximum are candidates. Their
    scores are non-decreasing, so a binary search finds the next epoch to save. Skewed series are processed one range
    at a time: each iteration filters out candidates below the previous iteration's score threshold and continues with
    the first non-empty range.
    """

    def select_saved_epochs(candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("epoch")
        scores = candidates["score"].to_numpy()
        saved_indices = [0]
        next_indices = np.maximum(
            np.searchsorted(scores, scores + min_delta), np.arange(len(scores)) + 1
        )
        while next_indices[saved_indices[-1]] < len(scores):
            saved_indices.append(next_indices[saved_indices[-1]])
        return candidates.take(saved_indices)

    range_id = (
        F.when(F.col(IS_SKEWED_COLUMN), series_groups.range_number)
        .otherwise(0)
        .alias("stretch")
    )
    pending_df = state_df.filter("saved").select(
        *SERIES, range_id, "epoch", "score", "saved"
    )
    schema, saved_batches = pending_df.schema, []
    while (
        series_groups.heavy_rows
        and not (pending_df := materialize(pending_df)).isEmpty()
    ):
        first_ranges_df = pending_df.groupBy(*SERIES).agg(
            F.min("stretch").alias("stretch")
        )
        batch_df = pending_df.join(
            first_ranges_df, first_ranges_df.columns, "left_semi"
        )
        saved_batches.append(
            materialize(
                batch_df.groupBy(*first_ranges_df.columns).applyInArrow(
                    select_saved_epochs, schema
                )
            )
        )
        thresholds_df = (
            saved_batches[-1]
            .groupBy(*SERIES)
            .agg(
                F.max("epoch").alias("done"), (F.max("score") + min_delta).alias("bar")
            )
        )
        pending_df = (
            lookup(pending_df, thresholds_df, SERIES)
            .filter("epoch > done AND score >= bar")
            .select(*schema.names)
        )
    saved_df = reduce(
        DataFrame.union,
        saved_batches
        or [pending_df.groupBy(*SERIES).applyInArrow(select_saved_epochs, schema)],
    )
    return (
        state_df.drop("saved")
        .join(saved_df.drop("stretch", "score"), [*SERIES, "epoch"], "left")
        .fillna(False, ["saved"])
    )


def best_epochs(history_df: DataFrame) -> DataFrame:
    """Return the epochs that strictly improve on the best score or loss so far in their series.

    Epochs are tagged ``mIoU`` (score improved), ``loss`` (loss improved) or ``all`` (both improved, or first epoch).
    Each tag maps to one checkpoint file, so ``kept`` is true only for the latest epoch with that tag.
    """
    score, loss = F.col("score"), F.col("loss")
    epochs_df = materialize(latest_results(history_df, ["score", "loss"]))
    previous_best_df = add_running_aggregates(
        epochs_df,
        SERIES,
        ["epoch"],
        top_score=highest(score, inclusive=False),
        least_loss=lowest(loss, inclusive=False),
    )
    score_improved = F.coalesce(score > F.col("top_score"), F.lit(True))
    loss_improved = F.coalesce(loss < F.col("least_loss"), F.lit(True))
    tag = (
        F.when(score_improved & loss_improved, "all")
        .when(score_improved, "mIoU")
        .when(loss_improved, "loss")
    )
    tagged_df = materialize(
        previous_best_df.select(*SERIES, "epoch", tag.alias("tag"), score, loss).dropna(
            subset=["tag"]
        )
    )
    last_epochs_df = tagged_df.groupBy(*SERIES, "tag").agg(
        F.max("epoch").alias("last_epoch")
    )
    is_latest_for_tag = F.col("epoch") == F.col("last_epoch")
    return tagged_df.join(last_epochs_df, [*SERIES, "tag"]).select(
        *tagged_df.columns, is_latest_for_tag.alias("kept")
    )
