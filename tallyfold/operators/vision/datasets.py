"""Operators for labelled photo manifests and stored photo classifier outputs."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.arrays import argmax, is_valid_vector
from tallyfold.functions.catalog import bucketize
from tallyfold.functions.paths import (
    AGE_BANDS,
    FINE_AGE_EDGES,
    composite_label,
    path_labels,
    range_label,
)

# Expected number of logits for each classification task.
TASK_OUTPUTS = {
    "mask": 3,
    "gender": 2,
    "age": 10,
    "class": 18,
    "age_if_0": 3,
    "age_if_1": 3,
    "multilabel": 7,
}


def add_path_label(
    manifest: DataFrame, label_fn: Callable[[Column], Column], output_col: str = "label"
) -> DataFrame:
    """Add a label column by applying ``label_fn`` to ``path``."""
    return manifest.withColumn(output_col, label_fn(F.col("path")))


def describe_paths(
    photos: DataFrame,
    label_fn: Callable[[Column], Column] = path_labels,
    age_bands: Sequence[tuple[int, int]] = AGE_BANDS,
) -> DataFrame:
    """Parse ``subject, mask, gender, age, band, class_id`` from each path, with a ``reason`` if a label is missing.

    For other directory layouts, pass a ``label_fn`` that maps a path to a struct like that of ``path_labels``.
    """
    labelled = add_path_label(photos, label_fn, "_labels").select(
        *photos.columns, F.inline(F.array("_labels"))
    )
    labelled = labelled.withColumn("band", range_label(F.col("age"), age_bands))
    error_messages = {
        "subject": "the folder is not <subject>_<gender>_<site>_<age>",
        "gender": "the folder names no gender",
        "mask": "the file name names no mask class",
        "band": "the age is not a number within the bands",
    }
    return labelled.withColumns(
        {
            "class_id": composite_label(
                F.col("mask"), F.col("gender"), F.col("band"), len(age_bands)
            ),
            "reason": F.coalesce(
                *[
                    F.when(F.col(name).isNull(), message)
                    for name, message in error_messages.items()
                ]
            ),
        }
    )


def labelled_photos(photos: DataFrame) -> DataFrame:
    """Add the labels parsed from each path and drop photos with incomplete labels."""
    return describe_paths(photos).filter(F.col("reason").isNull()).drop("reason")


def usable_scores(scores: DataFrame, *tasks: str) -> DataFrame:
    """Return deduplicated scores for the given tasks, keeping only rows with complete, finite logits."""
    return _filter_complete_scores(scores, tasks).dropDuplicates(
        ["photo_id", "task", "model"]
    )


def task_predictions(scores: DataFrame, *tasks: str) -> DataFrame:
    """Like ``usable_scores``, but reduce the logits to a ``prediction`` before the shuffle."""
    prediction = argmax(F.col("logits")).alias("prediction")
    return (
        _filter_complete_scores(scores, tasks)
        .select("photo_id", "task", "model", prediction)
        .distinct()
    )


def combine_heads(scores: DataFrame, photos: DataFrame) -> DataFrame:
    """Compute each photo's composite class ``prediction`` per ``mask_model``, ``gender_model`` and ``age_model``.

    Model combinations are exploded after the join with ``photos``, so they are never shuffled.
    """
    tasks = ("mask", "gender", "age")
    output = F.struct("model", argmax(F.col("logits")))
    task_outputs = [
        F.collect_set(F.when(F.col("task") == task, output)).alias(f"{task}_outputs")
        for task in tasks
    ]
    combined = photos.join(
        _filter_complete_scores(scores, tasks).groupBy("photo_id").agg(*task_outputs),
        "photo_id",
    )
    for task in tasks:
        combined = combined.select(
            "*", F.inline(f"{task}_outputs").alias(f"{task}_model", task)
        )
    prediction = composite_label(
        F.col("mask"), F.col("gender"), bucketize(F.col("age"), FINE_AGE_EDGES)
    )
    return combined.select(
        *photos.columns,
        *[f"{task}_model" for task in tasks],
        prediction.alias("prediction"),
    )


def _filter_complete_scores(scores: DataFrame, tasks: Sequence[str]) -> DataFrame:
    expected_length = F.coalesce(
        *[F.when(F.col("task") == task, TASK_OUTPUTS[task]) for task in tasks]
    )
    return scores.filter(
        F.col("task").isin(*tasks) & is_valid_vector(F.col("logits"), expected_length)
    )
