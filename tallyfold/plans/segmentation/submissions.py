"""Submissions and logit exports built from the segmentation models' test outputs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.numbers import snap_to_zero
from tallyfold.operators.vision import segmentation
from tallyfold.operators.vision.segmentation import CLASS_COLUMNS, FINE_HEADS, N_HEADS
from tallyfold.sources.sinks import write_logits, write_mask_submission
from tallyfold.sources.tables import read_table
from tallyfold.workspace import resolve_output_folder

# Submission masks are downsampled to half the image size by taking every second row and column.
SUBMISSION_STEP = 2


def mask_submission_single(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write one submission per model, with half-size masks predicted from its first four heads."""
    masks = segmentation.predict_masks(
        _read_test_outputs(spark, data_dir), [FINE_HEADS], SUBMISSION_STEP
    )
    output_path = (
        f"{resolve_output_folder(spark, output_dir, 'single_masks')}/submission"
    )
    return write_mask_submission(
        masks.select("fold", "file_name", "mask"), output_path, partition_by=["fold"]
    )


def mask_submission_ensemble(
    spark: SparkSession,
    data_dir: str,
    *,
    heads_per_fold: Mapping[int, int] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a submission that ensembles all models, with one half-size mask per image.

    ``heads_per_fold`` can restrict a fold to its first four heads, e.g. ``{0: 4}``. All five are used by default.
    """
    masks = segmentation.predict_ensemble_masks(
        _read_test_outputs(spark, data_dir), heads_per_fold or {}, SUBMISSION_STEP
    )
    output_path = (
        f"{resolve_output_folder(spark, output_dir, 'ensemble_masks')}/submission"
    )
    return write_mask_submission(masks, output_path)


def head_averaged_logit_export(
    spark: SparkSession,
    data_dir: str,
    *,
    heads: int = N_HEADS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export each model's per-pixel test logits, averaged over its first ``heads`` heads, for later ensembling."""
    logits = segmentation.pixel_scores(_read_test_outputs(spark, data_dir), heads)
    logits = logits.select(
        "fold",
        "file_name",
        "y",
        "x",
        *[snap_to_zero(F.col(name)).alias(name) for name in CLASS_COLUMNS],
    )
    return write_logits(
        logits, f"{resolve_output_folder(spark, output_dir, 'pixel_scores')}/scores"
    )


def _read_test_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segmenter_outputs").filter(
        F.col("subset") == "test"
    )
