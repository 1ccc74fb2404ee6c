"""Evaluation of the segmentation models' validation outputs against ground-truth annotations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators.evaluation import losses, metrics
from tallyfold.operators.vision import segmentation
from tallyfold.operators.vision.masks import N_CLASSES, materialize_masks
from tallyfold.operators.vision.segmentation import ALL_HEADS, FINE_HEADS
from tallyfold.plans.segmentation.annotations import build_ground_truth_masks
from tallyfold.sources.sinks import write_rejected_rows
from tallyfold.sources.tables import read_table
from tallyfold.workspace import materialize, resolve_output_folder


def segmentation_validation_miou(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute mean IoU per fold for each head (0 to 4), the sum of all heads (5) and the sum of the first four (6).

    Outputs that cannot be evaluated are reported with a rejection reason.
    """
    outputs, ground_truth = _read_validation_inputs(spark, data_dir)
    write_rejected_rows(
        segmentation.left_out_outputs(outputs, ground_truth),
        f"{resolve_output_folder(spark, output_dir, 'segmentation_validation')}/left_out_outputs",
        "validation outputs were left out",
    )
    head_sets = [*[(head,) for head in ALL_HEADS], ALL_HEADS, FINE_HEADS]
    confusion = segmentation.compute_pixel_confusion(
        outputs, ground_truth, head_sets, by=["file_name", "fold", "head_set"]
    )
    return metrics.mean_iou(
        confusion, "file_name", by=["fold", "head_set"]
    ).withColumnRenamed("head_set", "head")


def pixel_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix over the validation pixels of all folds."""
    confusion = segmentation.compute_pixel_confusion(
        *_read_validation_inputs(spark, data_dir), [FINE_HEADS]
    )
    return metrics.dense_confusion_matrix(confusion, N_CLASSES).toDF(
        "true_class", "predicted_class", "n_pixels"
    )


def pooled_segmentation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fold's accuracy and IoU metrics, pooled over all its validation pixels."""
    confusion = segmentation.compute_pixel_confusion(
        *_read_validation_inputs(spark, data_dir), [FINE_HEADS], by=["fold"]
    )
    return metrics.pooled_segmentation_scores(confusion, by=["fold"])


def segmentation_validation_loss(
    spark: SparkSession, data_dir: str, *, smoothing: float = 0.1
) -> DataFrame:
    """Evaluate the training loss (five head losses plus the class presence loss) on each fold's validation images."""
    return segmentation.compute_multi_head_loss(
        materialize(_compute_validation_class_sums(spark, data_dir)), smoothing
    )


def segmentation_overlap_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute soft Dice and Jaccard losses per fold and head, along with the soft IoU loss averaged over images."""
    class_sums = materialize(_compute_validation_class_sums(spark, data_dir))
    group_columns = ["fold", "head"]
    pooled_losses = {
        "dice_loss": losses.dice_loss(),
        "jaccard_loss": losses.jaccard_loss(),
        "log_dice_loss": losses.dice_loss(log_loss=True),
        "log_jaccard_loss": losses.jaccard_loss(log_loss=True),
    }
    image_losses = losses.evaluate_partial_sums(
        class_sums,
        {"loss": losses.soft_iou_loss(from_logits=True)},
        [*group_columns, "file_name"],
    )
    mean_image_losses = image_losses.groupBy(*group_columns).agg(
        F.avg("loss").alias("image_iou_loss")
    )
    return (
        losses.evaluate_partial_sums(class_sums, pooled_losses, group_columns)
        .drop("n")
        .join(mean_image_losses, group_columns)
    )


def segmentation_focal_dice_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-vs-rest focal loss and the combined focal + Dice loss per fold and head."""
    focal_losses = {
        "focal_loss": losses.sigmoid_focal_loss(),
        "focal_dice_loss": losses.focal_dice_loss(),
    }
    return losses.evaluate_partial_sums(
        _compute_validation_class_sums(spark, data_dir), focal_losses, ["fold", "head"]
    ).drop("n")


def pixel_loss_maps(
    spark: SparkSession, data_dir: str, *, smoothing: float = 0.1
) -> DataFrame:
    """Compute each head's focal loss and label-smoothed cross-entropy per validation pixel, for error analysis."""
    return segmentation.compute_pixel_losses(
        *_read_validation_inputs(spark, data_dir), smoothing
    )


def _read_validation_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the validation outputs and their ground-truth masks, skipping the much larger training set."""
    outputs = read_table(spark, data_dir, "segmenter_outputs").filter(
        F.col("subset") == "val"
    )
    return outputs, materialize_masks(
        build_ground_truth_masks(
            read_table(spark, data_dir, "annotation_files"), only=outputs
        )
    )


def _compute_validation_class_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.compute_class_sums(*_read_validation_inputs(spark, data_dir))
