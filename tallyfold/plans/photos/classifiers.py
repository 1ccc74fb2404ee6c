"""Inference, ensembling and evaluation for the photo classifiers."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.arrays import decode_scores, once
from tallyfold.functions.paths import (
    N_PHOTO_CLASSES,
    file_name,
    is_evaluation_path,
    multi_hot_label,
)
from tallyfold.operators.core.running import position, add_running_aggregates
from tallyfold.operators.evaluation import ensembles, losses, metrics
from tallyfold.operators.vision.datasets import (
    combine_heads,
    labelled_photos,
    task_predictions,
    usable_scores,
)
from tallyfold.operators.vision.images import (
    COLOURS,
    CROP_SIZE,
    prepare_images,
    score_batches,
)
from tallyfold.sources.sinks import write_submission
from tallyfold.sources.tables import read_table
from tallyfold.workspace import materialize, resolve_output_folder

DEFAULT_LOSSES = ("cross_entropy", "focal", "label_smoothing", "f1", "f1_focal")


def linear_probe() -> Callable[[np.ndarray], np.ndarray]:
    """Return a three-class linear model with fixed weights, as a placeholder for a trained model."""
    weights = (
        np.outer(np.arange(len(COLOURS) * CROP_SIZE**2), [2, 3, 4]) % 11 - 5
    ) / 100
    return lambda images: images.reshape(len(images), -1) @ weights


def photo_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    load_model: Callable[[], Callable[[np.ndarray], np.ndarray]] = linear_probe,
    n_classes: int = 3,
    batch_size: int = 256,
) -> DataFrame:
    """Run batch inference on every readable photo and return class probabilities and the predicted class."""
    images = prepare_images(read_table(spark, data_dir, "face_photos"))
    scored = score_batches(
        images, load_model, (len(COLOURS), CROP_SIZE, CROP_SIZE), batch_size
    )
    decoded = scored.select(
        "photo_id", once(decode_scores(F.col("logits"))).alias("decoded")
    )
    probabilities = [
        F.col("decoded.probabilities")[index].alias(f"p{index}")
        for index in range(n_classes)
    ]
    return decoded.select("photo_id", *probabilities, "decoded.prediction")


def photo_submission_job(
    spark: SparkSession, data_dir: str, *, model: int = 0, output_dir: str | None = None
) -> DataFrame:
    """Combine the mask, gender and age outputs into one class per evaluation image, and write the submission.

    Images missing any of the three outputs get no prediction. Photos are deduplicated by file name, keeping the
    lowest ``photo_id``.
    """
    photos = read_table(spark, data_dir, "face_photos").filter(
        is_evaluation_path(F.col("path"))
    )
    images = photos.groupBy(file_name(F.col("path")).alias("ImageID")).agg(
        F.min("photo_id").alias("photo_id")
    )
    predictions = combine_heads(
        read_table(spark, data_dir, "photo_scores").filter(F.col("model") == model),
        images,
    )
    output_path = (
        f"{resolve_output_folder(spark, output_dir, 'photo_submission')}/submission"
    )
    submission = write_submission(
        images,
        predictions.select("ImageID", F.col("prediction").alias("ans")),
        "ImageID",
        output_path,
    )
    return submission.withColumnRenamed("ImageID", "image_id")


def routed_age_predictions(
    spark: SparkSession, data_dir: str, *, model: int = 0
) -> DataFrame:
    """Predict each photo's age band by routing it to the expert model for its predicted gender."""
    scores = read_table(spark, data_dir, "photo_scores").filter(F.col("model") == model)
    age_predictions = task_predictions(scores, "age_if_0", "age_if_1")
    experts = age_predictions.select(
        "photo_id",
        (F.col("task") == "age_if_1").cast("int").alias("route"),
        "prediction",
    )
    routed = ensembles.route_predictions(
        task_predictions(scores, "gender"), experts, "photo_id"
    )
    return routed.withColumnsRenamed({"route": "gender", "prediction": "band"})


def photo_majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each photo by majority vote of the 18-class models."""
    votes = ensembles.majority_vote(
        task_predictions(read_table(spark, data_dir, "photo_scores"), "class"),
        "photo_id",
    )
    return votes.withColumnsRenamed(
        {"prediction": "predicted_class", "n_voters": "n_models"}
    )


def multiclass_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each 18-class model's precision, recall and F1 per class, with its accuracy and macro F1."""
    predictions = task_predictions(read_table(spark, data_dir, "photo_scores"), "class")
    labelled = predictions.join(_read_class_labels(spark, data_dir), "photo_id")
    return metrics.multiclass_report(
        metrics.confusion_matrix(labelled, N_PHOTO_CLASSES, ["model"]), ["model"]
    )


def checkpoint_combination_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every combination of one mask, one gender and one age checkpoint by macro F1 on the labelled photos."""
    model_cols = ["mask_model", "gender_model", "age_model"]
    labelled = combine_heads(
        read_table(spark, data_dir, "photo_scores"), _read_class_labels(spark, data_dir)
    )
    summary = metrics.multiclass_summary(
        metrics.confusion_matrix(labelled, N_PHOTO_CLASSES, model_cols), model_cols
    )
    results = materialize(
        summary.drop("classes").withColumn("shortfall", -F.round("macro_f1", 9))
    )
    ranked = add_running_aggregates(
        results, [], ["shortfall", *model_cols], rank=position()
    )
    return ranked.withColumn("rank", F.col("rank").cast("int")).drop("shortfall")


def classification_losses(
    spark: SparkSession, data_dir: str, *, names: Sequence[str] = DEFAULT_LOSSES
) -> DataFrame:
    """Evaluate each 18-class model with the loss functions listed in ``names``."""
    model_losses = losses.evaluate(
        _read_class_logits(spark, data_dir), names, by=["model"]
    )
    return _unpivot_losses(model_losses)


def photo_losses(
    spark: SparkSession, data_dir: str, *, names: Sequence[str] = DEFAULT_LOSSES[:3]
) -> DataFrame:
    """Compute losses per labelled photo and 18-class model, to find hard or mislabelled examples."""
    return losses.row_losses(_read_class_logits(spark, data_dir), names).select(
        "photo_id", "model", *names
    )


def class_weighted_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each 18-class model with inverse-frequency weighted losses, so all classes contribute equally."""
    class_counts = dict(
        _read_class_labels(spark, data_dir)
        .groupBy("label")
        .count()
        .take(N_PHOTO_CLASSES)
    )
    weights = [1 / class_counts.get(label, 1) for label in range(N_PHOTO_CLASSES)]
    loss_fns = {
        "balanced_cross_entropy": losses.focal_loss(0.0, weights, normalize=True),
        "balanced_focal": losses.focal_loss(2.0, weights, normalize=True),
    }
    return _unpivot_losses(
        losses.evaluate(_read_class_logits(spark, data_dir), loss_fns, by=["model"])
    )


def multilabel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-label precision, recall, F1 and binary cross-entropy for the seven-label model."""
    return metrics.multilabel_report(
        _read_multilabel_logits(spark, data_dir), by=["model"]
    )


def multilabel_overlap_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the seven-label model with losses suited to rare labels: Dice, Jaccard and balanced focal loss."""
    loss_fns = {
        "dice": losses.dice_loss("multilabel"),
        "jaccard": losses.jaccard_loss("multilabel"),
        "sigmoid_focal": losses.sigmoid_focal_loss(alpha=0.25),
    }
    return _unpivot_losses(
        losses.evaluate(
            _read_multilabel_logits(spark, data_dir), loss_fns, by=["model"]
        )
    )


def _read_class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_photos(read_table(spark, data_dir, "face_photos")).select(
        "photo_id", F.col("class_id").alias("label")
    )


def _read_class_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = usable_scores(read_table(spark, data_dir, "photo_scores"), "class")
    return scores.join(_read_class_labels(spark, data_dir), "photo_id")


def _read_multilabel_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    target = multi_hot_label(F.col("mask"), F.col("gender"), F.col("band")).alias(
        "label"
    )
    ground_truth = labelled_photos(read_table(spark, data_dir, "face_photos")).select(
        "photo_id", target
    )
    return usable_scores(
        read_table(spark, data_dir, "photo_scores"), "multilabel"
    ).join(ground_truth, "photo_id")


def _unpivot_losses(model_losses: DataFrame) -> DataFrame:
    return model_losses.unpivot(["model", "n"], None, "metric", "loss").select(
        "model", "metric", "n", "loss"
    )
