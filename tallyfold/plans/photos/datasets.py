"""Labelling, splitting, class balancing and preprocessing for the photo dataset."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.paths import (
    AGE_BANDS,
    FINE_AGE_RANGES,
    N_GENDERS,
    N_MASKS,
    N_PHOTO_CLASSES,
    one_hot_age_label,
    multi_hot_label,
    path_labels,
)
from tallyfold.operators.core.groups import repartition_small_scan
from tallyfold.operators.core.joins import lookup
from tallyfold.operators.core.profiling import class_balance
from tallyfold.operators.learning.splits import (
    DEFAULT_SEED,
    holdout_split,
    oversample,
    stratified_folds,
)
from tallyfold.operators.vision.augmentation import Augmentation, augment_photos
from tallyfold.operators.vision.datasets import describe_paths, labelled_photos
from tallyfold.operators.vision.images import (
    CROP_SIZE,
    photo_rejection_reason,
    pixel_rows,
    prepare_images,
)
from tallyfold.sources.sinks import write_rejected_rows
from tallyfold.sources.tables import read_table
from tallyfold.workspace import materialize, resolve_output_folder

MIN_CLASS_ROWS = 5000


def photo_dataset_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: Callable[[Column], Column] = path_labels,
    output_dir: str | None = None,
) -> DataFrame:
    """Parse labels from photo paths with ``rule`` (default ``path_labels``) and quarantine paths with no label."""
    photos = _quarantine_unlabelled_photos(
        describe_paths(read_table(spark, data_dir, "face_photos"), rule), output_dir
    )
    multi_hot = _concat_digits(
        multi_hot_label(F.col("mask"), F.col("gender"), F.col("band"))
    ).alias("multi_hot")
    return photos.select(
        "photo_id", "subject", "mask", "gender", "age", "band", "class_id", multi_hot
    )


def fine_age_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    age_ranges: Sequence[tuple[int, int]] = FINE_AGE_RANGES,
    folds: int = 5,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Label photos using custom inclusive age ranges, with combined and age-only targets and subject-grouped folds.

    Subjects are stratified by their lowest age class. Paths with no label or an out-of-range age are quarantined.
    """
    if not age_ranges:
        raise ValueError("Give at least one age range.")
    parsed = describe_paths(
        read_table(spark, data_dir, "face_photos"), age_bands=age_ranges
    )
    photos = _quarantine_unlabelled_photos(parsed, output_dir)
    band = F.col("band")
    n_classes = len(age_ranges)
    subjects = photos.groupBy("subject").agg(F.min(band).alias("lowest"))
    fold_assignments = materialize(
        stratified_folds(subjects, "subject", ["lowest"], folds, seed)
    )
    return lookup(photos, fold_assignments, ["subject"]).select(
        "photo_id",
        "subject",
        band.alias("age_class"),
        "class_id",
        _concat_digits(one_hot_age_label(band, n_classes)).alias("age_hot"),
        _concat_digits(
            multi_hot_label(F.col("mask"), F.col("gender"), band, n_classes)
        ).alias("multi_hot"),
        "fold",
    )


def photo_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count photos and subjects per mask, gender, age band and combined class, to show class imbalance."""
    photos = labelled_photos(
        read_table(spark, data_dir, "face_photos")
    ).withColumnRenamed("class_id", "class")
    targets = {
        "mask": N_MASKS,
        "gender": N_GENDERS,
        "band": len(AGE_BANDS),
        "class": N_PHOTO_CLASSES,
    }
    return class_balance(photos, targets, "subject").withColumnsRenamed(
        {"n_rows": "n_photos", "n_units": "n_subjects"}
    )


def subject_holdout_split(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the labelled photos into training and validation sets with no subject overlap."""
    photos = labelled_photos(read_table(spark, data_dir, "face_photos")).select(
        "photo_id", "subject", "class_id"
    )
    return holdout_split(photos, "subject", fraction, seed)


def class_oversampling(
    spark: SparkSession, data_dir: str, *, min_rows: int = MIN_CLASS_ROWS
) -> DataFrame:
    """Oversample minority classes until every class has at least ``min_rows`` rows."""
    photos = labelled_photos(read_table(spark, data_dir, "face_photos"))
    return oversample(photos, "class_id", min_rows).select(
        "photo_id", "copy_no", "class_id"
    )


def photo_preprocessing(
    spark: SparkSession,
    data_dir: str,
    *,
    crop: int = CROP_SIZE,
    output_dir: str | None = None,
) -> DataFrame:
    """Crop and normalise photos for a classifier, one row per pixel, and quarantine unreadable or undersized photos."""
    photos = read_table(spark, data_dir, "face_photos")
    write_rejected_rows(
        photos.select(
            "photo_id", "path", photo_rejection_reason(crop).alias("reason")
        ).dropna(),
        f"{resolve_output_folder(spark, output_dir, 'photo_preprocessing')}/skipped_photos",
        "photos are unreadable or too small",
    )
    return pixel_rows(prepare_images(photos.drop("path"), crop), crop)


def photo_augmentation(
    spark: SparkSession,
    data_dir: str,
    *,
    min_rows: int = MIN_CLASS_ROWS,
    crop: int = CROP_SIZE,
    seed: int = DEFAULT_SEED,
    settings: Augmentation = Augmentation(),
) -> DataFrame:
    """Oversample the readable labelled photos and randomly augment each copy so that repeated samples differ.

    Each row has the augmented ``pixels`` and records the flip, warp, colour jitter, grid shuffle and cutout applied.
    """
    photos = repartition_small_scan(
        read_table(spark, data_dir, "face_photos"), "photo_id"
    )
    photos = labelled_photos(photos).filter(photo_rejection_reason(crop).isNull())
    oversampled = oversample(
        photos.select("photo_id", "class_id", "height", "width", "pixels"),
        "class_id",
        min_rows,
    )
    keys = ["photo_id", "copy_no"]
    augmented = augment_photos(oversampled, keys, settings, crop, seed)
    return augmented.select(
        *keys, "class_id", "changes.*", "height", "width", "pixels"
    ).drop("tile_draws")


def _quarantine_unlabelled_photos(
    photos: DataFrame, output_dir: str | None
) -> DataFrame:
    write_rejected_rows(
        photos.filter(F.col("reason").isNotNull()).select("photo_id", "path", "reason"),
        f"{resolve_output_folder(photos.sparkSession, output_dir, 'photo_labels')}/unlabelled_paths",
        "paths give no label",
    )
    return photos.filter(F.col("reason").isNull())


def _concat_digits(flags: Column) -> Column:
    return F.array_join(flags.cast("array<string>"), "")
