"""Conversion of uploaded annotation documents into flat tables and training targets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.arrays import array_sum
from tallyfold.operators.learning.splits import DEFAULT_SEED, with_folds
from tallyfold.operators.vision.annotations import (
    annotate_categories,
    build_documents,
    category_table,
    image_table,
)
from tallyfold.operators.vision.joint_augmentation import STEPS, augment_with_masks
from tallyfold.operators.vision.masks import (
    compose_masks,
    latest_images,
    latest_images_with_outlines,
    resize_masks,
    with_outlines,
)
from tallyfold.sources.annotations import parse_documents, read_coco, write_coco
from tallyfold.sources.sinks import append_new_keys
from tallyfold.sources.tables import read_table
from tallyfold.workspace import materialize, resolve_output_folder


def annotation_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest annotation documents into image, category and annotation tables, and record unreadable uploads.

    Returns the annotation table. Outlines that are not lists of run lengths have a null area and are also recorded in
    ``unsupported_outlines``. Rerunning with the same output directory appends only new keys.
    """
    output_root = resolve_output_folder(spark, output_dir, "annotations")
    documents = materialize(
        parse_documents(read_table(spark, data_dir, "annotation_files"))
    )
    images = image_table(documents)
    append_new_keys(
        documents.filter(~F.col("readable")).select("file_id", "file_path"),
        f"{output_root}/unreadable",
        ["file_id"],
    )
    append_new_keys(images, f"{output_root}/images", ["file_id", "image_id"])
    append_new_keys(
        category_table(documents),
        f"{output_root}/categories",
        ["file_id", "category_id"],
    )
    categorized = annotate_categories(documents).drop("counts")
    annotations = materialize(categorized.join(images, ["file_id", "image_id"], "left"))
    key_columns = ["file_id", "annotation_id"]
    append_new_keys(
        annotations.filter("unsupported").select(*key_columns, "file_name"),
        f"{output_root}/unsupported_outlines",
        key_columns,
    )
    columns = [
        "file_id",
        "annotation_id",
        "file_name",
        "category_id",
        "category_name",
        "pixel_value",
        "area",
    ]
    return append_new_keys(
        annotations.select(*columns), f"{output_root}/annotations", key_columns
    )


def segmentation_training_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each image's training targets (class mask and class presence vector) from its latest annotations."""
    masks = build_ground_truth_masks(read_table(spark, data_dir, "annotation_files"))
    targets = [
        _array_to_string("mask", " ").alias("mask"),
        _array_to_string("true_presence", "").alias("presence"),
    ]
    return masks.select("file_name", "height", "width", *targets)


def segmentation_joint_augmentation(
    spark: SparkSession,
    data_dir: str,
    *,
    pictures_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Jointly augment each annotated image and its class mask with random crops, brightness changes, warps and flips.

    ``pictures_dir`` is a Parquet table of ``file_name`` and ``picture`` (row-major pixels, all channels in [0, 1]).
    If omitted, each class is rendered as a distinct grey level, which shows that image and mask stay aligned.
    """
    samples = build_ground_truth_masks(read_table(spark, data_dir, "annotation_files"))
    if pictures_dir:
        samples = samples.join(
            spark.read.parquet(pictures_dir).select("file_name", "picture"),
            "file_name",
            "left",
        )
    else:
        n_grey_levels = F.size("true_presence") + 1
        samples = samples.withColumn(
            "picture",
            F.transform("mask", lambda class_id: (class_id + 1) / n_grey_levels),
        )
    return augment_with_masks(samples, ["file_name"], seed=seed).select(
        *[
            "file_name",
            "height",
            "width",
            _array_to_string("true_presence", "").alias("presence"),
        ],
        *[*STEPS, "contrast", "brightness"],
        *[
            _array_to_string(name, " ").alias(name)
            for name in ("geometry", "mask", "picture")
        ],
    )


def resized_training_masks(
    spark: SparkSession, data_dir: str, *, height: int = 8, width: int = 8
) -> DataFrame:
    """Resize ground-truth masks to a common size for batching, using nearest-neighbour interpolation."""
    masks = resize_masks(
        build_ground_truth_masks(read_table(spark, data_dir, "annotation_files")),
        height,
        width,
    )
    return masks.select(
        "file_name", "height", "width", _array_to_string("mask", " ").alias("mask")
    )


def annotation_fold_export(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = 5,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Assign annotated images to folds, and export each fold's training and validation splits as COCO JSON.

    Each split is a self-contained partition, ``sets/fold=N/side=train`` or ``side=valid``. Reads the export back and
    returns one row per image and split, with its annotation count and mask sum.
    """
    documents = materialize(
        parse_documents(read_table(spark, data_dir, "annotation_files"))
    )
    images = with_folds(
        materialize(latest_images(documents)), "file_name", (), folds, seed
    )
    images = materialize(
        with_outlines(
            images.join(documents.select("file_id", "categories"), "file_id"), documents
        )
    )
    fold_images = images.withColumnRenamed("fold", "own").withColumn(
        "fold", F.explode(F.lit(list(range(folds))))
    )
    split_columns = ["fold", "side"]
    split_documents = materialize(
        build_documents(
            fold_images.withColumn("side", F.expr("if(fold = own, 'valid', 'train')")),
            split_columns,
        )
    )

    # Write a document even for splits with no images.
    all_splits = (
        spark.range(folds)
        .select(F.col("id").cast("int"), F.explode(F.lit(["train", "valid"])))
        .toDF(*split_columns)
    )
    empty_splits = all_splits.join(
        split_documents.select(*split_columns).distinct(), split_columns, "left_anti"
    )
    array_columns = {
        name: F.coalesce(name, F.array())
        for name in ("images", "categories", "annotations")
    }
    output_path = f"{resolve_output_folder(spark, output_dir, 'annotation_folds')}/sets"
    write_coco(
        split_documents.unionByName(empty_splits, allowMissingColumns=True).withColumns(
            array_columns
        ),
        output_path,
        split_columns,
    )
    return _summarize_exported_images(spark, output_path)


def build_ground_truth_masks(
    uploads: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    """Return ``file_name, height, width, mask, true_presence`` per image, limited to files in ``only`` if given."""
    images = latest_images_with_outlines(parse_documents(uploads))
    if only is not None:
        images = images.join(only.select("file_name").distinct(), "file_name")
    return compose_masks(images)


def _summarize_exported_images(spark: SparkSession, export_dir: str) -> DataFrame:
    documents = materialize(parse_documents(read_coco(spark, export_dir)))
    fold, split = (
        F.regexp_extract("file_path", r"/fold=(\d+)/side=(\w+)/[^/]*$", group)
        for group in (1, 2)
    )
    images = documents.select(
        "file_id",
        fold.cast("int").alias("fold"),
        split.alias("side"),
        F.inline("images"),
    )
    annotated_images = with_outlines(
        images.withColumnRenamed("id", "image_id"), documents
    )
    masks = compose_masks(
        annotated_images.withColumn("n_annotations", F.size("outlines").cast("long"))
    )
    mask_sum = array_sum(F.col("mask")).cast("long").alias("mask_sum")
    return masks.select(
        "fold", "file_name", "side", "image_id", "n_annotations", mask_sum
    )


def _array_to_string(column_name: str, separator: str) -> Column:
    return F.array_join(F.col(column_name).cast("array<string>"), separator)
