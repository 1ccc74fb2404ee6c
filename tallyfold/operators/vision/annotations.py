"""Flatten parsed annotation documents into tables, and rebuild documents from images and their outlines.

IDs are unique only within a document, so every table includes the document's ``file_id``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.core.running import position, add_running_aggregates, total
from tallyfold.sources.annotations import parse_rle_counts

UNKNOWN_CATEGORY = "None"
IMAGES_PER_DOCUMENT = 1000


def image_table(documents: DataFrame) -> DataFrame:
    """Return one row per image with ``file_id, image_id, file_name, height, width``."""
    return documents.select("file_id", F.inline("images")).withColumnRenamed(
        "id", "image_id"
    )


def category_table(documents: DataFrame) -> DataFrame:
    """Return each category's ``file_id, category_id, category_name`` and ``pixel_value`` (its 1-based list index)."""
    exploded = documents.select(
        "file_id", F.posexplode("categories").alias("place", "category")
    )
    return exploded.selectExpr(
        "file_id",
        "category.id AS category_id",
        "category.name AS category_name",
        "place + 1 AS pixel_value",
    )


def annotate_categories(documents: DataFrame) -> DataFrame:
    """Return one row per annotation with its RLE ``counts``, ``area``, ``category_name`` and ``pixel_value``.

    Categories are looked up in the document's own small array, which avoids a join. A segmentation that is not a list
    of run lengths is flagged as ``unsupported``, and its counts and area are null.
    """
    annotations = documents.select("file_id", "categories", F.inline("annotations"))
    annotations = annotations.withColumn(
        "counts", parse_rle_counts(F.col("segmentation"))
    )
    category_pos = F.nullif(
        F.array_position("categories.id", F.col("category_id")), F.lit(0)
    ).cast("int")
    foreground_runs = F.filter("counts", lambda _, index: index % 2 == 1)
    return annotations.select(
        "file_id",
        F.col("id").alias("annotation_id"),
        "image_id",
        "category_id",
        F.coalesce(
            F.get("categories.name", category_pos - 1), F.lit(UNKNOWN_CATEGORY)
        ).alias("category_name"),
        category_pos.alias("pixel_value"),
        F.aggregate(
            foreground_runs,
            F.lit(0).cast("long"),
            lambda acc, run_length: acc + run_length,
        ).alias("area"),
        "counts",
        (F.col("segmentation").isNotNull() & F.col("counts").isNull()).alias(
            "unsupported"
        ),
    )


def build_documents(
    images: DataFrame,
    group_cols: Sequence[str],
    images_per_document: int = IMAGES_PER_DOCUMENT,
) -> DataFrame:
    """Collect stored images with their ``outlines`` and ``categories`` into documents of bounded size for each group.

    Image and annotation IDs are sequential from 0 within a group. A category's list position is its pixel value, so
    only images with the same category list share a document.
    """
    numbered = add_running_aggregates(
        images,
        group_cols,
        ["file_id", "file_name"],
        number=position(),
        end=total(F.size("outlines")),
    )
    image_id = F.col("number") - 1
    first_id = F.col("end") - F.size("outlines")

    def build_annotation(outline: Column, index: Column) -> Column:
        segmentation = F.struct(
            F.array("height", "width").alias("size"), outline["counts"].alias("counts")
        )
        ids = [
            (first_id + index).alias("id"),
            image_id.alias("image_id"),
            outline["category_id"].alias("category_id"),
        ]
        return F.struct(*ids, segmentation.alias("segmentation"))

    image = F.struct(image_id.alias("id"), "file_name", "height", "width")
    return (
        numbered.groupBy(
            *group_cols,
            "categories",
            F.floor(image_id / images_per_document).alias("part")
        )
        .agg(
            F.sort_array(F.collect_list(image)).alias("images"),
            F.sort_array(
                F.flatten(F.collect_list(F.transform("outlines", build_annotation)))
            ).alias("annotations"),
        )
        .drop("part")
    )
