"""Class masks. Each mask is one row with ``height``, ``width`` and ``mask``, a row-major array of class labels."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.arrays import array_sum
from tallyfold.functions.batches import from_vectors, to_vectors
from tallyfold.operators.vision.annotations import annotate_categories, image_table
from tallyfold.workspace import materialize

N_CLASSES = 12
MAX_BROADCAST_BYTES = 32_000_000
# Memory overhead per mask row, in addition to one byte per pixel.
MASK_ROW_BYTES = 200


def latest_images_with_outlines(documents: DataFrame) -> DataFrame:
    """Return the size and valid ``outlines`` of each ``file_name`` from the latest document that lists it."""
    return with_outlines(latest_images(documents), documents).select(
        "file_name", "height", "width", "outlines"
    )


def latest_images(documents: DataFrame) -> DataFrame:
    """Return the image record for each ``file_name`` from the latest document that lists it."""
    latest_cols = [
        F.max_by(name, "file_id").alias(name)
        for name in ("file_id", "image_id", "height", "width")
    ]
    return image_table(documents).groupBy("file_name").agg(*latest_cols)


def with_outlines(images: DataFrame, documents: DataFrame) -> DataFrame:
    """Add the valid ``outlines`` to rows of the documents' image table.

    An outline is valid if its category is known and its run lengths sum to the image's pixel count. All outlines of
    an image come from one document, so the collected list is never larger than one input row.
    """
    categorized = annotate_categories(documents).filter(
        F.col("pixel_value").isNotNull()
    )
    outline = F.struct("category_id", "pixel_value", "counts")
    outlines = categorized.groupBy("file_id", "image_id").agg(
        F.collect_list(outline).alias("outlines")
    )
    n_pixels = F.col("height").cast("long") * F.col("width")
    valid_outlines = F.filter(
        F.coalesce("outlines", F.array()), lambda x: array_sum(x["counts"]) == n_pixels
    )
    return images.join(
        outlines.hint("merge"), ["file_id", "image_id"], "left"
    ).withColumn("outlines", valid_outlines)


def class_presence(outlines: Column, n_classes: int = N_CLASSES) -> Column:
    """Build a multi-hot vector with 1 for the background (class 0) and for each outline's ``category_id + 1``."""
    labels = F.sequence(F.lit(0), F.lit(n_classes - 1))
    return F.transform(
        labels,
        lambda label: (
            (label == 0) | F.array_contains(outlines["category_id"], label - 1)
        ).cast("int"),
    )


def compose_masks(images: DataFrame) -> DataFrame:
    """Replace ``outlines`` with their rasterized ``mask`` and ``true_presence`` vector.

    Overlapping outlines resolve to the maximum pixel value, so their order does not matter.
    """

    @F.arrow_udf("array<tinyint>")
    def rasterize(
        heights: pa.Array, widths: pa.Array, values: pa.Array, counts: pa.Array
    ) -> pa.Array:
        counts_iter = iter(to_vectors(counts.flatten()))
        masks = []
        for height, width, pixel_values in zip(
            heights.to_pylist(), widths.to_pylist(), values.to_pylist()
        ):
            column_major_mask = np.zeros(height * width, np.int8)
            for value, run_lengths in zip(pixel_values, counts_iter):
                run_values = np.zeros(len(run_lengths), np.int8)
                run_values[1::2] = value
                np.maximum(
                    column_major_mask,
                    run_values.repeat(run_lengths),
                    out=column_major_mask,
                )
            masks.append(column_major_mask.reshape(width, height).T.ravel())
        return from_vectors(masks)

    outlines = F.col("outlines")
    mask = rasterize("height", "width", outlines["pixel_value"], outlines["counts"])
    return images.withColumns(
        {"mask": mask, "true_presence": class_presence(outlines)}
    ).drop("outlines")


def materialize_masks(
    masks: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize masks and add a broadcast hint only if their estimated in-memory size is at most ``max_bytes``.

    Spark would otherwise estimate from file size, which can be hundreds of times smaller. Larger mask tables use a
    shuffle hash join to avoid sorting the much larger tensors on the other side of the join.
    """
    materialized = materialize(masks)
    n_bytes = (
        materialized.agg(
            F.sum(F.col("height").cast("long") * F.col("width") + MASK_ROW_BYTES)
        ).first()[0]
        or 0
    )
    return materialized.hint("broadcast" if n_bytes <= max_bytes else "shuffle_hash")


def resize_masks(masks: DataFrame, height: int, width: int) -> DataFrame:
    """Resize masks to ``height`` by ``width`` using nearest-neighbour sampling.

    Along each axis, target pixel ``i`` of ``m`` maps to source pixel ``floor(i * n / m)`` of ``n``.
    """

    def get_source_pixel(index: Column) -> Column:
        y = F.floor(F.floor(index / width) * F.col("height") / height)
        x = F.floor(index % width * F.col("width") / width)
        return F.col("mask")[(y * F.col("width") + x).cast("int")]

    resized = F.transform(
        F.sequence(F.lit(0), F.lit(height * width - 1)), get_source_pixel
    )
    return masks.withColumn("mask", resized).withColumns(
        {"height": F.lit(height), "width": F.lit(width)}
    )
