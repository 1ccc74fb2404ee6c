"""Preprocessing of decoded photos and batch model inference.

A photo has ``height``, ``width`` and ``pixels``: row-major uint8 values in BGR channel order.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tallyfold.functions.batches import from_matrix

CROP_SIZE = 12
COLOURS = ("red", "green", "blue")
# ImageNet channel means and standard deviations, in RGB order.
CHANNEL_MEANS = (0.485, 0.456, 0.406)
CHANNEL_DEVIATIONS = (0.229, 0.224, 0.225)


def photo_rejection_reason(crop_size: int = CROP_SIZE) -> Column:
    """Return the reason a photo cannot be cropped (``unreadable`` or ``too small``), or null if it can."""
    height = F.col("height")
    width = F.col("width")
    n_bytes = F.length("pixels")
    is_readable = (
        (height > 0)
        & (width > 0)
        & (n_bytes / len(COLOURS) == height.cast("long") * width)
    )
    return F.when(~F.coalesce(is_readable, F.lit(False)), "unreadable").when(
        F.least(height, width) < crop_size, "too small"
    )


def centre_crops(
    pixels: pa.Array, heights: pa.Array, widths: pa.Array, crop_size: int
) -> np.ndarray:
    """Centre-crop a batch of photos and return a uint8 RGB array in NHWC layout."""
    crops = np.empty((len(pixels), crop_size, crop_size, len(COLOURS)), np.uint8)
    for index, (data, height, width) in enumerate(
        zip(pixels.to_pylist(), heights.to_pylist(), widths.to_pylist())
    ):
        top = (height - crop_size) // 2
        left = (width - crop_size) // 2
        crops[index] = np.frombuffer(data, np.uint8).reshape(height, width, -1)[
            top : top + crop_size, left : left + crop_size
        ]
    return crops[..., ::-1]


def prepare_images(
    photos: DataFrame,
    crop_size: int = CROP_SIZE,
    means: Sequence[float] = CHANNEL_MEANS,
    stds: Sequence[float] = CHANNEL_DEVIATIONS,
    max_value: float = 255.0,
) -> DataFrame:
    """Keep croppable photos and replace their pixels with ``image``, a normalised centre crop in flat CHW order."""

    @F.arrow_udf("array<double>")
    def preprocess(pixels: pa.Array, heights: pa.Array, widths: pa.Array) -> pa.Array:
        normalised = (
            centre_crops(pixels, heights, widths, crop_size) / max_value - means
        ) / stds
        return from_matrix(
            normalised.transpose(0, 3, 1, 2).reshape(len(normalised), -1)
        )

    prepared = photos.filter(photo_rejection_reason(crop_size).isNull()).withColumn(
        "image", preprocess("pixels", "height", "width")
    )
    return prepared.drop("pixels", "height", "width")


def pixel_rows(images: DataFrame, crop_size: int = CROP_SIZE) -> DataFrame:
    """Explode each prepared ``image`` into one row per pixel, with ``y``, ``x`` and a column per colour channel."""
    axis = F.sequence(F.lit(0), F.lit(crop_size - 1))
    grid = images.withColumn("y", F.explode(axis)).withColumn("x", F.explode(axis))
    index = F.col("y") * crop_size + F.col("x")
    colours = {
        name: F.col("image")[index + channel * crop_size * crop_size]
        for channel, name in enumerate(COLOURS)
    }
    return grid.withColumns(colours).drop("image")


def score_batches(
    df: DataFrame,
    load_model: Callable[[], Callable[[np.ndarray], np.ndarray]],
    input_shape: Sequence[int],
    batch_size: int = 16,
    input_col: str = "image",
) -> DataFrame:
    """Run batch inference on an array column and add the model's ``logits``.

    ``load_model`` runs once per Python worker and returns a function that maps a batch of shape
    ``(n, *input_shape)`` to a matrix with one row of logits per input.
    """
    predict = predict_batch_udf(
        load_model,
        return_type=ArrayType(DoubleType()),
        batch_size=batch_size,
        input_tensor_shapes=[list(input_shape)],
    )
    return df.withColumn("logits", predict(input_col))
