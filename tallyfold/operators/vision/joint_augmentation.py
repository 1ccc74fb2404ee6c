"""Joint random augmentation of images and their class masks, keeping the two aligned.

Crop, warp and flip are composed into one affine transform, so the image and mask are each resampled once. As in photo
augmentation, every random parameter is a hash of the row key and a seed, so results are deterministic across runs and
task retries.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.batches import from_matrix, from_vectors, to_vectors
from tallyfold.operators.learning.splits import DEFAULT_SEED, uniform

STEPS = ("cropped", "brightened", "warped", "flipped")


@dataclass(frozen=True)
class JointAugmentation:
    """Probability (``chance``) and limits of each step. Shifts are fractions of a side; angles are in degrees."""

    chance: float = 0.5
    min_area: float = 0.75
    max_contrast: float = 0.2
    max_brightness: float = 0.2
    max_shift: float = 0.0625
    max_zoom: float = 0.1
    max_angle: float = 45.0


def augment_with_masks(
    df: DataFrame,
    keys: Sequence[str],
    config: JointAugmentation = JointAugmentation(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly crop, brighten, warp and flip each ``picture``, keep its ``mask`` aligned, and record the parameters.

    Both are row-major arrays of ``height * width`` pixels and keep their size. The image may have any number of
    channels, with values in [0, 1]. It is interpolated bilinearly, while the mask uses nearest-neighbour sampling so
    that no new classes appear. Borders use reflection padding. If either array length does not match the dimensions,
    both become null.

    Adds a flag for each of the ``STEPS``, the ``contrast`` and ``brightness`` applied, and the affine coefficients
    a to f as ``geometry``: output pixel (x, y) is sampled from the source at (ax + by + c, dx + ey + f).
    """

    def sample(name: str) -> Column:
        return uniform(seed, F.lit(name), *keys)

    flags = {step: sample(step) < config.chance for step in STEPS}

    def sample_param(step: str, name: str, limit: float) -> Column:
        return F.when(flags[step], (2 * sample(name) - 1) * limit).otherwise(0.0)

    max_shift = config.max_shift
    warp_limits = {
        "right": max_shift,
        "down": max_shift,
        "zoom": config.max_zoom,
        "angle": config.max_angle,
    }
    geometry_params = F.struct(
        "height",
        "width",
        F.when(flags["cropped"], 1 - (1 - config.min_area) * sample("area"))
        .otherwise(1.0)
        .alias("area"),
        *[sample(name).alias(name) for name in ("shape", "left", "top")],
        *[
            sample_param("warped", name, limit).alias(name)
            for name, limit in warp_limits.items()
        ],
        flags["flipped"].alias("flipped"),
    )
    colour_params = {
        "contrast": 1 + sample_param("brightened", "contrast", config.max_contrast),
        "brightness": sample_param("brightened", "brightness", config.max_brightness),
    }
    n_pixels = F.when(
        F.least("height", "width") > 0, F.col("height").cast("long") * F.col("width")
    )
    has_valid_shape = (
        (F.size("mask") == n_pixels)
        & (F.size("picture") > 0)
        & (F.size("picture") % n_pixels == 0)
    )
    # Rows with an invalid shape are passed to the UDF as a single black pixel, and their results are discarded.
    placeholder_params = geometry_params.withField("height", F.lit(1)).withField(
        "width", F.lit(1)
    )
    inputs = {
        "mask": F.col("mask").cast("array<int>"),
        "picture": F.col("picture").cast("array<float>"),
    }
    resampled = _resample(
        F.when(has_valid_shape, geometry_params).otherwise(placeholder_params),
        *[
            F.when(has_valid_shape, pixels).otherwise(F.lit([0]))
            for pixels in inputs.values()
        ],
        *colour_params.values(),
    )
    results = {
        name: F.when(has_valid_shape, F.col(f"_moved.{name}"))
        for name in ("geometry", *inputs)
    }
    return (
        df.withColumn("_moved", resampled)
        .withColumns(flags | colour_params | results)
        .drop("_moved")
    )


def source_mapping(params: dict) -> np.ndarray:
    """Build the 2x3 affine matrix that maps an output pixel (x, y, 1) to the source, inverting flip, warp and crop."""

    def build_affine(linear: np.ndarray, offset: np.ndarray) -> np.ndarray:
        return np.vstack([np.column_stack([linear, offset]), [0, 0, 1]])

    size = np.array([params["width"], params["height"]])
    # Split the area reduction between width and height so that neither crop dimension exceeds the image.
    crop_scale = params["area"] ** np.array([params["shape"], 1 - params["shape"]])
    crop = build_affine(
        np.diag(crop_scale),
        (1 - crop_scale) * (size * [params["left"], params["top"]] - 0.5),
    )
    cos = math.cos(math.radians(params["angle"]))
    sin = math.sin(math.radians(params["angle"]))
    centre = (size - 1) / 2
    scaled_rotation = np.array([[cos, sin], [-sin, cos]]) / (1 + params["zoom"])
    warp = build_affine(
        scaled_rotation,
        centre - scaled_rotation @ (centre + size * [params["right"], params["down"]]),
    )
    flip = (
        build_affine(np.diag([-1, 1]), [size[0] - 1, 0])
        if params["flipped"]
        else np.eye(3)
    )
    return (crop @ warp @ flip)[:2] + 0.0


def resample_mask_and_image(
    mapping: np.ndarray, mask: np.ndarray, image: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Resample an (H, W) mask and an (H, W, C) image using a matrix from ``source_mapping``."""
    y, x = np.indices(mask.shape)
    coords = []
    for (coef_x, coef_y, offset), max_idx in zip(
        mapping[::-1], np.subtract(mask.shape, 1)
    ):
        coords.append(
            max_idx
            - np.abs((coef_x * x + coef_y * y + offset) % (2 * max_idx) - max_idx)
            if max_idx
            else 0.0 * x
        )
    (top, left), (bottom, right), nearest = (
        fn(coords).astype(np.intp) for fn in (np.floor, np.ceil, np.rint)
    )
    weight_y = (coords[0] - top)[..., None]
    weight_x = (coords[1] - left)[..., None]
    upper, lower = (
        image[row, left] * (1 - weight_x) + image[row, right] * weight_x
        for row in (top, bottom)
    )
    return mask[tuple(nearest)], upper * (1 - weight_y) + lower * weight_y


def _resample(*inputs: Column) -> Column:
    @F.arrow_udf(
        "struct<geometry: array<double>, mask: array<int>, picture: array<float>>"
    )
    def resample(
        params: pa.Array,
        masks: pa.Array,
        images: pa.Array,
        gains: pa.Array,
        biases: pa.Array,
    ) -> pa.Array:
        mappings, new_masks, new_images = [], [], []
        rows = zip(
            params.to_pylist(),
            to_vectors(masks),
            to_vectors(images),
            gains.to_numpy(),
            biases.to_numpy(),
        )
        for row_params, mask, image, gain, bias in rows:
            shape = row_params["height"], row_params["width"]
            mappings.append(source_mapping(row_params))
            mask, image = resample_mask_and_image(
                mappings[-1], mask.reshape(shape), image.reshape(*shape, -1)
            )
            new_masks.append(mask.ravel())
            new_images.append(
                (image * gain + bias).clip(0, 1).astype(np.float32).ravel()
            )
        columns = [
            from_matrix(np.reshape(mappings, (-1, 6))),
            from_vectors(new_masks),
            from_vectors(new_images),
        ]
        return pa.StructArray.from_arrays(columns, ["geometry", "mask", "picture"])

    return resample(*inputs)
