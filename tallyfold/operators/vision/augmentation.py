"""Random augmentation of training photos.

Spark samples every random parameter as a column by hashing the row key with a seed. Results are therefore
deterministic across runs and task retries, and the table records the parameters used. NumPy only applies them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.batches import to_matrix
from tallyfold.operators.learning.splits import DEFAULT_SEED, uniform
from tallyfold.operators.vision.images import (
    CROP_SIZE,
    centre_crops,
    photo_rejection_reason,
)

# A grid shuffle splits the photo into two columns and either two or four rows.
GRID_COLUMNS = 2
GRID_ROWS = (2, 4)
PIXELS_PER_STEP = 65_536


@dataclass(frozen=True)
class Augmentation:
    """Probability and limits of each transform. Shifts and hole sizes are fractions of the photo's side length."""

    flip_chance: float = 0.5
    warp_chance: float = 0.7
    max_shift: float = 0.0625
    max_zoom: float = 0.1
    max_angle: float = 45.0
    colour_chance: float = 0.7
    max_hue_turn: float = 10.0
    max_saturation: float = 0.2
    max_contrast: float = 0.1
    max_brightness: float = 0.1
    grid_chance: float = 0.8
    cutout_chance: float = 0.7
    hole_size: float = 0.25


def augment_photos(
    photos: DataFrame,
    keys: Sequence[str],
    config: Augmentation = Augmentation(),
    crop_size: int = CROP_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return an augmented centre crop of each croppable photo, with the parameters used in the ``changes`` struct.

    The output keeps the photo schema, so it can be passed to ``prepare_images``. ``keys`` must uniquely identify each
    copy of a photo.
    """
    if crop_size % max(GRID_ROWS):
        raise ValueError(
            f"The crop must be a multiple of {max(GRID_ROWS)} for the grid shuffle."
        )
    hole_px = round(crop_size * config.hole_size)

    @F.arrow_udf("binary")
    def augment_batch(
        pixels: pa.Array, heights: pa.Array, widths: pa.Array, params: pa.Array
    ) -> pa.Array:
        crops = centre_crops(pixels, heights, widths, crop_size)
        step = max(1, PIXELS_PER_STEP // crop_size**2)
        chunks = [
            apply_changes(crops[i : i + step], params[i : i + step], hole_px)
            for i in range(0, len(crops), step)
        ]
        return pa.array(
            [
                image.tobytes()
                for image in np.ascontiguousarray(np.concatenate(chunks)[..., ::-1])
            ]
        )

    with_params = photos.filter(photo_rejection_reason(crop_size).isNull()).withColumn(
        "changes", _draw(keys, config, crop_size, hole_px, seed)
    )
    augmented = with_params.withColumn(
        "pixels", augment_batch("pixels", "height", "width", "changes")
    )
    return augmented.withColumns(
        {"height": F.lit(crop_size), "width": F.lit(crop_size)}
    )


def _draw(
    keys: Sequence[str], config: Augmentation, crop_size: int, hole_px: int, seed: int
) -> Column:
    def sample(name: str) -> Column:
        return uniform(seed, F.lit(name), *keys)

    def sample_params(
        transform: str, probability: float, **limits: float
    ) -> list[Column]:
        enabled = sample(transform) < probability
        return [
            F.when(enabled, (2 * sample(name) - 1) * limit).otherwise(0.0).alias(name)
            for name, limit in limits.items()
        ]

    def sample_hole_offset(name: str) -> Column:
        offset = F.floor(sample(name) * (crop_size - hole_px + 1)).cast("int")
        return (
            F.when(sample("cutout") < config.cutout_chance, offset)
            .otherwise(-1)
            .alias(name)
        )

    shift = config.max_shift * crop_size
    grid_rows = F.get(
        F.lit(list(GRID_ROWS)),
        F.floor(sample("grid_rows") * len(GRID_ROWS)).cast("int"),
    )
    return F.struct(
        (sample("flip") < config.flip_chance).alias("flipped"),
        *sample_params(
            "warp",
            config.warp_chance,
            shift_y=shift,
            shift_x=shift,
            zoom=config.max_zoom,
            angle=config.max_angle,
        ),
        *sample_params(
            "tint",
            config.colour_chance,
            hue_turn=config.max_hue_turn,
            saturation=config.max_saturation,
        ),
        *sample_params(
            "light",
            config.colour_chance,
            contrast=config.max_contrast,
            brightness=config.max_brightness,
        ),
        F.when(sample("grid") < config.grid_chance, grid_rows)
        .otherwise(0)
        .alias("grid_rows"),
        F.array(
            *[sample(f"tile{tile}") for tile in range(max(GRID_ROWS) * GRID_COLUMNS)]
        ).alias("tile_draws"),
        sample_hole_offset("hole_y"),
        sample_hole_offset("hole_x"),
    )


def apply_changes(
    images: np.ndarray, params: pa.StructArray, hole_px: int
) -> np.ndarray:
    """Apply sampled augmentation parameters to a batch of square uint8 images in NHWC layout."""

    def get_param(name: str) -> np.ndarray:
        return params.field(name).to_numpy(zero_copy_only=False)[:, None, None]

    images = np.where(get_param("flipped")[..., None], images[:, :, ::-1], images)
    images = _warp(
        images,
        get_param("shift_y"),
        get_param("shift_x"),
        1 + get_param("zoom"),
        np.radians(get_param("angle")),
    )
    colour_matrix = _hue_saturation_matrix(
        np.radians(get_param("hue_turn")), 1 + get_param("saturation")
    ) * (1 + get_param("contrast"))
    colours = images.reshape(len(images), -1, 3) @ colour_matrix + 255 * get_param(
        "brightness"
    )
    images = np.rint(colours).clip(0, 255).astype(np.uint8).reshape(images.shape)
    for n_rows in GRID_ROWS:
        selected = get_param("grid_rows").ravel() == n_rows
        images[selected] = _shuffle_tiles(
            images[selected], n_rows, to_matrix(params.field("tile_draws"))[selected]
        )
    y, x = np.indices(images.shape[1:3])
    top = get_param("hole_y")
    left = get_param("hole_x")
    images[
        (top >= 0)
        & (y >= top)
        & (y < top + hole_px)
        & (x >= left)
        & (x < left + hole_px)
    ] = 0
    return images


def _warp(
    images: np.ndarray,
    dy: np.ndarray,
    dx: np.ndarray,
    zoom: np.ndarray,
    angle: np.ndarray,
) -> np.ndarray:
    """Rotate and zoom about the centre, then translate, using nearest-neighbour sampling and reflection padding."""
    size = images.shape[1]
    centre = (size - 1) / 2
    y, x = np.indices((size, size)) - centre
    y, x = (y - dy) / zoom, (x - dx) / zoom

    def to_index(offset: np.ndarray) -> np.ndarray:
        index = np.rint(offset + centre).astype(np.int64) % (2 * size)
        return np.minimum(index, 2 * size - 1 - index)

    cos, sin = np.cos(angle), np.sin(angle)
    return images[
        np.arange(len(images))[:, None, None],
        to_index(cos * y + sin * x),
        to_index(cos * x - sin * y),
    ]


def _hue_saturation_matrix(hue_angle: np.ndarray, saturation: np.ndarray) -> np.ndarray:
    """Build colour matrices that rotate hue about the grey axis and scale saturation, leaving greys unchanged."""
    grey = np.full((3, 3), 1 / 3)
    cross_matrix = np.cross(np.eye(3), np.full(3, 3**-0.5))
    return grey + saturation * (
        np.cos(hue_angle) * (np.eye(3) - grey) + np.sin(hue_angle) * cross_matrix
    )


def _shuffle_tiles(
    images: np.ndarray, n_rows: int, sort_keys: np.ndarray
) -> np.ndarray:
    n_images, size = images.shape[:2]
    tiles = images.reshape(
        n_images, n_rows, size // n_rows, GRID_COLUMNS, size // GRID_COLUMNS, 3
    )
    permutation = np.argsort(sort_keys[:, : n_rows * GRID_COLUMNS], axis=1).reshape(
        n_images, n_rows, GRID_COLUMNS
    )
    shuffled = tiles[
        np.arange(n_images)[:, None, None],
        permutation // GRID_COLUMNS,
        :,
        permutation % GRID_COLUMNS,
    ]
    return shuffled.swapaxes(2, 3).reshape(images.shape)
