"""Tests comparing augmented images and masks with per-pixel resampling using the recorded affine transform."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tallyfold.operators.vision.joint_augmentation import STEPS, augment_with_masks
from tallyfold.plans.segmentation import annotations
from tests.support import collect_sorted_rows


def reflect_coordinate(coord: float, max_index: int) -> float:
    while max_index and not 0 <= coord <= max_index:
        coord = -coord if coord < 0 else 2 * max_index - coord
    return coord if max_index else 0


def assert_sampled(row, transform, augmented_mask, augmented_image, mask, image):
    (a, b, c, d, e, f), (rows, columns) = transform, np.indices(mask.shape)
    for y, x in np.ndindex(mask.shape):
        src_x = reflect_coordinate(a * x + b * y + c, row.width - 1)
        src_y = reflect_coordinate(d * x + e * y + f, row.height - 1)
        weights = (1 - abs(columns - src_x)).clip(0) * (1 - abs(rows - src_y)).clip(0)
        expected_pixel = (
            np.tensordot(weights, image) * row.contrast + row.brightness
        ).clip(0, 1)
        assert augmented_mask[y, x] in mask[weights > weights.max() - 1e-9]
        assert np.abs(augmented_image[y, x] - expected_pixel).max() < 1e-6


def test_placeholder_images_and_masks_match_recorded_transforms(spark, data_dir):
    originals = {
        row.file_name: row
        for row in annotations.segmentation_training_samples(spark, data_dir).collect()
    }
    augmented = annotations.segmentation_joint_augmentation(spark, data_dir).collect()
    assert sorted(row.file_name for row in augmented) == sorted(originals)
    for step in STEPS:
        assert np.mean([row[step] for row in augmented]) == pytest.approx(
            0.5, abs=2.5 / math.sqrt(len(augmented))
        )
    for row in augmented:
        original, transform = originals[row.file_name], np.array(
            row.geometry.split(" "), float
        )
        encoded_arrays = (row.mask, row.picture, original.mask)
        *augmented_arrays, mask = (
            np.array(text.split(" "), float).reshape(original.height, original.width)
            for text in encoded_arrays
        )
        assert_sampled(row, transform, *augmented_arrays, mask, (mask + 1) / 13)
        assert row.presence == original.presence
        assert max(abs(row.contrast - 1), abs(row.brightness)) <= 0.2 * row.brightened
        area_scale = np.linalg.det(transform.reshape(2, 3)[:, :2]) * (
            -1 if row.flipped else 1
        )
        assert (
            0.75**row.cropped / 1.21**row.warped - 1e-9
            <= area_scale
            <= 1 / 0.81**row.warped + 1e-9
        )
        assert row.warped == (transform[1] != 0)


def test_rgb_augmentation_is_deterministic_and_returns_null_for_invalid_images(spark):
    rng = np.random.default_rng(0)
    shapes = [(5, 7), (1, 4), (1, 1), (6, 2)] * 5
    masks = [rng.integers(0, 12, shape) for shape in shapes]
    images = [rng.random((*shape, 3)) for shape in shapes]
    rows = [
        {
            "id": i,
            "height": len(mask),
            "width": mask.shape[1],
            "mask": mask.ravel(),
            "picture": image.ravel(),
        }
        for i, (mask, image) in enumerate(zip(masks, images))
    ]
    invalid_rows = [
        rows[0] | {"id": -1, "picture": None},
        rows[0] | {"id": -2, "width": 8},
        rows[0] | {"id": -3, "height": 0},
    ]
    samples = spark.createDataFrame(pa.Table.from_pylist(rows + invalid_rows))
    augmented = augment_with_masks(samples, ["id"])
    assert collect_sorted_rows(augmented) == collect_sorted_rows(
        augment_with_masks(samples.repartition(3), ["id"])
    )
    assert collect_sorted_rows(augmented) != collect_sorted_rows(
        augment_with_masks(samples, ["id"], seed=1)
    )
    assert (
        collect_sorted_rows(augmented.filter("id < 0"), "mask", "picture")
        == [(None, None)] * 3
    )
    for row in augmented.filter("id >= 0").collect():
        mask, image = masks[row.id], images[row.id]
        augmented_arrays = np.reshape(row.mask, mask.shape), np.reshape(
            row.picture, image.shape
        )
        assert_sampled(row, row.geometry, *augmented_arrays, mask, image)
