"""Tests for photo labelling, augmentation, scoring, distances and segmentation ensembles."""

from dataclasses import fields, replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfold.catalogue import get_job_sql
from tallyfold.operators.vision import datasets, feature_maps, segmentation
from tallyfold.operators.vision.augmentation import Augmentation, augment_photos
from tallyfold.plans.photos import classifiers
from tallyfold.plans.photos.datasets import photo_augmentation, photo_dataset_labels
from tallyfold.sources.tables import SCHEMAS, read_table
from tests.support import (
    assert_matches_sql,
    physical_plan,
    collect_sorted_rows,
    run_sql,
)

NO_AUGMENTATION = Augmentation(
    **{
        field.name: 0.0
        for field in fields(Augmentation)
        if field.name.endswith("chance")
    }
)
PHOTO = np.random.default_rng(0).integers(60, 190, (12, 12, 3), dtype=np.uint8)


def test_accepts_custom_labelling_rule(spark, rough_dir):
    def label_by_path_length(path):
        labels = {
            "subject": F.lit("all"),
            "mask": F.lit(2),
            "gender": F.lit(1),
            "age": F.length(path),
        }
        return F.struct(*[value.alias(name) for name, value in labels.items()])

    labelled_df = photo_dataset_labels(spark, rough_dir, rule=label_by_path_length)
    assert set(collect_sorted_rows(labelled_df, "class_id", "multi_hot")) == {
        (15, "1001100"),
        (16, "1001010"),
    }
    lengths_df = datasets.add_path_label(
        read_table(spark, rough_dir, "face_photos"), F.length
    )
    assert collect_sorted_rows(lengths_df, "photo_id", "label") == collect_sorted_rows(
        labelled_df, "photo_id", "age"
    )


def augment_photo_copies(spark, **overrides):
    photos_df = spark.createDataFrame(
        [(copy, 12, 12, PHOTO.tobytes()) for copy in range(20)],
        "copy int, height int, width int, pixels binary",
    )
    augmented_rows = augment_photos(
        photos_df, ["copy"], replace(NO_AUGMENTATION, **overrides)
    ).collect()
    return [
        (row.changes, np.frombuffer(row.pixels, np.uint8).reshape(12, 12, 3))
        for row in augmented_rows
    ]


def test_horizontal_flip_changes_only_selected_copies(spark):
    copies = augment_photo_copies(spark, flip_chance=0.5)
    assert {changes.flipped for changes, _ in copies} == {True, False}
    for changes, image in copies:
        np.testing.assert_array_equal(
            image, PHOTO[:, ::-1] if changes.flipped else PHOTO
        )


def test_shift_translates_image(spark):
    for changes, image in augment_photo_copies(
        spark, warp_chance=1.0, max_shift=0.25, max_zoom=0.0, max_angle=0.0
    ):
        expected = np.roll(
            PHOTO, (round(changes.shift_y), round(changes.shift_x)), axis=(0, 1)
        )
        np.testing.assert_array_equal(image[3:9, 3:9], expected[3:9, 3:9])


def test_rotation_preserves_pixel_distance_from_centre(spark):
    radius = np.hypot(*(np.indices((12, 12)) - 5.5))
    radius_by_colour = {
        tuple(colour): distance
        for colour, distance in zip(PHOTO.reshape(-1, 3), radius.ravel())
    }
    for changes, image in augment_photo_copies(
        spark, warp_chance=1.0, max_shift=0.0, max_zoom=0.0
    ):
        np.testing.assert_allclose(
            [radius_by_colour[tuple(colour)] for colour in image[radius < 5]],
            radius[radius < 5],
            atol=0.71,
        )
        assert abs(changes.angle) < 10 or (image != PHOTO).any()


def test_colour_jitter_changes_grey_level_only_by_brightness_and_contrast(spark):
    for changes, image in augment_photo_copies(spark, colour_chance=1.0):
        expected_grey = (
            PHOTO.mean(axis=2) * (1 + changes.contrast) + 255 * changes.brightness
        )
        np.testing.assert_allclose(image.mean(axis=2), expected_grey, atol=1)


def test_grid_shuffle_only_permutes_tiles(spark):
    def split_into_tiles(image, n_rows):
        return [
            tile.tobytes()
            for tile_row in np.vsplit(image, n_rows)
            for tile in np.hsplit(tile_row, 2)
        ]

    copies = augment_photo_copies(spark, grid_chance=1.0)
    assert {changes.grid_rows for changes, _ in copies} == {2, 4}
    assert len({image.tobytes() for _, image in copies}) > 12
    for changes, image in copies:
        assert sorted(split_into_tiles(image, changes.grid_rows)) == sorted(
            split_into_tiles(PHOTO, changes.grid_rows)
        )


def test_cutout_zeroes_one_square(spark):
    for changes, image in augment_photo_copies(spark, cutout_chance=1.0):
        expected = PHOTO.copy()
        expected[
            changes.hole_y : changes.hole_y + 3, changes.hole_x : changes.hole_x + 3
        ] = 0
        np.testing.assert_array_equal(image, expected)
        assert (image == 0).sum() == 27


def test_augmented_dataset_is_balanced_diverse_and_deterministic(spark, rough_dir):
    first_run_df, second_run_df = (
        photo_augmentation(spark, rough_dir, min_rows=30) for _ in range(2)
    )
    assert collect_sorted_rows(first_run_df) == collect_sorted_rows(second_run_df)
    copies = first_run_df.toPandas()
    assert copies.groupby("class_id").size().min() >= 30
    assert copies.pixels.map(bytes).nunique() > 0.98 * len(copies)


def test_batch_scoring_uses_custom_model_and_batch_size(spark, rough_dir):
    def load_model():
        def predict(images):
            assert len(images) <= 3 and images.shape[1:] == (3, 12, 12)
            return np.column_stack([np.zeros(len(images)), images[:, 2, 4, 7]])

        return predict

    scored_df = classifiers.photo_batch_scoring(
        spark, rough_dir, load_model=load_model, n_classes=2, batch_size=3
    )
    pixels = (
        run_sql(get_job_sql("photo_preprocessing"), rough_dir)
        .to_pandas()
        .query("y == 4 and x == 7")
        .sort_values("photo_id")
    )
    np.testing.assert_allclose(
        collect_sorted_rows(scored_df, "photo_id", "p1"),
        np.column_stack([pixels.photo_id, 1 / (1 + np.exp(-pixels.blue))]),
    )


def test_group_sharding_does_not_drop_or_duplicate_pairs(spark, rough_dir):
    features_df = read_table(spark, rough_dir, "photo_features").where(
        feature_maps.is_feature_map(F.col("activations"))
    )
    features_df = features_df.join(
        datasets.labelled_photos(read_table(spark, rough_dir, "face_photos")),
        "photo_id",
    )
    distances_df = feature_maps.group_distances(
        features_df, "subject", "photo_id", "activations", tile_rows=2
    )
    renamed_df = distances_df.withColumnsRenamed({"a": "photo_a", "b": "photo_b"})
    assert_matches_sql(renamed_df, get_job_sql("style_content_distances"), rough_dir)


@pytest.mark.parametrize("heads, winner", [({}, 7), ({0: 4}, 3), ({1: 4}, 7), (4, 3)])
def test_ensemble_can_exclude_last_head_per_fold(spark, heads, winner):
    logits = np.zeros((2, 5, 12))
    logits[0, 4, 7], logits[1, :, 3] = 100, 1
    rows = [
        ("a.jpg", "test", fold, 1, 1, [1.0] * 12, logits[fold].ravel().tolist())
        for fold in range(2)
    ]
    outputs = spark.createDataFrame(rows * 3, SCHEMAS["segmenter_outputs"])
    assert collect_sorted_rows(segmentation.predict_ensemble_masks(outputs, heads)) == [
        ("a.jpg", 2, [winner])
    ]


def test_anchor_pair_count_is_linear_in_skewed_group_size(spark, shuffled_joins):
    features_df = spark.range(300).selectExpr(
        "id", "if(id < 200, 0, id div 2) AS subject", "array(float(id)) AS map"
    )
    actual = collect_sorted_rows(
        feature_maps.anchor_distances(features_df, "subject", "id", "map", channels=1),
        "a",
        "b",
        "style",
        "content",
    )
    expected_pairs = [(0, b) for b in range(1, 200)] + [
        (a, a + 1) for a in range(200, 300, 2)
    ]
    assert actual == [
        (a, b, (b * b - a * a) ** 2 / 4, (b - a) ** 2) for a, b in expected_pairs
    ]


@pytest.mark.parametrize(
    "heads, counts, step", [(5, (5, 5), 1), (4, (4, 4), 1), ({1: 4}, (5, 4), 2)]
)
def test_heads_are_averaged_without_python_udfs(spark, heads, counts, step):
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5, 12, 3, 5)).astype(np.float32)
    presence = rng.random(12, np.float32)
    rows = [
        ("a.jpg", "test", fold, 3, 5, presence.tolist(), logits.ravel().tolist())
        for fold in (0, 1)
    ]
    means = segmentation.average_head_scores(
        spark.createDataFrame(rows, SCHEMAS["segmenter_outputs"]), heads, step
    )
    scores = (logits * presence.astype(float)[:, None, None])[..., ::step, ::step]
    expected = [
        scores[:count].mean(axis=0).transpose(1, 2, 0).ravel().tolist()
        for count in counts
    ]
    assert collect_sorted_rows(means, "fold", "reduced") == list(enumerate(expected))
    assert "EvalPython" not in physical_plan(means)
