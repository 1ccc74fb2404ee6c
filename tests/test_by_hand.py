"""Test jobs on small synthetic tables against hand-computed values. The rows cover ties, boundaries and empty cases."""

import json
import math
from datetime import datetime
from decimal import Decimal
from math import log as ln

import numpy as np
import pytest

from tallyfold.catalogue import discover_jobs
from tallyfold.operators.evaluation import losses
from tests.rough_tables import write_tables
from tests.support import collect_sorted_rows

NAN = math.nan
# Order, product, quantity, day in 2011, customer and total. Monthly spend from August to November:
# customer 1: 1000.01, 1200, 1500, 300; customer 2: 1000, none, -40, 300.01; customer 3: none, none, 20, none.
LINES = [
    ("1", "10001A", 2, "08-05", 1, "400.00"),
    ("1", "POST", 1, "08-05", 1, "0.01"),
    ("1", "10002", 1, "08-05", 1, "200.00"),
    ("1", "10001B", 2, "08-05", 1, "400.00"),
    ("2", "10002", 4, "08-05", 2, "1000.00"),
    ("3", "10003", 1, "09-10", 1, "1200.00"),
    ("4", "10001", 1, "10-10", 1, "1500.00"),
    ("C5", "M", -1, "10-11", 2, "-40.00"),
    ("6", "10003", 4, "10-12", 3, "20.00"),
    ("7", "10002", 1, "11-02", 1, "300.00"),
    ("8", "10003", 1, "11-03", 2, "300.01"),
    ("10", "10001", 1, "11-03", None, "5.00"),
]
# Score and loss by epoch.
EPOCHS = [
    (0.5, 1.0),
    (0.5, 0.9),
    (0.6, 0.9),
    (0.6, 0.9),
    (0.7, 0.8),
    (NAN, 0.1),
    (0.8, 0.85),
]
# Photos 1 and 2 have class 0; photo 3 has class 16.
PATHS = [
    "t/a_female_x_29/mask1",
    "t/a_female_x_29/mask2",
    "t/b_male_x_30/normal",
    "eval/images/e.jpg",
]


def make_peaked_vector(
    length: int, *peak_indices: int, height: float = 1.0
) -> list[float]:
    return [height * (i in peak_indices) for i in range(length)]


def make_segmenter_output(name: str, subset: str, n_pixels: int) -> tuple:
    """Build a row where every head scores class 1 as ln 11 (probability 1/2) on the first pixel, and all else as 0."""
    logits = np.zeros((5, 12, n_pixels))
    logits[:, 1, 0] = 2 * ln(11)
    return name, subset, 0, 1, n_pixels, [0.5] * 12, logits.ravel().tolist()


# Image a has two pixels, of classes 1 and 0; image b is a single background pixel.
DOCUMENT = {
    "images": [
        {"id": i, "file_name": name, "height": 1, "width": 2 - i}
        for i, name in enumerate("ab")
    ],
    "categories": [{"id": 4, "name": "Can"}],
    "annotations": [
        {
            "id": 9,
            "image_id": 0,
            "category_id": 4,
            "segmentation": {"counts": [0, 1, 1]},
        }
    ],
}
TABLES = {
    "purchase_log": [
        (
            i,
            order,
            product,
            f"name {i}",
            quantity,
            datetime.fromisoformat(f"2011-{day} 12:00"),
            Decimal(1),
            customer,
            Decimal(total),
        )
        for i, (order, product, quantity, day, customer, total) in enumerate(LINES)
    ],
    "product_clusters": [
        (1, "10001", 2),
        (2, "10001", 1),
        (3, "10002", 1),
        (4, "10003", None),
    ],
    "spend_scores": [
        *[
            (customer, kind, "2011-11", "a", 0, p)
            for kind in ("oof", "test")
            for customer, p in [(1, 0.5), (2, 0.5), (3, 0.1)]
        ],
        *[
            (1, "test", "2011-11", model, 1, p)
            for model, p in [("a", 0.7), ("b", 0.0), ("b", 0.0), ("c", NAN)]
        ],
        *[
            (customer, "template", "2011-12", "none", 0, 0.0)
            for customer in (1, 2, 2, 4)
        ],
    ],
    "metric_history": [
        (9 + epoch, "r", 0, epoch, *result) for epoch, result in enumerate(EPOCHS)
    ]
    + [(0, "r", 0, 3, 0.99, 0.0)],
    "face_photos": [
        (
            photo,
            path,
            12,
            15,
            bytes(
                value
                for _ in range(12)
                for x in range(15)
                for value in (0, 255, 17 * x)
            ),
        )
        for photo, path in enumerate(PATHS, 1)
    ],
    "photo_scores": [
        *[
            (photo, "class", 0, make_peaked_vector(18, peak, height=ln(17)))
            for photo, peak in [(1, 0), (2, 16), (3, 16), (3, 16)]
        ],
        *[
            (4, "class", model, make_peaked_vector(18, *peaks))
            for model, peaks in enumerate([(9,), (9, 11), (5,), (5,)])
        ],
        *[
            (photo, "gender", 0, make_peaked_vector(2, *peaks))
            for photo, peaks in [(1, (0, 1)), (3, (1,)), (4, (1,))]
        ],
        *[(photo, "age_if_0", 0, make_peaked_vector(3, 2)) for photo in (1, 3)],
        *[(photo, "mask", 0, make_peaked_vector(3, 2)) for photo in (3, 4)],
        *[
            (photo, "age", model, make_peaked_vector(10, peak))
            for photo, model, peak in [(3, 0, 2), (3, 1, 3), (4, 0, 9)]
        ],
        (3, "multilabel", 0, [ln(3), 0.0, 0.0, 0.0, ln(3), 0.0, 0.0]),
    ],
    "photo_features": [
        (1, make_peaked_vector(32, 0), [1.0, 2.0, -3.0, 2.0] + [0.0] * 12),
        (2, make_peaked_vector(32, 0, height=3.0), [0.0] * 16),
        (3, make_peaked_vector(32, 1), None),
        (4, make_peaked_vector(32, 0, 1), None),
    ],
    "annotation_files": [(1, "a.json", json.dumps(DOCUMENT))],
    "segmenter_outputs": [
        make_segmenter_output("a", "val", 2),
        make_segmenter_output("b", "val", 1),
        make_segmenter_output("b", "val", 1),
        make_segmenter_output("t", "test", 3),
    ],
    "ui_events": [
        *[(1, "mouse", 300, 2, 20_000.0, 600.0, 900.0, -999.0, math.inf, 5)] * 2,
        (1, "mouse", 2, 1, 500.0, None, None, None, None, None),
        (1, "key_id", 0, 1, 3000.0, 1.0, 1.0, 1.0, 1.0, 2256),
        (1, "key_id", 1, 1, 10.0, None, None, None, None, 2257),
    ],
    "session_scores": [(1, model, None, [1.0, float(model)]) for model in range(5)],
}

# The three validation pixels: true class 1 with p = 1/2, background with p = 1/12, background with p = 1/22.
PEAKED_NLL = (ln(2) + 11 * ln(22)) / 12
SMOOTHED = [0.9 * ln(2) + 0.1 * PEAKED_NLL, ln(12), 0.9 * ln(22) + 0.1 * PEAKED_NLL]
FOCAL = [
    11 * ln(2) / 4 + ln(12 / 11) / 144,
    12 * ln(2) / 4,
    11 * ln(2) / 4 + ln(12) * 121 / 144,
]
# (intersection, predicted mass + true mass) for the background and for class 1.
OVERLAPS = [(1 / 12 + 1 / 22, 2 / 22 + 1 / 12 + 2), (1 / 2, 1 + 1 / 12 + 1)]
DICE = [2 * i / s for i, s in OVERLAPS]
JACCARD = [i / (s - i) for i, s in OVERLAPS]
PHOTO_NLL = [ln(2), ln(34), ln(2)]


def assert_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Compare rows with a tolerance: logits are stored as float32, and cosine scores have an epsilon in the denominator."""
    exact_types = (str, bool, type(None))
    assert actual == [
        tuple(
            v if isinstance(v, exact_types) else pytest.approx(v, rel=3e-6) for v in row
        )
        for row in expected
    ]


def write_purchase_log(tmp_path, lines: list[tuple]) -> str:
    """Write a purchase log from (order, product, month in 2011, customer, total) tuples."""
    rows = [
        (
            line_no,
            order,
            product,
            None,
            1,
            datetime(2011, month, 2),
            Decimal(1),
            customer,
            Decimal(total),
        )
        for line_no, (order, product, month, customer, total) in enumerate(lines)
    ]
    return write_tables(tmp_path, {"purchase_log": rows})


def test_information_value_with_two_mixed_bins_and_one_pure_bin(spark, tmp_path):
    spend_by_month = {
        10: [19, 19, 19, 20, 20, 20, 40],
        11: [301, 300, 0, 301, 301, 0, 0],
    }
    lines = [
        ("1", "M", month, customer, total)
        for month, totals in spend_by_month.items()
        for customer, total in enumerate(totals)
    ]
    iv = (1 / 3 - 2 / 4) * ln(2 / 3) + (2 / 3 - 1 / 4) * ln(8 / 3)
    expected = [
        ("mean_m", 1, 1, 2, ln(2 / 3), iv),
        ("mean_m", 2, 2, 1, ln(8 / 3), iv),
        ("mean_m", 3, 0, 1, None, iv),
    ]
    assert_rows(
        collect_sorted_rows(
            discover_jobs()["information_value"](
                spark, write_purchase_log(tmp_path, lines)
            )
        ),
        [("count_m", 1, 3, 4, 0, 0), *expected],
    )


def test_large_order_is_paired_within_window_and_split_into_chunks(
    spark, tmp_path, either_way
):
    input_dir = write_purchase_log(
        tmp_path, [("1", str(10_000 + i), 1, None, 1) for i in range(544)]
    )
    pairs_df = discover_jobs()["weighted_co_occurrence"](spark, input_dir).where(
        "product_a = '10000' AND product_b > '10540'"
    )
    assert_rows(
        collect_sorted_rows(pairs_df, "product_b", "weight"),
        [("10541", 1 / 541), ("10542", 1 / 542)],
    )
    chunks = collect_sorted_rows(
        discover_jobs()["order_basket_pieces"](spark, input_dir)
    )
    assert [chunk[3] for chunk in chunks] == [256, 256, 32]
    assert ",".join(chunk[2] for chunk in chunks) == ",".join(
        map(str, range(10_000, 10_544))
    )


def test_long_session_is_aggregated_in_chunks(spark, tmp_path):
    events = [(1, "mouse", seq, 1, 1000.0, *[None] * 5) for seq in range(1000)] * 2
    chunks_df = discover_jobs()["session_sequence_pieces"](
        spark, write_tables(tmp_path, {"ui_events": events}), stretch=400
    )
    assert collect_sorted_rows(
        chunks_df.where("n_events = 1000"), "piece", "scaled_duration"
    ) == [(0, 400), (1, 400), (2, 200)]


def test_custom_age_ranges_change_targets_and_folds_are_grouped_by_subject(
    spark, tmp_path
):
    photos = [
        (i, f"t/{i // 2}_male_x_{i % 4 * 20}/mask", None, None, None) for i in range(48)
    ]
    base_dir = write_tables(tmp_path, {"face_photos": photos})
    actual = discover_jobs()["fine_age_dataset"](
        spark, base_dir, age_ranges=[(0, 0), (0, 40)], output_dir=base_dir
    ).toPandas()
    assert set(zip(actual.class_id, actual.age_hot, actual.multi_hot)) == {
        (2, "10", "110010"),
        (3, "01", "110001"),
    }
    subjects = actual.groupby("subject").agg(
        lowest=("age_class", "min"), fold=("fold", "max"), n=("fold", "nunique")
    )
    assert (
        set(subjects.n) == {1}
        and sorted(subjects.groupby(["lowest", "fold"]).size()) == [2] * 6 + [3] * 4
    )
    assert spark.read.parquet(f"{base_dir}/unlabelled_paths").count() == 12


def test_row_losses_accept_options_and_are_zero_for_ignored_rows(spark):
    df = spark.createDataFrame(
        [(0, [ln(3), 0.0]), (-100, [1.0, 2.0])], "label int, logits array<double>"
    )
    losses_by_name = {
        "focal": losses.sigmoid_focal_loss(gamma=3, alpha=0.25),
        "soft": losses.soft_cross_entropy(0.2),
    }
    expected = [
        (-100, 0, 0),
        (0, ln(4 / 3) / 256 + 0.75 * ln(2) / 8, 0.9 * ln(4 / 3) + 0.1 * ln(4)),
    ]
    assert_rows(
        collect_sorted_rows(
            losses.row_losses(df, losses_by_name, ignore_index=-100).drop("logits")
        ),
        expected,
    )
    with pytest.raises(ValueError, match="no value for a single row"):
        losses.row_losses(df, ["dice"])


def test_evaluate_partial_sums_rejects_incompatible_loss_options(spark):
    sums_df = spark.range(1).selectExpr(
        "id AS class_id", "struct(1 AS n, 2.0 AS sigmoid_focal) AS sums"
    )
    assert collect_sorted_rows(
        losses.evaluate_partial_sums(sums_df, {"loss": losses.sigmoid_focal_loss()}, [])
    ) == [(1, 2)]
    for options, error_pattern in [
        ({"gamma": 3, "alpha": 0.25}, "gamma, alpha"),
        ({"normalized": True}, "damping"),
    ]:
        with pytest.raises(ValueError, match=error_pattern):
            losses.evaluate_partial_sums(
                sums_df, {"loss": losses.sigmoid_focal_loss(**options)}, []
            )
