"""Test metrics against hand-computed values, losses against NumPy, and early stopping against a Python reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tallyfold.operators.evaluation import ensembles, losses, metrics
from tallyfold.operators.evaluation.history import early_stop_epochs
from tallyfold.plans.segmentation import training_runs
from tallyfold.sources.tables import SCHEMAS
from tests.support import pairwise_auc, query, collect_sorted_rows


def test_binary_report_counts_ties_as_half_and_skips_missing_values(spark):
    rows = [
        (0, 0.1),
        (0, 0.5),
        (1, 0.5),
        (1, 0.9),
        (1, None),
        (0, math.nan),
        (None, 0.7),
    ]
    report = metrics.binary_report(
        spark.createDataFrame(rows, "label int, probability double")
    ).first()
    assert tuple(report) == pytest.approx((4, 3, 2, 0.875, 1, 0.5, 2 / 3))


def test_auc_is_exact_for_narrow_score_range(spark, either_way):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 2000)
    scores = 1e-12 * (rng.integers(0, 900, 2000) + 200 * labels)
    actual = metrics.roc_auc(
        spark.createDataFrame(pa.table({"label": labels, "probability": scores}))
    ).first()
    assert tuple(actual) == pytest.approx(
        (2000, pairwise_auc(labels, scores)), rel=1e-12
    )


def test_iou_per_image_differs_from_pooled_iou(spark):
    pixels = zip("aaaabbbb", [0, 0, 1, 1, 0, 0, 0, 255], [0, 1, 1, 1, 0, 0, 0, 2])
    confusion_df = metrics.confusion_matrix(
        spark.createDataFrame(pixels, "image string, label int, prediction int"),
        3,
        ["image"],
    )
    assert tuple(metrics.mean_iou(confusion_df, "image").first()) == pytest.approx(
        (2, 19 / 24)
    )
    assert metrics.pooled_segmentation_scores(
        confusion_df
    ).first().mean_iou == pytest.approx(11 / 15)


def test_multiclass_losses_match_numpy(spark):
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 3, (50, 4))
    labels = rng.choice([0, 1, 2, -100], 50)
    z, y = logits[labels >= 0], labels[labels >= 0]
    t = np.eye(4)[y]
    log_p = z - np.logaddexp.reduce(z, axis=1, keepdims=True)
    p = np.exp(log_p)
    true_log_p = (log_p * t).sum(1)
    weights = np.array([0.2, 1.0, 3.0, 1.0])
    focal = -weights[y] * (1 - np.exp(true_log_p)) ** 1.5 * true_log_p
    bce = np.logaddexp(0, z) - z * t
    focal_factor = np.where(np.exp(-bce) < 0.5, 1, ((1 - np.exp(-bce)) / 0.5) ** 2)
    intersection = (p * t).sum(0)
    cardinality = (p + t).sum(0)
    class_present = t.any(0)
    cases = [
        (losses.cross_entropy(), -true_log_p.mean()),
        (losses.focal_loss(1.5, weights), focal.mean()),
        (
            losses.focal_loss(1.5, weights, normalize=True),
            focal.sum() / weights[y].sum(),
        ),
        (
            losses.get_loss("label_smoothing", smoothing=0.3),
            -(np.where(t, 0.7, 0.1) * log_p).sum(1).mean(),
        ),
        (losses.soft_cross_entropy(0.2), -((0.8 * t + 0.05) * log_p).sum() / 50),
        (losses.sigmoid_focal_loss(gamma=0, reduction="sum"), bce.sum()),
        (
            losses.sigmoid_focal_loss(
                alpha=0.3, reduced_threshold=0.5, normalized=True
            ),
            (
                (np.where(t, 0.3, 0.7) * focal_factor * bce).mean(0)
                / focal_factor.sum(0)
            ).sum(),
        ),
        (
            losses.dice_loss(),
            ((1 - 2 * intersection / cardinality) * class_present).mean(),
        ),
        (
            losses.dice_loss(classes=[1, 3], log_loss=True, smooth=1),
            -np.log((2 * intersection + 1) / (cardinality + 1))[1] / 2,
        ),
        (
            losses.jaccard_loss(smooth=2),
            (
                (1 - (intersection + 2) / (cardinality - intersection + 2))
                * class_present
            ).mean(),
        ),
        (
            losses.soft_iou_loss(from_logits=True),
            1 - intersection.sum() / (cardinality - intersection).sum(),
        ),
    ]
    df = spark.createDataFrame(pa.table({"logits": logits.tolist(), "label": labels}))
    actual = losses.evaluate(
        df, {f"loss{i}": loss for i, (loss, _) in enumerate(cases)}, ignore_index=-100
    ).first()
    np.testing.assert_allclose(
        actual, [50, *[expected for _, expected in cases]], rtol=1e-10
    )


def test_binary_overlap_losses_accept_probabilities(spark):
    df = spark.createDataFrame(
        [(0.8, 1), (0.4, 0), (0.9, 255)], "logits double, label int"
    )
    losses_by_name = {
        "dice": losses.dice_loss("binary", from_logits=False),
        "iou": losses.soft_iou_loss("binary"),
    }
    assert tuple(
        losses.evaluate(df, losses_by_name, ignore_index=255).first()
    ) == pytest.approx((3, 1 - 1.6 / 2.2, 1 - 0.8 / 1.4))


def test_unknown_loss_options_are_rejected(spark):
    with pytest.raises(ValueError, match="Unknown loss 'hinge'"):
        losses.evaluate(spark.range(1), ["focal", "hinge"])
    with pytest.raises(ValueError, match="Unknown mode"):
        losses.dice_loss("pixels")
    with pytest.raises(ValueError, match="Unknown reduction"):
        losses.sigmoid_focal_loss(reduction="max")


def test_single_model_ensemble_returns_model_logits(spark):
    scores_df = spark.createDataFrame(
        [(1, 0, [1.0, 2.0]), (1, 4, [3.0, 5.0]), (2, 0, [0.0, 1.0])],
        "id int, model int, logits array<double>",
    )
    ensemble_df = ensembles.weighted_logit_ensemble(
        scores_df, "id", {"last": {4: 1.0}, "both": {0: 2.0, 4: -1.0}}, 2
    )
    assert collect_sorted_rows(ensemble_df) == [
        (1, "both", [-1.0, -1.0]),
        (1, "last", [3.0, 5.0]),
    ]


def test_early_stopping_resets_counter_on_tie_and_never_resumes(spark):
    entries = [
        (epoch, "run", 0, epoch, score, 1.0)
        for epoch, score in enumerate([0.5, 0.5, 0.4, 0.4, 0.6])
    ]
    trace_df = early_stop_epochs(
        spark.createDataFrame(entries, SCHEMAS["metric_history"]), patience=2
    )
    expected = [(0, 0, False), (1, 0, False), (2, 1, False), (3, 2, True), (4, 0, True)]
    assert collect_sorted_rows(trace_df, "epoch", "counter", "stopped") == expected


@pytest.mark.parametrize("tables", ["data_dir", "rough_dir"])
def test_early_stopping_with_min_delta_matches_reference(
    spark, request, either_way, tables
):
    input_dir = request.getfixturevalue(tables)
    expected = []
    epochs = query(
        "-- uses: scored_epochs\nFROM scored_epochs ORDER BY epoch", input_dir
    )
    for key, run in epochs.groupby(["run_id", "head"]):
        scores, checkpoints = run.score.tolist(), [0]
        for i, score in enumerate(scores):
            if score >= scores[checkpoints[-1]] + 0.005:
                checkpoints.append(i)
        plateau_start = next(
            (
                start
                for start, end in zip(checkpoints, [*checkpoints[1:], len(scores)])
                if end - start > 7
            ),
            None,
        )
        stop_fields = (
            (None, 0)
            if plateau_start is None
            else (run.epoch.iloc[plateau_start + 7], len(scores) - plateau_start - 8)
        )
        expected.append(
            (
                *key,
                len(scores),
                *stop_fields,
                scores[checkpoints[-1] if plateau_start is None else plateau_start],
                scores[checkpoints[-1]],
            )
        )
    assert (
        collect_sorted_rows(training_runs.early_stopping_summary(spark, input_dir))
        == expected
    )
