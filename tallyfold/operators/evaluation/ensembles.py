"""Ensembling of stored model predictions. Predictions are always joined by key, never by row position."""

import json
import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.arrays import binary_cross_entropy, sigmoid
from tallyfold.functions.numbers import is_present, snap_to_zero

MAX_NEWTON_STEPS = 100
MIN_NEWTON_GAIN = 1e-13
STEP_LENGTHS = (1e-6, 1e-4, 0.01, 0.1, 0.5, 1.0, 1.5, 2.0, 4.0, 16.0, 256.0)


def average_predictions(
    predictions: DataFrame, keys: Sequence[str], member_col: str = "model"
) -> DataFrame:
    """Average ``probability`` per key, weighting members equally regardless of how many scores (folds) they have.

    Null and NaN probabilities are excluded. ``n_models`` and ``n_scores`` count the members and scores used.
    """
    valid_df = predictions.filter(is_present(F.col("probability")))
    means = valid_df.groupBy(*keys, member_col).agg(
        F.avg("probability").alias("probability"), F.count("*").alias("n")
    )
    return means.groupBy(*keys).agg(
        F.avg("probability").alias("probability"),
        F.count("*").cast("int").alias("n_models"),
        F.sum("n").cast("int").alias("n_scores"),
    )


def majority_vote(predictions: DataFrame, key: str) -> DataFrame:
    """Return the most frequent ``prediction`` per key (the lowest on a tie), with ``votes`` and ``n_voters``."""
    vote_counts = predictions.groupBy(key, "prediction").agg(
        F.count("*").cast("int").alias("votes")
    )
    return vote_counts.groupBy(key).agg(
        F.min(F.struct(-F.col("votes"), "prediction"))["prediction"].alias(
            "prediction"
        ),
        F.max("votes").alias("votes"),
        F.sum("votes").cast("int").alias("n_voters"),
    )


def route_predictions(
    gating_df: DataFrame, experts_df: DataFrame, key: str
) -> DataFrame:
    """Use each gating prediction as the ``route`` and look up the ``prediction`` of the expert for that route.

    ``experts_df`` has the columns ``key, route, prediction``. The prediction is null if the selected expert has no row.
    """
    return gating_df.select(key, F.col("prediction").alias("route")).join(
        experts_df, [key, "route"], "left"
    )


def member_logits(
    scores: DataFrame, key: str, members: Sequence[int], n_classes: int
) -> DataFrame:
    """Pivot logits to one row per key, with a ``member{m}`` array per listed ``model`` (all nulls if it is missing).

    The aggregation also deduplicates rows. It aggregates only numeric scalars, which avoids a sort.
    """

    def aggregate_logits(member: int) -> Column:
        values = [
            F.max(F.when(F.col("model") == member, F.col("logits")[index]))
            for index in range(n_classes)
        ]
        return F.array(*values).cast("array<double>").alias(f"member{member}")

    return (
        scores.filter(F.col("model").isin(*members))
        .groupBy(key)
        .agg(*map(aggregate_logits, members))
    )


def weighted_logit_ensemble(
    scores: DataFrame,
    key: str,
    ensembles: Mapping[str, Mapping[int, float]],
    n_classes: int,
) -> DataFrame:
    """Compute the weighted sum of ``logits`` per ``ensemble`` and key, dropping keys that are missing a member.

    ``ensembles`` maps each ensemble name to its model weights, which are not normalised. A single-member ensemble
    selects that member.
    """
    members = sorted({member for weights in ensembles.values() for member in weights})

    def combine_logits(name: str, weights: Mapping[int, float]) -> Column:
        sums = [
            sum(weight * F.col(f"member{m}")[index] for m, weight in weights.items())
            for index in range(n_classes)
        ]
        return F.struct(
            F.lit(name).alias("ensemble"),
            F.array(*map(snap_to_zero, sums)).alias("logits"),
        )

    ensemble_structs = F.array(
        *[combine_logits(name, weights) for name, weights in ensembles.items()]
    )
    ensemble_df = member_logits(scores, key, members, n_classes).select(
        key, F.inline(ensemble_structs)
    )
    return ensemble_df.filter(F.col("logits")[0].isNotNull())


def ensemble_loss(weights: Sequence[float]) -> Column:
    """Return the mean cross-entropy from ``label`` and ``margins`` (each member's second logit minus its first)."""
    margin = sum(
        weight * F.col("margins")[index] for index, weight in enumerate(weights)
    )
    return F.avg(binary_cross_entropy(margin, F.col("label")))


def fit_ensemble_weights(
    df: DataFrame, initial_weights: Sequence[float]
) -> list[float]:
    """Fit member weights that minimise ``ensemble_loss`` (logistic regression with no intercept or regularisation).

    MLlib's quasi-Newton solver stops far from the optimum when a few logits are very large. Newton's method is cheap
    with so few weights: a single aggregation runs the line search and returns the derivatives at the best step length.
    """
    n_members = len(initial_weights)
    margins = [F.col("margins")[index] for index in range(n_members)]
    weighted_sum = sum(
        F.col("weights")[index] * margin for index, margin in enumerate(margins)
    )
    sign = 2 * F.col("label") - 1
    logit = F.col("logit")
    slope = -sign * sigmoid(-sign * logit)
    curvature = sigmoid(logit) * sigmoid(-logit)
    agg_exprs = [
        F.avg(binary_cross_entropy(logit, F.col("label"))).alias("loss"),
        F.array(*[F.avg(slope * margin) for margin in margins]).alias("gradient"),
        F.array(
            *[
                F.avg(curvature * (left * right))
                for left in margins
                for right in margins
            ]
        ).alias("hessian"),
    ]

    weights = np.array(initial_weights, float)
    loss = math.inf
    trials = np.array([weights, np.zeros(n_members)])
    for _ in range(MAX_NEWTON_STEPS):
        trials_col = F.from_json(
            F.lit(json.dumps(trials.tolist())), "array<array<double>>"
        )
        trials_df = df.select(
            "*", F.posexplode(trials_col).alias("trial", "weights")
        ).withColumn("logit", weighted_sum)
        best = (
            trials_df.groupBy("trial").agg(*agg_exprs).orderBy("loss", "trial").first()
        )
        if best is None or loss - best["loss"] < MIN_NEWTON_GAIN:
            break
        weights = trials[best["trial"]]
        loss = best["loss"]
        step = _newton_step(
            np.array(best["gradient"]),
            np.reshape(best["hessian"], (n_members, n_members)),
        )
        trials = weights + np.outer(STEP_LENGTHS, step)
    return weights.tolist()


def _newton_step(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Solve for the Newton step by diagonally scaled least squares, as members may differ in scale or be collinear."""
    scale = np.sqrt(np.where(hessian.diagonal() > 0, hessian.diagonal(), 1.0))
    return (
        -np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale)[0] / scale
    )
