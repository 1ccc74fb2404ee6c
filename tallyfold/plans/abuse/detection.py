"""Abuse detection for login sessions, using stored detector outputs or raw events."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.arrays import all_finite, is_valid_vector, sigmoid
from tallyfold.functions.numbers import TOLERANCE
from tallyfold.operators.evaluation import ensembles
from tallyfold.operators.learning.cross_fitting import (
    fit_fold_models,
    positive_probability,
)
from tallyfold.operators.learning.splits import DEFAULT_SEED, stratified_folds
from tallyfold.operators.sessions import session_features, session_labels
from tallyfold.sources.tables import read_table
from tallyfold.workspace import materialize

N_OUTCOMES = 2
# Initial weights of the five-member ensemble, indexed by model.
INITIAL_WEIGHTS = (1.0, 1.1, 1.2, 1.3, 1.4)
ENSEMBLES = {
    **{f"sum{size}": dict.fromkeys(range(size), 1.0) for size in (3, 4, 6)},
    "weighted5": dict(enumerate(INITIAL_WEIGHTS)),
}


def abuse_ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the detector logits in each of four ensembles and return each session's abuse probability and prediction."""
    ensemble_logits = ensembles.weighted_logit_ensemble(
        _read_detector_scores(spark, data_dir), "session_id", ENSEMBLES, N_OUTCOMES
    )
    benign_logit = F.col("logits")[0]
    abuse_logit = F.col("logits")[1]
    return ensemble_logits.select(
        "ensemble",
        "session_id",
        benign_logit.alias("logit0"),
        abuse_logit.alias("logit1"),
        sigmoid(abuse_logit - benign_logit).alias("probability"),
        (abuse_logit - benign_logit > TOLERANCE).cast("int").alias("prediction"),
    )


def ensemble_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the five-member ensemble's weights on the labelled sessions and report the initial and fitted loss."""
    members = range(len(INITIAL_WEIGHTS))
    logits = ensembles.member_logits(
        _read_detector_scores(spark, data_dir), "session_id", members, N_OUTCOMES
    )
    margins = F.array(
        *[
            F.col(f"member{member}")[1] - F.col(f"member{member}")[0]
            for member in members
        ]
    )
    labelled = logits.join(
        session_labels(read_table(spark, data_dir, "session_scores")), "session_id"
    )
    examples = materialize(
        labelled.select("label", margins.alias("margins")).filter(
            all_finite(F.col("margins"))
        )
    )

    weights = ensembles.fit_ensemble_weights(examples, INITIAL_WEIGHTS)
    summary = examples.agg(
        F.count("*").alias("n_sessions"),
        ensembles.ensemble_loss(INITIAL_WEIGHTS).alias("start_loss"),
        ensembles.ensemble_loss(weights).alias("loss"),
    )
    model_weights = F.inline(
        F.arrays_zip(F.lit(list(members)), F.lit(list(INITIAL_WEIGHTS)), F.lit(weights))
    )
    return summary.filter(F.col("n_sessions") > 0).select(
        model_weights.alias("model", "start_weight", "weight"), "*"
    )


def abuse_session_classifier(
    spark: SparkSession, data_dir: str, *, folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Predict each session's abuse probability from the rate and regularity of its mouse and keyboard events.

    Labelled sessions get out-of-fold random forest predictions. Unlabelled sessions get the mean of all fold models.
    """
    features = session_features(read_table(spark, data_dir, "ui_events"))
    labels = session_labels(read_table(spark, data_dir, "session_scores"))
    fold_assignments = stratified_folds(labels, "session_id", k=folds, seed=seed)
    sessions = materialize(features.join(fold_assignments, "session_id", "left"))
    labelled = sessions.filter(F.col("label").isNotNull())
    unlabelled = sessions.filter(F.col("label").isNull())

    estimator = RandomForestClassifier(
        numTrees=60, maxDepth=5, minInstancesPerNode=3, seed=seed
    )
    models = fit_fold_models(labelled, estimator, folds)
    out_of_fold = models.held_out(labelled).withColumn(
        "probability", positive_probability(F.col("probabilities"))
    )
    columns = ["session_id", "label", "probability"]
    return out_of_fold.select(*columns).union(
        models.averaged(unlabelled).select(*columns)
    )


def _read_detector_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_scores").filter(
        is_valid_vector(F.col("logits"), N_OUTCOMES)
    )
