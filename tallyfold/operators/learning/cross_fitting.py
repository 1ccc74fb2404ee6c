"""K-fold cross-fitting of MLlib classifiers, with out-of-fold and averaged predictions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.learning.fitting import concurrently, training_table

# Each task sends its own gradients or histograms on every iteration, so avoid very small tasks.
FEATURE_VALUES_PER_TASK = 8_000_000
QUEUED_TASKS_PER_CORE = 3


@dataclass(frozen=True)
class FoldModels:
    """One model per held-out fold, or None where the other folds had no rows to train on."""

    models: Sequence[Model | None]

    def held_out(self, df: DataFrame) -> DataFrame:
        """Add out-of-fold class ``probabilities`` from the model trained without the row's ``fold``."""
        scored_df, probabilities = self._score(df)
        out_of_fold = [
            F.when(F.col("fold") == fold, column)
            for fold, column in probabilities.items()
        ]
        return scored_df.select(
            *df.columns,
            F.coalesce(*out_of_fold, F.lit(None).cast("array<double>")).alias(
                "probabilities"
            ),
        )

    def averaged(self, df: DataFrame) -> DataFrame:
        """Add the class 1 ``probability`` averaged over the models, or 0.5 if there are none."""
        scored_df, probabilities = self._score(df)
        positive_probs = [
            positive_probability(column) for column in probabilities.values()
        ] or [F.lit(0.5)]
        return scored_df.select(
            *df.columns,
            (sum(positive_probs) / len(positive_probs)).alias("probability"),
        )

    def _score(self, df: DataFrame) -> tuple[DataFrame, dict[int, Column]]:
        scored_df = df.withColumn("_vector", array_to_vector("features"))
        probabilities = {}
        for fold, model in enumerate(self.models):
            if model is not None:
                scored_df = model.transform(scored_df)
                probabilities[fold] = vector_to_array(model.getProbabilityCol())
        return scored_df, probabilities


def positive_probability(probabilities: Column) -> Column:
    """Return a binary classifier's class 1 probability, defaulting to 0.5 where there was no model."""
    return F.coalesce(1.0 - probabilities[0], F.lit(0.5))


def fit_fold_models(
    train_df: DataFrame, estimator: Estimator, n_folds: int
) -> FoldModels:
    """Fit ``estimator`` once per held-out fold, given ``features`` (an array), ``label`` and ``fold`` columns."""
    prepared_df = training_table(
        train_df.select("features", "label", "fold", F.size("features").alias("size"))
    )
    values_per_fold = dict(prepared_df.groupBy("fold").agg(F.sum("size")).collect())
    n_tasks = max(1, math.ceil(sum(values_per_fold.values()) / FEATURE_VALUES_PER_TASK))

    def fit_fold(fold: int) -> Model | None:
        if not values_per_fold.keys() - {fold}:
            return None
        fold_estimator = (
            estimator.copy()
            .setFeaturesCol("_vector")
            .setProbabilityCol(f"_probability{fold}")
        )
        fold_train_df = (
            prepared_df.coalesce(n_tasks)
            .filter(F.col("fold") != fold)
            .withColumn("_vector", array_to_vector("features"))
        )
        return (
            fold_estimator.setRawPredictionCol("")
            .setPredictionCol("")
            .fit(fold_train_df)
        )

    # Each running fit caches its own copy of the data, so limit concurrency to what is needed to saturate the cores.
    max_concurrency = math.ceil(
        QUEUED_TASKS_PER_CORE
        * train_df.sparkSession.sparkContext.defaultParallelism
        / n_tasks
    )
    return FoldModels(
        concurrently(
            prepared_df.sparkSession, fit_fold, range(n_folds), max_concurrency
        )
    )
