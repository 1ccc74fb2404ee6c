"""Checkpoint and early stopping analysis for logged training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators.evaluation.history import (
    SERIES,
    best_epochs,
    early_stop_epochs,
)
from tallyfold.sources.tables import read_table


def early_stopping_trace(
    spark: SparkSession, data_dir: str, *, patience: int = 7, delta: float = 0.0
) -> DataFrame:
    """Simulate early stopping per epoch, flagging when a checkpoint is saved and when ``patience`` is exhausted."""
    return early_stop_epochs(
        read_table(spark, data_dir, "metric_history"), patience, delta
    )


def early_stopping_summary(
    spark: SparkSession, data_dir: str, *, patience: int = 7, delta: float = 0.005
) -> DataFrame:
    """Summarize early stopping per run for a minimum improvement ``delta``: stop epoch, epochs saved, score impact."""
    trace = early_stop_epochs(
        read_table(spark, data_dir, "metric_history"), patience, delta
    )
    is_stopped = F.col("stopped")
    return trace.groupBy(*SERIES).agg(
        F.count("*").alias("n_epochs"),
        F.min(F.when(is_stopped, F.col("epoch"))).alias("stop_epoch"),
        F.greatest(F.count_if(is_stopped) - 1, F.lit(0)).alias("epochs_spared"),
        F.max(F.when(~is_stopped, F.col("best_score"))).alias("score_at_stop"),
        F.max("best_score").alias("score_without_stop"),
    )


def best_checkpoint_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag epochs where a run reached a new best score, loss or both, and identify the retained checkpoints."""
    return best_epochs(read_table(spark, data_dir, "metric_history"))
