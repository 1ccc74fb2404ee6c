"""Similarity search and classification using stored embeddings."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.arrays import (
    argmax,
    is_valid_vector,
    to_space_delimited,
    l2_normalize,
)
from tallyfold.functions.numbers import TOLERANCE, snap_to_zero
from tallyfold.functions.paths import is_evaluation_path
from tallyfold.operators.evaluation.losses import cross_entropy, evaluate, focal_loss
from tallyfold.operators.evaluation.metrics import multiclass_summary
from tallyfold.operators.learning import neighbours, prototypes
from tallyfold.operators.learning.cross_fitting import fit_fold_models
from tallyfold.operators.learning.hash_search import lsh_neighbours
from tallyfold.operators.learning.splits import with_folds
from tallyfold.operators.vision.datasets import labelled_photos
from tallyfold.sources.sinks import write_csv
from tallyfold.sources.tables import read_table
from tallyfold.workspace import materialize, resolve_output_folder

logger = logging.getLogger(__name__)

PHOTO_DIM = 32
# Cosine similarities that match to this many decimal places are ranked as ties.
RANKING_DECIMALS = 9


def cosine_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 30, dim: int = 64
) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of each item vector by cosine similarity, excluding self-matches."""
    items = read_table(spark, data_dir, "embeddings").filter(
        neighbours.is_searchable(F.col("embedding"), dim)
    )
    matches = neighbours.similar_items(
        items.selectExpr("vec_id AS id", "embedding AS vector"), k, RANKING_DECIMALS
    )
    return matches.withColumnRenamed("id", "vec_id")


def retrieval_classification(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Classify each evaluation photo by exact k-NN voting over the labelled photos."""
    votes = neighbours.retrieval_classify(
        *_read_queries_and_gallery(spark, data_dir), k, RANKING_DECIMALS
    )
    return votes.withColumnsRenamed({"id": "photo_id", "label": "predicted_class"})


def approx_gallery_search(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    recall: float = 0.97,
    calibration_queries: int = 400,
) -> DataFrame:
    """Find each evaluation photo's approximate nearest neighbours in the labelled gallery.

    An exact search on ``calibration_queries`` photos first measures how much of the gallery must be scanned to reach
    the target ``recall``.
    """
    queries, gallery = _read_queries_and_gallery(spark, data_dir)
    gallery_labels = gallery.selectExpr(
        "id AS neighbour_id", "label AS neighbour_class"
    )
    matches = neighbours.approximate_neighbours(
        queries, gallery, k, recall, calibration_queries
    )
    matches = matches.join(gallery_labels, "neighbour_id")
    return matches.select(
        F.col("id").alias("photo_id"),
        "rank",
        "neighbour_id",
        "neighbour_class",
        "similarity",
    )


def hashed_cosine_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 30,
    dim: int = 64,
    every: int = 50,
    recall: float = 0.95,
) -> DataFrame:
    """Find LSH nearest neighbours among all item vectors for each item whose id is divisible by ``every``."""
    items = read_table(spark, data_dir, "embeddings").filter(
        neighbours.is_searchable(F.col("embedding"), dim)
    )
    gallery = items.selectExpr("vec_id AS id", "embedding AS vector", "vec_id AS group")
    search_result = lsh_neighbours(
        gallery.filter(F.col("id") % every == 0), gallery, k, recall, RANKING_DECIMALS
    )
    return search_result.rows.withColumnRenamed("id", "vec_id")


def retrieval_cross_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    recall: float = 0.95,
    output_dir: str | None = None,
) -> DataFrame:
    """Classify every photo by LSH-based k-NN voting over the labelled photos of other subjects.

    The accuracy and macro F1 over the labelled photos are written and logged.
    """
    face_photos = read_table(spark, data_dir, "face_photos")
    labels = labelled_photos(face_photos).selectExpr(
        "photo_id AS id", "subject AS group", "class_id AS label"
    )
    searchable = _read_embeddings(spark, data_dir).filter(
        neighbours.is_searchable(F.col("embedding"), PHOTO_DIM)
    )
    vectors = searchable.join(face_photos, "photo_id", "left_semi").toDF("id", "vector")
    photos = materialize(vectors.join(labels, "id", "left"))
    gallery = photos.filter("label IS NOT NULL")
    votes = neighbours.neighbour_vote(
        lsh_neighbours(photos, gallery, k, recall, RANKING_DECIMALS).rows, gallery
    )
    predictions = materialize(
        votes.withColumnRenamed("label", "prediction").join(
            photos.select("id", "label"), "id"
        )
    )

    confusion = (
        predictions.dropna(subset="label")
        .groupBy("label", "prediction")
        .agg(F.count("*").alias("n"))
    )
    report = materialize(multiclass_summary(confusion).drop("classes"))
    write_csv(
        report,
        f"{resolve_output_folder(spark, output_dir, 'retrieval_validation')}/report",
    )
    logger.info("%s labelled photos: accuracy %s, macro F1 %s", *report.first())
    return predictions.select(
        F.col("id").alias("photo_id"),
        F.col("label").alias("class_id"),
        to_space_delimited("neighbours").alias("neighbours"),
        "best_similarity",
        F.col("prediction").alias("predicted_class"),
        "votes",
    )


def cosine_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every photo by cosine similarity to each class centroid, and flag its top-scoring class."""
    centroids = prototypes.class_prototypes(
        _read_labelled_embeddings(spark, data_dir), "class_id", "embedding", PHOTO_DIM
    )
    scored = _read_embeddings(spark, data_dir).withColumn(
        "scores", prototypes.cosine_class_scores(F.col("embedding"), centroids)
    )
    class_scores = scored.withColumn("best", argmax(F.col("scores"), TOLERANCE)).select(
        "photo_id", "best", F.posexplode("scores").alias("place", "score")
    )
    class_id = centroids.class_array()[F.col("place")].alias("class_id")
    return class_scores.select(
        "photo_id",
        class_id,
        "score",
        (F.col("place") == F.col("best")).alias("is_best"),
    )


def angular_margin_loss(
    spark: SparkSession, data_dir: str, *, scale: float = 45.0, margin: float = 0.1
) -> DataFrame:
    """Compute per-class cross-entropy and focal loss with an angular margin applied to the true class."""
    photos = materialize(_read_labelled_embeddings(spark, data_dir))
    centroids = prototypes.class_prototypes(photos, "class_id", "embedding", PHOTO_DIM)
    scored = photos.select(
        F.col("class_id").alias("true_class"),
        (F.array_position(centroids.class_array(), F.col("class_id")) - 1).alias(
            "label"
        ),
        prototypes.cosine_class_scores(F.col("embedding"), centroids).alias("cosines"),
    )
    margin_logits = scored.withColumn(
        "logits",
        prototypes.angular_margin_logits(
            F.col("cosines"), F.col("label"), scale, margin
        ),
    )
    loss_fns = {"cross_entropy": cross_entropy(), "focal": focal_loss(gamma=1.33)}
    return evaluate(margin_logits, loss_fns, by=["true_class"]).select(
        F.col("true_class").alias("class_id"),
        "n",
        *[snap_to_zero(F.col(name)).alias(name) for name in loss_fns],
    )


def frozen_embedding_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = 5,
    ridge: float = 0.01,
    max_iterations: int = 500,
) -> DataFrame:
    """Fit a linear classifier on the frozen embeddings and return out-of-fold predictions, using subject-grouped folds.

    Embeddings are L2-normalised so that a few high-norm vectors do not dominate the fit.
    """
    photos = _read_labelled_embeddings(spark, data_dir).select(
        "photo_id",
        "subject",
        F.col("class_id").alias("label"),
        l2_normalize(F.col("embedding")).alias("features"),
    )
    train = materialize(with_folds(materialize(photos), "subject", strata=(), k=folds))
    estimator = LogisticRegression(
        family="multinomial", regParam=ridge, maxIter=max_iterations, tol=1e-4
    )
    fold_models = fit_fold_models(train, estimator, folds)
    if any(
        model and model.summary.totalIterations >= max_iterations
        for model in fold_models.models
    ):
        logger.warning(
            "A fold's linear layer had not converged at the ceiling of %d iterations.",
            max_iterations,
        )
    return fold_models.held_out(train).select(
        "photo_id",
        F.col("label").alias("class_id"),
        "fold",
        argmax(F.col("probabilities")).alias("predicted_class"),
        F.array_max("probabilities").alias("confidence"),
    )


def _read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    features = read_table(spark, data_dir, "photo_features")
    return features.filter(is_valid_vector(F.col("embedding"), PHOTO_DIM)).select(
        "photo_id", "embedding"
    )


def _read_labelled_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    photos = labelled_photos(read_table(spark, data_dir, "face_photos")).select(
        "photo_id", "subject", "class_id"
    )
    return _read_embeddings(spark, data_dir).join(photos, "photo_id")


def _read_queries_and_gallery(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    is_searchable = neighbours.is_searchable(F.col("embedding"), PHOTO_DIM)
    eval_photos = read_table(spark, data_dir, "face_photos").filter(
        is_evaluation_path(F.col("path"))
    )
    queries = (
        _read_embeddings(spark, data_dir)
        .filter(is_searchable)
        .join(eval_photos, "photo_id", "left_semi")
    )
    gallery = _read_labelled_embeddings(spark, data_dir).filter(is_searchable)
    column_mapping = {"photo_id": "id", "embedding": "vector", "class_id": "label"}
    return queries.withColumnsRenamed(column_mapping), gallery.withColumnsRenamed(
        column_mapping
    )
