"""Descriptors and distances from the feature maps of a frozen image network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators.vision import feature_maps
from tallyfold.operators.vision.datasets import labelled_photos
from tallyfold.sources.tables import read_table


def generalized_mean_pooling(
    spark: SparkSession, data_dir: str, *, p: float = 3.0
) -> DataFrame:
    """Apply GeM pooling to each channel of each photo's feature map to produce a retrieval descriptor."""
    pooled = feature_maps.gem_pool(F.col("activations"), p=p)
    return _read_feature_maps(spark, data_dir).select(
        "photo_id", F.posexplode(pooled).alias("channel", "pooled")
    )


def gram_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upper triangle of each photo's channel Gram matrix as a style descriptor."""
    matrix = feature_maps.gram_matrix(F.col("activations"))
    rows = _read_feature_maps(spark, data_dir).select(
        "photo_id", F.posexplode(matrix).alias("i", "row")
    )
    return rows.select("photo_id", "i", F.posexplode("row").alias("j", "gram")).filter(
        F.col("i") <= F.col("j")
    )


def style_content_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise style and content distances between photos of the same subject."""
    distances = feature_maps.group_distances(
        _read_feature_maps_with_subjects(spark, data_dir),
        "subject",
        "photo_id",
        "activations",
    )
    return distances.withColumnsRenamed({"a": "photo_a", "b": "photo_b"})


def style_anchor_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute style and content distances from each subject's first photo (the anchor) to their other photos."""
    distances = feature_maps.anchor_distances(
        _read_feature_maps_with_subjects(spark, data_dir),
        "subject",
        "photo_id",
        "activations",
    )
    return distances.withColumnsRenamed({"a": "anchor_id", "b": "photo_id"})


def _read_feature_maps_with_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    subjects = labelled_photos(read_table(spark, data_dir, "face_photos")).select(
        "photo_id", "subject"
    )
    return _read_feature_maps(spark, data_dir).join(subjects, "photo_id")


def _read_feature_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    features = read_table(spark, data_dir, "photo_features")
    return features.filter(feature_maps.is_feature_map(F.col("activations"))).select(
        "photo_id", "activations"
    )
