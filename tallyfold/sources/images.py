"""Read image files as binary data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.workspace import qualify_path


def read_image_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read non-empty files under ``root`` as ``file`` (relative path) and ``content`` (bytes)."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    )
    relative_path = F.substr(
        "path", F.lit(len(qualify_path(spark, root).rstrip("/")) + 2)
    )
    return files_df.select(relative_path.alias("file"), "content")


def scan_image_files(
    manifest_df: DataFrame, root: str, **derived_cols: Column
) -> DataFrame:
    """Left join a manifest to the files under ``root`` on the relative path in ``file``.

    Adds ``found`` and ``content``. If ``derived_cols`` expressions over ``content`` are given, they are added in place
    of ``content``. They are evaluated during the scan, which keeps the file bytes out of the join's shuffle.
    """
    columns = [expr.alias(name) for name, expr in derived_cols.items()] or ["content"]
    files_df = read_image_files(manifest_df.sparkSession, root).select(
        "file", F.lit(True).alias("found"), *columns
    )
    return manifest_df.join(files_df, "file", "left").fillna(False, ["found"])
