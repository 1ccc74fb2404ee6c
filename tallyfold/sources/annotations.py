"""Read and write COCO annotation documents with run-length encoded (RLE) segmentations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.arrays import once
from tallyfold.operators.core.running import position, add_running_aggregates
from tallyfold.workspace import materialize

DOCUMENT_SCHEMA = """struct<
    images: array<struct<id: bigint, file_name: string, height: int, width: int>>,
    categories: array<struct<id: int, name: string>>,
    annotations: array<struct<id: bigint, image_id: bigint, category_id: int, segmentation: string>>
>"""


def read_coco(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read JSON files as rows of ``file_id, file_path, doc``, assigning IDs in path order.

    Each file is read by a single task, so large annotation sets should be sharded into many documents.
    """
    files_df = spark.read.text(
        paths if isinstance(paths, str) else list(paths), wholetext=True
    )
    files_df = files_df.select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("doc")
    )
    file_ids_df = materialize(
        add_running_aggregates(
            materialize(files_df.select("file_path")),
            [],
            ["file_path"],
            file_id=position(),
        )
    )
    return files_df.join(file_ids_df, "file_path").select("file_id", "file_path", "doc")


def parse_documents(files_df: DataFrame) -> DataFrame:
    """Parse each ``doc`` into ``images``, ``categories`` and ``annotations`` columns and a ``readable`` flag.

    A document is readable only if it is exactly one complete JSON object; otherwise its arrays are null. Each
    ``segmentation`` stays a JSON string for ``parse_rle_counts``, so that one in an unsupported format does not
    invalidate the whole document.
    """
    # Spark stops parsing after the first JSON value. Wrapping the document in an array exposes any trailing content.
    wrapped_json = F.concat(F.lit('{"values": ['), "doc", F.lit("]}"))
    options = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "broken"}
    parsed = F.from_json(
        wrapped_json, f"values array<{DOCUMENT_SCHEMA}>, broken string", options
    )
    is_valid = F.col("parsed.broken").isNull() & (F.size("parsed.values") == 1)
    documents_df = files_df.select("file_id", "file_path", once(parsed).alias("parsed"))
    documents_df = documents_df.withColumn(
        "document", F.when(is_valid, F.get("parsed.values", 0))
    )
    return documents_df.select(
        "file_id",
        "file_path",
        F.col("document").isNotNull().alias("readable"),
        "document.*",
    )


def parse_rle_counts(segmentation: Column) -> Column:
    """Extract uncompressed RLE ``counts``. Returns null for polygons, compressed RLE and any other format."""
    return F.from_json(segmentation, "counts array<bigint>")["counts"]


def write_coco(
    documents_df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write each row's ``images``, ``categories`` and ``annotations`` to a separate JSON file."""
    output_df = documents_df.select(
        *partition_by, "images", "categories", "annotations"
    )
    output_df.write.partitionBy(*partition_by).option("maxRecordsPerFile", 1).json(
        folder
    )
