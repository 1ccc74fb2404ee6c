"""Schemas and readers for the corpus tables stored at ``{data_dir}/{name}.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.arrays import constant_array
from tallyfold.workspace import get_size_bytes

DOCUMENT_FIELDS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
DOCUMENT_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in DOCUMENT_FIELDS.items()
)
PAGE_SCHEMA = "page_id bigint, url string, html string"
CONVERSATION_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
# Spark's minimum input split size. A table with fewer bytes per core would leave cores idle.
MIN_SPLIT_BYTES = 4 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents."""
    return _read_table(spark, f"{data_dir}/documents.parquet", DOCUMENT_SCHEMA)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages."""
    return _read_table(spark, f"{data_dir}/pages.parquet", PAGE_SCHEMA)


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the chat conversations, one row per turn."""
    return spark.read.schema(CONVERSATION_SCHEMA).parquet(
        f"{data_dir}/conversations.parquet"
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from training. Item ids may be numbers or strings."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text")


def constant_table(
    spark: SparkSession, rows: Sequence[Sequence[str]], *columns: str
) -> DataFrame:
    """Build a small DataFrame of string literals, such as rules or templates, without Python on the executors."""
    fields = ", ".join(f"{name}: string" for name in columns)
    values = constant_array(
        [dict(zip(columns, row)) for row in rows], f"struct<{fields}>"
    )
    return spark.range(0, 1, 1, 1).select(F.inline(values))


def _read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, repartitioning by its id column if it is too small to give every core an input split."""
    df = spark.read.schema(schema).parquet(path)
    n_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, df.columns[0])
        if get_size_bytes(spark, path) < n_cores * MIN_SPLIT_BYTES
        else df
    )
