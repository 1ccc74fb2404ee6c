"""Schemas and readers for the input tables, each a file or folder at ``{data_dir}/{table_name}.parquet``."""

from pyspark.sql import DataFrame, SparkSession

PURCHASE_FIELDS = {
    "line_no": "bigint",
    "order_id": "string",
    "product_id": "string",
    "description": "string",
    "quantity": "bigint",
    "order_date": "timestamp_ntz",
    "price": "decimal(18,2)",
    "customer_id": "bigint",
    "total": "decimal(18,2)",
}

SCHEMAS = {
    "purchase_log": ", ".join(
        f"{name} {dtype}" for name, dtype in PURCHASE_FIELDS.items()
    ),
    "purchase_exports": "export_no bigint, file_name string, received_at timestamp_ntz, csv_line string",
    "spend_scores": "customer_id bigint, kind string, year_month string, model string, fold int, probability double",
    "product_clusters": "row_no bigint, prod_id string, cluster_id int",
    "face_photos": "photo_id bigint, path string, height int, width int, pixels binary",
    "photo_scores": "photo_id bigint, task string, model int, logits array<float>",
    "photo_features": "photo_id bigint, embedding array<float>, activations array<float>",
    "annotation_files": "file_id bigint, file_path string, doc string",
    "segmenter_outputs": (
        "file_name string, subset string, fold int, height int, width int, presence array<float>, logits array<float>"
    ),
    "metric_history": "entry_no bigint, run_id string, head int, epoch int, score double, loss double",
    "ui_events": (
        "session_id bigint, channel string, seq bigint, event_type int, time_interval double, "
        "abs_x double, abs_y double, diff_x double, diff_y double, key_code int"
    ),
    "session_scores": "session_id bigint, model int, label int, logits array<float>",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream that also picks up files added later."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default the source skips files a week older than the newest it has seen, which would drop late-arriving files.
    reader = reader.option("maxFileAge", "36500d")
    # A file stream source needs a folder or a glob. This glob matches the table as either a folder or a single file.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")
