"""Writers. Each output is a folder of part files written in parallel; existing output is never overwritten."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.sources.csv_files import CSV_DIALECT
from tallyfold.workspace import exists, materialize

logger = logging.getLogger(__name__)

# Cap the file size: multiline CSV is not splittable, so a single task has to read each file.
CSV_ROWS_PER_FILE = 250_000


def write_csv(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV part files, each with a header and at most ``CSV_ROWS_PER_FILE`` rows."""
    options = {
        "header": "true",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        **CSV_DIALECT,
    }
    df.write.partitionBy(*partition_by).options(
        **options, maxRecordsPerFile=CSV_ROWS_PER_FILE
    ).csv(folder)
    logger.info("Wrote %s", folder)


def write_table(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Write a Parquet table."""
    df.write.partitionBy(*partition_by).options(**options or {}).parquet(folder)
    logger.info("Wrote %s", folder)


def write_and_read_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and read it back."""
    write_table(df, folder, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def append_new_keys(df: DataFrame, folder: str, keys: Sequence[str]) -> DataFrame:
    """Append rows whose keys are not yet in a Parquet table, and return the full table.

    The load is idempotent: rerunning it or resuming after an interruption does not duplicate keys.
    """
    reader = df.sparkSession.read.schema(df.schema)
    if exists(df.sparkSession, folder):
        df = df.join(reader.parquet(folder), list(keys), "left_anti").select(
            *df.columns
        )
    df.write.mode("append").parquet(folder)
    logger.info("Loaded %s", folder)
    return reader.parquet(folder)


def write_rejected_rows(rejected_df: DataFrame, folder: str, description: str) -> None:
    """Write a job's rejected rows to Parquet and log the row count."""
    logger.info("%d %s", write_and_read_table(rejected_df, folder).count(), description)


def write_submission(
    template_df: DataFrame, predictions_df: DataFrame, key: str, folder: str
) -> DataFrame:
    """Left join the template's distinct keys to the predictions, write the result as CSV, and return it."""
    submission_df = materialize(
        template_df.select(key).distinct().join(predictions_df, key, "left")
    )
    write_csv(submission_df, folder)
    return submission_df


def write_mask_submission(
    masks_df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write masks as ``image_id,PredictionString`` CSV rows, with space-separated classes in row-major order.

    Returns the masks with ``image_id`` and ``prediction_string`` in place of ``file_name`` and ``mask``.
    """
    prediction_string = F.array_join(F.col("mask").cast("array<string>"), " ")
    rename_map = {"file_name": "image_id", "mask": "prediction_string"}
    submission_df = materialize(
        masks_df.withColumn("mask", prediction_string).withColumnsRenamed(rename_map)
    )
    columns = [
        *partition_by,
        "image_id",
        F.col("prediction_string").alias("PredictionString"),
    ]
    write_csv(submission_df.select(*columns), folder, partition_by)
    return submission_df


def write_logits(logits_df: DataFrame, folder: str) -> DataFrame:
    """Write pixel logits partitioned by fold, so that each fold can be read separately, and read them back."""
    return write_and_read_table(logits_df, folder, partition_by=["fold"])
