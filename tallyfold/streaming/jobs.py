"""Streaming jobs. Rerunning a job with the same ``output_dir`` processes only new files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.dates import year_month
from tallyfold.functions.numbers import amount_to_double
from tallyfold.operators.purchases.labels import SPEND_THRESHOLD
from tallyfold.operators.purchases.sales import customer_spend
from tallyfold.operators.sessions import (
    SEQUENCE_KEY,
    sequence_progress,
    segment_progress,
)
from tallyfold.sources.exports import (
    parse_export_lines,
    select_rejected_lines,
    select_valid_records,
)
from tallyfold.sources.tables import read_table, stream_table
from tallyfold.streaming.runner import (
    process_available_batches,
    upsert_streaming_aggregate,
)
from tallyfold.streaming.upserts import UpsertTable
from tallyfold.workspace import resolve_output_folder


def stream_export_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Parse raw CSV export lines and upsert them into the purchase table.

    The table is initialized from the purchase log. Valid lines are upserted by ``line_no``, keeping the highest
    ``export_no`` regardless of arrival order. Invalid lines other than headers go to a quarantine table.
    """
    folder = resolve_output_folder(spark, output_dir, "export_upsert")
    parsed_df = parse_export_lines(
        stream_table(spark, data_dir, "purchase_exports", files_per_batch)
    )
    initial_df = read_table(spark, data_dir, "purchase_log").withColumn(
        "export_no", F.lit(None).cast("long")
    )
    purchase_table = UpsertTable(
        spark, f"{folder}/purchases", initial_df.schema, ["line_no"], "export_no"
    )
    quarantine_table = UpsertTable(
        spark,
        f"{folder}/quarantine",
        select_rejected_lines(parsed_df).schema,
        ["export_no"],
        "export_no",
    )
    purchase_table.create(initial_df)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        batch_df.persist()
        try:
            purchase_table.upsert(purchase_table.latest(select_valid_records(batch_df)))
            quarantine_table.upsert(select_rejected_lines(batch_df))
        finally:
            batch_df.unpersist()

    process_available_batches(
        parsed_df, folder, upsert_batch, [purchase_table, quarantine_table]
    )
    return purchase_table.read()


def stream_monthly_spend(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain monthly spend per customer, with an over-threshold flag that a later cancellation can clear."""
    spend_df = customer_spend(
        stream_table(spark, data_dir, "purchase_log", files_per_batch), monthly=True
    )
    output_df = spend_df.select(
        "customer_id",
        year_month("month"),
        "n_lines",
        "quantity",
        amount_to_double("total").alias("total"),
        (F.col("total") > SPEND_THRESHOLD).alias(f"over_{SPEND_THRESHOLD}"),
    )
    return upsert_streaming_aggregate(
        output_df,
        ["customer_id", "year_month"],
        resolve_output_folder(spark, output_dir, "monthly_spend"),
    )


def stream_session_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track sequence length, last event, missing events and scaled duration per login session and channel.

    Duplicate events are counted once, even if they arrive in different micro-batches.
    """
    segments_df = segment_progress(
        stream_table(spark, data_dir, "ui_events", files_per_batch)
    )
    folder = resolve_output_folder(spark, output_dir, "session_progress")
    return sequence_progress(
        upsert_streaming_aggregate(segments_df, [*SEQUENCE_KEY, "stretch"], folder)
    )
