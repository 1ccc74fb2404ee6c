"""Login event preprocessing for sequence models."""

from pyspark.sql import DataFrame, SparkSession

from tallyfold.operators.sessions import (
    describe_chunks,
    describe_sequences,
    event_sequences,
    scale_events,
)
from tallyfold.sources.sinks import write_and_read_table
from tallyfold.sources.tables import read_table
from tallyfold.workspace import resolve_output_folder


def scaled_ui_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale valid mouse and keyboard events to the input ranges the detectors expect."""
    return scale_events(read_table(spark, data_dir, "ui_events"))


def session_event_sequences(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each session's three padded event sequences with all their features, and return a summary of each."""
    output_path = (
        f"{resolve_output_folder(spark, output_dir, 'event_sequences')}/sequences"
    )
    return describe_sequences(
        write_and_read_table(
            event_sequences(read_table(spark, data_dir, "ui_events")), output_path
        )
    )


def session_sequence_pieces(
    spark: SparkSession, data_dir: str, *, stretch: int = 256
) -> DataFrame:
    """Summarise each padded event sequence in chunks of bounded length, to support sessions of any size."""
    return describe_chunks(
        event_sequences(read_table(spark, data_dir, "ui_events"), stretch)
    )
