"""Ingestion of raw CSV purchase exports."""

from pyspark.sql import DataFrame, SparkSession

from tallyfold.operators.core.groups import repartition_small_scan
from tallyfold.sources.exports import (
    parse_export_lines,
    select_rejected_lines,
    select_valid_records,
)
from tallyfold.sources.sinks import append_new_keys
from tallyfold.sources.tables import read_table
from tallyfold.workspace import materialize, resolve_output_folder


def purchase_export_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw CSV order lines into a typed table, and quarantine lines that fail schema validation.

    Header lines are dropped. Both tables are keyed by ``export_no``, so reruns append only new lines.
    """
    output_root = resolve_output_folder(spark, output_dir, "purchase_exports")
    parsed = materialize(
        parse_export_lines(
            repartition_small_scan(
                read_table(spark, data_dir, "purchase_exports"), "export_no"
            )
        )
    )
    append_new_keys(
        select_rejected_lines(parsed), f"{output_root}/quarantine", ["export_no"]
    )
    return append_new_keys(
        select_valid_records(parsed), f"{output_root}/purchases", ["export_no"]
    )
