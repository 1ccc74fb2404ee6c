"""Readers for the purchase log and its small side tables, stored as CSV files with a header."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators.core.running import add_running_aggregates, total
from tallyfold.sources.tables import PURCHASE_FIELDS
from tallyfold.workspace import exists, materialize

# Fields are double-quoted, embedded quotes are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

SIDE_TABLES = {
    "labels": {"customer_id": "bigint", "label": "int"},
    "predictions": {"customer_id": "bigint", "probability": "double"},
    "template": {"customer_id": "bigint"},
    "clusters": {"row_no": "bigint", "prod_id": "string", "cluster_id": "int"},
    "images": {"ImageID": "string"},
}

# Template columns that a submission fills in. Most callers do not need them.
PREDICTION_FIELDS = {"template": {"probability": "double"}, "images": {"ans": "int"}}

# Row number columns. They are optional in the input and generated when missing.
POSITION_FIELDS = ("line_no", "row_no")


def read_purchase_log(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read the purchase log from CSV. If there is no ``line_no`` column, rows are numbered in file order.

    ``multi_line`` allows line breaks in quoted fields. Each file is then read by a single task, so leave it off for
    large single files.
    """
    return _read_csv_with_schema(spark, path, PURCHASE_FIELDS, multi_line)


def read_side_table(
    spark: SparkSession,
    path: str,
    table_name: str,
    multi_line: bool = False,
    with_answers: bool = False,
) -> DataFrame:
    """Read one of the ``SIDE_TABLES`` from CSV, including its ``PREDICTION_FIELDS`` if ``with_answers`` is set.

    See ``read_purchase_log`` for ``multi_line``.
    """
    if table_name not in SIDE_TABLES:
        raise ValueError(
            f"Unknown side table {table_name!r}; choose from {sorted(SIDE_TABLES)}."
        )
    prediction_fields = PREDICTION_FIELDS.get(table_name, {}) if with_answers else {}
    return _read_csv_with_schema(
        spark, path, SIDE_TABLES[table_name] | prediction_fields, multi_line
    )


def side_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's side tables with their declared types and union them as ``kind``, ``id`` and ``value``.

    Each table is a file or folder named ``<kind>.csv``, and missing tables are skipped. Duplicates are preserved, and
    NaN and empty fields become null.
    """
    record_dfs = []
    for table_name in SIDE_TABLES:
        if exists(spark, path := f"{folder}/{table_name}.csv"):
            table_df = read_side_table(
                spark, path, table_name, multi_line=True, with_answers=True
            ).drop(*POSITION_FIELDS)
            key = F.col(table_df.columns[0]).cast("string")
            value = F.col(table_df.columns[1]).cast("double")
            record_dfs.append(
                table_df.select(
                    F.lit(table_name),
                    F.nullif(key, F.lit("")),
                    F.nanvl(value, F.lit(None)),
                )
            )
    if not record_dfs:
        raise ValueError(
            f"{folder} holds none of {[f'{table_name}.csv' for table_name in SIDE_TABLES]}."
        )
    return reduce(DataFrame.union, record_dfs).toDF("kind", "id", "value")


def _read_csv_with_schema(
    spark: SparkSession, path: str, fields: dict[str, str], multi_line: bool
) -> DataFrame:
    """Read the declared fields by header name. A value that cannot be cast to its type fails the job."""
    options = {"header": "true", "multiLine": multi_line, **CSV_DIALECT}
    header = spark.read.options(**options).csv(path).columns
    missing_cols = [name for name in fields if name not in header]
    if any(name not in POSITION_FIELDS for name in missing_cols):
        raise ValueError(f"{path} lacks the columns {missing_cols}.")
    # With a nullValue that never occurs, only unquoted empty fields are null; quoted ones stay empty strings.
    reader = spark.read.options(
        **options, mode="FAILFAST", enforceSchema="false", nullValue="\0"
    )
    raw_df = reader.schema(", ".join(f"`{name}` string" for name in header)).csv(path)
    typed_df = raw_df.withColumns(
        {
            name: _cast_or_fail(name, dtype)
            for name, dtype in fields.items()
            if name in header
        }
    )
    return (
        _add_row_numbers(typed_df, missing_cols[0]) if missing_cols else typed_df
    ).select(*fields)


def _cast_or_fail(col_name: str, dtype: str) -> Column:
    raw_col = F.col(col_name)
    cast_error = F.raise_error(
        F.concat(F.lit(f"MALFORMED_RECORD: {col_name} must be {dtype}, not "), raw_col)
    )
    return (
        raw_col
        if dtype == "string"
        else F.when(raw_col != "", F.coalesce(raw_col.try_cast(dtype), cast_error))
    )


def _add_row_numbers(scan_df: DataFrame, col_name: str) -> DataFrame:
    """Add 1-based row numbers ordered by file path and position in the file, regardless of input splits."""
    split_keys = ["_file", "_start"]
    indexed_df = materialize(
        scan_df.withColumns(
            {
                "_file": F.col("_metadata.file_path"),
                "_start": F.col("_metadata.file_block_start"),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    splits_df = indexed_df.groupBy(*split_keys).agg(
        F.count("*").alias("_size"), F.max("_serial").alias("_last_serial")
    )
    offsets_df = materialize(
        add_running_aggregates(splits_df, [], split_keys, _end=total(F.col("_size")))
    )
    return indexed_df.join(offsets_df, split_keys).withColumn(
        col_name, F.col("_end") - (F.col("_last_serial") - F.col("_serial"))
    )
