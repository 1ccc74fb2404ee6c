"""Parse raw CSV order lines into typed records, with a rejection reason for each invalid line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.arrays import once
from tallyfold.sources.csv_files import CSV_DIALECT
from tallyfold.sources.tables import PURCHASE_FIELDS

OPTIONAL_FIELDS = ("description", "customer_id")

# Required format per type. Spark's casts alone would also accept whitespace, plus signs, exponents and extra decimals.
TYPE_PATTERNS = {
    "bigint": r"\A-?[0-9]+\z",
    "decimal(18,2)": r"\A-?[0-9]+(\.[0-9]{1,2})?\z",
    "timestamp_ntz": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}

TEXT_SCHEMA = ", ".join(f"{name} string" for name in [*PURCHASE_FIELDS, "_misshapen"])


def parse_export_lines(exports_df: DataFrame) -> DataFrame:
    """Parse each ``csv_line``, adding its typed fields, ``is_header`` and a rejection ``reason`` (null if valid).

    Supports both batch and streaming DataFrames.
    """
    line = F.col("csv_line")
    csv_struct = F.from_csv(
        line, TEXT_SCHEMA, {**CSV_DIALECT, "columnNameOfCorruptRecord": "_misshapen"}
    )
    raw_cols = {name: F.col("_text")[name] for name in PURCHASE_FIELDS}
    typed_cols = {
        name: _try_cast_field(raw_cols[name], dtype)
        for name, dtype in PURCHASE_FIELDS.items()
    }

    reason = F.when(line.isNull() | (line == ""), "empty line")
    reason = reason.when(
        F.col("_text._misshapen").isNotNull(), "wrong number of fields"
    )
    for name in PURCHASE_FIELDS:
        if name not in OPTIONAL_FIELDS:
            reason = reason.when(raw_cols[name].isNull(), f"missing {name}")
        reason = reason.when(
            raw_cols[name].isNotNull() & F.col(name).isNull(), f"malformed {name}"
        )

    is_header = F.array(*raw_cols.values()) == F.lit(list(PURCHASE_FIELDS))
    parsed_df = exports_df.select("*", once(csv_struct).alias("_text"))
    parsed_df = parsed_df.select(
        "*",
        F.inline(
            F.array(
                F.struct(*[value.alias(name) for name, value in typed_cols.items()])
            )
        ),
    )
    return parsed_df.withColumns({"is_header": is_header, "reason": reason}).drop(
        "_text"
    )


def select_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return ``export_no`` and the purchase fields for every valid line."""
    return parsed_df.filter(F.col("reason").isNull()).select(
        "export_no", *PURCHASE_FIELDS
    )


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return invalid lines, excluding headers, with their source and rejection reason."""
    rejected_df = parsed_df.filter(F.col("reason").isNotNull() & ~F.col("is_header"))
    return rejected_df.select("export_no", "file_name", "reason", "csv_line")


def _try_cast_field(raw_col: Column, dtype: str) -> Column:
    return (
        F.when(raw_col.rlike(TYPE_PATTERNS[dtype]), raw_col.try_cast(dtype))
        if dtype in TYPE_PATTERNS
        else raw_col
    )
