"""Column helpers shared by the corpus operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def isolate_columns(df: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` plus all columns under temporary names that cannot collide with intermediate columns."""
    return df.select(*input_cols, "*").toDF(
        *input_cols, *(f"_carried{index}" for index in range(len(df.columns)))
    )


def restore_columns(
    working_df: DataFrame, df: DataFrame, *result_cols: str
) -> DataFrame:
    """Undo ``isolate_columns(df)`` and append ``result_cols``, which replace any original columns of the same name."""
    replaced = {name.lower() for name in result_cols}
    restored = [
        F.col(f"_carried{i}").alias(name)
        for i, name in enumerate(df.columns)
        if name.lower() not in replaced
    ]
    return working_df.select(*restored, *result_cols)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_url(url: Column | str) -> tuple[Column, Column, Column]:
    """Split a URL into lowercased host, path, and query plus fragment. All three are empty if it has no ``://``."""
    host, path, suffix = (
        F.regexp_extract(null_to_empty(url), "(?s)://([^/?#]*)([^?#]*)(.*)", group)
        for group in (1, 2, 3)
    )
    return ascii_lower(host), path, suffix
