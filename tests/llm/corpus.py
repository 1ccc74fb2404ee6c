"""Helpers for building small test corpora. All text, personal data and credentials in these tests are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfold.llm.tables import DOCUMENT_SCHEMA

SYLLABLES = "an be ci do el fu ga hi ir jo ka le mo nu op qui ra su tü vé".split()


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate multiline text from synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not require a Python worker."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with a fixed language and source, using each text's index as its ID."""
    return table(
        spark,
        [
            (doc_id, text, "en", "web", len(text or ""))
            for doc_id, text in enumerate(texts)
        ],
        DOCUMENT_SCHEMA,
    )


def collect_column_by_id(df: DataFrame, column: str, key: str = "doc_id") -> list:
    """Collect a column's values into a list ordered by ``key``."""
    return [
        row[1]
        for row in sorted(df.select(key, column).collect(), key=lambda row: row[0])
    ]


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a sample table as a list of dicts, sorted by its first column."""
    arrow_table = pq.read_table(Path(data_dir) / f"{table_name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()
