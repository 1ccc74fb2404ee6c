"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last return the ``documents`` schema; extra
columns are ignored. No stage truncates text, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyfold.llm.decontamination import find_contamination
from tallyfold.llm.jobs import build_packing_manifest, get_pseudonym_secret
from tallyfold.llm.pseudonyms import pseudonymize
from tallyfold.llm.quality import drop_low_quality
from tallyfold.llm.simhash import drop_near_duplicates
from tallyfold.llm.tables import DOCUMENT_FIELDS, read_benchmark, read_documents
from tallyfold.workspace import (
    freeing_shuffles,
    materialize_step,
    release_scratch_tables,
)

# Fallback used, with a warning, when the session has no secret configured. It is public and provides no security.
DEMO_SECRET = "public secret for trial runs"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive documents, and outliers within each language and source.

    A null language or source forms its own group. Duplicate rows are all kept or all dropped.
    """
    return drop_low_quality(docs.select(*DOCUMENT_FIELDS))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of documents linked by a SimHash Hamming distance of at most 3.

    Null ids sort last, duplicate rows are reduced to one, and all texts without words form a single cluster.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_FIELDS), shingle_words=3, max_distance=3
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark 13-grams cover at least 5% of the words.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    flagged_df = find_contamination(
        docs.select(*DOCUMENT_FIELDS), read_benchmark(spark, sf_dir)
    )
    return flagged_df.filter("NOT contaminated").select(*DOCUMENT_FIELDS)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. All rows are kept, null texts stay null, and ``n_chars`` remains valid."""
    return pseudonymize(
        docs.select(*DOCUMENT_FIELDS), get_pseudonym_secret(spark, DEMO_SECRET)
    ).select(*DOCUMENT_FIELDS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence. A null text counts as a single end token."""
    return build_packing_manifest(docs, capacity=2048)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("pii_pseudonyms", replace_personal_data),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet on shared storage.

    A stage's input, scratch tables and shuffle files are released as soon as its output is written.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with freeing_shuffles(spark):
            input_df, docs = docs, materialize_step(stage, spark, docs, sf_dir)
        release_scratch_tables(input_df)
    return docs
