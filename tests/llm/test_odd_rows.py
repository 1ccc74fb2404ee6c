"""Operator and stage edge cases: nulls, empty or very long text, duplicate rows, column name collisions, empty tables."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from tallyfold.llm import jobs
from tallyfold.llm.html_extraction import extract_main_text
from tallyfold.llm.packing import pack_pieces
from tallyfold.llm.simhash import find_near_duplicate_groups
from tallyfold.llm.tables import DOCUMENT_FIELDS, DOCUMENT_SCHEMA, constant_table
from tallyfold.llm.tokens import tokenize_and_chunk
from tallyfold.llm.url_filters import apply_url_rules
from tests.llm.corpus import make_arrow_table, generate_text, table
from tests.support import assert_scalable_plan, physical_plan

QUESTION = generate_text(90, 20)
# The card number and password are fake. They are placed at the end so that only a full-text scan detects them.
LONG_TEXT = f"{generate_text(1, 200_000)}\n{QUESTION}\nReleased under the MIT License.\n4111111111111111 password=made-up"
ROWS = [
    (1, LONG_TEXT, "en", "web", len(LONG_TEXT)),
    (2, None, "en", "web", None),
    (3, "", None, None, 0),
    (None, generate_text(2), None, "web", 1),
    (None, None, None, None, None),
    *[(4, generate_text(3), "en", None, 2)] * 2,
    (4, generate_text(4), "en", None, 3),
]
CLASHING_NAMES = """
    _carried0 _carried1 _salt _right_site _draw _cell _before count place match matches found counts digest address
    token decision site nodes member leader estimate cohort symbols gap first_place copies a.b SHARD kept license
    key hash start end cut anchors
""".split()


def benchmark(spark):
    return table(
        spark, [(7, QUESTION), (None, None), (8, "")], "item_id long, text string"
    )


def urls(spark, docs_df):
    site_rules_df = constant_table(
        spark, [("block", "example.org", "/")], "verdict", "host", "path"
    )
    return apply_url_rules(
        docs_df,
        site_rules_df,
        constant_table(spark, [("block", "made-up|")], "verdict", "pattern"),
    )


def pack_whole_documents(spark, docs_df):
    return pack_pieces(
        docs_df.withColumns({"piece": F.lit(0), "length": F.col("n_chars")}), 5
    )


NATIVE = {"licenses", "shards", "pseudonyms", "urls", "secrets"}


@pytest.fixture(scope="module")
def odd(spark):
    page_columns = {
        "url": F.concat(F.lit("http://example.com/"), "text"),
        "html": F.concat(F.lit("<p>"), "text"),
    }
    return table(spark, ROWS, DOCUMENT_SCHEMA).withColumns(
        page_columns | dict.fromkeys(CLASHING_NAMES, F.lit("mine"))
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each intermediate table a test writes and assert that it is scalable."""
    plans = []

    def write_spy(df, original_write=DataFrame.write.fget):
        assert_scalable_plan(df)
        plans.append(physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(DataFrame, "write", property(write_spy))
    return plans


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality_rules", [1, None, 4, 4, 4]),
        ("simhash_near_dedup", [1, 2, None, 4, 4]),
        ("benchmark_decontamination", [row[0] for row in ROWS]),
        ("pii_pseudonyms", [row[0] for row in ROWS]),
        ("best_fit_packing", [row[0] for row in ROWS]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, odd, tmp_path, written_plans, name, ids
):
    pq.write_table(
        make_arrow_table([(7, QUESTION)], "item_id long, text string"),
        tmp_path / "benchmark.parquet",
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, odd, str(tmp_path))
    if name == "best_fit_packing":
        result_df = result_df.filter("piece = 0")
    else:
        assert result_df.dtypes == list(DOCUMENT_FIELDS.items())
    assert Counter(
        row.doc_id for row in result_df.select("doc_id").collect()
    ) == Counter(ids)
    assert stage(spark, odd.limit(0), str(tmp_path)).collect() == []


def test_near_duplicate_grouping_handles_column_name_collisions_and_empty_input(odd):
    groups = find_near_duplicate_groups(odd).select("doc_id", "component_id").collect()
    assert Counter(map(tuple, groups)) == Counter(
        [(1, 1), (2, 2), (3, 2), (None, 2), (None, None), *[(4, 4)] * 3]
    )
    assert find_near_duplicate_groups(odd.limit(0)).collect() == []


def test_invalid_utf8_decodes_to_replacement_character(spark):
    # The bytes are intentionally invalid UTF-8.
    invalid_df = spark.range(1).selectExpr(
        "id AS doc_id", "'x://a' AS url", "string(X'61FF62') AS text", "text AS html"
    )
    assert extract_main_text(invalid_df).first().text == "a\ufffdb"
    valid_df = invalid_df.withColumn("text", F.lit("a\ufffdb"))
    assert (
        len(
            {
                tokenize_and_chunk(df, jobs.default_tokenizer_file()).first().ids
                for df in (invalid_df, valid_df)
            }
        )
        == 1
    )


def test_tokenizer_dir_env_var_is_required(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(RuntimeError, match="TOKENIZER_DIR"):
        jobs.default_tokenizer_file()
