"""End-to-end pipeline tests on a corpus seeded with known bad records."""

import zlib

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from tallyfold import cli
from tallyfold.catalogue import get_module_jobs
from tallyfold.llm import jobs
from tallyfold.llm.pseudonyms import pseudonymize
from tallyfold.llm.tables import DOCUMENT_SCHEMA
from tests.llm.corpus import (
    make_arrow_table,
    collect_column_by_id,
    documents,
    generate_text,
)
from tests.support import collect_sorted_rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    question = generate_text(500, 30)
    # The card number is fake.
    valid_texts = [generate_text(seed, 60 + seed) for seed in range(70)] + [
        f"{generate_text(70)} 4111111111111111"
    ]
    rejected_texts = [
        "Too short.",
        generate_text(71).replace(" ", "### "),
        valid_texts[3],
        valid_texts[4].replace("\n", " "),
        f"{generate_text(72)} {question}",
    ]
    rows = [
        (doc_id, text, "en", "web", len(text))
        for doc_id, text in enumerate(valid_texts + rejected_texts)
    ]
    pq.write_table(
        make_arrow_table(rows, DOCUMENT_SCHEMA), tmp_path / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table([(1, question)], "item_id long, text string"),
        tmp_path / "benchmark.parquet",
    )

    spark.conf.set(jobs.SECRET_CONF_KEY, "made up")
    try:
        packed_df = corpus_pipeline.run(spark, str(tmp_path))
    finally:
        spark.conf.unset(jobs.SECRET_CONF_KEY)
    pseudonymized_texts = collect_column_by_id(
        pseudonymize(documents(spark, valid_texts), "made up"), "text"
    )
    assert (
        pseudonymized_texts[:-1] == valid_texts[:-1]
        and pseudonymized_texts[-1] != valid_texts[-1]
    )
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer_file())
    checksums = [
        zlib.crc32(np.array([*tokenizer.encode(text).ids, 0], "<u4"))
        for text in pseudonymized_texts
    ]
    assert collect_sorted_rows(packed_df, "doc_id", "ids_crc32") == list(
        enumerate(checksums)
    )


def test_cli_exposes_every_corpus_job(spark, tiny_dir, capsys):
    available_jobs = get_module_jobs(jobs)
    assert len(available_jobs) == 13
    cli.main(
        ["benchmark_contamination", tiny_dir, "--window-words", "8"], available_jobs
    )
    assert "items_sha256" in capsys.readouterr().out
