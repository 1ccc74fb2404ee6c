"""Tests that streaming jobs match batch results regardless of batching, arrival order, failures and restarts."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from tallyfold.catalogue import get_job_sql
from tallyfold.streaming import jobs, runner
from tallyfold.streaming.upserts import UpsertTable
from tests import rough_tables
from tests.support import assert_matches_sql, collect_sorted_rows

STREAMED_TABLES = {
    "stream_export_upsert": "purchase_exports",
    "stream_monthly_spend": "purchase_log",
    "stream_session_progress": "ui_events",
}


@pytest.mark.parametrize("name, table", STREAMED_TABLES.items())
def test_stream_matches_batch_after_late_files_crash_and_restarts(
    spark, rough_dir, tmp_path, monkeypatch, name, table
):
    tables = rough_tables.build_all_tables()
    rows = tables.pop(table)
    random.Random(0).shuffle(rows)
    data_dir = rough_tables.write_tables(tmp_path / "data", tables)
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 2)

    def write_input_file(part):
        path = tmp_path / "data" / f"{table}.parquet" / f"{part}.parquet"
        rough_tables.write_rows(path, table, rows[part::3])
        return path

    def run_stream():
        return getattr(jobs, name)(
            spark, data_dir, output_dir=str(tmp_path / "out"), files_per_batch=1
        )

    def upsert_then_fail(self, changes, upsert=UpsertTable.upsert):
        upsert(self, changes)
        raise OSError("lost after writing")

    write_input_file(0)
    run_stream()
    write_input_file(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost after writing"
    ):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        run_stream()
    os.utime(write_input_file(2), (1e9, 1e9))
    assert_matches_sql(run_stream(), get_job_sql(name), rough_dir)
    assert_matches_sql(run_stream(), get_job_sql(name), rough_dir)
    assert spark.conf.get(runner.STATE_STORE_SETTING, None) is None


def test_upsert_keeps_highest_version_across_snapshots(spark, tmp_path):
    schema = "key int, text string, version int"
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], "version")
    assert collect_sorted_rows(table.read()) == []
    table.create(spark.createDataFrame([(1, "first", None), (2, "kept", None)], schema))
    table.upsert(spark.createDataFrame([(1, None, 5), (3, "new", 1)], schema))
    (tmp_path / "generation=2" / "snapshot").mkdir(parents=True)
    expected = [(1, None, 5), (2, "kept", None), (3, "new", 1)]
    assert collect_sorted_rows(table.read()) == expected

    table.compact()
    table.upsert(spark.createDataFrame([(1, "late and older", 4)], schema))
    table.create(spark.createDataFrame([], schema))
    assert collect_sorted_rows(table.read()) == expected


def test_compaction_removes_only_older_snapshots_from_current_run(spark, tmp_path):
    previous_run_table, table = (
        UpsertTable(spark, str(tmp_path), "id long", ["id"], "id") for _ in range(2)
    )
    previous_run_table.create(spark.range(3))
    for _ in range(4):
        table.compact()
    assert sorted(path.parent.name[-1] for path in tmp_path.glob("*/snapshot")) == [
        "1",
        "4",
        "5",
    ]
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]
