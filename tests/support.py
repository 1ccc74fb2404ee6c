"""Test helpers for comparing Spark results with DuckDB results and expected rows."""

import contextlib
import io
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyfold.catalogue import prepend_shared_tables


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(statement).to_arrow_table()


def query(statement: str, data_dir: str) -> pd.DataFrame:
    """Run a statement that may list shared tables in a ``-- uses:`` line, and return a pandas DataFrame."""
    return run_sql(prepend_shared_tables(statement), data_dir).to_pandas()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats use a tolerance; any NaN fails."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ], f"{actual.schema.types} {actual.schema.names} != {expected.schema.types} {expected.schema.names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left.fill_null(0.0),
                right.fill_null(0.0),
                rtol=1e-8,
                atol=1e-9,
                equal_nan=False,
                err_msg=name,
            )
        elif not left.equals(right):
            mismatch = next(
                pair
                for pair in zip(left.to_pylist(), right.to_pylist())
                if pair[0] != pair[1]
            )
            raise AssertionError(f"{name} differs: {mismatch}")


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that a job's result matches its reference SQL and has a scalable physical plan."""
    assert_scalable_plan(df)
    assert_tables_equal(df.toArrow(), run_sql(statement, data_dir))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Select the given columns (all by default), sort in Spark and collect the rows as tuples."""
    selected_df = df.select(*(columns or df.columns))
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def pairwise_auc(labels, scores) -> float:
    """Compute AUC by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def read_csv_folder(output_dir: Path, **options) -> pd.DataFrame:
    """Read all CSV part files in ``output_dir`` into one pandas DataFrame."""
    return pd.concat(
        [pd.read_csv(part, **options) for part in sorted(output_dir.glob("*.csv"))],
        ignore_index=True,
    )


def compute_statistic(values: pd.Series, statistic: str) -> float:
    """Compute a rule's named statistic with pandas, ignoring nulls."""
    values = values.dropna()
    if statistic in ("first", "last"):
        return values.iloc[0 if statistic == "first" else -1] if len(values) else np.nan
    if statistic == "range":
        return values.max() - values.min()
    if statistic == "iqr":
        return values.quantile(0.75) - values.quantile(0.25)
    return values.agg(statistic)


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian products, nested loop joins or row-at-a-time Python UDFs."""
    assert not re.findall(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", physical_plan(df)
    )


@contextlib.contextmanager
def shuffled(spark: SparkSession) -> Iterator[Counter]:
    """Yield shuffle write metrics (``rows`` and ``bytes``) for jobs run in the block, populated only on exit."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    for stage_id in {
        stage for job_id in job_ids for stage in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
            )
    assert metrics["rows"], "No shuffle was recorded."
