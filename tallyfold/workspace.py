"""Shared storage for intermediate tables and for results with no explicit output folder.

Everything is stored under the cluster's ``spark.checkpoint.dir``. All executors can access it, so intermediate
results survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from datetime import UTC, datetime
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maps each DataFrame returned by ``materialize`` to its scratch folder.
_SCRATCH_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# Scratch tables created so far by this thread's innermost active ``materialize_step`` call.
_STEP_TABLES: ContextVar[list[DataFrame]] = ContextVar("step_tables")
# Per-session stack of cleanup setting values saved by active ``freeing_shuffles`` contexts.
_SAVED_CLEANUP_SETTINGS: WeakKeyDictionary[SparkSession, list[str]] = (
    WeakKeyDictionary()
)
_CLEANUP_LOCK = Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If none is set, only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyfold-"))
    return sc.getCheckpointDir()


def make_timestamped_name(prefix: str) -> str:
    """Return ``prefix`` with a UTC timestamp and a random suffix that avoids collisions between concurrent runs."""
    return f"{prefix}_{datetime.now(UTC):%Y%m%dT%H%M%S}_{uuid.uuid4().hex[:8]}"


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path in shared storage."""
    if output_dir:
        return str(output_dir).rstrip("/")
    return f"{get_checkpoint_folder(spark)}/tallyfold/results/{make_timestamped_name(name)}"


def materialize(
    df: DataFrame,
    target_session: SparkSession | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back in ``target_session`` (by default the same session).

    This truncates the lineage and gives the planner the actual size, so a join broadcasts the table only if it really
    is small. The table gets a random name and is deleted when passed to ``release_scratch_tables``, or otherwise on
    application exit. The ``partition_by`` columns come last in the schema, and filters on them use partition pruning.
    """
    spark = df.sparkSession
    folder = f"{get_checkpoint_folder(spark)}/tallyfold/scratch/{uuid.uuid4().hex}"
    df.write.parquet(folder, partitionBy=list(partition_by) or None)
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.deleteOnExit(path)
    materialized_df = (target_session or spark).read.schema(df.schema).parquet(folder)
    _SCRATCH_FOLDERS[materialized_df] = folder
    _STEP_TABLES.get([]).append(materialized_df)
    return materialized_df


def materialize_step(step: Callable[..., DataFrame], *args) -> DataFrame:
    """Materialize the result of ``step(*args)``, then release the intermediate scratch tables the step created."""
    scratch_tables, context = [], copy_context()
    context.run(_STEP_TABLES.set, scratch_tables)
    try:
        return materialize(context.run(step, *args))
    finally:
        release_scratch_tables(*scratch_tables)


def release_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables that will not be read again. DataFrames not returned by ``materialize`` are ignored."""
    for table in tables:
        if folder := _SCRATCH_FOLDERS.pop(table, None):
            delete_owned_folder(table.sparkSession, folder)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as each query finishes, rather than on the driver's next garbage collection.

    For a chain of materialized steps, this reduces peak disk usage from the sum of all steps to that of the largest.
    Safe to use from concurrent threads; the last one to exit restores the session's setting.
    """
    with _CLEANUP_LOCK:
        saved_settings = _SAVED_CLEANUP_SETTINGS.setdefault(spark, [])
        saved_settings.append(spark.conf.get(SHUFFLE_CLEANUP_SETTING))
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _CLEANUP_LOCK:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, saved_settings.pop())


def delete_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller itself created during this run."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.delete(path, True)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or the total size of a folder's contents."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute path with a URI scheme, as Spark's file sources report it."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
