"""Job discovery and lookup of the DuckDB reference SQL that defines each job's expected output."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

JOB_PACKAGES = ("tallyfold.plans", "tallyfold.streaming")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public ``(spark, data_dir, ...)`` functions in the job packages, keyed by name."""
    jobs = {}
    for package in map(import_module, JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            jobs |= get_module_jobs(import_module(module.name))
    return dict(sorted(jobs.items()))


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir, ...)`` functions defined in a module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def find_sql_files() -> dict[str, Path]:
    """Return the package's SQL files, keyed by stem. Files not named after a job define shared tables."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def get_job_sql(name: str) -> str:
    """Return a self-contained query over the input tables that reproduces the named job's output."""
    return prepend_shared_tables(find_sql_files()[name].read_text())


def prepend_shared_tables(statement: str) -> str:
    """Prepend the shared tables listed in a statement's ``-- uses:`` comment as CTEs."""
    uses_match = re.search(r"^-- uses: (.+)$", statement, re.MULTILINE)
    if not uses_match:
        return statement
    ctes = ",\n".join(
        f"{name} AS (\n{get_job_sql(name)})" for name in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})\n"
