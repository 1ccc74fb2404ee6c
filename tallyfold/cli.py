"""Command-line interface: ``python -m tallyfold <job> DATA_DIR [options]``. Job keyword arguments become options."""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from types import UnionType

from pyspark.sql import DataFrame, SparkSession

from tallyfold.catalogue import discover_jobs
from tallyfold.plans.propensity.config import load_config
from tallyfold.plans.propensity.stored_models import score_stored_model
from tallyfold.plans.propensity.submissions import evaluate_submission_files
from tallyfold.plans.propensity.training import propensity_job
from tallyfold.plans.shop.baskets import cut_product_tree, similar_products
from tallyfold.session import build_session
from tallyfold.sources.csv_files import side_records
from tallyfold.sources.sinks import write_table

# argparse settings for each supported option type. Options of other types are only available from Python.
OPTION_TYPES = {
    str: {"type": str},
    int: {"type": int},
    float: {"type": float},
    Sequence[str]: {"nargs": "+"},
    Mapping[int, int]: {"type": json.loads, "metavar": "JSON"},
    Sequence[tuple[int, int]]: {"type": json.loads, "metavar": "JSON"},
}


def run_propensity(
    spark: SparkSession,
    *,
    config: str | None = None,
    data_dir: str | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """Run the spend propensity model from a JSON config file. Directory options override the values in the file."""
    overrides = {
        name: value
        for name, value in {"data_dir": data_dir, "output_dir": output_dir}.items()
        if value
    }
    return propensity_job(spark, replace(load_config(config), **overrides))


def build_parser(
    offered: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in ``offered``, defaulting to the catalogue and file-based jobs."""
    parser = argparse.ArgumentParser(prog="tallyfold", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    file_jobs = {
        "propensity": run_propensity,
        "score": score_stored_model,
        "evaluate": evaluate_submission_files,
        "side_records": side_records,
        "similar_products": similar_products,
        "cut_product_tree": cut_product_tree,
    }
    for name, job in (offered or file_jobs | discover_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.split("\n\n")[0], description=description
        )
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--result-dir",
            help="write the result there as Parquet instead of showing its first rows",
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None,
    offered: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Parse the command-line arguments and run the selected job."""
    arguments = vars(build_parser(offered).parse_args(argv))
    job = arguments.pop("job")
    result_dir = arguments.pop("result_dir")
    with _enable_progress_logging():
        result_df = job(build_session(), **arguments)
        if result_dir:
            write_table(result_df, result_dir)
        else:
            result_df.show()


@contextmanager
def _enable_progress_logging() -> Iterator[None]:
    """Temporarily enable the library's INFO-level progress logging."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger = logging.getLogger("tallyfold")
    previous_level = logger.level
    logger.setLevel(logging.INFO)
    try:
        yield
    finally:
        logger.setLevel(previous_level)


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        param_type = parameter.annotation
        if isinstance(param_type, UnionType):
            param_type = typing.get_args(param_type)[0]
        if parameter.default is inspect.Parameter.empty:
            parser.add_argument(name)
        elif param_type in OPTION_TYPES:
            option = "--" + name.replace("_", "-")
            parser.add_argument(
                option,
                default=parameter.default,
                help="default: %(default)s",
                **OPTION_TYPES[param_type]
            )
