"""Command-line interface. Each job is a subcommand, and its parameters are the subcommand's options.

A job is a public function in one of :data:`JOB_MODULES` that takes ``spark`` first and returns a
DataFrame. Parameters have the same meaning across jobs and are documented once, in :data:`OPTION_HELP`.
"""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType, NoneType, UnionType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame

from clickloom.plans import (
    artifacts,
    clicks,
    daily,
    evaluation,
    examples,
    experiments,
    features,
    impressions,
    ingest,
    log_checks,
    registry,
    scoring,
    serving,
    training,
    vocabulary,
)
from clickloom.session import build_session
from clickloom.sources.logs import LOG_KINDS, LogKind
from clickloom.streaming import jobs as streams

JOB_MODULES = (
    daily,
    ingest,
    log_checks,
    impressions,
    clicks,
    examples,
    features,
    vocabulary,
    training,
    experiments,
    artifacts,
    registry,
    scoring,
    evaluation,
    serving,
    streams,
)

OPTION_HELP = {
    "data_dir": "folder of the Parquet tables",
    "output_dir": "folder for what the job writes; if optional, a new one under spark.checkpoint.dir",
    "impression_dir": "root of the hourly folders of the impression log",
    "click_dir": "root of the hourly folders of the click log",
    "log_dir": "root of the hourly folders of the log",
    "kind": "which log it is: impression or click",
    "dump_dir": "folder of whole-file JSON dumps",
    "runs_dir": "folder with the files of earlier runs",
    "inbox_dir": "folder whose subfolders ad_impressions and ad_clicks receive Parquet files",
    "impression_files": "folder or glob of Parquet impressions to read where they lie, instead of the inbox",
    "every": "keep running and take new files at this interval, such as '5 minutes'",
    "day": "the day that the records were filed under, as YYYY-MM-DD",
    "first_day": "leave out earlier days",
    "last_day": "leave out later days",
    "ad_ids": "the ads to train on",
    "run_id": "names the run's files; a daily run is otherwise named after its day",
    "sample_size": "unclicked requests to remove, at most half of them",
    "on_incomplete": "what to do with examples that lack a required feature",
    "copy_per_click": "count an impression once for each of its clicks",
    "ridge_strength": "weight of a squared penalty on the coefficients",
    "waves": "fit the creatives in this many parts, so that a stop costs only the fit of one",
    "deliver": "also write the models as flat files that a server can open by name, with a manifest",
    "start_over": "do the run afresh and replace its files",
    "strength": "weight of the penalty",
    "steps": "number of gradient steps",
    "rate": "length of a gradient step",
    "folds": "number of cross-validation folds",
    "k": "how many to list",
    "step_pct": "distance between cut-offs, in percent",
    "max_error": "largest error allowed in the AUC",
    "accuracy": "ranks are exact to one part in this many",
    "precision_bits": "each sketch has 2 to the power of this many registers",
    "share": "the share of examples from which a value counts as frequent",
}


def jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by subcommand name."""
    return {
        name.replace("_", "-"): function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job_function(function)
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    output_group = common_parser.add_argument_group(
        "result"
    ).add_mutually_exclusive_group()
    output_group.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the job's result to this new Parquet folder",
    )
    output_group.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="or print this many of its rows",
    )

    parser = argparse.ArgumentParser(
        prog="clickloom", description="Click models for every ad creative."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs(modules).items():
        description = re.sub(r":\w+:(?=`)|`", "", inspect.getdoc(job))
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=description, parents=[common_parser]
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def main(
    arguments: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(arguments))
    job, save_path, num_rows = (options.pop(name) for name in ("job", "save", "show"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("clickloom").setLevel(logging.INFO)

    result_df = job(build_session(), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(num_rows, truncate=40)


def _is_job_function(function: Callable) -> bool:
    signature = inspect.signature(function)
    is_public = not function.__name__.startswith("_")
    return (
        is_public
        and next(iter(signature.parameters), None) == "spark"
        and signature.return_annotation is DataFrame
    )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    required = parameter.default is parameter.empty
    default = None if required else parameter.default
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=required,
        default=default,
        help=OPTION_HELP[parameter.name]
        + ("" if default is None else " (default: %(default)s)"),
        **_get_argparse_kwargs(parameter.annotation),
    )


def _get_argparse_kwargs(annotation) -> dict:
    """Return the ``add_argument`` keyword arguments for parsing a value of the annotated type."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return _get_argparse_kwargs(
            next(type_arg for type_arg in type_args if type_arg is not NoneType)
        )
    if origin is Sequence:
        return {"nargs": "+", **_get_argparse_kwargs(type_args[0])}
    if origin is Literal:
        return {"choices": type_args}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {
        "type": {date: date.fromisoformat, LogKind: _log_kind}.get(
            annotation, annotation
        )
    }


def _log_kind(name: str) -> LogKind:
    kinds_by_name = {kind.name: kind for kind in LOG_KINDS}
    if name not in kinds_by_name:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(kinds_by_name)}")
    return kinds_by_name[name]
