"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import dataclasses
import inspect
import json
import logging
import sys
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession

import flightmill
from flightmill.errors import CheckFailed
from flightmill.jobs import (
    adhoc,
    backfill,
    corrections,
    figures,
    history,
    importing,
    learning,
    logs,
    outputs,
    preparation,
    reporting,
)
from flightmill.queries import all_queries
from flightmill.session import build_session
from flightmill.sources.sinks import write_table
from flightmill.streaming import flights, progress, reports

JOBS = (
    preparation.prepare,
    preparation.report_quality,
    preparation.quarantine,
    preparation.cut_samples,
    preparation.replicate,
    preparation.publish,
    importing.import_datasets,
    reporting.report_carriers,
    reporting.report_airports,
    reporting.report_airports_per_folder,
    reporting.report_carriers_external,
    reporting.raw_to_reports,
    adhoc.run_sql,
    adhoc.compare_tables,
    adhoc.list_unused,
    corrections.store_flights,
    corrections.merge_updates,
    corrections.export_flights,
    corrections.refresh_airport_report,
    corrections.store_flight_history,
    corrections.export_flights_as_of,
    backfill.backfill,
    outputs.verify_outputs,
    outputs.publish_current_outputs,
    outputs.archive_outputs,
    outputs.roll_up_reports,
    outputs.load_outputs,
    logs.import_lines,
    logs.extract_spark_stages,
    logs.extract_mapreduce_stages,
    logs.search_logs,
    history.load_history,
    history.load_stages,
    history.complete_records,
    history.merge_run_files,
    history.export_runs,
    history.summarize_runs,
    figures.publish_figures,
    learning.train_delay_model,
    learning.predict_delays,
    flights.stream_clean_flights,
    flights.stream_feed_quality,
    flights.stream_flight_states,
    reports.stream_carrier_report,
    reports.stream_airport_report,
    progress.stream_run_progress,
)

MAX_DISPLAY_ROWS = 20

# Help text for options that are not self-explanatory, keyed by parameter name.
OPTION_HELP = {
    "input_path": "file or folder to read",
    "output_path": "folder to write; what an earlier run wrote there is replaced",
    "table_path": "folder of the stored table",
    "report_path": "folder of the stored report",
    "timings_path": "table of hand-kept timings",
    "data_dir": "folder that holds the tables as NAME.parquet",
    "fractions": "sample sizes as fractions of the whole",
    "factors": "number of copies in each replica",
    "levels": "column names for the folder levels that identify a text",
    "pattern": "glob that the names of the files to read must match",
    "period": "span of flight dates that is divided into buckets",
    "buckets": "parts per period; a change rewrites one part",
    "layout": "archive is batch_id/job/dataset/tool, current is tool/job/env/dataset",
    "runs_path": "table of run records",
    "keep_versions": "number of a table's last versions that stay readable",
    "table": "name to declare the input under in the catalog",
    "tolerance": "largest difference at which two numbers are still equal",
    "files_per_batch": "most files to take in one batch",
    "interval": 'keep running, with a batch this often, such as "1 minute"',
    "output_format": "csv, json, parquet or orc",
    "file_format": "csv, json, parquet or orc",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one of the jobs or queries."""
    return run_command(build_parser(), argv)


def run_command(
    parser: argparse.ArgumentParser, argv: Sequence[str] | None = None
) -> int:
    """Run the subcommand in ``argv``. Return exit code 1 on a failed check; other errors raise."""
    options = vars(parser.parse_args(argv))
    job = options["function"]
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(flightmill.__name__).setLevel(logging.INFO)
    spark = build_session(f"flightmill {options['command']}")
    try:
        job(spark, **_bind_job_arguments(job, options))
    except CheckFailed as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_path: str | None = None,
    output_format: str = "csv",
) -> DataFrame:
    """Run a predefined query on a directory of Parquet tables and write or preview the result."""
    result_df = all_queries()[name](spark, data_dir)
    if output_path:
        return write_table(result_df, output_path, output_format)
    result_df.show(MAX_DISPLAY_ROWS, truncate=False)
    return result_df


def build_parser(
    package: types.ModuleType = flightmill, jobs: Sequence[Callable] = (*JOBS, query)
) -> argparse.ArgumentParser:
    """Build an argument parser for ``package`` with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=package.__name__, description=package.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for job in jobs:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=_get_doc_summary(job),
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(function=job)
        actions = _add_options(subparser, job)
        if job is query:
            queries = all_queries()
            actions["name"].choices = list(queries)
            help_lines = (
                f"  {name}\n      {_get_doc_summary(fn)}"
                for name, fn in queries.items()
            )
            subparser.epilog = "\n".join(["queries:", *help_lines])
    return parser


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        p for p in inspect.signature(function).parameters.values() if p.name != "spark"
    ]


def _add_options(
    parser: argparse.ArgumentParser, job: Callable
) -> dict[str, argparse.Action]:
    """Add one option per job parameter, expanding dataclass parameters into their fields."""
    actions = {}
    for parameter in _get_parameters(job):
        if dataclasses.is_dataclass(parameter.annotation):
            actions |= _add_options(parser, parameter.annotation)
            continue
        required = parameter.default is parameter.empty
        default = None if required else parameter.default
        default_help = "" if default is None else "(default: %(default)s)"
        actions[parameter.name] = parser.add_argument(
            "--" + parameter.name.removesuffix("_path").replace("_", "-"),
            dest=parameter.name,
            required=required,
            default=default,
            help=f"{OPTION_HELP.get(parameter.name, '')} {default_help}".strip()
            or None,
            **_get_argparse_kwargs(
                parameter.name, _unwrap_optional(parameter.annotation)
            ),
        )
    return actions


def _unwrap_optional(annotation: Any) -> Any:
    """Return ``T`` for ``T | None``, leaving non-union annotations unchanged."""
    is_union = typing.get_origin(annotation) in (types.UnionType, typing.Union)
    return typing.get_args(annotation)[0] if is_union else annotation


def _get_argparse_kwargs(name: str, param_type: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for parsing a ``param_type`` value."""
    origin = typing.get_origin(param_type)
    type_args = typing.get_args(param_type)
    if param_type is bool:
        return {"action": argparse.BooleanOptionalAction}
    if origin is Literal:
        return {"choices": type_args}
    if origin is Sequence:
        return {"nargs": "+", "type": type_args[0]}
    if origin is Mapping:
        entry_parser = _text_entry if type_args[1] is str else _typed_entry
        return {"nargs": "+", "type": entry_parser, "metavar": "NAME=VALUE"}
    converter = (
        param_type.fromisoformat if param_type in (date, datetime) else param_type
    )
    return {"type": converter, "metavar": name.rpartition("_")[2].upper()}


def _text_entry(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _typed_entry(text: str) -> tuple[str, Any]:
    """Parse ``NAME=VALUE``, decoding the value as JSON if possible so that 15 becomes a number."""
    name, value = _text_entry(text)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _bind_job_arguments(job: Callable, options: Mapping[str, Any]) -> dict[str, Any]:
    """Build the job's keyword arguments from the parsed options."""
    kwargs = {}
    for parameter in _get_parameters(job):
        param_type = _unwrap_optional(parameter.annotation)
        if dataclasses.is_dataclass(param_type):
            kwargs[parameter.name] = param_type(
                **_bind_job_arguments(param_type, options)
            )
        elif typing.get_origin(param_type) is Mapping and options[parameter.name]:
            kwargs[parameter.name] = dict(options[parameter.name])
        else:
            kwargs[parameter.name] = options[parameter.name]
    return kwargs
