"""Command-line interface for jobs and services. Options are derived from each command's function signature."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone
from types import NoneType, UnionType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from apronlog.jobs import (
    commands,
    forecasts,
    raw_logs,
    raw_producers,
    read_model,
    retention,
)
from apronlog.queries.catalog import run_query
from apronlog.session import build_session
from apronlog.streaming import (
    answering,
    ingest,
    raw_services,
    retracting,
    system,
    tables,
    updating,
    validation,
)
from apronlog.streaming.runtime import Pace

JOBS: dict[str, Callable[..., DataFrame]] = {
    "publish-flights": commands.publish_flights,
    "issue-orders": commands.issue_orders,
    "validate": commands.validate_orders,
    "update": commands.update_flights,
    "apply-new-records": commands.apply_new_records,
    "compact": commands.compact_flights,
    "run-all": commands.run_all_stages,
    "build-read-model": read_model.build_read_model,
    "load-read-model": read_model.load_into_read_model,
    "split-sides": read_model.split_by_side,
    "encode-flights": raw_logs.encode_flights,
    "encode-orders": raw_logs.encode_orders,
    "encode-pairs": raw_logs.encode_pairs,
    "send": raw_logs.send_encoded,
    "quarantine": raw_logs.quarantine_faults,
    "migrate-schemas": raw_logs.migrate_schemas,
    "import-raw": raw_logs.import_raw_logs,
    "compact-raw": raw_logs.compact_raw_log,
    "compact-raw-flights": raw_logs.compact_raw_flights,
    "current-raw-flights": raw_logs.current_raw_flights,
    "publish-raw-flights": raw_producers.publish_raw_flights,
    "issue-raw-orders": raw_producers.issue_raw_orders,
    "update-raw": raw_logs.update_raw_flights,
    "pair-raw": raw_logs.pair_raw_flights,
    "resume-validation": raw_logs.resume_validation,
}

REPORTS: dict[str, Callable[..., DataFrame]] = {
    "lookup": read_model.look_up_aircraft,
    "lookup-by-name": read_model.look_up_by_name,
    "lookup-flight": read_model.look_up_flight,
    "predict-delays": forecasts.predict_delays,
    "predict-ground-times": forecasts.predict_ground_times,
    "superseded": retention.superseded_folders,
    "query": run_query,
}

SERVICES: dict[str, Callable[..., StreamingQuery | list[StreamingQuery]]] = {
    "stream-validation": validation.start_validation,
    "stream-order-rates": validation.start_order_rates,
    "stream-updates": updating.start_updates,
    "stream-unordered-updates": updating.start_unordered_updates,
    "stream-current-flights": tables.start_current_flights,
    "stream-rekeying": tables.start_rekeying,
    "stream-latest-legs": tables.start_latest_legs,
    "stream-pairs": tables.start_leg_pairs,
    "stream-live-pairs": retracting.start_live_pairs,
    "stream-hourly-movements": retracting.start_hourly_movements,
    "stream-answers": answering.start_answering,
    "stream-all": system.start_system,
    "stream-all-separately": system.start_separate_services,
    "stream-ingest": ingest.start_ingest,
    "stream-raw-validation": raw_services.start_raw_validation,
    "stream-raw-updates": raw_services.start_raw_updates,
    "stream-raw-pairs": raw_services.start_raw_leg_pairs,
    "stream-raw-all": raw_services.start_raw_system,
    "stream-pair-export": raw_services.start_pair_export,
}

COMMANDS = JOBS | REPORTS | SERVICES


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text.replace("Z", "+00:00"))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _get_command_parameters(command: Callable) -> list[inspect.Parameter]:
    """Return the parameters after the Spark session, with optional type annotations unwrapped."""
    parameters = []
    for parameter in list(inspect.signature(command).parameters.values())[1:]:
        types = (
            parameter.annotation.__args__
            if isinstance(parameter.annotation, UnionType)
            else [parameter.annotation]
        )
        parameters.append(
            parameter.replace(
                annotation=next(type_ for type_ in types if type_ is not NoneType)
            )
        )
    return parameters


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    if parameter.annotation is Pace:
        parser.add_argument(
            "--interval",
            default=Pace.interval,
            help="time between batches (default: %(default)s)",
        )
        parser.add_argument(
            "--catch-up", action="store_true", help="read what is there, then stop"
        )
        parser.add_argument("--max-bytes", type=int, help="bound on a batch's input")
    elif parameter.annotation == Mapping[str, Column]:
        parser.add_argument(option, required=True, nargs="+", metavar="FIELD=SQL")
    else:
        converter = {datetime: _parse_timestamp, Column: str}.get(
            parameter.annotation, parameter.annotation
        )
        if parameter.default is parameter.empty:
            parser.add_argument(option, type=converter, required=True)
        else:
            parser.add_argument(
                option,
                type=converter,
                default=parameter.default,
                help="(default: %(default)s)",
            )


def _resolve_argument(
    options: argparse.Namespace, parameter: inspect.Parameter
) -> object:
    if parameter.annotation is Pace:
        return Pace(options.interval, options.catch_up, options.max_bytes)
    value = getattr(options, parameter.name)
    if parameter.annotation == Mapping[str, Column]:
        return {
            name.strip(): expr(sql)
            for name, _, sql in (entry.partition("=") for entry in value)
        }
    return (
        expr(value) if parameter.annotation is Column and value is not None else value
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="apronlog", description="Jobs and services for keyed flight logs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _get_command_parameters(command):
            _add_option(subparser, parameter)
        if name in REPORTS:
            subparser.add_argument(
                "--save",
                metavar="PATH",
                help="write the whole result instead of showing its top",
            )
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a parsed command to completion. For a service, block until its streaming queries terminate."""
    command = COMMANDS[options.command]
    result = command(
        spark,
        **{
            parameter.name: _resolve_argument(options, parameter)
            for parameter in _get_command_parameters(command)
        },
    )
    if options.command in SERVICES:
        _await_all(result if isinstance(result, list) else [result])
    elif options.command in JOBS:
        print(f"{options.command}: {result.count()} rows")
    elif options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=False)


def _await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate. Stop them all if one fails or the user interrupts."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = build_parser().parse_args(argv)
    run(build_session(f"apronlog {options.command}"), options)
