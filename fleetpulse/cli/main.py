"""Command-line argument parsing and job dispatch."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.cli.batch_jobs import (
    BACKFILL_COMMANDS,
    DEVICE_COMMANDS,
    FILE_COMMANDS,
    STATS_COMMANDS,
)
from fleetpulse.cli.options import resolve_period_and_settings, key_value_option
from fleetpulse.cli.query_jobs import QUERY
from fleetpulse.cli.stream_jobs import STREAM_COMMANDS
from fleetpulse.session import build_session
from fleetpulse.sinks.outputs import print_rows


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in its own Spark session, validating arguments before the session starts."""
    args = parse(argv)
    with build_session(
        f"fleetpulse {args.group} {args.command}", dict(args.conf or ())
    ) as spark:
        run(spark, args)


def parse(argv: Sequence[str] | None = None) -> Namespace:
    """Parse and validate arguments, exiting with a usage message if they are invalid."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        resolve_period_and_settings(args)
    except ValueError as error:
        parser.error(str(error))
    return args


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command to completion."""
    result = args.job(spark, args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and args.result:
        result.write.parquet(args.result)
    elif isinstance(result, DataFrame):
        rows = result.take(args.show + 1)
        print_rows(rows[: args.show])
        if len(rows) > args.show:
            print("... and more; --result writes all rows")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="fleetpulse", description="Device-fleet statistics on Spark."
    )
    conf_option = key_value_option("--conf", "a Spark setting")
    group_subparsers = parser.add_subparsers(dest="group", required=True)
    for group in (
        STREAM_COMMANDS,
        BACKFILL_COMMANDS,
        STATS_COMMANDS,
        FILE_COMMANDS,
        DEVICE_COMMANDS,
        QUERY,
    ):
        group_parser = group_subparsers.add_parser(
            group.name, help=group.summary, description=group.summary
        )
        command_subparsers = group_parser.add_subparsers(
            dest="command", required=True, metavar="COMMAND"
        )
        for name, (job, options) in group.commands.items():
            command_parser = command_subparsers.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            command_parser.set_defaults(job=job)
            for add_option in (*options, conf_option):
                add_option(command_parser)
    return parser
