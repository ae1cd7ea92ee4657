"""Shared CLI options and helpers that convert parsed arguments into library objects."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import timezone
from typing import Any, NamedTuple
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetpulse import files
from fleetpulse.settings import DEFAULTS, Settings, TimeRange, Windows
from fleetpulse.sinks.outputs import line_quarantine
from fleetpulse.sinks.parquet import AppendTable, checked_name
from fleetpulse.sinks.stats_table import StatsTable

Option = Callable[[ArgumentParser], Any]
Job = Callable[[SparkSession, Namespace], DataFrame | StreamingQuery | None]


class Command(NamedTuple):
    """A job and its CLI options. The job's docstring is used as its help text."""

    job: Job
    options: tuple[Option, ...]


@dataclass
class CommandGroup:
    """A named group of subcommands."""

    name: str
    summary: str
    commands: dict[str, Command] = field(default_factory=dict)

    def command(self, name: str, *options: Option) -> Callable[[Job], Job]:
        """Return a decorator that registers a job as a subcommand of this group."""

        def register(job: Job) -> Job:
            self.commands[name] = Command(job, options)
            return job

        return register


def option(flag: str, help_text: str, **kwargs: Any) -> Option:
    """Define a CLI option, forwarding ``kwargs`` to ``ArgumentParser.add_argument``."""
    suffix = " (default: %(default)s)" if "default" in kwargs else ""
    return lambda parser: parser.add_argument(flag, help=help_text + suffix, **kwargs)


def path_option(flag: str, help_text: str, required: bool = True) -> Option:
    """Define an option that accepts a path or URI."""
    return option(flag, help_text, metavar="PATH", required=required)


def number(flag: str, help_text: str, **kwargs: Any) -> Option:
    """Define an option that accepts an integer."""
    return option(flag, help_text, type=int, metavar="N", **kwargs)


def flag_option(flag: str, help_text: str) -> Option:
    """Define a boolean flag."""
    return option(flag, help_text, action="store_true")


def key_value_option(flag: str, help_text: str) -> Option:
    """Define a repeatable ``KEY=VALUE`` option."""

    def setting(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    return option(flag, help_text, type=setting, action="append", metavar="KEY=VALUE")


def combine_options(*options: Option) -> Option:
    """Combine multiple options into one."""
    return lambda parser: [add_option(parser) for add_option in options]


def mutually_exclusive(*options: Option, required: bool = True) -> Option:
    """Define a group of mutually exclusive options."""
    return lambda parser: combine_options(*options)(
        parser.add_mutually_exclusive_group(required=required)
    )


def time_zone(name: str) -> ZoneInfo:
    """Parse an IANA time zone name."""
    try:
        return ZoneInfo(name)
    except ZoneInfoNotFoundError as error:
        raise ValueError(name) from error


STATS_OPTION = path_option("--stats", "the statistics table")
ARCHIVE_OPTION = path_option("--archive", "the archive of decoded messages")
UPLOADS_OPTION = path_option("--uploads", "the folder of comma-separated text files")
RESULT_OPTIONS = mutually_exclusive(
    path_option(
        "--result", "write the whole result to this new Parquet folder", required=False
    ),
    number("--show", "or print this many rows of it", default=100),
    required=False,
)
RUN_ID_OPTION = option(
    "--run-id",
    "names the run; repeat it only to resume that run",
    required=True,
    type=checked_name,
)
BAD_RECORD_OPTIONS = mutually_exclusive(
    path_option(
        "--quarantine", "the table that takes unusable records", required=False
    ),
    flag_option("--fail-fast", "stop at an unusable record instead"),
)
PERIOD_OPTIONS = combine_options(
    option("--start", "the first window start, as yyyy-MM-dd HH:mm:ss", required=True),
    option("--end", "the end of the range, itself excluded", required=True),
    option(
        "--time-zone", "the zone of both times", type=time_zone, default=timezone.utc
    ),
)
SETTINGS_OPTIONS = combine_options(
    number("--window-ms", "the length of a window", default=DEFAULTS.windows.size_ms),
    number(
        "--slide-ms",
        "the time between window starts",
        default=DEFAULTS.windows.slide_ms,
    ),
    number("--fleet-size", "the divisor of the open rate", default=DEFAULTS.fleet_size),
    number(
        "--lateness-ms", "how far the watermark trails", default=DEFAULTS.lateness_ms
    ),
    option(
        "--heartbeat-metric",
        "the metric of a heartbeat",
        default=DEFAULTS.heartbeat_metric,
    ),
    option(
        "--fault-value", "the value that reports a fault", default=DEFAULTS.fault_value
    ),
    flag_option("--whole-rates", "cut rates to whole numbers"),
)


def resolve_period_and_settings(args: Namespace) -> None:
    """Set ``args.period`` and ``args.settings`` where applicable. May raise ``ValueError``."""
    if "start" in args:
        args.period = TimeRange.parse(args.start, args.end, args.time_zone)
    if "window_ms" in args:
        args.settings = Settings(
            windows=Windows(args.window_ms, args.slide_ms),
            fleet_size=args.fleet_size,
            lateness_ms=args.lateness_ms,
            heartbeat_metric=args.heartbeat_metric,
            fault_value=args.fault_value,
            whole_rates=args.whole_rates,
        )


def require_existing_path(spark: SparkSession, path: str) -> str:
    """Return the path, raising if it is missing so that a typo is not treated as an empty table."""
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    return path


def require_stats_table(spark: SparkSession, args: Namespace) -> StatsTable:
    """Return the statistics table for jobs that need its existing rows, raising if it is missing."""
    return StatsTable(spark, require_existing_path(spark, args.stats))


def get_line_quarantine_table(
    spark: SparkSession, args: Namespace
) -> AppendTable | None:
    """Return the quarantine table for invalid text lines, or None in fail-fast mode."""
    return line_quarantine(spark, args.quarantine) if args.quarantine else None
