"""CLI commands for backfills, table maintenance, and file ingestion and export."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from fleetpulse import schemas
from fleetpulse.cli.options import (
    ARCHIVE_OPTION,
    BAD_RECORD_OPTIONS,
    PERIOD_OPTIONS,
    RESULT_OPTIONS,
    RUN_ID_OPTION,
    SETTINGS_OPTIONS,
    STATS_OPTION,
    UPLOADS_OPTION,
    CommandGroup,
    require_existing_path,
    require_stats_table,
    path_option,
    number,
    get_line_quarantine_table,
    flag_option,
    combine_options,
)
from fleetpulse.functions.times import HOUR_MS
from fleetpulse.operators.pruning import filter_by_periods
from fleetpulse.plans.backfill import additive, recount, standing
from fleetpulse.plans.backfill.run import BackfillRun
from fleetpulse.plans.fleet import sketches
from fleetpulse.plans.fleet.counts import rebuild_stats
from fleetpulse.plans.ingest.archive import export_lines, merge_uploads
from fleetpulse.plans.ingest.loading import LOADED_MESSAGE_SCHEMA, load_valid_files
from fleetpulse.plans.store import upkeep
from fleetpulse.sinks.compaction import ROWS_PER_FILE, compact, list_superseded_dirs
from fleetpulse.sinks.outputs import archive_table
from fleetpulse.sinks.parquet import AppendTable
from fleetpulse.sinks.stats_table import StatsTable, init_stats_table
from fleetpulse.sinks.text import UNEXPORTABLE_SCHEMA
from fleetpulse.sources.archive import read_archive
from fleetpulse.sources.uploads import UploadDir
from fleetpulse.streaming.device_status import StatusTable

BACKFILL_COMMANDS = CommandGroup(
    "backfill", "Bring late messages into the statistics table."
)
STATS_COMMANDS = CommandGroup("stats", "Build, read and maintain the statistics table.")
FILE_COMMANDS = CommandGroup("files", "Move messages between text files and tables.")
DEVICE_COMMANDS = CommandGroup(
    "devices", "Keep and read the tables of who is, or was, on."
)

_BACKFILL_RUN_OPTIONS = combine_options(
    UPLOADS_OPTION, STATS_OPTION, RUN_ID_OPTION, BAD_RECORD_OPTIONS, SETTINGS_OPTIONS
)
_WORK_LIST_OPTION = path_option("--work-list", "the table of findings")
_SUMMARIES_OPTION = path_option("--summaries", "the table of hourly device sketches")


@BACKFILL_COMMANDS.command("range", PERIOD_OPTIONS, _BACKFILL_RUN_OPTIONS)
def backfill_range(spark: SparkSession, args: Namespace) -> None:
    """Add late-reporting devices to the stored window counts within a time range."""
    additive.backfill_period(_build_backfill_run(spark, args), args.period)


@BACKFILL_COMMANDS.command("preview", _BACKFILL_RUN_OPTIONS, RESULT_OPTIONS)
def backfill_preview(spark: SparkSession, args: Namespace) -> DataFrame:
    """Preview late records per timestamp alongside the stored windows that contain them."""
    return additive.preview_increments(_build_backfill_run(spark, args))


@BACKFILL_COMMANDS.command(
    "add",
    _BACKFILL_RUN_OPTIONS,
    path_option("--unmatched", "takes reports without a window"),
)
def backfill_add(spark: SparkSession, args: Namespace) -> None:
    """Add each late report to all stored windows that contain its timestamp."""
    unmatched_table = AppendTable(spark, args.unmatched, additive.REPORT_SCHEMA)
    additive.run_additive_backfill(_build_backfill_run(spark, args), unmatched_table)


@BACKFILL_COMMANDS.command("standing", _BACKFILL_RUN_OPTIONS)
def backfill_standing(spark: SparkSession, args: Namespace) -> None:
    """Add late-reporting devices to stored windows and to windows the streaming job emits later."""
    standing.add_standing(_build_backfill_run(spark, args))


@BACKFILL_COMMANDS.command(
    "unplaced", STATS_OPTION, RUN_ID_OPTION, path_option("--output", "takes the lines")
)
def backfill_unplaced(spark: SparkSession, args: Namespace) -> None:
    """Write the lines from a standing backfill that still have no matching window."""
    unmatched_table = AppendTable(spark, args.output, standing.LATE_LINE_SCHEMA)
    standing.write_unmatched_lines(
        require_stats_table(spark, args), unmatched_table, args.run_id
    )


@BACKFILL_COMMANDS.command("recount", _BACKFILL_RUN_OPTIONS, ARCHIVE_OPTION)
def backfill_recount(spark: SparkSession, args: Namespace) -> None:
    """Recompute windows with late heartbeats from both the archive and the uploaded files."""
    recount.run_recompute_backfill(
        _build_backfill_run(spark, args), read_archive(spark, args.archive)
    )


@BACKFILL_COMMANDS.command(
    "reconcile",
    PERIOD_OPTIONS,
    ARCHIVE_OPTION,
    STATS_OPTION,
    _WORK_LIST_OPTION,
    RUN_ID_OPTION,
    SETTINGS_OPTIONS,
)
def backfill_reconcile(spark: SparkSession, args: Namespace) -> None:
    """Record the windows in a time range whose stored counts do not match the archive."""
    archive_df = read_archive(spark, args.archive)
    stats_table = require_stats_table(spark, args)
    discrepancy_table = AppendTable(spark, args.work_list, recount.DISCREPANCY_SCHEMA)
    recount.reconcile(
        archive_df,
        stats_table,
        args.period,
        discrepancy_table,
        args.run_id,
        args.settings,
    )


@BACKFILL_COMMANDS.command(
    "work-list",
    ARCHIVE_OPTION,
    STATS_OPTION,
    _WORK_LIST_OPTION,
    RUN_ID_OPTION,
    SETTINGS_OPTIONS,
)
def backfill_work_list(spark: SparkSession, args: Namespace) -> None:
    """Recompute the windows flagged by the reconciliation run with the given ID."""
    discrepancy_table = AppendTable(
        spark, require_existing_path(spark, args.work_list), recount.DISCREPANCY_SCHEMA
    )
    archive_df = read_archive(spark, args.archive)
    stats_table = require_stats_table(spark, args)
    recount.recompute_listed_windows(
        discrepancy_table.read(args.run_id), archive_df, stats_table, args.settings
    )


@STATS_COMMANDS.command("rebuild", ARCHIVE_OPTION, STATS_OPTION, SETTINGS_OPTIONS)
def stats_rebuild(spark: SparkSession, args: Namespace) -> None:
    """Recompute and store the statistics for every window in the archive."""
    rebuild_stats(
        read_archive(spark, args.archive), StatsTable(spark, args.stats), args.settings
    )


@STATS_COMMANDS.command(
    "load", path_option("--snapshot", "Parquet rows, one per window"), STATS_OPTION
)
def stats_load(spark: SparkSession, args: Namespace) -> None:
    """Load a snapshot, such as an export from a previous data store, into the statistics table."""
    init_stats_table(
        spark.read.schema(schemas.STATS_SCHEMA).parquet(args.snapshot), args.stats
    )


@STATS_COMMANDS.command("scan", PERIOD_OPTIONS, STATS_OPTION, RESULT_OPTIONS)
def stats_scan(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the stored statistics within a time range."""
    return require_stats_table(spark, args).scan(args.period).orderBy("window_start")


@STATS_COMMANDS.command(
    "upsert", path_option("--updates", "Parquet rows with a write_seq"), STATS_OPTION
)
def stats_upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert a backlog of new and updated rows, keeping the latest write for each window."""
    updates_df = spark.read.schema(schemas.STATS_UPDATE_SCHEMA).parquet(args.updates)
    upkeep.apply_updates(StatsTable(spark, args.stats), updates_df)


@STATS_COMMANDS.command(
    "repair-rates",
    STATS_OPTION,
    path_option("--invalid", "takes the rows to recount"),
    RUN_ID_OPTION,
)
def stats_repair_rates(spark: SparkSession, args: Namespace) -> None:
    """Recompute truncated or missing rates and record the rows with invalid counts."""
    invalid_table = AppendTable(spark, args.invalid, schemas.STATS_SCHEMA)
    upkeep.repair_rates(require_stats_table(spark, args), invalid_table, args.run_id)


@FILE_COMMANDS.command(
    "load",
    UPLOADS_OPTION,
    path_option("--output", "takes the messages of the accepted files"),
    RUN_ID_OPTION,
    flag_option("--fail-fast", "write nothing if any file has a bad line"),
    RESULT_OPTIONS,
)
def files_load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the files that have no invalid lines and report the status of every file."""
    lines_df = UploadDir(spark, args.uploads).numbered_lines()
    output_table = AppendTable(spark, args.output, LOADED_MESSAGE_SCHEMA)
    return load_valid_files(lines_df, output_table, args.run_id, args.fail_fast)


@FILE_COMMANDS.command(
    "merge", UPLOADS_OPTION, ARCHIVE_OPTION, RUN_ID_OPTION, BAD_RECORD_OPTIONS
)
def files_merge(spark: SparkSession, args: Namespace) -> None:
    """Append uploaded messages to the archive, skipping those already present."""
    lines_df = UploadDir(spark, args.uploads).numbered_lines()
    archive = archive_table(spark, args.archive)
    merge_uploads(
        lines_df, archive, get_line_quarantine_table(spark, args), args.run_id
    )


@FILE_COMMANDS.command(
    "export",
    path_option("--messages", "the archive, or a table of late heartbeats"),
    path_option("--output", "the folder for the text files"),
    path_option("--quarantine", "takes the messages that a line cannot carry"),
    RUN_ID_OPTION,
)
def files_export(spark: SparkSession, args: Namespace) -> None:
    """Export messages as text files in the backfill input format, partitioned by event date."""
    quarantine_table = AppendTable(spark, args.quarantine, UNEXPORTABLE_SCHEMA)
    export_lines(
        read_archive(spark, args.messages), args.output, quarantine_table, args.run_id
    )


@FILE_COMMANDS.command(
    "compact",
    ARCHIVE_OPTION,
    number("--rows-per-file", "the size to aim for", default=ROWS_PER_FILE),
)
def files_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the archive's small files and print the directories that can then be deleted."""
    archive = archive_table(spark, require_existing_path(spark, args.archive))
    compact(archive, "t", rows_per_file=args.rows_per_file)
    for directory in list_superseded_dirs(archive):
        print(directory)


@DEVICE_COMMANDS.command(
    "status",
    path_option("--table", "written by 'stream status'"),
    RESULT_OPTIONS,
    SETTINGS_OPTIONS,
)
def devices_status(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show whether each device is on, faulty or off."""
    return StatusTable(spark, require_existing_path(spark, args.table)).statuses(
        args.settings
    )


@DEVICE_COMMANDS.command(
    "summarise", PERIOD_OPTIONS, ARCHIVE_OPTION, _SUMMARIES_OPTION, SETTINGS_OPTIONS
)
def devices_summarise(spark: SparkSession, args: Namespace) -> None:
    """Store a cardinality sketch of active devices for each hour that overlaps a time range."""
    archive_df = filter_by_periods(
        read_archive(spark, args.archive), [args.period.widened_to(HOUR_MS)]
    )
    sketches.write_hourly_summaries(
        archive_df, sketches.summary_table(spark, args.summaries), args.settings
    )


@DEVICE_COMMANDS.command("active", _SUMMARIES_OPTION, RESULT_OPTIONS)
def devices_active(spark: SparkSession, args: Namespace) -> DataFrame:
    """Estimate hourly, trailing-day and all-time active device counts using only the sketches."""
    summary_table = sketches.summary_table(
        spark, require_existing_path(spark, args.summaries)
    )
    return sketches.roll_up_summaries(summary_table.read()).orderBy("hour_start")


def _build_backfill_run(spark: SparkSession, args: Namespace) -> BackfillRun:
    return BackfillRun(
        args.run_id,
        UploadDir(spark, args.uploads),
        require_stats_table(spark, args),
        get_line_quarantine_table(spark, args),
        args.settings,
    )
