"""Entry points for running backfills against a data directory.

The data directory is never modified. Jobs that write use their own copy of the stored statistics
in a new work directory, and read the recorded late lines from text files staged there.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetpulse.operators.decode import get_valid_messages, decode_lines
from fleetpulse.plans.backfill import additive, planning, recount
from fleetpulse.plans.backfill.run import RUN_ID, BackfillRun, create_run_on_copy
from fleetpulse.runtime import WorkDir
from fleetpulse.settings import TimeRange
from fleetpulse.sinks.outputs import line_quarantine
from fleetpulse.sinks.parquet import AppendTable
from fleetpulse.sinks.stats_table import StatsTable, init_stats_table
from fleetpulse.sources import tables
from fleetpulse.sources.uploads import write_bundles


def device_instant_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate late messages into one fault flag per device and timestamp."""
    return additive.build_device_reports(_read_late_messages(spark, data_dir))


def backfill_increment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late lines per timestamp and join them to the stored windows that contain them."""
    work_dir = WorkDir(spark)
    uploads = write_bundles(tables.late_lines(spark, data_dir), work_dir / "uploads")
    quarantine = line_quarantine(spark, work_dir / "quarantine")
    run = BackfillRun(RUN_ID, uploads, _get_stats_snapshot(spark, data_dir), quarantine)
    return additive.preview_increments(run)


def backfill_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an additive backfill and return the full statistics table with per-row increments."""
    work_dir = WorkDir(spark)
    run = create_run_on_copy(spark, data_dir, work_dir)
    unmatched_sink = AppendTable(spark, work_dir / "unmatched", additive.REPORT_SCHEMA)
    increments = additive.run_additive_backfill(run, unmatched_sink).select(
        "window_start", *additive.INCREMENT_COLUMNS
    )
    return (
        run.stats.rows()
        .join(increments, "window_start", "left")
        .fillna(0, additive.INCREMENT_COLUMNS)
    )


def backfill_range(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = "2025-03-04 02:00:00",
    end: str = "2025-03-04 12:00:00",
) -> DataFrame:
    """Add late device counts to the stored windows in a time range and return those windows."""
    period = TimeRange.parse(start, end)
    return additive.backfill_period(
        create_run_on_copy(spark, data_dir, WorkDir(spark)), period
    )


def backfill_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the windows with late heartbeats and return the full statistics table."""
    run = create_run_on_copy(spark, data_dir, WorkDir(spark))
    recomputed = recount.run_recompute_backfill(
        run, tables.device_messages(spark, data_dir)
    )
    return _with_recomputed_flag(run.stats, recomputed)


def backfill_reconcile(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = "2025-03-02 23:00:00",
    end: str = "2025-03-04 23:58:00",
) -> DataFrame:
    """Return the windows in a period whose stored counts do not match the archive."""
    period = TimeRange.parse(start, end)
    discrepancy_table = AppendTable(
        spark, WorkDir(spark) / "work_list", recount.DISCREPANCY_SCHEMA
    )
    archive = tables.device_messages(spark, data_dir)
    recount.reconcile(
        archive, _get_stats_snapshot(spark, data_dir), period, discrepancy_table, RUN_ID
    )
    return discrepancy_table.read()


def backfill_work_list(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = "2025-03-02 23:00:00",
    end: str = "2025-03-04 23:58:00",
) -> DataFrame:
    """Reconcile a period, recompute mismatched windows and return the full statistics table."""
    discrepancies = backfill_reconcile(spark, data_dir, start=start, end=end)
    stats = init_stats_table(
        tables.window_stats(spark, data_dir), WorkDir(spark) / "stats"
    )
    recomputed = recount.recompute_listed_windows(
        discrepancies, tables.device_messages(spark, data_dir), stats
    )
    return _with_recomputed_flag(stats, recomputed)


def backfill_plan_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time ranges to backfill for the pending late files."""
    stored_stats = tables.window_stats(spark, data_dir)
    return planning.plan_backfill_ranges(
        _read_late_messages(spark, data_dir), stored_stats
    )


def backfill_request_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate queued backfill requests and count the windows and late messages each covers."""
    return planning.validate_requests(
        tables.backfill_requests(spark, data_dir),
        tables.window_stats(spark, data_dir),
        _read_late_messages(spark, data_dir),
    )


def backfill_overcount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much an additive backfill would overcount each window."""
    archive = tables.device_messages(spark, data_dir)
    return planning.audit_overcounts(_read_late_messages(spark, data_dir), archive)


def _read_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_messages(decode_lines(tables.late_lines(spark, data_dir)))


def _get_stats_snapshot(spark: SparkSession, data_dir: str) -> StatsTable:
    return StatsTable(spark, tables.get_table_path(data_dir, "window_stats"))


def _with_recomputed_flag(stats: StatsTable, recomputed: DataFrame) -> DataFrame:
    flags = recomputed.select("window_start", lit(True).alias("recomputed"))
    return (
        stats.rows().join(flags, "window_start", "left").fillna(False, ["recomputed"])
    )
