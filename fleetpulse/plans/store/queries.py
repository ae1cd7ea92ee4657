"""Entry points for statistics table maintenance on a data directory. Write jobs use a copy."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse import schemas
from fleetpulse.plans.store import reports, upkeep
from fleetpulse.runtime import WorkDir
from fleetpulse.settings import TimeRange
from fleetpulse.sinks.parquet import AppendTable
from fleetpulse.sinks.stats_table import StatsTable, init_stats_table
from fleetpulse.sources import tables


def stats_range_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = "2025-02-20 06:30:30",
    end: str = "2025-02-27 18:00:00",
) -> DataFrame:
    """Return the stored rows between two timestamps. Raise an error if either cannot be parsed."""
    stats_table = StatsTable(spark, tables.get_table_path(data_dir, "window_stats"))
    return stats_table.scan(TimeRange.parse(start, end)).select(
        "window_start",
        "open_rate",
        "fail_rate",
        "open_count",
        "fail_count",
        "device_amount",
    )


def stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending updates and return the statistics table with each row's ``action``."""
    stats_table = init_stats_table(
        tables.window_stats(spark, data_dir), WorkDir(spark) / "stats"
    )
    changes = upkeep.apply_updates(stats_table, tables.stats_updates(spark, data_dir))
    actions = changes.select("window_start", "action")
    return (
        stats_table.rows("write_seq")
        .join(actions, "window_start", "left")
        .fillna("kept", ["action"])
    )


def stats_table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored rates, repair them where possible, and return all rows."""
    work_dir = WorkDir(spark)
    stats_table = init_stats_table(
        tables.window_stats(spark, data_dir), work_dir / "stats"
    )
    return upkeep.repair_rates(
        stats_table,
        AppendTable(spark, work_dir / "invalid", schemas.STATS_SCHEMA),
        "repair",
    )


def stats_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored statistics to one row per day."""
    return reports.build_daily_summary(tables.window_stats(spark, data_dir))


def stats_gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in the stored statistics and whether they can be backfilled from the archive."""
    archive = tables.device_messages(spark, data_dir)
    return reports.find_gap_ranges(tables.window_stats(spark, data_dir), archive)
