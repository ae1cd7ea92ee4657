"""Entry points that run the fleet reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from fleetpulse.operators.messages import heartbeats
from fleetpulse.operators.statistics import compute_fleet_stats
from fleetpulse.plans.fleet import changes, counts, register, sketches
from fleetpulse.runtime import WorkDir
from fleetpulse.settings import DEFAULTS, Settings, TimeRange, Windows
from fleetpulse.sinks.stats_table import StatsTable
from fleetpulse.sources.tables import device_messages, devices

DASHBOARD_WINDOWS = (
    Windows(MINUTE_MS, MINUTE_MS),
    Windows(15 * MINUTE_MS, 5 * MINUTE_MS),
    Windows(HOUR_MS, MINUTE_MS),
    Windows(3 * HOUR_MS, HOUR_MS),
    Windows(DAY_MS, HOUR_MS),
)


def fleet_stats_batch(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a statistics table from the whole archive and return its rows."""
    stats_table = StatsTable(spark, WorkDir(spark) / "stats")
    counts.rebuild_stats(device_messages(spark, data_dir), stats_table, settings)
    return stats_table.rows()


def fleet_stats_whole_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fleet statistics with rates truncated to integers, for comparison with legacy data."""
    return compute_fleet_stats(
        heartbeats(device_messages(spark, data_dir)), Settings(whole_rates=True)
    )


def device_window_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active devices in each window with their fault status."""
    return counts.compute_device_window_status(device_messages(spark, data_dir))


def fleet_stats_multi_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fleet statistics for five window shapes, sized from one minute to one day."""
    return counts.compute_multi_window_stats(
        device_messages(spark, data_dir), DASHBOARD_WINDOWS
    )


def fleet_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active, faulty and new device counts per hour, per day and overall."""
    return counts.compute_calendar_rollup(device_messages(spark, data_dir))


def fleet_window_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a breakdown of device churn between consecutive windows."""
    return changes.compute_window_churn(device_messages(spark, data_dir))


def fail_rate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of three or more windows with at least 25% of active devices faulty."""
    return changes.detect_incidents(device_messages(spark, data_dir))


def fleet_stats_registered(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = "2025-03-03 00:00:00",
    end: str = "2025-03-05 01:00:00",
) -> DataFrame:
    """Return a gap-filled time series of rates based on the devices actually in service."""
    period = TimeRange.parse(start, end)
    return register.compute_in_service_stats(
        device_messages(spark, data_dir), devices(spark, data_dir), period
    )


def site_fleet_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fleet statistics per site."""
    return register.compute_site_stats(
        device_messages(spark, data_dir), devices(spark, data_dir)
    )


def model_fault_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fault rates per model and firmware, weighted by active time."""
    return register.compute_fault_rates_by_model(
        device_messages(spark, data_dir), devices(spark, data_dir)
    )


def registry_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag devices that are silent, unregistered or active outside their service period."""
    return register.reconcile_device_registry(
        device_messages(spark, data_dir), devices(spark, data_dir)
    )


def fleet_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate device counts per window."""
    return sketches.estimate_device_counts(device_messages(spark, data_dir))


def active_devices_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly device sketches, then roll them up into estimates for longer periods."""
    summaries = sketches.summary_table(spark, WorkDir(spark) / "summaries")
    sketches.write_hourly_summaries(device_messages(spark, data_dir), summaries)
    return sketches.roll_up_summaries(summaries.read())
