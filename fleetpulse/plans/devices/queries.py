"""Entry points for running per-device reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.plans.devices import cofault, daily, timeline
from fleetpulse.sources.tables import device_messages, devices


def device_uptime_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uptime sessions of each device."""
    return timeline.compute_uptime_sessions(device_messages(spark, data_dir))


def device_fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each device's consecutive faults into episodes and report their outcomes."""
    return timeline.find_fault_episodes(device_messages(spark, data_dir))


def device_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's mean time between failures (MTBF) and mean time to recovery (MTTR)."""
    return timeline.compute_reliability(device_messages(spark, data_dir))


def heartbeat_interval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's heartbeat interval statistics and count of gaps longer than a window."""
    return timeline.compute_interval_stats(device_messages(spark, data_dir))


def device_daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each day that each device was on, and on without a fault."""
    return daily.compute_daily_availability(device_messages(spark, data_dir))


def top_faulty_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five devices with the most fault minutes per site and day."""
    return daily.rank_faulty_devices(
        device_messages(spark, data_dir), devices(spark, data_dir)
    )


def cofault_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices at the same site that repeatedly become faulty in the same minute."""
    return cofault.find_cofault_groups(
        device_messages(spark, data_dir), devices(spark, data_dir)
    )
