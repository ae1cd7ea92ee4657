"""Entry points that run the sensor reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.plans.sensors import near_faults, summaries
from fleetpulse.sources.tables import device_messages


def sensor_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each sensor's readings per sliding window."""
    return summaries.summarise_sensor_windows(device_messages(spark, data_dir))


def fault_reading_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a device's sensor readings within 30 seconds of each of its faults."""
    return near_faults.summarise_readings_around_faults(
        device_messages(spark, data_dir)
    )


def readings_before_fault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest temperature and vibration readings in the ten minutes before each fault."""
    return near_faults.get_last_readings_before_faults(device_messages(spark, data_dir))
