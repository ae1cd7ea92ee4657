"""Message classification shared by all jobs: heartbeats, faults and sensor readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col

from fleetpulse.functions.numbers import parse_plain_decimal
from fleetpulse.settings import DEFAULTS, Settings


def is_heartbeat(settings: Settings = DEFAULTS) -> Column:
    """Return whether a message is a heartbeat, or null if it has no metric."""
    return col("metric") == settings.heartbeat_metric


def has_fault_value(settings: Settings = DEFAULTS) -> Column:
    """Return whether a message's value exactly matches the fault value; never null."""
    return col("v").eqNullSafe(settings.fault_value)


def filter_has_device_and_time(messages: DataFrame) -> DataFrame:
    """Return the messages with a non-null device ID and event time."""
    return messages.filter("dev_id IS NOT NULL AND t IS NOT NULL")


def with_fault_flag(messages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the ``failed`` flag to every message, regardless of its metric."""
    return messages.withColumn("failed", has_fault_value(settings))


def heartbeats(messages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the heartbeats, with ``failed`` set to true for those that report a fault."""
    return with_fault_flag(
        filter_has_device_and_time(messages).filter(is_heartbeat(settings)), settings
    )


def faults(messages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the heartbeats that report a fault."""
    return heartbeats(messages, settings).filter("failed")


def filter_numeric_readings(
    messages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the sensor messages whose value is a plain decimal, parsed into ``value``."""
    readings = filter_has_device_and_time(messages).filter(~is_heartbeat(settings))
    return readings.withColumn("value", parse_plain_decimal("v")).filter(
        "value IS NOT NULL"
    )


def aggregate_by_device_time(messages: DataFrame) -> DataFrame:
    """Aggregate to one row per ``dev_id`` and ``t``, setting ``failed`` if any message has it."""
    return messages.groupBy("dev_id", "t").agg(bool_or("failed").alias("failed"))
