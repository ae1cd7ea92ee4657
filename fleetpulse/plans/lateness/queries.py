"""Entry points that run the lateness reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.plans.lateness import clocks, replay, topic
from fleetpulse.sources.tables import device_messages, topic_messages

CANDIDATE_BOUNDS_MS = (0, 1_000, 10_000, 30_000, 60_000, 300_000, 3_600_000)


def late_records_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived heartbeats that the streaming job would drop from at least one window."""
    return replay.late_heartbeats(device_messages(spark, data_dir))


def window_late_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each window's on-time counts with its complete counts."""
    return replay.compute_loss_per_window(device_messages(spark, data_dir))


def lateness_bound_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the heartbeats dropped under lateness bounds from zero to one hour."""
    return replay.compare_lateness_bounds(
        device_messages(spark, data_dir), CANDIDATE_BOUNDS_MS
    )


def late_records_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heartbeats that are late under the minimum watermark across topic partitions."""
    return topic.find_late_by_slowest_partition(
        topic_messages(spark, data_dir).records()
    )


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's volume, invalid payload count and watermark progress per minute."""
    return topic.compute_progress_per_minute(topic_messages(spark, data_dir).records())


def device_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each device's clock runs ahead or behind."""
    return clocks.compute_clock_skew(device_messages(spark, data_dir))


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and tail message delay per hour."""
    return clocks.compute_delay_quantiles(device_messages(spark, data_dir))
