"""Entry points that train and apply the models on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.plans.models import anomalies, fault_risk, forecast, usage_clusters
from fleetpulse.settings import TimeRange
from fleetpulse.sources.tables import device_messages, devices, window_stats


def device_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each device to one of four daily usage clusters."""
    profiles = usage_clusters.build_usage_profiles(device_messages(spark, data_dir))
    return usage_clusters.cluster_profiles(profiles)


def fault_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = "2025-03-04 00:00:00",
    end: str = "2025-03-05 00:00:00",
) -> DataFrame:
    """Return the predicted fault risk and actual label per healthy device and slot in a period."""
    period = TimeRange.parse(start, end)
    return fault_risk.score_period(
        device_messages(spark, data_dir), devices(spark, data_dir), period
    )


def open_count_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = "2025-02-26 00:00:00",
    end: str = "2025-03-05 00:00:00",
) -> DataFrame:
    """Return the forecast and actual active device count for each minute in a period."""
    return forecast.forecast_period(
        window_stats(spark, data_dir), TimeRange.parse(start, end)
    )


def device_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each device's heartbeat timing and readings against devices of the same model."""
    return anomalies.compute_anomaly_scores(
        device_messages(spark, data_dir), devices(spark, data_dir)
    )
