"""Unsupervised anomaly detection among devices of the same model.

Each device is described by heartbeat and sensor features, named in the ``trait`` column. A
feature's deviation is a robust z-score: its distance from the peer group median in robust standard
deviations, so that outliers do not skew the baseline.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    greatest,
    lit,
    lower,
    percentile_approx,
    signum,
    sqrt,
    stddev,
    struct,
    trim,
    try_divide,
    upper,
    when,
)

from fleetpulse.functions.columns import alias_columns
from fleetpulse.functions.units import normalize_unit
from fleetpulse.operators.messages import heartbeats, filter_numeric_readings
from fleetpulse.operators.timeline import compute_heartbeat_gaps, pack_heartbeats
from fleetpulse.runtime import materialize
from fleetpulse.settings import DEFAULTS, Settings

# A feature with this many observations has weight 0.5; the weight approaches 1 with more.
HALF_WEIGHT_OBSERVATIONS = 10
# Deviations grow logarithmically above roughly this value, so no single feature dominates.
LINEAR_DEVIATIONS = 10
# Lower bound on the standard deviation, as a fraction of max(abs(median), 1).
MIN_RELATIVE_SPREAD = 0.01
# Squaring larger readings risks overflow, so their proportion is a separate feature.
EXTREME_READING = 1e100


def compute_device_features(
    messages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return ``value`` (null if unknown) and ``observations`` per device and ``trait``."""
    return _compute_heartbeat_features(messages, settings).unionByName(
        _compute_sensor_features(messages, settings)
    )


def compute_anomaly_scores(
    messages: DataFrame, devices: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score every device that sent heartbeats or readings; a typical device scores below 1.

    ``anomaly_score`` is the root mean square of the device's deviations. ``top_trait`` and the
    signed ``top_deviation`` identify the most anomalous feature. A device is compared with the
    ``peer_count`` devices of its model, including itself, so a low score is unreliable in a small
    peer group. Model names are case-insensitive, and devices with an unknown model form one group.
    """
    peer_groups = devices.select("dev_id", "model", upper(trim("model")).alias("peers"))
    features_with_peers = compute_device_features(messages, settings).join(
        peer_groups, "dev_id", "left"
    )
    features = materialize(features_with_peers.fillna("", ["peers"]))
    deviation = col("deviation")
    top_feature = F.max(
        when(deviation.isNotNull(), struct(F.abs(deviation), "trait", "deviation"))
    )
    return (
        features.join(_compute_peer_baselines(features), ["trait", "peers"])
        .withColumn("deviation", _weighted_deviation())
        .groupBy("dev_id", "model")
        .agg(
            coalesce(sqrt(avg(deviation * deviation)), lit(0.0)).alias("anomaly_score"),
            count(deviation).alias("traits"),
            F.max("peer_count").alias("peer_count"),
            top_feature["trait"].alias("top_trait"),
            top_feature["deviation"].alias("top_deviation"),
        )
    )


def _compute_heartbeat_features(messages: DataFrame, settings: Settings) -> DataFrame:
    """Compute each device's heartbeat interval and jitter while active, and its dropout rate."""
    is_dropout = col("gap_ms") > settings.windows.size_ms
    active_gap = when(~is_dropout, col("gap_ms"))
    features = {
        "heartbeat_interval": avg(active_gap),
        "heartbeat_jitter": try_divide(stddev(active_gap), avg(active_gap)),
        "heartbeat_dropouts": avg(is_dropout.cast("int")),
    }
    return (
        compute_heartbeat_gaps(pack_heartbeats(heartbeats(messages, settings)))
        .groupBy("dev_id")
        .agg(count("gap_ms").alias("observations"), *alias_columns(features))
        .unpivot(["dev_id", "observations"], list(features), "trait", "value")
    )


def _compute_sensor_features(messages: DataFrame, settings: Settings) -> DataFrame:
    """Compute the mean, standard deviation and extreme reading rate per device and metric.

    Readings without a unit are grouped separately. Case and whitespace variants of the heartbeat
    metric are excluded.
    """
    metric = lower(trim("metric"))
    is_extreme = F.abs("value") >= EXTREME_READING
    sensor = when(col("unit") != "", metric).otherwise(concat(metric, lit("_unitless")))
    normalized_value = when(~is_extreme, normalize_unit(col("value"), col("unit")))
    features = {
        "level": avg(normalized_value),
        "swing": stddev(normalized_value),
        "extremes": avg(is_extreme.cast("int")),
    }
    return (
        filter_numeric_readings(messages, settings)
        .filter(metric != settings.heartbeat_metric.lower())
        .groupBy("dev_id", sensor.alias("sensor"))
        .agg(count("*").alias("observations"), *alias_columns(features))
        .unpivot(["dev_id", "sensor", "observations"], list(features), "trait", "value")
        .withColumn("trait", concat_ws("_", "sensor", "trait"))
        .drop("sensor")
    )


def _compute_peer_baselines(features: DataFrame) -> DataFrame:
    """Compute the ``median`` and robust standard deviation per feature and peer group."""
    # The 16th to 84th percentile range spans two standard deviations of a normal distribution.
    quantiles = percentile_approx("value", [0.16, 0.5, 0.84], 1000)
    baselines = features.groupBy("trait", "peers").agg(
        quantiles[1].alias("median"),
        ((quantiles[2] - quantiles[0]) / 2).alias("spread"),
    )
    peer_counts = features.groupBy("peers").agg(
        count_distinct("dev_id").alias("peer_count")
    )
    return baselines.join(peer_counts, "peers")


def _weighted_deviation() -> Column:
    value = col("value")
    median = col("median")
    observations = col("observations")
    spread = greatest("spread", MIN_RELATIVE_SPREAD * greatest(F.abs(median), lit(1.0)))
    weight = observations / (observations + HALF_WEIGHT_OBSERVATIONS)
    magnitude = (
        asinh(F.abs(value - median) / spread / LINEAR_DEVIATIONS) * LINEAR_DEVIATIONS
    )
    return signum(value - median) * magnitude * weight
