"""Predict the probability that a healthy device reports a fault within the next ten minutes.

A sample is a device and a five-minute slot in which it sent heartbeats but no fault. Features use
only that slot and earlier ones, and mainly measure how far sensor readings have risen above the
device's own baseline. The label is whether a fault occurs in the next two slots.
"""

import warnings

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    log1p,
    try_divide,
    try_multiply,
    upper,
    when,
)

from fleetpulse.functions.columns import alias_columns
from fleetpulse.functions.numbers import clamp, floor_div, parse_plain_decimal
from fleetpulse.functions.times import MINUTE_MS
from fleetpulse.functions.units import normalize_unit
from fleetpulse.operators.messages import (
    filter_has_device_and_time,
    has_fault_value,
    is_heartbeat,
)
from fleetpulse.operators.running import preceding_rows_frame
from fleetpulse.runtime import broadcast_if_small, materialize, materialize_as_table
from fleetpulse.settings import DEFAULTS, Settings, TimeRange

SLOT_MS = 5 * MINUTE_MS
SLOTS_AHEAD = 2
RECENT_SLOTS = 2
# Fault rates are smoothed with a prior of this many healthy slots.
PRIOR_SLOTS = 10
SENSORS = ("temp", "vibration", "current")

FEATURES = (
    "log_heartbeats",
    "past_fault_share",
    "recent_fault",
    *(f"{sensor}_{kind}" for sensor in SENSORS for kind in ("rise", "step")),
)


def build_labeled_samples(
    messages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build samples with their ``label`` and ``FEATURES``, at most 288 per device per day."""
    value = normalize_unit(parse_plain_decimal("v"), col("unit"))
    slot_stats = (
        filter_has_device_and_time(messages)
        .groupBy("dev_id", floor_div("t", SLOT_MS).alias("slot"))
        .agg(
            count_if(is_heartbeat(settings)).alias("heartbeats"),
            (count_if(is_heartbeat(settings) & has_fault_value(settings)) > 0).alias(
                "faulty"
            ),
            *(
                avg(when(col("metric") == sensor, value)).alias(sensor)
                for sensor in SENSORS
            ),
        )
    )
    device_window = Window.partitionBy("dev_id").orderBy("slot")
    label = count_if("faulty").over(device_window.rangeBetween(1, SLOTS_AHEAD)) > 0
    slot_start = try_multiply("slot", lit(SLOT_MS))
    return (
        slot_stats.select(
            "*",
            label.alias("label"),
            *alias_columns(_build_feature_columns(device_window)),
        )
        .filter("heartbeats > 0 AND NOT faulty")
        .select("dev_id", slot_start.alias("slot_start"), "label", *FEATURES)
    )


def _build_feature_columns(device_window: WindowSpec) -> dict[str, Column]:
    history_frame = preceding_rows_frame(device_window)
    recent_frame = device_window.rangeBetween(-RECENT_SLOTS, -1)
    faulty_slots = count_if("faulty")
    features = {
        "log_heartbeats": log1p("heartbeats"),
        "past_fault_share": faulty_slots.over(history_frame)
        / (count("*").over(history_frame) + PRIOR_SLOTS),
        "recent_fault": (faulty_slots.over(recent_frame) > 0).cast("double"),
    }
    for sensor in SENSORS:
        value = col(sensor)
        baseline = avg(sensor).over(history_frame)
        recent_avg = avg(sensor).over(recent_frame)
        deltas = {
            "rise": coalesce(value, recent_avg) - baseline,
            "step": value - recent_avg,
        }
        for kind, delta in deltas.items():
            features[f"{sensor}_{kind}"] = clamp(try_divide(delta, F.abs(baseline)), 1)
    return features


def score_period(
    messages: DataFrame,
    devices: DataFrame,
    period: TimeRange,
    settings: Settings = DEFAULTS,
    max_iterations: int = 100,
) -> DataFrame:
    """Predict ``risk`` for each sample in a period with a logistic regression fit on earlier data.

    Training uses only samples whose label was final before the period. If they do not include both
    classes, no model is fitted and every sample gets the smoothed training fault rate. A warning
    is issued if training reaches ``max_iterations``.
    """
    label_span_ms = (1 + SLOTS_AHEAD) * SLOT_MS
    relevant_messages = messages.filter(col("t") < period.end_ms + label_span_ms)
    model_firmware = devices.select(
        "dev_id", concat_ws("/", upper("model"), "firmware").alias("make")
    )
    samples = materialize_as_table(
        build_labeled_samples(relevant_messages, settings)
        .join(model_firmware, "dev_id", "left")
        .fillna("", ["make"])
    )
    is_training = col("slot_start") <= period.start_ms - label_span_ms
    features_df = _with_model_firmware_fault_rate(samples, is_training).withColumn(
        "features", array_to_vector(array(*FEATURES, "make_share"))
    )
    training_df = features_df.filter(is_training)
    scoring_df = features_df.filter(period.holds("slot_start"))

    positive_count, total_count = training_df.select(
        count_if("label"), count("*")
    ).first()
    if 0 < positive_count < total_count:
        estimator = LogisticRegression(regParam=0.01, maxIter=max_iterations, tol=1e-4)
        model = estimator.fit(
            training_df.select("features", col("label").cast("double"))
        )
        if model.summary.totalIterations >= max_iterations:
            warnings.warn(
                f"the fit has not converged in {max_iterations} iterations",
                stacklevel=2,
            )
        predictions = model.transform(scoring_df).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    else:
        predictions = scoring_df.withColumn(
            "risk", lit((positive_count + 1) / (total_count + 2))
        )
    return predictions.select("dev_id", "slot_start", "label", "risk")


def _with_model_firmware_fault_rate(
    samples: DataFrame, is_training: Column
) -> DataFrame:
    """Target-encode each model and firmware pair with its smoothed training fault rate."""
    fault_rate = count_if(is_training & col("label")) / (
        count_if(is_training) + PRIOR_SLOTS
    )
    rates_df = materialize(samples.groupBy("make").agg(fault_rate.alias("make_share")))
    return samples.join(broadcast_if_small(rates_df), "make")
