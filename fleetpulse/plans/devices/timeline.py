"""Sessions, fault episodes and gaps derived from each device's time-ordered heartbeats.

A device that sends no heartbeat for longer than one window is considered off.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from fleetpulse.functions.times import difference
from fleetpulse.operators.messages import heartbeats
from fleetpulse.operators.quantiles import exact_quantiles
from fleetpulse.operators.runs import merge_runs
from fleetpulse.operators.timeline import (
    compute_heartbeat_gaps,
    build_partial_health_runs,
    pack_heartbeats,
)
from fleetpulse.runtime import materialize
from fleetpulse.settings import DEFAULTS, Settings


def compute_uptime_sessions(
    messages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each device's uptime sessions and the downtime before each session."""
    faulty_instants = when(col("state"), col("run_rows")).otherwise(0)
    partial_sessions = _pieces(messages, settings).withColumns(
        {"faulty_instants": faulty_instants, "state": lit(True)}
    )
    sessions = merge_runs(
        partial_sessions,
        settings.windows.size_ms,
        ["dev_id"],
        {"faulty_instants": F.sum},
    )
    return sessions.select(
        "dev_id",
        col("run_first").alias("start_t"),
        col("run_last").alias("last_t"),
        col("run_rows").alias("instants"),
        "faulty_instants",
        difference("run_first", "before_run").alias("off_before_ms"),
    )


def find_fault_episodes(
    messages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each run of consecutive faults and whether the device recovered or went silent."""
    outcome = when(isnull("changed_t"), "went_silent").otherwise("recovered")
    episodes = _compute_health_runs(messages, settings).filter("faulty")
    return episodes.select(
        "dev_id",
        "start_t",
        "last_t",
        "instants",
        outcome.alias("outcome"),
        col("changed_t").alias("recovered_t"),
    )


def compute_reliability(
    messages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each device's mean operating time between failures and mean time to recovery."""
    is_faulty = col("faulty")
    state_changed = isnotnull("changed_t")
    duration_ms = coalesce("changed_t", "last_t") - col("start_t")
    return (
        _compute_health_runs(messages, settings)
        .groupBy("dev_id")
        .agg(
            F.sum(when(~is_faulty, duration_ms).otherwise(0)).alias("healthy_ms"),
            F.sum(when(is_faulty, duration_ms).otherwise(0)).alias("faulty_ms"),
            count_if(~is_faulty & state_changed).alias("failures"),
            count_if(is_faulty & state_changed).alias("recoveries"),
        )
        .withColumn("mtbf_ms", try_divide("healthy_ms", "failures"))
        .withColumn("mttr_ms", try_divide("faulty_ms", "recoveries"))
    )


def compute_interval_stats(
    messages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact heartbeat gap quantiles per device and count gaps longer than one window."""
    percentiles = {"median_gap_ms": 50, "p95_gap_ms": 95, "max_gap_ms": 100}
    count_conditions = {"long_gaps": col("gap_ms") > settings.windows.size_ms}
    packed_heartbeats = materialize(pack_heartbeats(heartbeats(messages, settings)))
    summary = exact_quantiles(
        compute_heartbeat_gaps(packed_heartbeats),
        "dev_id",
        "gap_ms",
        percentiles,
        count_conditions,
    )
    return summary.select(
        "dev_id", col("total").alias("gaps"), *percentiles, *count_conditions
    )


def _pieces(messages: DataFrame, settings: Settings) -> DataFrame:
    return build_partial_health_runs(
        pack_heartbeats(heartbeats(messages, settings)), settings.windows.size_ms
    )


def _compute_health_runs(messages: DataFrame, settings: Settings) -> DataFrame:
    """Compute healthy and ``faulty`` runs; ``changed_t`` is null if the device went silent."""
    max_gap_ms = settings.windows.size_ms
    is_still_on = difference("after_run", "run_last") <= max_gap_ms
    return merge_runs(_pieces(messages, settings), max_gap_ms, ["dev_id"]).select(
        "dev_id",
        col("state").alias("faulty"),
        col("run_first").alias("start_t"),
        col("run_last").alias("last_t"),
        col("run_rows").alias("instants"),
        when(is_still_on, col("after_run")).alias("changed_t"),
    )
