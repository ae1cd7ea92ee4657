"""What a device's sensors said close to its faults.

An id that many units share has thousands of faults and readings within any minute. Neither job
here pairs them up: both sort readings and faults together within short bins of time and take
running aggregates, so their work is linear in the rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    desc,
    explode,
    isnotnull,
    last,
    lit,
    sequence,
    when,
)

from fleetpulse.functions.numbers import floor_div
from fleetpulse.functions.times import MINUTE_MS, SECOND_MS, saturating_add
from fleetpulse.operators.messages import faults, filter_numeric_readings
from fleetpulse.operators.pruning import prefilter_by_keys
from fleetpulse.runtime import materialize, materialize_as_table
from fleetpulse.settings import DEFAULTS, Settings

_SUMMARY_AGGREGATES = {"readings": F.sum, "min_value": F.min, "max_value": F.max}

# A bin is this many look-backs long, so about a sixth of the readings are copied to the next.
LOOKBACKS_PER_BIN = 6


def summarise_readings_around_faults(
    messages: DataFrame, reach_ms: int = 30 * SECOND_MS, settings: Settings = DEFAULTS
) -> DataFrame:
    """Per fault and metric, the count and extremes of the readings at most ``reach_ms`` away.

    Bins are as long as a fault's interval, so each interval is the tail of one bin and the head
    of the next. A fault without readings keeps one row with a null metric.
    """
    width = 2 * reach_ms + 1
    moments = materialize(faults(messages, settings).select("dev_id", "t").distinct())
    ends = _get_interval_endpoints(moments, reach_ms, width)
    binned = filter_numeric_readings(messages, settings).withColumn(
        "bin", floor_div("t", width)
    )
    measured = materialize_as_table(
        prefilter_by_keys(binned, ends, ["dev_id", "bin"])
        .groupBy("dev_id", "bin", "metric", col("t").alias("at"))
        .agg(
            count("*").alias("readings"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    series = ["dev_id", "bin", "metric"]
    probes = ends.join(measured.select(*series).distinct(), ["dev_id", "bin"])
    found = _aggregate_intervals(
        measured.unionByName(probes, allowMissingColumns=True), series
    )
    return moments.join(found, ["dev_id", "t"], "left").fillna(0, ["readings"])


def _get_interval_endpoints(moments: DataFrame, reach_ms: int, width: int) -> DataFrame:
    """The time ``at`` which each fault's interval starts, and ends if that is in another bin."""
    start = saturating_add("t", -reach_ms)
    end = saturating_add("t", reach_ms)
    return (
        moments.withColumn("is_start", explode(lit([True, False])))
        .withColumn("at", when(col("is_start"), start).otherwise(end))
        .withColumn("bin", floor_div("at", width))
        .filter(col("is_start") | (col("bin") > floor_div(start, width)))
    )


def _aggregate_intervals(
    readings_and_ends: DataFrame, series: Sequence[str]
) -> DataFrame:
    """Total each bin's tail after a start and its head up to an end, then add up the two."""
    head = Window.partitionBy(*series).orderBy("at")
    tail = Window.partitionBy(*series).orderBy(desc("at"))
    halves = {
        name: when(col("is_start"), total(name).over(tail)).otherwise(
            total(name).over(head)
        )
        for name, total in _SUMMARY_AGGREGATES.items()
    }
    return (
        readings_and_ends.withColumns(halves)
        .filter("is_start IS NOT NULL AND readings > 0")
        .groupBy("dev_id", "t", "metric")
        .agg(*(total(name).alias(name) for name, total in _SUMMARY_AGGREGATES.items()))
    )


def get_last_readings_before_faults(
    messages: DataFrame,
    metrics: Sequence[str] = ("temp", "vibration"),
    lookback_ms: int = 10 * MINUTE_MS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Per fault, the time and value of each metric's latest reading within ``lookback_ms``.

    Readings near the end of a bin are copied into the next, so no bin needs another's rows.
    Of several readings at one instant the greatest counts.
    """
    moments = materialize(
        faults(messages, settings).select("dev_id", "t", "failed").distinct()
    )
    relevant = filter_numeric_readings(messages, settings).filter(
        col("metric").isin(*metrics)
    )
    timeline = (
        _prefilter_by_lookback(relevant, moments, lookback_ms)
        .unionByName(moments, allowMissingColumns=True)
        .groupBy("dev_id", "t")
        .agg(
            bool_or("failed").alias("failed"),
            *(F.max(when(col("metric") == m, col("value"))).alias(m) for m in metrics),
        )
    )
    width = LOOKBACKS_PER_BIN * max(lookback_ms, 1)
    own_bin = floor_div("t", width)
    last_bin = floor_div(saturating_add("t", lookback_ms), width)
    so_far = Window.partitionBy("dev_id", "bin").orderBy("t")
    latest = {}
    for metric in metrics:
        seen_at = F.max(when(isnotnull(metric), col("t"))).over(so_far)
        is_recent = seen_at >= saturating_add("t", -lookback_ms)
        latest[f"{metric}_t"] = when(is_recent, seen_at)
        latest[f"{metric}_value"] = when(
            is_recent, last(metric, ignorenulls=True).over(so_far)
        )
    return (
        timeline.withColumn("bin", explode(sequence(own_bin, last_bin)))
        .withColumns(latest)
        .filter(col("failed") & (col("bin") == own_bin))
        .select("dev_id", "t", *latest)
    )


def _prefilter_by_lookback(
    rows: DataFrame, moments: DataFrame, lookback_ms: int
) -> DataFrame:
    """All rows within ``lookback_ms`` before a moment of their device, and some others nearby."""
    stretch = floor_div("t", max(lookback_ms, 1))
    wanted = moments.select(
        "dev_id", explode(array(stretch - 1, stretch)).alias("stretch")
    )
    return prefilter_by_keys(
        rows.withColumn("stretch", stretch), wanted, ["dev_id", "stretch"]
    )
