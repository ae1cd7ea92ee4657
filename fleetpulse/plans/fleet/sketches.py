"""Approximate device counts from HyperLogLog sketches, whose size is independent of fleet size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    sequence,
    try_add,
    when,
    xxhash64,
)

from fleetpulse.functions.columns import ColumnOrName
from fleetpulse.functions.times import DAY_MS, HOUR_MS, WEEK_MS, floor_to
from fleetpulse.operators.messages import heartbeats
from fleetpulse.operators.presence import add_window_spans
from fleetpulse.operators.running import MergeableAggregate, with_running_totals
from fleetpulse.settings import DEFAULTS, Settings
from fleetpulse.sinks.parquet import KeyedTable, PartitionSpec

# 2**14 registers: at most 16 KB per sketch, and a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14


def estimate_device_counts(
    messages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate active and faulty devices per window, shuffling sketches instead of device rows."""
    windows = settings.windows
    span_sketches = (
        add_window_spans(_with_device_hash(heartbeats(messages, settings)), windows)
        .groupBy("first_window", "last_window")
        .agg(
            hll_sketch_agg("device", HLL_LG_CONFIG_K).alias("open"),
            hll_sketch_agg(when(col("failed"), col("device")), HLL_LG_CONFIG_K).alias(
                "fail"
            ),
        )
    )
    estimates = (
        span_sketches.withColumn(
            "window_no", explode(sequence("first_window", "last_window"))
        )
        .groupBy("window_no")
        .agg(
            _estimate_union_cardinality("open").alias("open"),
            _estimate_union_cardinality("fail").alias("fail"),
        )
    )
    return estimates.select(
        windows.start().alias("window_start"),
        windows.end().alias("window_end"),
        col("open").alias("open_estimate"),
        least("fail", "open").alias("fail_estimate"),
    )


def summary_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the summary table, which stores a heartbeat count and a device sketch per hour."""
    schema = "hour_start bigint, heartbeats bigint, devices binary"
    week_partition = PartitionSpec.by_time("week_start", "hour_start", WEEK_MS)
    return KeyedTable(spark, path, schema, "hour_start", week_partition)


def write_hourly_summaries(
    messages: DataFrame, summaries: KeyedTable, settings: Settings = DEFAULTS
) -> None:
    """Upsert a summary row for each hour that has heartbeats."""
    summaries.upsert(
        _with_device_hash(heartbeats(messages, settings))
        .groupBy(floor_to("t", HOUR_MS).alias("hour_start"))
        .agg(
            count("*").alias("heartbeats"),
            hll_sketch_agg("device", HLL_LG_CONFIG_K).alias("devices"),
        )
        .filter("hour_start IS NOT NULL")
    )


def roll_up_summaries(summaries: DataFrame, trailing_ms: int = DAY_MS) -> DataFrame:
    """Estimate hourly, trailing-window and cumulative distinct devices for each summary hour."""
    cumulative_union = MergeableAggregate("devices", hll_union_agg, _union_sketches)
    cumulative = with_running_totals(
        summaries, "hour_start", WEEK_MS, {"ever": cumulative_union}
    )
    lags = sequence(lit(0), lit(trailing_ms - 1), lit(HOUR_MS))
    trailing = (
        summaries.withColumn("lag", explode(lags))
        .groupBy(try_add("hour_start", "lag").alias("hour_start"))
        .agg(_estimate_union_cardinality("devices").alias("trailing_devices"))
    )
    return cumulative.join(trailing, "hour_start").select(
        "hour_start",
        "heartbeats",
        _size("devices").alias("hour_devices"),
        "trailing_devices",
        _size("ever").alias("total_devices"),
    )


def _with_device_hash(heartbeats_df: DataFrame) -> DataFrame:
    """Add a hash of the device ID, since a sketch would ignore an empty string ID."""
    return heartbeats_df.withColumn("device", xxhash64("dev_id"))


def _size(sketch: ColumnOrName) -> Column:
    """Estimate a sketch's cardinality from its registers only.

    The self-union is needed because an unmerged sketch's estimate also depends on insertion order.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def _estimate_union_cardinality(sketch_col: str) -> Column:
    return _size(hll_union_agg(sketch_col))


def _union_sketches(preceding: Column, own: Column) -> Column:
    """Union two sketches, skipping ``preceding`` if it is empty.

    Spark's union of zero sketches has fewer registers than ours and must not be merged in.
    """
    return when(
        hll_sketch_estimate(preceding) > 0, hll_union(preceding, own)
    ).otherwise(own)
