"""Order each device's heartbeats by event time with a single shuffle.

Heartbeats are packed per device into *buckets* of about 35 minutes. A bucket is a sorted array
with one integer per distinct timestamp: twice its offset in the bucket, plus one for a fault.
Heartbeats are deduplicated map-side, and the array length is bounded by the bucket width in
milliseconds, even when many devices share an ID.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    col,
    collect_set,
    concat,
    element_at,
    lag,
    lead,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    sort_array,
    when,
)

from fleetpulse.functions.times import difference

BUCKET_BITS = 21


def pack_heartbeats(heartbeats: DataFrame) -> DataFrame:
    """Encode the distinct timestamps per ``dev_id`` and ``bucket`` as a sorted ``codes`` array.

    A timestamp is marked as faulty if any of its heartbeats reports a fault.
    """
    failed = col("failed")
    healthy_code = (col("t").bitwiseAND(2**BUCKET_BITS - 1) * 2).cast("int")
    reported_codes = collect_set(healthy_code + failed.cast("int"))
    superseded_codes = collect_set(when(failed, healthy_code))
    return heartbeats.groupBy(
        "dev_id", shiftright("t", BUCKET_BITS).alias("bucket")
    ).agg(sort_array(array_except(reported_codes, superseded_codes)).alias("codes"))


def compute_heartbeat_gaps(packed: DataFrame) -> DataFrame:
    """Return one row per device and timestamp, with the ``gap_ms`` since the previous heartbeat.

    The gap is null for a device's first heartbeat. ``packed`` is read twice.
    """
    intra_bucket_gaps = (
        _pair_with_previous(packed)
        .filter("gap_ms IS NOT NULL")
        .select("dev_id", "gap_ms")
    )
    bucket_bounds = packed.select(
        "dev_id",
        _decode_timestamp(element_at("codes", 1)).alias("first_t"),
        _decode_timestamp(element_at("codes", -1)).alias("last_t"),
    )
    previous_t = lag("last_t").over(Window.partitionBy("dev_id").orderBy("first_t"))
    return intra_bucket_gaps.union(
        bucket_bounds.select("dev_id", difference("first_t", previous_t))
    )


def build_partial_health_runs(packed: DataFrame, max_gap_ms: int) -> DataFrame:
    """Build the partial runs for ``merge_runs``, with ``state`` set to true for faulty runs.

    A partial run ends at a health state change, a gap above ``max_gap_ms``, or a bucket boundary.
    """
    continues_run = (col("gap_ms") <= max_gap_ms) & (
        col("failed") == col("previous_failed")
    )
    run_boundaries = _pair_with_previous(packed).filter(~continues_run.eqNullSafe(True))
    bucket_window = Window.partitionBy("dev_id", "bucket").orderBy("position")
    return run_boundaries.select(
        "dev_id",
        "bucket",
        col("failed").alias("state"),
        col("t").alias("run_first"),
        lead("previous_t").over(bucket_window).alias("run_last"),
        (lead("position").over(bucket_window) - col("position")).alias("run_rows"),
    ).filter("run_first IS NOT NULL")


def _pair_with_previous(packed: DataFrame) -> DataFrame:
    """Pair each timestamp with the previous one. One side is null at each end of a bucket."""
    lagged_codes = concat(array(lit(None).cast("int")), "codes").alias("previous")
    pairs = posexplode(arrays_zip("codes", lagged_codes)).alias("position", "step")
    code = col("step.codes")
    previous_code = col("step.previous")
    return packed.select("dev_id", "bucket", pairs).select(
        "dev_id",
        "bucket",
        "position",
        _decode_timestamp(code).alias("t"),
        _decode_timestamp(previous_code).alias("previous_t"),
        (shiftright(code, 1) - shiftright(previous_code, 1))
        .cast("bigint")
        .alias("gap_ms"),
        (code % 2 == 1).alias("failed"),
        (previous_code % 2 == 1).alias("previous_failed"),
    )


def _decode_timestamp(code: Column) -> Column:
    return shiftleft("bucket", BUCKET_BITS) + shiftright(code, 1)
