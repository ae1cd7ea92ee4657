"""Active and faulty device counts per sliding window and per calendar period."""

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    sequence,
    struct,
    try_divide,
    try_multiply,
    when,
)

from fleetpulse.functions.bits import highest_bit, lowest_bit
from fleetpulse.functions.numbers import floor_div
from fleetpulse.functions.times import DAY_MS, HOUR_MS, floor_to
from fleetpulse.operators import presence
from fleetpulse.operators.messages import heartbeats
from fleetpulse.operators.presence import WINDOWS_PER_BLOCK
from fleetpulse.operators.running import preceding_rows_frame
from fleetpulse.operators.statistics import compute_fleet_stats, with_rates
from fleetpulse.runtime import get_shuffle_partitions
from fleetpulse.settings import DEFAULTS, Settings, Windows
from fleetpulse.sinks.stats_table import StatsTable


def rebuild_stats(
    messages: DataFrame, stats_table: StatsTable, settings: Settings = DEFAULTS
) -> None:
    """Recompute the statistics for every window in an archive and upsert them."""
    stats_table.upsert(compute_fleet_stats(heartbeats(messages, settings), settings))


def compute_device_window_status(
    messages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per window and active device, with ``failed`` set if it reported a fault."""
    windows = settings.windows
    masks = presence.compute_device_presence(heartbeats(messages, settings), windows)
    return presence.unpack_masks(masks, ["open", "fail"], keep=["dev_id"]).select(
        "dev_id",
        windows.start().alias("window_start"),
        windows.end().alias("window_end"),
        (col("fail") == 1).alias("failed"),
    )


def compute_multi_window_stats(
    messages: DataFrame, shapes: Sequence[Windows], settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute counts and rates for several window shapes (size and slide) in a single pass.

    Heartbeats are pre-aggregated into time *slices* whose length divides every size and slide.
    """
    slice_ms = gcd(
        *(length for shape in shapes for length in (shape.size_ms, shape.slide_ms))
    )
    heartbeats_df = heartbeats(messages, settings)
    slices = presence.compute_device_presence(
        heartbeats_df, Windows(slice_ms, slice_ms), with_bounds=False
    )
    # Repartition by device while the masks are still compact, to avoid shuffling them per shape.
    slices = slices.repartition(get_shuffle_partitions(messages.sparkSession), "dev_id")

    shape_keys = ["size_ms", "slide_ms"]
    spans = presence.explode_blocks(_compute_spans_per_shape(slices, slice_ms, shapes))
    masks = presence.merge_masks(
        spans, presence.build_heartbeat_masks(), keys=["dev_id", *shape_keys]
    )
    counts = presence.count_devices(masks, by=shape_keys).select(
        *shape_keys,
        try_multiply("window_no", "slide_ms").alias("window_start"),
        "open_count",
        "fail_count",
        lit(settings.fleet_size).alias("device_amount"),
    )
    without_overflow = counts.filter("window_start IS NOT NULL")
    return with_rates(without_overflow, settings.whole_rates).drop("device_amount")


def _compute_spans_per_shape(
    slices: DataFrame, slice_ms: int, shapes: Sequence[Windows]
) -> DataFrame:
    """Compute, for each shape, the window spans in which a device is active or ``failed``.

    Slices within one window length of each other cover a contiguous span of windows. Each mask is
    therefore split into chunks of that length, and only a chunk's first and last slices are used.
    """
    size, slide = col("size_ms"), col("slide_ms")
    shape_structs = array(
        *(struct(lit(shape.size_ms), lit(shape.slide_ms)) for shape in shapes)
    )
    block_start = col("block") * WINDOWS_PER_BLOCK
    slices_per_chunk = floor_div(size, slice_ms)
    chunk_starts = sequence(
        block_start, block_start + (WINDOWS_PER_BLOCK - 1), slices_per_chunk
    )
    chunk_mask = presence.mask_between(
        "chunk_start", col("chunk_start") + slices_per_chunk
    )
    chunks = (
        slices.unpivot(["dev_id", "block"], ["open", "fail"], "kind", "mask")
        .filter("mask != 0")
        .select(
            "*",
            inline(
                shape_structs.cast("array<struct<size_ms bigint, slide_ms bigint>>")
            ),
        )
        .withColumn("chunk_start", explode(chunk_starts))
        .withColumn("chunk", col("mask").bitwiseAND(chunk_mask))
        .filter("chunk != 0")
    )
    first_slice, last_slice = (
        block_start + find_bit(col("chunk")) for find_bit in (lowest_bit, highest_bit)
    )
    slices_per_slide = floor_div(slide, slice_ms)
    return chunks.select(
        "dev_id",
        size,
        slide,
        (col("kind") == "fail").alias("failed"),
        (floor_div(first_slice - slices_per_chunk, slices_per_slide) + 1).alias(
            "first_window"
        ),
        floor_div(last_slice, slices_per_slide).alias("last_window"),
    )


def compute_calendar_rollup(
    messages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count devices, heartbeats and faults per hour, per day and over the full history.

    A device is counted only in its first active hour of each period. This turns every distinct
    count into a sum over device-hours, so a single aggregation covers all three grains.
    """
    device_hours = (
        heartbeats(messages, settings)
        .groupBy("dev_id", floor_to("t", HOUR_MS).alias("hour"))
        .agg(count("*").alias("heartbeats"), count_if("failed").alias("faults"))
    )
    has_fault = col("faults") > 0
    preceding_hours = preceding_rows_frame(Window.partitionBy("dev_id").orderBy("hour"))
    passthrough_cols = ["heartbeats", "faults", "on_before", "faulty_before"]
    periods = device_hours.withColumns(
        {
            "on_before": F.max("hour").over(preceding_hours),
            "faulty_before": F.max(when(has_fault, col("hour"))).over(preceding_hours),
            "day": floor_to("hour", DAY_MS),
            "all": lit(None).cast("bigint"),
        }
    ).unpivot(passthrough_cols, ["hour", "day", "all"], "grain", "period_start")

    def is_first_in_period(previous_hour_col: str) -> Column:
        return isnull(previous_hour_col) | (
            col(previous_hour_col) < col("period_start")
        )

    open_count = count_if(is_first_in_period("on_before"))
    fail_count = count_if(has_fault & is_first_in_period("faulty_before"))
    return periods.groupBy("grain", "period_start").agg(
        open_count.alias("open_count"),
        fail_count.alias("fail_count"),
        try_divide(fail_count, open_count).alias("fail_rate"),
        F.sum("heartbeats").alias("heartbeats"),
        F.sum("faults").alias("faults"),
        count_if(isnull("on_before")).alias("new_devices"),
    )
