"""Replay of the archive in arrival order to simulate the streaming job's late data handling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    col,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
    zeroifnull,
)

from fleetpulse.functions.numbers import floor_div
from fleetpulse.operators import presence
from fleetpulse.operators.messages import filter_has_device_and_time, heartbeats
from fleetpulse.operators.watermark import (
    ArrivalClock,
    first_open_window,
    with_coarse_clock,
)
from fleetpulse.runtime import fits_broadcast
from fleetpulse.settings import DEFAULTS, Settings


def late_heartbeats(messages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the heartbeats that missed at least one window, with the watermark at their arrival.

    ``late`` is true for those that missed all of their windows. If the exact clock has too many
    steps to broadcast, the coarse clock pre-filters the heartbeats so that only those that missed
    a window are shuffled.
    """
    clock, windows = ArrivalClock(), settings.windows
    clock_steps = clock.stored_steps(filter_has_device_and_time(messages))
    if fits_broadcast(clock_steps):
        spans_with_clock = clock.with_clock(
            _get_heartbeat_spans(messages, settings), broadcast(clock_steps)
        )
    else:
        spans = _with_first_open_windows(
            messages, settings, {"first_open": settings.lateness_ms}
        )
        spans_with_clock = clock.with_clock(
            spans.filter("first_window < first_open"), clock_steps
        )
    return (
        spans_with_clock.withColumn("watermark", col("clock") - settings.lateness_ms)
        .withColumn("first_open", first_open_window(windows))
        .filter("first_window < first_open")
        .withColumn("windows_missed", size(_missed_windows()))
        .withColumn("late", col("last_window") < col("first_open"))
        .select(
            "dev_id",
            "s_id",
            "v",
            "t",
            "arrived_ms",
            "watermark",
            "windows_missed",
            "late",
        )
    )


def compute_loss_per_window(
    messages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each window's device counts from all heartbeats and from on-time heartbeats only."""
    spans = _with_first_open_windows(
        messages, settings, {"first_open": settings.lateness_ms}
    )
    spans = spans.filter(presence.has_valid_bounds(settings.windows))
    bits = col("bits")
    failed = col("failed")
    on_time_bits = _on_time_mask("first_open")
    mask_exprs = {
        "open_count": bits,
        "fail_count": when(failed, bits),
        "on_time_open": on_time_bits,
        "on_time_fail": when(failed, on_time_bits),
    }
    masks = presence.merge_masks(presence.explode_blocks(spans), mask_exprs)
    counts = presence.count_per_window(masks, {name: name for name in mask_exprs})
    missed_counts = (
        spans.filter("first_window < first_open")
        .select(explode(_missed_windows()).alias("window_no"))
        .groupBy("window_no")
        .agg(count("*").alias("missed_heartbeats"))
    )
    return (
        counts.join(missed_counts, "window_no", "left")
        .fillna(0, ["missed_heartbeats"])
        .select(
            settings.windows.start().alias("window_start"),
            *mask_exprs,
            "missed_heartbeats",
        )
    )


def compare_lateness_bounds(
    messages: DataFrame, bounds_ms: Sequence[int], settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the late heartbeats and lost device-windows for each lateness bound.

    Each bound gets its own columns, so all bounds are evaluated in a single pass.
    """
    bounds_by_col = {f"first_open_{bound}": bound for bound in bounds_ms}
    first = col("first_window")
    last = col("last_window")
    # A heartbeat whose windows span two blocks is counted only in the later one.
    is_last_block = col("block") == floor_div(last, presence.WINDOWS_PER_BLOCK)
    block_aggs = [
        bit_or("bits").alias("open"),
        count_if(is_last_block).alias("heartbeats"),
    ]
    bound_structs = []
    for first_open_col, bound in bounds_by_col.items():
        partly_late_col = f"partly_{bound}"
        fully_late_col = f"fully_{bound}"
        on_time_col = f"kept_{bound}"
        first_open = col(first_open_col)
        block_aggs += [
            count_if(is_last_block & (first < first_open) & (first_open <= last)).alias(
                partly_late_col
            ),
            count_if(is_last_block & (last < first_open)).alias(fully_late_col),
            bit_or(_on_time_mask(first_open_col)).alias(on_time_col),
        ]
        measures = {
            "heartbeats": "heartbeats",
            "partly_late": partly_late_col,
            "fully_late": fully_late_col,
            "lost_device_windows": bit_count(
                presence.subtract_mask("open", on_time_col)
            ),
        }
        totals = (
            zeroifnull(F.sum(measure)).alias(name) for name, measure in measures.items()
        )
        bound_structs.append(
            struct(lit(bound).cast("bigint").alias("bound_ms"), *totals)
        )
    return (
        presence.explode_blocks(
            _with_first_open_windows(messages, settings, bounds_by_col)
        )
        .groupBy("dev_id", "block")
        .agg(*block_aggs)
        .select(array(*bound_structs).alias("totals"))
        .select(inline("totals"))
    )


def _get_heartbeat_spans(messages: DataFrame, settings: Settings) -> DataFrame:
    heartbeats_df = heartbeats(messages, settings)
    return presence.add_window_spans(heartbeats_df, settings.windows, with_bounds=False)


def _with_first_open_windows(
    messages: DataFrame, settings: Settings, bounds_ms: Mapping[str, int]
) -> DataFrame:
    """Return heartbeat spans with a column per bound for the first window still open at arrival."""
    windows, clock = settings.windows, col("clock")
    spans_with_clock = with_coarse_clock(
        _get_heartbeat_spans(messages, settings),
        filter_has_device_and_time(messages),
        windows,
        bounds_ms.values(),
    )
    first_open_exprs = {
        name: first_open_window(windows, clock - bound)
        for name, bound in bounds_ms.items()
    }
    return spans_with_clock.withColumns(first_open_exprs).drop("clock")


def _missed_windows() -> Column:
    """Return the window numbers that a heartbeat missed. Assumes it missed at least one."""
    return sequence("first_window", least("last_window", col("first_open") - 1))


def _on_time_mask(first_open_col: str) -> Column:
    return col("bits").bitwiseAND(presence.mask_from(first_open_col))
