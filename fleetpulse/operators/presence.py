"""Exact distinct device counts over sliding windows, using bitmasks.

Exploding each heartbeat into its windows and deduplicating would shuffle one row per device and
window. Instead, 60 consecutive windows form a *block*, and a device's presence in a block is one
BIGINT with a bit per window. Each heartbeat sets a range of bits, and ``bit_or`` merges them before
and after the shuffle, leaving one row per device and block regardless of message volume.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    col,
    explode,
    getbit,
    greatest,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from fleetpulse.functions.bits import explode_positions, single_bit
from fleetpulse.functions.columns import ColumnOrName, Operand, as_column
from fleetpulse.functions.numbers import floor_div
from fleetpulse.functions.times import LONG_MAX, LONG_MIN
from fleetpulse.settings import Windows

WINDOWS_PER_BLOCK = 60


def add_window_spans(
    df: DataFrame, windows: Windows, with_bounds: bool = True
) -> DataFrame:
    """Add ``first_window`` and ``last_window``, the range of window numbers containing ``t``.

    Timestamps near the 64-bit limits have valid window numbers, but their window bounds would
    overflow. These rows are dropped unless ``with_bounds`` is false.
    """
    if with_bounds:
        df = df.filter(has_valid_bounds(windows))
    return df.withColumns(
        {"first_window": windows.first("t"), "last_window": windows.last("t")}
    )


def has_valid_bounds(windows: Windows) -> Column:
    """Return whether the bounds of all windows containing ``t`` fit in 64 bits."""
    return col("t").between(LONG_MIN + windows.size_ms, LONG_MAX - windows.size_ms)


def explode_windows(df: DataFrame, windows: Windows) -> DataFrame:
    """Explode each row into one row per ``window_no`` containing its ``t``."""
    window_numbers = sequence("first_window", "last_window")
    return add_window_spans(df, windows).withColumn(
        "window_no", explode(window_numbers)
    )


def get_distinct_windows(df: DataFrame, windows: Windows) -> DataFrame:
    """Return the distinct ``window_no`` values of the windows containing any row's ``t``."""
    return explode_windows(df, windows).select("window_no").distinct()


def mask_from(window_no: Operand) -> Column:
    """Return the bitmask of ``window_no`` and all later windows within the row's ``block``."""
    offset = as_column(window_no) - col("block") * WINDOWS_PER_BLOCK
    clamped_offset = least(greatest(offset, lit(0)), lit(WINDOWS_PER_BLOCK))
    return 2**WINDOWS_PER_BLOCK - single_bit(clamped_offset)


def mask_between(start: Operand, stop: Operand) -> Column:
    """Return the bitmask of the windows in ``[start, stop)``. Requires ``start <= stop``."""
    return mask_from(start) - mask_from(stop)


def subtract_mask(mask: ColumnOrName, other: ColumnOrName) -> Column:
    """Return the bits set in ``mask`` but not in ``other``."""
    return as_column(mask).bitwiseAND(bitwise_not(other))


def explode_blocks(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per overlapping ``block``, with its bitmask in ``bits``."""
    first = col("first_window")
    last = col("last_window")
    blocks = sequence(
        floor_div(first, WINDOWS_PER_BLOCK), floor_div(last, WINDOWS_PER_BLOCK)
    )
    by_block = spans.withColumn("block", explode(blocks))
    return by_block.withColumn("bits", mask_between(first, last + 1))


def build_heartbeat_masks() -> dict[str, Column]:
    """Build the mask expressions: ``open`` for every heartbeat and ``fail`` for faults only."""
    bits = col("bits")
    return {"open": bits, "fail": when(col("failed"), bits)}


def merge_masks(
    df: DataFrame, masks: Mapping[str, ColumnOrName], keys: Sequence[str] = ("dev_id",)
) -> DataFrame:
    """Aggregate each mask with bitwise OR per key and ``block``, treating null masks as 0."""
    merged_masks = (
        zeroifnull(bit_or(mask)).alias(name) for name, mask in masks.items()
    )
    return df.groupBy(*keys, "block").agg(*merged_masks)


def compute_device_presence(
    heartbeats: DataFrame, windows: Windows, with_bounds: bool = True
) -> DataFrame:
    """Compute the ``open`` (any heartbeat) and ``fail`` (any fault) masks per device and block."""
    return merge_masks(
        explode_blocks(add_window_spans(heartbeats, windows, with_bounds)),
        build_heartbeat_masks(),
    )


def compute_presence_with_previous(
    heartbeats: DataFrame, windows: Windows
) -> DataFrame:
    """Compute the presence masks plus ``was_open`` and ``was_fail`` for the previous window.

    Works like :func:`compute_device_presence`, but each heartbeat also sets masks shifted forward
    by one window. This puts a device's previous and current state in the same row without a
    self-join or a sort.
    """
    first = col("first_window")
    last = col("last_window")
    extended = explode_blocks(
        add_window_spans(heartbeats, windows).withColumn("last_window", last + 1)
    )
    current_mask = mask_between(first, last)
    lagged_mask = mask_between(first + 1, last + 1)
    masks = {
        "open": current_mask,
        "fail": when(col("failed"), current_mask),
        "was_open": lagged_mask,
        "was_fail": when(col("failed"), lagged_mask),
    }
    return merge_masks(extended, masks)


def unpack_masks(
    masks: DataFrame, mask_cols: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``window_no`` set in any of ``mask_cols``, with each mask as 0 or 1."""
    mask_cols = list(mask_cols)
    combined_mask = reduce(
        lambda left, right: left.bitwiseOR(right), map(col, mask_cols)
    )
    return (
        masks.withColumn("bit", explode_positions(WINDOWS_PER_BLOCK))
        .filter(getbit(combined_mask, "bit") == 1)
        .select(
            *keep,
            (col("block") * WINDOWS_PER_BLOCK + col("bit")).alias("window_no"),
            *(getbit(name, "bit").alias(name) for name in mask_cols),
        )
    )


def count_per_window(
    df: DataFrame, masks: Mapping[str, ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """For each mask and ``window_no``, count the rows that have that window's bit set."""
    projected = df.select(
        *by, "block", *(as_column(m).alias(name) for name, m in masks.items())
    )
    return (
        unpack_masks(projected, masks, keep=by)
        .groupBy(*by, "window_no")
        .agg(*(F.sum(name).alias(name) for name in masks))
    )


def count_devices(presence: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``open_count`` and ``fail_count`` for every window with an active device."""
    return count_per_window(presence, {"open_count": "open", "fail_count": "fail"}, by)
