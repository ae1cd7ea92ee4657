"""Prune a large table to the rows that may match a smaller one, before any shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    equal_null,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from fleetpulse.functions.bits import single_bit
from fleetpulse.functions.columns import ColumnOrName, all_of, any_of
from fleetpulse.functions.numbers import floor_div
from fleetpulse.functions.times import DAY_MS, LONG_MIN
from fleetpulse.settings import TimeRange, Windows

# Maximum number of periods in a scan filter; days this far apart are merged into one period.
MAX_SCAN_PERIODS = 64

# Maximum rows in a Bloom filter (two BIGINTs each, 24 MB in total), regardless of key count.
FILTER_WORDS = 2**20
# With up to this many keys, the false positive rate is at most 10%.
FILTER_CAPACITY = 10 * FILTER_WORDS


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Use a Bloom filter to keep all rows whose keys occur in ``keys_df``, plus false positives.

    This is only an optimization: the caller must still match the keys exactly. The key columns
    must have the same types on both sides.
    """
    word_index, bits = _filter_position(keys)
    bloom_filter = keys_df.groupBy(word_index.alias("filter_word")).agg(
        bit_or(bits).alias("filter_bits")
    )
    may_match = (word_index == col("filter_word")) & (
        bits.bitwiseAND(col("filter_bits")) == bits
    )
    return rows.join(broadcast(bloom_filter), may_match, "left_semi")


def _filter_position(keys: Sequence[str]) -> tuple[Column, Column]:
    """Hash a key to a Bloom filter word index and a mask of two bits within that word."""
    key_hash = xxhash64(*keys)
    first_bit, second_bit = (
        single_bit(shiftrightunsigned(key_hash, shift) % 63) for shift in (24, 44)
    )
    return key_hash.bitwiseAND(FILTER_WORDS - 1), first_bit.bitwiseOR(second_bit)


def get_covering_periods(
    rows: DataFrame, first_ms: ColumnOrName, last_ms: ColumnOrName
) -> list[TimeRange]:
    """Return a bounded list of periods that cover every row's ``[first_ms, last_ms]`` range."""
    bounds = rows.groupBy(pmod(floor_div(first_ms, DAY_MS), lit(MAX_SCAN_PERIODS))).agg(
        F.min(first_ms).alias("first_ms"), F.max(last_ms).alias("last_ms")
    )
    return [TimeRange(row.first_ms, row.last_ms + 1) for row in bounds.collect()]


def filter_by_periods(messages: DataFrame, periods: Sequence[TimeRange]) -> DataFrame:
    """Keep the messages with ``t`` in any of the periods, using predicate pushdown.

    If the messages are partitioned by ``day_start``, partitions for other days are pruned.
    """
    if "day_start" in messages.columns:
        day_ranges = (
            TimeRange(max(p.start_ms - DAY_MS + 1, LONG_MIN), p.end_ms) for p in periods
        )
        partition_filter = any_of(
            day_range.holds("day_start") for day_range in day_ranges
        )
        messages = messages.filter(isnull("day_start") | partition_filter)
    return messages.filter(any_of(period.holds("t") for period in periods))


def prefilter_by_windows(
    messages: DataFrame, affected_windows: DataFrame, windows: Windows
) -> DataFrame:
    """Keep all messages that fall in ``affected_windows``, typically with few false positives.

    Only the periods around those windows are scanned, so the cost scales with the size of the
    backfill rather than the archive. ``affected_windows`` must have a ``window_no`` column and is
    read twice.
    """
    pruned = filter_by_periods(
        messages,
        get_covering_periods(affected_windows, windows.start(), windows.end() - 1),
    )
    slide_numbers = sequence("window_no", col("window_no") + (windows.overlap - 1))
    slides = affected_windows.select(explode(slide_numbers).alias("slide"))
    with_slide = pruned.withColumn("slide", windows.last("t"))
    return prefilter_by_keys(with_slide, slides, ["slide"]).drop("slide")


def null_safe_anti_join(
    candidates: DataFrame,
    candidate_count: int,
    existing: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Return the candidates whose keys are not in ``existing``, using null-safe equality.

    ``existing`` is first pruned to possible matches: without a shuffle if the candidates fit in a
    Bloom filter, otherwise with a shuffle hash join, which avoids a sort. The final join compares
    the actual keys, so hash collisions cannot affect the result.
    """
    if candidate_count <= FILTER_CAPACITY:
        existing = prefilter_by_keys(existing, candidates, keys)
    else:
        hashes = candidates.select(xxhash64(*keys).alias("key_hash")).hint(
            "shuffle_hash"
        )
        existing = existing.join(
            hashes, xxhash64(*keys) == col("key_hash"), "left_semi"
        )
    existing_keys = (
        existing.select(*keys).distinct().toDF(*(f"known_{key}" for key in keys))
    )
    join_condition = all_of(equal_null(key, f"known_{key}") for key in keys)
    return candidates.join(existing_keys, join_condition, "left_anti")
