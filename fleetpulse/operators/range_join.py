"""Time range joins, implemented as equi-joins on time bins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
)

from fleetpulse.functions.bits import highest_bit
from fleetpulse.functions.columns import ColumnOrName
from fleetpulse.functions.numbers import floor_div
from fleetpulse.functions.times import difference, saturating_add
from fleetpulse.runtime import broadcast_if_small, total_bytes

# Bin widths are powers of two and grow by a factor of 16 per level.
BITS_PER_LEVEL = 4

INTERVAL_SALTS = 8


def range_join(
    points: DataFrame,
    time_col: str,
    ranges: DataFrame,
    start_col: str,
    end_col: str,
    anti: bool = False,
) -> DataFrame:
    """Join each point to every range where ``start_col <= time_col < end_col``.

    Each range is exploded into the bins it overlaps, at the coarsest level whose bin width does
    not exceed its length. Each point looks up its bin at every level in use. A pair matches in
    exactly one bin, and a fifty-year range costs no more than a one-hour range.

    ``ranges`` is scanned eagerly to find the levels and decide whether to broadcast. If ``anti``
    is true, return the points that match no range instead.
    """
    length_bits = highest_bit(difference(end_col, start_col))
    binned_ranges = (
        ranges.filter(col(start_col) < col(end_col))
        .withColumn("level", length_bits - length_bits % BITS_PER_LEVEL)
        .withColumn(
            "bin",
            explode(sequence(_bin_index(start_col), _bin_index(col(end_col) - 1))),
        )
    )
    level_bytes = dict(
        binned_ranges.groupBy("level").agg(total_bytes(binned_ranges)).collect()
    )
    in_range = (col(time_col) >= col(start_col)) & (col(time_col) < col(end_col))
    if anti:
        # Join the largest level first, as it is likely to eliminate the most points.
        for level in sorted(level_bytes, key=level_bytes.get, reverse=True):
            level_ranges = broadcast_if_small(
                binned_ranges.filter(col("level") == level), level_bytes[level]
            )
            same_bin = shiftright(time_col, level) == col("bin")
            points = points.join(level_ranges, same_bin & in_range, "left_anti")
        return points
    return (
        points.withColumn("level", explode(lit(sorted(level_bytes) or [0])))
        .withColumn("bin", _bin_index(time_col))
        .join(
            broadcast_if_small(binned_ranges, sum(level_bytes.values())),
            ["level", "bin"],
        )
        .filter(in_range)
        .drop("level", "bin")
    )


def _bin_index(time: ColumnOrName) -> Column:
    return call_function("shiftright", time, "level")


def interval_join(
    left: DataFrame,
    left_time: str,
    right: DataFrame,
    right_time: str,
    join_key: str,
    tolerance_ms: int,
    num_salts: int = INTERVAL_SALTS,
) -> DataFrame:
    """Join rows with the same key whose timestamps differ by at most ``tolerance_ms``.

    Joining on key and time bin means each row is compared only with rows close to it in time.
    To handle skew, the right side is salted with ``num_salts`` values and each left row is
    replicated once per salt. The left side should therefore be the smaller one.
    """
    bin_width = max(2 * tolerance_ms, 1)
    earliest = saturating_add(left_time, -tolerance_ms)
    latest = saturating_add(left_time, tolerance_ms)
    bins = sequence(floor_div(earliest, bin_width), floor_div(latest, bin_width))
    salt = pmod(F.hash(*right.columns), lit(num_salts))
    salted_right = right.withColumns(
        {"bin": floor_div(right_time, bin_width), "salt": salt}
    )
    return (
        left.withColumn("bin", explode(bins))
        .withColumn("salt", explode(lit(list(range(num_salts)))))
        .join(salted_right, [join_key, "bin", "salt"])
        .filter(col(right_time).between(earliest, latest))
        .drop("bin", "salt")
    )
