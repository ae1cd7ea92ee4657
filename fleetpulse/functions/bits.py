"""Bitmask helpers for sets of up to 63 small integers stored in a non-negative BIGINT."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    call_function,
    explode,
    expr,
    length,
    lit,
    sequence,
)


def single_bit(position: Column) -> Column:
    """Return a mask with only the bit at ``position`` set."""
    return call_function("shiftleft", expr("1L"), position.cast("int"))


def lowest_bit(mask: Column) -> Column:
    """Return the position of the lowest set bit in a nonzero mask."""
    return bit_count(bitwise_not(mask).bitwiseAND(mask - 1))


def highest_bit(mask: Column) -> Column:
    """Return the position of the highest set bit in a nonzero mask."""
    return length(F.bin(mask)) - 1


def explode_positions(width: int) -> Column:
    """Generate one row for each bit position from 0 to ``width - 1``."""
    return explode(sequence(lit(0), lit(width - 1)))
