"""Strict number parsing and safe division."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    least,
    lit,
    nanvl,
    nullif,
    when,
)

from fleetpulse.functions.columns import ColumnOrName, Operand, as_column


def parse_strict_long(text: ColumnOrName) -> Column:
    """Parse optionally signed ASCII digits as a BIGINT; return null if malformed or out of range."""
    text = as_column(text)
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def parse_plain_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal such as ``-3.5`` as a double; return null for ``NaN``, ``1e2``, `` 2``, etc."""
    text = as_column(text)
    return when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def floor_div(value: Operand, divisor: Operand) -> Column:
    """Divide by a positive divisor, rounding toward negative infinity."""
    value = as_column(value)
    divisor = as_column(divisor)
    return call_function("div", value, divisor) - (value % divisor < 0).cast("int")


def ceil_div(value: Operand, divisor: Operand) -> Column:
    """Divide by a positive divisor, rounding toward positive infinity."""
    value = as_column(value)
    divisor = as_column(divisor)
    return call_function("div", value, divisor) + (value % divisor > 0).cast("int")


def whole_ratio(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return the truncated quotient as a double, or null if ``total`` is null or 0."""
    return call_function("div", part, nullif(total, lit(0))).cast("double")


def clamp(value: Column, limit: float) -> Column:
    """Clamp a value to ``[-limit, limit]``, replacing null and NaN with 0."""
    filled_value = nanvl(coalesce(value, lit(0.0)), lit(0.0))
    return greatest(least(filled_value, lit(limit)), lit(-limit))
