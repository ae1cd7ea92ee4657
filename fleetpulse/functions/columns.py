"""Helpers for composing column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

ColumnOrName = Column | str
Operand = Column | str | int


def as_column(value: Operand) -> Column:
    """Convert a column name or numeric literal to a Column; return a Column unchanged."""
    if isinstance(value, Column):
        return value
    return col(value) if isinstance(value, str) else lit(value)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))
