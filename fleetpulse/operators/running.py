"""Running aggregates that avoid sorting an entire key or table in a single task."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, greatest, least, zeroifnull

from fleetpulse.functions.columns import ColumnOrName
from fleetpulse.functions.numbers import floor_div

# The bucket width for tables with one row per window: a week of one-minute slides.
WINDOWS_PER_BUCKET = 10_080


class MergeableAggregate(NamedTuple):
    """A column aggregate whose partial results can be re-aggregated with the same function.

    ``combine`` merges two partial results, either of which may come from an empty set of rows.
    """

    column: str
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def sum_of(column: str) -> MergeableAggregate:
    """Return a mergeable sum, which is 0 for empty input."""
    return MergeableAggregate(column, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))


def min_of(column: str) -> MergeableAggregate:
    """Return a mergeable minimum, which is null for empty input."""
    return MergeableAggregate(column, F.min, least)


def max_of(column: str) -> MergeableAggregate:
    """Return a mergeable maximum, which is null for empty input."""
    return MergeableAggregate(column, F.max, greatest)


def preceding_rows_frame(window_spec: WindowSpec) -> WindowSpec:
    """Set the frame of an ordered window to all rows before the current row."""
    return window_spec.rowsBetween(Window.unboundedPreceding, -1)


def with_running_totals(
    df: DataFrame,
    order_col: str,
    bucket_width: int,
    aggregates: Mapping[str, MergeableAggregate],
    *,
    keys: Sequence[str] = (),
    inclusive: bool = True,
    descending: bool = False,
) -> DataFrame:
    """Add running aggregates to each row, ordered by the integer column ``order_col``.

    Rows are bucketed by ``order_col`` and sorted only within their bucket. The contribution of
    preceding buckets is joined from a table with one row per bucket. Pre-aggregate the input to a
    few rows per key and ``order_col`` value, so that a bucket's size is bounded by its width.

    Args:
        df: The input, with non-null key and order columns. It is read twice.
        order_col: The column to order by within each key.
        bucket_width: The number of consecutive ``order_col`` values per bucket.
        aggregates: The running aggregates to add, by output column name.
        keys: The columns to partition by.
        inclusive: Whether to include the current row and its ties.
            If false, ``order_col`` must be unique within a key.
        descending: Whether to accumulate in descending order.
    """
    direction = desc if descending else asc
    bucketed = df.withColumn("bucket", floor_div(order_col, bucket_width))
    prefix_window = preceding_rows_frame(
        Window.partitionBy(*keys).orderBy(direction("bucket"))
    )
    bucket_window = Window.partitionBy(*keys, "bucket").orderBy(direction(order_col))
    if not inclusive:
        bucket_window = preceding_rows_frame(bucket_window)

    prefix_exprs = []
    local_exprs = []
    combined_exprs = []
    for name, (column, aggregate, combine) in aggregates.items():
        prefix_col = f"{name}_before"
        local_col = f"{name}_own"
        prefix_exprs.append(
            aggregate(aggregate(column)).over(prefix_window).alias(prefix_col)
        )
        local_exprs.append(aggregate(column).over(bucket_window).alias(local_col))
        combined_exprs.append(combine(col(prefix_col), col(local_col)).alias(name))

    prefix_totals = bucketed.groupBy(*keys, "bucket").agg(*prefix_exprs)
    # An inner join would add a null filter to one side, preventing shuffle exchange reuse.
    return (
        bucketed.select("*", *local_exprs)
        .join(prefix_totals, [*keys, "bucket"], "left")
        .select(*df.columns, *combined_exprs)
    )
