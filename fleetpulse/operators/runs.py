"""Find maximal runs of nearby values (gaps and islands), with no limit on run length."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    when,
)

from fleetpulse.functions.numbers import floor_div
from fleetpulse.functions.times import difference
from fleetpulse.operators.running import WINDOWS_PER_BUCKET

Aggregates = Mapping[str, Callable[[str], Column]]


def merge_runs(
    partial_runs: DataFrame,
    max_gap: int,
    keys: Sequence[str] = (),
    totals: Aggregates | None = None,
) -> DataFrame:
    """Merge each key's adjacent runs that share a ``state`` and are at most ``max_gap`` apart.

    Runs are first merged within their ``bucket``, so a hot key is spread over as many tasks as it
    has buckets. Only the first and last run of each bucket are then merged in a single task.

    Args:
        partial_runs: Disjoint intervals from ``run_first`` to ``run_last``, each with a row count
            (``run_rows``), a non-null ``state`` and a ``bucket`` that increases in sort order.
        max_gap: The maximum gap between consecutive intervals in the same run.
        keys: The columns to partition by. A run never spans multiple keys.
        totals: Additional columns, mapped to their per-run aggregate function (sum, min or max).

    Returns:
        One row per run, with the same columns except ``bucket``. ``before_run`` is the end of the
        key's previous run and ``after_run`` is the start of its next run.
    """
    totals = {
        "run_first": F.min,
        "run_last": F.max,
        "run_rows": F.sum,
        **(totals or {}),
    }
    null_bound = lit(None).cast("bigint")
    initial_runs = partial_runs.withColumns(
        {"before_run": null_bound, "after_run": null_bound}
    )
    bucket_runs = _merge_adjacent_runs(initial_runs, max_gap, keys, totals)

    is_complete = isnotnull("before_run") & isnotnull("after_run")
    rebucketed = bucket_runs.withColumn("bucket", when(is_complete, col("bucket")))
    return _merge_adjacent_runs(rebucketed, max_gap, keys, totals).drop("bucket")


def find_runs(
    df: DataFrame,
    order_col: str,
    max_gap: int,
    bucket_width: int,
    totals: Aggregates | None = None,
) -> DataFrame:
    """Find runs in ``order_col``, which must contain unique integers; see :func:`merge_runs`."""
    partial_runs = df.withColumns(
        {
            "bucket": floor_div(order_col, bucket_width),
            "state": lit(True),
            "run_first": col(order_col),
            "run_last": col(order_col),
            "run_rows": lit(1),
        }
    )
    return merge_runs(partial_runs, max_gap, totals=totals).drop("state")


def find_window_runs(windows: DataFrame, totals: Aggregates | None = None) -> DataFrame:
    """Find runs of consecutive ``window_no`` values, which must be unique."""
    return find_runs(windows, "window_no", 1, WINDOWS_PER_BUCKET, totals)


def _merge_adjacent_runs(
    partial_runs: DataFrame, max_gap: int, keys: Sequence[str], totals: Aggregates
) -> DataFrame:
    """Fill in null ``before_run`` and ``after_run`` values and merge runs within each bucket."""
    bucket_window = Window.partitionBy(*keys, "bucket").orderBy("run_first")
    same_state = lag("state").over(bucket_window) == col("state")
    with_neighbours = partial_runs.withColumns(
        {
            "may_continue": isnull("before_run") & same_state,
            "before_run": coalesce("before_run", lag("run_last").over(bucket_window)),
            "after_run": coalesce("after_run", lead("run_first").over(bucket_window)),
        }
    )
    continues_run = col("may_continue") & (
        difference("run_first", "before_run") <= max_gap
    )
    return (
        with_neighbours.withColumn(
            "run_no", F.sum(when(continues_run, 0).otherwise(1)).over(bucket_window)
        )
        .groupBy(*keys, "bucket", "run_no", "state")
        .agg(
            min_by("before_run", "run_first").alias("before_run"),
            max_by("after_run", "run_first").alias("after_run"),
            *(aggregate(name).alias(name) for name, aggregate in totals.items()),
        )
        .drop("run_no")
    )
