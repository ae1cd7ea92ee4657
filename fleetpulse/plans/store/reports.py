"""Daily summaries and gap detection for the statistics table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    col,
    count,
    count_distinct,
    isnotnull,
    max_by,
    struct,
    try_divide,
    when,
)

from fleetpulse.functions.numbers import ceil_div
from fleetpulse.functions.times import (
    DAY_MS,
    WEEK_MS,
    difference,
    floor_to,
    saturating_add,
)
from fleetpulse.operators.messages import heartbeats
from fleetpulse.operators.range_join import range_join
from fleetpulse.operators.runs import find_runs
from fleetpulse.runtime import materialize
from fleetpulse.settings import DEFAULTS, Settings


def build_daily_summary(stats_df: DataFrame) -> DataFrame:
    """Compute coverage per UTC day, plus load and fault rate over rows that have both counts."""
    has_counts = isnotnull("open_count") & isnotnull("fail_count")
    open_count = when(has_counts, col("open_count"))
    fail_count = when(has_counts, col("fail_count"))
    earliest_peak_key = when(
        has_counts, struct("open_count", bitwise_not("window_start"))
    )
    return stats_df.groupBy(floor_to("window_start", DAY_MS).alias("day_start")).agg(
        count("*").alias("stored_windows"),
        count(open_count).alias("usable_windows"),
        avg(open_count).alias("mean_open"),
        F.max(open_count).alias("peak_open"),
        max_by("window_start", earliest_peak_key).alias("peak_window_start"),
        try_divide(F.sum(fail_count), F.sum(open_count)).alias("fail_rate"),
    )


def find_gap_ranges(
    stats_df: DataFrame, archive: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find ranges of missing windows and count the archived heartbeats that could backfill each."""
    size_ms = settings.windows.size_ms
    slide_ms = settings.windows.slide_ms
    runs = find_runs(stats_df.select("window_start"), "window_start", slide_ms, WEEK_MS)
    gaps = materialize(
        runs.filter("after_run IS NOT NULL").select(
            saturating_add("run_last", slide_ms).alias("gap_start"),
            col("after_run").alias("gap_end"),
            saturating_add("after_run", size_ms - slide_ms).alias("covered_end"),
        )
    )
    archive_counts = (
        range_join(heartbeats(archive, settings), "t", gaps, "gap_start", "covered_end")
        .groupBy("gap_start")
        .agg(count("*").alias("heartbeats"), count_distinct("dev_id").alias("devices"))
    )
    missing_windows = ceil_div(difference("gap_end", "gap_start"), slide_ms).alias(
        "missing_windows"
    )
    return (
        gaps.join(archive_counts, "gap_start", "left")
        .fillna(0, ["heartbeats", "devices"])
        .select("gap_start", "gap_end", missing_windows, "heartbeats", "devices")
    )
