"""History tables for looking up rows from earlier micro-batches by event time.

Each batch reads only the hourly partitions it overlaps, filtered to its own time range. Partitions
are compacted after a few batches, so the number of files read does not grow with the history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when

from fleetpulse.functions.columns import any_of
from fleetpulse.functions.times import (
    DAY_MS,
    HOUR_MS,
    difference,
    floor_to,
    saturating_add,
)
from fleetpulse.operators.pruning import MAX_SCAN_PERIODS, get_covering_periods
from fleetpulse.sinks.compaction import compact
from fleetpulse.sinks.parquet import AppendTable, PartitionSpec
from fleetpulse.streaming.batches import Batch

COMPACT_FOLDERS = 6


def event_hour_partition(time_col: str, arrival_col: str) -> PartitionSpec:
    """Partition by the hour of ``time_col``, with a single null partition for outliers.

    Outliers are rows whose event time is far from their arrival time. Separating them keeps the
    partitions aligned with the broker's clock, regardless of device clock skew.
    """

    def get_hour_start() -> Column:
        is_near_arrival = difference(arrival_col, time_col).between(-HOUR_MS, DAY_MS)
        return when(is_near_arrival, floor_to(time_col, HOUR_MS))

    return PartitionSpec("hour_start", get_hour_start)


def read_nearby_history(
    table: AppendTable, batch: Batch, rows: DataFrame, time_col: str, reach_ms: int = 0
) -> DataFrame:
    """Read other batches' records within ``reach_ms`` of ``rows``. May return a superset."""
    partitions = table.partitions()
    bounds_by_hour = _get_hourly_time_bounds(
        rows, time_col, reach_ms, partitions - {None}
    )
    outlier_partitions = partitions & {None}
    if partitions:
        compact(
            table,
            time_col,
            {*bounds_by_hour, *outlier_partitions},
            min_folders=COMPACT_FOLDERS,
        )

    bounds = sorted(bounds_by_hour.values())
    chunk_size = len(bounds) // MAX_SCAN_PERIODS + 1
    chunks = (bounds[i : i + chunk_size] for i in range(0, len(bounds), chunk_size))
    scan_ranges = ((chunk[0][0], max(end for _, end in chunk)) for chunk in chunks)
    in_scan_ranges = any_of(
        col(time_col).between(*scan_range) for scan_range in scan_ranges
    )
    hourly_df = table.read_others(batch.name, bounds_by_hour).filter(in_scan_ranges)
    if not outlier_partitions:
        return hourly_df
    periods = get_covering_periods(
        rows, saturating_add(time_col, -reach_ms), saturating_add(time_col, reach_ms)
    )
    in_periods = any_of(period.holds(time_col) for period in periods)
    return hourly_df.unionByName(
        table.read_others(batch.name, outlier_partitions).filter(in_periods)
    )


def _get_hourly_time_bounds(
    rows: DataFrame, time_col: str, reach_ms: int, hours: set[int]
) -> dict[int, tuple]:
    """Return the time bounds to scan for each of ``hours`` within ``reach_ms`` of ``rows``."""
    if not hours:
        return {}
    offsets = (*range(-reach_ms, reach_ms, HOUR_MS), reach_ms)
    covered_hour = explode(
        array(
            *(floor_to(saturating_add(time_col, offset), HOUR_MS) for offset in offsets)
        )
    )
    bounds_df = (
        rows.select(time_col, covered_hour.alias("hour"))
        .filter(col("hour").between(min(hours), max(hours)))
        .groupBy("hour")
        .agg(
            saturating_add(F.min(time_col), -reach_ms),
            saturating_add(F.max(time_col), reach_ms),
        )
    )
    return {
        hour: (start, end) for hour, start, end in bounds_df.collect() if hour in hours
    }
