"""Per-window statistics: active and faulty device counts, fleet size, and open and fail rates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, try_divide

from fleetpulse.functions.numbers import whole_ratio
from fleetpulse.operators.presence import count_devices, compute_device_presence
from fleetpulse.operators.pruning import prefilter_by_windows
from fleetpulse.settings import DEFAULTS, Settings


def with_rates(counts: DataFrame, whole_rates: bool = False) -> DataFrame:
    """Compute ``open_rate`` and ``fail_rate`` from the counts; null if the divisor is null or 0."""
    divide = whole_ratio if whole_rates else try_divide
    return counts.withColumns(
        {
            "open_rate": divide("open_count", "device_amount"),
            "fail_rate": divide("fail_count", "open_count"),
        }
    )


def to_stats_rows(counts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Convert counts per ``window_no`` into rows of the statistics table."""
    stats = counts.select(
        settings.windows.start().alias("window_start"),
        settings.windows.end().alias("window_end"),
        "*",
        lit(settings.fleet_size).cast("bigint").alias("device_amount"),
    )
    return with_rates(stats.drop("window_no"), settings.whole_rates)


def compute_fleet_stats(
    heartbeats: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute statistics for every window that contains a heartbeat."""
    return to_stats_rows(
        count_devices(compute_device_presence(heartbeats, settings.windows)), settings
    )


def recompute_window_stats(
    heartbeats: DataFrame, affected_windows: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recompute statistics for the ``affected_windows`` that contain a heartbeat.

    ``affected_windows`` must have unique ``window_no`` values and should be materialized or
    cached. Its other columns are passed through to the result.
    """
    pruned = prefilter_by_windows(heartbeats, affected_windows, settings.windows)
    counts = count_devices(compute_device_presence(pruned, settings.windows))
    return to_stats_rows(counts.join(affected_windows, "window_no"), settings)
