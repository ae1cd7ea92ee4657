"""Exact backfills that recompute windows, and reconciliation to find the windows that need it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null, isnotnull, isnull, lit, when

from fleetpulse.operators.messages import heartbeats
from fleetpulse.operators.presence import get_distinct_windows
from fleetpulse.operators.pruning import filter_by_periods
from fleetpulse.operators.statistics import compute_fleet_stats, recompute_window_stats
from fleetpulse.plans.backfill.run import BackfillRun
from fleetpulse.runtime import materialize
from fleetpulse.settings import DEFAULTS, Settings, TimeRange
from fleetpulse.sinks.outputs import Sink
from fleetpulse.sinks.stats_table import StatsTable

DISCREPANCY_SCHEMA = (
    "window_start bigint, status string, open_count bigint, fail_count bigint, "
    "stored_open bigint, stored_fail bigint"
)


def run_recompute_backfill(run: BackfillRun, archive: DataFrame) -> DataFrame:
    """Recompute each window with a late heartbeat from the union of the archive and the uploads.

    The new rows do not depend on the stored ones, so the job is idempotent. Merge the uploads
    into the archive before removing them from the upload directory.

    Returns:
        The ``window_start`` of each upserted row.
    """
    settings = run.settings
    late_heartbeats = heartbeats(run.take_in_uploads(), settings)
    affected_windows = materialize(
        get_distinct_windows(late_heartbeats, settings.windows)
    )
    all_heartbeats = heartbeats(archive, settings).unionByName(
        late_heartbeats, allowMissingColumns=True
    )
    run.stats.upsert(recompute_window_stats(all_heartbeats, affected_windows, settings))
    return affected_windows.select(settings.windows.start().alias("window_start"))


def find_discrepancies(
    archive: DataFrame,
    stored_stats: DataFrame,
    period: TimeRange,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the windows in ``period`` whose stored counts do not match the archive.

    ``status`` is ``missing`` (no stored row), ``unbacked`` (no archived heartbeats) or
    ``different`` (the counts differ).
    """
    archived_heartbeats = heartbeats(
        filter_by_periods(archive, [settings.windows.covered_from(period)]), settings
    )
    stored_counts = stored_stats.select(
        "window_start",
        col("open_count").alias("stored_open"),
        col("fail_count").alias("stored_fail"),
        lit(True).alias("is_stored"),
    )
    counts_match = equal_null("open_count", "stored_open") & equal_null(
        "fail_count", "stored_fail"
    )
    status = (
        when(isnull("is_stored"), "missing")
        .when(isnull("open_count"), "unbacked")
        .when(~counts_match, "different")
    )
    return (
        compute_fleet_stats(archived_heartbeats, settings)
        .join(stored_counts, "window_start", "full")
        .withColumn("status", status)
        .filter(isnotnull("status") & period.holds("window_start"))
        .fillna(0, ["open_count", "fail_count"])
        .select(
            "window_start",
            "status",
            "open_count",
            "fail_count",
            "stored_open",
            "stored_fail",
        )
    )


def reconcile(
    archive: DataFrame,
    stats: StatsTable,
    period: TimeRange,
    discrepancy_sink: Sink,
    run_id: str,
    settings: Settings = DEFAULTS,
) -> None:
    """Append a period's :func:`find_discrepancies` output to a sink with ``DISCREPANCY_SCHEMA``."""
    discrepancy_sink.append(
        find_discrepancies(archive, stats.scan(period), period, settings), run_id
    )


def recompute_listed_windows(
    target_windows: DataFrame,
    archive: DataFrame,
    stats: StatsTable,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recompute ``target_windows``, identified by ``window_start``, from the archive.

    Windows with no archived heartbeats are left unchanged, since they may predate the archive.

    Returns:
        The upserted rows.
    """
    window_numbers = target_windows.select(
        settings.windows.last("window_start").alias("window_no")
    ).distinct()
    recomputed = materialize(
        recompute_window_stats(heartbeats(archive, settings), window_numbers, settings)
    )
    stats.upsert(recomputed)
    return recomputed
