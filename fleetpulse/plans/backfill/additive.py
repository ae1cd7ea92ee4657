"""Additive backfills that increment the stored counts with late data.

These do not need the archive, but they double-count devices already included in a stored row. If
the archive is available, the recompute backfill gives exact results.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, zeroifnull

from fleetpulse.operators.messages import aggregate_by_device_time, with_fault_flag
from fleetpulse.operators.range_join import range_join
from fleetpulse.operators.statistics import with_rates
from fleetpulse.plans.backfill.run import BackfillRun
from fleetpulse.runtime import cached
from fleetpulse.settings import DEFAULTS, Settings, TimeRange
from fleetpulse.sinks.outputs import Sink

REPORT_SCHEMA = "dev_id string, t bigint, failed boolean"
INCREMENT_COLUMNS = ["added_open", "added_fail"]


def build_device_reports(
    messages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate messages of all metrics into one report per device and timestamp.

    ``failed`` is true if any of the messages reports a fault.
    """
    return aggregate_by_device_time(with_fault_flag(messages, settings))


def compute_increments(flagged: DataFrame) -> DataFrame:
    """Count all rows (``new_open``) and failed rows (``new_fail``) per timestamp ``t``."""
    return flagged.groupBy("t").agg(
        count("*").alias("new_open"), count_if("failed").alias("new_fail")
    )


def left_join_windows(increments: DataFrame, stored_stats: DataFrame) -> DataFrame:
    """Left join each timestamp to every stored window that contains it."""
    return increments.join(
        _range_join_windows(increments.select("t"), stored_stats), "t", "left"
    )


def add_device_counts(
    stored_stats: DataFrame, messages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all stored rows, each incremented by the distinct devices seen in its window."""
    increments = (
        _range_join_windows(
            with_fault_flag(messages, settings), _select_window_bounds(stored_stats)
        )
        .groupBy("window_start", "dev_id")
        .agg(bool_or("failed").alias("failed"))
        .groupBy("window_start")
        .agg(count("*").alias("added_open"), count_if("failed").alias("added_fail"))
    )
    return _apply_increments(
        stored_stats.join(increments, "window_start", "left").fillna(
            0, INCREMENT_COLUMNS
        ),
        settings,
    )


def preview_increments(run: BackfillRun) -> DataFrame:
    """Join late line counts per timestamp to their stored windows without modifying the table."""
    flagged = with_fault_flag(run.take_in_uploads(), run.settings)
    return left_join_windows(compute_increments(flagged), run.stats.rows())


def run_additive_backfill(run: BackfillRun, unmatched_sink: Sink) -> DataFrame:
    """Add each late report to every stored window that contains it. Idempotent per run ID.

    Reports that match no stored window are written to ``unmatched_sink`` with ``REPORT_SCHEMA``.

    Returns:
        The updated rows, with ``added_open`` and ``added_fail``.
    """
    reports = build_device_reports(run.take_in_uploads(), run.settings)

    def build_updated_rows() -> DataFrame:
        stored_stats = run.stats.rows()
        matched = cache_stack.enter_context(
            cached(
                _range_join_windows(
                    compute_increments(reports), _select_window_bounds(stored_stats)
                )
            )
        )
        unmatched_sink.append(reports.join(matched, "t", "left_anti"), run.run_id)
        increments = matched.groupBy("window_start").agg(
            F.sum("new_open").alias("added_open"), F.sum("new_fail").alias("added_fail")
        )
        return _apply_increments(
            stored_stats.join(increments, "window_start"), run.settings
        )

    with ExitStack() as cache_stack:
        return run.stats.upsert_once(run.run_id, build_updated_rows)


def backfill_period(run: BackfillRun, period: TimeRange) -> DataFrame:
    """Add late device counts to the stored windows that start within ``period``.

    Idempotent per run ID and period.

    Returns:
        The period's updated rows, with ``added_open`` and ``added_fail``.
    """
    messages = run.take_in_uploads()
    return run.stats.upsert_once(
        f"{run.run_id}_{period.start_ms}_{period.end_ms}",
        lambda: add_device_counts(run.stats.scan(period), messages, run.settings),
    )


def find_unmatched_messages(messages: DataFrame, stored_stats: DataFrame) -> DataFrame:
    """Return the messages that fall outside every stored window."""
    return _range_join_windows(messages, _select_window_bounds(stored_stats), anti=True)


def _select_window_bounds(stored_stats: DataFrame) -> DataFrame:
    return stored_stats.select("window_start", "window_end")


def _range_join_windows(
    df: DataFrame, stored_windows: DataFrame, anti: bool = False
) -> DataFrame:
    return range_join(df, "t", stored_windows, "window_start", "window_end", anti)


def _apply_increments(df: DataFrame, settings: Settings) -> DataFrame:
    updated_counts = {
        "open_count": zeroifnull("open_count") + col("added_open"),
        "fail_count": zeroifnull("fail_count") + col("added_fail"),
    }
    return with_rates(df.withColumns(updated_counts), settings.whole_rates)
