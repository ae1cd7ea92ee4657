"""The main job: compute per-window fleet statistics from the message topic, and repair them later.

Spark's built-in watermark drops late rows silently, and which rows it drops depends on batch
boundaries. This job instead compares each heartbeat with the watermark at its own arrival time, so
late heartbeats can be routed to backfill and a replay gives the same results as the live run.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from fleetpulse import files
from fleetpulse.functions.times import LONG_MIN
from fleetpulse.operators.messages import heartbeats
from fleetpulse.operators.presence import explode_windows
from fleetpulse.operators.statistics import to_stats_rows, recompute_window_stats
from fleetpulse.operators.watermark import (
    first_open_window,
    is_late_for_all_windows,
    is_late_for_any_window,
)
from fleetpulse.plans.backfill import standing
from fleetpulse.runtime import run_concurrently, materialize
from fleetpulse.settings import DEFAULTS, Settings
from fleetpulse.sinks.outputs import Sink, print_rows
from fleetpulse.sinks.parquet import AppendTable
from fleetpulse.sinks.stats_table import StatsTable
from fleetpulse.streaming.batches import Batch, StreamConfig
from fleetpulse.streaming.clock import (
    ClockUpdate,
    EventClock,
    advancing_clock,
    load_last_two_clocks,
)
from fleetpulse.streaming.intake import StreamInput
from fleetpulse.streaming.open_windows import OpenWindowState


@dataclass(frozen=True)
class LiveSinks:
    """Output sinks for the live job. All are optional.

    Attributes:
        stats: Table that receives each window's row once the watermark has passed its end.
        late: Sink for heartbeats that were late for all their windows.
        missed: Table of heartbeats that were late for any window; required by :func:`repair_stats`.
        archive: Table of all valid messages; required by :func:`repair_stats`.
        console: Whether to print finalized windows.
        late_faults: Sink for the subset of ``late`` heartbeats that report a fault.
    """

    stats: StatsTable | None = None
    late: Sink | None = None
    missed: AppendTable | None = None
    archive: AppendTable | None = None
    console: bool = False
    late_faults: Sink | None = None


def start_live_stats(
    source: StreamInput,
    sinks: LiveSinks,
    run: StreamConfig,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Start the live job. Topic records are expected in arrival order."""
    spark = source.records.sparkSession
    windows = settings.windows
    window_state = _create_window_state(spark, run, settings)

    def publish_stats(
        heartbeats_df: DataFrame, batch: Batch, clock_update: ClockUpdate
    ) -> None:
        closing_windows = range(
            _first_unfinished_window(clock_update.before, settings),
            _first_unfinished_window(clock_update.after, settings),
        )
        finalized_df = to_stats_rows(
            window_state.add(heartbeats_df, batch, closing_windows), settings
        )
        if closing_windows and sinks.stats:
            standing.upsert_with_adjustments(sinks.stats, finalized_df, settings)
        if closing_windows and sinks.console:
            print_rows(finalized_df.orderBy("window_start").toLocalIterator())

    def process_batch(messages_df: DataFrame, batch: Batch) -> None:
        with advancing_clock(messages_df, run, batch) as clock_update:
            heartbeats_df = clock_update.with_watermark(
                heartbeats(messages_df, settings), settings.lateness_ms
            )
            appends = (
                (sinks.archive, messages_df),
                (sinks.late, heartbeats_df.filter(is_late_for_all_windows(windows))),
                (
                    sinks.late_faults,
                    heartbeats_df.filter(
                        is_late_for_all_windows(windows) & col("failed")
                    ),
                ),
                (sinks.missed, heartbeats_df.filter(is_late_for_any_window(windows))),
            )
            tasks = [
                partial(sink.append, df, batch.name) for sink, df in appends if sink
            ]
            if sinks.stats or sinks.console:
                tasks.append(partial(publish_stats, heartbeats_df, batch, clock_update))
            run_concurrently(spark, *tasks)

    return source.start(run, process_batch)


def repair_stats(
    sinks: LiveSinks, run: StreamConfig, settings: Settings = DEFAULTS
) -> None:
    """Recompute windows that missed a heartbeat or were never published, using the archive.

    The resulting table is the same as if no data had been late. Stop the live job before running
    this and resume it afterwards. Each repair continues from the last completed one.
    """
    if not (sinks.stats and sinks.missed and sinks.archive):
        raise ValueError(
            "a repair needs the statistics table, the missed table and the archive"
        )
    spark = sinks.stats.spark
    windows = settings.windows
    previous_clock, latest_clock = load_last_two_clocks(spark, run)
    progress_path = run.state_path("repaired_below")
    repair_watermark = int(files.read_text_file(spark, progress_path) or LONG_MIN)

    missed_df = sinks.missed.read().filter(col("watermark") >= repair_watermark)
    incomplete_df = explode_windows(missed_df, windows).filter(
        col("window_no") < first_open_window(windows)
    )
    unpublished_df = _create_window_state(spark, run, settings).unpublished_windows(
        latest_clock.batch_number, _first_unfinished_window(latest_clock, settings)
    )
    affected_df = materialize(
        incomplete_df.select("window_no").union(unpublished_df).distinct()
    )
    recomputed_df = recompute_window_stats(
        heartbeats(sinks.archive.read(), settings), affected_df, settings
    )
    standing.upsert_with_adjustments(sinks.stats, recomputed_df, settings)
    # Spark may retry the last batch, which would republish its windows with incomplete counts. The
    # earliest of them closed at most one millisecond before that batch's starting watermark.
    files.write_text_file(
        spark, progress_path, str(previous_clock.settled_t - settings.lateness_ms - 1)
    )


def _create_window_state(
    spark: SparkSession, run: StreamConfig, settings: Settings
) -> OpenWindowState:
    count_conditions = {"open_count": lit(True), "fail_count": col("failed")}
    return OpenWindowState(spark, run, settings, count_conditions)


def _first_unfinished_window(clock: EventClock, settings: Settings) -> int:
    """Return the number of the first window whose end the watermark has not yet passed."""
    return settings.windows.first_ending_after(
        clock.settled_t - settings.lateness_ms - 1
    )
