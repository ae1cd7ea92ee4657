"""Entry points that run the streaming jobs on the recordings in a data directory.

Each function replays a recording through one job in a new working directory and returns the job's
final output table.
"""

from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions.times import HOUR_MS
from fleetpulse.plans.backfill import standing
from fleetpulse.plans.backfill.run import create_run_on_copy
from fleetpulse.runtime import WorkDir, run_concurrently
from fleetpulse.settings import DEFAULTS
from fleetpulse.sinks.outputs import (
    archive_table,
    late_table,
    line_quarantine,
    payload_quarantine,
)
from fleetpulse.sinks.parquet import AppendTable
from fleetpulse.sinks.stats_table import StatsTable
from fleetpulse.sinks.text import UNEXPORTABLE_SCHEMA
from fleetpulse.sources import tables
from fleetpulse.streaming import landing
from fleetpulse.streaming.batches import StreamConfig
from fleetpulse.streaming.device_status import StatusTable, start_device_status
from fleetpulse.streaming.fault_readings import (
    PAIR_SCHEMA,
    start_fault_reading_join,
    start_watermarked_fault_reading_join,
)
from fleetpulse.streaming.intake import StreamInput
from fleetpulse.streaming.late_files import start_file_backfill
from fleetpulse.streaming.late_queue import LateQueueResources
from fleetpulse.streaming.live_stats import LiveSinks, repair_stats, start_live_stats
from fleetpulse.streaming.offline_alerts import ALERT_SCHEMA, start_offline_alerts
from fleetpulse.streaming.replay import (
    replay_topic,
    replay_uploads,
    running_on,
    plan_batch_periods,
)
from fleetpulse.streaming.running_counts import start_running_counts, update_log
from fleetpulse.streaming.two_branch import (
    RATES_SCHEMA,
    BranchOutputs,
    start_two_branch_stats,
)
from fleetpulse.streaming.watermarked import start_watermarked_stats

Outputs = TypeVar("Outputs")

# Spark's native watermark drops rows based on batch boundaries, so use fixed arrival-time intervals.
WATERMARKED_BATCH_MS = 3 * HOUR_MS


def fleet_stats_stream(
    spark: SparkSession, data_dir: str, max_ahead_ms: int | None = None
) -> DataFrame:
    """Return the live job's statistics, with late heartbeats routed to a separate table."""
    work_dir = WorkDir(spark)
    outputs = LiveSinks(
        StatsTable(spark, work_dir / "stats"), late_table(spark, work_dir / "late")
    )
    _replay(spark, data_dir, work_dir, start_live_stats, outputs, max_ahead_ms)
    return outputs.stats.rows()


def clock_guarded_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live statistics, quarantining messages that are future-dated by clock skew."""
    return fleet_stats_stream(spark, data_dir, max_ahead_ms=DEFAULTS.lateness_ms)


def late_capture_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heartbeats queued for backfill because all their windows had already closed."""
    work_dir = WorkDir(spark)
    late_sink = late_table(spark, work_dir / "late")
    _replay(spark, data_dir, work_dir, start_live_stats, LiveSinks(late=late_sink))
    return late_sink.read()


def stream_with_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics after running the live job and backfilling all late data."""
    work_dir = WorkDir(spark)
    outputs = LiveSinks(
        stats=StatsTable(spark, work_dir / "stats"),
        missed=late_table(spark, work_dir / "missed"),
        archive=archive_table(spark, work_dir / "archive"),
    )
    repair_stats(outputs, _replay(spark, data_dir, work_dir, start_live_stats, outputs))
    return outputs.stats.rows()


def late_queue_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics after reprocessing the late heartbeats queued by the live job."""
    work_dir = WorkDir(spark)
    resources = LateQueueResources(
        stats=StatsTable(spark, work_dir / "stats"),
        archive=archive_table(spark, work_dir / "archive"),
        queue=work_dir / "queue",
        fault_queue=work_dir / "fault_queue",
        unqueueable=AppendTable(spark, work_dir / "unqueueable", UNEXPORTABLE_SCHEMA),
    )
    _replay(spark, data_dir, work_dir, start_live_stats, resources.live_outputs())
    queued_counts = resources.recount_queued()
    return (
        resources.stats.rows()
        .join(queued_counts, "window_start", "left")
        .fillna(0, ["queued_heartbeats"])
    )


def backfill_during_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored statistics after concurrent writes by the live job and a backfill."""
    work_dir = WorkDir(spark)
    recording = tables.get_archive_recording(spark, data_dir)
    backfill = create_run_on_copy(spark, data_dir, work_dir)
    quarantine = AppendTable(spark, work_dir / "unusable", UNEXPORTABLE_SCHEMA)

    def start_query(messages: DataFrame, run: StreamConfig) -> StreamingQuery:
        return start_live_stats(
            StreamInput(messages, quarantine), LiveSinks(backfill.stats), run
        )

    periods = plan_batch_periods(recording, at_least=3)
    with running_on(recording, work_dir / "replay", start_query) as process_period:
        for index, period in enumerate(periods):
            backfill_tasks = [partial(standing.add_standing, backfill)] * (
                index == len(periods) // 2
            )
            run_concurrently(spark, partial(process_period, period), *backfill_tasks)
    unmatched_table = AppendTable(
        spark, work_dir / "unplaced", standing.LATE_LINE_SCHEMA
    )
    standing.write_unmatched_lines(backfill.stats, unmatched_table, backfill.run_id)
    return backfill.stats.rows()


def two_branch_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rates for windows with a fault, counting running and faulty devices separately."""
    work_dir = WorkDir(spark)
    rates = AppendTable(spark, work_dir / "rates", RATES_SCHEMA)
    outputs = BranchOutputs(
        rates,
        late_table(spark, work_dir / "late_heartbeats"),
        late_table(spark, work_dir / "late_faults"),
    )
    _replay(spark, data_dir, work_dir, start_two_branch_stats, outputs)
    return rates.read()


def message_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive of all valid topic messages, partitioned by event date."""
    work_dir = WorkDir(spark)
    archive = archive_table(spark, work_dir / "archive")
    _replay(spark, data_dir, work_dir, landing.start_archiving, archive)
    return archive.read()


def dedup_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's messages with resent duplicates removed."""
    work_dir = WorkDir(spark)
    deduplicated_table = landing.distinct_message_table(spark, work_dir / "messages")
    _replay(spark, data_dir, work_dir, landing.start_deduplication, deduplicated_table)
    return deduplicated_table.read().drop(deduplicated_table.partition.name)


def running_window_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of each window's running counts, updated for every new device."""
    work_dir = WorkDir(spark)
    log = update_log(spark, work_dir / "updates")
    _replay(spark, data_dir, work_dir, start_running_counts, log)
    return log.read().drop(log.partition.name)


def device_offline_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised for devices that stopped reporting for three minutes."""
    work_dir = WorkDir(spark)
    alerts = AppendTable(spark, work_dir / "alerts", ALERT_SCHEMA)
    _replay(spark, data_dir, work_dir, start_offline_alerts, alerts)
    return alerts.read()


def fault_reading_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fault to its device's temperature readings within 30 seconds."""
    work_dir = WorkDir(spark)
    pairs = AppendTable(spark, work_dir / "pairs", PAIR_SCHEMA)
    _replay(spark, data_dir, work_dir, start_fault_reading_join, pairs)
    return pairs.read()


def fault_reading_watermarked_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join faults to readings with Spark's stream-stream join, which evicts state by watermark."""
    work_dir = WorkDir(spark)
    pairs = AppendTable(spark, work_dir / "pairs", PAIR_SCHEMA)
    _replay_watermarked(
        spark, data_dir, work_dir, start_watermarked_fault_reading_join, pairs
    )
    return pairs.read()


def device_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's status (on, faulty or off) at the end of the topic."""
    work_dir = WorkDir(spark)
    table = StatusTable(spark, work_dir / "status")
    replay_topic(
        tables.topic_messages(spark, data_dir),
        work_dir / "replay",
        lambda records, run: start_device_status(records, table, run),
    )
    return table.statuses()


def fleet_stats_watermarked_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics using Spark's native watermark, which advances once per micro-batch."""
    work_dir = WorkDir(spark)
    stats = StatsTable(spark, work_dir / "stats")
    _replay_watermarked(spark, data_dir, work_dir, start_watermarked_stats, stats)
    return stats.rows()


def backfill_files_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows backfilled as late files arrived, each with its source file count."""
    work_dir = WorkDir(spark)
    stats = StatsTable(spark, work_dir / "stats")
    quarantine = line_quarantine(spark, work_dir / "quarantine")
    replay_uploads(
        tables.late_lines(spark, data_dir),
        work_dir / "replay",
        lambda lines, run: start_file_backfill(
            lines,
            lambda _: tables.device_messages(spark, data_dir),
            stats,
            quarantine,
            run,
        ),
    )
    return stats.rows("late_files")


def _replay(
    spark: SparkSession,
    data_dir: str,
    work_dir: WorkDir,
    start: Callable[[StreamInput, Outputs, StreamConfig], StreamingQuery],
    outputs: Outputs,
    max_ahead_ms: int | None = None,
) -> StreamConfig:
    """Replay the topic through a job that takes a :class:`StreamInput`, quarantining rejects."""
    quarantine = payload_quarantine(spark, work_dir / "quarantine")
    return replay_topic(
        tables.topic_messages(spark, data_dir),
        work_dir / "replay",
        lambda records, run: start(
            StreamInput(records, quarantine, max_ahead_ms), outputs, run
        ),
    )


def _replay_watermarked(
    spark: SparkSession,
    data_dir: str,
    work_dir: WorkDir,
    start: Callable[..., StreamingQuery],
    outputs: Outputs,
) -> None:
    """Replay the topic through a job using Spark's native watermark, quarantining dropped rows."""
    quarantine = payload_quarantine(spark, work_dir / "quarantine")
    replay_topic(
        tables.topic_messages(spark, data_dir),
        work_dir / "replay",
        lambda records, run: start(records, outputs, run, quarantine=quarantine),
        WATERMARKED_BATCH_MS,
    )
