"""End-to-end late data handling: the live job queues it as text and a backfill reprocesses it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from fleetpulse import files, schemas
from fleetpulse.operators.decode import decode_lines
from fleetpulse.operators.messages import heartbeats
from fleetpulse.operators.presence import explode_windows
from fleetpulse.operators.statistics import recompute_window_stats
from fleetpulse.plans.backfill import standing
from fleetpulse.runtime import materialize
from fleetpulse.settings import DEFAULTS, Settings
from fleetpulse.sinks.outputs import Sink, quarantine_rejects
from fleetpulse.sinks.parquet import AppendTable
from fleetpulse.sinks.stats_table import StatsTable
from fleetpulse.sinks.text import TextSink
from fleetpulse.sources.uploads import UploadDir
from fleetpulse.streaming.live_stats import LiveSinks


@dataclass(frozen=True)
class LateQueueResources:
    """The tables and queues shared by the live job and the backfill.

    Attributes:
        stats: Table of finalized windows, updated when they are recomputed.
        archive: Table of all valid messages.
        queue: Directory for heartbeats that were late for all their windows.
        fault_queue: Directory for the subset of those heartbeats that report a fault.
        unqueueable: Sink for late heartbeats that cannot be serialized as a text line, written as
            ``UNEXPORTABLE_SCHEMA`` rows.
    """

    stats: StatsTable
    archive: AppendTable
    queue: str
    fault_queue: str
    unqueueable: Sink

    def live_outputs(self) -> LiveSinks:
        """Build the sinks for the live job."""
        return LiveSinks(
            stats=self.stats,
            archive=self.archive,
            late=TextSink(self.queue, self.unqueueable),
            late_faults=TextSink(self.fault_queue, quarantine=None),
        )

    def recount_queued(self, settings: Settings = DEFAULTS) -> DataFrame:
        """Recompute each window with a queued heartbeat from the archive and upsert the results.

        The new rows do not depend on the stored ones, so this is safe to interrupt and rerun.

        Returns:
            The ``queued_heartbeats`` count for each ``window_start``.
        """
        spark = self.stats.spark
        windows = settings.windows
        lines_df = schemas.create_empty_df(spark, schemas.TEXT_LINE_SCHEMA)
        if files.exists(spark, self.queue):
            lines_df = UploadDir(spark, self.queue).lines()
        queued_df = quarantine_rejects(
            decode_lines(lines_df), quarantine=None, batch="queue"
        )
        by_window = explode_windows(queued_df, windows).groupBy("window_no")
        affected_df = materialize(by_window.agg(count("*").alias("queued_heartbeats")))
        recomputed_df = recompute_window_stats(
            heartbeats(self.archive.read(), settings), affected_df, settings
        )
        standing.upsert_with_adjustments(self.stats, recomputed_df, settings)
        return affected_df.select(
            windows.start().alias("window_start"), "queued_heartbeats"
        )
