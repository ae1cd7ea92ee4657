"""Inputs shared by all backfills: the uploaded files and the statistics table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from fleetpulse.operators.decode import decode_lines
from fleetpulse.runtime import WorkDir, run_concurrently, materialize_as_table
from fleetpulse.settings import DEFAULTS, Settings
from fleetpulse.sinks.outputs import Sink, line_quarantine, quarantine_rejects
from fleetpulse.sinks.stats_table import StatsTable, init_stats_table
from fleetpulse.sources import tables
from fleetpulse.sources.uploads import UploadDir, write_bundles

RUN_ID = "backfill"


@dataclass(frozen=True)
class BackfillRun:
    """A single backfill of a statistics table from a directory of uploaded text files.

    Attributes:
        run_id: Run identifier. Reuse the same ID to retry an interrupted run.
        uploads: Directory of text files to ingest.
        stats: Statistics table to update.
        quarantine: Sink for lines that cannot be decoded. If ``None``, such a line fails the run.
        settings: Window, fleet size and message code settings.
    """

    run_id: str
    uploads: UploadDir
    stats: StatsTable
    quarantine: Sink | None
    settings: Settings = DEFAULTS

    def take_in_uploads(self) -> DataFrame:
        """Decode the uploaded lines once, quarantine rejects and return the valid messages."""
        decoded = decode_lines(self.uploads.numbered_lines())
        rejected_line = when(isnotnull("reject_reason"), col("line"))
        materialized = materialize_as_table(decoded.withColumn("line", rejected_line))
        return quarantine_rejects(materialized, self.quarantine, self.run_id)


def create_run_on_copy(
    spark: SparkSession, data_dir: str, work_dir: WorkDir
) -> BackfillRun:
    """Copy the late lines and statistics to ``work_dir`` and create a run over the copies."""
    uploads, stats = run_concurrently(
        spark,
        lambda: write_bundles(tables.late_lines(spark, data_dir), work_dir / "uploads"),
        lambda: init_stats_table(
            tables.window_stats(spark, data_dir), work_dir / "stats"
        ),
    )
    return BackfillRun(
        RUN_ID, uploads, stats, line_quarantine(spark, work_dir / "quarantine")
    )
