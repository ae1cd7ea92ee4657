"""An additive backfill that can run while the live job writes to the same table.

The live job overwrites entire rows, which would discard a one-off increment. The late messages are
therefore stored with the table as a *persistent adjustment* that the live job applies to all later
writes. Regardless of write order, the result is the same as if the backfill had run last.
"""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, lit

from fleetpulse import files, schemas
from fleetpulse.operators.pruning import get_covering_periods, filter_by_periods
from fleetpulse.plans.backfill.additive import (
    add_device_counts,
    find_unmatched_messages,
)
from fleetpulse.plans.backfill.run import BackfillRun
from fleetpulse.runtime import cached
from fleetpulse.settings import Settings
from fleetpulse.sinks.outputs import Sink
from fleetpulse.sinks.parquet import checked_name
from fleetpulse.sinks.stats_table import StatsTable

LATE_LINE_SCHEMA = (
    f"run_id string, file_name string, line_no bigint, {schemas.MESSAGE_SCHEMA}"
)

_ADJUSTMENTS_DIR = "standing"


def add_standing(run: BackfillRun) -> None:
    """Commit an adjustment that adds late device counts to existing and future windows.

    Idempotent per run ID. No windows are inserted, and rows without late devices are unchanged.
    """
    stats = run.stats
    adjustment_dir = f"{_ADJUSTMENTS_DIR}/{checked_name(run.run_id)}"
    if _get_committed_path(stats, run.run_id):
        return
    # Ingest the files before locking the table so the live job is blocked only during the upsert.
    attempt_id = uuid4().hex
    messages = run.take_in_uploads().withColumn("run_id", lit(run.run_id))
    messages.sortWithinPartitions("t").write.parquet(
        stats.meta_path(adjustment_dir, attempt_id)
    )
    with stats.writing():
        if not _get_committed_path(stats, run.run_id):
            updated_rows = add_device_counts(
                stats.rows(), messages, run.settings
            ).filter("added_open > 0")
            stats.upsert(updated_rows, {f"{adjustment_dir}/receipt": attempt_id})


def upsert_with_adjustments(
    stats: StatsTable, rows: DataFrame, settings: Settings
) -> None:
    """Apply the table's adjustments to newly computed rows and upsert them. Idempotent."""
    with stats.writing():
        if (messages := _read_adjustment_messages(stats)) is None:
            stats.upsert(rows)
            return
        with cached(rows) as cached_rows:
            pruned_messages = filter_by_periods(
                messages,
                get_covering_periods(cached_rows, "window_start", "window_end"),
            )
            run_scoped_messages = pruned_messages.withColumn(
                "dev_id", concat_ws("/", "run_id", "dev_id")
            )
            stats.upsert(add_device_counts(cached_rows, run_scoped_messages, settings))


def write_unmatched_lines(stats: StatsTable, unmatched_sink: Sink, run_id: str) -> None:
    """Write a run's lines that currently match no stored window, using ``LATE_LINE_SCHEMA``."""
    with stats.writing():
        if not (path := _get_committed_path(stats, checked_name(run_id))):
            raise ValueError(f"{stats.path} has no standing addition called {run_id}")
        messages = stats.spark.read.schema(LATE_LINE_SCHEMA).parquet(path)
        unmatched_sink.append(find_unmatched_messages(messages, stats.rows()), run_id)


def _get_committed_path(stats: StatsTable, run_id: str) -> str:
    """Return the path to a run's messages, or an empty string if its adjustment is uncommitted."""
    attempt_id = files.read_text_file(
        stats.spark, stats.meta_path(_ADJUSTMENTS_DIR, run_id, "receipt")
    )
    return attempt_id and stats.meta_path(_ADJUSTMENTS_DIR, run_id, attempt_id)


def _read_adjustment_messages(stats: StatsTable) -> DataFrame | None:
    run_ids = files.list_names(stats.spark, stats.meta_path(_ADJUSTMENTS_DIR))
    paths = [path for run_id in run_ids if (path := _get_committed_path(stats, run_id))]
    return stats.spark.read.schema(LATE_LINE_SCHEMA).parquet(*paths) if paths else None
