"""Exact backfill as a streaming job that recomputes windows whenever a late file arrives."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.operators import presence
from fleetpulse.operators.decode import decode_lines
from fleetpulse.operators.messages import heartbeats
from fleetpulse.operators.pruning import get_covering_periods, prefilter_by_windows
from fleetpulse.operators.statistics import to_stats_rows
from fleetpulse.runtime import cached
from fleetpulse.settings import DEFAULTS, Settings, TimeRange
from fleetpulse.sinks.outputs import EVENT_DAY_PARTITION, Sink, quarantine_rejects
from fleetpulse.sinks.parquet import AppendTable
from fleetpulse.sinks.stats_table import StatsTable
from fleetpulse.sources.archive import read_days
from fleetpulse.streaming.batches import Batch, StreamConfig, start_batches

_UPLOADED_HEARTBEAT_SCHEMA = "file_name string, dev_id string, t bigint, failed boolean"


def start_file_backfill(
    lines_df: DataFrame,
    read_archive: Callable[[Sequence[TimeRange]], DataFrame],
    stats_table: StatsTable,
    quarantine: Sink | None,
    run: StreamConfig,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Recompute the windows affected by the heartbeats in each batch of uploaded lines.

    Windows are fully recomputed from the archive and all uploads so far, so file order and
    duplicate uploads do not matter. ``late_files`` counts the files that contributed to a window.
    ``read_archive`` is called with the periods that each batch needs, as the archive may grow.
    """
    spark = lines_df.sparkSession
    windows = settings.windows
    uploads_table = AppendTable(
        spark,
        run.state_path("uploaded"),
        _UPLOADED_HEARTBEAT_SCHEMA,
        EVENT_DAY_PARTITION,
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(decode_lines(batch_df)) as decoded_df:
            heartbeats_df = heartbeats(
                quarantine_rejects(decoded_df, quarantine, batch.name), settings
            )
            uploads_table.append(EVENT_DAY_PARTITION.gather(heartbeats_df), batch.name)
            with cached(
                presence.get_distinct_windows(heartbeats_df, windows)
            ) as affected_df:
                periods = get_covering_periods(
                    affected_df, windows.start(), windows.end() - 1
                )
                archived_df = heartbeats(read_archive(periods), settings)
                combined_df = archived_df.unionByName(
                    read_days(uploads_table, periods), allowMissingColumns=True
                )
                stats_table.upsert(_recompute_stats(combined_df, affected_df, settings))

    return start_batches(lines_df, run, process_batch)


def _recompute_stats(
    heartbeats_df: DataFrame, affected_df: DataFrame, settings: Settings
) -> DataFrame:
    windows = settings.windows
    filtered_df = prefilter_by_windows(heartbeats_df, affected_df, windows)
    device_counts_df = presence.count_devices(
        presence.compute_device_presence(filtered_df, windows)
    )

    uploaded_df = presence.add_window_spans(
        filtered_df.filter("file_name IS NOT NULL"), windows
    )
    file_masks_df = presence.merge_masks(
        presence.explode_blocks(uploaded_df), {"bits": "bits"}, ["file_name"]
    )
    file_counts_df = presence.count_per_window(file_masks_df, {"late_files": "bits"})
    counts_df = device_counts_df.join(file_counts_df, "window_no").join(
        affected_df, "window_no", "left_semi"
    )
    return to_stats_rows(counts_df, settings)
