"""The statistics table: one row per window, keyed by ``window_start``."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from fleetpulse import files, schemas
from fleetpulse.functions.times import WEEK_MS
from fleetpulse.settings import TimeRange
from fleetpulse.sinks.parquet import KeyedTable, PartitionSpec, checked_name

# Four weeks is about 40,000 rows: cheap to rewrite without creating many small files.
PARTITION_SPAN_MS = 4 * WEEK_MS


class StatsTable(KeyedTable):
    """The window statistics table. Also supports reading an unpartitioned Parquet snapshot.

    Two optional columns track lineage: ``write_seq`` identifies the last update applied to a row,
    and ``late_files`` is the number of uploaded files included when it was recomputed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{schemas.STATS_SCHEMA}, write_seq bigint, late_files bigint"
        partition_spec = PartitionSpec.by_time(
            "period_start", "window_start", PARTITION_SPAN_MS
        )
        super().__init__(spark, path, schema, "window_start", partition_spec)

    def rows(self, *extra_cols: str) -> DataFrame:
        """Read all rows, selecting the seven statistics columns plus ``extra_cols``."""
        return self.read().select(*schemas.STATS_COLUMNS, *extra_cols)

    def scan(self, period: TimeRange) -> DataFrame:
        """Read the windows that start within ``period``, using partition pruning."""
        partition_range = TimeRange(
            period.start_ms - PARTITION_SPAN_MS + 1, period.end_ms
        )
        partition_filter = isnull("period_start") | partition_range.holds(
            "period_start"
        )
        df = self.read(partition_filter & period.holds("window_start"))
        return df.select(*schemas.STATS_COLUMNS)

    def upsert_once(
        self, run_id: str, compute_updates: Callable[[], DataFrame]
    ) -> DataFrame:
        """Apply a read-modify-write update, such as an increment, exactly once.

        ``compute_updates`` reads the table and returns the rows to upsert. The write lock is held
        across both steps, and a commit marker is recorded under ``run_id``. A retry recomputes the
        updates if there is no marker and is a no-op otherwise.

        Returns:
            The rows written by that run, including any extra columns from ``compute_updates``.
        """
        run_dir = f"runs/{checked_name(run_id)}"
        with self.writing():
            if attempt_id := files.read_text_file(
                self.spark, self.meta_path(run_dir, "recorded")
            ):
                return self.spark.read.parquet(self.meta_path(run_dir, attempt_id))
            updates_df, attempt_id = compute_updates(), uuid4().hex
            updates_df.write.parquet(self.meta_path(run_dir, attempt_id))
            materialized_df = self.spark.read.schema(updates_df.schema).parquet(
                self.meta_path(run_dir, attempt_id)
            )
            self.upsert(materialized_df, {f"{run_dir}/recorded": attempt_id})
            return materialized_df


def init_stats_table(snapshot_df: DataFrame, path: str) -> StatsTable:
    """Upsert a snapshot into the statistics table at ``path`` and return the table."""
    table = StatsTable(snapshot_df.sparkSession, path)
    table.upsert(snapshot_df)
    return table
