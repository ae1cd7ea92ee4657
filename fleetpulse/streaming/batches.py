"""Micro-batch execution with restart-safe outputs and state.

Spark retries an incomplete batch with the same batch number and input. To stay idempotent, each
batch writes its output under its own name and depends only on the previous batch's state.
"""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from fleetpulse import files, schemas
from fleetpulse.runtime import SHUFFLE_PARTITIONS_KEY
from fleetpulse.settings import Settings
from fleetpulse.sinks.parquet import replace_partitions


@dataclass(frozen=True)
class StreamConfig:
    """Runtime configuration for a streaming job.

    Attributes:
        checkpoint: A shared directory for the job's progress and state; a restart resumes from it.
        trigger_seconds: The micro-batch trigger interval. If unset, the job processes all
            available data and then stops.
        whole_instants: Whether the source keeps records with the same arrival time in one batch.
            If false, jobs that depend on arrival order defer the effect of a batch's last arrival
            timestamp until a later record arrives.
        state_partitions: The number of partitions for Spark's state stores, fixed on the first
            start. Defaults to the session's number of shuffle partitions.
    """

    checkpoint: str
    trigger_seconds: int | None = None
    whole_instants: bool = False
    state_partitions: int | None = None

    def state_path(self, name: str) -> str:
        """Return the path for job-managed state within the checkpoint directory."""
        return files.join(self.checkpoint, "carry", name)


@dataclass(frozen=True)
class Batch:
    """A micro-batch's ``number`` and a ``name`` that is unique across streams."""

    number: int
    name: str


BatchHandler = Callable[[DataFrame, Batch], None]


def start_batches(
    stream: DataFrame,
    run: StreamConfig,
    handler: BatchHandler,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch of a stream to ``handler``."""
    stream_id = _get_stream_id(stream.sparkSession, run)
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", run.checkpoint)
        .foreachBatch(
            lambda rows, number: handler(rows, Batch(number, f"{stream_id}-{number}"))
        )
    )
    if run.trigger_seconds is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{run.trigger_seconds} seconds").start()


def start_stateful_batches(
    stream: DataFrame, run: StreamConfig, handler: BatchHandler, output_mode: str
) -> StreamingQuery:
    """Like :func:`start_batches`, for a stream with stateful aggregations or joins."""
    conf = stream.sparkSession.conf
    original_partitions = conf.get(SHUFFLE_PARTITIONS_KEY)
    # A query copies the session config when it starts, so the override can be reverted afterwards.
    conf.set(SHUFFLE_PARTITIONS_KEY, run.state_partitions or original_partitions)
    try:
        return start_batches(stream, run, handler, output_mode)
    finally:
        conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)


def pin_timing_settings(
    spark: SparkSession, run: StreamConfig, settings: Settings
) -> None:
    """Pin the window and lateness settings to the checkpoint, raising if they have changed."""
    window_desc = (
        f"windows of {settings.windows.size_ms}/{settings.windows.slide_ms} ms"
    )
    pin_setting(spark, run, "timing", f"{window_desc}, bound {settings.lateness_ms} ms")


def pin_setting(spark: SparkSession, run: StreamConfig, name: str, value: str) -> None:
    """Persist a setting on the first start, and raise if a restart uses a different value."""
    pinned_value = files.read_text_file(spark, run.state_path(name))
    if not pinned_value:
        files.write_text_file(spark, run.state_path(name), value)
    elif pinned_value != value:
        raise ValueError(
            f"{run.checkpoint} was started with {pinned_value}; use a new checkpoint"
        )


@dataclass(frozen=True)
class BatchStateTable:
    """State passed from one micro-batch to the next, stored alongside the checkpoint.

    Even and odd batches write to alternate partitions, so a retried batch can still read the
    previous batch's state and at most two versions exist at a time.
    """

    spark: SparkSession
    path: str
    layout: str

    def left_by(self, batch_number: int) -> DataFrame:
        """Read the state saved by one of the last two batches; empty if it saved none."""
        partition_dir = files.join(self.path, f"turn={batch_number % 2}")
        if not files.exists(self.spark, partition_dir):
            return schemas.create_empty_df(self.spark, self.layout)
        state_df = self.spark.read.schema(
            f"{self.layout}, batch_number bigint"
        ).parquet(partition_dir)
        return state_df.filter(col("batch_number") == batch_number).drop("batch_number")

    def save(self, rows: DataFrame, batch: Batch) -> DataFrame:
        """Save a batch's state and return the stored rows."""
        batch_cols = {
            "batch_number": lit(batch.number).cast("long"),
            "turn": lit(batch.number % 2),
        }
        state_df = rows.select(*schemas.column_names(self.layout)).withColumns(
            batch_cols
        )
        replace_partitions(state_df, "turn").parquet(self.path)
        return self.left_by(batch.number)


def _get_stream_id(spark: SparkSession, run: StreamConfig) -> str:
    """Get or create a per-checkpoint ID, so that a fresh start cannot overwrite older batches."""
    path = run.state_path("stream_id")
    stream_id = files.read_text_file(spark, path)
    if not stream_id:
        stream_id = f"s{uuid4().hex[:12]}"
        files.write_text_file(spark, path, stream_id)
    return stream_id
