"""Running device counts per window, with one update for each newly seen device."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions.times import LONG_MIN
from fleetpulse.operators.messages import heartbeats
from fleetpulse.operators.numbering import (
    compute_partition_offsets,
    add_sort_positions,
    add_row_numbers,
)
from fleetpulse.operators.presence import explode_windows
from fleetpulse.operators.pruning import null_safe_anti_join
from fleetpulse.runtime import cached
from fleetpulse.settings import DEFAULTS, Settings, Windows
from fleetpulse.sinks.parquet import AppendTable
from fleetpulse.streaming.batches import (
    Batch,
    BatchStateTable,
    StreamConfig,
    pin_timing_settings,
)
from fleetpulse.streaming.history import event_hour_partition, read_nearby_history
from fleetpulse.streaming.intake import StreamInput

_UPDATE_SCHEMA = (
    "branch string, window_start bigint, dev_id string, first_arrived_ms bigint, "
    "running_count bigint"
)
_HEARTBEAT_SCHEMA = "dev_id string, t bigint, failed boolean, arrived_ms bigint"
_COUNTER_KEYS = ["window_start", "branch"]
_EXPLODED_ROWS_PER_TASK = 200_000


def update_log(spark: SparkSession, path: str) -> AppendTable:
    """Return the update log table, partitioned by the hour of the window start."""
    return AppendTable(
        spark,
        path,
        _UPDATE_SCHEMA,
        event_hour_partition("window_start", "first_arrived_ms"),
    )


def start_running_counts(
    stream_input: StreamInput,
    log: AppendTable,
    run: StreamConfig,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Number each window's devices in arrival order, for the ``open`` and ``fail`` branches.

    Windows never close. Devices are deduplicated against the :func:`update_log` itself, and each
    batch reads only the windows it affects. Ties in arrival time are broken by device ID.
    """
    spark = stream_input.records.sparkSession
    pin_timing_settings(spark, run, settings)
    buffer_state = BatchStateTable(
        spark, run.state_path("held_back"), _HEARTBEAT_SCHEMA
    )

    def release_ready_heartbeats(messages: DataFrame, batch: Batch) -> DataFrame:
        buffered_df = buffer_state.left_by(batch.number - 1)
        heartbeats_df = (
            heartbeats(messages, settings)
            .select(*buffered_df.columns)
            .union(buffered_df)
        )
        if run.whole_instants:
            return heartbeats_df
        arrivals = messages.select("arrived_ms").union(buffered_df.select("arrived_ms"))
        max_arrived_ms = arrivals.select(
            coalesce(F.max("arrived_ms"), lit(LONG_MIN))
        ).first()[0]
        buffer_state.save(
            heartbeats_df.filter(col("arrived_ms") == max_arrived_ms), batch
        )
        return heartbeats_df.filter(col("arrived_ms") < max_arrived_ms)

    def process_batch(messages: DataFrame, batch: Batch) -> None:
        exploded_df = _explode_heartbeats(
            release_ready_heartbeats(messages, batch), settings.windows
        )
        history_df = read_nearby_history(log, batch, exploded_df, "window_start")
        first_arrivals = exploded_df.groupBy(*_COUNTER_KEYS, "dev_id").agg(
            F.min("arrived_ms").alias("first_arrived_ms")
        )
        row_count = exploded_df.count()
        new_devices = null_safe_anti_join(
            first_arrivals, row_count, history_df, [*_COUNTER_KEYS, "dev_id"]
        )
        sort_keys = [*_COUNTER_KEYS, "first_arrived_ms", "dev_id"]
        num_partitions = row_count // _EXPLODED_ROWS_PER_TASK + 1
        with (
            cached(
                add_sort_positions(new_devices, sort_keys, num_partitions)
            ) as sorted_df,
            cached(
                _add_logged_offsets(
                    compute_partition_offsets(sorted_df, _COUNTER_KEYS), history_df
                )
            ) as offsets,
        ):
            log.append(
                add_row_numbers(sorted_df, offsets, _COUNTER_KEYS, "running_count"),
                batch.name,
            )

    return stream_input.start(run, process_batch)


def _explode_heartbeats(heartbeats_df: DataFrame, windows: Windows) -> DataFrame:
    """Explode each heartbeat into one row per window and branch it counts toward."""
    branches = when(col("failed"), lit(["open", "fail"])).otherwise(lit(["open"]))
    return explode_windows(heartbeats_df, windows).select(
        windows.start().alias("window_start"),
        explode(branches).alias("branch"),
        "dev_id",
        "arrived_ms",
    )


def _add_logged_offsets(offsets: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add each counter's highest logged count to its offsets so that numbering resumes there."""
    max_counts = history_df.groupBy(*_COUNTER_KEYS).agg(
        F.max("running_count").alias("so_far")
    )
    adjusted_offset = col("offset") + zeroifnull("so_far")
    return (
        offsets.join(max_counts, _COUNTER_KEYS, "left")
        .withColumn("offset", adjusted_offset)
        .drop("so_far")
    )
