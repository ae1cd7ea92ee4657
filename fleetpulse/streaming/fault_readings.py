"""Streaming interval joins between faults and readings from the same device."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import StreamingQuery

from fleetpulse import schemas
from fleetpulse.functions.times import SECOND_MS
from fleetpulse.operators.decode import get_valid_messages, decode_json
from fleetpulse.operators.messages import has_fault_value, is_heartbeat
from fleetpulse.operators.range_join import interval_join
from fleetpulse.runtime import run_concurrently
from fleetpulse.settings import DEFAULTS, Settings
from fleetpulse.sinks.outputs import Sink
from fleetpulse.sinks.parquet import AppendTable
from fleetpulse.streaming.batches import Batch, StreamConfig
from fleetpulse.streaming.history import event_hour_partition, read_nearby_history
from fleetpulse.streaming.intake import StreamInput
from fleetpulse.streaming.watermarked import (
    DroppedRecordTracker,
    filter_above_watermark,
    with_event_time_watermark,
)

PAIR_SCHEMA = (
    "fault_partition bigint, fault_offset bigint, reading_partition bigint, reading_offset bigint, "
    "dev_id string, fault_t bigint, reading_t bigint, v string, unit string"
)

_FAULT_OR_READING_SCHEMA = f"{schemas.TOPIC_POSITION_SCHEMA}, {schemas.ARCHIVED_MESSAGE_SCHEMA}, is_fault boolean"


def start_fault_reading_join(
    source: StreamInput,
    pairs: Sink,
    run: StreamConfig,
    settings: Settings = DEFAULTS,
    metric: str = "temp",
    reach_ms: int = 30 * SECOND_MS,
) -> StreamingQuery:
    """Join faults to readings within ``reach_ms`` and append the matches as ``PAIR_SCHEMA`` rows.

    A pair is written as soon as both sides have arrived, however late. A watermarked join would
    drop late pairs and a join without a watermark would have unbounded state, so both sides are
    stored in a table partitioned by event hour. Each batch reads only the time ranges it needs.
    """
    spark = source.records.sparkSession
    partition_spec = event_hour_partition("t", "arrived_ms")
    history = AppendTable(
        spark, run.state_path("history"), _FAULT_OR_READING_SCHEMA, partition_spec
    )
    is_fault = is_heartbeat(settings) & has_fault_value(settings)

    def process_batch(messages_df: DataFrame, batch: Batch) -> None:
        relevant_df = messages_df.filter(is_fault | (col("metric") == metric))
        new_df = relevant_df.withColumn("is_fault", is_fault)
        history_df = read_nearby_history(history, batch, new_df, "t", reach_ms)
        new_fault_pairs_df = _join_faults_to_readings(
            new_df, history_df.unionByName(new_df), reach_ms
        )
        old_fault_pairs_df = _join_faults_to_readings(history_df, new_df, reach_ms)
        run_concurrently(
            spark,
            lambda: pairs.append(
                new_fault_pairs_df.unionByName(old_fault_pairs_df), batch.name
            ),
            lambda: history.append(partition_spec.gather(new_df), batch.name),
        )

    return source.start(run, process_batch)


def start_watermarked_fault_reading_join(
    records_df: DataFrame,
    pairs: Sink,
    run: StreamConfig,
    settings: Settings = DEFAULTS,
    metric: str = "temp",
    reach_ms: int = 30 * SECOND_MS,
    quarantine: Sink | None = None,
) -> StreamingQuery:
    """Join faults to readings with a stream-stream join, keeping only about a minute of state.

    The trade-off is that a message behind Spark's watermark at the start of its batch is never
    matched. It is quarantined as ``late``.
    """
    watermarked_df = with_event_time_watermark(
        get_valid_messages(decode_json(records_df)), settings
    )
    faults_df = filter_above_watermark(
        watermarked_df, is_heartbeat(settings) & col("failed")
    ).select("dev_id", *_record_id_columns("fault"), col("ts").alias("fault_ts"))
    readings_df = filter_above_watermark(
        watermarked_df, col("metric") == metric
    ).select(
        "dev_id",
        *_record_id_columns("reading"),
        "v",
        "unit",
        col("ts").alias("reading_ts"),
    )
    # Repeat the range condition on the timestamp columns so that Spark can evict old state.
    tolerance = expr(f"INTERVAL {reach_ms} MILLISECONDS")
    joined_df = interval_join(
        faults_df, "fault_t", readings_df, "reading_t", "dev_id", reach_ms
    ).filter(
        (col("reading_ts") >= col("fault_ts") - tolerance)
        & (col("reading_ts") <= col("fault_ts") + tolerance)
    )

    def get_late_reason(watermark_ms: int) -> Column:
        is_relevant = is_heartbeat(settings) & has_fault_value(settings) | (
            col("metric") == metric
        )
        return when(is_relevant & (col("t") <= watermark_ms), "late")

    tracker = DroppedRecordTracker(records_df, quarantine, get_late_reason, settings)
    pairs_df = joined_df.drop("fault_ts", "reading_ts")
    return tracker.start(pairs_df, run, lambda df, batch: pairs.append(df, batch.name))


def _join_faults_to_readings(
    fault_side_df: DataFrame, reading_side_df: DataFrame, reach_ms: int
) -> DataFrame:
    faults_df = fault_side_df.filter("is_fault").select(
        "dev_id", *_record_id_columns("fault")
    )
    readings_df = reading_side_df.filter("NOT is_fault").select(
        "dev_id", *_record_id_columns("reading"), "v", "unit"
    )
    return interval_join(
        faults_df, "fault_t", readings_df, "reading_t", "dev_id", reach_ms
    )


def _record_id_columns(prefix: str) -> list[Column]:
    return [
        col("topic_partition").alias(f"{prefix}_partition"),
        col("msg_offset").alias(f"{prefix}_offset"),
        col("t").alias(f"{prefix}_t"),
    ]
