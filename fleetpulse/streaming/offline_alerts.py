"""Alerts for devices that send no heartbeat for a full window length of event time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, lead, when
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions.numbers import floor_div
from fleetpulse.functions.times import saturating_add
from fleetpulse.operators.messages import heartbeats
from fleetpulse.settings import DEFAULTS, Settings
from fleetpulse.sinks.outputs import Sink
from fleetpulse.streaming.batches import (
    Batch,
    BatchStateTable,
    StreamConfig,
    pin_timing_settings,
)
from fleetpulse.streaming.clock import EventClock, advancing_clock
from fleetpulse.streaming.intake import StreamInput

ALERT_SCHEMA = "dev_id string, last_t bigint, offline_at bigint, was_faulty boolean"

_SESSION_SCHEMA = "dev_id string, first_t bigint, last_t bigint, last_fault_t bigint"


def start_offline_alerts(
    source: StreamInput, alerts: Sink, run: StreamConfig, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Append an ``ALERT_SCHEMA`` row once the watermark confirms a heartbeat timeout.

    Heartbeats behind the watermark are ignored. The rest are grouped into sessions, one per device
    and window-sized time bucket, so no gap within a session is long enough to trigger an alert.
    A session is evicted from state once the watermark passes its last heartbeat plus the timeout.
    """
    spark = source.records.sparkSession
    timeout_ms = settings.windows.size_ms
    pin_timing_settings(spark, run, settings)
    state = BatchStateTable(spark, run.state_path("bursts"), _SESSION_SCHEMA)

    def is_expired(clock: EventClock) -> Column:
        return col("last_t") < clock.settled_t - settings.lateness_ms - timeout_ms

    def process_batch(messages_df: DataFrame, batch: Batch) -> None:
        with advancing_clock(messages_df, run, batch) as clock_update:
            heartbeats_df = clock_update.with_watermark(
                heartbeats(messages_df, settings), settings.lateness_ms
            )
            new_df = _to_sessions(heartbeats_df.filter("t >= watermark"))
            pending_df = state.left_by(batch.number - 1).filter(
                ~is_expired(clock_update.before)
            )
            sessions_df = state.save(
                _merged(pending_df.unionByName(new_df), timeout_ms), batch
            )
            alerts.append(
                _build_offline_alerts(sessions_df, timeout_ms).filter(
                    is_expired(clock_update.after)
                ),
                batch.name,
            )

    return source.start(run, process_batch)


def _to_sessions(heartbeats_df: DataFrame) -> DataFrame:
    t = col("t")
    fault_t = when(col("failed"), t).alias("last_fault_t")
    return heartbeats_df.select(
        "dev_id", t.alias("first_t"), t.alias("last_t"), fault_t
    )


def _merged(sessions_df: DataFrame, timeout_ms: int) -> DataFrame:
    return sessions_df.groupBy(
        "dev_id", floor_div("last_t", timeout_ms).alias("stretch")
    ).agg(
        F.min("first_t").alias("first_t"),
        F.max("last_t").alias("last_t"),
        F.max("last_fault_t").alias("last_fault_t"),
    )


def _build_offline_alerts(sessions_df: DataFrame, timeout_ms: int) -> DataFrame:
    """Build an alert for each session that is not followed by another within ``timeout_ms``."""
    candidates_df = sessions_df.withColumns(
        {
            "next_t": lead("first_t").over(
                Window.partitionBy("dev_id").orderBy("first_t")
            ),
            "offline_at": saturating_add("last_t", timeout_ms),
            "was_faulty": equal_null("last_fault_t", "last_t"),
        }
    )
    return candidates_df.filter("next_t IS NULL OR next_t > offline_at")
