"""Fleet statistics using Spark's native watermark, windowed aggregation and state stores.

This is the cheapest way to feed a dashboard: a single query plan with no pass to sort the messages.
The trade-off is that lateness is evaluated once per micro-batch, so larger batches admit more late
records into a window. Records that Spark drops as too late are written to a separate sink.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    struct,
    timestamp_millis,
    unix_millis,
    when,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from fleetpulse import files
from fleetpulse.operators.decode import get_valid_messages, decode_json
from fleetpulse.operators.messages import is_heartbeat, with_fault_flag
from fleetpulse.operators.statistics import to_stats_rows
from fleetpulse.runtime import cached
from fleetpulse.settings import DEFAULTS, Settings, TimeRange, Windows
from fleetpulse.sinks.outputs import Sink
from fleetpulse.sinks.stats_table import StatsTable
from fleetpulse.streaming.batches import (
    Batch,
    BatchHandler,
    StreamConfig,
    start_stateful_batches,
)

_TIMESTAMP_RANGE = TimeRange.parse("0001-01-01 00:00:00", "9999-12-31 00:00:00")

CountingStrategy = Callable[[DataFrame, Settings], DataFrame]


def with_event_time_watermark(
    messages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the event-time column ``ts`` and a watermark advanced by messages of every metric.

    Spark closes a window when the watermark reaches its end rather than its last millisecond, so
    the delay is one millisecond less than the allowed lateness.
    """
    return (
        with_fault_flag(messages.filter(_TIMESTAMP_RANGE.holds("t")), settings)
        .withColumn("ts", timestamp_millis("t"))
        .withWatermark("ts", f"{_watermark_delay_ms(settings)} milliseconds")
    )


def filter_above_watermark(watermarked_df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows, referencing ``ts`` to prevent predicate pushdown below the watermark."""
    return watermarked_df.filter(when(isnotnull("ts"), condition))


def chained_counts(
    watermarked_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count running and faulty devices with chained aggregations: per device, then per ``window``."""
    return (
        filter_above_watermark(watermarked_df, is_heartbeat(settings))
        .groupBy(_sliding_window(settings.windows), "dev_id")
        .agg(bool_or("failed").alias("failed"))
        .groupBy("window")
        .agg(count("*").alias("open_count"), count_if("failed").alias("fail_count"))
    )


def joined_counts(
    watermarked_df: DataFrame, settings: Settings = DEFAULTS, how: str = "left"
) -> DataFrame:
    """Count running and faulty devices via a stream-stream join; ``inner`` drops fault-free windows."""

    def count_devices(condition: Column, count_column: str) -> DataFrame:
        grouped = filter_above_watermark(watermarked_df, condition).groupBy(
            _sliding_window(settings.windows), "dev_id"
        )
        return grouped.count().groupBy("window").agg(count("*").alias(count_column))

    open_counts = count_devices(is_heartbeat(settings), "open_count")
    fail_counts = count_devices(is_heartbeat(settings) & col("failed"), "fail_count")
    return open_counts.join(fail_counts, "window", how).fillna(0, ["fail_count"])


def start_watermarked_stats(
    records: DataFrame,
    stats: StatsTable,
    run: StreamConfig,
    settings: Settings = DEFAULTS,
    counting: CountingStrategy = chained_counts,
    quarantine: Sink | None = None,
) -> StreamingQuery:
    """Upsert each window's statistics once Spark's watermark passes the window.

    A heartbeat is quarantined as ``late`` if it misses all its windows, or ``partly_late`` if it
    misses only some.
    """
    windows = settings.windows
    counts = counting(
        with_event_time_watermark(get_valid_messages(decode_json(records)), settings),
        settings,
    )
    window_no = windows.last(unix_millis("window.start")).alias("window_no")
    stats_df = to_stats_rows(
        counts.select(window_no, "open_count", "fail_count"), settings
    )

    def get_late_reason(watermark_ms: int) -> Column:
        first_open = windows.first_ending_after(watermark_ms)
        reason = when(windows.last("t") < first_open, "late").otherwise("partly_late")
        return when(is_heartbeat(settings) & (windows.first("t") < first_open), reason)

    tracker = DroppedRecordTracker(records, quarantine, get_late_reason, settings)
    return tracker.start(stats_df, run, lambda batch_df, _: stats.upsert(batch_df))


@dataclass(frozen=True)
class DroppedRecordTracker:
    """Quarantines records fully or partly dropped by a query using :func:`with_event_time_watermark`.

    The input records are unioned with the query's results so that both share the same micro-batches.
    Spark filters late events using the watermark from before the previous batch, initially 0.

    Attributes:
        records: The query's input.
        quarantine: Receives the records with a reject reason: the decoder's, ``time_out_of_range``
            for times outside the timestamp range, or the one from ``lateness``. If None, the
            records are not captured.
        lateness: Maps a watermark to a column with the reason a message is too late, or null.
    """

    records: DataFrame
    quarantine: Sink | None
    lateness: Callable[[int], Column]
    settings: Settings

    def start(
        self, results: DataFrame, run: StreamConfig, handler: BatchHandler
    ) -> StreamingQuery:
        """Start an append-mode query that passes each batch's results to ``handler``."""
        if self.quarantine is None:
            return start_stateful_batches(results, run, handler, "append")

        def process_batch(batch_df: DataFrame, batch: Batch) -> None:
            with cached(batch_df) as cached_df:
                self._set_aside(
                    cached_df.filter("record IS NOT NULL").select("record.*"),
                    run,
                    batch,
                )
                handler(
                    cached_df.filter("result IS NOT NULL").select("result.*"), batch
                )

        combined_df = results.select(struct("*").alias("result")).unionByName(
            self.records.select(struct("*").alias("record")), allowMissingColumns=True
        )
        return start_stateful_batches(combined_df, run, process_batch, "append")

    def _set_aside(self, records: DataFrame, run: StreamConfig, batch: Batch) -> None:
        spark = records.sparkSession
        decoded_df = decode_json(records)
        in_range = _TIMESTAMP_RANGE.holds("t")
        previous_path, current_path = (
            run.state_path(f"watermarks-{(batch.number + n) % 2}") for n in (1, 0)
        )
        late_event_watermark, eviction_watermark = json.loads(
            files.read_text_file(spark, previous_path) or "[0, 0]"
        )
        time_reason = when(in_range, self.lateness(late_event_watermark)).otherwise(
            "time_out_of_range"
        )
        validated_df = decoded_df.withColumn(
            "reject_reason", coalesce("reject_reason", time_reason)
        )
        self.quarantine.append(
            validated_df.filter("reject_reason IS NOT NULL"), batch.name
        )
        max_event_ms = (
            decoded_df.filter(in_range).agg(zeroifnull(F.max("t"))).first()[0]
        )
        next_watermarks = [
            eviction_watermark,
            max(eviction_watermark, max_event_ms - _watermark_delay_ms(self.settings)),
        ]
        files.write_text_file(spark, current_path, json.dumps(next_watermarks))


def _watermark_delay_ms(settings: Settings) -> int:
    return max(settings.lateness_ms - 1, 0)


def _sliding_window(windows: Windows) -> Column:
    return window(
        "ts", f"{windows.size_ms} milliseconds", f"{windows.slide_ms} milliseconds"
    )
