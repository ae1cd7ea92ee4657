"""Per-message watermark tracking across micro-batches."""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, get, greatest, lit, size, when

from fleetpulse import files
from fleetpulse.functions.times import LONG_MIN
from fleetpulse.operators.watermark import ArrivalClock
from fleetpulse.runtime import broadcast_if_small, cached, fits_broadcast, total_bytes
from fleetpulse.streaming.batches import Batch, StreamConfig

_ARRIVAL_CLOCK = ArrivalClock()
_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class EventClock:
    """Event-time progress at the end of a batch.

    Attributes:
        batch_number: The batch number, or -1 before the first batch.
        last_arrival_ms: The latest arrival time so far.
        latest_t: The maximum event time so far, and at least 0.
        settled_t: The minimum clock value for any future message. It lags ``latest_t`` while more
            messages may share the last arrival time, as they do not advance each other's clock.
    """

    batch_number: int = -1
    last_arrival_ms: int = LONG_MIN
    latest_t: int = 0
    settled_t: int = 0


@dataclass(frozen=True)
class ClockUpdate:
    """The clock state ``before`` and ``after`` a batch, and the intermediate ``steps``."""

    before: EventClock
    after: EventClock
    steps: DataFrame

    def with_watermark(self, messages_df: DataFrame, lateness_ms: int) -> DataFrame:
        """Add the ``watermark`` in effect when each message in this batch arrived."""
        before = self.before
        is_later_arrival = col("arrived_ms") > before.last_arrival_ms
        initial_clock = when(is_later_arrival, before.latest_t).otherwise(
            before.settled_t
        )
        with_clock_df = _ARRIVAL_CLOCK.with_clock(
            _clamp_arrival_times(before, messages_df), self.steps
        )
        watermark = greatest("clock", initial_clock) - lateness_ms
        return with_clock_df.withColumn("watermark", watermark).drop("clock")


@contextmanager
def advancing_clock(
    messages_df: DataFrame, run: StreamConfig, batch: Batch
) -> Iterator[ClockUpdate]:
    """Yield the clock update for a batch, and persist the new clock if the block succeeds."""
    spark = messages_df.sparkSession
    before = _load_clock(spark, run, batch.number - 1) if batch.number else EventClock()
    if before.batch_number != batch.number - 1:
        raise RuntimeError(
            f"{run.checkpoint} has no clock for batch {batch.number - 1}"
        )

    is_out_of_order = col("arrived_ms") < before.last_arrival_ms
    messages_df = _clamp_arrival_times(
        before, messages_df.withColumn("out_of_turn", is_out_of_order)
    )
    with cached(
        _ARRIVAL_CLOCK.slots(messages_df, count_if("out_of_turn").alias("moved"))
    ) as slot_stats_df:
        slots_df = slot_stats_df.drop("moved")
        slot_bytes, last_arrival_ms, latest_t, out_of_order_count = (
            slot_stats_df.select(
                total_bytes(slots_df),
                greatest(F.max("last_arrival_ms"), lit(before.last_arrival_ms)),
                greatest(F.max("latest_t"), lit(before.latest_t)),
                F.sum("moved"),
            ).first()
        )
        if out_of_order_count:
            _LOG.warning(
                "%s: %d messages came out of turn, and count as arriving now",
                batch.name,
                out_of_order_count,
            )
        all_steps_df = _ARRIVAL_CLOCK.steps(
            messages_df, slots_df, fits_broadcast(slots_df, slot_bytes)
        )
        with cached(_ARRIVAL_CLOCK.per_slot(all_steps_df)) as steps_df:
            step_bytes, settled_t = steps_df.select(
                total_bytes(steps_df), _clock_at(last_arrival_ms, before)
            ).first()
            settled_t = latest_t if run.whole_instants else settled_t
            after = EventClock(batch.number, last_arrival_ms, latest_t, settled_t)
            yield ClockUpdate(before, after, broadcast_if_small(steps_df, step_bytes))
    files.write_text_file(
        spark, _clock_path(run, batch.number), json.dumps(asdict(after))
    )


def load_last_two_clocks(spark: SparkSession, run: StreamConfig) -> list[EventClock]:
    """Load the clocks from before and after the last batch whose output is complete."""
    return sorted(
        (_load_clock(spark, run, parity) for parity in (0, 1)),
        key=lambda c: c.batch_number,
    )


def _clock_at(arrived_ms: int, before: EventClock) -> Column:
    """Build an aggregate over a batch's steps that returns the clock at its last arrival time."""
    slot, offset_ms = divmod(arrived_ms, _ARRIVAL_CLOCK.slot_ms)
    num_started = size(
        F.filter("starts", lambda start: (col("slot") < slot) | (start <= offset_ms))
    )
    initial_clock = (
        before.latest_t if arrived_ms > before.last_arrival_ms else before.settled_t
    )
    return greatest(F.max(get("clocks", num_started - 1)), lit(initial_clock))


def _clamp_arrival_times(clock: EventClock, messages_df: DataFrame) -> DataFrame:
    """Clamp the arrival time of out-of-order records to the clock's latest arrival time."""
    return messages_df.withColumn(
        "arrived_ms", greatest("arrived_ms", lit(clock.last_arrival_ms))
    )


def _load_clock(
    spark: SparkSession, run: StreamConfig, batch_number: int
) -> EventClock:
    return EventClock(
        **json.loads(
            files.read_text_file(spark, _clock_path(run, batch_number)) or "{}"
        )
    )


def _clock_path(run: StreamConfig, batch_number: int) -> str:
    return run.state_path(f"clock-{batch_number % 2}.json")
