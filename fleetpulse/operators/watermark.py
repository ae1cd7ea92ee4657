"""Per-message watermarks for detecting late data, evaluated in arrival order.

A message's *clock* is the maximum event time of all messages that arrived before it, with a lower
bound of 0. Its *watermark* is the clock minus the lateness bound, and the message is late for every
window whose last millisecond is at or before that watermark. Spark's built-in watermark advances
once per micro-batch; this one gives the same result regardless of how the input is batched.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from fleetpulse.functions.columns import ColumnOrName
from fleetpulse.functions.numbers import floor_div
from fleetpulse.functions.times import MINUTE_MS, SECOND_MS, saturating_add
from fleetpulse.operators.running import (
    preceding_rows_frame,
    max_of,
    with_running_totals,
)
from fleetpulse.runtime import broadcast_if_small, fits_broadcast, materialize
from fleetpulse.settings import Windows

SLOTS_PER_BUCKET = 3600


def first_open_window(
    windows: Windows, watermark: ColumnOrName = "watermark"
) -> Column:
    """Return the number of the earliest window that is still open at the watermark."""
    return windows.first(saturating_add(watermark, 1))


def is_late_for_all_windows(windows: Windows) -> Column:
    """Return whether all windows containing a row's ``t`` are closed at its ``watermark``."""
    return windows.last("t") < first_open_window(windows)


def is_late_for_any_window(windows: Windows) -> Column:
    """Return whether any window containing a row's ``t`` is closed at its ``watermark``."""
    return windows.first("t") < first_open_window(windows)


@dataclass(frozen=True)
class ArrivalClock:
    """Computes the clock as a step function of arrival time, without a global sort.

    Arrival time is divided into *slots*. The first pass computes the clock at the start of each
    slot. Only messages with a later event time can advance it, so the second pass sorts just those
    within each slot. The step table grows with the time range rather than the message volume.

    Attributes:
        slot_ms: The slot duration in milliseconds.
        keys: The columns to partition by. Each key has its own clock.
    """

    slot_ms: int = SECOND_MS
    keys: tuple[str, ...] = ()

    def slot(self) -> Column:
        """Return the slot containing a row's arrival time."""
        return floor_div("arrived_ms", self.slot_ms).alias("slot")

    def slots(self, messages: DataFrame, *aggregates: Column) -> DataFrame:
        """Compute ``latest_t``, ``last_arrival_ms`` and any extra ``aggregates`` per ``slot``."""
        return messages.groupBy(*self.keys, self.slot()).agg(
            F.max("t").alias("latest_t"),
            F.max("arrived_ms").alias("last_arrival_ms"),
            *aggregates,
        )

    def steps(
        self, messages: DataFrame, slots: DataFrame, broadcast_slots: bool
    ) -> DataFrame:
        """Compute the ``clock`` values per ``slot``, each valid from ``first_ms`` to ``last_ms``.

        Set ``broadcast_slots`` if ``slots`` is small enough to broadcast. Otherwise, messages are
        pre-aggregated to one row per arrival millisecond, which bounds the shuffle size per slot.
        """
        slot_key = [*self.keys, "slot"]
        t = col("t")
        start_clock = col("start_clock")
        if not broadcast_slots:
            messages = messages.groupBy(*self.keys, "arrived_ms").agg(
                F.max(t).alias("t")
            )
        # A step ends at each message that may advance the clock, and at the end of the slot.
        last_ms = when(t > start_clock, self._ms_in_slot()).otherwise(self.slot_ms - 1)
        preceding_steps = preceding_rows_frame(
            Window.partitionBy(*slot_key).orderBy("last_ms")
        )
        return (
            messages.select("*", self.slot())
            .join(self._with_earlier_t(slots, broadcast_slots), slot_key)
            .withColumn("start_clock", greatest("earlier_t", lit(0)))
            .groupBy(*slot_key, start_clock, last_ms.alias("last_ms"))
            .agg(F.max(t).alias("t"))
            .withColumns(
                {
                    "clock": greatest(start_clock, F.max(t).over(preceding_steps)),
                    "first_ms": zeroifnull(F.max("last_ms").over(preceding_steps) + 1),
                }
            )
            .groupBy(*slot_key, "clock")
            .agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"))
        )

    def steps_of(self, messages: DataFrame) -> DataFrame:
        """Materialize the slot aggregates (the first pass) and return the :meth:`steps`."""
        slots = materialize(self.slots(messages).drop("last_arrival_ms"))
        return self.steps(messages, slots, fits_broadcast(slots))

    def per_slot(self, steps: DataFrame) -> DataFrame:
        """Collect the steps of each ``slot`` into ``starts`` and ``clocks``, sorted by start."""
        sorted_steps = sort_array(collect_list(struct("first_ms", "clock")))
        return steps.groupBy(*self.keys, "slot").agg(
            sorted_steps["first_ms"].alias("starts"),
            sorted_steps["clock"].alias("clocks"),
        )

    def stored_steps(self, messages: DataFrame) -> DataFrame:
        """Run both passes over the messages and materialize the :meth:`per_slot` result."""
        return materialize(self.per_slot(self.steps_of(messages)))

    def with_clock(self, df: DataFrame, slot_steps: DataFrame) -> DataFrame:
        """Add ``clock`` to ``df``, a subset of the messages used to compute ``slot_steps``.

        Each message is joined to one :meth:`per_slot` row, and its step is found by binary search.
        """
        with_slot = df.select(
            "*", self.slot(), self._ms_in_slot().alias("ms"), lit(0).alias("at")
        )
        joined = with_slot.join(slot_steps, [*self.keys, "slot"])
        for power in reversed(range((self.slot_ms - 1).bit_length())):
            probe_index = f"at + {2**power}"
            next_index = expr(
                f"if(get(starts, {probe_index}) <= ms, {probe_index}, at)"
            )
            joined = joined.withColumn("at", next_index)
        # The generator blocks predicate pushdown, so a filter on clock cannot repeat the search.
        return joined.select(*df.columns, expr("explode(array(clocks[at])) AS clock"))

    def _with_earlier_t(self, slots: DataFrame, broadcast_slots: bool) -> DataFrame:
        """Add ``earlier_t``, the maximum event time over all preceding slots."""
        if broadcast_slots:
            preceding_slots = preceding_rows_frame(
                Window.partitionBy(*self.keys).orderBy("slot")
            )
            return broadcast(
                slots.withColumn("earlier_t", F.max("latest_t").over(preceding_slots))
            )
        aggregates = {"earlier_t": max_of("latest_t")}
        return with_running_totals(
            slots, "slot", SLOTS_PER_BUCKET, aggregates, keys=self.keys, inclusive=False
        )

    def _ms_in_slot(self) -> Column:
        return pmod("arrived_ms", lit(self.slot_ms))


def with_coarse_clock(
    df: DataFrame,
    messages: DataFrame,
    windows: Windows,
    lateness_bounds_ms: Iterable[int],
) -> DataFrame:
    """Add a coarse ``clock`` that closes the same windows as the exact one for each lateness bound.

    Event times are rounded down to the latest time at which a window closes. This leaves only a
    few steps per slide, so even months of steps can be broadcast. ``df`` must be a subset of
    ``messages``.
    """
    clock = ArrivalClock(slot_ms=5 * MINUTE_MS)
    t = greatest("t", lit(0))
    close_offsets = sorted(
        {
            (windows.size_ms - 1 + bound) % windows.slide_ms
            for bound in lateness_bounds_ms
        }
    )
    close_times = (
        t - pmod(t - offset, lit(windows.slide_ms)) for offset in close_offsets
    )
    rounded_t = greatest(lit(0), *close_times)
    arrival_bounds = materialize(
        messages.groupBy(rounded_t.alias("t"), clock.slot())
        .agg(array(F.min("arrived_ms"), F.max("arrived_ms")).alias("arrivals"))
        .select("t", explode("arrivals").alias("arrived_ms"))
    )
    return clock.with_clock(df, broadcast_if_small(clock.stored_steps(arrival_bounds)))
