"""Settings that must be consistent across the streaming job, backfills and reports."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime, timezone, tzinfo

from pyspark.sql import Column
from pyspark.sql.functions import lit, nvl, pmod, try_subtract

from fleetpulse.functions.columns import ColumnOrName, as_column
from fleetpulse.functions.numbers import floor_div
from fleetpulse.functions.times import TIMESTAMP_PATTERN, LONG_MIN, MINUTE_MS, SECOND_MS


@dataclass(frozen=True)
class TimeRange:
    """A half-open interval ``[start_ms, end_ms)`` in epoch milliseconds."""

    start_ms: int
    end_ms: int

    def __post_init__(self) -> None:
        if self.end_ms <= self.start_ms:
            raise ValueError(
                f"the range from {self.start_ms} to {self.end_ms} ms is empty"
            )

    @classmethod
    def parse(cls, start: str, end: str, tz: tzinfo = timezone.utc) -> TimeRange:
        """Parse two ``yyyy-MM-dd HH:mm:ss`` strings, raising ``ValueError`` on invalid input."""
        return cls(parse_clock_text(start, tz), parse_clock_text(end, tz))

    def widened_to(self, step_ms: int) -> TimeRange:
        """Return the smallest enclosing range aligned to multiples of ``step_ms``."""
        return TimeRange(
            self.start_ms // step_ms * step_ms, -(-self.end_ms // step_ms) * step_ms
        )

    def holds(self, time_col: ColumnOrName) -> Column:
        """Return a predicate that is true when the timestamp falls within this range."""
        return as_column(time_col).between(self.start_ms, self.end_ms - 1)


def parse_clock_text(text: str, tz: tzinfo = timezone.utc) -> int:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string into epoch milliseconds."""
    if not isinstance(text, str) or not re.fullmatch(TIMESTAMP_PATTERN, text):
        raise ValueError(f"expected a time as yyyy-MM-dd HH:mm:ss, got {text!r}")
    return int(datetime.fromisoformat(text).replace(tzinfo=tz).timestamp()) * SECOND_MS


@dataclass(frozen=True)
class Windows:
    """Sliding event-time windows. Window ``n`` spans ``[n * slide_ms, n * slide_ms + size_ms)``."""

    size_ms: int = 3 * MINUTE_MS
    slide_ms: int = MINUTE_MS

    def __post_init__(self) -> None:
        if not 0 < self.slide_ms <= self.size_ms:
            raise ValueError(
                f"need 0 < slide <= size, got {self.slide_ms} and {self.size_ms} ms"
            )

    @property
    def overlap(self) -> int:
        """The maximum number of windows that can contain the same timestamp."""
        return -(-self.size_ms // self.slide_ms)

    def first(self, time_col: ColumnOrName) -> Column:
        """Return the index of the earliest window containing a non-null timestamp."""
        full_slides, remainder_ms = divmod(self.size_ms, self.slide_ms)
        offset = lit(full_slides - 1)
        if remainder_ms:
            offset += (pmod(time_col, lit(self.slide_ms)) < remainder_ms).cast("int")
        return nvl(try_subtract(self.last(time_col), offset), lit(LONG_MIN))

    def last(self, time_col: ColumnOrName) -> Column:
        """Return the index of the latest window containing a timestamp."""
        return floor_div(time_col, self.slide_ms)

    def start(self, window_no: ColumnOrName = "window_no") -> Column:
        """Return the inclusive window start in epoch milliseconds."""
        return as_column(window_no) * self.slide_ms

    def end(self, window_no: ColumnOrName = "window_no") -> Column:
        """Return the exclusive window end in epoch milliseconds."""
        return self.start(window_no) + self.size_ms

    def first_ending_after(self, time_ms: int) -> int:
        """Return the index of the earliest window that ends after ``time_ms``."""
        return (time_ms - self.size_ms) // self.slide_ms + 1

    def starting_in(self, period: TimeRange) -> range:
        """Return the indices of the windows that start within ``period``."""
        return range(
            -(-period.start_ms // self.slide_ms), -(-period.end_ms // self.slide_ms)
        )

    def covered_from(self, period: TimeRange) -> TimeRange:
        """Return a time range covering all windows that start within ``period``."""
        return TimeRange(period.start_ms, period.end_ms + self.size_ms)


MINUTE_WINDOWS = Windows(MINUTE_MS, MINUTE_MS)


@dataclass(frozen=True)
class Settings:
    """Configuration for detecting active devices, faults and late data.

    Attributes:
        windows: Window spec. A device is active in every window containing one of its heartbeats.
        fleet_size: Denominator of the open rate.
        lateness_ms: Watermark delay relative to the maximum observed event time.
        heartbeat_metric: Metric name that identifies a heartbeat message.
        fault_value: Heartbeat value that indicates a fault, compared as a string.
        whole_rates: Whether to truncate rates to whole numbers, matching older stored data.
    """

    windows: Windows = Windows()
    fleet_size: int = 2000
    lateness_ms: int = 10 * SECOND_MS
    heartbeat_metric: str = "alive"
    fault_value: str = "2"
    whole_rates: bool = False

    def __post_init__(self) -> None:
        if self.fleet_size < 1:
            raise ValueError(f"the fleet size must be positive, got {self.fleet_size}")
        if self.lateness_ms < 0:
            raise ValueError(
                f"the lateness bound must not be negative, got {self.lateness_ms}"
            )


DEFAULTS = Settings()
