"""Device fleet statistics on Spark: active devices, faults, and late-arriving data."""

from fleetpulse.settings import DEFAULTS, Settings, TimeRange, Windows

__all__ = ["DEFAULTS", "Settings", "TimeRange", "Windows"]
