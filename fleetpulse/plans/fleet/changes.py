"""Window-over-window changes in fleet counts: device churn and incident detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from fleetpulse.operators.messages import faults, heartbeats
from fleetpulse.operators.presence import (
    count_per_window,
    count_devices,
    compute_device_presence,
    compute_presence_with_previous,
    subtract_mask,
)
from fleetpulse.operators.range_join import range_join
from fleetpulse.operators.runs import find_window_runs
from fleetpulse.runtime import materialize
from fleetpulse.settings import DEFAULTS, Settings


def compute_window_churn(
    messages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the devices that turned on, turned off, became faulty or recovered in each window."""
    presence = compute_presence_with_previous(
        heartbeats(messages, settings), settings.windows
    )
    churn_masks = {
        "open_count": "open",
        "came_on": subtract_mask("open", "was_open"),
        "went_off": subtract_mask("was_open", "open"),
        "turned_faulty": subtract_mask("fail", "was_fail"),
        "recovered": subtract_mask("open", "fail").bitwiseAND(col("was_fail")),
    }
    counts = count_per_window(presence, churn_masks)
    return counts.select(settings.windows.start().alias("window_start"), *churn_masks)


def detect_incidents(
    messages: DataFrame,
    settings: Settings = DEFAULTS,
    min_devices: int = 5,
    min_fail_percent: int = 25,
    min_windows: int = 3,
) -> DataFrame:
    """Find runs of consecutive windows with a fleet fault rate of at least ``min_fail_percent``."""
    windows = settings.windows
    open_count = col("open_count")
    fail_count = col("fail_count")
    breaching_windows = (
        count_devices(compute_device_presence(heartbeats(messages, settings), windows))
        .filter(
            (open_count >= min_devices)
            & (fail_count > 0)
            & (fail_count * 100 >= open_count * min_fail_percent)
        )
        .withColumn("peak_fail_rate", fail_count / open_count)
    )
    incidents = materialize(
        find_window_runs(breaching_windows, {"peak_fail_rate": F.max})
        .filter(col("run_rows") >= min_windows)
        .select(
            windows.start("run_first").alias("incident_start"),
            windows.end("run_last").alias("incident_end"),
            col("run_rows").alias("alarming_windows"),
            "peak_fail_rate",
        )
    )
    incident_faults = range_join(
        faults(messages, settings), "t", incidents, "incident_start", "incident_end"
    )
    return incident_faults.groupBy(*incidents.columns).agg(
        count_distinct("dev_id").alias("faulty_devices")
    )
