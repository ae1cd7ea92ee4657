"""Daily uptime and fault duration metrics per device."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    try_multiply,
)

from fleetpulse.functions.numbers import floor_div
from fleetpulse.functions.times import DAY_MS
from fleetpulse.operators.messages import faults, heartbeats
from fleetpulse.operators.presence import (
    WINDOWS_PER_BLOCK,
    mask_between,
    compute_device_presence,
)
from fleetpulse.settings import MINUTE_WINDOWS, DEFAULTS, Settings, Windows


def compute_daily_availability(
    messages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the fraction of windows per UTC day each device was on, and on without a fault."""
    windows_per_day = DAY_MS // settings.windows.slide_ms
    on_windows = col("on_windows")
    fault_windows = col("fault_windows")
    return _count_windows_per_day(
        heartbeats(messages, settings), settings.windows
    ).withColumns(
        {
            "on_share": on_windows / windows_per_day,
            "availability": (on_windows - fault_windows) / windows_per_day,
        }
    )


def rank_faulty_devices(
    messages: DataFrame,
    devices: DataFrame,
    top_n: int = 5,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the ``top_n`` devices per UTC day and site, ranked by clock minutes with a fault.

    Spark applies the limit within each task before the shuffle, so large sites do not cause skew.
    """
    rank_window = Window.partitionBy("day_start", "site").orderBy(
        desc("fault_minutes"), "dev_id"
    )
    return (
        _count_windows_per_day(faults(messages, settings), MINUTE_WINDOWS)
        .withColumnRenamed("fault_windows", "fault_minutes")
        .join(devices, "dev_id", "left")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("day_start", "site", "place", "dev_id", "model", "fault_minutes")
    )


def _count_windows_per_day(
    heartbeat_messages: DataFrame, windows: Windows
) -> DataFrame:
    """Count each device's on and faulty windows, grouped by the day the window starts."""
    windows_per_day, remainder = divmod(DAY_MS, windows.slide_ms)
    if remainder:
        raise ValueError(
            f"a day must be a whole number of slides, not of {windows.slide_ms} ms"
        )
    first_window = col("block") * WINDOWS_PER_BLOCK
    days = sequence(
        floor_div(first_window, windows_per_day),
        floor_div(first_window + (WINDOWS_PER_BLOCK - 1), windows_per_day),
    )
    day_mask = mask_between(
        col("day") * windows_per_day, (col("day") + 1) * windows_per_day
    )
    return (
        compute_device_presence(heartbeat_messages, windows)
        .withColumn("day", explode(days))
        .groupBy("dev_id", try_multiply("day", lit(DAY_MS)).alias("day_start"))
        .agg(
            F.sum(bit_count(day_mask.bitwiseAND(col("open")))).alias("on_windows"),
            F.sum(bit_count(day_mask.bitwiseAND(col("fail")))).alias("fault_windows"),
        )
        .filter("on_windows > 0")
    )
