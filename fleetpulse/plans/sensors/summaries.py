"""Sliding-window aggregation of sensor readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, sequence

from fleetpulse.functions.numbers import floor_div
from fleetpulse.operators.messages import filter_numeric_readings
from fleetpulse.operators.presence import explode_windows, add_window_spans
from fleetpulse.runtime import get_parallelism
from fleetpulse.schemas import MESSAGE_FIELDS
from fleetpulse.settings import DEFAULTS, Settings

_SENSOR_KEYS = "dev_id", "s_id", "metric", "unit"
# Target number of (message, window) pairs per task.
_PAIRS_PER_TASK = 1_500_000
# Bucket width in window lengths, large enough that few readings belong to two buckets.
_WINDOW_LENGTHS_PER_BUCKET = 20


def summarise_sensor_windows(
    messages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the count, min, max and mean of deduplicated readings per sensor, unit and window.

    There are about as many groups as readings, so map-side aggregation would only waste memory.
    The readings are shuffled once, by sensor and window bucket, with a partition count that scales
    with the message count. This spreads a high-volume sensor across buckets to limit skew.
    """
    windows = settings.windows
    num_partitions = max(
        get_parallelism(messages.sparkSession),
        -(-messages.count() * windows.overlap // _PAIRS_PER_TASK),
    )
    first_bucket, last_bucket, window_bucket = (
        floor_div(column, _WINDOW_LENGTHS_PER_BUCKET * windows.overlap)
        for column in ("first_window", "last_window", "window_no")
    )
    deduplicated = (
        add_window_spans(filter_numeric_readings(messages, settings), windows)
        .select(
            *MESSAGE_FIELDS,
            "value",
            explode(sequence(first_bucket, last_bucket)).alias("stretch"),
        )
        .repartition(num_partitions, *_SENSOR_KEYS, "stretch")
        .distinct()
    )
    return (
        explode_windows(deduplicated, windows)
        .filter(window_bucket == col("stretch"))
        .groupBy(*_SENSOR_KEYS, "stretch", windows.start().alias("window_start"))
        .agg(
            count("*").alias("readings"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
        )
        .drop("stretch")
    )
