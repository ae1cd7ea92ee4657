"""Device clock skew and arrival delay, measured between event time and arrival time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, percentile_approx, when

from fleetpulse.functions.times import HOUR_MS, difference, floor_to
from fleetpulse.operators.messages import filter_has_device_and_time
from fleetpulse.operators.quantiles import exact_quantiles
from fleetpulse.settings import DEFAULTS, Settings

DELAY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def compute_clock_skew(messages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute each device's exact median clock offset and check it against the lateness bound.

    The offset is event time minus arrival time.
    """
    bound_ms = settings.lateness_ms
    median = col("median_offset_ms")
    percentiles = {"median_offset_ms": 50, "max_offset_ms": 100}
    count_conditions = {"ahead_messages": col("offset_ms") > bound_ms}
    offsets = filter_has_device_and_time(messages).withColumn(
        "offset_ms", difference("t", "arrived_ms")
    )
    skew_status = (
        when(median > bound_ms, "ahead")
        .when(median < -bound_ms, "behind")
        .otherwise("ok")
    )
    return exact_quantiles(
        offsets, "dev_id", "offset_ms", percentiles, count_conditions
    ).select(
        "dev_id",
        col("total").alias("messages"),
        *percentiles,
        *count_conditions,
        skew_status.alias("verdict"),
    )


def compute_delay_quantiles(
    messages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the median and tail delay per arrival hour using a mergeable sketch."""
    estimates = percentile_approx(
        "delay_ms", list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        messages.filter("t IS NOT NULL")
        .withColumn("delay_ms", difference("arrived_ms", "t"))
        .groupBy(floor_to("arrived_ms", HOUR_MS).alias("hour_start"))
        .agg(
            count("*").alias("messages"),
            count_if(col("delay_ms") > settings.lateness_ms).alias("over_bound"),
            *(
                estimates[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
        )
    )
