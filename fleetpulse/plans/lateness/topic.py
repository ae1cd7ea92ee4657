"""Watermark analysis for a recorded topic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    lead,
    least,
    lit,
    zeroifnull,
)

from fleetpulse.functions.times import (
    LONG_MAX,
    MINUTE_MS,
    WEEK_MS,
    difference,
    floor_to,
    saturating_add,
)
from fleetpulse.operators.decode import decode_json
from fleetpulse.operators.messages import is_heartbeat
from fleetpulse.operators.running import max_of, min_of, with_running_totals
from fleetpulse.operators.watermark import (
    SLOTS_PER_BUCKET,
    ArrivalClock,
    is_late_for_all_windows,
)
from fleetpulse.runtime import broadcast_if_small, materialize, materialize_as_table
from fleetpulse.settings import DEFAULTS, Settings


def find_late_by_slowest_partition(
    records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return heartbeats that are late for all windows under the slowest partition's watermark."""
    columns = ("topic_partition", "msg_offset", "dev_id", "t")
    decoded = materialize_as_table(
        decode_json(records).select(*columns, "metric", "arrived_ms")
    )
    clock_steps = broadcast_if_small(
        materialize(ArrivalClock().per_slot(_compute_min_clock_steps(decoded)))
    )
    heartbeats_with_clock = ArrivalClock().with_clock(
        decoded.filter(is_heartbeat(settings)), clock_steps
    )
    watermark = (col("clock") - settings.lateness_ms).alias("watermark")
    return heartbeats_with_clock.select(*columns, watermark).filter(
        is_late_for_all_windows(settings.windows)
    )


def _compute_min_clock_steps(decoded: DataFrame) -> DataFrame:
    """Compute the minimum event-time clock across topic partitions as a step function.

    A partition's clock is constant until its next record and never decreases. The minimum at a
    given time is therefore the minimum over all steps ending at or after that time, which avoids
    a cross join of arrivals and partitions. One sentinel record per partition carries forward the
    clocks of idle partitions.
    """
    sentinels = decoded.select(
        "topic_partition", lit(LONG_MAX).alias("arrived_ms")
    ).distinct()
    with_sentinels = decoded.unionByName(sentinels, allowMissingColumns=True)
    partition_steps = materialize(
        ArrivalClock(keys=("topic_partition",)).steps_of(with_sentinels)
    )
    later_slot_minimums = with_running_totals(
        partition_steps.groupBy("slot").agg(F.min("clock").alias("least")),
        "slot",
        SLOTS_PER_BUCKET,
        {"least_later": min_of("least")},
        inclusive=False,
        descending=True,
    )
    descending_window = Window.partitionBy("slot").orderBy(desc("last_ms"))
    return (
        partition_steps.join(later_slot_minimums, "slot")
        .select(
            "slot",
            least(F.min("clock").over(descending_window), "least_later").alias("clock"),
            zeroifnull(lead("last_ms").over(descending_window) + 1).alias("first_ms"),
            "last_ms",
        )
        .groupBy("slot", "clock")
        .agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"))
    )


def compute_progress_per_minute(
    records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute message and reject counts, watermark, lag and advance per minute of arrival time."""
    minute_stats = materialize(
        decode_json(records)
        .groupBy(floor_to("arrived_ms", MINUTE_MS).alias("minute_start"))
        .agg(
            count("*").alias("messages"),
            count("reject_reason").alias("rejected"),
            (greatest(F.max("t"), lit(0)) - settings.lateness_ms).alias(
                "own_watermark"
            ),
        )
    )
    with_previous_watermark = with_running_totals(
        minute_stats,
        "minute_start",
        WEEK_MS,
        {"previous": max_of("own_watermark")},
        inclusive=False,
    )
    watermark = greatest("previous", "own_watermark")
    return with_previous_watermark.select(
        "minute_start",
        "messages",
        "rejected",
        watermark.alias("watermark"),
        difference(saturating_add("minute_start", MINUTE_MS), watermark).alias(
            "lag_ms"
        ),
        difference(watermark, "previous").alias("advance_ms"),
    )
