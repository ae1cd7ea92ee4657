"""Data quality profiling and heavy-hitter detection for archived messages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    first,
    isnull,
    lag,
    length,
    lit,
    pmod,
    rank,
    row_number,
    when,
    xxhash64,
)

from fleetpulse.functions.columns import all_of, alias_columns
from fleetpulse.functions.numbers import floor_div
from fleetpulse.functions.times import DAY_MS, HOUR_MS, floor_to, saturating_add
from fleetpulse.operators.messages import filter_has_device_and_time
from fleetpulse.runtime import (
    broadcast_if_small,
    get_parallelism,
    materialize,
    materialize_as_table,
)
from fleetpulse.schemas import MESSAGE_FIELDS

DEVICE_BUCKETS = 1024

# Messages from the same device and time span are compared in the same task.
SPAN_MS = HOUR_MS // 2
SPAN_BUCKETS = 8192
# Target number of messages to sort per task (about 100 MB).
TASK_MESSAGES = 500_000

_GROUP_KEYS = ("day_start", "metric")
_DEVICE_TIME_KEYS = ("t", "dev_id", *_GROUP_KEYS, "span")


def profile_data_quality(messages: DataFrame, max_offset_ms: int = DAY_MS) -> DataFrame:
    """Count nulls, duplicates, conflicts and out-of-range timestamps per arrival day and metric."""
    earliest = saturating_add("arrived_ms", -max_offset_ms)
    latest = saturating_add("arrived_ms", max_offset_ms)
    annotated = messages.select(
        *MESSAGE_FIELDS,
        floor_to("arrived_ms", DAY_MS).alias("day_start"),
        when(~col("t").between(earliest, latest), 1).otherwise(0).alias("far_off"),
    )
    per_device = materialize_as_table(_count_per_device(annotated))

    def count_nulls(field: str) -> Column:
        return F.sum(when(isnull(field), col("messages")).otherwise(0))

    counts = {
        "messages": F.sum("messages"),
        "devices": count_distinct("dev_id"),
        "null_device": count_nulls("dev_id"),
        "null_time": count_nulls("t"),
        "null_value": F.sum("null_value"),
        "repeats": F.sum("repeats"),
    }
    totals = per_device.groupBy(*_GROUP_KEYS).agg(
        *alias_columns(counts),
        F.sum("far_off").alias("far_off"),
        F.max("longest_value").alias("longest_value"),
    )
    join_condition = all_of(equal_null(key, f"conflict_{key}") for key in _GROUP_KEYS)
    return (
        totals.join(_count_conflicts(per_device), join_condition, "left")
        .fillna(0, ["conflicts"])
        .select(*_GROUP_KEYS, *counts, "conflicts", "far_off", "longest_value")
    )


def _count_conflicts(per_device: DataFrame) -> DataFrame:
    """Count the (device, timestamp) pairs with conflicting values in each group."""
    return (
        filter_has_device_and_time(per_device)
        .groupBy(*(col(key).alias(f"conflict_{key}") for key in _GROUP_KEYS))
        .agg(F.sum("differing").alias("conflicts"))
    )


def _count_per_device(messages: DataFrame) -> DataFrame:
    """Aggregate counts per group and device, with a separate row for messages with null ``t``."""
    non_skewed, skewed = _split_skewed_messages(
        messages.withColumn("span", floor_div("t", SPAN_MS))
    )
    partial_counts = _count_per_message(non_skewed).unionByName(
        _count_per_timestamp(skewed)
    )
    return partial_counts.groupBy(
        *_GROUP_KEYS, "dev_id", isnull("t").alias("untimed")
    ).agg(
        F.max("t").alias("t"),
        *(
            F.sum(name).alias(name)
            for name in ("messages", "repeats", "null_value", "far_off")
        ),
        count_if("differ").alias("differing"),
        F.max("longest_value").alias("longest_value"),
    )


def _split_skewed_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return non-skewed messages repartitioned by device and ``span``, and skewed ones as is.

    Nearly all messages are distinct, so map-side aggregation would only waste memory. The
    exception is a hot (device, span) key that would dominate a task. Such keys are detected by
    counting hash buckets, and Spark pre-aggregates their messages and shuffles them by all fields.
    """
    bucket = pmod(xxhash64("dev_id", "span"), lit(SPAN_BUCKETS))
    bucket_sizes = dict(messages.groupBy(bucket).count().collect())
    total = sum(bucket_sizes.values())
    skew_threshold = max(TASK_MESSAGES // 2, 2 * total // SPAN_BUCKETS)
    is_skewed = bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold]
    )
    num_partitions = max(
        get_parallelism(messages.sparkSession), -(-total // TASK_MESSAGES)
    )
    return messages.filter(~is_skewed).repartition(
        num_partitions, "dev_id", "span"
    ), messages.filter(is_skewed)


def _count_per_message(non_skewed: DataFrame) -> DataFrame:
    """Compute each message's contribution to the counts, using one sort to find duplicates."""
    window_spec = Window.partitionBy(*_DEVICE_TIME_KEYS).orderBy(
        asc_nulls_last("v"), "s_id", "unit"
    )
    first_value = first("v").over(window_spec)
    previous_value = lag("v").over(window_spec)
    return non_skewed.select(
        *_DEVICE_TIME_KEYS,
        lit(1).alias("messages"),
        (row_number().over(window_spec) > rank().over(window_spec))
        .cast("int")
        .alias("repeats"),
        isnull("v").cast("int").alias("null_value"),
        "far_off",
        # Flag only the first value change, so each device and timestamp has at most one conflict.
        ((previous_value == first_value) & (previous_value != col("v"))).alias(
            "differ"
        ),
        length("v").alias("longest_value"),
    )


def _count_per_timestamp(skewed: DataFrame) -> DataFrame:
    """Compute the same counts as :func:`_count_per_message` with a two-stage aggregation.

    This avoids shuffling all messages for one device and timestamp into a single task.
    """
    deduplicated = skewed.groupBy(*_DEVICE_TIME_KEYS, "v", "s_id", "unit").agg(
        count("*").alias("copies"), F.sum("far_off").alias("far_off")
    )
    return deduplicated.groupBy(*_DEVICE_TIME_KEYS).agg(
        F.sum("copies").alias("messages"),
        F.sum(col("copies") - 1).alias("repeats"),
        F.sum(when(isnull("v"), col("copies")).otherwise(0)).alias("null_value"),
        F.sum("far_off").alias("far_off"),
        (F.min("v") < F.max("v")).alias("differ"),
        F.max(length("v")).alias("longest_value"),
    )


def find_heavy_hitters(messages: DataFrame, min_percent: int = 2) -> DataFrame:
    """Return the device IDs that sent at least ``min_percent`` of an arrival hour's messages.

    The first pass counts each hour's messages in a fixed number of hash buckets. An ID can only
    reach the threshold if its bucket does, so the second pass counts only the IDs in those buckets.
    This avoids shuffling nearly all devices while giving exact counts with no false negatives.
    """
    bucketed = messages.filter("dev_id IS NOT NULL").select(
        floor_to("arrived_ms", HOUR_MS).alias("hour_start"),
        pmod(F.hash("dev_id"), lit(DEVICE_BUCKETS)).alias("bucket"),
        "dev_id",
    )
    message_count = count("*").alias("messages_estimate")
    hourly_total = (
        F.sum(count("*")).over(Window.partitionBy("hour_start")).alias("hour_messages")
    )
    is_heavy = col("messages_estimate") * 100 >= col("hour_messages") * min_percent
    bucket_counts = bucketed.groupBy("hour_start", "bucket").agg(
        message_count, hourly_total
    )
    heavy_buckets = materialize(
        bucket_counts.filter(is_heavy).drop("messages_estimate")
    )
    return (
        bucketed.join(broadcast_if_small(heavy_buckets), ["hour_start", "bucket"])
        .groupBy("hour_start", "dev_id", "hour_messages")
        .agg(message_count)
        .filter(is_heavy)
    )
