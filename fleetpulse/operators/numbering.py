"""Row numbering within groups that are too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from fleetpulse.runtime import broadcast_if_small, get_shuffle_partitions


def add_sort_positions(
    df: DataFrame, order_cols: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Sort globally by a unique sort key and add ``part`` (partition ID) and ``position``.

    Positions are unique, increase in sort order, and are consecutive within a partition. Spark
    resamples the range boundaries on every action, so materialize or cache the result before
    reusing it. ``num_partitions`` defaults to the number of shuffle partitions.
    """
    num_partitions = num_partitions or get_shuffle_partitions(df.sparkSession)
    sorted_df = df.repartitionByRange(num_partitions, *order_cols).sortWithinPartitions(
        *order_cols
    )
    return sorted_df.withColumns(
        {"part": spark_partition_id(), "position": monotonically_increasing_id()}
    )


def compute_partition_offsets(sorted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``offset`` per key and ``part`` that maps positions to 1-based row numbers."""
    cumulative_count = F.sum(count("*")).over(Window.partitionBy(*keys).orderBy("part"))
    return sorted_df.groupBy(*keys, "part").agg(
        (cumulative_count - F.max("position")).alias("offset")
    )


def add_row_numbers(
    sorted_df: DataFrame, offsets: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Number each key's rows using :func:`compute_partition_offsets`. ``offsets`` is read twice."""
    return (
        sorted_df.join(broadcast_if_small(offsets), [*keys, "part"])
        .withColumn(output_col, col("position") + col("offset"))
        .drop("part", "position", "offset")
    )
