"""Exact quantiles per key, without collecting all of a key's values in a single task."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, signum, sqrt, when

from fleetpulse.functions.columns import any_of
from fleetpulse.functions.numbers import ceil_div
from fleetpulse.operators.pruning import prefilter_by_keys
from fleetpulse.runtime import materialize


def exact_quantiles(
    df: DataFrame,
    key: str,
    value_col: str,
    percentiles: Mapping[str, int],
    count_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute each key's value count (``total``) and values at rank ``ceil(total * pct / 100)``.

    The first pass counts the values per bucket and finds the bucket containing each target rank.
    The second pass sorts the distinct values of those buckets only. Bucketing by the square root
    of the value limits both the buckets per key and the distinct values per bucket.

    Args:
        df: The input, with non-null keys. It is read twice.
        key: The column to group by.
        value_col: An integer column. Nulls are not counted.
        percentiles: The percentiles to return, by output column name; 100 gives the maximum.
        count_conditions: Conditions for additional row counts per key, by output column name.
    """
    count_conditions = count_conditions or {}
    value = col(value_col).cast("double")
    bucketed = df.withColumn(
        "bucket", (signum(value) * sqrt(F.abs(value))).cast("bigint")
    )
    ranks = {
        name: ceil_div(col("total") * pct, 100) for name, pct in percentiles.items()
    }

    contains_target_rank = any_of(
        rank.between(col("before") + 1, col("before") + col("size"))
        for rank in ranks.values()
    )
    target_buckets = materialize(
        _compute_bucket_totals(bucketed, key, value_col, count_conditions).filter(
            contains_target_rank | (col("total") == 0)
        )
    )
    bucket_keys = [key, "bucket"]
    histogram = (
        prefilter_by_keys(bucketed, target_buckets, bucket_keys)
        .groupBy(*bucket_keys, value_col)
        .count()
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*bucket_keys).orderBy(value_col)
    )
    quantiles = (
        F.min(when(col("reached") >= rank, col(value_col))).alias(name)
        for name, rank in ranks.items()
    )
    return (
        target_buckets.join(histogram, bucket_keys, "left")
        .withColumn("reached", col("before") + cumulative_count)
        .groupBy(key, "total", *count_conditions)
        .agg(*quantiles)
    )


def _compute_bucket_totals(
    bucketed: DataFrame,
    key: str,
    value_col: str,
    count_conditions: Mapping[str, Column],
) -> DataFrame:
    """Count the values in each bucket (``size``) and in all preceding buckets (``before``).

    Each row also includes its key's ``total`` and conditional counts.
    """
    key_window = Window.partitionBy(key)
    size = count(value_col)
    return bucketed.groupBy(key, "bucket").agg(
        size.alias("size"),
        (F.sum(size).over(key_window.orderBy("bucket")) - size).alias("before"),
        F.sum(size).over(key_window).alias("total"),
        *(
            F.sum(count_if(condition)).over(key_window).alias(name)
            for name, condition in count_conditions.items()
        ),
    )
