"""Add group-level aggregates to each row when group sizes may be heavily skewed."""

from pyspark.sql import Column, DataFrame


def with_group_aggregates(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add aggregates over the rows that share a non-null key. ``df`` is read twice.

    A window function would process an entire group in one task. So would a plain join, because
    Spark splits a skewed key only if both sides come directly from a shuffle. The rebalance hint
    gives the aggregated side its own shuffle.
    """
    return df.join(df.groupBy(key).agg(*aggregates).hint("rebalance"), key)
