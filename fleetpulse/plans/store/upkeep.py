"""Maintenance jobs that update the statistics table without reading messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, try_divide, when

from fleetpulse.functions.columns import all_of
from fleetpulse.runtime import materialize
from fleetpulse.schemas import STATS_COLUMNS
from fleetpulse.sinks.outputs import Sink
from fleetpulse.sinks.stats_table import StatsTable

RATE_TOLERANCE = 1e-9


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the update with the highest ``write_seq`` per window, preserving its null values."""
    key, *value_columns = STATS_COLUMNS
    return updates.groupBy(key).agg(
        *(max_by(column, "write_seq").alias(column) for column in value_columns),
        F.max("write_seq").alias("write_seq"),
    )


def apply_updates(stats_table: StatsTable, updates: DataFrame) -> DataFrame:
    """Upsert each window's latest update, unless the table has the same or a newer version.

    Returns:
        The upserted rows, with ``action`` set to ``inserted`` or ``updated``.
    """
    with stats_table.writing():
        existing = stats_table.read().select(
            "window_start",
            col("write_seq").alias("held_seq"),
            lit("updated").alias("action"),
        )
        changes = materialize(
            get_latest_updates(updates)
            .join(existing, "window_start", "left")
            .filter("held_seq IS NULL OR write_seq > held_seq")
            .drop("held_seq")
            .fillna("inserted", ["action"])
        )
        stats_table.upsert(changes)
    return changes


def validate_stats_rows(stats_df: DataFrame) -> DataFrame:
    """Recompute rates for rows with valid counts and add a ``status`` to every row.

    The status is ``invalid`` for missing or inconsistent counts, ``ok`` if the stored rates were
    correct, and ``repaired`` otherwise.
    """
    open_count = col("open_count")
    fail_count = col("fail_count")
    fleet_size = col("device_amount")
    has_valid_counts = (
        (open_count >= 1) & fail_count.between(0, open_count) & (fleet_size >= 1)
    )
    rates = {
        "open_rate": try_divide(open_count, fleet_size),
        "fail_rate": try_divide(fail_count, open_count),
    }
    rates_match = all_of(
        F.abs(col(name) - rate) <= RATE_TOLERANCE for name, rate in rates.items()
    )
    status = (
        when(has_valid_counts & rates_match, "ok")
        .when(has_valid_counts, "repaired")
        .otherwise("invalid")
    )
    return stats_df.withColumn("status", status).withColumns(
        {
            name: when(has_valid_counts, rate).otherwise(col(name))
            for name, rate in rates.items()
        }
    )


def repair_rates(stats_table: StatsTable, invalid_sink: Sink, run_id: str) -> DataFrame:
    """Upsert corrected rates and append rows whose counts need recomputing to ``invalid_sink``.

    Returns:
        All rows, as validated by :func:`validate_stats_rows`.
    """
    with stats_table.writing():
        validated = materialize(validate_stats_rows(stats_table.read()))
        stats_table.upsert(validated.filter("status = 'repaired'"))
    invalid_sink.append(validated.filter("status = 'invalid'"), run_id)
    return validated.select(*STATS_COLUMNS, "status")
