"""Forecast the active device count from daily and weekly seasonality in the stored history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    pmod,
    try_divide,
)

from fleetpulse.functions.numbers import floor_div
from fleetpulse.functions.times import DAY_MS, MINUTE_MS, WEEK_MS
from fleetpulse.settings import DEFAULTS, Settings, TimeRange

SLOT_MS = 10 * MINUTE_MS
SLOTS_PER_DAY = DAY_MS // SLOT_MS
SLOTS_PER_WEEK = WEEK_MS // SLOT_MS

# A slot's observed mean outweighs the seasonal prior once the slot has more rows than this.
PATTERN_WEIGHT = 60


def build_weekly_profile(history: DataFrame) -> DataFrame:
    """Estimate ``open_count`` for each ten-minute slot (``cell``) of the week; always 1,008 rows.

    Slot means are smoothed towards a seasonal prior: the time-of-day mean scaled by a day-of-week
    factor. The prior is pooled across all days, which stabilizes slots with little or no history.
    """
    observed = history.filter("open_count IS NOT NULL").select(
        _slot_of_week(), "open_count"
    )
    all_slots = history.sparkSession.range(SLOTS_PER_WEEK).toDF("cell")
    slot_stats = (
        observed.unionByName(all_slots, allowMissingColumns=True)
        .groupBy("cell")
        .agg(
            F.sum(coalesce("open_count", lit(0.0))).alias("total"),
            count("open_count").alias("rows"),
        )
    )
    total = col("total")
    row_count = col("rows")
    daily_profile = col("daily")
    by_time_of_day = Window.partitionBy(col("cell") % SLOTS_PER_DAY)
    by_weekday = Window.partitionBy(floor_div("cell", SLOTS_PER_DAY))
    global_mean = observed.select(coalesce(avg("open_count"), lit(0.0))).scalar()
    time_of_day_mean = try_divide(
        F.sum(total).over(by_time_of_day), F.sum(row_count).over(by_time_of_day)
    )
    weekday_factor = try_divide(
        F.sum(total).over(by_weekday), F.sum(row_count * daily_profile).over(by_weekday)
    )
    seasonal_prior = daily_profile * coalesce(weekday_factor, lit(1.0))
    smoothed_mean = (total + PATTERN_WEIGHT * seasonal_prior) / (
        row_count + PATTERN_WEIGHT
    )
    return slot_stats.withColumn(
        "daily", coalesce(time_of_day_mean, global_mean)
    ).select("cell", greatest(smoothed_mean, lit(0.0)).alias("forecast"))


def forecast_period(
    stats_df: DataFrame, period: TimeRange, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each window in a period with its ``actual`` count and ``forecast`` from prior data."""
    window_numbers = settings.windows.starting_in(period)
    profile = build_weekly_profile(
        stats_df.filter(col("window_start") < period.start_ms)
    )
    return (
        stats_df.sparkSession.range(window_numbers.start, window_numbers.stop)
        .select(settings.windows.start("id").alias("window_start"))
        .select("window_start", _slot_of_week())
        .join(broadcast(profile), "cell")
        .join(stats_df.filter(period.holds("window_start")), "window_start", "left")
        .select("window_start", col("open_count").alias("actual"), "forecast")
    )


def _slot_of_week() -> Column:
    return floor_div(pmod("window_start", lit(WEEK_MS)), SLOT_MS).alias("cell")
