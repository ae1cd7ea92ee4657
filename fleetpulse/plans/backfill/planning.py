"""Reports for assessing the scope and impact of a backfill before running it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    when,
)

from fleetpulse.functions.numbers import floor_div
from fleetpulse.functions.times import DAY_MS, SECOND_MS, parse_timestamp_ms
from fleetpulse.operators import presence
from fleetpulse.operators.messages import heartbeats, aggregate_by_device_time
from fleetpulse.operators.pruning import prefilter_by_windows
from fleetpulse.operators.range_join import range_join
from fleetpulse.operators.running import sum_of, with_running_totals
from fleetpulse.operators.runs import find_window_runs
from fleetpulse.runtime import materialize
from fleetpulse.settings import DEFAULTS, Settings


def plan_backfill_ranges(
    late_messages: DataFrame, stored_stats: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the fewest window start ranges that cover exactly the windows with late heartbeats."""
    windows = settings.windows
    late_heartbeats = heartbeats(late_messages, settings).select("dev_id", "t")
    ranges = materialize(
        find_window_runs(
            presence.get_distinct_windows(late_heartbeats, windows)
        ).select(
            windows.start("run_first").alias("range_start"),
            windows.start(col("run_last") + 1).alias("range_end"),
            col("run_rows").alias("affected_windows"),
        )
    )
    # Treat stored window starts as points with a null dev_id so one range join handles both inputs.
    window_starts = stored_stats.select(col("window_start").alias("t"))
    points = late_heartbeats.unionByName(window_starts, allowMissingColumns=True)
    return (
        range_join(points, "t", ranges, "range_start", "range_end")
        .groupBy(*ranges.columns)
        .agg(
            count_if(isnull("dev_id")).alias("stored_windows"),
            count("dev_id").alias("late_heartbeats"),
            count_distinct("dev_id").alias("devices"),
        )
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse user-entered ranges into ``start_ms`` and ``end_ms`` with a validation ``status``."""
    start = parse_timestamp_ms("start_text")
    end = parse_timestamp_ms("end_text")
    status = (
        when(start < end, "ok")
        .when(end <= start, "empty_range")
        .otherwise("bad_argument")
    )
    return requests.select(
        "request_id",
        status.alias("status"),
        start.alias("start_ms"),
        end.alias("end_ms"),
    )


def validate_requests(
    requests: DataFrame, stored_stats: DataFrame, late_messages: DataFrame
) -> DataFrame:
    """Validate requested ranges and count the stored windows and late messages in each valid one.

    Each count is the difference of two running totals, so overlapping requests add no extra work.
    """
    parsed = parse_requests(requests)
    bounds = (
        parsed.filter("status = 'ok'")
        .unpivot("request_id", ["start_ms", "end_ms"], "bound", "bound_ms")
        .select(
            "request_id",
            when(col("bound") == "end_ms", 1).otherwise(-1).alias("sign"),
            (floor_div("bound_ms", SECOND_MS) - 1).alias("second"),
        )
    )
    counts_per_second = (
        stored_stats.select("window_start")
        .unionByName(late_messages.select("t"), allowMissingColumns=True)
        .groupBy(floor_div(coalesce("window_start", "t"), SECOND_MS).alias("second"))
        .agg(count("window_start").alias("windows"), count("t").alias("lines"))
    )
    running_totals = with_running_totals(
        counts_per_second.unionByName(bounds, allowMissingColumns=True),
        "second",
        DAY_MS // SECOND_MS,
        {"windows_so_far": sum_of("windows"), "lines_so_far": sum_of("lines")},
    )
    request_counts = running_totals.groupBy("request_id").agg(
        F.sum(col("sign") * col("windows_so_far")).alias("stored_windows"),
        F.sum(col("sign") * col("lines_so_far")).alias("late_messages"),
    )
    return parsed.join(request_counts, "request_id", "left")


def audit_overcounts(
    late_messages: DataFrame, archive: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each window's additive increments with the true increase over the archive."""
    windows = settings.windows
    late_heartbeats = heartbeats(late_messages, settings)
    increments = materialize(
        presence.explode_windows(aggregate_by_device_time(late_heartbeats), windows)
        .groupBy("window_no")
        .agg(count("*").alias("added_open"), count_if("failed").alias("added_fail"))
    )
    archived_heartbeats = prefilter_by_windows(
        heartbeats(archive, settings), increments, windows
    )
    archived_presence = presence.compute_device_presence(
        archived_heartbeats, windows
    ).withColumnsRenamed({"open": "known_open", "fail": "known_fail"})
    joined_presence = (
        presence.compute_device_presence(late_heartbeats, windows)
        .join(archived_presence, ["dev_id", "block"], "left")
        .fillna(0, ["known_open", "known_fail"])
    )
    delta_masks = {
        "true_open": presence.subtract_mask("open", "known_open"),
        "true_fail": presence.subtract_mask("fail", "known_fail"),
    }
    comparison = increments.join(
        presence.count_per_window(joined_presence, delta_masks), "window_no", "left"
    )
    return comparison.fillna(0, list(delta_masks)).select(
        windows.start().alias("window_start"),
        "added_open",
        "added_fail",
        *delta_masks,
        (col("added_open") - col("true_open")).alias("excess_open"),
        (col("added_fail") - col("true_fail")).alias("excess_fail"),
    )
