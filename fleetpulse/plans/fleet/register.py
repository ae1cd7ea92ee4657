"""Fleet statistics that join heartbeats with the device registry.

Heartbeats are aggregated per device before the join, so a high-volume device ID cannot skew it.
The registry grows with the fleet, so it has no broadcast hint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    try_divide,
    when,
)

from fleetpulse.functions.numbers import ceil_div
from fleetpulse.operators.messages import heartbeats
from fleetpulse.operators.presence import (
    mask_between,
    count_devices,
    compute_device_presence,
)
from fleetpulse.operators.pruning import filter_by_periods
from fleetpulse.operators.running import WINDOWS_PER_BUCKET, sum_of, with_running_totals
from fleetpulse.operators.statistics import with_rates
from fleetpulse.settings import DEFAULTS, Settings, TimeRange


def compute_in_service_stats(
    messages: DataFrame,
    devices: DataFrame,
    period: TimeRange,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute counts and rates over in-service devices for every window starting in ``period``."""
    windows = settings.windows
    window_range = windows.starting_in(period)
    service_start = greatest(
        ceil_div("commissioned_ms", windows.slide_ms), lit(window_range.start)
    )
    service_end = least(
        ceil_div("retired_ms", windows.slide_ms), lit(window_range.stop)
    )
    service_spans = devices.select(
        "dev_id", service_start.alias("joins"), service_end.alias("leaves")
    )
    service_spans = service_spans.filter("joins < leaves")

    heartbeats_df = heartbeats(
        filter_by_periods(messages, [windows.covered_from(period)]), settings
    )
    in_service_mask = mask_between("joins", "leaves")
    in_service_presence = (
        compute_device_presence(heartbeats_df, windows)
        .join(service_spans, "dev_id")
        .withColumns(
            {mask: col(mask).bitwiseAND(in_service_mask) for mask in ("open", "fail")}
        )
    )
    series = (
        _compute_fleet_sizes(service_spans, window_range)
        .join(count_devices(in_service_presence), "window_no", "left")
        .fillna(0, ["open_count", "fail_count"])
        .select(
            windows.start().alias("window_start"),
            "open_count",
            "fail_count",
            "device_amount",
        )
    )
    return with_rates(series, settings.whole_rates)


def _compute_fleet_sizes(service_spans: DataFrame, window_range: range) -> DataFrame:
    """Count in-service devices per window as a running sum of additions and retirements."""
    all_windows = service_spans.sparkSession.range(
        window_range.start, window_range.stop
    ).toDF("window_no")
    net_changes = (
        all_windows.withColumn("change", lit(0))
        .union(service_spans.select("joins", lit(1)))
        .union(
            service_spans.filter(col("leaves") < window_range.stop).select(
                "leaves", lit(-1)
            )
        )
        .groupBy("window_no")
        .agg(F.sum("change").alias("change"))
    )
    aggregates = {"device_amount": sum_of("change")}
    return with_running_totals(net_changes, "window_no", WINDOWS_PER_BUCKET, aggregates)


def compute_site_stats(
    messages: DataFrame, devices: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute counts and rates per site and window, grouping unknown sites under null."""
    device_sites = devices.filter("site IS NOT NULL").select("dev_id", "site")
    presence = compute_device_presence(heartbeats(messages, settings), settings.windows)
    counts = count_devices(presence.join(device_sites, "dev_id", "left"), by=["site"])
    site_sizes = device_sites.groupBy("site").agg(count("*").alias("device_amount"))
    site_counts = counts.join(site_sizes, "site", "left").select(
        "site",
        settings.windows.start().alias("window_start"),
        "open_count",
        "fail_count",
        "device_amount",
    )
    return with_rates(site_counts, settings.whole_rates)


def compute_fault_rates_by_model(
    messages: DataFrame, devices: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the fraction of active device time spent faulty, per model and firmware."""
    per_device = (
        compute_device_presence(
            heartbeats(messages, settings), settings.windows, with_bounds=False
        )
        .groupBy("dev_id")
        .agg(
            F.sum(bit_count("open")).alias("on_windows"),
            F.sum(bit_count("fail")).alias("fault_windows"),
        )
    )
    return (
        devices.join(per_device, "dev_id", "left")
        .fillna(0, ["on_windows", "fault_windows"])
        .groupBy("model", "firmware")
        .agg(
            count("*").alias("registered"),
            count_if(col("on_windows") > 0).alias("reporting"),
            count_if(col("fault_windows") > 0).alias("faulty"),
            F.sum("on_windows").alias("on_windows"),
            F.sum("fault_windows").alias("fault_windows"),
        )
        .withColumn("fail_rate", try_divide("fault_windows", "on_windows"))
    )


def reconcile_device_registry(
    messages: DataFrame, devices: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a reconciliation status for every device that is registered or sends heartbeats."""
    device_activity = (
        heartbeats(messages, settings)
        .groupBy("dev_id")
        .agg(
            count("*").alias("heartbeats"),
            F.max("t").alias("last_t"),
            F.min("arrived_ms").alias("first_arrival"),
            F.max("arrived_ms").alias("last_arrival"),
        )
    )
    before_commissioning = col("first_arrival") < col("commissioned_ms")
    after_retirement = col("last_arrival") >= col("retired_ms")
    status = (
        when(isnull("registered"), "unregistered")
        .when(isnull("heartbeats"), "silent")
        .when(before_commissioning | after_retirement, "out_of_service")
        .otherwise("ok")
    )
    return (
        devices.withColumn("registered", lit(True))
        .join(device_activity, "dev_id", "full")
        .select("dev_id", status.alias("status"), "site", "heartbeats", "last_t")
        .fillna(0, ["heartbeats"])
    )
