"""Report tests on small datasets with manually calculated expected results."""

from fleetpulse.catalog import QUERIES
from fleetpulse.functions.times import DAY_MS, HOUR_MS
from tests.support.compare import assert_rows
from tests.support.rows import (
    T0,
    MINUTE_MS,
    line,
    make_message,
    make_payload,
    make_stats_row,
    write_data_folder,
)


def run_report(spark, data_dir, name, columns, **tables):
    return QUERIES[name](spark, write_data_folder(data_dir, **tables)).select(
        *columns.split()
    )


def test_slowest_partition_determines_watermark(spark, tmp_path):
    records = [
        (0, 1, 1, make_payload("fast", T0 + 20 * MINUTE_MS)),
        (0, 2, 2, make_payload("saved by the idle partition", T0)),
        (1, 1, 3, make_payload("slow", T0 + 3 * MINUTE_MS + 9_999, metric="temp")),
        (0, 3, 3, make_payload("saved by the tie", T0)),
        (0, 4, 4, make_payload("late", T0 + MINUTE_MS - 1)),
        (0, 5, 4, make_payload("one window left", T0 + MINUTE_MS)),
    ]
    columns = "dev_id watermark"
    late_df = run_report(
        spark, tmp_path, "late_records_partitioned", columns, topic_messages=records
    )
    assert_rows(late_df, [("late", T0 + 3 * MINUTE_MS - 1)])


def test_larger_lateness_bound_drops_fewer_heartbeats(spark, tmp_path):
    # The max event time is 3 min 5 s ahead of the last two heartbeats. Device a also has an earlier on-time heartbeat.
    events = [("a", T0), ("clock", T0 + 3 * MINUTE_MS + 5_000), ("a", T0), ("b", T0)]
    messages = [
        make_message(dev_id, t, arrived_ms=n) for n, (dev_id, t) in enumerate(events)
    ]
    columns = "bound_ms heartbeats partly_late fully_late lost_device_windows"
    assert_rows(
        run_report(
            spark, tmp_path, "lateness_bound_sweep", columns, device_messages=messages
        ),
        [(bound, 4, 0, 2, 3) for bound in (0, 1_000)]
        + [(bound, 4, 2, 0, 2) for bound in (10_000, 30_000, 60_000)]
        + [(bound, 4, 0, 0, 0) for bound in (300_000, 3_600_000)],
    )


def test_churn_tracks_device_fault_and_recovery(spark, tmp_path):
    messages = [
        make_message("a", T0, "2"),
        make_message("a", T0 + MINUTE_MS),
        make_message("b", T0 + MINUTE_MS, "2"),
    ]
    columns = "window_start open_count came_on went_off turned_faulty recovered"
    assert_rows(
        run_report(
            spark, tmp_path, "fleet_window_churn", columns, device_messages=messages
        ),
        [
            (T0 - 2 * MINUTE_MS, 1, 1, 0, 1, 0),
            (T0 - MINUTE_MS, 2, 1, 0, 1, 0),
            (T0, 2, 0, 0, 0, 0),
            (T0 + MINUTE_MS, 2, 0, 0, 0, 1),
            (T0 + 2 * MINUTE_MS, 0, 0, 2, 0, 0),
        ],
    )


def test_calendar_rollup_sums_heartbeats_and_counts_distinct_devices(spark, tmp_path):
    messages = [
        make_message("a", -1, "2"),
        *[make_message("a", 0)] * 2,
        make_message("a", HOUR_MS, "2"),
    ]
    messages.append(make_message("b", HOUR_MS))
    columns = "grain period_start open_count fail_count fail_rate heartbeats faults new_devices"
    assert_rows(
        run_report(
            spark, tmp_path, "fleet_calendar_rollup", columns, device_messages=messages
        ),
        [
            ("hour", -HOUR_MS, 1, 1, 1.0, 1, 1, 1),
            ("hour", 0, 1, 0, 0.0, 2, 0, 0),
            ("hour", HOUR_MS, 2, 1, 0.5, 2, 1, 1),
            ("day", -DAY_MS, 1, 1, 1.0, 1, 1, 1),
            ("day", 0, 2, 1, 0.5, 4, 1, 1),
            ("all", None, 2, 1, 0.5, 5, 2, 2),
        ],
    )


def test_incident_requires_min_windows_devices_and_fail_rate(spark, tmp_path):
    def make_heartbeats(minute, device_count, faulty_count):
        return [
            make_message(
                f"d{n}", T0 + minute * MINUTE_MS, "2" if n < faulty_count else "1"
            )
            for n in range(device_count)
        ]

    too_few_devices = make_heartbeats(10, 4, 4)
    low_fail_rate = make_heartbeats(20, 5, 1)
    too_few_windows = make_heartbeats(30, 5, 2)
    messages = (
        make_heartbeats(0, 8, 2)
        + make_heartbeats(1, 5, 3)
        + too_few_devices
        + low_fail_rate
        + too_few_windows
        + make_heartbeats(32, 9, 0)
    )
    columns = (
        "incident_start incident_end alarming_windows peak_fail_rate faulty_devices"
    )
    incidents_df = run_report(
        spark, tmp_path, "fail_rate_incidents", columns, device_messages=messages
    )
    assert_rows(incidents_df, [(T0 - 2 * MINUTE_MS, T0 + 4 * MINUTE_MS, 4, 0.6, 3)])


def test_heartbeat_can_count_toward_two_gaps(spark, tmp_path):
    stats_rows = [
        make_stats_row(T0 + minute * MINUTE_MS, 1, 0) for minute in (0, 2, 5, 6, 20)
    ]
    events = [
        ("a", MINUTE_MS - 1),
        ("a", MINUTE_MS),
        ("a", MINUTE_MS),
        ("b", 4 * MINUTE_MS - 1),
        ("c", 4 * MINUTE_MS),
    ]
    tables = {
        "window_stats": stats_rows,
        "device_messages": [make_message(dev_id, T0 + t) for dev_id, t in events],
    }
    columns = "gap_start gap_end missing_windows heartbeats devices"
    assert_rows(
        run_report(spark, tmp_path, "stats_gap_ranges", columns, **tables),
        [
            (T0 + MINUTE_MS, T0 + 2 * MINUTE_MS, 1, 3, 2),
            (T0 + 3 * MINUTE_MS, T0 + 5 * MINUTE_MS, 2, 2, 2),
            (T0 + 7 * MINUTE_MS, T0 + 20 * MINUTE_MS, 13, 0, 0),
        ],
    )


def test_backfill_request_check_validates_ranges_and_counts_affected_rows(
    spark, tmp_path
):
    start = "2025-03-04 02:00:00"
    end = "2025-03-04 02:02:00"
    requested_ranges = [
        (start, end),
        (end, start),
        (f" {start}", end),
        (start, "2025-02-30 00:00:00"),
    ]
    tables = {
        "backfill_requests": [
            (n, *bounds) for n, bounds in enumerate(requested_ranges)
        ],
        "window_stats": [
            make_stats_row(T0 + minute * MINUTE_MS, 1, 0) for minute in (-1, 0, 1, 2)
        ],
        "late_lines": [
            ("f", n, line("a", T0 + t))
            for n, t in enumerate([-1, 0, 0, MINUTE_MS, 2 * MINUTE_MS])
        ],
    }
    columns = "request_id status start_ms end_ms stored_windows late_messages"
    assert_rows(
        run_report(spark, tmp_path, "backfill_request_check", columns, **tables),
        [
            (0, "ok", T0, T0 + 2 * MINUTE_MS, 2, 3),
            (1, "empty_range", T0 + 2 * MINUTE_MS, T0, None, None),
            (2, "bad_argument", None, T0 + 2 * MINUTE_MS, None, None),
            (3, "bad_argument", T0, None, None, None),
        ],
    )
