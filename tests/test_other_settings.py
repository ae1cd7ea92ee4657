"""Compare jobs using non-default settings with Python reference implementations on synthetic data."""

from collections import defaultdict
from random import Random

import pytest

from fleetpulse.functions.times import DAY_MS, HOUR_MS
from fleetpulse.plans.devices.daily import compute_daily_availability
from fleetpulse.plans.sensors.near_faults import (
    get_last_readings_before_faults,
    summarise_readings_around_faults,
)
from fleetpulse.settings import Settings, Windows
from fleetpulse.sinks.outputs import late_table
from fleetpulse.sinks.stats_table import StatsTable
from fleetpulse.streaming.live_stats import LiveSinks, start_live_stats
from tests.support.compare import assert_rows
from tests.support.feed import TopicFeed
from tests.support.rows import archive, make_message, make_payload


def simulate_live_job(messages, settings):
    """Process messages one at a time and return the expected stats rows and late heartbeats."""
    size = settings.windows.size_ms
    slide = settings.windows.slide_ms
    fault_flags, late_rows, watermark = defaultdict(dict), [], -settings.lateness_ms
    for dev_id, t, v, metric in messages:
        if metric == settings.heartbeat_metric:
            starts = [
                s
                for s in range(t - t % slide, t - size, -slide)
                if s + size - 1 > watermark
            ]
            for start in starts:
                fault_flags[start][dev_id] = (
                    fault_flags[start].get(dev_id) or v == settings.fault_value
                )
            if not starts:
                late_rows.append((dev_id, t, watermark))
        watermark = max(watermark, t - settings.lateness_ms)

    stats_rows, fleet_size = [], settings.fleet_size
    for start, devices in fault_flags.items():
        open_count = len(devices)
        fail_count = sum(devices.values())
        if start + size < watermark:
            truncated_rates = float(open_count // fleet_size), float(
                fail_count // open_count
            )
            stats_rows.append(
                (
                    start,
                    start + size,
                    open_count,
                    fail_count,
                    fleet_size,
                    *truncated_rates,
                )
            )
    return stats_rows, late_rows


@pytest.mark.parametrize(
    ("windows", "lateness_ms"), [(Windows(25, 10), 0), (Windows(70, 1), 3)]
)
def test_live_job_matches_simulation(spark, tmp_path, windows, lateness_ms):
    settings = Settings(windows, 2, lateness_ms, "ping", "bad", whole_rates=True)
    choice = Random(2).choice
    messages = [
        (
            choice("abcd"),
            now - choice([0, 0, 1, 9, 30, 90]),
            choice(["ok", "bad"]),
            choice(["ping", "log"]),
        )
        for now in range(-20, 400, 3)
    ]
    feed = TopicFeed(spark, tmp_path, whole_instants=True)
    stats_sink = StatsTable(spark, feed.path("stats"))
    late_sink = late_table(spark, feed.path("late"))
    for batch in messages[:70], messages[70:]:
        feed.send(*(make_payload(*fields) for fields in batch))
        query = start_live_stats(
            feed.intake(), LiveSinks(stats_sink, late_sink), feed.run, settings
        )
        query.awaitTermination()

    expected_rows, expected_late = simulate_live_job(messages, settings)
    assert expected_rows and expected_late
    assert_rows(stats_sink.rows(), expected_rows)
    assert_rows(late_sink.read().select("dev_id", "t", "watermark"), expected_late)


def test_availability_with_hourly_windows(spark):
    heartbeats = [
        make_message("a", day * DAY_MS + HOUR_MS // 2, v)
        for day, v in [(0, "1"), (3, "2")]
    ]
    availability_df = compute_daily_availability(
        archive(spark, heartbeats), Settings(Windows(3 * HOUR_MS, HOUR_MS))
    )
    assert_rows(
        availability_df,
        [
            ("a", day * DAY_MS, active, faulty, active / 24, (active - faulty) / 24)
            for day, active, faulty in [(-1, 2, 0), (0, 1, 0), (2, 2, 2), (3, 1, 1)]
        ],
    )


@pytest.mark.parametrize("reach", [0, 4])
def test_readings_near_faults(spark, reach):
    random = Random(6)
    fault_times = random.sample(range(-150, 150), 40)
    readings = [
        (random.randrange(-150, 150), float(random.randrange(9))) for _ in range(120)
    ]
    messages_df = archive(
        spark,
        [make_message("a", t, "2") for t in fault_times * 2]
        + [make_message("a", t, str(value), "load") for t, value in readings],
    )

    def get_expected_summary(fault_t):
        values = [value for t, value in readings if abs(t - fault_t) <= reach]
        return (
            ("load", len(values), min(values), max(values))
            if values
            else (None, 0, None, None)
        )

    def get_expected_last_reading(fault_t):
        return max(
            (r for r in readings if 0 <= fault_t - r[0] <= reach), default=(None, None)
        )

    assert_rows(
        summarise_readings_around_faults(messages_df, reach),
        [("a", t, *get_expected_summary(t)) for t in fault_times],
    )
    assert_rows(
        get_last_readings_before_faults(messages_df, ["load"], reach),
        [("a", t, *get_expected_last_reading(t)) for t in fault_times],
    )
