"""Sketch-based reports stay close to exact results, even for a fleet that saturates the sketches."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from fleetpulse.catalog import QUERIES
from fleetpulse.functions.times import DAY_MS, HOUR_MS
from fleetpulse.plans.fleet import sketches
from fleetpulse.sources.tables import device_messages
from tests.support.compare import assert_rows
from tests.support.odd_fleet import generate_edge_case_tables
from tests.support.rows import T0, MINUTE_MS, make_message, write_data_folder


@pytest.fixture(scope="module")
def messages():
    random = Random(5)

    def make_heartbeat(start, n):
        t = start + random.randrange(2 * MINUTE_MS)
        v = random.choice("1112")
        return make_message(
            f"unit-{n}", t, v, arrived_ms=t + int(random.lognormvariate(7, 2))
        )

    cohorts = [(T0, range(30_000)), (T0 + 23 * HOUR_MS, range(25_000, 40_000))]
    cohorts += [(T0 + DAY_MS, range(100)), (T0 + 30 * DAY_MS, range(39_000, 45_000))]
    bulk_messages = [
        make_heartbeat(start, n)
        for start, device_numbers in cohorts
        for n in device_numbers
    ]
    return bulk_messages + generate_edge_case_tables(seed=1)["device_messages"]


@pytest.fixture(scope="module")
def beats(messages):
    heartbeat_rows = (
        row for row in messages if row[2] == "alive" and None not in (row[0], row[5])
    )
    return [(dev_id, t, v == "2") for dev_id, _, _, v, _, t, _ in heartbeat_rows]


@pytest.fixture(scope="module")
def data_dir(messages, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("crowd"), device_messages=messages)


def approx_device_count(devices):
    return pytest.approx(len(devices), rel=0.03)


def test_window_estimates(spark, beats, data_dir):
    active = defaultdict(set)
    faulty = defaultdict(set)
    for dev_id, t, failed in beats:
        for start in range(t // MINUTE_MS * MINUTE_MS, t - 3 * MINUTE_MS, -MINUTE_MS):
            active[start].add(dev_id)
            faulty[start].update([dev_id] if failed else [])
    rows = QUERIES["fleet_stats_approx"](spark, data_dir).collect()
    assert sorted(row.window_start for row in rows) == sorted(active)
    for start, end, open_estimate, fail_estimate in rows:
        assert end == start + 3 * MINUTE_MS
        assert (open_estimate, fail_estimate) == (
            approx_device_count(active[start]),
            approx_device_count(faulty[start]),
        )


def test_periods_rolled_up_from_hourly_summaries(spark, beats, data_dir):
    devices_by_hour = defaultdict(list)
    for dev_id, t, _ in beats:
        devices_by_hour[t // HOUR_MS * HOUR_MS].append(dev_id)

    def get_expected_count(first, last):
        return approx_device_count(
            {
                dev_id
                for hour in devices_by_hour
                if first <= hour <= last
                for dev_id in devices_by_hour[hour]
            }
        )

    rows = QUERIES["active_devices_summary_rollup"](spark, data_dir).collect()
    assert sorted(row.hour_start for row in rows) == sorted(devices_by_hour)
    for hour, heartbeat_count, *estimates in rows:
        assert heartbeat_count == len(devices_by_hour[hour])
        assert estimates == [
            get_expected_count(start, hour)
            for start in (hour, hour - 23 * HOUR_MS, min(devices_by_hour))
        ]


@pytest.mark.parametrize(
    "name", ["fleet_stats_approx", "active_devices_summary_rollup"]
)
def test_estimates_ignore_duplicates_and_row_order(
    spark, messages, data_dir, tmp_path, name
):
    reordered_dir = write_data_folder(
        tmp_path, device_messages=messages[::-1] + messages[::3]
    )
    baseline_df, reordered_df = (
        QUERIES[name](spark, path).drop("heartbeats")
        for path in (data_dir, reordered_dir)
    )
    assert_rows(reordered_df, baseline_df.collect())


def test_hourly_sketch_size_is_bounded(spark, data_dir, tmp_path):
    table = sketches.summary_table(spark, str(tmp_path / "summaries"))
    sketches.write_hourly_summaries(device_messages(spark, data_dir), table)
    assert table.read().select(F.max(length("devices"))).first()[0] < 17_000


def test_delay_quantiles_are_within_rank_tolerance(spark, messages, data_dir):
    delays_by_hour = defaultdict(list)
    for *_, t, arrived_ms in messages:
        if t is not None:
            delays_by_hour[arrived_ms // HOUR_MS * HOUR_MS].append(arrived_ms - t)
    rows = QUERIES["arrival_delay_quantiles"](spark, data_dir).collect()
    assert sorted(row.hour_start for row in rows) == sorted(delays_by_hour)
    for hour, count, over_bound, *estimates in rows:
        delays, tolerance = sorted(delays_by_hour[hour]), 0.001 * count + 1
        assert (count, over_bound) == (
            len(delays),
            sum(delay > 10_000 for delay in delays),
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = bisect_left(delays, estimate) + 1
            max_rank = bisect_right(delays, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
