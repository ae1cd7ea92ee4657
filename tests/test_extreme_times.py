"""A device clock can report any 64-bit timestamp, and no value may cause a job to fail."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from fleetpulse.catalog import QUERIES
from fleetpulse.functions.times import DAY_MS, LONG_MAX, LONG_MIN
from tests.support.rows import (
    T0,
    MINUTE_MS,
    line,
    make_message,
    make_payload,
    make_stats_row,
    write_data_folder,
)

EXTREME_TIMESTAMPS = [
    T0,
    LONG_MIN,
    LONG_MIN + 4 * MINUTE_MS,
    -(2**62),
    2**62,
    LONG_MAX - DAY_MS,
    LONG_MAX,
]
MESSAGES = list(
    product(EXTREME_TIMESTAMPS, ["a", "b"], [("2", "alive"), ("9" * 400, "temp")])
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    numbered = [
        (n, dev_id, t, *content) for n, (t, dev_id, content) in enumerate(MESSAGES, 1)
    ]
    data_dir = write_data_folder(
        tmp_path_factory.mktemp("extreme"),
        device_messages=[
            make_message(*fields, arrived_ms=T0 + n) for n, *fields in numbered
        ],
        topic_messages=[
            (n % 2, n, T0 + n, make_payload(*fields)) for n, *fields in numbered
        ],
        late_lines=[("upload", n, line(*fields)) for n, *fields in numbered],
        window_stats=[make_stats_row(T0, 1, 0), make_stats_row(T0 + DAY_MS, 1, 0)],
        devices=[
            (dev_id, "north", "pump", "1.0", LONG_MIN, LONG_MAX) for dev_id in "ab"
        ],
    )

    def collect_rows(query):
        return query(spark, data_dir).collect()

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(collect_rows, query) for name, query in QUERIES.items()
        }


@pytest.mark.parametrize("name", QUERIES)
def test_no_query_overflows(results, name):
    assert results[name].exception() is None


@pytest.mark.parametrize(
    "name", ["message_archive_stream", "dedup_messages_stream", "message_lines_export"]
)
def test_messages_with_extreme_timestamps_are_not_dropped(results, name):
    assert len(results[name].result()) == len(MESSAGES)


def test_all_windows_with_representable_bounds_are_counted(results):
    expected_starts = [
        t // MINUTE_MS * MINUTE_MS - offset * MINUTE_MS
        for t in EXTREME_TIMESTAMPS[:1] + EXTREME_TIMESTAMPS[2:-1]
        for offset in range(3)
    ]
    for name in ("fleet_stats_batch", "stream_with_backfill", "backfill_files_stream"):
        window_counts = [
            (row.window_start, row.open_count) for row in results[name].result()
        ]
        assert sorted(window_counts) == [
            (start, 2) for start in sorted(expected_starts)
        ]


def test_results_without_window_bounds_count_every_heartbeat(results):
    heartbeat_count = 2 * len(EXTREME_TIMESTAMPS)
    assert {row.heartbeats for row in results["lateness_bound_sweep"].result()} == {
        heartbeat_count
    }
    assert results["model_fault_rates"].result()[0].on_windows == 3 * heartbeat_count
    profiles = results["device_usage_clusters"].result()
    assert sum(row.active_minutes for row in profiles) == heartbeat_count
    windows_missed = {
        row.t: row.windows_missed for row in results["late_records_replay"].result()
    }
    assert windows_missed[LONG_MIN] == 3
