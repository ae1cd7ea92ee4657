"""Generators for a small fleet dataset dominated by edge cases.

All data is synthetic, including the malformed payloads and lines. Timestamps lie on a coarse grid
with up to 1 ms of jitter, so that every boundary and tie is exercised many times.
"""

import json
from collections import Counter
from random import Random

from fleetpulse.functions.times import DAY_MS
from fleetpulse.schemas import JSON_KEYS
from fleetpulse.settings import parse_clock_text
from tests.support.rows import T0, MINUTE_MS

MIDNIGHT = parse_clock_text("2025-03-04 00:00:00")
SHARED_ID = "dev-00000000"
# The last two IDs sort in opposite order by code point and by UTF-16 code unit.
OTHER_IDS = [
    "",
    "a",
    "A",
    "a ",
    "7",
    "b",
    "c",
    "d",
    "x" * 300,
    "机组",
    "Ａ",
    "\U0001f600",
]
METRICS = ["alive"] * 14 + ["temp"] * 4 + ["vibration"] * 2 + ["Alive", "log", "", None]
HEARTBEAT_VALUES = ["1"] * 6 + ["2"] * 4 + ["0", "2.0", " 2", "02", "", None]
READINGS = [
    "20",
    "20.50",
    "-3.5",
    "2",
    "0",
    "-0",
    "1e2",
    "NaN",
    "5.",
    'a,"b"',
    "x\ry",
    "",
    None,
]
JSON_NUMBERS = ["1", "2", "7", "2.0", "20.50", "1e2", "-0"]
EDGE_CASE_TIMESTAMPS = [
    -1,
    0,
    1,
    -10_000,
    -MINUTE_MS,
    -3 * MINUTE_MS - 1,
    -DAY_MS - 1,
    T0 // 1000,
    None,
]
BAD_PAYLOADS = [
    None,
    "",
    "{}",
    "[]",
    "ping",
    "17",
    '{"devId":"a","t":',
    '{"devid":"a","t":"1"}',
]
BAD_LINES = [
    "",
    "devId,sId,metric,v,unit,t",
    "a,s0,alive,2,state",
    f"a,s0,alive,2,u,{T0}\r",
]


def generate_edge_case_tables(seed):
    """Generate rows for every table in a data directory, keyed by table name."""
    rng = Random(seed)
    archived_messages = _messages(rng, MIDNIGHT - 20 * MINUTE_MS, 500) + _messages(
        rng, T0 - 20 * MINUTE_MS, 700
    )
    stored_stats = _generate_stored_stats(rng)
    return {
        "device_messages": archived_messages,
        "topic_messages": _generate_topic_records(
            rng, _messages(rng, MIDNIGHT - 20 * MINUTE_MS, 700)
        ),
        "late_lines": _generate_upload_lines(
            rng, _messages(rng, T0 - 10 * MINUTE_MS, 150) + archived_messages[::20]
        ),
        "window_stats": stored_stats,
        "stats_updates": _generate_updates(
            rng, [row[0] for row in stored_stats[:20]] + [-MINUTE_MS, T0 + 90 * DAY_MS]
        ),
        "backfill_requests": _generate_requests(rng),
        "devices": _generate_device_registry(rng),
    }


def _random_boundary_time(rng, start_ms, steps):
    return start_ms + rng.randrange(steps) * 10_000 + rng.choice((-1, 0, 0, 1))


def _messages(rng, start_ms, count):
    messages = []
    for _ in range(count):
        arrived_ms = _random_boundary_time(rng, start_ms, 240)
        delay_ms = rng.choice(
            [0] * 40
            + [10_000] * 10
            + [
                MINUTE_MS,
                MINUTE_MS,
                2 * MINUTE_MS,
                3 * MINUTE_MS,
                9 * MINUTE_MS,
                -30_000,
            ]
        )
        t = _random_boundary_time(rng, round(arrived_ms - delay_ms, -4), 1)
        metric = rng.choice(METRICS)
        fields = (
            rng.choice([SHARED_ID] * 6 + OTHER_IDS + [None]),
            rng.choice(["s0", "s0", "s9", "", None]),
            metric,
            rng.choice(HEARTBEAT_VALUES if metric == "alive" else READINGS),
            rng.choice(["state", "°C", "°F", None]),
            rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.04 else t,
        )
        delivery_lags_ms = rng.choice([[0]] * 8 + [[0, 0], [0, 5 * MINUTE_MS]])
        messages += [(*fields, arrived_ms + lag_ms) for lag_ms in delivery_lags_ms]
    pre_watermark_messages = [
        ("a", "s0", "alive", "2", "state", t, start_ms - MINUTE_MS)
        for t in EDGE_CASE_TIMESTAMPS
    ]
    return pre_watermark_messages + messages


def _generate_payload(rng, fields):
    if rng.random() < 0.05:
        return rng.choice(BAD_PAYLOADS)
    pairs = []
    for key, value in zip(JSON_KEYS, fields, strict=True):
        is_json_number = isinstance(value, int) or value in JSON_NUMBERS
        if is_json_number and rng.random() < 0.5:
            pairs.append(f'"{key}":{value}')
        elif value is not None:
            pairs.append(
                f'"{key}":{json.dumps(str(value), ensure_ascii=rng.random() < 0.3)}'
            )
        elif rng.random() < 0.5:
            pairs.append(f'"{key}":null')
    if rng.random() < 0.7:
        return "{" + ",".join(pairs) + "}"
    pairs.append('"extra": {"t": 5, "v": [2.50]}')
    return " { " + " , ".join(rng.sample(pairs, len(pairs))) + " }\n"


def _generate_topic_records(rng, messages):
    offsets, records = Counter(), []
    for *fields, arrived_ms in sorted(messages, key=lambda message: message[-1]):
        partition = rng.choice(
            [0, 0, 0, 1, 1, 5] if arrived_ms < MIDNIGHT + 10 * MINUTE_MS else [0, 1]
        )
        offsets[partition] += 1
        records.append(
            (partition, offsets[partition], arrived_ms, _generate_payload(rng, fields))
        )
    return records


def _generate_upload_lines(rng, messages):
    lines_by_file = {
        "clean.txt": [],
        "Clean.txt": [],
        "": [],
        "a/b=c 机.txt": list(BAD_LINES),
    }
    for *fields, t, _ in messages:
        text_fields = ["" if field is None else field for field in fields]
        line = ",".join(
            [*text_fields, rng.choice([f"{t}", f"{t}", f"+{t}", f"0{t}", f"{t},extra"])]
        )
        is_clean = t is not None and t > 0 and "," not in "".join(text_fields)
        lines_by_file[rng.choice(list(lines_by_file)) if is_clean else ""].append(line)
    lines_by_file["clean.txt"].append(f"b,s0,alive,2,state,{T0 + 3650 * DAY_MS}")
    lines_by_file["again.txt"] = lines_by_file["clean.txt"]
    return [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]


def _generate_stats_values(rng):
    open_count = rng.choice([None, 0, 3, 5, 8, 2500])
    fail_count = rng.choice([None, -1, 0, 1, 3, 9])
    open_rate = rng.choice(
        [None, 0.0, float("nan"), (open_count or 0) / 2000, (open_count or 0) / 2000]
    )
    fail_rate = rng.choice([None, 0.0, (fail_count or 0) / (open_count or 1)])
    return (
        open_count,
        fail_count,
        rng.choice([2000, 2000, 2000, 0, None]),
        open_rate,
        fail_rate,
    )


def _generate_stored_stats(rng):
    scan_time_ms = parse_clock_text("2025-02-20 06:30:00")
    window_starts = [
        center + n * MINUTE_MS
        for center in (scan_time_ms, MIDNIGHT, T0)
        for n in range(-30, 30)
    ]
    regular_windows = [
        (start, start + 3 * MINUTE_MS)
        for start in [*window_starts, -MINUTE_MS, 0]
        if rng.random() < 0.8
    ]
    irregular_windows = [
        (T0 + 1, T0 + 2),
        (T0 + 30_000, T0 + DAY_MS),
        (T0 + 7, T0 + 7),
        (T0 + 9, T0),
    ]
    return [
        (*window, *_generate_stats_values(rng))
        for window in regular_windows + irregular_windows
    ]


def _generate_updates(rng, window_starts):
    numbered_starts = enumerate(rng.choices(window_starts, k=80))
    updates = [
        (3 * index, start, start + 3 * MINUTE_MS, *_generate_stats_values(rng))
        for index, start in numbered_starts
    ]
    return rng.sample(updates + updates[::5], len(updates))


def _generate_requests(rng):
    valid_times = ["2025-03-04 02:00:00", "2025-03-04 02:05:10", "1969-12-31 23:59:59"]
    valid_times += ["2024-02-29 00:00:00", "9999-12-31 23:59:59", "1000-01-01 00:00:00"]
    invalid_times = [
        None,
        "",
        "2025-02-29 00:00:00",
        "2025-03-04 24:00:00",
        "2025-3-4 02:00:00",
    ]
    invalid_times += [
        " 2025-03-04 02:00:00",
        "2025-03-04T02:00:00",
        "2025-03-04 02:00:00\n",
        "now",
    ]
    return [
        (request_id, *rng.choices(valid_times * 4 + invalid_times, k=2))
        for request_id in range(60)
    ]


def _generate_device_registry(rng):
    def random_time_bound():
        return rng.choice(
            [
                None,
                None,
                _random_boundary_time(rng, T0 - 20 * MINUTE_MS, 240),
                T0,
                MIDNIGHT,
                0,
            ]
        )

    def random_attributes():
        site = rng.choice(["north"] * 4 + ["south", "", None])
        return site, rng.choice(["pump", "PUMP", None]), rng.choice(["1.0", None])

    dev_ids = [SHARED_ID, *OTHER_IDS[:4], *OTHER_IDS[6:], "silent"]
    return [
        (dev_id, *random_attributes(), random_time_bound(), random_time_bound())
        for dev_id in dev_ids
    ]
