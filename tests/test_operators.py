"""Compare the distributed operators with plain Python reference implementations."""

from collections import defaultdict
from itertools import groupby, pairwise
from math import ceil
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from fleetpulse import runtime
from fleetpulse.functions.times import LONG_MAX, LONG_MIN
from fleetpulse.operators import numbering, presence, pruning, timeline
from fleetpulse.operators.components import connected_components
from fleetpulse.operators.groups import with_group_aggregates
from fleetpulse.operators.quantiles import exact_quantiles
from fleetpulse.operators.range_join import interval_join, range_join
from fleetpulse.operators.running import max_of, sum_of, with_running_totals
from fleetpulse.operators.runs import find_runs, merge_runs
from fleetpulse.operators.statistics import recompute_window_stats
from fleetpulse.operators.watermark import (
    ArrivalClock,
    first_open_window,
    with_coarse_clock,
)
from fleetpulse.plans.fleet.counts import compute_multi_window_stats
from fleetpulse.settings import Settings, Windows
from tests.support.compare import assert_rows
from tests.support.rows import archive, create_df, make_message
from tests.support.session import configured

HEARTBEAT_SCHEMA = "dev_id string, t bigint, failed boolean"
ARRIVAL_SCHEMA = "arrived_ms bigint, t bigint"
WINDOW_SPECS = [Windows(30, 10), Windows(10, 10), Windows(25, 10), Windows(700, 5)]


@pytest.fixture
def random():
    return Random(11)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch):
    """Run a test with the default broadcast threshold, then with one that no table meets."""
    if request.param == "shuffle":
        monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", -1)


@pytest.fixture(params=["sparse", "saturated"])
def either_filter(request, monkeypatch):
    """Run a test with the default Bloom filter, then with a saturated one that passes every row."""
    if request.param == "saturated":
        monkeypatch.setattr(pruning, "_filter_position", lambda _: (lit(0), lit(1)))
        monkeypatch.setattr(pruning, "FILTER_CAPACITY", 0)


def generate_heartbeats(random):
    return [
        (random.choice("abcde"), random.randrange(-900, 900), random.random() < 0.2)
        for _ in range(120)
    ]


def get_window_indices(t, windows):
    candidates = range(
        (t - windows.size_ms) // windows.slide_ms, t // windows.slide_ms + 2
    )
    return [n for n in candidates if 0 <= t - n * windows.slide_ms < windows.size_ms]


def compute_expected_counts(heartbeats, windows):
    active = defaultdict(set)
    faulty = defaultdict(set)
    for dev_id, t, failed in heartbeats:
        for index in get_window_indices(t, windows):
            active[index].add(dev_id)
            faulty[index].update([dev_id] if failed else [])
    return [(index, len(active[index]), len(faulty[index])) for index in active]


@pytest.mark.parametrize("windows", WINDOW_SPECS)
def test_presence_masks_count_distinct_devices(spark, random, windows):
    heartbeats = generate_heartbeats(random)
    out_of_range = [("a", LONG_MIN, True), ("a", LONG_MAX, True)]
    masks_df = presence.compute_device_presence(
        create_df(spark, HEARTBEAT_SCHEMA, heartbeats + out_of_range), windows
    )
    assert_rows(
        presence.count_devices(masks_df), compute_expected_counts(heartbeats, windows)
    )


def test_multi_window_stats_match_per_spec_counts(spark, random):
    heartbeats = generate_heartbeats(random)
    messages_df = archive(
        spark,
        [make_message(d, t, "2" if failed else "1") for d, t, failed in heartbeats],
    )
    assert_rows(
        compute_multi_window_stats(messages_df, WINDOW_SPECS).drop(
            "open_rate", "fail_rate"
        ),
        [
            (spec.size_ms, spec.slide_ms, index * spec.slide_ms, open_count, fail_count)
            for spec in WINDOW_SPECS
            for index, open_count, fail_count in compute_expected_counts(
                heartbeats, spec
            )
        ],
    )


@pytest.mark.usefixtures("either_filter")
def test_recompute_includes_all_heartbeats_in_affected_windows(spark, random):
    heartbeats = generate_heartbeats(random)
    windows = Windows(25, 10)
    affected_indices = range(-90, 90, 7)
    affected_df = create_df(
        spark, "window_no bigint", [(index,) for index in affected_indices]
    )
    stats_df = recompute_window_stats(
        create_df(spark, HEARTBEAT_SCHEMA, heartbeats), affected_df, Settings(windows)
    )
    assert_rows(
        stats_df.select("window_start", "open_count", "fail_count"),
        [
            (n * 10, open_count, fail_count)
            for n, open_count, fail_count in compute_expected_counts(
                heartbeats, windows
            )
            if n in affected_indices
        ],
    )


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
def test_running_totals_carry_across_buckets(spark, random, inclusive, descending):
    positions = [
        (key, pos) for key in "ab" for pos in random.sample(range(-60, 60), 30)
    ]
    rows = [(*position, random.choice([None, *range(-9, 9)])) for position in positions]

    def get_frame_values(key, pos):
        def is_in_frame(other_pos):
            return inclusive if other_pos == pos else (other_pos > pos) == descending

        return [
            x
            for k, other_pos, x in rows
            if k == key and is_in_frame(other_pos) and x is not None
        ]

    totals_df = with_running_totals(
        create_df(spark, "key string, at bigint, x bigint", rows),
        "at",
        7,
        {"total": sum_of("x"), "peak": max_of("x")},
        keys=["key"],
        inclusive=inclusive,
        descending=descending,
    )
    expected = [
        (
            k,
            pos,
            x,
            sum(get_frame_values(k, pos)),
            max(get_frame_values(k, pos), default=None),
        )
        for k, pos, x in rows
    ]
    assert_rows(totals_df, expected)


@pytest.mark.parametrize("bucket_width", [1, 9, 1000])
def test_runs_are_independent_of_bucket_width(spark, random, bucket_width):
    values = sorted({*random.sample(range(-100, 100), 70), *range(20, 60)})
    runs = [[values[0]]]
    for previous, value in pairwise(values):
        if value - previous > 2:
            runs.append([])
        runs[-1].append(value)
    runs_df = find_runs(
        create_df(spark, "at bigint", [(v,) for v in values]), "at", 2, bucket_width
    )
    adjacent_runs = zip([[None], *runs], runs, [*runs[1:], [None]], strict=False)
    assert_rows(
        runs_df.select("before_run", "run_first", "run_last", "run_rows", "after_run"),
        [
            (prev_run[-1], run[0], run[-1], len(run), next_run[0])
            for prev_run, run, next_run in adjacent_runs
        ],
    )


def test_timelines_continue_across_buckets(spark, random):
    bucket_width = 2**timeline.BUCKET_BITS
    times = [
        n * bucket_width // 2 + offset for n in range(-8, 8) for offset in (-1, 0, 1)
    ]
    times = [*random.choices(times, k=50), -(2**61), 2**61]
    heartbeats = [("a", t, random.random() < 0.3) for t in times]
    events = sorted({(t, ("a", t, True) in heartbeats) for t in times})
    packed_df = timeline.pack_heartbeats(create_df(spark, HEARTBEAT_SCHEMA, heartbeats))

    transitions = [
        (t - prev_t, prev_state != state)
        for (prev_t, prev_state), (t, state) in pairwise(events)
    ]
    assert_rows(
        timeline.compute_heartbeat_gaps(packed_df),
        [("a", None), *(("a", gap) for gap, _ in transitions)],
    )

    def get_run_id(index):
        return sum(
            changed or gap > bucket_width for gap, changed in transitions[:index]
        )

    expected_runs = [
        [events[i] for i in indices]
        for _, indices in groupby(range(len(events)), get_run_id)
    ]
    runs_df = merge_runs(
        timeline.build_partial_health_runs(packed_df, bucket_width),
        bucket_width,
        ["dev_id"],
    )
    assert_rows(
        runs_df.select("run_first", "state", "run_last", "run_rows"),
        [(*run[0], run[-1][0], len(run)) for run in expected_runs],
    )


@pytest.mark.usefixtures("either_filter")
def test_quantiles_are_exact(spark, random):
    values = {
        "tied": [random.randrange(-3, 3) for _ in range(40)],
        "wide": [
            LONG_MIN,
            LONG_MAX,
            *(random.randrange(-(10**15), 10**15) for _ in range(99)),
        ],
        "huge": [2**62 + n for n in range(20)],
        "one": [7],
    }
    rows = [(key, x) for key, xs in values.items() for x in xs] + [
        ("one", None),
        ("none", None),
    ]
    percentiles = {"low": 1, "median": 50, "high": 95, "top": 100}
    df = create_df(spark, "key string, x bigint", rows)

    def compute_expected(xs):
        quantiles = (
            sorted(xs)[ceil(len(xs) * p / 100) - 1] for p in percentiles.values()
        )
        return len(xs), sum(x > 0 for x in xs), *quantiles

    assert_rows(
        exact_quantiles(df, "key", "x", percentiles, {"positive": col("x") > 0}),
        [
            ("none", 0, 0, None, None, None, None),
            *((k, *compute_expected(xs)) for k, xs in values.items()),
        ],
    )


@pytest.mark.usefixtures("either_join")
def test_range_join_matches_nested_loop_join(spark, random):
    starts = random.sample(range(-300, 300), 40)
    ranges = [
        (s, s + random.choice([-1, 0, 1, 15, 16, 17, 256, 10**12])) for s in starts
    ]
    ranges.append((LONG_MIN, LONG_MAX))
    points = [(point,) for point in (None, LONG_MIN, LONG_MAX, *range(-320, 320, 3))]
    ranges_df = create_df(spark, "a bigint, b bigint", ranges)
    joined_df = range_join(
        create_df(spark, "at bigint", points), "at", ranges_df, "a", "b"
    )
    expected = [
        (point, a, b) for (point,) in points[1:] for a, b in ranges if a <= point < b
    ]
    assert_rows(joined_df, expected)


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("n_ranges", [0, 25])
def test_anti_range_join_returns_all_unmatched_points(spark, random, n_ranges):
    starts = random.sample(range(-900, 900), n_ranges)
    ranges = [(s, s + random.choice([-1, 0, 1, 15, 16, 17, 256])) for s in starts]
    if ranges:
        ranges += [
            ranges[0],
            (None, 5),
            (5, None),
            (LONG_MIN, -(10**12)),
            (LONG_MAX - 1, LONG_MAX),
        ]
    points = [(point,) for point in (None, LONG_MIN, LONG_MAX, *range(-920, 920))] * 2

    def is_in_any_range(point):
        return any(None not in (point, a, b) and a <= point < b for a, b in ranges)

    ranges_df = create_df(spark, "a bigint, b bigint", ranges)
    unmatched_df = range_join(
        create_df(spark, "at bigint", points), "at", ranges_df, "a", "b", anti=True
    )
    assert_rows(
        unmatched_df, [(point,) for (point,) in points if not is_in_any_range(point)]
    )


@pytest.mark.parametrize("reach", [0, 6])
def test_interval_join_bounds_are_inclusive(spark, random, reach):
    left_rows, right_rows = (
        [
            ("a", LONG_MAX),
            *((random.choice("ab"), random.randrange(-40, 40)) for _ in range(40)),
        ]
        for _ in range(2)
    )
    left_df = create_df(spark, "key string, x bigint", left_rows)
    right_df = create_df(spark, "key string, y bigint", right_rows)
    assert_rows(
        interval_join(left_df, "x", right_df, "y", "key", reach),
        [
            (left_key, x, y)
            for left_key, x in left_rows
            for right_key, y in right_rows
            if left_key == right_key and abs(x - y) <= reach
        ],
    )


def test_bloom_filter_at_capacity_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    keys_per_word = pruning.FILTER_CAPACITY // pruning.FILTER_WORDS
    monkeypatch.setattr(pruning, "FILTER_WORDS", 256)
    keys_df = spark.range(-256 * keys_per_word, 0)
    filtered_df = pruning.prefilter_by_keys(
        keys_df.union(spark.range(20_000)), keys_df, ["id"]
    )
    assert filtered_df.filter("id < 0").count() == keys_df.count()
    assert filtered_df.filter("id >= 0").count() < 2_000


@pytest.mark.usefixtures("either_filter")
def test_null_safe_anti_join_matches_null_keys(spark):
    schema = "a string, b string"
    candidates_df = create_df(
        spark, schema, [("x", None), (None, "x"), (None, None), ("x", "")]
    )
    existing_df = create_df(
        spark, schema, [("x", None), ("x", None), (None, None), ("y", "")]
    )
    assert_rows(
        pruning.null_safe_anti_join(candidates_df, 4, existing_df, ["a", "b"]),
        [(None, "x"), ("x", "")],
    )


def test_row_numbering_splits_large_group_across_partitions(spark, random):
    rows = [("big", n) for n in range(900)] + [("small", n) for n in range(5)]
    df = create_df(spark, "key string, n bigint", random.sample(rows, len(rows)))
    positions_df = runtime.materialize(numbering.add_sort_positions(df, ["key", "n"]))
    offsets_df = numbering.compute_partition_offsets(positions_df, ["key"])
    assert offsets_df.filter("key = 'big'").count() > 1
    numbered_df = numbering.add_row_numbers(positions_df, offsets_df, ["key"], "number")
    assert_rows(numbered_df, [(key, n, n + 1) for key, n in rows])


def test_connected_components_handles_long_chains(spark, random):
    chain = random.sample(range(100, 140), 40)
    edges = [*pairwise(chain), (1, 2), (2, 3), (3, 1), (2, 1), (9, 5), (7, 7)]
    assert_rows(
        connected_components(create_df(spark, "node bigint, peer bigint", edges)),
        [*((node, 100) for node in chain), (1, 1), (2, 1), (3, 1), (5, 5), (9, 5)],
    )


def generate_expected_clock_rows(random, pace):
    """Return (arrival time, event time, clock) rows, with ties and a slot that only advances the clock."""
    arrival_ticks = [random.randrange(-60, 200) for _ in range(200)]
    rows = [(tick * pace, tick - random.randrange(-8, 50)) for tick in arrival_ticks]
    rows += [(LONG_MIN, -5), (LONG_MAX - 1, 500), (LONG_MAX, 600)]
    return [
        (
            arrival,
            t,
            max(
                [
                    0,
                    *(
                        other_t
                        for other_arrival, other_t in rows
                        if other_arrival < arrival
                    ),
                ]
            ),
        )
        for arrival, t in rows
    ]


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("slot_ms", [1, 7])
def test_clock_is_max_event_time_of_earlier_arrivals(spark, random, slot_ms):
    rows = generate_expected_clock_rows(random, pace=1)
    messages_df = create_df(spark, ARRIVAL_SCHEMA, [row[:2] for row in rows])
    clock = ArrivalClock(slot_ms)
    assert_rows(clock.with_clock(messages_df, clock.stored_steps(messages_df)), rows)


@pytest.mark.parametrize("windows", [Windows(30, 10), Windows(25, 10)])
def test_coarse_clock_closes_same_windows_as_exact_clock(spark, random, windows):
    rows = generate_expected_clock_rows(random, pace=20_000)
    bounds = (0, 7)
    messages_df = create_df(spark, ARRIVAL_SCHEMA, [row[:2] for row in rows])
    first_open_cols = (
        first_open_window(windows, col("clock") - bound) for bound in bounds
    )
    assert_rows(
        with_coarse_clock(messages_df, messages_df, windows, bounds).select(
            "arrived_ms", *first_open_cols
        ),
        [
            (arrival, *(get_window_indices(clock - b + 1, windows)[0] for b in bounds))
            for arrival, _, clock in rows
        ],
    )


def test_clock_join_does_not_fan_out_on_dense_arrivals(spark):
    messages_df = spark.range(3_000).selectExpr("id AS arrived_ms", "id + 1 AS t")
    steps_df = ArrivalClock().stored_steps(messages_df)
    assert steps_df.count() == 3
    assert (
        ArrivalClock()
        .with_clock(messages_df, steps_df)
        .filter("clock = arrived_ms")
        .count()
        == 3_000
    )


def test_interval_join_splits_hot_key_and_minute_across_partitions(spark):
    left_df = spark.range(100).selectExpr("'shared' AS key", "id + 30000 AS x")
    right_df = left_df.toDF("key", "y")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with configured(spark, shuffle_join_conf):
        joined_df = interval_join(left_df, "x", right_df, "y", "key", 30_000)
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 100 * 100 and len(partition_sizes) > 3


def test_group_aggregates_split_skewed_key_across_partitions(spark):
    ids_df = spark.range(0, 90_000, 1, 8)
    skewed_df = ids_df.selectExpr("if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS x")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    with configured(spark, skew_join_conf):
        result_df = with_group_aggregates(skewed_df, "key", count("*").alias("size"))
        partition_stats = (
            result_df.groupBy(spark_partition_id())
            .agg(F.max("size"), F.max("x"))
            .collect()
        )
    assert sum(size == 30_000 for _, size, _ in partition_stats) > 2
