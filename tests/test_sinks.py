from functools import partial

import pytest
from pyspark.sql.functions import col

from fleetpulse import schemas
from fleetpulse.operators.decode import get_valid_messages, decode_json
from fleetpulse.runtime import run_concurrently
from fleetpulse.settings import TimeRange
from fleetpulse.sinks import lock, parquet
from fleetpulse.sinks.outputs import EVENT_DAY_PARTITION
from fleetpulse.sinks.parquet import AppendTable
from fleetpulse.sinks.stats_table import PARTITION_SPAN_MS, StatsTable, init_stats_table
from fleetpulse.sinks.topic import to_kafka_rows
from tests.support.compare import assert_rows
from tests.support.rows import T0, MINUTE_MS, create_df, make_stats_row, write_rows
from tests.support.stops import stopping_at

STORED_STATS = [
    make_stats_row(-MINUTE_MS, 1, 0),
    make_stats_row(T0, 5, 1),
    make_stats_row(T0 + MINUTE_MS, 6, 2),
]


@pytest.fixture
def stats(spark, tmp_path):
    return init_stats_table(
        create_df(spark, schemas.STATS_SCHEMA, STORED_STATS), str(tmp_path / "stats")
    )


def add(stats, run_id, devices):
    incremented_count = col("open_count") + devices
    stats.upsert_once(
        run_id, lambda: stats.rows().withColumn("open_count", incremented_count)
    )


def test_replayed_batch_overwrites_only_its_own_rows(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), "t bigint", EVENT_DAY_PARTITION)
    assert table.read().isEmpty()
    for batch_name, timestamps in [("007", [1, -1]), ("7", [2]), ("007", [1, -1])]:
        table.append(
            create_df(spark, "t bigint", [(t,) for t in timestamps]), batch_name
        )
    assert_rows(table.read(), [(1, 0), (-1, -86_400_000), (2, 0)])
    assert_rows(table.read("7"), [(2, 0)])
    assert_rows(table.read_others("7", [0, 5]), [(1,)])


@pytest.mark.parametrize("name", ["", "../up", "a/b", "_hidden", "it's"])
def test_path_unsafe_batch_name_is_rejected(name):
    with pytest.raises(ValueError):
        parquet.checked_name(name)


def test_upsert_is_idempotent_and_preserves_other_partitions(spark, stats, tmp_path):
    unaffected_partition_dir = tmp_path / "stats" / f"period_start={-PARTITION_SPAN_MS}"
    files_before = sorted(unaffected_partition_dir.iterdir())
    updates = [
        (T0, T0 + 3 * MINUTE_MS, None, None, None, None, None),
        make_stats_row(T0 + PARTITION_SPAN_MS, 9, 9),
    ]
    for _ in range(2):
        stats.upsert(create_df(spark, schemas.STATS_SCHEMA, updates))
        assert_rows(stats.rows(), [STORED_STATS[0], STORED_STATS[2], *updates])
    assert sorted(unaffected_partition_dir.iterdir()) == files_before
    assert spark.read.parquet(stats.path).count() == 4


def test_failure_during_partition_overwrite_loses_no_rows(spark, stats, tmp_path):
    with stopping_at(parquet, "replace_partitions"):
        stats.upsert(create_df(spark, schemas.STATS_SCHEMA, [make_stats_row(T0, 7, 0)]))
    # Simulate a failure that occurred after the old partition files were destroyed.
    for file in (
        tmp_path / "stats" / f"period_start={T0 - T0 % PARTITION_SPAN_MS}"
    ).glob("*.parquet"):
        file.write_bytes(b"")

    expected = [STORED_STATS[0], make_stats_row(T0, 7, 0), STORED_STATS[2]]
    assert_rows(stats.rows(), expected)
    stats.upsert(create_df(spark, schemas.STATS_SCHEMA, [make_stats_row(0, 1, 1)]))
    on_disk_df = spark.read.parquet(stats.path).select(*schemas.STATS_COLUMNS)
    assert_rows(on_disk_df, [*expected, make_stats_row(0, 1, 1)])


@pytest.mark.parametrize("after", [False, True])
def test_increment_is_applied_exactly_once_regardless_of_failure_point(stats, after):
    add_one = partial(add, stats, "run", 1)
    with stopping_at(StatsTable, "upsert", after):
        add_one()
    add_one()
    add_one()
    assert_rows(stats.rows().select("open_count"), [(2,), (6,), (7,)])


@pytest.mark.parametrize(
    "stop", [(StatsTable, "upsert"), (parquet, "replace_partitions")]
)
def test_retried_increment_preserves_intervening_updates(stats, stop):
    with stopping_at(*stop):
        add(stats, "first", 1)
    add(stats, "second", 2)
    add(stats, "first", 1)
    assert_rows(stats.rows().select("open_count"), [(4,), (8,), (9,)])


def test_concurrent_writes_are_serialized(spark, stats):
    run_concurrently(spark, *(partial(add, stats, f"run-{n}", n) for n in (10, 20, 40)))
    assert_rows(stats.rows().select("open_count"), [(71,), (75,), (76,)])


def test_expired_lease_is_taken_over_and_stale_writer_is_fenced(
    spark, stats, monkeypatch
):
    with stats.writing():
        monkeypatch.setattr(lock.files, "touch", lambda *_: None)
        monkeypatch.setattr(lock, "LEASE_SECONDS", 0.3)
        run_concurrently(spark, partial(add, stats, "successor", 1))
        with pytest.raises(lock.LostLockError):
            add(stats, "silent", 100)
    assert_rows(stats.rows().select("open_count"), [(2,), (6,), (7,)])


def test_scan_is_start_inclusive_and_end_exclusive(stats):
    assert_rows(stats.scan(TimeRange(-MINUTE_MS, T0 + MINUTE_MS)), STORED_STATS[:2])
    assert_rows(stats.scan(TimeRange(T0 + 1, T0 + MINUTE_MS + 1)), STORED_STATS[2:])


def test_unpartitioned_snapshot_is_read_only(spark, tmp_path):
    write_rows(tmp_path / "part.parquet", schemas.STATS_SCHEMA, STORED_STATS)
    snapshot = StatsTable(spark, str(tmp_path))
    with pytest.raises(ValueError, match="not partitioned"):
        snapshot.upsert(snapshot.rows())
    with pytest.raises(ValueError, match="not partitioned"):
        AppendTable(spark, str(tmp_path), schemas.STATS_SCHEMA).append(
            snapshot.rows(), "batch"
        )
    assert_rows(snapshot.scan(TimeRange(T0, T0 + MINUTE_MS)), [STORED_STATS[1]])


def test_kafka_message_serialization_round_trips(spark):
    messages = [
        ("机组", None, "alive", '2,"', "", -1),
        ("a", "s0", "alive", "2.50", "state", T0),
    ]
    kafka_df = to_kafka_rows(create_df(spark, schemas.MESSAGE_SCHEMA, messages))
    assert_rows(get_valid_messages(decode_json(kafka_df.toDF("payload"))), messages)
