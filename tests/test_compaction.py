"""Tests that compaction preserves every row exactly once and bounds the work per micro-batch."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat, lit, udf

from fleetpulse import files, schemas
from fleetpulse.functions.times import DAY_MS, HOUR_MS
from fleetpulse.plans import ingest
from fleetpulse.plans.ingest.queries import archive_compaction
from fleetpulse.sinks import compaction, lock, parquet
from fleetpulse.sinks.compaction import CompactionError, compact, list_superseded_dirs
from fleetpulse.sinks.outputs import EVENT_DAY_PARTITION
from fleetpulse.sinks.parquet import AppendTable
from fleetpulse.streaming import history, landing
from fleetpulse.streaming.batches import Batch
from tests.support.compare import assert_rows, run_sql
from tests.support.feed import TopicFeed
from tests.support.rows import T0, create_df, make_payload
from tests.support.stops import stopping_at

BATCHES = {"a": [1, 1, DAY_MS, None], "b": [2, DAY_MS, -1], "c": [3, 2 * DAY_MS]}

ARCHIVE_DAYS_SQL = (
    Path(ingest.__file__).with_name("archive_days.sql").read_text(encoding="utf-8")
)


def append_batch(table, batch_name):
    table.append(
        create_df(table.spark, "t bigint", [(t,) for t in BATCHES[batch_name]]),
        batch_name,
    )


def assert_contains_batches(table, batch_names):
    assert_rows(
        table.read().select("t"), [(t,) for name in batch_names for t in BATCHES[name]]
    )


@pytest.fixture
def table(spark, tmp_path):
    append_table = AppendTable(
        spark, str(tmp_path / "table"), "t bigint", EVENT_DAY_PARTITION
    )
    for name in "ab":
        append_batch(append_table, name)
    return append_table


def test_batch_replayed_after_compaction_is_skipped(table):
    compact(table, "t")
    assert (
        len(table.read().inputFiles()) == 4
        and len(table.read_partitions([0]).inputFiles()) == 1
    )
    superseded_files = [
        file
        for directory in list_superseded_dirs(table)
        for file in Path(directory).glob("*.parquet")
    ]
    for file in superseded_files:
        file.write_bytes(b"")
    for name in "ac":
        append_batch(table, name)
    assert all(file.stat().st_size == 0 for file in superseded_files)
    assert_contains_batches(table, "abc")
    compact(table, "t")
    assert_contains_batches(table, "abc")
    assert len(table.read().inputFiles()) == 5 and table.read("b").count() == 3


@pytest.mark.parametrize("after", [False, True])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(spark, table, after):
    # Acquire the lock first so that the injected failure hits a segment move.
    with lock.exclusive(spark, f"{table.path}/_locks"), stopping_at(
        files, "move", after
    ):
        compact(table, "t")
    assert_contains_batches(table, "ab")
    append_batch(table, "a")
    compact(table, "t")
    assert_contains_batches(table, "ab")


def test_batch_appended_during_compaction_is_preserved(table, monkeypatch):
    original_digests = compaction._digests
    monkeypatch.setattr(
        compaction,
        "_digests",
        lambda *args: append_batch(table, "c") or original_digests(*args),
    )
    compact(table, "t")
    assert_contains_batches(table, "abc")


def test_compaction_aborts_on_digest_mismatch(table, monkeypatch):
    original_digests = compaction._digests
    row_limits = iter([7, 6])
    monkeypatch.setattr(
        compaction,
        "_digests",
        lambda df, group_by: original_digests(df.limit(next(row_limits)), group_by),
    )
    with pytest.raises(CompactionError):
        compact(table, "t")
    assert list_superseded_dirs(table) == []
    assert_contains_batches(table, "ab")


@pytest.mark.parametrize("fleet", ["odd_fleet", "no_fleet"])
def test_hourly_archive_compacts_to_one_file_per_day(spark, request, fleet):
    data_dir = request.getfixturevalue(fleet)
    days_df = archive_compaction(spark, data_dir).filter(
        "files_before >= batches AND files_after = 1"
    )
    expected = [row.values() for row in run_sql(data_dir, ARCHIVE_DAYS_SQL)]
    assert_rows(days_df.drop("files_before", "files_after"), expected)


def test_multi_batch_append_writes_rows_incrementally(spark, tmp_path):
    @udf("string")
    def has_write_started(t):
        # The padding keeps this UDF from running far ahead of the writer.
        return str(t == 2_999 and any(tmp_path.rglob("part-*"))).ljust(10_000)

    output_table = AppendTable(
        spark, str(tmp_path / "loaded"), "t bigint, begun string", EVENT_DAY_PARTITION
    )
    df = (
        spark.range(3_000, numPartitions=1)
        .toDF("t")
        .withColumn("begun", has_write_started("t"))
    )
    output_table.append(df, concat(lit("b"), col("t") % 3))
    assert_rows(
        output_table.read().filter("trim(begun) = 'True'").select("t"), [(2_999,)]
    )


@pytest.mark.parametrize("open_files", [2, 64])
def test_multi_batch_append_preserves_rows_and_writes_one_file_per_directory(
    spark, tmp_path, monkeypatch, open_files
):
    monkeypatch.setattr(parquet, "OPEN_FILES_PER_TASK", open_files)
    output_table = AppendTable(
        spark, str(tmp_path / "loaded"), "t bigint", EVENT_DAY_PARTITION
    )
    interleaved_rows = [
        (t, name) for t in (1, None, DAY_MS, -1, 2) for name in ("a", None, "b")
    ] * 2
    original_conf = spark.conf.getAll
    output_table.append(
        create_df(spark, "t bigint, name string", interleaved_rows).coalesce(1),
        col("name"),
    )
    assert spark.conf.getAll == original_conf
    assert_rows(
        output_table.read_partitions(output_table.partitions()).select("t", "batch"),
        interleaved_rows,
    )
    assert len(output_table.read().inputFiles()) == 4 * 3


def test_history_files_read_per_batch_stay_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(history, "COMPACT_FOLDERS", 3)
    history_table = AppendTable(
        spark,
        str(tmp_path / "seen"),
        "t bigint",
        history.event_hour_partition("t", "t"),
    )
    for batch_id in range(8):
        batch_df = create_df(spark, "t bigint", [(T0 + batch_id,)])
        batch = Batch(batch_id, f"b{batch_id}")
        nearby_df = history.read_nearby_history(
            history_table, batch, batch_df, "t", reach_ms=2
        )
        assert len(nearby_df.inputFiles()) <= 3 and nearby_df.count() == min(
            batch_id, 2
        )
        history_table.append(batch_df, batch.name)


def test_outlier_timestamps_share_one_partition_and_are_deduplicated(spark, tmp_path):
    feed = TopicFeed(spark, tmp_path)
    output_table = landing.distinct_message_table(spark, feed.path("distinct"))
    payloads = [make_payload("a", T0 + n * 100 * HOUR_MS) for n in range(1_500)]
    for arrived_ms in (T0, T0 + 9 * DAY_MS):
        feed.deliver(
            [
                (0, offset, arrived_ms, payload)
                for offset, payload in enumerate(payloads)
            ]
        )
        landing.start_deduplication(
            feed.intake(), output_table, feed.run
        ).awaitTermination()
    assert output_table.partitions() == {T0, None}
    assert output_table.read().select(*schemas.MESSAGE_FIELDS).count() == 1_500
