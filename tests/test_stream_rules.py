"""Late-data handling tests on small, manually verifiable streams. Malformed input is synthetic."""

from collections import defaultdict
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import udf

from fleetpulse.definitions import get_sql_definition
from fleetpulse.operators.decode import get_valid_messages, decode_json
from fleetpulse.runtime import run_concurrently
from fleetpulse.settings import Settings
from fleetpulse.sinks.outputs import late_table, line_quarantine, payload_quarantine
from fleetpulse.sinks.parquet import AppendTable
from fleetpulse.sinks.stats_table import StatsTable
from fleetpulse.sources import tables
from fleetpulse.sources.uploads import UploadDir
from fleetpulse.streaming import queries, replay
from fleetpulse.streaming.batches import Batch
from fleetpulse.streaming.clock import advancing_clock
from fleetpulse.streaming.fault_readings import (
    PAIR_SCHEMA,
    start_watermarked_fault_reading_join,
)
from fleetpulse.streaming.intake import StreamInput
from fleetpulse.streaming.late_files import start_file_backfill
from fleetpulse.streaming.live_stats import LiveSinks, start_live_stats
from fleetpulse.streaming.two_branch import (
    RATES_SCHEMA,
    BranchOutputs,
    start_two_branch_stats,
)
from fleetpulse.streaming.watermarked import (
    chained_counts,
    joined_counts,
    start_watermarked_stats,
)
from tests.support.compare import assert_rows, run_sql
from tests.support.feed import TopicFeed
from tests.support.rows import (
    T0,
    MINUTE_MS,
    archive,
    line,
    make_message,
    make_payload,
    make_stats_row,
    write_upload,
)
from tests.support.stops import stopping_at

# The event time that advances the watermark to the last millisecond of the window starting at T0.
T0_WINDOW_CLOSE_MS = T0 + 3 * MINUTE_MS - 1 + 10_000


def make_temperature_payload(event_time_ms):
    return make_payload("thermometer", event_time_ms, "20", "temp")


@pytest.fixture
def feed(spark, tmp_path):
    return TopicFeed(spark, tmp_path, whole_instants=True)


@pytest.fixture
def stats(spark, feed):
    return StatsTable(spark, feed.path("stats"))


def test_window_closes_at_exact_millisecond_and_is_emitted_once(
    spark, feed, stats, capsys
):
    outputs = LiveSinks(stats, late_table(spark, feed.path("late")), console=True)
    feed.send(
        make_payload("early", T0, "2"),
        make_temperature_payload(T0_WINDOW_CLOSE_MS - 1),
        make_payload("just in time", T0),
        make_temperature_payload(T0_WINDOW_CLOSE_MS),
        make_payload("late", T0),
    )
    start_live_stats(feed.intake(), outputs, feed.run).awaitTermination()
    earlier_windows = [
        make_stats_row(T0 - 2 * MINUTE_MS, 1, 1),
        make_stats_row(T0 - MINUTE_MS, 1, 1),
    ]
    assert_rows(stats.rows(), earlier_windows)

    feed.send(make_temperature_payload(T0_WINDOW_CLOSE_MS + 2))
    with stopping_at(StatsTable, "upsert"):
        start_live_stats(feed.intake(), outputs, feed.run).awaitTermination()
    start_live_stats(feed.intake(), outputs, feed.run).awaitTermination()
    assert_rows(stats.rows(), [*earlier_windows, make_stats_row(T0, 2, 1)])
    assert_rows(
        outputs.late.read().select("dev_id", "watermark"),
        [("late", T0 + 3 * MINUTE_MS - 1)],
    )
    assert capsys.readouterr().out.count("window_start=") == 3


def test_records_with_same_arrival_time_share_watermark_across_batches(spark, tmp_path):
    feed = TopicFeed(spark, tmp_path, whole_instants=False)
    outputs = LiveSinks(late=late_table(spark, feed.path("late")))
    tied_record = (1, 1, 5, make_payload("tied", T0))
    later_record = (1, 2, 6, make_payload("later", T0))
    for records in [(0, 1, 5, make_temperature_payload(T0_WINDOW_CLOSE_MS))], [
        tied_record,
        later_record,
    ]:
        feed.deliver(records)
        start_live_stats(feed.intake(), outputs, feed.run).awaitTermination()
    assert_rows(outputs.late.read().select("dev_id"), [("later",)])


def test_running_query_processes_backlog_in_arrival_order(feed):
    chunks = []

    def start_query(records_df, run):
        return StreamInput(records_df, None).start(
            run,
            lambda batch_df, _: chunks.append(
                sorted(row.arrived_ms for row in batch_df.collect())
            ),
        )

    def deliver(*arrival_times):
        feed.deliver(
            [
                (0, arrived_ms, arrived_ms, make_payload("a", T0))
                for arrived_ms in arrival_times
            ]
        )

    deliver(1, 4)
    deliver(2, 3)
    query = replay.start_chunked_stream(
        feed.records(), replace(feed.run, trigger_seconds=1), 2, start_query
    )
    query.processAllAvailable()
    query.stop()
    assert chunks == [[1, 2], [3, 4]]


def test_out_of_order_record_is_logged(spark, feed, caplog):
    outputs = LiveSinks(late=late_table(spark, feed.path("late")))
    for arrived_ms in (5, 4):
        feed.deliver([(0, arrived_ms, arrived_ms, make_payload("a", T0))])
        start_live_stats(feed.intake(), outputs, feed.run).awaitTermination()
    assert "1 messages came out of turn" in caplog.text


def test_out_of_order_detection_requires_no_extra_scan(spark, feed, caplog):
    rows_read = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    reads_per_batch = []
    for batch_id, arrival_times in enumerate([(5, 6, 7), (3, 3, 7)]):
        messages_df = archive(
            spark,
            [
                make_message("a", T0, arrived_ms=arrived_ms)
                for arrived_ms in arrival_times
            ],
        )
        rows_read.value = 0
        with advancing_clock(
            messages_df.filter(count_reads_udf()),
            feed.run,
            Batch(batch_id, f"b{batch_id}"),
        ):
            reads_per_batch.append(rows_read.value)
    assert reads_per_batch == [6, 6]
    assert "b1: 2 messages came out of turn" in caplog.text and "b0:" not in caplog.text


def test_batch_is_fully_cached_before_processing(spark, feed):
    def get_fully_cached_rdd_ids():
        storage_info = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {
            rdd.id()
            for rdd in storage_info
            if rdd.numCachedPartitions() == rdd.numPartitions()
        }

    def process_batch(messages_df, batch):
        observed_counts.append(
            (len(get_fully_cached_rdd_ids() - initial_rdd_ids), messages_df.count())
        )

    initial_rdd_ids = get_fully_cached_rdd_ids()
    observed_counts = []
    feed.send(
        make_payload("a", T0), make_payload("a", T0), make_payload(None, T0), None
    )
    feed.intake().start(feed.run, process_batch).awaitTermination()
    assert observed_counts == [(1, 2)]
    assert_rows(
        feed.quarantine.read().select("reject_reason"), [("no_device",), ("bad_json",)]
    )


def test_future_event_is_quarantined_without_advancing_watermark(spark, feed):
    outputs = LiveSinks(late=late_table(spark, feed.path("late")))
    future_record = (0, 1, T0, make_temperature_payload(T0 + 60 * MINUTE_MS))
    feed.deliver(
        [
            future_record,
            (0, 2, T0, make_temperature_payload(T0 + 10_000)),
            (0, 3, T0 + 1, make_payload("a", T0)),
        ]
    )
    start_live_stats(
        feed.intake(max_ahead_ms=10_000), outputs, feed.run
    ).awaitTermination()
    assert outputs.late.read().isEmpty()
    assert_rows(feed.quarantine.read(), [(*future_record, "clock_ahead")])


def test_streams_do_not_modify_session_config(spark, feed, stats):
    conf_before = spark.conf.getAll
    feed.send(make_payload("a", T0))
    feed.intake().start(
        feed.run, lambda messages_df, _: messages_df.count()
    ).awaitTermination()
    other_run = replace(feed.run, checkpoint=feed.path("other"))
    start_watermarked_stats(feed.records(), stats, other_run).awaitTermination()
    assert spark.conf.getAll == conf_before


def test_checkpoint_cannot_be_resumed_with_different_lateness_bound(feed, stats):
    feed.send(make_payload("a", T0))
    start_live_stats(feed.intake(), LiveSinks(stats), feed.run).awaitTermination()
    with pytest.raises(ValueError, match="new checkpoint"):
        start_live_stats(
            feed.intake(), LiveSinks(stats), feed.run, Settings(lateness_ms=MINUTE_MS)
        )


def test_malformed_record_without_quarantine_fails_query_before_write(feed, stats):
    feed.send(
        make_payload("a", T0),
        make_temperature_payload(T0 + 9 * MINUTE_MS),
        "not a message",
    )
    with pytest.raises(StreamingQueryException, match="bad_json"):
        strict_input = StreamInput(feed.records(), quarantine=None)
        start_live_stats(strict_input, LiveSinks(stats), feed.run).awaitTermination()
    assert stats.rows().isEmpty()


def test_two_branch_stats_can_keep_fault_free_windows(spark, feed):
    rates_table = AppendTable(spark, feed.path("rates"), RATES_SCHEMA)
    outputs = BranchOutputs(
        rates_table, *(late_table(spark, feed.path(name)) for name in "ab")
    )
    feed.send(
        make_payload("a", T0 - MINUTE_MS, "2"),
        make_payload("b", T0),
        make_temperature_payload(T0_WINDOW_CLOSE_MS),
    )
    query = start_two_branch_stats(
        feed.intake(), outputs, feed.run, keep_fault_free=True
    )
    query.awaitTermination()
    assert_rows(
        rates_table.read().select("window_start", "fail_rate"),
        [
            (T0 - 3 * MINUTE_MS, 1.0),
            (T0 - 2 * MINUTE_MS, 0.5),
            (T0 - MINUTE_MS, 0.5),
            (T0, 0.0),
        ],
    )


@pytest.mark.parametrize(
    ("counting", "fault_free"),
    [
        (chained_counts, [make_stats_row(T0, 1, 0)]),
        (joined_counts, [make_stats_row(T0, 1, 0)]),
        (partial(joined_counts, how="inner"), []),
    ],
    ids=["chained", "left_join", "inner_join"],
)
def test_sensor_readings_advance_native_watermark(feed, stats, counting, fault_free):
    feed.send(
        make_payload("a", T0 - MINUTE_MS, "2"),
        make_payload("b", T0),
        make_payload("b", T0 + 1),
        make_temperature_payload(T0_WINDOW_CLOSE_MS),
    )
    start_watermarked_stats(
        feed.records(), stats, feed.run, counting=counting
    ).awaitTermination()
    feed.send(
        make_payload("dropped", T0, "2"),
        "not a message",
        make_temperature_payload(T0 + 9 * MINUTE_MS),
    )
    start_watermarked_stats(
        feed.records(), stats, feed.run, counting=counting
    ).awaitTermination()
    windows_with_faults = [
        make_stats_row(T0 - 3 * MINUTE_MS, 1, 1),
        make_stats_row(T0 - 2 * MINUTE_MS, 2, 1),
        make_stats_row(T0 - MINUTE_MS, 2, 1),
    ]
    assert_rows(stats.rows(), windows_with_faults + fault_free)


def test_native_interval_join_matches_across_batches_and_evicts_state(spark, feed):
    pairs_table = AppendTable(spark, feed.path("pairs"), PAIR_SCHEMA)
    feed.send(
        make_temperature_payload(T0 - 30_001),
        make_temperature_payload(T0 - 30_000),
        make_payload("thermometer", T0, "2"),
    )
    start_watermarked_fault_reading_join(
        feed.records(), pairs_table, feed.run
    ).awaitTermination()
    feed.send(
        make_temperature_payload(T0 + 30_000),
        make_temperature_payload(T0 + 30_001),
        make_payload("other", T0 + 9 * MINUTE_MS),
    )
    query = start_watermarked_fault_reading_join(feed.records(), pairs_table, feed.run)
    query.awaitTermination()
    assert_rows(
        pairs_table.read().select("reading_t"), [(T0 - 30_000,), (T0 + 30_000,)]
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 0


@pytest.mark.parametrize("batch_bytes", [2**10, 2**40])
def test_all_records_dropped_by_native_watermark_are_quarantined(
    spark, odd_fleet, tmp_path, monkeypatch, batch_bytes
):
    monkeypatch.setattr(replay, "batch_bytes", lambda _: batch_bytes)
    recording = tables.topic_messages(spark, odd_fleet)
    first_ms, last_ms = (
        recording.records().selectExpr("min(arrived_ms)", "max(arrived_ms)").first()
    )
    interval_ms = (last_ms - first_ms) // 2

    def replay_and_collect_rejects(start_query, output):
        quarantine = payload_quarantine(spark, f"{output.path}-dropped")

        def start_job(records_df, run):
            return start_query(records_df, output, run, quarantine=quarantine)

        replay.replay_topic(recording, f"{output.path}-replay", start_job, interval_ms)
        chunk_count = len(list(Path(f"{output.path}-replay/inbox").glob("*[0-9]")))
        intervals_df = (
            recording.records().selectExpr(f"arrived_ms div {interval_ms}").distinct()
        )
        assert chunk_count == intervals_df.count()
        return {row[:2]: row.reject_reason for row in quarantine.read().collect()}

    pairs_table = AppendTable(spark, str(tmp_path / "pairs"), PAIR_SCHEMA)
    stats = StatsTable(spark, str(tmp_path / "stats"))
    join_rejects, stats_rejects = run_concurrently(
        spark,
        partial(
            replay_and_collect_rejects,
            start_watermarked_fault_reading_join,
            pairs_table,
        ),
        partial(replay_and_collect_rejects, start_watermarked_stats, stats),
    )
    reference_rows = run_sql(
        odd_fleet, get_sql_definition(queries.fault_reading_join_stream)
    )
    all_pairs = [tuple(row.values()) for row in reference_rows]
    assert_rows(
        pairs_table.read(),
        [row for row in all_pairs if not {row[:2], row[2:4]} & join_rejects.keys()],
    )

    messages = get_valid_messages(decode_json(recording.records())).collect()
    devices_by_window_end = defaultdict(set)
    expected_late_rejects = {}
    for heartbeat in (row for row in messages if row.metric == "alive"):
        batch_start = heartbeat.arrived_ms // interval_ms * interval_ms
        watermark = max(
            [0, *(row.t - 9_999 for row in messages if row.arrived_ms < batch_start)]
        )
        open_window_ends = [
            end
            for n in (1, 2, 3)
            if (end := (heartbeat.t // MINUTE_MS + n) * MINUTE_MS) > watermark
        ]
        for end in open_window_ends:
            devices_by_window_end[end].add(heartbeat.dev_id)
        if len(open_window_ends) < 3:
            expected_late_rejects[heartbeat[:2]] = (
                "partly_late" if open_window_ends else "late"
            )
    closed_window_ends = [
        end
        for end in devices_by_window_end
        if end <= max(row.t for row in messages) - 9_999
    ]
    counts_df = stats.rows().select("window_end", "open_count")
    assert_rows(
        counts_df,
        [(end, len(devices_by_window_end[end])) for end in closed_window_ends],
    )
    assert (
        expected_late_rejects and expected_late_rejects.items() <= stats_rejects.items()
    )
    assert len(stats_rejects) - len(
        expected_late_rejects
    ) == recording.records().count() - len(messages)


def test_late_files_are_backfilled_incrementally(spark, feed, stats, tmp_path):
    upload_dir = tmp_path / "uploads"
    quarantine = line_quarantine(spark, feed.path("bad_lines"))
    archive_df = archive(spark, [make_message("archived", T0), make_message("a", T0)])

    def run_backfill():
        lines_df = UploadDir(spark, str(upload_dir)).line_stream()
        query = start_file_backfill(
            lines_df, lambda _: archive_df, stats, quarantine, feed.run
        )
        query.awaitTermination()

    def assert_counts(*expected_counts):
        counts_df = stats.read().select("open_count", "fail_count", "late_files")
        assert_rows(counts_df, [expected_counts] * 3)

    write_upload(upload_dir / "first.txt", line("a", T0, "2"), line("b", T0))
    run_backfill()
    assert_counts(3, 1, 1)
    write_upload(upload_dir / "second.txt", line("b", T0), line("c", T0), "cut")
    with stopping_at(StatsTable, "upsert", after=True):
        run_backfill()
    run_backfill()
    assert_counts(4, 1, 2)
    assert_rows(quarantine.read().select("line"), [("cut",)])
