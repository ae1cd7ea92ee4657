"""End-to-end CLI tests that chain commands as an operator would. Malformed input is synthetic."""

import shlex

import pytest

from fleetpulse import schemas
from fleetpulse.cli.main import main, parse, run
from fleetpulse.sinks.outputs import late_table
from fleetpulse.sinks.stats_table import StatsTable
from fleetpulse.streaming import queries
from tests.support.compare import assert_matches_sql_definition, assert_rows
from tests.support.feed import TopicFeed
from tests.support.rows import (
    T0,
    MINUTE_MS,
    line,
    make_message,
    make_payload,
    make_stats_row,
    write_data_folder,
    write_rows,
    write_upload,
)
from tests.support.stops import stopping_at

RANGE_ARGS = "--start '2025-03-04 02:00:00' --end '2025-03-04 02:01:00'"
TOPIC_ARGS = "--source @inbox --checkpoint @checkpoint"


@pytest.fixture
def fleetpulse(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""

    def run_command(command):
        run(
            spark,
            parse([arg.replace("@", f"{tmp_path}/") for arg in shlex.split(command)]),
        )

    return run_command


@pytest.fixture
def counts_at_t0(spark, tmp_path):
    def read_counts():
        stats_df = (
            StatsTable(spark, str(tmp_path / "stats"))
            .rows()
            .filter(f"window_start = {T0}")
        )
        return tuple(stats_df.select("open_count", "fail_count").first())

    return read_counts


@pytest.fixture
def topic(spark, tmp_path):
    TopicFeed(spark, tmp_path).send(
        make_payload("a", T0, "2"),
        make_payload("a", T0 + 1, "20", "temp"),
        make_payload("a", T0 + 9 * MINUTE_MS, "20", "temp"),
        make_payload("late", T0),
        "not a message",
    )


@pytest.mark.parametrize(
    "command",
    [
        "stats scan --stats s --start yesterday --end '2025-03-04 02:00:00'",
        "stats scan --stats s --start '2025-03-04 02:00:00' --end '2025-03-04 02:00:00'",
        f"stats scan --stats s {RANGE_ARGS} --time-zone Nowhere/Land",
        "stats rebuild --archive a --stats s --slide-ms 999999",
        f"backfill range {RANGE_ARGS} --uploads u --stats s --run-id ../up --fail-fast",
        f"backfill range {RANGE_ARGS} --uploads u --stats s --run-id night",
    ],
)
def test_invalid_arguments_are_rejected_before_session_starts(command):
    with pytest.raises(SystemExit, match="2"):
        main(shlex.split(command))


@pytest.mark.parametrize("group", ["stream", "backfill", "stats", "files", "query"])
def test_command_group_prints_help(group, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([group, "--help"])
    assert "COMMAND" in capsys.readouterr().out


def test_missing_table_raises_file_not_found(fleetpulse):
    with pytest.raises(FileNotFoundError):
        fleetpulse(f"stats scan --stats @mistyped {RANGE_ARGS}")


@pytest.mark.usefixtures("topic")
def test_late_messages_are_applied_by_file_backfill_or_repair(fleetpulse, counts_at_t0):
    table_args = "--stats @stats --missed @missed --archive @archive"
    fleetpulse(f"stream stats {TOPIC_ARGS} {table_args} --late @late --quarantine @bad")
    assert counts_at_t0() == (1, 1)
    fleetpulse(
        "files export --messages @late --output @lines --quarantine @unfit --run-id 1"
    )
    fleetpulse(
        f"backfill range {RANGE_ARGS} --uploads @lines --stats @stats --run-id 1 --fail-fast"
    )
    assert counts_at_t0() == (2, 1)
    fleetpulse(
        "backfill add --uploads @lines --stats @stats --run-id 2 --fail-fast --unmatched @x"
    )
    assert counts_at_t0() == (3, 1)
    fleetpulse(f"stream repair --checkpoint @checkpoint {table_args}")
    assert counts_at_t0() == (2, 1)


@pytest.mark.parametrize("cap", ["", "--batch-size 1"])
def test_backlog_is_fully_processed_regardless_of_batch_size(
    spark, fleetpulse, tmp_path, cap
):
    leading_records = [
        (0, 1, 1, make_payload("a", T0)),
        (0, 2, 3, make_payload("a", T0 + 10 * MINUTE_MS)),
    ]
    lagging_records = [(1, 1, 2, make_payload("on time", T0))]
    for name, records in {"0": leading_records, "1": lagging_records}.items():
        write_rows(tmp_path / "inbox" / name, schemas.TOPIC_RECORD_SCHEMA, records)
    data_dir = write_data_folder(
        tmp_path / "data", topic_messages=leading_records + lagging_records
    )

    stats_command = (
        f"stream stats {TOPIC_ARGS} --stats @stats --late @late --fail-fast {cap}"
    )
    with stopping_at(StatsTable, "upsert"):
        fleetpulse(stats_command)
    fleetpulse(stats_command)
    stats_df = StatsTable(spark, str(tmp_path / "stats")).rows()
    assert_rows(stats_df, [make_stats_row(T0 - n * MINUTE_MS, 2, 0) for n in range(3)])
    assert late_table(spark, str(tmp_path / "late")).read().isEmpty()

    counts_command = (
        "stream running-counts --source @inbox --checkpoint @counts --output @log"
    )
    fleetpulse(f"{counts_command} --fail-fast {cap}")
    log_df = spark.read.parquet(str(tmp_path / "log")).drop("hour_start", "batch")
    assert_matches_sql_definition(
        log_df, queries.running_window_counts_stream, data_dir
    )


def test_late_queue_round_trip_recovers_from_failures(
    spark, fleetpulse, counts_at_t0, tmp_path
):
    late_payloads = [
        make_payload("late", T0),
        make_payload("faulty", T0, "2"),
        make_payload("with,comma", T0),
    ]
    TopicFeed(spark, tmp_path).send(
        make_payload("a", T0), make_payload("a", T0 + 9 * MINUTE_MS), *late_payloads
    )
    queue_args = "--queue @queue --fault-queue @faults --unqueueable @unfit"
    command = f"stream round-trip {TOPIC_ARGS} --stats @stats --archive @archive {queue_args} --fail-fast"
    for method_name in ("upsert", "writing"):
        with stopping_at(StatsTable, method_name, after=True):
            fleetpulse(command)
        fleetpulse(command)
        assert counts_at_t0() == (4, 1)
    queue_df, faults_df = (
        spark.read.text(str(tmp_path / name)) for name in ("queue", "faults")
    )
    assert_rows(
        queue_df.select("value"), [(line("late", T0),), (line("faulty", T0, "2"),)]
    )
    assert_rows(faults_df.select("value"), [(line("faulty", T0, "2"),)])
    assert_rows(
        spark.read.parquet(str(tmp_path / "unfit")).select("dev_id"), [("with,comma",)]
    )


@pytest.mark.usefixtures("topic")
def test_rebuilds_stats_from_compacted_archive(fleetpulse, counts_at_t0, capsys):
    fleetpulse(f"stream archive {TOPIC_ARGS} --archive @archive --quarantine @bad")
    fleetpulse("files compact --archive @archive")
    assert "/batch=" in capsys.readouterr().out
    fleetpulse("stats rebuild --archive @archive --stats @stats")
    assert counts_at_t0() == (2, 1)


@pytest.mark.usefixtures("topic")
@pytest.mark.parametrize(
    ("command", "rows"),
    [
        ("late --late @out --quarantine @bad", 1),
        ("two-branch --output @out --late @a --late-faults @b --quarantine @bad", 3),
        ("watermarked --stats @out --quarantine @bad", 3),
        ("archive --archive @out --quarantine @bad", 4),
        ("dedup --output @out --quarantine @bad", 4),
        ("running-counts --output @out --quarantine @bad", 9),
        ("offline-alerts --output @out --quarantine @bad", 1),
        ("fault-readings --output @out --quarantine @bad", 1),
        ("watermarked-readings --output @out --quarantine @bad", 1),
    ],
)
def test_stream_command_writes_expected_row_count(
    spark, fleetpulse, tmp_path, command, rows
):
    fleetpulse(f"stream {command} {TOPIC_ARGS}")
    assert spark.read.parquet(str(tmp_path / "out")).count() == rows


@pytest.mark.usefixtures("topic")
def test_reports_device_status_and_hourly_activity(fleetpulse, tmp_path, capsys):
    fleetpulse(f"stream status --output @status {TOPIC_ARGS}")
    fleetpulse("devices status --table @status")
    assert f"dev_id=a last_t={T0} last_failed=True" in capsys.readouterr().out

    heartbeats = [
        make_message("a", T0),
        make_message("b", T0 + 59 * MINUTE_MS),
        make_message("c", T0 + 60 * MINUTE_MS),
    ]
    write_rows(tmp_path / "archive", schemas.ARCHIVED_MESSAGE_SCHEMA, heartbeats)
    fleetpulse(
        f"devices summarise {RANGE_ARGS} --archive @archive --summaries @summaries"
    )
    fleetpulse("devices active --summaries @summaries")
    (summary_line,) = capsys.readouterr().out.splitlines()
    assert summary_line.startswith(f"hour_start={T0} heartbeats=2 hour_devices=2")


def test_maintenance_commands_on_table_loaded_from_snapshot(
    fleetpulse, counts_at_t0, tmp_path, capsys
):
    write_rows(tmp_path / "snapshot", schemas.STATS_SCHEMA, [make_stats_row(T0, 9, 0)])
    truncated_rates_update = (1, T0, T0 + 3 * MINUTE_MS, 8, 2, 2000, 0.0, 0.0)
    write_rows(
        tmp_path / "updates", schemas.STATS_UPDATE_SCHEMA, [truncated_rates_update]
    )
    write_rows(
        tmp_path / "archive", schemas.ARCHIVED_MESSAGE_SCHEMA, [make_message("a", T0)]
    )

    fleetpulse("stats load --snapshot @snapshot --stats @stats")
    fleetpulse("stats upsert --updates @updates --stats @stats")
    fleetpulse("stats repair-rates --stats @stats --invalid @invalid --run-id 1")
    fleetpulse(f"stats scan --stats @stats {RANGE_ARGS}")
    assert "open_rate=0.004 fail_rate=0.25" in capsys.readouterr().out

    common_args = "--archive @archive --stats @stats --work-list @findings --run-id 1"
    fleetpulse(f"backfill reconcile {RANGE_ARGS} {common_args}")
    assert counts_at_t0() == (8, 2)
    fleetpulse(f"backfill work-list {common_args}")
    assert counts_at_t0() == (1, 0)


def test_computes_stats_from_uploaded_files(
    spark, fleetpulse, counts_at_t0, tmp_path, capsys
):
    write_upload(tmp_path / "first" / "1.txt", line("a", T0), line("b", T0, "2"))
    write_upload(tmp_path / "second" / "2.txt", line("c", T0))

    fleetpulse("files load --uploads @first --output @loaded --run-id 1")
    assert "accepted=True loaded_messages=2" in capsys.readouterr().out
    fleetpulse("files merge --uploads @first --archive @archive --run-id 1 --fail-fast")
    fleetpulse(
        "stats rebuild --archive @archive --stats @stats --window-ms 60000 --fleet-size 8"
    )
    stats_table = StatsTable(spark, str(tmp_path / "stats"))
    assert_rows(stats_table.rows(), [(T0, T0 + MINUTE_MS, 2, 1, 8, 0.25, 0.5)])

    second_upload_args = "--uploads @second --stats @stats --fail-fast"
    fleetpulse(f"backfill preview {second_upload_args} --run-id 2")
    assert f"t={T0} new_open=1 new_fail=0 window_start={T0}" in capsys.readouterr().out
    fleetpulse(f"backfill recount {second_upload_args} --archive @archive --run-id 2")
    assert counts_at_t0() == (3, 1)
    write_upload(tmp_path / "second" / "3.txt", line("d", T0, "2"))
    fleetpulse(
        f"stream late-files {second_upload_args} --archive @archive --checkpoint @checkpoint"
    )
    assert counts_at_t0() == (4, 2)


def test_query_uses_time_range_from_cli_arguments(
    spark, fleetpulse, odd_fleet, tmp_path
):
    fleetpulse(
        f"query fleet_stats_registered --data {odd_fleet} {RANGE_ARGS} --result @out"
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out")).select("window_start"), [(T0,)]
    )


def test_prints_hint_when_output_is_truncated(fleetpulse, odd_fleet, capsys):
    fleetpulse(f"query stats_daily_summary --data {odd_fleet} --show 2")
    *rows, hint = capsys.readouterr().out.splitlines()
    assert len(rows) == 2 and "--result" in hint
