"""Tests for the output of the ingestion jobs. The malformed records are synthetic."""

import pytest

from fleetpulse import schemas
from fleetpulse.operators.decode import BadRecordError, get_valid_messages, decode_lines
from fleetpulse.plans.ingest import loading
from fleetpulse.plans.ingest.archive import export_lines, merge_uploads
from fleetpulse.sinks.outputs import archive_table, line_quarantine, payload_quarantine
from fleetpulse.sinks.parquet import AppendTable
from fleetpulse.sinks.text import UNEXPORTABLE_SCHEMA
from fleetpulse.sources.uploads import UploadDir
from tests.support.compare import assert_rows
from tests.support.rows import T0, archive, create_df, line, make_message, make_payload


@pytest.fixture
def lines(spark):
    rows = [
        ("good", 1, line("a", 1, v="")),
        ("good", 2, line("b", 2)),
        ("bad", 1, line("c", 3)),
        ("bad", 2, "cut"),
    ]
    return create_df(spark, schemas.TEXT_LINE_SCHEMA, rows)


def test_rejects_are_quarantined_unchanged_with_their_position(spark, lines, tmp_path):
    records = [(0, 7, 1, make_payload("a", 1)), (1, 8, 2, ' {"t": 1}'), (1, 9, 3, None)]
    rejected_payloads = payload_quarantine(spark, str(tmp_path / "payloads"))
    loading.decode_records(
        create_df(spark, schemas.TOPIC_RECORD_SCHEMA, records), rejected_payloads, "run"
    )
    assert_rows(
        rejected_payloads.read(),
        [(*records[1], "no_device"), (*records[2], "bad_json")],
    )

    rejected_lines = line_quarantine(spark, str(tmp_path / "lines"))
    loading.decode_uploads(lines, rejected_lines, "run")
    assert_rows(rejected_lines.read(), [("bad", 2, "cut", "too_few_fields")])


def test_files_are_loaded_all_or_nothing(spark, lines, tmp_path):
    table = AppendTable(spark, str(tmp_path / "loaded"), loading.LOADED_MESSAGE_SCHEMA)
    with pytest.raises(BadRecordError):
        loading.load_valid_files(lines, table, "run", fail_fast=True)
    assert not (tmp_path / "loaded").exists()
    loading.load_valid_files(lines, table, "run")
    assert_rows(
        table.read().select("file_name", "dev_id"), [("good", "a"), ("good", "b")]
    )


def test_merge_uploads_is_idempotent(spark, lines, tmp_path):
    table = archive_table(spark, str(tmp_path / "archive"))
    table.append(
        schemas.align_to_schema(
            archive(spark, [make_message("a", 1, v=None)]), table.layout
        ),
        "live",
    )
    quarantine = line_quarantine(spark, str(tmp_path / "quarantine"))
    for expected_inserts in ([("b",), ("c",)], []):
        assert_rows(
            merge_uploads(lines, table, quarantine, "run").select("dev_id"),
            expected_inserts,
        )
    assert_rows(
        table.read().select("dev_id", "v"), [("a", None), ("b", "1"), ("c", "1")]
    )
    assert quarantine.read().count() == 1


def test_export_round_trips_and_is_overwritten_on_rerun(spark, tmp_path):
    exportable = [
        make_message("机组", T0),
        make_message("机组", T0),
        make_message(" a", -1, v='"'),
    ]
    unexportable = [
        make_message(None, T0),
        make_message("a", None, arrived_ms=1),
        make_message("a", T0, v="1\n"),
    ]
    export_dir = tmp_path / "lines"
    quarantine = AppendTable(spark, str(tmp_path / "quarantine"), UNEXPORTABLE_SCHEMA)
    for _ in range(2):
        export_lines(
            archive(spark, exportable + unexportable),
            str(export_dir),
            quarantine,
            "run",
        )

    decoded_df = get_valid_messages(
        decode_lines(UploadDir(spark, str(export_dir)).lines())
    )
    assert_rows(
        decoded_df.select(*schemas.MESSAGE_FIELDS), [row[:-1] for row in exportable]
    )
    assert len(list(export_dir.glob("day_start=*"))) == 2
    reasons_df = quarantine.read().select("reject_reason")
    assert_rows(reasons_df, [("no_device",), ("no_time",), ("separator_in_field",)])


def test_export_rerun_overwrites_all_output_or_fails_on_stale_partitions(
    spark, tmp_path
):
    quarantine = AppendTable(spark, str(tmp_path / "quarantine"), UNEXPORTABLE_SCHEMA)

    def export(*messages):
        return export_lines(
            archive(spark, messages), str(tmp_path / "lines"), quarantine, "run"
        )

    export(make_message("a", 1), make_message("b", 2), make_message(None, 3))
    assert_rows(export(make_message("c", 4)), [(0, line("c", 4))])
    assert quarantine.read().isEmpty()
    with pytest.raises(FileExistsError, match="day_start=0"):
        export(make_message("d", T0))
