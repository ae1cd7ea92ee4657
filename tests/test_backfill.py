"""Tests for backfill output, failure recovery and idempotency."""

from dataclasses import replace

import pytest

from fleetpulse import schemas
from fleetpulse.operators.decode import BadRecordError
from fleetpulse.plans.backfill import additive, queries, recount, standing
from fleetpulse.plans.backfill.run import BackfillRun
from fleetpulse.settings import DEFAULTS, TimeRange
from fleetpulse.sinks.outputs import line_quarantine
from fleetpulse.sinks.parquet import AppendTable
from fleetpulse.sinks.stats_table import StatsTable, init_stats_table
from fleetpulse.sources.uploads import UploadDir
from tests.support.compare import assert_rows
from tests.support.rows import (
    T0,
    MINUTE_MS,
    archive,
    create_df,
    line,
    make_message,
    make_stats_row,
    write_upload,
)
from tests.support.stops import stopping_at

STORED_STATS = [
    make_stats_row(T0 - MINUTE_MS, 10, 1),
    make_stats_row(T0, 20, 2),
    make_stats_row(T0 + MINUTE_MS, 30, 3),
]
DISTANT_TIMESTAMP = T0 + 100 * MINUTE_MS


@pytest.fixture
def run(spark, tmp_path):
    upload_dir = tmp_path / "uploads"
    # The truncated line is synthetic test data.
    write_upload(
        upload_dir / "1.txt", line("a", T0 + 1), line("a", T0 + 2, "2"), "cut,short"
    )
    write_upload(
        upload_dir / "2.txt",
        line("a", T0 + 2),
        line("b", T0 + 2),
        line("c", DISTANT_TIMESTAMP),
    )
    return BackfillRun(
        "night",
        UploadDir(spark, str(upload_dir)),
        init_stats_table(
            create_df(spark, schemas.STATS_SCHEMA, STORED_STATS),
            str(tmp_path / "stats"),
        ),
        line_quarantine(spark, str(tmp_path / "quarantine")),
    )


def test_range_backfill_counts_each_device_once_within_range(run):
    period = TimeRange(T0, T0 + 2 * MINUTE_MS)
    with stopping_at(StatsTable, "upsert", after=True):
        additive.backfill_period(run, period)
    additive.backfill_period(run, period)
    assert_rows(
        run.stats.rows(), [STORED_STATS[0], make_stats_row(T0, 22, 3), STORED_STATS[2]]
    )
    quarantined_df = run.quarantine.read().select("line_no", "line", "reject_reason")
    assert_rows(quarantined_df, [(3, "cut,short", "too_few_fields")])


def test_additive_backfill_is_idempotent_and_writes_unmatched_reports(
    spark, run, tmp_path
):
    unmatched_table = AppendTable(
        spark, str(tmp_path / "unmatched"), additive.REPORT_SCHEMA
    )
    with stopping_at(StatsTable, "upsert", after=True):
        additive.run_additive_backfill(run, unmatched_table)
    additive.run_additive_backfill(run, unmatched_table)
    assert_rows(
        run.stats.rows(),
        [
            make_stats_row(T0 - MINUTE_MS, 13, 2),
            make_stats_row(T0, 23, 3),
            STORED_STATS[2],
        ],
    )
    assert_rows(unmatched_table.read(), [("c", DISTANT_TIMESTAMP, False)])


@pytest.mark.parametrize("after", [False, True])
def test_standing_adjustments_apply_to_windows_published_later(
    spark, run, tmp_path, after
):
    def upsert_stats(*rows):
        standing.upsert_with_adjustments(
            run.stats, create_df(spark, schemas.STATS_SCHEMA, rows), DEFAULTS
        )

    with stopping_at(StatsTable, "upsert", after):
        standing.add_standing(run)
    upsert_stats(make_stats_row(T0, 50, 5))
    standing.add_standing(run)
    for _ in range(2):
        upsert_stats(make_stats_row(T0 - 2 * MINUTE_MS, 1, 0))
    adjusted_rows = [
        make_stats_row(T0 - 2 * MINUTE_MS, 3, 1),
        make_stats_row(T0 - MINUTE_MS, 12, 2),
        make_stats_row(T0, 52, 6),
    ]
    assert_rows(run.stats.rows(), [*adjusted_rows, STORED_STATS[2]])

    unmatched_table = AppendTable(
        spark, str(tmp_path / "unplaced"), standing.LATE_LINE_SCHEMA
    )
    standing.write_unmatched_lines(run.stats, unmatched_table, run.run_id)
    assert_rows(unmatched_table.read().select("line_no", "dev_id"), [(3, "c")])


def test_recompute_backfill_unions_archive_with_uploads_and_is_idempotent(spark, run):
    archive_df = archive(
        spark, [make_message("a", T0), make_message("z", T0 + 3 * MINUTE_MS - 1, "2")]
    )
    inserted_rows = [
        make_stats_row(T0 - 2 * MINUTE_MS, 2, 1),
        *(make_stats_row(DISTANT_TIMESTAMP - n * MINUTE_MS, 1, 0) for n in range(3)),
    ]
    for _ in range(2):
        recount.run_recompute_backfill(run, archive_df)
        expected = [
            make_stats_row(T0 - MINUTE_MS, 2, 1),
            make_stats_row(T0, 3, 2),
            STORED_STATS[2],
            *inserted_rows,
        ]
        assert_rows(run.stats.rows(), expected)


def test_malformed_line_without_quarantine_raises_and_leaves_table_unchanged(run):
    with pytest.raises(BadRecordError):
        additive.backfill_period(
            replace(run, quarantine=None), TimeRange(T0, T0 + MINUTE_MS)
        )
    assert_rows(run.stats.rows(), STORED_STATS)


@pytest.mark.parametrize("query", [queries.backfill_range, queries.backfill_reconcile])
def test_invalid_range_is_rejected_before_any_io(query):
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        query(None, "nowhere", start="yesterday")
