import pytest

from fleetpulse import schemas
from fleetpulse.plans.store import upkeep
from fleetpulse.sinks.parquet import AppendTable
from fleetpulse.sinks.stats_table import init_stats_table
from tests.support.compare import assert_rows
from tests.support.rows import T0, MINUTE_MS, create_df, make_stats_row

VALID_ROW = make_stats_row(T0, 10, 1)
TRUNCATED_RATES_ROW = (T0 + MINUTE_MS, T0 + 4 * MINUTE_MS, 10, 5, 2000, 0.0, 0.0)
INVALID_ROW = (T0 + 2 * MINUTE_MS, T0 + 5 * MINUTE_MS, 1, 5, 2000, None, 5.0)


@pytest.fixture
def stats(spark, tmp_path):
    initial_df = create_df(
        spark, schemas.STATS_SCHEMA, [VALID_ROW, TRUNCATED_RATES_ROW, INVALID_ROW]
    )
    return init_stats_table(initial_df, str(tmp_path / "stats"))


def test_stale_and_duplicate_updates_are_ignored(spark, stats):
    older = (1, *make_stats_row(T0, 11, 1))
    newer = (2, *make_stats_row(T0, 12, 1))
    for updates, expected_count in (
        ([newer], 1),
        ([older], 0),
        ([older, newer, newer], 0),
    ):
        changes_df = upkeep.apply_updates(
            stats, create_df(spark, schemas.STATS_UPDATE_SCHEMA, updates)
        )
        assert changes_df.count() == expected_count
    assert_rows(stats.rows(), [newer[1:], TRUNCATED_RATES_ROW, INVALID_ROW])


def test_rate_repair_is_persisted_and_idempotent(spark, stats, tmp_path):
    invalid_table = AppendTable(spark, str(tmp_path / "invalid"), schemas.STATS_SCHEMA)
    for expected_status in ("repaired", "ok"):
        result_df = upkeep.repair_rates(stats, invalid_table, "run")
        assert_rows(
            result_df.select("status"), [("ok",), (expected_status,), ("invalid",)]
        )
    assert_rows(
        stats.rows(), [VALID_ROW, make_stats_row(T0 + MINUTE_MS, 10, 5), INVALID_ROW]
    )
    assert_rows(invalid_table.read(), [INVALID_ROW])


def test_redelivered_update_does_not_overwrite_later_backfill(spark, stats):
    update_df = create_df(
        spark, schemas.STATS_UPDATE_SCHEMA, [(7, *make_stats_row(T0, 20, 1))]
    )
    upkeep.apply_updates(stats, update_df)
    stats.upsert(create_df(spark, schemas.STATS_SCHEMA, [make_stats_row(T0, 22, 1)]))
    upkeep.apply_updates(stats, update_df)
    assert_rows(
        stats.rows("write_seq").filter(f"window_start = {T0}"),
        [(*make_stats_row(T0, 22, 1), 7)],
    )
