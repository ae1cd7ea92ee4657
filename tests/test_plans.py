"""Tests for the physical plan properties that the jobs rely on at scale."""

import io
import re
from contextlib import redirect_stdout

import pytest

from fleetpulse import runtime, schemas
from fleetpulse.catalog import QUERIES
from fleetpulse.functions.times import DAY_MS
from fleetpulse.operators.messages import heartbeats
from fleetpulse.operators.statistics import recompute_window_stats
from fleetpulse.plans.backfill.additive import find_unmatched_messages
from fleetpulse.settings import TimeRange
from fleetpulse.sinks.outputs import archive_table
from fleetpulse.sinks.stats_table import init_stats_table
from tests.support.compare import assert_matches_sql_definition, assert_rows
from tests.support.rows import (
    T0,
    MINUTE_MS,
    archive,
    create_df,
    make_message,
    make_stats_row,
    write_rows,
)
from tests.support.session import configured


def explain_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def find_shuffles(plan):
    return re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)


def test_fleet_counts_prune_columns_and_partially_aggregate_before_both_shuffles(
    spark, small_fleet
):
    plan = explain_plan(QUERIES["fleet_stats_whole_rates"](spark, small_fleet))
    assert "ReadSchema: struct<dev_id:string,metric:string,v:string,t:bigint>" in plan
    assert re.search(r"PushedFilters: .*EqualTo\(metric,alive\)", plan)
    assert len(find_shuffles(plan)) == 2
    assert "partial_bit_or" in plan and "partial_sum" in plan


def test_uptime_sessions_use_two_shuffles(spark, small_fleet):
    assert (
        len(
            find_shuffles(
                explain_plan(QUERIES["device_uptime_sessions"](spark, small_fleet))
            )
        )
        == 2
    )


def test_ranking_applies_partial_limit_before_shuffling_by_site(spark, small_fleet):
    plan = explain_plan(QUERIES["top_faulty_devices"](spark, small_fleet))
    assert re.search(r"row_number\(\), 5, Partial", plan)


def test_range_scan_uses_partition_pruning_and_predicate_pushdown(spark, tmp_path):
    stats_df = create_df(spark, schemas.STATS_SCHEMA, [make_stats_row(T0, 1, 0)])
    plan = explain_plan(
        init_stats_table(stats_df, str(tmp_path / "stats")).scan(
            TimeRange(T0, T0 + MINUTE_MS)
        )
    )
    assert re.search(r"PartitionFilters: .*period_start", plan)
    assert re.search(rf"PushedFilters: .*GreaterThanOrEqual\(window_start,{T0}\)", plan)


def test_unmatched_messages_are_found_in_one_scan_without_a_shuffle(spark, tmp_path):
    unmatched_rows = [
        make_message("a", T0 + 3 * MINUTE_MS),
        make_message("a", T0 + 3 * MINUTE_MS),
        make_message(None, None),
    ]
    path = write_rows(
        tmp_path / "late",
        schemas.ARCHIVED_MESSAGE_SCHEMA,
        [make_message("a", T0), *unmatched_rows],
    )
    stats_df = create_df(spark, schemas.STATS_SCHEMA, [make_stats_row(T0, 1, 0)])
    unmatched_df = find_unmatched_messages(spark.read.parquet(path), stats_df)
    plan = explain_plan(unmatched_df)
    assert plan.count("ReadSchema") == 1 and not find_shuffles(plan)
    assert_rows(unmatched_df, unmatched_rows)


def test_recompute_reads_only_affected_day_partitions(spark, tmp_path):
    table = archive_table(spark, str(tmp_path / "archive"))
    messages_df = archive(
        spark,
        [
            make_message("a", 0),
            make_message("b", DAY_MS + 9 * MINUTE_MS),
            make_message("c", T0),
        ],
    )
    table.append(schemas.align_to_schema(messages_df, table.layout), "all")
    files_to_corrupt = list(tmp_path.glob(f"archive/day_start={DAY_MS}/*/*.parquet"))
    assert files_to_corrupt
    for file in files_to_corrupt:
        file.write_bytes(b"damaged for the test")

    affected_df = create_df(spark, "window_no bigint", [(0,), (T0 // MINUTE_MS,)])
    assert_rows(
        recompute_window_stats(heartbeats(table.read()), affected_df),
        [make_stats_row(t, 1, 0) for t in (0, T0)],
    )


@pytest.mark.parametrize(
    "name",
    [
        "backfill_increment_join",
        "backfill_request_check",
        "chatty_devices_approx",
        "fault_reading_interval_join",
        "fleet_stats_registered",
        "late_capture_stream",
        "late_records_replay",
        "stats_gap_ranges",
        "window_late_loss",
    ],
)
def test_all_joins_are_equi_joins_when_broadcast_is_disabled(
    spark, odd_fleet, monkeypatch, name
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", -1)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = QUERIES[name](spark, odd_fleet)
        assert not re.search(
            "Broadcast|CartesianProduct|EvalPython", explain_plan(result_df)
        )
        assert_matches_sql_definition(result_df, QUERIES[name], odd_fleet)
