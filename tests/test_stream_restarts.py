"""Verify that streaming output is unaffected by batch boundaries, failures and restarts.

The edge-case topic is delivered in three chunks, split between records with the same arrival
timestamp. The job restarts for each chunk. The second chunk is processed twice: the first attempt
fails after writing all its output, just before Spark commits the batch.
"""

from functools import partial

import pytest

from fleetpulse.runtime import run_concurrently
from fleetpulse.sinks.outputs import archive_table, late_table
from fleetpulse.sinks.parquet import AppendTable
from fleetpulse.streaming import batches, device_status, intake, landing, queries
from fleetpulse.streaming.device_status import StatusTable, start_device_status
from fleetpulse.streaming.fault_readings import PAIR_SCHEMA, start_fault_reading_join
from fleetpulse.streaming.offline_alerts import ALERT_SCHEMA, start_offline_alerts
from fleetpulse.streaming.running_counts import start_running_counts, update_log
from fleetpulse.streaming.two_branch import (
    RATES_SCHEMA,
    BranchOutputs,
    start_two_branch_stats,
)
from tests.support.compare import assert_matches_sql_definition, assert_rows
from tests.support.feed import TopicFeed
from tests.support.odd_fleet import generate_edge_case_tables
from tests.support.rows import make_payload, write_data_folder


@pytest.fixture(scope="module")
def records():
    """Return the topic records plus a sentinel reading that marks the last arrival timestamp as complete."""
    topic_records = generate_edge_case_tables(seed=2)["topic_messages"]
    return [
        *topic_records,
        (0, 10**9, topic_records[-1][2] + 1, make_payload("a", 0, metric="mode")),
    ]


@pytest.fixture(scope="module")
def data_dir(records, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("topic"), topic_messages=records)


@pytest.fixture
def feed(spark, tmp_path):
    return TopicFeed(spark, tmp_path)


def inject_failure_after_each_batch(monkeypatch):
    original_start_batches = batches.start_batches

    def start_failing_batches(stream_df, run, process_batch, *args):
        def process_batch_then_fail(batch_df, batch):
            process_batch(batch_df, batch)
            raise RuntimeError("stopped by the test")

        return original_start_batches(stream_df, run, process_batch_then_fail, *args)

    for module in (batches, intake):
        monkeypatch.setattr(module, "start_batches", start_failing_batches)


def run_with_restarts(feed, records, start_query, after_failure=lambda: None):
    tie_indices = [
        n for n in range(1, len(records)) if records[n][2] == records[n - 1][2]
    ]
    first_split = tie_indices[len(tie_indices) // 3]
    second_split = tie_indices[2 * len(tie_indices) // 3]
    feed.deliver(records[:first_split])
    start_query().awaitTermination()
    feed.deliver(records[first_split:second_split])
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="by the test"
    ):
        inject_failure_after_each_batch(monkeypatch)
        start_query().awaitTermination()
    after_failure()
    feed.deliver(records[second_split:])
    start_query().awaitTermination()


def test_two_branch_stats_are_unaffected_by_restarts(spark, feed, records, data_dir):
    outputs = BranchOutputs(
        AppendTable(spark, feed.path("rates"), RATES_SCHEMA),
        late_table(spark, feed.path("late")),
        late_table(spark, feed.path("late_faults")),
    )
    run_with_restarts(
        feed, records, lambda: start_two_branch_stats(feed.intake(), outputs, feed.run)
    )
    assert_matches_sql_definition(
        outputs.rates.read(), queries.two_branch_stats_stream, data_dir
    )
    late_df = outputs.late_heartbeats.read()
    assert_matches_sql_definition(late_df, queries.late_capture_stream, data_dir)
    assert_rows(outputs.late_faults.read(), late_df.filter("v = '2'").collect())


@pytest.mark.parametrize(
    ("start", "output_at", "query"),
    [
        (landing.start_archiving, archive_table, queries.message_archive_stream),
        (
            landing.start_deduplication,
            landing.distinct_message_table,
            queries.dedup_messages_stream,
        ),
        (start_running_counts, update_log, queries.running_window_counts_stream),
        (
            start_offline_alerts,
            partial(AppendTable, layout=ALERT_SCHEMA),
            queries.device_offline_alerts_stream,
        ),
        (
            start_fault_reading_join,
            partial(AppendTable, layout=PAIR_SCHEMA),
            queries.fault_reading_join_stream,
        ),
    ],
    ids=["archive", "dedup", "running_counts", "offline_alerts", "fault_readings"],
)
def test_append_jobs_are_unaffected_by_restarts(
    spark, feed, records, data_dir, start, output_at, query
):
    output = output_at(spark, feed.path("output"))
    run_with_restarts(feed, records, lambda: start(feed.intake(), output, feed.run))
    assert not output.read().isEmpty()
    assert_matches_sql_definition(output.read().drop("hour_start"), query, data_dir)


def test_device_status_is_unaffected_by_restarts_and_input_order(
    spark, feed, records, data_dir, monkeypatch
):
    monkeypatch.setattr(device_status, "RECENT_BATCHES", 2)
    table = StatusTable(spark, feed.path("status"))
    run_with_restarts(
        feed,
        records[::-1],
        lambda: start_device_status(feed.records(), table, feed.run),
    )
    assert_matches_sql_definition(
        table.statuses(), queries.device_status_stream, data_dir
    )
