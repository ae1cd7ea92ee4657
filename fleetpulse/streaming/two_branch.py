"""Fleet rates computed from separate counts of running and faulty devices.

Each branch has its own state and late-data table, so late faults can be handled separately from
the much larger volume of late heartbeats.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.operators.messages import heartbeats
from fleetpulse.operators.statistics import to_stats_rows
from fleetpulse.operators.watermark import is_late_for_all_windows
from fleetpulse.runtime import run_concurrently
from fleetpulse.settings import DEFAULTS, Settings
from fleetpulse.sinks.outputs import Sink
from fleetpulse.streaming.batches import Batch, StreamConfig
from fleetpulse.streaming.clock import EventClock, advancing_clock
from fleetpulse.streaming.intake import StreamInput
from fleetpulse.streaming.open_windows import OpenWindowState

RATES_SCHEMA = "window_start bigint, open_rate double, fail_rate double"


@dataclass(frozen=True)
class BranchOutputs:
    """Output sinks for the two-branch job.

    Attributes:
        rates: Receives one row per closed window, with schema ``RATES_SCHEMA``.
        late_heartbeats: Receives heartbeats that arrived after all their windows closed.
        late_faults: Receives the late heartbeats that report a fault.
    """

    rates: Sink
    late_heartbeats: Sink
    late_faults: Sink


def start_two_branch_stats(
    stream_input: StreamInput,
    outputs: BranchOutputs,
    run: StreamConfig,
    settings: Settings = DEFAULTS,
    keep_fault_free: bool = False,
) -> StreamingQuery:
    """Start the two-branch job on topic records delivered in arrival order.

    The branches' final counts are joined when a window closes. A window with no faulty devices
    has no matching row in the fault branch and is dropped unless ``keep_fault_free`` is set.
    """
    spark = stream_input.records.sparkSession
    windows = settings.windows
    running_state = OpenWindowState(spark, run, settings, {"open_count": lit(True)})
    faulty_state = OpenWindowState(spark, run, settings, {"fail_count": lit(True)})

    def get_first_open_window(clock: EventClock) -> int:
        return windows.first_ending_after(clock.settled_t - settings.lateness_ms + 1)

    def process_batch(messages: DataFrame, batch: Batch) -> None:
        with advancing_clock(messages, run, batch) as clock_update:
            heartbeats_df = clock_update.with_watermark(
                heartbeats(messages, settings), settings.lateness_ms
            )
            late_df = heartbeats_df.filter(is_late_for_all_windows(windows))
            closing_windows = range(
                get_first_open_window(clock_update.before),
                get_first_open_window(clock_update.after),
            )
            open_counts, fail_counts, *_ = run_concurrently(
                spark,
                partial(running_state.add, heartbeats_df, batch, closing_windows),
                partial(
                    faulty_state.add,
                    heartbeats_df.filter("failed"),
                    batch,
                    closing_windows,
                ),
                partial(outputs.late_heartbeats.append, late_df, batch.name),
                partial(
                    outputs.late_faults.append, late_df.filter("failed"), batch.name
                ),
            )
            if closing_windows:
                join_type = "left" if keep_fault_free else "inner"
                counts = open_counts.join(fail_counts, "window_no", join_type).fillna(
                    0, ["fail_count"]
                )
                outputs.rates.append(to_stats_rows(counts, settings), batch.name)

    return stream_input.start(run, process_batch)
