"""Device presence state for windows that have not been published yet."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, when

from fleetpulse.functions.columns import any_of
from fleetpulse.operators import presence
from fleetpulse.operators.watermark import first_open_window
from fleetpulse.settings import Settings
from fleetpulse.streaming.batches import (
    Batch,
    BatchStateTable,
    StreamConfig,
    pin_timing_settings,
)


class OpenWindowState:
    """Presence bitmasks persisted across micro-batches, with one or two rows per active device.

    ``count_conditions`` maps each count column to the condition a heartbeat must meet to be counted.
    The bits of published windows are cleared, and devices with no bits set are evicted.
    """

    def __init__(
        self,
        spark: SparkSession,
        run: StreamConfig,
        settings: Settings,
        count_conditions: Mapping[str, Column],
    ) -> None:
        pin_timing_settings(spark, run, settings)
        schema = ", ".join(
            [
                "dev_id string",
                "block bigint",
                *(f"{name} bigint" for name in count_conditions),
            ]
        )
        self._state = BatchStateTable(
            spark, run.state_path("-".join(count_conditions)), schema
        )
        self._windows = settings.windows
        self._counts = count_conditions
        self._masks = {name: name for name in count_conditions}

    def add(
        self, heartbeats: DataFrame, batch: Batch, closing_windows: range
    ) -> DataFrame:
        """Merge heartbeats into the state of the windows still open at their ``watermark``.

        Args:
            heartbeats: The heartbeats in this micro-batch.
            batch: The current micro-batch.
            closing_windows: The window numbers that this batch publishes. All earlier windows
                have already been published.

        Returns:
            Device counts for each closing ``window_no`` with at least one device.
        """
        previous_masks = self._unpublished(batch.number - 1, closing_windows.start)
        merged = presence.merge_masks(
            self._marked(heartbeats).unionByName(previous_masks), self._masks
        )
        counts = presence.count_per_window(self._state.save(merged, batch), self._masks)
        return counts.filter(col("window_no") < closing_windows.stop)

    def unpublished_windows(
        self, batch_number: int, first_unpublished: int
    ) -> DataFrame:
        """Return the ``window_no`` of each non-empty window still unpublished after a batch."""
        masks = self._unpublished(batch_number, first_unpublished)
        return presence.count_per_window(masks, self._masks).select("window_no")

    def _marked(self, heartbeats: DataFrame) -> DataFrame:
        first_counted_window = greatest(
            "first_window", first_open_window(self._windows)
        )
        on_time_df = (
            presence.add_window_spans(heartbeats, self._windows)
            .withColumn("first_window", first_counted_window)
            .filter("first_window <= last_window")
        )
        masks = (
            when(condition, col("bits")).alias(name)
            for name, condition in self._counts.items()
        )
        return presence.explode_blocks(on_time_df).select("dev_id", "block", *masks)

    def _unpublished(self, batch_number: int, first_unpublished: int) -> DataFrame:
        unpublished_mask = presence.mask_from(first_unpublished)
        masks = self._state.left_by(batch_number).withColumns(
            {name: col(name).bitwiseAND(unpublished_mask) for name in self._counts}
        )
        return masks.filter(any_of(col(name) != 0 for name in self._counts))
