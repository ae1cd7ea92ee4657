"""Topic ingestion: decode each micro-batch once and handle invalid records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions.times import saturating_add
from fleetpulse.operators import decode
from fleetpulse.runtime import cached
from fleetpulse.sinks.outputs import Sink
from fleetpulse.streaming.batches import (
    Batch,
    BatchHandler,
    StreamConfig,
    start_batches,
)


@dataclass(frozen=True)
class StreamInput:
    """A stream of topic records and the policy for handling invalid ones.

    Attributes:
        records: A stream of topic records, or of archived messages, which need no decoding.
        quarantine: Sink for invalid records and their reject reasons. If ``None``, the job fails
            on the first batch with an invalid record, before that batch writes anything.
        max_ahead_ms: Reject messages whose event time exceeds their arrival time by more than this.
            Prevents one device with clock skew from closing windows early for all devices.
    """

    records: DataFrame
    quarantine: Sink | None
    max_ahead_ms: int | None = None

    def start(self, run: StreamConfig, handler: BatchHandler) -> StreamingQuery:
        """Start a query that passes the valid messages of each micro-batch to ``handler``."""

        def ingest_batch(records_df: DataFrame, batch: Batch) -> None:
            # The cache is too short-lived to benefit from compression. This setting only affects
            # the stream's own session.
            records_df.sparkSession.conf.set(
                "spark.sql.inMemoryColumnarStorage.compressed", False
            )
            with cached(self._decoded(records_df)) as decoded_df:
                # Checking for rejects first populates the cache. A concurrent job would miss the
                # cache, and read and decode the same files again on other executors.
                if self.quarantine is None:
                    decode.require_all_valid(decoded_df)
                else:
                    self.quarantine.append(
                        decoded_df.filter("reject_reason IS NOT NULL"), batch.name
                    )
                handler(decode.get_valid_messages(decoded_df), batch)

        return start_batches(self.records, run, ingest_batch)

    def _decoded(self, records_df: DataFrame) -> DataFrame:
        if "payload" in records_df.columns:
            return decode.clear_valid_payloads(
                self._guarded(decode.decode_json(records_df))
            )
        reject_reason = when(isnull("t"), "bad_time").when(
            isnull("dev_id"), "no_device"
        )
        return self._guarded(records_df.withColumn("reject_reason", reject_reason))

    def _guarded(self, decoded_df: DataFrame) -> DataFrame:
        if self.max_ahead_ms is None:
            return decoded_df
        is_ahead = col("t") > saturating_add("arrived_ms", self.max_ahead_ms)
        reject_reason = when(is_ahead, "clock_ahead").otherwise(col("reject_reason"))
        return decoded_df.withColumn("reject_reason", reject_reason)
