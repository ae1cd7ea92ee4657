"""Streaming job that maintains the latest status of each device."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when
from pyspark.sql.streaming import StreamingQuery

from fleetpulse import files, schemas
from fleetpulse.operators.decode import decode_json
from fleetpulse.operators.messages import has_fault_value, is_heartbeat
from fleetpulse.runtime import cached
from fleetpulse.settings import DEFAULTS, Settings
from fleetpulse.sinks.parquet import KeyedTable, PartitionSpec, replace_partitions
from fleetpulse.streaming.batches import Batch, StreamConfig, start_stateful_batches

# Every active device is updated within minutes, so more partitions would not reduce rewrites.
NUM_STATUS_DIRS = 4
RECENT_BATCHES = 16


class StatusTable(KeyedTable):
    """The latest heartbeat and fault times per device, along with the stream's progress.

    Each batch writes only its changed devices to the next partition in a ring buffer. These
    changes are upserted into the keyed table each time the buffer wraps around.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "dev_id string, last_t bigint, last_fault_t bigint"
        bucket_spec = PartitionSpec(
            "bucket", lambda: pmod(F.hash("dev_id"), lit(NUM_STATUS_DIRS))
        )
        super().__init__(spark, path, schema, "dev_id", bucket_spec)

    def record(self, changes_df: DataFrame, batch_number: int) -> None:
        """Write a batch's changed devices. Must be called for every batch, even an empty one."""
        ring_index = batch_number % RECENT_BATCHES
        if ring_index == 0 and files.exists(self.spark, self.meta_path("recent")):
            with self.writing():
                self.upsert(self.latest())
        output_df = schemas.align_to_schema(changes_df, self.layout).withColumn(
            "turn", lit(ring_index)
        )
        replace_partitions(output_df, "turn").parquet(self.meta_path("recent"))

    def latest(self) -> DataFrame:
        """Return each device's ``last_t`` and ``last_fault_t``."""
        df = self.read()
        recent_path = self.meta_path("recent")
        if files.exists(self.spark, recent_path):
            changes_df = self.spark.read.schema(self.layout).parquet(recent_path)
            df = df.unionByName(changes_df.drop("turn"))
        return df.groupBy("dev_id").agg(
            *(F.max(c).alias(c) for c in ("last_t", "last_fault_t"))
        )

    def now_ms(self) -> int | None:
        """Return the latest arrival time recorded for the table, if any."""
        stored_value = files.read_text_file(self.spark, self.meta_path("now"))
        return int(stored_value) if stored_value else None

    def advance_to(self, arrived_ms: int) -> None:
        """Advance the table's current time, ignoring older timestamps."""
        now_ms = self.now_ms()
        if now_ms is None or arrived_ms > now_ms:
            files.write_text_file(self.spark, self.meta_path("now"), str(arrived_ms))

    def statuses(self, settings: Settings = DEFAULTS) -> DataFrame:
        """Classify each device as ``faulty``, ``on`` or ``off``, looking back one window length.

        The status is derived at read time because devices go offline without sending a message.
        """
        cutoff_ms = (self.now_ms() or 0) - settings.windows.size_ms
        last_t = col("last_t")
        last_fault_t = col("last_fault_t")
        status = when(last_fault_t >= cutoff_ms, "faulty").when(
            last_t >= cutoff_ms, "on"
        )
        return self.latest().select(
            "dev_id",
            last_t,
            last_fault_t.eqNullSafe(last_t).alias("last_failed"),
            last_fault_t,
            status.otherwise("off").alias("status"),
        )


def start_device_status(
    records_df: DataFrame,
    table: StatusTable,
    run: StreamConfig,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Keep a status table up to date from topic records, which may arrive out of order.

    Spark's state holds the maximum timestamps per device, so an older message cannot overwrite a
    newer one. Non-heartbeat records only advance the time and are aggregated under a null ID.
    """
    latest_df = (
        decode_json(records_df)
        .groupBy(when(is_heartbeat(settings), col("dev_id")).alias("dev_id"))
        .agg(
            F.max("t").alias("last_t"),
            F.max(when(has_fault_value(settings), col("t"))).alias("last_fault_t"),
            F.max("arrived_ms").alias("arrived_ms"),
        )
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df) as changes_df:
            arrived_ms = changes_df.select(F.max("arrived_ms")).first()[0]
            table.record(changes_df.filter("dev_id IS NOT NULL"), batch.number)
            if arrived_ms is not None:
                table.advance_to(arrived_ms)

    return start_stateful_batches(latest_df, run, process_batch, "update")
