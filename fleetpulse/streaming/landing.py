"""Streaming jobs that land topic messages in tables, with or without deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse import schemas
from fleetpulse.operators.pruning import null_safe_anti_join
from fleetpulse.sinks.parquet import AppendTable
from fleetpulse.streaming.batches import Batch, StreamConfig
from fleetpulse.streaming.history import event_hour_partition, read_nearby_history
from fleetpulse.streaming.intake import StreamInput


def start_archiving(
    source: StreamInput, archive: AppendTable, run: StreamConfig
) -> StreamingQuery:
    """Append every valid message to the archive, including late messages and duplicates."""
    return source.start(
        run, lambda messages_df, batch: archive.append(messages_df, batch.name)
    )


def distinct_message_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of distinct messages and first arrival times, partitioned by event hour."""
    schema = f"{schemas.MESSAGE_SCHEMA}, first_arrived_ms bigint"
    return AppendTable(
        spark, path, schema, event_hour_partition("t", "first_arrived_ms")
    )


def start_deduplication(
    source: StreamInput, output: AppendTable, run: StreamConfig
) -> StreamingQuery:
    """Append the first occurrence of each message to a :func:`distinct_message_table`.

    Duplicates can arrive arbitrarily late, so a state store would have to hold the full history.
    The output table already holds it, and since duplicates share an event time, each batch only
    looks up the event times of its own messages.
    """

    def process_batch(messages_df: DataFrame, batch: Batch) -> None:
        deduplicated_df = messages_df.groupBy(*schemas.MESSAGE_FIELDS).agg(
            F.min("arrived_ms").alias("first_arrived_ms")
        )
        history_df = read_nearby_history(output, batch, messages_df, "t")
        new_df = null_safe_anti_join(
            deduplicated_df, messages_df.count(), history_df, schemas.MESSAGE_FIELDS
        )
        output.append(output.partition.gather(new_df), batch.name)

    return source.start(run, process_batch)
