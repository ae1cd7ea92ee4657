"""Append-only sinks shared by multiple jobs."""

from collections.abc import Iterable
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession

from fleetpulse import schemas
from fleetpulse.functions.times import DAY_MS
from fleetpulse.operators.decode import (
    get_valid_messages,
    get_rejected_records,
    require_all_valid,
)
from fleetpulse.sinks.parquet import AppendTable, PartitionSpec

EVENT_DAY_PARTITION = PartitionSpec.by_time("day_start", "t", DAY_MS)


class Sink(Protocol):
    """A destination that accepts batches of rows, such as a table or message queue."""

    def append(self, rows: DataFrame, batch: str) -> None:
        """Write rows under the given batch name."""


def archive_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the archive of decoded messages, partitioned by event day.

    Messages merged from files have no topic partition, offset or arrival time.
    """
    schema = f"{schemas.TOPIC_POSITION_SCHEMA}, {schemas.ARCHIVED_MESSAGE_SCHEMA}"
    return AppendTable(spark, path, schema, EVENT_DAY_PARTITION)


def late_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of heartbeats too late for a window, each with the watermark on arrival."""
    schema = (
        f"{schemas.TOPIC_POSITION_SCHEMA}, {schemas.MESSAGE_SCHEMA}, watermark bigint"
    )
    return AppendTable(spark, path, schema)


def payload_quarantine(spark: SparkSession, path: str) -> AppendTable:
    """Return the quarantine table for raw topic records and their reject reasons."""
    return AppendTable(
        spark, path, f"{schemas.TOPIC_RECORD_SCHEMA}, reject_reason string"
    )


def line_quarantine(spark: SparkSession, path: str) -> AppendTable:
    """Return the quarantine table for raw text lines, their positions and reject reasons."""
    return AppendTable(spark, path, f"{schemas.TEXT_LINE_SCHEMA}, reject_reason string")


def quarantine_rejects(
    decoded_df: DataFrame, quarantine: Sink | None, batch: str
) -> DataFrame:
    """Quarantine the rejected records and return the valid messages.

    If ``quarantine`` is None, any rejected record raises ``BadRecordError``.
    """
    if quarantine is None:
        require_all_valid(decoded_df)
    else:
        quarantine.append(get_rejected_records(decoded_df), batch)
    return get_valid_messages(decoded_df)


def print_rows(rows: Iterable[Row]) -> None:
    """Print each row on its own line as ``name=value`` pairs."""
    for row in rows:
        print(" ".join(f"{name}={value}" for name, value in row.asDict().items()))
