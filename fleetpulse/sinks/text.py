"""Export messages as comma-separated text files for backfills."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, lit, when

from fleetpulse import schemas
from fleetpulse.runtime import run_concurrently
from fleetpulse.schemas import MESSAGE_FIELDS, MESSAGE_TEXT_FIELDS
from fleetpulse.sinks.outputs import Sink
from fleetpulse.sinks.parquet import checked_name, replace_partitions

UNEXPORTABLE_SCHEMA = f"{schemas.ARCHIVED_MESSAGE_SCHEMA}, reject_reason string"


def write_lines(
    messages_df: DataFrame,
    path: str,
    partition_col: Column,
    quarantine: Sink | None,
    batch: str,
) -> None:
    """Write UTF-8 lines partitioned by ``partition_col``, overwriting the affected partitions.

    Messages that cannot be exported go to ``quarantine``, which uses ``UNEXPORTABLE_SCHEMA``.
    """
    flagged_df = messages_df.withColumn("reject_reason", export_reject_reason())
    fields = (coalesce(col(field).cast("string"), lit("")) for field in MESSAGE_FIELDS)
    lines_df = flagged_df.filter("reject_reason IS NULL").select(
        partition_col, concat_ws(",", *fields)
    )
    write_tasks = [lambda: replace_partitions(lines_df, lines_df.columns[0]).text(path)]
    if quarantine:
        write_tasks.append(
            lambda: quarantine.append(
                flagged_df.filter("reject_reason IS NOT NULL"), batch
            )
        )
    run_concurrently(messages_df.sparkSession, *write_tasks)


def export_reject_reason() -> Column:
    """Return the reason a message cannot be exported as a text line, or null if it can."""
    return (
        when(isnull("dev_id"), "no_device")
        .when(isnull("t"), "no_time")
        .when(
            ~concat_ws("", *MESSAGE_TEXT_FIELDS).rlike(r"\A[^,\r\n]*+\z"),
            "separator_in_field",
        )
    )


@dataclass(frozen=True)
class TextSink:
    """A sink that writes text files to a directory. Retrying a batch overwrites its files.

    ``quarantine`` may be None only if the same messages are also written to another queue.
    """

    path: str
    quarantine: Sink | None

    def append(self, rows: DataFrame, batch: str) -> None:
        """Write a batch of messages to its own partition directory."""
        batch_col = lit(checked_name(batch)).alias("batch")
        write_lines(rows, self.path, batch_col, self.quarantine, batch)
