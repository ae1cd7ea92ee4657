"""Import and export of archived messages in the comma-separated text format."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    count_distinct,
    input_file_name,
    lit,
    struct,
)

from fleetpulse import schemas
from fleetpulse.functions.numbers import floor_div
from fleetpulse.functions.times import HOUR_MS
from fleetpulse.operators.decode import decode_lines
from fleetpulse.operators.pruning import (
    get_covering_periods,
    null_safe_anti_join,
    filter_by_periods,
)
from fleetpulse.runtime import cached, materialize_as_table
from fleetpulse.schemas import MESSAGE_FIELDS, MESSAGE_TEXT_FIELDS
from fleetpulse.sinks.outputs import EVENT_DAY_PARTITION, Sink, quarantine_rejects
from fleetpulse.sinks.parquet import AppendTable
from fleetpulse.sinks.text import export_reject_reason, write_lines


def merge_uploads(
    lines: DataFrame,
    archive: AppendTable,
    quarantine: Sink | None,
    run_id: str,
    older_archive: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate uploaded messages and append those not already in the archive.

    The text format cannot represent null, so empty fields match null fields in the archive.

    Args:
        lines: The numbered lines of the uploaded files.
        archive: The table to deduplicate against and append to.
        quarantine: The sink for lines that cannot be decoded. If None, such a line fails the run.
        run_id: Identifies this run's batch in the quarantine.
        older_archive: Additional read-only archived messages to deduplicate against.

    Returns:
        The inserted messages, each with its number of ``copies`` and its first line's position.
    """
    existing = archive.read()
    if older_archive is not None:
        existing = existing.unionByName(older_archive, allowMissingColumns=True)
    deduplicated = (
        quarantine_rejects(decode_lines(lines), quarantine, run_id)
        .groupBy(*MESSAGE_FIELDS)
        .agg(
            count("*").alias("copies"),
            F.min(struct("file_name", "line_no")).alias("first"),
        )
        .select(*MESSAGE_FIELDS, "copies", "first.*")
    )
    with cached(deduplicated) as uploaded:
        candidates = filter_by_periods(
            existing, get_covering_periods(uploaded, "t", "t")
        )
        normalized = candidates.fillna("", list(MESSAGE_TEXT_FIELDS))
        new_messages = null_safe_anti_join(
            uploaded, uploaded.count(), normalized, MESSAGE_FIELDS
        )
        new_messages = materialize_as_table(new_messages)
    # Use a unique batch ID: a retry excludes rows that an earlier attempt inserted, so it must not
    # overwrite that attempt's batch.
    archive.append(
        schemas.align_to_schema(new_messages, archive.layout), f"{run_id}-{uuid4().hex}"
    )
    return new_messages


def export_lines(
    messages: DataFrame, path: str, quarantine: Sink, run_id: str
) -> DataFrame:
    """Write messages as UTF-8 text files, overwriting the event-day partitions they cover.

    Messages that the format cannot represent go to ``quarantine``, which uses
    ``UNEXPORTABLE_SCHEMA``.

    Returns:
        The ``day_start`` and ``line`` of each message, as read back from the files.

    Raises:
        FileExistsError: If ``path`` has partitions for other days. They could be mistaken for part
            of this export, and this run must not delete them.
    """
    spark = messages.sparkSession
    if existing_days := EVENT_DAY_PARTITION.present(spark, path):
        stale_days = existing_days.difference(
            EVENT_DAY_PARTITION.sizes(messages.filter(export_reject_reason().isNull()))
        )
        if stale_days:
            stale_dirs = sorted(
                EVENT_DAY_PARTITION.folder(path, day) for day in stale_days
            )
            raise FileExistsError(
                f"this export would not replace {', '.join(stale_dirs)}"
            )
    write_lines(
        messages,
        path,
        EVENT_DAY_PARTITION.value().alias(EVENT_DAY_PARTITION.name),
        quarantine,
        run_id,
    )
    if not EVENT_DAY_PARTITION.present(spark, path):
        return spark.createDataFrame([], "day_start bigint, line string")
    exported = spark.read.schema("line string, day_start bigint").text(path)
    return exported.select("day_start", "line")


def append_by_arrival_hour(messages: DataFrame, archive: AppendTable) -> None:
    """Append recorded messages to the archive in one batch per arrival hour."""
    batch_id = concat(lit("hour-"), floor_div("arrived_ms", HOUR_MS).cast("string"))
    archive.append(schemas.align_to_schema(messages, archive.layout), batch_id)


def describe_days(archive: AppendTable) -> DataFrame:
    """Return message statistics and the file count for each ``day_start`` partition."""
    messages = archive.read_partitions(archive.partitions()).withColumn(
        "file", input_file_name()
    )
    return messages.groupBy("day_start").agg(
        count("*").alias("messages"),
        count_distinct("dev_id").alias("devices"),
        count_distinct("batch").alias("batches"),
        F.min("t").alias("min_t"),
        F.max("t").alias("max_t"),
        count_distinct("file").alias("files"),
    )
