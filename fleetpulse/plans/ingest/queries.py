"""Entry points that run the ingestion jobs and archive reports on a data directory.

Output is written to a new work directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import equal_null

from fleetpulse.plans.ingest import archive, loading, quality
from fleetpulse.runtime import WorkDir, materialize
from fleetpulse.sinks.compaction import compact
from fleetpulse.sinks.outputs import archive_table, line_quarantine, payload_quarantine
from fleetpulse.sinks.parquet import AppendTable
from fleetpulse.sinks.text import UNEXPORTABLE_SCHEMA
from fleetpulse.sources import tables

RUN_ID = "ingest"


def decode_json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic record's message fields, or the reason it was quarantined."""
    quarantine = payload_quarantine(spark, WorkDir(spark) / "quarantine")
    records = tables.topic_messages(spark, data_dir).records()
    return loading.decode_records(records, quarantine, RUN_ID)


def decode_delimited_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each late-arriving line's message fields, or the reason it was quarantined."""
    quarantine = line_quarantine(spark, WorkDir(spark) / "quarantine")
    return loading.decode_uploads(
        tables.late_lines(spark, data_dir), quarantine, RUN_ID
    )


def strict_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the late-arriving files that have no invalid lines, and report on every file."""
    sink = AppendTable(spark, WorkDir(spark) / "loaded", loading.LOADED_MESSAGE_SCHEMA)
    return loading.load_valid_files(tables.late_lines(spark, data_dir), sink, RUN_ID)


def archive_merge_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving messages into the archive and return the newly inserted ones."""
    work_dir = WorkDir(spark)
    return archive.merge_uploads(
        tables.late_lines(spark, data_dir),
        archive_table(spark, work_dir / "archive"),
        line_quarantine(spark, work_dir / "quarantine"),
        RUN_ID,
        older_archive=tables.device_messages(spark, data_dir),
    )


def message_lines_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive as text files for backfills, and return the lines."""
    work_dir = WorkDir(spark)
    quarantine = AppendTable(spark, work_dir / "quarantine", UNEXPORTABLE_SCHEMA)
    messages = tables.device_messages(spark, data_dir)
    return archive.export_lines(messages, work_dir / "lines", quarantine, RUN_ID)


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an archive in hourly batches, compact its small files and return daily statistics."""
    table = archive_table(spark, WorkDir(spark) / "archive")
    archive.append_by_arrival_hour(tables.device_messages(spark, data_dir), table)
    before = materialize(archive.describe_days(table).select("day_start", "files"))
    compact(table, "t")
    after = archive.describe_days(table).withColumnRenamed("files", "files_after")
    joined = after.join(
        before.toDF("day", "files_before"), equal_null("day_start", "day")
    )
    return joined.select(*after.columns[:-1], "files_before", "files_after")


def message_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's data quality profile per arrival day and metric."""
    return quality.profile_data_quality(tables.device_messages(spark, data_dir))


def chatty_devices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device IDs that sent at least 2% of an hour's messages."""
    return quality.find_heavy_hitters(tables.device_messages(spark, data_dir))
