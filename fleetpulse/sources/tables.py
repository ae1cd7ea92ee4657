"""Readers for tables in a data directory, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse import files, schemas
from fleetpulse.runtime import repartition_for_parsing
from fleetpulse.sources.topic import Recording


def device_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of decoded messages, including their arrival times."""
    return _read_table(
        spark, data_dir, "device_messages", schemas.ARCHIVED_MESSAGE_SCHEMA
    )


def topic_messages(spark: SparkSession, data_dir: str) -> Recording:
    """Return a recording of the raw topic."""
    return Recording(spark, get_table_path(data_dir, "topic_messages"))


def get_archive_recording(spark: SparkSession, data_dir: str) -> Recording:
    """Return the archive as a recording for replay in arrival order."""
    return Recording(
        spark,
        get_table_path(data_dir, "device_messages"),
        schemas.ARCHIVED_MESSAGE_SCHEMA,
    )


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the text files awaiting backfill."""
    lines_df = _read_table(spark, data_dir, "late_lines", schemas.TEXT_LINE_SCHEMA)
    return repartition_for_parsing(
        lines_df, get_table_path(data_dir, "late_lines"), "file_name", "line_no"
    )


def window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a snapshot of the stored statistics, one row per window."""
    return _read_table(spark, data_dir, "window_stats", schemas.STATS_SCHEMA)


def stats_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read pending statistics updates. A higher ``write_seq`` indicates a newer update."""
    return _read_table(spark, data_dir, "stats_updates", schemas.STATS_UPDATE_SCHEMA)


def backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed backfill time ranges entered by operators."""
    return _read_table(
        spark, data_dir, "backfill_requests", schemas.BACKFILL_REQUEST_SCHEMA
    )


def devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the device registry, one row per device."""
    return _read_table(spark, data_dir, "devices", schemas.REGISTERED_DEVICE_SCHEMA)


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return files.join(data_dir, f"{table_name}.parquet")


def _read_table(
    spark: SparkSession, data_dir: str, table_name: str, layout: str
) -> DataFrame:
    return spark.read.schema(layout).parquet(get_table_path(data_dir, table_name))
