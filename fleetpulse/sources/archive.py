"""Read the archive of decoded messages for recomputation and reporting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetpulse import schemas
from fleetpulse.functions.times import DAY_MS
from fleetpulse.settings import TimeRange
from fleetpulse.sinks.outputs import archive_table
from fleetpulse.sinks.parquet import AppendTable


def read_archive(
    spark: SparkSession, path: str, periods: Sequence[TimeRange] | None = None
) -> DataFrame:
    """Read messages from plain Parquet files or an archive table.

    For an archive table, day partitions outside ``periods`` are pruned before file listing. A missing
    path raises an error, since recomputing from empty input would overwrite valid counts.
    """
    schema = f"{schemas.ARCHIVED_MESSAGE_SCHEMA}, day_start bigint"
    table = archive_table(spark, path)
    if not any(any(table.contents(day)) for day in table.partitions()):
        df = spark.read.schema(schema).parquet(path)
    else:
        df = table.read() if periods is None else read_days(table, periods)
    return df.select(*schemas.column_names(schema))


def read_days(table: AppendTable, periods: Sequence[TimeRange]) -> DataFrame:
    """Read the event-day partitions that overlap any of ``periods``, plus the null partition."""
    days = (
        day
        for day in table.partitions()
        if day is None or any(p.start_ms - DAY_MS < day < p.end_ms for p in periods)
    )
    return table.read_partitions(days).drop("batch")
