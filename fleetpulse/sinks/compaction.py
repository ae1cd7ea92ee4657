"""Small-file compaction for partitioned append tables.

Each partition is committed with one atomic rename, which publishes a validated segment along with
the list of directories it supersedes. Every row is therefore visible exactly once, even with
concurrent reads, concurrent appends or an interrupted compaction. Superseded directories are
skipped but not deleted; :func:`list_superseded_dirs` lists them for cleanup.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64

from fleetpulse import files
from fleetpulse.sinks import lock
from fleetpulse.sinks.parquet import SUPERSEDED_MARKER, AppendTable, PartitionContents

ROWS_PER_FILE = 4_000_000
# Segments this size or larger are not recompacted, so a few late rows don't rewrite a whole day.
SMALL_SEGMENT_THRESHOLD_BYTES = 64 * 2**20


class CompactionError(RuntimeError):
    """Raised when the compacted data does not match the source. The table is left unchanged."""


def compact(
    table: AppendTable,
    order: str,
    partitions: Iterable[int | None] | None = None,
    min_folders: int = 1,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Compact batch directories into files sorted by the ``order`` column to enable data skipping.

    Args:
        partitions: Partition values to consider. Defaults to all partitions.
        min_folders: Minimum number of batch directories required to compact a partition.
    """
    spark = table.spark
    partition_col = table.partition.name
    with lock.exclusive(spark, files.join(table.path, "_locks")):
        partition_values = table.partitions() if partitions is None else partitions
        contents_by_partition = {
            value: table.contents(value) for value in partition_values
        }
        candidates = {
            value: _select_compaction_candidates(table, value, contents)
            for value, contents in contents_by_partition.items()
            if len(contents.batches) >= min_folders
        }
        if not candidates:
            return
        source_df = table.read_contents(candidates)
        expected_digests = _digests(source_df, partition_col)
        num_tasks = (
            sum(row_count for row_count, _ in expected_digests.values())
            // rows_per_file
            + 1
        )
        with files.transient_folder(
            spark, files.join(table.compacted_path, "_staged")
        ) as staging_dir:
            repartitioned_df = source_df.repartitionByRange(
                num_tasks, partition_col, order, F.hash(*source_df.columns)
            )
            repartitioned_df.sortWithinPartitions(
                partition_col, order
            ).write.partitionBy(partition_col).parquet(staging_dir)
            if (
                _digests(
                    spark.read.schema(source_df.schema).parquet(staging_dir),
                    partition_col,
                )
                != expected_digests
            ):
                raise CompactionError(table.path)
            for value in expected_digests:
                segment_dir, inputs = (
                    table.partition.folder(staging_dir, value),
                    candidates[value],
                )
                superseded = (*inputs.retired, *inputs.segments, *inputs.batches)
                files.write_text_file(
                    spark,
                    files.join(segment_dir, SUPERSEDED_MARKER),
                    "\n".join(superseded),
                )
                files.move(
                    spark,
                    segment_dir,
                    table.folder(value, f"segment={len(superseded):010}"),
                )


def list_superseded_dirs(table: AppendTable) -> list[str]:
    """List directories superseded by compaction. They can be deleted once earlier reads finish."""
    superseded = {value: table.contents(value).retired for value in table.partitions()}
    paths = (
        table.folder(value, name)
        for value, names in superseded.items()
        for name in names
    )
    return sorted(path for path in paths if files.exists(table.spark, path))


def _select_compaction_candidates(
    table: AppendTable, value: int | None, contents: PartitionContents
) -> PartitionContents:
    def is_small(segment: str) -> bool:
        size_bytes = files.size_in_bytes(table.spark, table.folder(value, segment))
        return size_bytes < SMALL_SEGMENT_THRESHOLD_BYTES

    return contents._replace(segments=list(filter(is_small, contents.segments)))


def _digests(rows: DataFrame, partition: str) -> dict[int | None, tuple]:
    """Return each partition's row count and checksum. Hashes are summed so duplicates count."""
    columns = sorted(rows.columns)
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(20, 0)")
    digests_df = rows.groupBy(partition).agg(count("*"), F.sum(row_hash))
    return {value: tuple(digest) for value, *digest in digests_df.collect()}
