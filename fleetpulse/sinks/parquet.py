"""Idempotent appends and upserts for partitioned Parquet tables.

Both use Spark's dynamic partition overwrite, which replaces only the partitions being written.
Like streaming checkpoints, they require a file system with atomic directory renames.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from fleetpulse import files, schemas
from fleetpulse.functions.times import floor_to
from fleetpulse.runtime import cached, switched_on
from fleetpulse.sinks import lock

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
SUPERSEDED_MARKER = "_retired"
# Each open file uses a few MB of memory in addition to its compressed rows.
OPEN_FILES_PER_TASK = 64


class PartitionSpec(NamedTuple):
    """A BIGINT partition column and the expression that derives its value."""

    name: str
    value: Callable[[], Column]

    @classmethod
    def by_time(cls, name: str, time_col: str, interval_ms: int) -> PartitionSpec:
        """Partition by fixed time intervals, using the interval start as the partition value."""
        return cls(name, lambda: floor_to(time_col, interval_ms))

    def add_to(self, rows: DataFrame) -> DataFrame:
        """Add the partition column."""
        return rows.withColumn(self.name, self.value().cast("bigint"))

    def gather(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files. Spark splits large partitions."""
        return self.add_to(rows).hint("rebalance", self.name)

    def sizes(self, rows: DataFrame) -> dict[int | None, int]:
        """Count rows per partition. Like a file listing, this collects one entry per directory."""
        return dict(self.add_to(rows).groupBy(self.name).count().collect())

    def folder(self, table: str, value: int | None) -> str:
        """Return the directory path of a table partition."""
        return files.join(
            table, f"{self.name}={_NULL_PARTITION if value is None else value}"
        )

    def present(self, spark: SparkSession, table: str) -> set[int | None]:
        """Return the partition values that have a directory under the table path."""
        raw_values = (
            name.partition("=")[2]
            for name in files.list_names(spark, table, f"{self.name}=")
        )
        return {
            None if value == _NULL_PARTITION else int(value) for value in raw_values
        }


class PartitionContents(NamedTuple):
    """A partition's active batch and segment directories, and its superseded (``retired``) ones."""

    batches: list[str]
    segments: list[str]
    retired: list[str]


@dataclass(frozen=True)
class AppendTable:
    """An append-only table of named batches. Retrying a batch overwrites its previous attempt.

    Batches are stored in ``[<partition>=<value>/]batch=<name>/``. Compaction writes *segments* to
    ``_compacted/<partition>=<value>/segment=<number>/``. The latest segment in each partition lists
    the directories superseded by compaction.
    """

    spark: SparkSession
    path: str
    layout: str
    partition: PartitionSpec | None = None

    def append(self, rows: DataFrame, batch: str | Column) -> None:
        """Write rows under ``batch``, either a single batch name or a column of batch names.

        Drops columns outside the schema and rows whose batch is already compacted in their partition.
        """
        require_partitioned(self.spark, self.path)
        batch_col = lit(checked_name(batch)) if isinstance(batch, str) else batch
        rows = rows.select(*schemas.column_names(self.layout), batch_col.alias("batch"))
        if self.partition is not None:
            rows = self._not_yet_compacted(self.partition.add_to(rows))
            # A single batch is sized for the cluster; a multi-batch load can be arbitrarily large.
            with (
                nullcontext()
                if isinstance(batch, str)
                else _use_concurrent_writers(self.spark)
            ):
                replace_partitions(rows, self.partition.name, "batch").parquet(
                    self.path
                )
        elif isinstance(batch, str) and files.exists(
            self.spark, self._batch_folder(batch)
        ):
            # Unlike a dynamic overwrite, this replaces the previous attempt even on empty input.
            rows.drop("batch").write.mode("overwrite").parquet(
                self._batch_folder(batch)
            )
        else:
            replace_partitions(rows, "batch").parquet(self.path)

    def read(self, batch: str | None = None) -> DataFrame:
        """Read the whole table or a single batch, including the partition column if any."""
        if self.is_compacted():
            df = self.read_partitions(self.partitions())
        else:
            df = _read_table(self.spark, self.path, self._stored_layout)
        return (df if batch is None else df.filter(col("batch") == batch)).drop("batch")

    def read_others(self, batch: str, partitions: Iterable[int | None]) -> DataFrame:
        """Read the given partitions, excluding ``batch``. Other partitions are not listed."""
        df = self.read_partitions(partitions)
        return df.filter(col("batch") != batch).drop("batch", self.partition.name)

    def read_partitions(self, partitions: Iterable[int | None]) -> DataFrame:
        """Read the given partitions, including the partition and ``batch`` columns."""
        return self.read_contents({value: self.contents(value) for value in partitions})

    def read_contents(
        self, contents_by_partition: Mapping[int | None, PartitionContents]
    ) -> DataFrame:
        """Like :meth:`read_partitions`, but reuse existing directory listings."""
        batch_dirs, segment_dirs = [], []
        for value, contents in contents_by_partition.items():
            batch_dirs += [self.folder(value, name) for name in contents.batches]
            segment_dirs += [self.folder(value, name) for name in contents.segments]
        batches_df = _read_dirs(self.spark, self.path, batch_dirs, self._stored_layout)
        if segment_dirs:
            segments_df = _read_dirs(
                self.spark, self.compacted_path, segment_dirs, self._stored_layout
            )
            return batches_df.unionByName(segments_df.drop("segment"))
        return batches_df

    def partitions(self) -> set[int | None]:
        """Return the values of all partitions that contain data."""
        roots = self.path, self.compacted_path
        return {
            value
            for root in roots
            for value in self.partition.present(self.spark, root)
        }

    def contents(self, value: int | None) -> PartitionContents:
        """List the active and superseded directories of a partition."""
        batches, segments = (
            files.list_names(self.spark, self.partition.folder(root, value), prefix)
            for root, prefix in (
                (self.path, "batch="),
                (self.compacted_path, "segment="),
            )
        )
        if not segments:
            return PartitionContents(batches, [], [])
        marker_path = files.join(self.folder(value, segments[-1]), SUPERSEDED_MARKER)
        superseded = set(files.read_text_file(self.spark, marker_path).split())
        return PartitionContents(
            *(sorted(set(names) - superseded) for names in (batches, segments)),
            [*superseded],
        )

    def folder(self, value: int | None, name: str) -> str:
        """Return the path of a batch or segment directory within a partition."""
        root = self.path if name.startswith("batch=") else self.compacted_path
        return files.join(self.partition.folder(root, value), name)

    def is_compacted(self) -> bool:
        """Return whether compaction has ever been started on this table."""
        return files.exists(self.spark, self.compacted_path)

    @property
    def compacted_path(self) -> str:
        """The root directory for compacted segments. Plain Parquet readers ignore it."""
        return files.join(self.path, "_compacted")

    def _batch_folder(self, batch: str) -> str:
        return files.join(self.path, f"batch={batch}")

    def _not_yet_compacted(self, rows: DataFrame) -> DataFrame:
        compacted_partitions = self.partition.present(self.spark, self.compacted_path)
        if not compacted_partitions:
            return rows
        partition_col = col(self.partition.name)
        batch_col = col("batch")
        candidates_df = rows.filter(
            partition_col.isNull()
            | partition_col.isin(*(compacted_partitions - {None}))
        )
        for value, batch_names in (
            candidates_df.groupBy(partition_col).agg(collect_set(batch_col)).collect()
        ):
            superseded = {
                name.removeprefix("batch=") for name in self.contents(value).retired
            }
            if replayed_batches := superseded.intersection(batch_names):
                rows = rows.filter(
                    ~(
                        partition_col.eqNullSafe(value)
                        & batch_col.isin(*replayed_batches)
                    )
                )
        return rows

    @property
    def _stored_layout(self) -> str:
        partition_ddl = f"{self.partition.name} bigint, " if self.partition else ""
        return f"{self.layout}, {partition_ddl}batch string"


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per non-null key. Upserts rewrite the affected partitions.

    Partition overwrite is not atomic, so an interruption could lose data. New data is therefore
    staged first. Until the commit completes, readers use the staged copy of those partitions, and
    the next writer finishes the pending commit before reading. Writers are serialized by a lock.
    """

    spark: SparkSession
    path: str
    layout: str
    key: str
    partition: PartitionSpec

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the table with an optional filter, which may reference the partition column."""
        df = _read_table(self.spark, self.path, self._stored_layout)
        if pending_commit := self._pending_change():
            staged_df = self._staged_rows(pending_commit)
            staged_partitions_df = staged_df.select(self.partition.name).distinct()
            df = df.join(
                staged_partitions_df, self.partition.name, "left_anti"
            ).unionByName(staged_df)
        return (df if predicate is None else df.filter(predicate)).drop(
            self.partition.name
        )

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Hold the exclusive write lock. Reads that a write depends on must run in this context."""
        require_partitioned(self.spark, self.path)
        with lock.exclusive(self.spark, self.meta_path("locks")):
            self._finish_pending_change()
            yield

    def upsert(
        self, rows: DataFrame, commit_markers: Mapping[str, str] | None = None
    ) -> None:
        """Insert or update rows by key. Input keys must be unique.

        Columns missing from the input keep their existing values. ``commit_markers`` maps paths
        under :meth:`meta_path` to file contents, written if and only if the upsert commits.
        """
        input_cols = [
            name for name in schemas.column_names(self.layout) if name in rows.columns
        ]
        with self.writing():
            existing_partitions = self.partition.present(self.spark, self.path)
            if not existing_partitions and not commit_markers:
                self._put_in_place(
                    self.partition.gather(schemas.align_to_schema(rows, self.layout))
                )
                return
            with cached(rows.select(*input_cols)) as updates_df:
                affected_partitions = self.partition.sizes(updates_df)
                partitions_to_rewrite = existing_partitions.intersection(
                    affected_partitions
                )
                partition_dirs = [
                    self.partition.folder(self.path, value)
                    for value in partitions_to_rewrite
                ]
                existing_df = _read_dirs(
                    self.spark, self.path, partition_dirs, self._stored_layout
                )
                merged_df = self._merged(
                    existing_df.drop(self.partition.name), updates_df
                )
                if partition_dirs or commit_markers:
                    self._stage_and_replace(merged_df, commit_markers or {})
                elif affected_partitions:
                    self._put_in_place(merged_df)

    def meta_path(self, *parts: str) -> str:
        """Return a path under the table's metadata directory, which Parquet readers ignore."""
        return files.join(self.path, "_meta", *parts)

    def _merged(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = existing_df.join(updates_df, self.key, "left_anti")
        if missing_cols := [
            name for name in existing_df.columns if name not in updates_df.columns
        ]:
            updates_df = updates_df.join(
                existing_df.select(self.key, *missing_cols), self.key, "left"
            )
        return self.partition.gather(unchanged_df.unionByName(updates_df))

    def _stage_and_replace(
        self, df: DataFrame, commit_markers: Mapping[str, str]
    ) -> None:
        with files.transient_folder(
            self.spark, self.meta_path("staged")
        ) as staging_dir:
            df.write.parquet(staging_dir)
            lock.require_lock_held(self.spark, self.meta_path("locks"))
            pending_commit = (
                f"{staging_dir.rpartition('/')[2]} {json.dumps(commit_markers)}"
            )
            files.write_text_file(self.spark, self.meta_path("pending"), pending_commit)
            self._finish_pending_change()

    def _finish_pending_change(self) -> None:
        if pending_commit := self._pending_change():
            self._put_in_place(self._staged_rows(pending_commit))
            for name, text in json.loads(
                pending_commit.partition(" ")[2] or "{}"
            ).items():
                files.write_text_file(self.spark, self.meta_path(name), text)
            files.write_text_file(self.spark, self.meta_path("pending"), "")

    def _pending_change(self) -> str:
        """Read the pending commit record: the staging directory name and its commit markers."""
        return files.read_text_file(self.spark, self.meta_path("pending"))

    def _staged_rows(self, pending_commit: str) -> DataFrame:
        staging_dir = self.meta_path("staged", pending_commit.partition(" ")[0])
        return self.spark.read.schema(self._stored_layout).parquet(staging_dir)

    def _put_in_place(self, df: DataFrame) -> None:
        sorted_df = df.sortWithinPartitions(self.partition.name, self.key)
        replace_partitions(sorted_df, self.partition.name).parquet(self.path)

    @property
    def _stored_layout(self) -> str:
        return f"{self.layout}, {self.partition.name} bigint"


def replace_partitions(rows: DataFrame, *partition_by: str) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in ``rows``."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.partitionBy(*partition_by)


def require_partitioned(spark: SparkSession, table: str) -> None:
    """Reject an unpartitioned Parquet table, since partition directories would hide its rows."""
    if files.is_flat_parquet(spark, table):
        raise ValueError(f"{table} is not partitioned; load it into a new table first")


def checked_name(name: str) -> str:
    """Validate that a batch or run name is safe to use as a directory name, and return it."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", name):
        raise ValueError(
            f"a name may hold letters, digits, '.', '_' and '-' only, got {name!r}"
        )
    return name


@contextmanager
def _use_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers to avoid sorting rows by partition.

    A task that exceeds the open file limit falls back to sorting only its remaining rows.
    """
    # Planned writes drop the sort at planning time, and one in another thread could outlive this context.
    with (
        switched_on(spark, "spark.sql.optimizer.plannedWrite.enabled", "false"),
        switched_on(
            spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES_PER_TASK)
        ),
    ):
        yield


def _read_table(spark: SparkSession, table: str, layout: str) -> DataFrame:
    if not files.exists(spark, table):
        return schemas.create_empty_df(spark, layout)
    return spark.read.schema(layout).parquet(table)


def _read_dirs(
    spark: SparkSession, table: str, dirs: list[str], layout: str
) -> DataFrame:
    if not dirs:
        return schemas.create_empty_df(spark, layout)
    return spark.read.schema(layout).option("basePath", table).parquet(*dirs)
