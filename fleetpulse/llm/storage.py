"""Materialize intermediate tables in the shared directory so that they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from urllib.parse import unquote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from fleetpulse import files
from fleetpulse.runtime import WorkDir, broadcast_if_small, get_shared_dir, switched_on

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 2**20

Materializer = Callable[[DataFrame], DataFrame]


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table, by default in the shared directory, and read it back."""
    spark = df.sparkSession
    path = path or WorkDir(spark) / "rows"
    with eager_shuffle_cleanup(spark), limit_arrow_batch_size(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a variant of :func:`materialize` whose tables are deleted when the context exits."""
    with files.transient_folder(
        spark, get_shared_dir(spark)
    ) as temp_dir, limit_arrow_batch_size(spark):
        yield lambda df: materialize(df, files.join(temp_dir, uuid4().hex))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files after each action instead of at garbage collection."""
    return switched_on(spark, _SHUFFLE_CLEANUP_SETTING)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the Arrow batches sent to Python at a few megabytes instead of 10,000 rows.

    The executor and its Python worker each hold several copies of a batch, all off-heap.
    """
    return switched_on(spark, _BATCH_BYTES_SETTING, str(_BATCH_BYTES))


def semi_join_ids(docs: DataFrame, included_ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in a materialized table.

    A small id table is broadcast to avoid shuffling the texts.
    """
    return _join_on_doc_id(docs, included_ids, "left_semi")


def anti_join_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the documents not in ``excluded_ids``, the complement of :func:`semi_join_ids`."""
    return _join_on_doc_id(docs, excluded_ids, "left_anti")


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a shared path or URI to a PyArrow file system and path for use in a task."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def list_table_files(table: DataFrame) -> list[str]:
    """List the files of a materialized table, for use with :func:`iter_parquet_batches`."""
    return [unquote(uri) for uri in table.inputFiles()]


def iter_parquet_batches(paths: list[str], batch_size: int) -> Iterator[pa.RecordBatch]:
    """Stream Parquet files directly from the shared directory, ``batch_size`` rows at a time."""
    for filesystem, path in map(file_system, paths):
        with filesystem.open_input_file(path) as source:
            yield from pq.ParquetFile(source).iter_batches(
                batch_size, use_threads=False
            )


@contextmanager
def shared_array(
    spark: SparkSession, array: np.ndarray
) -> Iterator[Callable[[], np.ndarray]]:
    """Write an array to the shared directory and yield a function that loads it in a task.

    The loader is valid until the context exits. An array captured in a closure would be copied with
    every plan that references it, and served to all executors by the driver.
    """
    with files.transient_folder(spark, get_shared_dir(spark)) as temp_dir:
        uri = files.qualify_path(spark, temp_dir)
        filesystem, path = file_system(uri)
        filesystem.create_dir(path)
        with filesystem.open_output_stream(f"{path}/cells") as stream:
            stream.write(array.tobytes())
        yield partial(_fetch_array, f"{uri}/cells", array.dtype, array.shape)


def _fetch_array(uri: str, dtype: np.dtype, shape: tuple[int, ...]) -> np.ndarray:
    filesystem, path = file_system(uri)
    with filesystem.open_input_stream(path) as stream:
        return np.frombuffer(stream.read(), dtype).reshape(shape)


def _join_on_doc_id(docs: DataFrame, id_table: DataFrame, how: str) -> DataFrame:
    ids = id_table.select("doc_id").toDF("listed_id")
    return docs.join(broadcast_if_small(ids), docs["doc_id"] == ids["listed_id"], how)
