"""Spark runtime utilities for shared scratch space, checkpointing, caching and parallelism."""

import tempfile
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, broadcast, lit, octet_length, zeroifnull

from fleetpulse import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ADAPTIVE_CACHE_KEY = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

MAX_BROADCAST_BYTES = 32 * 2**20

# Spark does not split files below 4 MB, but a tenth of that justifies a separate task when
# parsing compressed text.
MIN_SPLIT_BYTES = 4 * 2**20
PARSE_TASK_BYTES = MIN_SPLIT_BYTES // 10

_switch_lock = Lock()
_switch_users = Counter()
_switch_originals = {}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all machines can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that the whole cluster shares"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetpulse-"))
    return sc.getCheckpointDir()


class WorkDir:
    """A unique scratch directory on shared storage; ``work_dir / "name"`` is a path inside it."""

    def __init__(self, spark: SparkSession) -> None:
        self.path = files.join(get_shared_dir(spark), f"fleetpulse-{uuid4().hex}")

    def __truediv__(self, name: str) -> str:
        return files.join(self.path, name)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write large data as compressed Parquet for column pruning."""
    path = WorkDir(rows.sparkSession) / "rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def switched_on(
    spark: SparkSession, conf_key: str, value: str = "true"
) -> Iterator[None]:
    """Override a session config value and restore it when the last thread exits the context."""
    override_key = spark, conf_key
    with _switch_lock:
        if not _switch_users[override_key]:
            _switch_originals[override_key] = spark.conf.get(conf_key, None)
            spark.conf.set(conf_key, value)
        _switch_users[override_key] += 1
    try:
        yield
    finally:
        with _switch_lock:
            _switch_users[override_key] -= 1
            if not _switch_users[override_key]:
                del _switch_users[override_key]
                spark.conf.unset(conf_key)
                if (original := _switch_originals.pop(override_key)) is not None:
                    spark.conf.set(conf_key, original)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lost cache blocks are recomputed from the source.

    Adaptive query execution may resize the cached partitions, which Spark disables by default.
    """
    with switched_on(rows.sparkSession, _ADAPTIVE_CACHE_KEY):
        rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def total_bytes(rows: DataFrame) -> Column:
    """Build an aggregate estimating the memory use of numeric, numeric array and string columns."""
    fixed_size = lit(8 * (len(rows.columns) + 1))
    string_sizes = [
        octet_length(name) for name, dtype in rows.dtypes if dtype == "string"
    ]
    array_sizes = [
        8 * array_size(name) + 16
        for name, dtype in rows.dtypes
        if dtype.startswith("array")
    ]
    return zeroifnull(
        F.sum(sum(map(zeroifnull, string_sizes + array_sizes), fixed_size))
    )


def fits_broadcast(rows: DataFrame, size_bytes: int | None = None) -> bool:
    """Return whether a DataFrame is small enough to broadcast, computing its size if not given."""
    if size_bytes is None:
        size_bytes = rows.select(total_bytes(rows)).first()[0]
    return size_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint if :func:`fits_broadcast`; larger DataFrames use a shuffle join."""
    return broadcast(rows) if fits_broadcast(rows, size_bytes) else rows


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, waiting for all before raising any failure."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count. With dynamic allocation, few cores may be allocated so far."""
    default_parallelism = spark.sparkContext.defaultParallelism
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return max(default_parallelism, get_shuffle_partitions(spark))
    return default_parallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for shuffles that Spark must not coalesce."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def repartition_for_parsing(rows: DataFrame, path: str, *keys: str) -> DataFrame:
    """Repartition by ``keys`` if the input splits of ``path`` would leave most cores idle."""
    size_bytes = files.size_in_bytes(rows.sparkSession, path)
    num_partitions = min(
        get_parallelism(rows.sparkSession), size_bytes // PARSE_TASK_BYTES
    )
    num_splits = size_bytes // MIN_SPLIT_BYTES + 1
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions > 2 * num_splits
        else rows
    )
