"""Helpers for running NumPy code over corpus partitions in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit

from fleetpulse.llm.arrays import lengths_to_offsets, run_start_mask

# Sized so that arrays derived from a slice fit in the CPU cache. Longer texts are not split.
SLICE_BYTES = 2**19
_ROW_OVERHEAD_BYTES = 32

_SUM_BLOCK_SIZE = 2**16
_SUM_FAN_IN = 64

Batches = Iterable[pa.RecordBatch]


def select_id_and_text(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select the id and ``text``, dropping null ids and filling null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    valid_docs = docs.filter(col(id_column).isNotNull())
    return valid_docs.select(
        col(id_column).cast("long").alias(id_column), text.alias("text")
    )


def slice_bounds(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into slices whose total size, excluding the last item, is below ``limit``."""
    bounds = [
        *np.flatnonzero(
            run_start_mask(lengths_to_offsets(sizes)[:-1] // limit)
        ).tolist(),
        len(sizes),
    ]
    return map(slice, bounds, bounds[1:])


def iter_text_slices(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``SLICE_BYTES`` in their ``text`` column."""
    for batch in batches:
        for row_slice in _text_slice_bounds(batch["text"]):
            yield batch[row_slice]


def iter_text_shards(
    batches: Batches, shard_bytes: int, shard_rows: int = 2**20
) -> Iterator[list[pa.RecordBatch]]:
    """Group :func:`iter_text_slices` into lists, ending each once it reaches either size limit."""
    return map(list, iter_lazy_shards(batches, shard_bytes, shard_rows))


def iter_lazy_shards(
    batches: Batches, shard_bytes: int, shard_rows: int = 2**20
) -> Iterator[Batches]:
    """Lazy version of :func:`iter_text_shards`. Exhaust each shard before requesting the next."""
    slices = iter_text_slices(batches)

    def iter_shard(batch: pa.RecordBatch | None) -> Iterator[pa.RecordBatch]:
        n_bytes = n_rows = 0
        while batch is not None:
            yield batch
            n_bytes = n_bytes + batch.nbytes
            n_rows = n_rows + len(batch)
            batch = (
                next(slices, None)
                if n_bytes < shard_bytes and n_rows < shard_rows
                else None
            )

    return map(iter_shard, slices)


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy to the operating system."""
    # Arrow releases the active pool regardless of which pool is called, so activate each in turn.
    # The original default comes last, which restores it.
    for pool in (pa.system_memory_pool(), pa.default_memory_pool()):
        pa.set_memory_pool(pool)
        pool.release_unused()


def map_partitions(
    rows: DataFrame, func: Callable[[Batches], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, releasing unused memory after each partition.

    Spark reuses Python workers, which would otherwise retain the peak memory of earlier tasks.
    """

    def apply(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return rows.mapInArrow(apply, schema)


def map_slices(
    rows: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func``, which returns a dict of columns, to each :func:`iter_text_slices` batch."""

    def apply(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(func(batch)) for batch in iter_text_slices(batches))

    return map_partitions(rows, apply, schema)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that applies ``func`` to text slices, treating nulls as empty strings."""

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            for row_slice in _text_slice_bounds(texts):
                yield func(texts[row_slice])
        release_memory()

    udf = arrow_udf(apply, result_type)
    return lambda text: udf(coalesce(text, lit("")))


def sum_over_partitions(
    rows: DataFrame,
    partition_func: Callable[[Batches], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum fixed-shape arrays computed per partition, collecting only the total to the driver."""
    return collect_block_sums(block_sums(rows, partition_func).collect(), shape)


def block_sums(
    rows: DataFrame, partition_func: Callable[[Batches], np.ndarray]
) -> DataFrame:
    """Sum the arrays computed per partition, returning block rows for :func:`collect_block_sums`.

    The arrays are split into blocks and tree-aggregated through shuffles in a deterministic order,
    so each task holds only a bounded number of blocks.
    """
    schema = "part long, block long, cells binary, kind string"

    def split_into_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        cells = partition_func(batches).ravel()
        partition_id = TaskContext.get().partitionId()
        for start in range(0, len(cells), _SUM_BLOCK_SIZE):
            if (block := cells[start : start + _SUM_BLOCK_SIZE]).any():
                yield _block_to_record_batch(partition_id, start, block)

    def sum_blocks(group: pa.Table) -> pa.Table:
        blocks = group.sort_by("part").to_pylist()
        total = sum(np.frombuffer(block["cells"], block["kind"]) for block in blocks)
        return pa.table(
            _block_to_record_batch(blocks[0]["parent"], blocks[0]["block"], total)
        )

    sums = map_partitions(rows, split_into_blocks, schema)
    n_partitions = rows.rdd.getNumPartitions()
    while n_partitions > 1:
        with_parent = sums.withColumn("parent", expr(f"part div {_SUM_FAN_IN}"))
        sums = with_parent.groupBy("parent", "block").applyInArrow(sum_blocks, schema)
        n_partitions = -(-n_partitions // _SUM_FAN_IN)
    return sums


def collect_block_sums(
    blocks: Iterable, shape: tuple[int, ...], dtype: type = np.float64
) -> np.ndarray:
    """Assemble the rows returned by :func:`block_sums` into a dense array."""
    total = np.zeros(shape, dtype)
    for row in blocks:
        cells = np.frombuffer(row["cells"], row["kind"])
        total.reshape(-1)[row["block"] :][: len(cells)] += cells
    return total


def _block_to_record_batch(part: int, block: int, cells: np.ndarray) -> pa.RecordBatch:
    row = {
        "part": part,
        "block": block,
        "cells": cells.tobytes(),
        "kind": cells.dtype.str,
    }
    return pa.RecordBatch.from_pylist([row])


def _text_slice_bounds(texts: pa.Array) -> Iterator[slice]:
    return slice_bounds(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, SLICE_BYTES
    )
