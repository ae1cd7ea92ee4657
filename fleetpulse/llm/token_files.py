"""Read and write a corpus as binary token ID files, sorted by ascending document ID.

An output directory contains the files, in the :mod:`fleetpulse.llm.token_shard` format, and a
``manifest`` table listing them. The manifest is committed last, so it marks a complete write.
"""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, zeroifnull

from fleetpulse import files
from fleetpulse.llm.batches import (
    Batches,
    map_partitions,
    release_memory,
    slice_bounds,
    iter_lazy_shards,
    iter_text_shards,
    select_id_and_text,
)
from fleetpulse.llm.storage import file_system, scratch_tables, materialize
from fleetpulse.llm.token_shard import ShardBuilder, TokenShard
from fleetpulse.llm.tokenizing import Encoder
from fleetpulse.operators.running import sum_of, with_running_totals
from fleetpulse.runtime import get_parallelism

_MANIFEST_SCHEMA = "file string, place long, first_doc_id long, last_doc_id long, documents long, tokens long"
_FILES_PER_TASK = 2**20
_ENCODE_BATCH_BYTES = 2**21
_DECODE_BATCH_TOKENS = 2**18


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    *,
    end_id: int,
    file_text_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Tokenize each document in full, append ``end_id``, and write the IDs to a new directory.

    Null or empty text encodes to just ``end_id``. Duplicate rows are preserved as adjacent
    documents, and rows that share an ID are sorted by text. Rows with a null ID are dropped, and
    empty input produces an empty manifest. Task retries are idempotent: they rewrite the same
    files, and each file is renamed to its final path only after it is fully written.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        output_dir: Path accessible to all executors. Must not already exist.
        tokenizer_path: Path to a ``tokenizers`` JSON file. Only required on the driver.
        file_text_bytes: Approximate bytes of input text per file. A task buffers only the file's
            packed token IDs.

    Returns:
        The manifest, with one row per ``file``: its ``first_doc_id`` and ``last_doc_id``, its
        ``documents`` and ``tokens`` counts, and ``start``, the token count of all preceding files.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    if files.exists(spark, output_dir):
        raise FileExistsError(output_dir)
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    output_uri = files.qualify_path(spark, output_dir)

    def write_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        encoder = None
        first_index = TaskContext.get().partitionId() * _FILES_PER_TASK
        for file_index, shard in enumerate(
            iter_lazy_shards(batches, file_text_bytes), first_index
        ):
            encoder = encoder or Encoder(tokenizer_json)
            release_memory()
            builder = _encode_shard(shard, encoder, end_id)
            filename = f"tokens-{file_index:012x}.s8b"
            _write_and_rename(output_uri, filename, builder.content())
            yield pa.record_batch(
                {
                    "file": [filename],
                    "place": [file_index],
                    "first_doc_id": builder.doc_ids[:1],
                    "last_doc_id": builder.doc_ids[-1:],
                    "documents": [len(builder.doc_ids)],
                    "tokens": [builder.tokens],
                }
            )
            del builder

    # Target slightly less than one file per partition, since range partitions are uneven.
    text_bytes = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    num_partitions = max(
        get_parallelism(spark), int(1.25 * text_bytes / file_text_bytes)
    )
    sorted_df = texts.repartitionByRange(num_partitions, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    with scratch_tables(spark) as store:
        file_stats = store(map_partitions(sorted_df, write_partition, _MANIFEST_SCHEMA))
        manifest = with_running_totals(
            file_stats,
            "place",
            1024 * _FILES_PER_TASK,
            {"start": sum_of("tokens")},
            inclusive=False,
        )
        return materialize(manifest.drop("place"), files.join(output_dir, "manifest"))


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the documents written by :func:`write_token_files`. A corrupt file raises an error.

    Returns:
        One row per document: ``doc_id``, its global token offset ``start``, ``n_tokens``, and the
        token ``ids`` as little-endian unsigned 32-bit integers.
    """
    input_uri = files.qualify_path(spark, input_dir)

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        fs, path = file_system(input_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_stream(f"{path}/{entry['file']}") as stream:
                shard = TokenShard(stream.read())
            for doc_slice in slice_bounds(np.diff(shard.offsets), _DECODE_BATCH_TOKENS):
                yield _decode_documents(shard, doc_slice, entry["start"])

    manifest = spark.read.parquet(files.join(input_dir, "manifest")).select(
        "file", "start"
    )
    partitioned_df = manifest.repartition(max(manifest.count(), 1))
    return map_partitions(
        partitioned_df,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _encode_shard(shard: Batches, encoder: Encoder, end_id: int) -> ShardBuilder:
    builder = ShardBuilder()
    for batches in iter_text_shards(shard, _ENCODE_BATCH_BYTES):
        token_ids, lengths = encoder.encode(
            [batch["text"] for batch in batches], end_id
        )
        builder.add(
            np.concatenate([batch["doc_id"] for batch in batches]), lengths, token_ids
        )
    return builder


def _write_and_rename(output_dir: str, filename: str, content: Iterable[bytes]) -> None:
    fs, path = file_system(output_dir)
    temp_path = f"{path}/.{filename}.{TaskContext.get().taskAttemptId()}"
    fs.create_dir(path)
    with fs.open_output_stream(temp_path) as stream:
        stream.writelines(content)
    fs.move(temp_path, f"{path}/{filename}")


def _decode_documents(
    shard: TokenShard, doc_slice: slice, base_offset: int
) -> pa.RecordBatch:
    offsets = shard.offsets[doc_slice.start : doc_slice.stop + 1]
    token_ids = shard.token_ids(doc_slice.start, doc_slice.stop).astype("<u4")
    byte_offsets = ((offsets - offsets[0]) * token_ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
    return pa.record_batch(
        {
            "doc_id": shard.doc_ids[doc_slice],
            "start": base_offset + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers),
        }
    )
