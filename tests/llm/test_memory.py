"""Tests that workers receive size-limited Arrow batches and return freed memory to the OS."""

import platform
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, repeat

from fleetpulse.llm.batches import map_partitions, release_memory
from fleetpulse.llm.storage import materialize


def resident_megabytes():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        / 1024
    )


def test_worker_arrow_batch_size_is_bounded(spark):
    def measure_batches(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    texts_df = spark.range(2_000, numPartitions=1).select(repeat(lit("word "), 2_000))
    batch_sizes = [
        row.bytes
        for row in materialize(
            map_partitions(texts_df, measure_batches, "bytes long")
        ).collect()
    ]
    assert sum(batch_sizes) >= 20_000_000 and max(batch_sizes) < 4 * 2**20
    assert spark.conf.get(config_key) == original_value


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="only glibc is asked to trim"
)
def test_release_memory_returns_fragmented_free_memory_to_os():
    original_backend = pa.default_memory_pool().backend_name
    release_memory()
    arrays = [np.ones(2**16, np.uint8) for _ in range(2_000)]
    peak_rss_mb = resident_megabytes()
    del arrays[::2]
    release_memory()
    assert resident_megabytes() < peak_rss_mb - 40
    assert pa.default_memory_pool().backend_name == original_backend
