import numpy as np
import pytest

from fleetpulse.llm.batches import sum_over_partitions
from fleetpulse.llm.storage import (
    iter_parquet_batches,
    shared_array,
    materialize,
    list_table_files,
)


def test_shared_array_is_available_to_tasks_until_context_exits(spark):
    array = np.arange(12, dtype=np.float32).reshape(4, 3).T
    with shared_array(spark, array) as fetch:
        total = sum_over_partitions(
            spark.range(0, 9, 1, 3), lambda _: fetch(), array.shape
        )
    np.testing.assert_array_equal(total, 3 * array)
    with pytest.raises(FileNotFoundError):
        fetch()


def test_streams_materialized_table_from_path_that_needs_escaping(spark, tmp_path):
    df = materialize(spark.range(0, 7, 1, 2), str(tmp_path / "two words é"))
    batches = list(iter_parquet_batches(list_table_files(df), 2))
    assert max(map(len, batches)) == 2
    assert sorted(value for batch in batches for value in batch["id"].to_pylist()) == [
        *range(7)
    ]
