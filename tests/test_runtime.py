from pathlib import Path
from unittest.mock import Mock

import pytest

from fleetpulse import runtime
from tests.support.rows import create_df


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(runtime.CHECKPOINT_DIR_KEY))
    for materialize_fn in (runtime.materialize, runtime.materialize_as_table):
        paths_before = set(checkpoint_dir.glob("*/*"))
        df = materialize_fn(spark.range(5))
        assert set(checkpoint_dir.glob("*/*")) - paths_before
        assert df.count() == 5


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.get_shared_dir(mock_spark)


def test_parallelism_uses_shuffle_partitions_with_dynamic_allocation():
    conf = {
        "spark.dynamicAllocation.enabled": "true",
        runtime.SHUFFLE_PARTITIONS_KEY: "4000",
    }
    assert (
        runtime.get_parallelism(
            Mock(conf=conf, **{"sparkContext.defaultParallelism": 2})
        )
        == 4000
    )


def test_broadcast_size_check_includes_string_length(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 1000)
    assert runtime.fits_broadcast(create_df(spark, "id string", [("a",), (None,)]))
    assert not runtime.fits_broadcast(
        create_df(spark, "id string", [("a" * 1000,), (None,)])
    )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
