"""The quality profile is exact regardless of partitioning. The data defects are synthetic."""

from itertools import product

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from fleetpulse.functions.times import DAY_MS, LONG_MAX, LONG_MIN
from fleetpulse.plans.ingest import quality
from fleetpulse.plans.ingest.queries import message_quality_profile
from tests.support.compare import assert_matches_sql_definition
from tests.support.rows import T0, make_message, write_data_folder


@pytest.mark.parametrize("task_messages", [10, 200, quality.TASK_MESSAGES])
def test_null_duplicate_and_conflict_counts_are_exact_with_and_without_skew(
    spark, tmp_path, monkeypatch, task_messages
):
    monkeypatch.setattr(quality, "TASK_MESSAGES", task_messages)
    field_combinations = product(
        ["a", "", None], [T0, None], ["1", "2", "", None], ["alive", None]
    )
    mixed_rows = [
        make_message(*fields, T0, unit)
        for fields in field_combinations
        for unit in ("state", "state", None)
    ]
    hot_key_rows = [
        make_message("stuck", 0, str(n % 50), arrived_ms=T0 + n % 3 * DAY_MS)
        for n in range(400)
    ]
    times = (LONG_MIN, -1, T0, T0 + DAY_MS, T0 + DAY_MS + 1, LONG_MAX)
    single_value_rows = [
        make_message("b", t, v, arrived_ms=T0)
        for t in times
        for v in ("机组机组", None)
    ]
    null_value_rows = [make_message("c", T0, None, "mode")] * 2
    data_dir = write_data_folder(
        tmp_path,
        device_messages=mixed_rows + hot_key_rows + single_value_rows + null_value_rows,
    )
    assert_matches_sql_definition(
        message_quality_profile(spark, data_dir), message_quality_profile, data_dir
    )


@pytest.mark.parametrize("total", [10_000, 40_000])
def test_partition_size_stays_bounded_as_archive_and_hot_key_grow(
    spark, monkeypatch, total
):
    monkeypatch.setattr(quality, "TASK_MESSAGES", 1_000)
    dev_id = when(col("id") % 5 == 0, "stuck").otherwise(col("id").cast("string"))
    messages_df = spark.range(total).select(
        dev_id.alias("dev_id"), lit(0).alias("span")
    )
    non_skewed_df, skewed_df = quality._split_skewed_messages(messages_df)
    partition_sizes = [
        size
        for _, size in non_skewed_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        max(partition_sizes) <= 1_000
        and sum(partition_sizes) + skewed_df.count() == total
    )
    assert total // 5 <= skewed_df.count() < total // 4
