"""Window summary tests using synthetic readings from a single high-volume sensor."""

from collections import defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import spark_partition_id

from fleetpulse.plans.sensors.summaries import summarise_sensor_windows
from fleetpulse.runtime import get_parallelism, materialize_as_table
from fleetpulse.settings import Settings, Windows
from tests.support.compare import assert_rows
from tests.support.session import configured


def make_skewed_sensor_readings(timestamps_df):
    sensor_exprs = (
        "'d' AS dev_id",
        "string(NULL) AS s_id",
        "'temp' AS metric",
        "'C' AS unit",
    )
    return timestamps_df.selectExpr(
        *sensor_exprs, "string(pmod(id, 11)) AS v", "id AS t"
    )


def test_skewed_sensor_is_split_across_partitions_regardless_of_shuffle_setting(spark):
    messages_df = materialize_as_table(
        make_skewed_sensor_readings(spark.range(0, 1_200_000 * 60_000, 60_000))
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        partition_counts_df = (
            summarise_sensor_windows(messages_df).groupBy(spark_partition_id()).count()
        )
        window_counts = [row["count"] for row in partition_counts_df.collect()]
    assert sum(window_counts) == 1_200_002 and max(window_counts) < 500_000
    assert len(window_counts) == max(get_parallelism(spark), 3)


@pytest.mark.parametrize(("size", "slide"), [(180_000, 60_000), (100_000, 30_000)])
def test_each_reading_is_counted_once_per_window(spark, size, slide):
    range_args = (-8_000_000, 8_000_000, 25_000)
    values_by_window = defaultdict(list)
    for t in range(*range_args):
        for start in range(t - t % slide, t - size, -slide):
            values_by_window[start].append(float(t % 11))
    expected = [
        (
            "d",
            None,
            "temp",
            "C",
            start,
            len(values),
            min(values),
            max(values),
            mean(values),
        )
        for start, values in values_by_window.items()
    ]
    messages_df = make_skewed_sensor_readings(spark.range(*range_args))
    actual_df = summarise_sensor_windows(
        messages_df.union(messages_df), Settings(Windows(size, slide))
    )
    assert_rows(actual_df, expected)
