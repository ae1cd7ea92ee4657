from datetime import timedelta, timezone

import pytest
from pyspark.sql.functions import lit

from fleetpulse.functions.times import (
    LONG_MAX,
    LONG_MIN,
    parse_timestamp_ms,
    difference,
    saturating_add,
)
from fleetpulse.settings import Settings, TimeRange, Windows, parse_clock_text
from tests.support.compare import assert_rows
from tests.support.rows import MINUTE_MS, create_df

INVALID_TIMESTAMP_STRINGS = [
    None,
    "",
    "2025-03-04",
    "2025-3-04 02:00:00",
    "2025-03-04 02:00:00 ",
    "2025-03-04 02:00:00\n",
    "2025-03-04T02:00:00",
    "2025-02-29 00:00:00",
    "2025-13-01 00:00:00",
    "2025-03-04 24:00:00",
    "2025-03-04 23:59:60",
    "２025-03-04 02:00:00",
]


@pytest.mark.parametrize("text", INVALID_TIMESTAMP_STRINGS)
def test_invalid_timestamp_is_rejected(text):
    with pytest.raises(ValueError):
        TimeRange.parse(text, "2030-01-01 00:00:00")


def test_python_and_spark_timestamp_parsers_match(spark):
    valid_strings = [
        "1970-01-01 00:00:01",
        "1969-12-31 23:59:59",
        "2024-02-29 12:00:00",
    ]
    df = create_df(
        spark,
        "text string",
        [(text,) for text in valid_strings + INVALID_TIMESTAMP_STRINGS],
    )
    assert_rows(
        df.select("text", parse_timestamp_ms("text")),
        [(text, parse_clock_text(text)) for text in valid_strings]
        + [(t, None) for t in INVALID_TIMESTAMP_STRINGS],
    )


def test_timestamp_parsing_supports_local_timezone():
    assert parse_clock_text("1970-01-01 08:00:01", timezone(timedelta(hours=8))) == 1000


@pytest.mark.parametrize(
    "build",
    [
        lambda: TimeRange(5, 5),
        lambda: TimeRange.parse("2025-03-04 02:00:00", "2025-03-04 01:00:00"),
        lambda: Windows(MINUTE_MS, 2 * MINUTE_MS),
        lambda: Windows(MINUTE_MS, 0),
        lambda: Settings(fleet_size=0),
        lambda: Settings(lateness_ms=-1),
    ],
)
def test_invalid_parameters_are_rejected(build):
    with pytest.raises(ValueError):
        build()


@pytest.mark.parametrize("windows", [Windows(6, 2), Windows(7, 3), Windows(4, 4)])
def test_first_and_last_window_containing_timestamp(spark, windows):
    def get_window_indices(t):
        return [
            n for n in range(-30, 30) if 0 <= t - n * windows.slide_ms < windows.size_ms
        ]

    assert_rows(
        spark.range(-15, 15).select("id", windows.first("id"), windows.last("id")),
        [
            (t, min(get_window_indices(t)), max(get_window_indices(t)))
            for t in range(-15, 15)
        ],
    )


def test_time_arithmetic_saturates_at_64_bit_limits(spark):
    timestamps_df = create_df(spark, "t bigint", [(LONG_MIN,), (5,), (LONG_MAX,)])
    assert_rows(
        timestamps_df.select(
            saturating_add("t", 9), saturating_add("t", -9), difference("t", lit(-9))
        ),
        [
            (LONG_MIN + 9, LONG_MIN, LONG_MIN + 9),
            (14, -4, 14),
            (LONG_MAX, LONG_MAX - 9, LONG_MAX),
        ],
    )
