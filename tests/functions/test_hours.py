from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from starloom.functions.hours import (
    validate_hour,
    hour_as_datetime,
    hour_key,
    interval_start,
    parse_hour_key,
    shift_hour,
)
from tests.compare import assert_rows_equal
from tests.helpers import create_df

VALID_RUN_KEYS = {
    "0001010100": datetime(1, 1, 1),
    "1582101012": datetime(1582, 10, 10, 12),
    "2000022923": datetime(2000, 2, 29, 23),
    "2024031002": datetime(2024, 3, 10, 2),
    "2024123000": datetime(2024, 12, 30),
    "9999123123": datetime(9999, 12, 31, 23),
}

# Synthetic examples of malformed keys.
INVALID_RUN_KEYS = [
    "",
    "202403010",
    "20240301000",
    "0000010100",
    "1900022900",
    "2024043100",
    "2024130100",
    "2024030000",
    "2024030124",
    "2024030100\n",
    " 202403010",
    "../2024030",
    "２０２４０３０１００",
]


def test_spark_and_python_parse_keys_consistently(spark):
    keys_df = create_df(
        spark,
        "key string",
        *((key,) for key in [*VALID_RUN_KEYS, *INVALID_RUN_KEYS, None]),
    )
    parsed = dict(keys_df.select("key", parse_hour_key(col("key"))).collect())
    assert parsed == VALID_RUN_KEYS | dict.fromkeys([*INVALID_RUN_KEYS, None])
    assert {key: hour_as_datetime(key) for key in VALID_RUN_KEYS} == VALID_RUN_KEYS


@pytest.mark.parametrize("key", [*INVALID_RUN_KEYS, None, 2024030100])
def test_validate_hour_rejects_invalid_keys(key):
    with pytest.raises(ValueError, match="not a real hour"):
        validate_hour(key)


def test_strict_parsing_rejects_invalid_key_but_allows_null(spark):
    parsed_col = parse_hour_key(col("key"), strict=True)
    assert_rows_equal(
        create_df(spark, "key string", (None,)).select(parsed_col), [(None,)]
    )
    with pytest.raises(PySparkException, match="'2024030124' is not a real hour"):
        create_df(spark, "key string", ("2024030124",)).select(parsed_col).collect()


def test_hour_key_truncates_last_microsecond_of_hour(spark):
    hour_ends = [
        (ts.replace(minute=59, second=59, microsecond=999_999),)
        for ts in VALID_RUN_KEYS.values()
    ]
    keys_df = create_df(spark, "at timestamp_ntz", *hour_ends).select(
        hour_key(col("at"))
    )
    assert_rows_equal(keys_df, [(key,) for key in VALID_RUN_KEYS])


def test_shift_hour_handles_calendar_boundaries():
    assert shift_hour("2024030110", -48) == "2024022810"
    assert shift_hour("0999123123", 0) == "0999123123"
    assert shift_hour("2023123123", 1) == "2024010100"


def test_intervals_include_start_and_exclude_end(spark):
    expected_starts = {
        datetime(2024, 3, 10, 2, 29, 59, 999_999): datetime(2024, 3, 10, 2),
        datetime(2024, 3, 10, 2, 30): datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 45): datetime(1969, 12, 31, 23, 30),
        None: None,
    }
    timestamps_df = create_df(
        spark, "at timestamp_ntz", *((ts,) for ts in expected_starts)
    )
    assert (
        dict(timestamps_df.select("at", interval_start(col("at"), 30)).collect())
        == expected_starts
    )


def test_intervals_must_divide_a_day(spark):
    with pytest.raises(ValueError, match="do not divide a day"):
        interval_start(col("at"), 7)
