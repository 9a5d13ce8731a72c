"""Helpers for run keys, the ten-digit ``yyyyMMddHH`` strings that identify hourly batches.

Timestamps are timezone-naive and represent UTC. The expressions use calendar fields because
``date_format`` and ``date_trunc`` apply the session time zone and would shift a timestamp that
falls in a daylight saving gap.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    dayofmonth,
    expr,
    format_string,
    lit,
    lpad,
    minute,
    month,
    raise_error,
    timestamp_add,
    try_make_timestamp_ntz,
    when,
    year,
)

HOUR = "partition_time"
"""Name of the partition column that holds the run key, also used in partition paths."""

EARLIEST_HOUR = "0001010100"

_KEY_PATTERN = "(?!0000)[0-9]{10}"
_MINUTES_PER_DAY = 24 * 60


def hour_as_datetime(key: str) -> datetime:
    """Parse a run key into the start of its hour, raising ``ValueError`` if it is invalid."""
    error_message = f"run key {key!r} is not a real hour written as yyyyMMddHH"
    if not isinstance(key, str) or not re.fullmatch(_KEY_PATTERN, key):
        raise ValueError(error_message)
    try:
        return datetime(int(key[:4]), int(key[4:6]), int(key[6:8]), int(key[8:]))
    except ValueError as error:
        raise ValueError(error_message) from error


def validate_hour(key: str) -> str:
    """Validate and return a run key. A valid key is safe to use in paths and SQL statements."""
    hour_as_datetime(key)
    return key


def shift_hour(key: str, hours: int) -> str:
    """Shift a run key forward by ``hours``, or backward if ``hours`` is negative."""
    shifted = hour_as_datetime(key) + timedelta(hours=hours)
    return f"{shifted.year:04d}{shifted:%m%d%H}"


def is_hour_in(hours: Iterable[str]) -> Column:
    """Build a predicate matching ``hours`` that supports partition pruning and file skipping."""
    in_list = ", ".join(f"'{validate_hour(hour)}'" for hour in hours)
    return expr(f"{HOUR} IN ({in_list})") if in_list else lit(False)


def hour_key(timestamp: Column) -> Column:
    """Convert a timestamp to a run key, truncating it to the hour."""
    day = year(timestamp) * 10_000 + month(timestamp) * 100 + dayofmonth(timestamp)
    return lpad((day.cast("bigint") * 100 + F.hour(timestamp)).cast("string"), 10, "0")


def first_hour_of_day(key: Column) -> Column:
    """Return the run key for the start of the same day, which identifies daily partitions."""
    return concat(key.substr(1, 8), lit("00"))


def parse_hour_key(key: Column, *, strict: bool = False) -> Column:
    """Parse a run key into the start of its hour, without trimming or date rollover.

    An invalid key returns null, or fails the job if ``strict``. A null key always returns null.
    """
    fields = [
        key.substr(pos, width).cast("int")
        for pos, width in ((1, 4), (5, 2), (7, 2), (9, 2))
    ]
    hour_start = when(
        key.rlike(rf"\A{_KEY_PATTERN}\z"),
        try_make_timestamp_ntz(*fields, lit(0), lit(0)),
    )
    if not strict:
        return hour_start
    invalid_key_error = raise_error(
        format_string("run key '%s' is not a real hour", key)
    )
    return when(key.isNotNull(), coalesce(hour_start, invalid_key_error))


def interval_start(timestamp: Column, minutes: int) -> Column:
    """Floor a timestamp to the start of its interval, with intervals aligned to midnight."""
    if minutes <= 0 or _MINUTES_PER_DAY % minutes:
        raise ValueError(f"intervals of {minutes} minutes do not divide a day")
    minute_of_day = F.hour(timestamp) * 60 + minute(timestamp)
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return timestamp_add("MINUTE", minute_of_day - minute_of_day % minutes, midnight)


def hour_folder(table: Column, key: Column) -> Column:
    """Build a table's partition path for a run key, relative to the landing root."""
    return concat(table, lit(f"/{HOUR}="), key)
