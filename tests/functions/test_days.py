from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from starloom.functions.days import branch, day_name, is_day_in
from starloom.operators.routing import route_runs
from tests.compare import assert_rows_equal
from tests.helpers import create_df

WEEK = [date(2024, 2, 26) + timedelta(days=offset) for offset in range(7)]


def test_day_name_and_branch_for_each_day_of_week(spark):
    days_df = create_df(spark, "day date", *((day,) for day in WEEK), (None,))
    day = col("day")
    assert_rows_equal(
        days_df.select(day_name(day), branch(day), branch(day, ["Friday"])),
        [
            ("monday", "weekday", "weekday"),
            ("tuesday", "weekday", "weekday"),
            ("wednesday", "weekday", "weekday"),
            ("thursday", "weekday", "weekday"),
            ("friday", "weekday", "weekend"),
            ("saturday", "weekend", "weekday"),
            ("sunday", "weekend", "weekday"),
            (None, None, None),
        ],
    )


def test_is_day_in_rejects_invalid_day_name(spark):
    with pytest.raises(ValueError, match="caturday"):
        is_day_in(col("day"), ["caturday"])


def test_branch_uses_logical_date_and_route_uses_start_date(spark):
    sunday, monday, tuesday = (datetime(2024, 3, day) for day in (3, 4, 5))
    lookup_df = create_df(
        spark,
        "day_name string, is_weekday boolean, activity string",
        ("sunday", False, "Map drawing"),
        ("monday", True, "café chess"),
    )
    runs_df = create_df(
        spark,
        "run_id int, logical_date timestamp_ntz, start_date timestamp_ntz",
        (1, sunday, sunday),
        (2, sunday, monday),
        (3, monday, tuesday),
        (4, None, sunday),
        (5, monday, None),
    )
    expected_message = "It's Monday and I'm busy with café chess."
    assert_rows_equal(
        route_runs(runs_df, lookup_df).select(
            "run_id", "branch", "route", "message", "on_branch"
        ),
        [
            (1, "weekend", "weekend_activities.Map_drawing", None, True),
            (2, "weekend", "weekday_activities.café_chess", expected_message, False),
            (3, "weekday", None, None, None),
            (4, None, "weekend_activities.Map_drawing", None, None),
            (5, "weekday", None, None, None),
        ],
    )
