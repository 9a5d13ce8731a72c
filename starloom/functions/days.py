"""Day-of-week expressions and labels for routing rows to a day's activity."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import concat, get, initcap, lit, translate, weekday, when

# English day names, in the order of Spark's ``weekday``.
DAY_NAMES = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
WEEKEND = ("saturday", "sunday")


def day_name(timestamp: Column) -> Column:
    """Return the full English day name of a date or timestamp, in lowercase."""
    return get(lit(list(DAY_NAMES)), weekday(timestamp))


def is_day_in(timestamp: Column, days: Iterable[str]) -> Column:
    """Check whether a date or timestamp falls on one of ``days``. Null input returns null."""
    target_days = {day.lower() for day in days}
    if invalid_days := target_days.difference(DAY_NAMES):
        raise ValueError(f"not days of the week: {sorted(invalid_days)}")
    return get(lit([name in target_days for name in DAY_NAMES]), weekday(timestamp))


def day_type(is_weekday: Column) -> Column:
    """Map true to ``weekday`` and false to ``weekend``, preserving nulls."""
    return when(is_weekday, "weekday").when(~is_weekday, "weekend")


def branch(timestamp: Column, weekend_days: Iterable[str] = WEEKEND) -> Column:
    """Label a date or timestamp ``weekend`` if it falls on ``weekend_days``, else ``weekday``."""
    return day_type(~is_day_in(timestamp, weekend_days))


def route_label(is_weekday: Column, activity: Column) -> Column:
    """Build an activity's routing label, such as ``weekend_activities.map_drawing``."""
    return concat(
        day_type(is_weekday), lit("_activities."), translate(activity, " ", "_")
    )


def activity_message(day: Column, is_weekday: Column, activity: Column) -> Column:
    """Format the message for a weekday's activity, or return null on weekends."""
    message = concat(
        lit("It's "), initcap(day), lit(" and I'm busy with "), activity, lit(".")
    )
    return when(is_weekday, message)
