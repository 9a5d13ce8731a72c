"""Routing of rows to activities using a day-of-week lookup table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from starloom.functions.days import (
    DAY_NAMES,
    activity_message,
    branch,
    day_name,
    day_type,
    route_label,
)


def with_route(df: DataFrame, timestamp: Column, day_lookup_df: DataFrame) -> DataFrame:
    """Add ``day_name``, ``is_weekday``, ``activity``, ``route`` and ``message`` for a timestamp.

    ``day_lookup_df`` has one row per ``day_name``. Only valid day names can match, so at most
    seven rows are broadcast, and labels are computed on those instead of on every input row. A
    null timestamp or a day missing from the lookup yields nulls. ``df`` may be a stream.
    """
    name = col("day_name")
    is_weekday = col("is_weekday")
    activity = col("activity")
    routes_df = day_lookup_df.filter(name.isin(*DAY_NAMES)).select(
        name,
        is_weekday,
        activity,
        route_label(is_weekday, activity).alias("route"),
        activity_message(name, is_weekday, activity).alias("message"),
    )
    return df.withColumn("day_name", day_name(timestamp)).join(
        broadcast(routes_df), "day_name", "left"
    )


def route_runs(runs_df: DataFrame, day_lookup_df: DataFrame) -> DataFrame:
    """Assign each run a ``branch`` from its ``logical_date`` and a route from its ``start_date``.

    A run that starts late can be routed to the other branch, in which case ``on_branch`` is false.
    """
    routed_df = with_route(runs_df, col("start_date"), day_lookup_df)
    branched_df = routed_df.withColumn("branch", branch(col("logical_date")))
    return branched_df.withColumn(
        "on_branch", col("branch") == day_type(col("is_weekday"))
    )
