"""Derive a dimension's change history from its full hourly snapshots.

Snapshots are ordered by hour and treated as consecutive regardless of gaps. Comparisons are
null-safe, and strings must match exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lag,
    lit,
    max_by,
    stack,
    struct,
    when,
)

from starloom.functions.columns import nulls_last_sort_fields, quoted
from starloom.functions.hours import HOUR
from starloom.operators.frames import union_all
from starloom.operators.snapshots import hours_in, build_hour_lookup


def _get_adjacent_hours(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's hour with its ``previous_hour`` and ``next_hour``."""
    hours = hours_in(snapshots)
    adjacent = dict(zip(hours, zip([None, *hours], [*hours[1:], None])))
    return build_hour_lookup(
        snapshots.sparkSession, adjacent, previous_hour="string", next_hour="string"
    )


def diff_snapshots(snapshots: DataFrame, key: str = "id") -> DataFrame:
    """Return the members ``added``, ``removed`` or ``changed`` in each snapshot.

    A member's state is its set of distinct rows, so exact duplicates are ignored. Every row is
    emitted twice: as the current state for its own snapshot and as the previous state for the
    next. This needs a single scan and avoids a self-join.
    """
    attributes = [quoted(name) for name in snapshots.columns if name not in (HOUR, key)]
    as_current = [col(HOUR), col("previous_hour"), lit(True)]
    as_previous = [col("next_hour"), col(HOUR), lit(False)]
    stacked = stack(lit(2), *as_current, *as_previous).alias(
        HOUR, "previous_hour", "_is_now"
    )
    in_current = col("_now")
    in_previous = col("_before")
    change_type = (
        when(~in_previous, "added").when(~in_current, "removed").otherwise("changed")
    )
    return (
        snapshots.join(_get_adjacent_hours(snapshots), HOUR)
        .select(key, *attributes, stacked)
        .dropna(subset=[HOUR, "previous_hour"])
        .groupBy(HOUR, key, "previous_hour", *attributes)
        .agg(
            bool_or("_is_now").alias("_now"), bool_or(~col("_is_now")).alias("_before")
        )
        .groupBy(HOUR, key, "previous_hour")
        .agg(
            bool_or(in_current).alias("_now"),
            bool_or(in_previous).alias("_before"),
            bool_or(in_current != in_previous).alias("_differs"),
        )
        .filter(col("_differs"))
        .select(HOUR, key, "previous_hour", change_type.alias("change"))
    )


def build_scd2_history(
    snapshots: DataFrame, tracked_cols: Sequence[str], key: str = "id"
) -> DataFrame:
    """Build SCD Type 2 history with one row per version of a member's ``tracked_cols``.

    ``valid_from`` is the first snapshot of a version and ``valid_to`` the first one after it,
    or null. A version also ends when the member is missing from a snapshot. Each snapshot is
    first deduplicated by key, keeping the row that sorts first, so a member's window holds at
    most one row per hour.
    """
    window = Window.partitionBy(key).orderBy(HOUR)
    state = col("_state")
    is_same_version = (lag(HOUR).over(window) == col("previous_hour")) & (
        lag(state).over(window) == state
    )
    return (
        snapshots.groupBy(key, HOUR)
        .agg(F.min(struct(*nulls_last_sort_fields(tracked_cols))).alias("_state"))
        .join(_get_adjacent_hours(snapshots), HOUR)
        .withColumn("_starts", ~coalesce(is_same_version, lit(False)))
        .withColumn("version", count_if("_starts").over(window).cast("int"))
        .groupBy(key, "version", *(state[name].alias(name) for name in tracked_cols))
        .agg(
            F.min(HOUR).alias("valid_from"), max_by("next_hour", HOUR).alias("valid_to")
        )
    )


def upsert_latest_members(
    snapshots: DataFrame, existing: DataFrame | None = None, key: str = "id"
) -> DataFrame:
    """Return the latest row for every member ever seen, with ``first_seen`` and ``last_seen``.

    ``existing`` is a previous result to upsert the snapshots into. Members missing from the latest
    hour are retained with ``is_active`` false. Ties within a member's last hour are broken by
    keeping the row that sorts first, so the upsert is idempotent and order-independent.
    """
    members = snapshots.withColumn("first_seen", col(HOUR)).withColumnRenamed(
        HOUR, "last_seen"
    )
    if existing is not None:
        members = union_all([existing.drop("is_active"), members])
    attributes = [
        name for name in members.columns if name not in (key, "first_seen", "last_seen")
    ]
    last_seen_desc = (-col("last_seen").cast("bigint")).alias("_age")
    latest_hour = members.agg(F.max("last_seen")).scalar()
    return (
        members.groupBy(key)
        .agg(
            F.min(struct(last_seen_desc, *nulls_last_sort_fields(attributes))).alias(
                "_row"
            ),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .select(
            key,
            *(col("_row")[name].alias(name) for name in attributes),
            "first_seen",
            "last_seen",
            (col("last_seen") == latest_hour).alias("is_active"),
        )
    )
