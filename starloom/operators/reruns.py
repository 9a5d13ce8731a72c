"""Operators for reruns, which replace whole hours of data. A higher ``rerun_id`` is more recent."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, when

from starloom.functions.columns import WEIGHT, quoted
from starloom.functions.hours import HOUR, is_hour_in
from starloom.operators.frames import union_with_label, union_all
from starloom.operators.snapshots import filter_by_hours, hours_in, build_hour_lookup
from starloom.operators.star import Dimension, weighted_join
from starloom.operators.totals import key_name

RERUN_ID_COLUMN = "rerun_id"

_SIDES = ("old", "new")

RerunIdsByHour = Mapping[str, int]
"""The selected ``rerun_id`` for each hour that has one."""


def get_latest_reruns(df: DataFrame) -> RerunIdsByHour:
    """Return the highest ``rerun_id`` for each hour."""
    return dict(df.groupBy(HOUR).agg(F.max(RERUN_ID_COLUMN)).collect())


def get_latest_completed_reruns(log_df: DataFrame) -> RerunIdsByHour:
    """Return the latest completed rerun for each hour in a rerun log, ignoring failed reruns."""
    return get_latest_reruns(log_df.filter(col("completed")))


def select_last_rerun(rerun_ids: RerunIdsByHour) -> RerunIdsByHour:
    """Keep only the most recent rerun and, if it covers several hours, only its latest hour."""
    return dict(sorted(rerun_ids.items(), key=lambda entry: entry[::-1])[-1:])


def with_rerun_id(df: DataFrame, rerun_ids: RerunIdsByHour) -> DataFrame:
    """Add the selected ``rerun_id`` for each row's hour, or null if the hour has none."""
    return df.join(_build_rerun_lookup(df, rerun_ids), HOUR, "left")


def filter_rerun_rows(reruns_df: DataFrame, rerun_ids: RerunIdsByHour) -> DataFrame:
    """Return the rows that belong to each hour's selected rerun."""
    candidates_df = filter_by_hours(reruns_df, rerun_ids).filter(
        col(RERUN_ID_COLUMN).isin(list(rerun_ids.values()))
    )
    selected_df = candidates_df.join(
        _build_rerun_lookup(reruns_df, rerun_ids), [HOUR, RERUN_ID_COLUMN], "left_semi"
    )
    return selected_df.select(*map(quoted, reruns_df.columns))


def _build_rerun_lookup(df: DataFrame, rerun_ids: RerunIdsByHour) -> DataFrame:
    values_by_hour = {hour: [rerun_id] for hour, rerun_id in rerun_ids.items()}
    return build_hour_lookup(df.sparkSession, values_by_hour, rerun_id="int64")


def overwrite_hours(df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Overwrite the hours of ``df`` that appear in ``updates_df``, matching columns by name."""
    return union_all([df.filter(~is_hour_in(hours_in(updates_df))), updates_df])


def _union_old_and_new(
    original_df: DataFrame, reruns_df: DataFrame, rerun_ids: RerunIdsByHour
) -> DataFrame:
    """Union both versions of the rerun hours, labeled ``old`` or ``new`` in ``_side``."""
    dfs_by_side = {
        "old": filter_by_hours(original_df, rerun_ids),
        "new": filter_rerun_rows(reruns_df, rerun_ids).drop(RERUN_ID_COLUMN),
    }
    return union_with_label(dfs_by_side, "_side")


def diff_rerun_rows(
    original_df: DataFrame, reruns_df: DataFrame, rerun_ids: RerunIdsByHour
) -> DataFrame:
    """Return the ids ``added``, ``removed`` or ``changed`` by each hour's selected rerun.

    An id is unchanged if both sides have the same rows for it, including duplicates. Occurrences
    are counted per distinct row, which avoids collecting an id's rows into a list.
    """
    combined_df = _union_old_and_new(original_df, reruns_df, rerun_ids)
    old_count = col("old_rows")
    new_count = col("new_rows")
    diff_df = (
        combined_df.groupBy(*map(quoted, combined_df.drop("_side").columns))
        .agg(*(count_if(col("_side") == side).alias(f"{side}_rows") for side in _SIDES))
        .groupBy(HOUR, "id")
        .agg(
            F.sum(old_count).alias("old_rows"),
            F.sum(new_count).alias("new_rows"),
            bool_or(old_count != new_count).alias("differs"),
        )
        .filter(col("differs"))
    )
    change = (
        when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .otherwise("changed")
    )
    return with_rerun_id(diff_df, rerun_ids).select(
        HOUR, "id", RERUN_ID_COLUMN, change.alias("change"), old_count, new_count
    )


def diff_rerun_totals(
    original_df: DataFrame,
    reruns_df: DataFrame,
    rerun_ids: RerunIdsByHour,
    dimensions: Sequence[Dimension],
    key: str,
    metric: str,
) -> DataFrame:
    """Compare joined row counts and totals before and after the selected rerun, per hour and group.

    A side with no rows or values counts as 0. Both sides share a single join, which reads only
    the hours that were rerun.
    """
    wide_df = weighted_join(
        _union_old_and_new(original_df, reruns_df, rerun_ids),
        dimensions,
        [key],
        sorted(rerun_ids),
    )

    def sum_for_side(side: str, amount: Column, suffix: str) -> Column:
        total = F.sum(when(col("_side") == side, amount * col(WEIGHT)))
        return coalesce(total, lit(0)).alias(f"{side}_{suffix}")

    totals_df = wide_df.groupBy(HOUR, col(key).alias(key_name(key))).agg(
        *(sum_for_side(side, lit(1), "rows") for side in _SIDES),
        *(sum_for_side(side, col(metric), "total") for side in _SIDES),
    )
    return with_rerun_id(totals_df, rerun_ids).select(
        HOUR, RERUN_ID_COLUMN, *totals_df.drop(HOUR).columns
    )
