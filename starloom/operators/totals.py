"""Grouped totals over wide rows.

A grouping key is a column or a struct field path; ``dim_1.code1`` becomes ``dim_1_code1``. Codes
are compared exactly and nulls form their own group. Totals sum the fact metrics, ignoring nulls.
Every operator aggregates map-side, so a group of any size shuffles one row per task. The input
may come from a stored wide table, ``star_join`` or ``weighted_join``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    explode,
    grouping_id,
    lag,
    lit,
    row_number,
    try_divide,
    when,
)

from starloom.functions.columns import metric_columns, weighted_count, weighted_sum
from starloom.functions.hours import HOUR, parse_hour_key

ROW_COUNT = "row_count"

# Round totals before ranking so that floating-point error does not affect the order.
_RANKING_DECIMALS = 4


def key_name(path: str) -> str:
    """Return the output column name for a grouping key."""
    return path.replace(".", "_")


def total_name(metric: str) -> str:
    """Return the output column name for a metric's total."""
    return f"total_{key_name(metric)}"


def _build_key_columns(paths: Sequence[str]) -> list[Column]:
    return [col(path).alias(key_name(path)) for path in paths]


def _build_measure_columns(
    wide_df: DataFrame, metrics: Sequence[str], count: bool
) -> list[Column]:
    sums = [
        weighted_sum(wide_df, col(metric)).alias(total_name(metric))
        for metric in metrics
    ]
    return [weighted_count(wide_df).alias(ROW_COUNT), *sums] if count else sums


def _build_sum_columns(partial_df: DataFrame, keys: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in partial_df.columns if name not in keys]


def totals(
    wide_df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str] | None = None,
    *,
    count: bool = False,
) -> DataFrame:
    """Return ``total_<metric>`` columns per group, preceded by ``row_count`` if ``count`` is set.

    By default every ``metric_<n>`` column is summed, so new metrics need no code changes.
    """
    measures = _build_measure_columns(
        wide_df, metric_columns(wide_df) if metrics is None else metrics, count
    )
    if not measures:
        raise ValueError(
            "there is nothing to total: name a metric or ask for the row count"
        )
    return wide_df.groupBy(*_build_key_columns(keys)).agg(*measures)


def counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` of each group."""
    return totals(df, keys, metrics=[], count=True)


def aggregate_grouping_sets(
    wide_df: DataFrame, groupings: Mapping[str, Sequence[str]], metrics: Sequence[str]
) -> DataFrame:
    """Compute counts and totals for several named grouping sets in a single pass.

    The ``grouping`` column identifies each row's grouping set; keys outside that set are null.
    """
    paths = list(dict.fromkeys(path for keys in groupings.values() for path in keys))
    exploded_df = wide_df.withColumn("grouping", explode(lit(list(groupings))))

    def build_key(path: str) -> Column:
        grouping_names = [name for name, keys in groupings.items() if path in keys]
        return when(col("grouping").isin(grouping_names), col(path)).alias(
            key_name(path)
        )

    return exploded_df.groupBy("grouping", *map(build_key, paths)).agg(
        *_build_measure_columns(wide_df, metrics, count=True)
    )


def combine_totals(partial_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial aggregates by summing every non-key column."""
    return partial_df.groupBy(*keys).agg(*_build_sum_columns(partial_df, keys))


def compute_cube_totals(wide_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute counts and totals for every subset of the keys.

    ``level`` is a bitmask of the omitted keys, with the first key as the most significant bit.
    The cube runs on pre-aggregated totals to avoid replicating the wide rows for each subset.
    """
    key_names = [key_name(key) for key in keys]
    base_df = totals(wide_df, keys, count=True)
    level = grouping_id().cast("int").alias("level")
    return (
        base_df.cube(*key_names)
        .agg(level, *_build_sum_columns(base_df, key_names))
        .select("level", *base_df.columns)
    )


def compute_top_n_totals(
    wide_df: DataFrame, group_key: str, item_key: str, metric: str, how_many: int
) -> DataFrame:
    """Return the top ``how_many`` items by total in each group, with their rank in ``position``.

    Ties are broken by ascending ``item_key``. Spark applies the limit in each task before the
    shuffle, so a high-cardinality group is never sent to a single task in full.
    """
    total_column = total_name(metric)
    rank_window = Window.partitionBy(key_name(group_key)).orderBy(
        F.round(total_column, _RANKING_DECIMALS).desc(),
        asc_nulls_last(key_name(item_key)),
    )
    return (
        totals(wide_df, [group_key, item_key], [metric], count=True)
        .filter(col(total_column).isNotNull())
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= how_many)
        .select(
            key_name(group_key), "position", key_name(item_key), ROW_COUNT, total_column
        )
    )


def compute_totals_trend(wide_df: DataFrame, key: str, metric: str) -> DataFrame:
    """Compute each group's hourly total, previous total, running total and share of the hour.

    Each window partition holds one row per hour. An hour can have any number of groups, so its
    grand total is aggregated separately and joined back instead of using a second window.
    """
    total_column = total_name(metric)
    hourly_df = totals(wide_df, [HOUR, key], [metric])
    grand_totals_df = hourly_df.groupBy(HOUR).agg(
        F.sum(total_column).alias("hour_total")
    )
    group_window = Window.partitionBy(key_name(key)).orderBy(HOUR)
    return hourly_df.join(broadcast(grand_totals_df), HOUR).select(
        *hourly_df.columns,
        lag(HOUR).over(group_window).alias("previous_hour"),
        lag(total_column).over(group_window).alias("previous_total"),
        F.sum(total_column).over(group_window).alias("running_total"),
        try_divide(total_column, "hour_total").alias("hour_share"),
    )


def compute_daily_totals(wide_df: DataFrame) -> DataFrame:
    """Compute counts, totals and the number of non-empty hours per ``run_date``."""
    hourly_df = totals(wide_df, [HOUR], count=True)
    run_date = parse_hour_key(col(HOUR)).cast("date").alias("run_date")
    return hourly_df.groupBy(run_date).agg(
        F.count("*").alias("run_count"), *_build_sum_columns(hourly_df, [HOUR])
    )
