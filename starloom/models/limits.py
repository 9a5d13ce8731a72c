"""Compute outlier limits for metrics by iterative sigma clipping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    stddev_pop,
    struct,
    when,
)

from starloom.functions.columns import any_of, finite_or_null
from starloom.operators.skew import join_on_hot_key
from starloom.sources.folders import staged

# Tolerance that prevents floating-point error from flagging identical values as outliers.
_SLACK = 1e-6

_GROUP, _PENDING = "_group", "_pending"


class _ClippingColumns:
    """Column expressions for one metric in the per-group clipping state table."""

    def __init__(self, metric: str, deviations: float):
        self.metric = metric
        self.total, self.kept, self.mean, stddev, min_value, max_value = (
            col(f"{metric}_{stat}")
            for stat in ("total", "kept", "mean", "deviation", "least", "greatest")
        )
        self.lower_limit = self.mean - stddev * deviations
        self.upper_limit = self.mean + stddev * deviations
        self.low = greatest(min_value, self.lower_limit - _SLACK)
        self.high = least(max_value, self.upper_limit + _SLACK)
        self.has_outliers = (self.low > min_value) | (self.high < max_value)

    def interval(self) -> Column:
        """Return a struct with the clipping bounds and total count needed by the next pass."""
        fields = (
            self.low.alias("low"),
            self.high.alias("high"),
            self.total.alias("total"),
        )
        return struct(*fields).alias(f"{self.metric}_interval")

    def survivor(self) -> Column:
        """Return the row's value if it is within its group's ``interval``, otherwise null."""
        value = col(self.metric)
        interval = col(f"{self.metric}_interval")
        return when(value.between(interval["low"], interval["high"]), value)

    def summary(self, *, first: bool) -> list[Column]:
        """Return the aggregates that compute the clipping state from the remaining values."""
        total = count(self.metric) if first else F.max(f"{self.metric}_interval.total")
        stats = {
            "total": total,
            "kept": count(self.metric),
            "mean": avg(self.metric),
            "deviation": stddev_pop(self.metric),
            "least": F.min(self.metric),
            "greatest": F.max(self.metric),
        }
        return [
            aggregate.alias(f"{self.metric}_{stat}")
            for stat, aggregate in stats.items()
        ]

    def report(self) -> Column:
        """Return the metric's output row as a struct."""
        return struct(
            lit(self.metric).alias("metric"),
            self.kept.alias("kept_count"),
            (self.total - self.kept).alias("removed_count"),
            self.mean.alias("mean_value"),
            self.lower_limit.alias("lower_limit"),
            self.upper_limit.alias("upper_limit"),
        )


def compute_sigma_clipped_limits(
    facts: DataFrame,
    key: str,
    metrics: Sequence[str],
    deviations: float = 3.0,
    max_passes: int = 10,
) -> DataFrame:
    """Compute the sigma-clipped mean and limits of the finite values per group and metric.

    Each pass permanently removes values more than ``deviations`` population standard deviations
    from the mean. Iteration stops when a pass would remove nothing, or after ``max_passes``.

    The remaining values always lie in one interval, so a group's state is a single row and
    the values themselves are never rewritten. That row also shows whether the group has
    converged, in which case later passes skip it. The staged state is broadcast if it is small
    enough; otherwise hot keys are split.
    """
    states = [_ClippingColumns(metric, deviations) for metric in metrics]
    has_outliers = coalesce(any_of(state.has_outliers for state in states), lit(False))
    intervals = [state.interval() for state in states]
    inlier_cols = {state.metric: state.survivor() for state in states}
    initial_aggs = [column for state in states for column in state.summary(first=True)]
    update_aggs = [column for state in states for column in state.summary(first=False)]

    finite_metrics = (finite_or_null(col(metric)).alias(metric) for metric in metrics)
    # Wrap the key in a struct to make a plain equi-join null-safe.
    join_key = struct(col(key).alias("key"))
    values = facts.select(key, join_key.alias(_GROUP), *finite_metrics)
    hot_keys = {}
    group_stats = staged(values.groupBy(key).agg(*initial_aggs))
    converged = group_stats.limit(0)
    for _ in range(max_passes):
        pending = group_stats.filter(has_outliers).select(
            join_key.alias(_PENDING), *intervals
        )
        if pending.isEmpty():
            break
        converged = converged.unionByName(group_stats.filter(~has_outliers))
        joined = join_on_hot_key(values, pending, {_GROUP: _PENDING}, found=hot_keys)
        group_stats = staged(
            joined.withColumns(inlier_cols).groupBy(key).agg(*update_aggs)
        )
    reports = inline(array(*(state.report() for state in states)))
    had_values = col("kept_count") + col("removed_count") > 0
    return converged.unionByName(group_stats).select(key, reports).filter(had_values)
