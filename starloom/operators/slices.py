"""Star joins over long time ranges, run in slices of a few hours. Slicing does not affect results.

A dimension's history exceeds the broadcast threshold long before a single snapshot does. Joining
the full history shuffles increasingly wide fact rows once per dimension. A slice needs only its
own snapshots, and is shuffled only for those that still exceed the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from starloom.execution import MAX_CONCURRENT_JOINS, run_concurrently
from starloom.functions.hours import HOUR
from starloom.operators.sizing import get_broadcast_threshold, expected_bytes
from starloom.operators.snapshots import filter_by_hours, hours_in
from starloom.operators.star import Dimension, resolve_latest_snapshots
from starloom.sources.folders import staged, staging

# Files not partitioned by hour are rescanned per slice, so cap the count and use longer slices.
_MAX_SLICES = 24

# Dimension rows rarely change, so a history may compress far better than a single snapshot.
_MIN_ROW_BYTES = 8


class Slice(NamedTuple):
    """The facts and dimensions needed to join the given ``hours``, or all hours if ``None``."""

    facts: DataFrame
    dimensions: Sequence[Dimension]
    hours: Sequence[str] | None = None


def split_into_slices(star: Slice) -> list[Slice]:
    """Split ``star`` into slices that cover each hour exactly once. Small inputs are not split."""
    spark = star.facts.sparkSession
    threshold = get_broadcast_threshold(spark)
    large_dimensions = [
        dim for dim in star.dimensions if 0 < threshold < expected_bytes(dim.rows)
    ]
    if (
        not large_dimensions
        or expected_bytes(star.facts) <= threshold
        or not (hours := _get_slice_hours(star))
    ):
        return [star]
    resolved = run_concurrently(
        spark, lambda dim: _resolve_snapshots(dim, hours), large_dimensions
    )
    snapshots_by_alias = {
        dim.alias: snapshots for dim, snapshots in zip(large_dimensions, resolved)
    }

    def prune_dimension(dimension: Dimension, slice_hours: Sequence[str]) -> Dimension:
        if (snapshots := snapshots_by_alias.get(dimension.alias)) is None:
            return dimension
        snapshot_sizes = dict(
            snapshots[hour] for hour in slice_hours if hour in snapshots
        )
        pruned_df = filter_by_hours(dimension.rows, snapshot_sizes)
        return replace(
            dimension,
            rows=pruned_df,
            broadcast=sum(snapshot_sizes.values()) <= threshold,
        )

    can_broadcast_all = all(
        prune_dimension(dim, hours).broadcast for dim in large_dimensions
    )
    slice_length = (
        len(hours) if can_broadcast_all else math.ceil(len(hours) / _MAX_SLICES)
    )
    return [
        Slice(
            filter_by_hours(star.facts, slice_hours),
            [prune_dimension(dim, slice_hours) for dim in star.dimensions],
            slice_hours,
        )
        for slice_hours in (
            hours[start : start + slice_length]
            for start in range(0, len(hours), slice_length)
        )
    ]


def _get_slice_hours(star: Slice) -> list[str]:
    """Return the hours to slice by, or an empty list if the facts have an invalid run key."""
    if star.hours is not None:
        return sorted(set(star.hours))
    try:
        return hours_in(star.facts)
    except (TypeError, ValueError):
        return []


def _resolve_snapshots(
    dimension: Dimension, hours: Sequence[str]
) -> dict[str, tuple[str, float]]:
    """Map each hour that has a snapshot to that snapshot's hour and estimated size in bytes."""
    history_df, snapshot_hours = dimension.rows, {hour: [hour] for hour in hours}
    if dimension.earlier_snapshot:
        snapshot_hours = resolve_latest_snapshots(hours_in(history_df), hours)
    pruned_df = filter_by_hours(
        history_df,
        sorted({snapshot_hour for (snapshot_hour,) in snapshot_hours.values()}),
    )
    scan_df = min(history_df, pruned_df, key=expected_bytes)
    counts = dict(scan_df.groupBy(HOUR).count().collect())
    row_bytes = max(
        expected_bytes(scan_df) / max(sum(counts.values()), 1), _MIN_ROW_BYTES
    )
    return {
        hour: (snapshot_hour, counts.get(snapshot_hour, 0) * row_bytes)
        for hour, (snapshot_hour,) in snapshot_hours.items()
    }


def compute_in_slices(
    compute: Callable[[Slice], DataFrame],
    star: Slice,
    materialize: Callable[[DataFrame], DataFrame] = staged,
) -> DataFrame:
    """Evaluate ``compute(star)`` in slices. ``compute`` must process each hour independently.

    If most slices avoid a shuffle, they are computed eagerly, a few at a time, and stored by
    ``materialize``. A single plan would hold the broadcasts for the entire history at once.
    """
    slices = split_into_slices(star)
    if len(slices) == 1:
        return compute(slices[0])
    num_broadcast_slices = sum(
        any(dim.broadcast for dim in star_slice.dimensions) for star_slice in slices
    )
    if 2 * num_broadcast_slices <= len(slices):
        return compute(star)
    spark = star.facts.sparkSession
    results = run_concurrently(
        spark,
        lambda star_slice: materialize(compute(star_slice)),
        slices,
        MAX_CONCURRENT_JOINS,
    )
    return reduce(lambda acc, df: acc.union(df), results)


@contextmanager
def staging_in_slices(
    compute: Callable[[Slice], DataFrame], star: Slice
) -> Iterator[DataFrame]:
    """Yield the result of ``compute_in_slices`` and clean up any staged data on exit."""
    with ExitStack() as stack:
        yield compute_in_slices(
            compute, star, lambda df: stack.enter_context(staging(df))
        )
