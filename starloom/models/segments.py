"""Segments of similar members, by k-means from a fixed start."""

from __future__ import annotations

import warnings
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    lit,
    struct,
)

from starloom.execution import cached
from starloom.models.scores import squared_distances
from starloom.sources.folders import staged

_INIT_HISTOGRAM_BINS = 4096


def build_member_profiles(
    facts: DataFrame, key: str, metrics: Sequence[str]
) -> DataFrame:
    """One row per member with its ``fact_rows`` and the ``mean_<metric>`` of each metric."""
    means = (avg(metric).alias(f"mean_{metric}") for metric in metrics)
    return (
        facts.dropna(subset=key).groupBy(key).agg(count("*").alias("fact_rows"), *means)
    )


def segment(
    profiles: DataFrame,
    features: Sequence[str],
    segments: int,
    start_along: str,
    tolerance: float = 0.01,
    max_passes: int = 100,
) -> DataFrame:
    """The profiles with a ``segment``, from 0, chosen so that they lie near their segment's mean.

    The start is equally large groups cut along the feature ``start_along``. Every pass can only
    improve on that split, and no random choice is involved, so results repeat on any cluster;
    MLlib's k-means promises neither. Passes stop when at most ``tolerance`` of the profiles are
    nearer to another segment's mean than to their own. Each is one aggregation into at most
    ``segments ** 2`` rows. A fit that has not settled after ``max_passes`` gives a warning.
    """
    profiles = staged(profiles)
    with cached(profiles.select(*features)) as points:
        different = sorted(points.distinct().take(segments + 1))
        if len(different) <= segments:
            own = (
                _nearest_centroid(features, np.array(different))
                if different
                else lit(0)
            )
            return profiles.withColumn("segment", own)
        earlier, centres = None, _init_quantile_centroids(points, start_along, segments)
        for _ in range(max_passes):
            centres = _fill_missing_centroids(points, centres, segments)
            means, moved = _update_centroids(points, earlier, centres)
            if moved <= tolerance and len(earlier) == len(centres):
                centres = earlier
                break
            earlier, centres = (centres if len(means) == len(centres) else None), means
        else:
            warnings.warn(
                f"the segments have not settled in {max_passes} passes", stacklevel=2
            )
    return profiles.withColumn("segment", _nearest_centroid(features, centres))


def _nearest_centroid(features: Sequence[str], centres: np.ndarray) -> Column:
    distances = squared_distances(features, centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _collect_group_sums(points: DataFrame, *keys: Column) -> np.ndarray:
    """A matrix with a row per group, in key order: the keys, the count, then the feature sums."""
    grouped = points.groupBy(*keys).agg(count("*"), *map(F.sum, points.columns))
    return np.array(sorted(grouped.collect()), dtype=float)


def _compute_group_means(groups: np.ndarray, sizes_and_sums: np.ndarray) -> np.ndarray:
    totals = np.array(
        [sizes_and_sums[groups == each].sum(axis=0) for each in np.unique(groups)]
    )
    return totals[:, 1:] / totals[:, :1]


def _init_quantile_centroids(
    points: DataFrame, feature: str, groups: int
) -> np.ndarray:
    """The means of about equally large groups along one feature, from a fine histogram."""
    low, high = points.agg(F.min(feature), F.max(feature)).first()
    bins = _collect_group_sums(
        points,
        floor((col(feature) - low) / ((high - low) or 1.0) * _INIT_HISTOGRAM_BINS),
    )
    sizes = bins[:, 1]
    middle_ranks = np.cumsum(sizes) - sizes / 2
    return _compute_group_means(middle_ranks * groups // sizes.sum(), bins[:, 1:])


def _fill_missing_centroids(
    points: DataFrame, centres: np.ndarray, wanted: int
) -> np.ndarray:
    """Give each missing centre the point that is farthest from all others, while there is one."""
    while len(centres) < wanted:
        nearest = array_min(squared_distances(points.columns, centres))
        farthest = F.max(struct(nearest, *points.columns))
        distance, *point = points.agg(farthest).first()[0]
        if distance == 0:
            break
        centres = np.vstack([centres, point])
    return centres


def _update_centroids(
    points: DataFrame, earlier: np.ndarray | None, centres: np.ndarray
) -> tuple[np.ndarray, float]:
    """The means of the centres that attract points, and the share of points that changed centre."""
    before = lit(-1) if earlier is None else _nearest_centroid(points.columns, earlier)
    moves = _collect_group_sums(
        points,
        before.alias("before"),
        _nearest_centroid(points.columns, centres).alias("now"),
    )
    changed = moves[:, 0] != moves[:, 1]
    return (
        _compute_group_means(moves[:, 1], moves[:, 2:]),
        moves[changed, 2].sum() / moves[:, 2].sum(),
    )
