"""Linear score and distance expressions for assigning rows to classes or clusters."""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_position, expr

from starloom.functions.columns import quoted


def argmax_linear_score(
    columns: Sequence[str], weights: np.ndarray, offsets: np.ndarray
) -> Column:
    """Return the first index ``i`` that maximizes ``weights[i] @ columns + offsets[i]``."""

    def build_score_sql(row: np.ndarray, offset: float) -> str:
        terms = (
            f"{_double_literal(weight)} * {quoted(name)}"
            for weight, name in zip(row, columns)
        )
        return " + ".join([_double_literal(offset), *terms])

    scores = expr(f"array({', '.join(map(build_score_sql, weights, offsets))})")
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def squared_distances(columns: Sequence[str], centroids: np.ndarray) -> Column:
    """Return an array of squared Euclidean distances from ``columns`` to each centroid."""

    def build_distance_sql(centroid: np.ndarray) -> str:
        diffs = (
            f"({quoted(name)} - {_double_literal(coord)})"
            for name, coord in zip(columns, centroid)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return expr(f"array({', '.join(map(build_distance_sql, centroids))})")


def _double_literal(value: float) -> str:
    return f"double('{json.dumps(float(value))}')"
