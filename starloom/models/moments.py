"""Compute counts, means and covariances of a few metrics in a single aggregation.

They are derived from raw sums of products. Spark's ``covar_pop`` buffers four values per column
pair, which quickly exceeds code generation limits, and it does not support weights. Raw sums
lose precision only if a column's mean is thousands of times its standard deviation; centre such
a column first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col

from starloom.functions.columns import weighted_count, weighted_sum


def moment_aggregates(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return the aggregates that ``Moments.from_row`` reads. ``columns`` must not contain nulls."""
    values = [col(name).cast("double") for name in columns]
    products = (x * y for x, y in combinations_with_replacement(values, 2))
    return [
        weighted_count(df).alias("size"),
        array(*(weighted_sum(df, value) for value in values)).alias("sums"),
        array(*(weighted_sum(df, product) for product in products)).alias("products"),
    ]


@dataclass(frozen=True)
class Moments:
    """Row count, mean vector and population covariance matrix."""

    size: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def from_row(cls, row: Row) -> Moments:
        """Build the moments from a row of ``moment_aggregates`` results."""
        size = max(row["size"], 1)
        mean = np.array(row["sums"], dtype=float) / size
        upper = np.zeros((len(mean), len(mean)))
        upper[np.triu_indices(len(mean))] = (
            np.array(row["products"], dtype=float) / size
        )
        return cls(
            row["size"], mean, upper + np.triu(upper, 1).T - np.outer(mean, mean)
        )
