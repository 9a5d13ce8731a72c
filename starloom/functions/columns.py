"""Helpers for a source table's column groups: ``id_<n>``, ``code<n>`` and ``metric_<n>``."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

# Source data contract: the number of letters per code and the valid range of a metric.
CODE_LENGTH = 10
METRIC_RANGE = (1.0, 100.0)

WEIGHT = "_weight"
"""Name of the column holding how many identical rows a row represents (1 if absent)."""


def _columns_with_prefix(df: DataFrame, prefix: str) -> list[str]:
    names = [
        name
        for name in df.columns
        if re.fullmatch(f"{prefix}[0-9]+", name, re.IGNORECASE)
    ]
    return sorted(names, key=lambda name: int(name[len(prefix) :]))


def key_columns(df: DataFrame) -> list[str]:
    """Return the foreign key columns in numeric order."""
    return _columns_with_prefix(df, "id_")


def code_columns(df: DataFrame) -> list[str]:
    """Return the code columns in numeric order."""
    return _columns_with_prefix(df, "code")


def metric_columns(df: DataFrame) -> list[str]:
    """Return the top-level metric columns in numeric order, excluding those nested in structs."""
    return _columns_with_prefix(df, "metric_")


def weighted_count(df: DataFrame) -> Column:
    """Return a row count aggregate, weighted by ``WEIGHT`` if ``df`` has that column."""
    return coalesce(F.sum(WEIGHT), lit(0)) if WEIGHT in df.columns else count("*")


def weighted_sum(df: DataFrame, value: Column) -> Column:
    """Return an aggregate summing ``value``, weighted by ``WEIGHT`` if ``df`` has that column."""
    return F.sum(value * col(WEIGHT) if WEIGHT in df.columns else value)


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. The result is false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. The result is true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def all_in_range(
    columns: Iterable[str], bounds: tuple[float, float] = METRIC_RANGE
) -> Column:
    """Check whether all the given columns are within ``bounds`` (inclusive)."""
    return all_of(col(name).between(*bounds) for name in columns)


def nulls_last_sort_fields(columns: Iterable[str]) -> list[Column]:
    """Return struct fields that sort rows by the given columns, with nulls last.

    ``min`` over such a struct selects one complete row per group. Unlike a ranking window, it
    is partially aggregated before the shuffle, so it is safe for groups of any size.
    """
    return [
        field
        for position, name in enumerate(columns)
        for field in (
            isnull(quoted(name)).alias(f"_null_{position}"),
            col(quoted(name)),
        )
    ]
