"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(
    dfs_by_label: Mapping[str | int, DataFrame], label_column: str
) -> DataFrame:
    """Union DataFrames by column name, prepending ``label_column`` to identify each row's source."""
    return union_all(
        df.select(lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )
