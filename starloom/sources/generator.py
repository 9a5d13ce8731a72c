"""Reproducible synthetic tables of any size, for testing a deployment before real data arrives."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.functions.columns import CODE_LENGTH, METRIC_RANGE
from starloom.functions.draws import random_code, random_key, random_metric

# (min, max) rows per task. Fewer rows than the minimum do not justify the task overhead; the
# maximum produces files of roughly 150 MB for a typical fact table.
_ROWS_PER_TASK = (25_000, 2_000_000)


@dataclass(frozen=True)
class TableShape:
    """The number of rows, foreign keys, codes and metrics to generate, and their value ranges.

    ``key_ranges`` overrides the range of individual keys, such as ``{"id_1": (1, 50_000)}``, so
    that facts can reference dimensions of different sizes.
    """

    rows: int = 10
    keys: int = 0
    codes: int = 2
    metrics: int = 3
    key_range: tuple[int, int] = (1, 10)
    code_length: int = CODE_LENGTH
    metric_range: tuple[float, float] = METRIC_RANGE
    key_ranges: Mapping[str, tuple[int, int]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for name in ("rows", "keys", "codes", "metrics", "code_length"):
            count = getattr(self, name)
            if not isinstance(count, int) or count < 0:
                raise ValueError(
                    f"{name} must be a whole number from 0 up, not {count!r}"
                )
        if unknown_keys := self.key_ranges.keys() - _build_column_names(
            "id_", self.keys
        ):
            raise ValueError(
                f"key_ranges names keys that are not generated: {sorted(unknown_keys)}"
            )


def _build_column_names(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{i}" for i in range(1, count + 1)]


def generate_table(
    spark: SparkSession, shape: TableShape = TableShape(), seed: int | str = 0
) -> DataFrame:
    """Generate a table with a 1-based ``id``, then ``id_<n>``, ``code<n>`` and ``metric_<n>``.

    Each task generates its own range of ids, without a shuffle. Values depend only on the seed,
    the column and the id, so the same seed produces the same rows on any cluster.
    """
    min_rows, max_rows = _ROWS_PER_TASK
    parallelism = min(spark.sparkContext.defaultParallelism, shape.rows // min_rows)
    num_partitions = max(1, parallelism, math.ceil(shape.rows / max_rows))
    row_id, columns = col("id"), {}
    for name in _build_column_names("id_", shape.keys):
        bounds = shape.key_ranges.get(name, shape.key_range)
        columns[name] = random_key(row_id, f"{seed}/{name}", *bounds)
    for name in _build_column_names("code", shape.codes):
        columns[name] = random_code(row_id, f"{seed}/{name}", shape.code_length)
    for name in _build_column_names("metric_", shape.metrics):
        columns[name] = random_metric(row_id, f"{seed}/{name}", *shape.metric_range)
    return spark.range(1, shape.rows + 1, numPartitions=num_partitions).withColumns(
        columns
    )
