"""Query plan optimizations based on input size. None of them affects results."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, xxhash64
from pyspark.sql.types import AtomicType

from starloom.functions.columns import quoted

_ANY_NUMBER_OF_PARTITIONS = 2**31 - 1

# The minimum input size that justifies a shuffle, and the typical Parquet row group size.
_WORTH_SPREADING_BYTES = 2**20
_ROW_GROUP_BYTES = 128 * 2**20

# Planner estimates are based on file sizes, but rows are much larger in memory than in Parquet.
_GROWTH_IN_MEMORY = 10

_PORTION_BYTES = 8 * 2**20
_MOST_PORTIONS = 50_000


def expected_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate for ``rows``, which is very large if the size is unknown."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's automatic broadcast join threshold in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def repartition_for_parallelism(df: DataFrame, *partition_keys: str) -> DataFrame:
    """Rebalance a medium-sized input across all cores before compute-intensive work.

    Each Parquet row group is read by one task, so such a table may use only one core. An input
    large enough for one row group per core is returned without a shuffle. Passing a downstream
    grouping key in ``partition_keys`` improves partial aggregation; hot keys are still split.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    should_rebalance = (
        _WORTH_SPREADING_BYTES <= expected_bytes(df) < num_cores * _ROW_GROUP_BYTES
    )
    return df.hint("rebalance", *partition_keys) if should_rebalance else df


def repartition_for_memory(df: DataFrame, *partition_keys: str) -> DataFrame:
    """Repartition before work whose memory use per task is many times its input size.

    Each task gets a few megabytes of file data, regardless of file size or skew in
    ``partition_keys``. Inputs that fit in one partition or would need too many fall back to
    ``repartition_for_parallelism``. Very large inputs keep their splits, which then bound memory.
    """
    num_partitions = math.ceil(expected_bytes(df) / _PORTION_BYTES)
    if not 1 < num_partitions <= _MOST_PORTIONS:
        return repartition_for_parallelism(df, *partition_keys)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    atomic_columns = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    return df.repartitionByRange(
        max(num_partitions, num_cores), *partition_keys, xxhash64(*atomic_columns)
    )


def prepare_lookup(
    rows: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``aggregate(rows)``, prepared for a join on its keys with potentially skewed facts.

    An input well below the broadcast threshold is aggregated without a shuffle and broadcast.

    For larger inputs, Spark chooses the join strategy. A shuffle join would reuse the aggregate's
    partitions, which adaptive query execution (AQE) cannot split. The final ``coalesce`` merges
    nothing but hides that partitioning, forcing a separate shuffle in which hot keys are split.
    """
    if expected_bytes(rows) * _GROWTH_IN_MEMORY <= get_broadcast_threshold(
        rows.sparkSession
    ):
        return broadcast(aggregate(rows.coalesce(1)))
    return aggregate(rows).coalesce(_ANY_NUMBER_OF_PARTITIONS)
