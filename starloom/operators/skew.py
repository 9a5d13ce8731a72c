"""Joins on skewed keys.

Adaptive query execution (AQE) handles skew without an extra scan, so it is used whenever the
session configuration allows. Otherwise, hot keys are salted explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, sequence, spark_partition_id

from starloom.operators.sizing import get_broadcast_threshold, expected_bytes
from starloom.sources.folders import staged

# Above this many shuffle partitions, Spark tracks only average block sizes by default.
_EXACTLY_TRACKED_PARTITIONS = 2_000

_SAMPLE_FRACTION = 0.01


def join_on_hot_key(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: dict[str, str],
    how: str = "inner",
    *,
    like: DataFrame | None = None,
    found: dict[str, DataFrame] | None = None,
    broadcast: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` without sending all rows of a hot key to one task.

    ``keys`` maps join keys in ``rows`` to differently named join keys in ``lookup_df``, with the
    potentially skewed key first. The lookup's key columns are dropped from the result.
    ``like`` is an optional table that is cheaper to scan and has the same key skew as ``rows``.
    ``found`` caches hot keys: pass the same dict when joining the same rows repeatedly.
    ``broadcast`` forces a broadcast join when the lookup is small but the planner cannot tell.
    """
    if broadcast:
        return _join(rows, F.broadcast(lookup_df), keys, how)
    if not _needs_salt(rows, lookup_df):
        return _join(rows, lookup_df, keys, how)
    key, lookup_key = next(iter(keys.items()))
    found = {} if found is None else found
    if key not in found:
        found[key] = _find_hot_keys(rows if like is None else like, key)
    hot_keys_df = found[key]
    num_salts = col("_pieces")
    # Salting by partition id distributes even exact duplicates and is stable across task retries.
    row_salt = (spark_partition_id() % num_salts).alias("_salt")
    lookup_salts = explode(sequence(lit(0), num_salts - 1)).alias("_lookup_salt")
    rows = _with_salt(rows, key, hot_keys_df, row_salt)
    lookup_df = _with_salt(lookup_df, lookup_key, hot_keys_df, lookup_salts)
    return _join(rows, lookup_df, {**keys, "_salt": "_lookup_salt"}, how).drop("_salt")


def _join(
    rows: DataFrame, lookup_df: DataFrame, keys: dict[str, str], how: str
) -> DataFrame:
    conditions = [
        col(left_key) == col(right_key) for left_key, right_key in keys.items()
    ]
    return rows.join(lookup_df, conditions, how).drop(*keys.values())


def _needs_salt(rows: DataFrame, lookup_df: DataFrame) -> bool:
    spark = rows.sparkSession
    if rows.isStreaming or _aqe_handles_skew(spark):
        return False
    return expected_bytes(lookup_df) > get_broadcast_threshold(spark)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _aqe_handles_skew(spark: SparkSession) -> bool:
    config_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return all(spark.conf.get(name).lower() == "true" for name in config_keys) and (
        _get_shuffle_partitions(spark) <= _EXACTLY_TRACKED_PARTITIONS
        or float(spark.conf.get("spark.shuffle.accurateBlockSkewedFactor", "0")) > 0
    )


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Find keys that would fill multiple shuffle partitions, with that count in ``_pieces``.

    There are fewer hot keys than partitions, which bounds the broadcast size. A sample is enough
    because it affects only partitioning. The result is staged so both join sides see the same keys.
    """
    counts_df = rows.select(key).sample(_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    share = col("count") / counts_df.agg(F.sum("count")).scalar()
    num_salts = floor(share * _get_shuffle_partitions(rows.sparkSession)).cast("int")
    salt_counts_df = counts_df.select(
        col(key).alias("_hot_key"), num_salts.alias("_pieces")
    )
    return F.broadcast(staged(salt_counts_df.filter(col("_pieces") > 1)))


def _with_salt(
    rows: DataFrame, key: str, hot_keys_df: DataFrame, salt: Column
) -> DataFrame:
    joined_df = rows.join(hot_keys_df, col(key).eqNullSafe(col("_hot_key")), "left")
    return joined_df.fillna(1, "_pieces").select("*", salt).drop("_hot_key", "_pieces")
