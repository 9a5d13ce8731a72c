"""Shared DataFrame helpers for row keys, filtering, partitioning and staging."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    md5,
    monotonically_increasing_id,
    struct,
    unhex,
)

from starloom.operators.sizing import expected_bytes
from starloom.sources.folders import ScratchFolder

_SMALL_TABLE_BYTES = 16 * 2**20
_TASKS_PER_SHUFFLE_PARTITION = 16
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_id() -> Column:
    """Return the document ID cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the document text, with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def row_key() -> Column:
    """Return a 128-bit hash of ID and text to distinguish documents with duplicate or null IDs."""
    hash_input = concat(coalesce(doc_id().cast("string"), lit("")), lit(":"), text())
    return unhex(md5(hash_input)).alias("row_key")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame with fewer input files than cores. Others are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if expected_bytes(df) > _SMALL_TABLE_BYTES or len(df.inputFiles()) >= cores:
        return df
    return df.repartition(cores)


def filter_by_row_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join ``docs`` with ``keys``, returning ``row_key`` and a ``document`` struct.

    The keys grow with the corpus, so they are never broadcast.
    """
    keyed_docs = docs.select(row_key(), struct("*").alias("document"))
    return keyed_docs.join(keys.select("row_key").hint("merge"), "row_key", how)


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop documents whose ``row_key`` is in ``excluded_keys``, preserving all columns."""
    return filter_by_row_keys(docs, excluded_keys, "left_anti").select("document.*")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(df: DataFrame, row_size: Column, target_size: int) -> int:
    """Estimate how many partitions keep the total ``row_size`` of each within ``target_size``."""
    return max(1, math.ceil((df.agg(F.sum(row_size)).first()[0] or 0) / target_size))


def group_by_partition(
    df: DataFrame, partition_col: str, partitions: int
) -> GroupedData:
    """Group rows by a zero-based logical partition ID, spreading the groups evenly across tasks.

    A large corpus has millions of logical partitions, more than a shuffle supports. The task count
    is therefore capped at a multiple of the session's shuffle partitions, and each task processes
    its groups sequentially.
    """
    tasks = min(
        partitions,
        _TASKS_PER_SHUFFLE_PARTITION * get_shuffle_partitions(df.sparkSession),
    )
    keyed_df = df.withColumn(partition_col, col(partition_col).cast("int"))
    return keyed_df.repartitionById(tasks, partition_col).groupBy(partition_col)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each query's shuffle files as soon as the query finishes.

    Otherwise the files accumulate on disk until their query plans are garbage collected.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def stage_blocks(blocks: DataFrame) -> DataFrame:
    """Add a unique ``block`` ID to large rows and write them to shared scratch storage.

    The rows are bucketed by that ID, so later joins shuffle only the other side.
    """
    spark = blocks.sparkSession
    table = f"blocks_{uuid.uuid4().hex}"
    blocks_with_id = blocks.withColumn("block", monotonically_increasing_id())
    writer = blocks_with_id.write.bucketBy(get_shuffle_partitions(spark), "block")
    writer.saveAsTable(table, "parquet", path=ScratchFolder(spark, "blocks").path)
    try:
        return spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")
