"""Helpers for building test DataFrames and inspecting data files and query plans."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.sources.folders import Folder

FIRST = "2024030100"
SECOND = "2024030101"
THIRD = "2024030307"


def create_df(spark: SparkSession, schema_ddl: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from a DDL schema string and the given rows."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_failing_partition(df: DataFrame) -> DataFrame:
    """Append a partition that raises an error, so that writing the result fails midway."""
    failing_col = when(col("id") == 0, raise_error("made-up fault")).otherwise(
        col("id")
    )
    failing_df = df.sparkSession.range(1, numPartitions=1).select(
        failing_col.alias("id")
    )
    return df.unionByName(failing_df, allowMissingColumns=True)


def get_local_path(folder: Folder) -> Path:
    """Return the folder's local filesystem path."""
    return Path(urlparse(folder.path).path)


def list_data_files(folder: Folder) -> set[Path]:
    """List a folder's Parquet files recursively. Every write produces new file names."""
    return set(get_local_path(folder).rglob("*.parquet"))


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Override session config values within a ``with`` block and restore them on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.rpartition("== Initial Plan ==")[0] or plan
