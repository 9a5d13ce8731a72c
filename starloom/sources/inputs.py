"""Source tables: Parquet files or folders named ``<table>.parquet`` in one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lpad

from starloom.execution import run_concurrently
from starloom.functions.hours import HOUR


def cast_hour_to_string(df: DataFrame) -> DataFrame:
    """Cast the hour key back to a ten-digit string if partition type inference made it numeric."""
    if dict(df.dtypes).get(HOUR) not in ("int", "bigint"):
        return df
    return df.withColumn(HOUR, lpad(col(HOUR).cast("string"), 10, "0"))


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a source table, inferring the schema from its files."""
    return cast_hour_to_string(spark.read.parquet(f"{data_dir}/{table_name}.parquet"))


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several source tables concurrently and return them in the order given."""
    return run_concurrently(
        spark, lambda name: read_table(spark, data_dir, name), table_names
    )
