"""Column profiling and schema drift detection for batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnull,
    length,
    lit,
    stack,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructField

from starloom.functions.columns import all_of, finite_or_null, quoted
from starloom.functions.hours import HOUR
from starloom.operators.frames import union_all
from starloom.operators.sizing import repartition_for_memory
from starloom.sources.schemas import ColumnMatch, match_columns


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row count, null count, exact distinct count, min and max per hour and column.

    Min and max use finite values for numbers and lengths for strings. Columns are unpivoted in
    one scan, with one value column per data type so that no cast collapses distinct values.
    Grouping by value then distributes even a single hour across the cluster. Each task holds
    all of its distinct values in memory, so the input is split into small partitions.
    """
    fields = [field for field in df.schema if field.name != HOUR]
    dtypes = dict.fromkeys(field.dataType for field in fields)
    value_columns = {f"value_{index}": dtype for index, dtype in enumerate(dtypes)}

    def build_stack_args(field: StructField) -> list[Column]:
        value = col(quoted(field.name))
        typed_values = (
            value if dtype == field.dataType else lit(None).cast(dtype)
            for dtype in dtypes
        )
        return [lit(field.name), *typed_values]

    unpivot = stack(
        lit(len(fields)), *(arg for field in fields for arg in build_stack_args(field))
    )
    unpivoted_df = repartition_for_memory(df, HOUR).select(
        HOUR, unpivot.alias("column_name", *value_columns)
    )
    is_null = all_of(map(isnull, value_columns))
    numeric_columns = [
        name for name, dtype in value_columns.items() if isinstance(dtype, NumericType)
    ]
    string_columns = [
        name for name, dtype in value_columns.items() if isinstance(dtype, StringType)
    ]
    value_or_length = coalesce(
        *(finite_or_null(col(name).cast("double")) for name in numeric_columns),
        *map(length, string_columns),
        lit(None).cast("double"),
    )
    return (
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .count()
        .groupBy(HOUR, "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count")).otherwise(0)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.min(value_or_length).alias("min_value"),
            F.max(value_or_length).alias("max_value"),
        )
    )


def detect_schema_drift(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Compare the schemas of a stored table and an incoming batch, excluding the run key.

    Returns one row per column: both types, the change, whether a load allows it, and null counts.
    """
    stored_df = stored_df.drop(HOUR)
    batch_df = batch_df.drop(HOUR)
    columns = list(enumerate(match_columns(stored_df.schema, batch_df.schema)))

    def get_null_counts(df: DataFrame, side: str) -> DataFrame:
        fields = [(index, getattr(column, side)) for index, column in columns]
        return df.agg(
            *(_count_nulls(field).alias(f"{side}_{index}") for index, field in fields)
        )

    def build_report(index: int, column: ColumnMatch) -> Column:
        return struct(
            lit(column.name).alias("column_name"),
            lit(column.stored_type).cast("string").alias("stored_type"),
            lit(column.batch_type).cast("string").alias("batch_type"),
            lit(column.change).alias("change"),
            lit(column.allowed).alias("allowed"),
            F.max(f"stored_{index}").alias("stored_nulls"),
            F.max(f"batch_{index}").alias("batch_nulls"),
        )

    null_counts_df = union_all(
        [get_null_counts(stored_df, "stored"), get_null_counts(batch_df, "batch")]
    )
    reports = array(*(build_report(index, column) for index, column in columns))
    return null_counts_df.agg(reports.alias("reports")).select(inline("reports"))


def _count_nulls(field: StructField | None) -> Column:
    return count_if(isnull(quoted(field.name))) if field else lit(None).cast("bigint")
