"""Route a stream of job runs to weekday and weekend outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.columns import quoted
from starloom.functions.days import branch
from starloom.operators.routing import with_route
from starloom.sources.warehouse import Warehouse


def route_to_branches(
    warehouse: Warehouse, table: str, runs_df: DataFrame, day_lookup_df: DataFrame
) -> DataStreamWriter:
    """Write each run, with its ``run_date`` and ``route``, to its ``branch`` partition.

    All three columns are derived from ``logical_date``; runs where it is null are dropped. Both
    outputs are partitions of the same table, so a micro-batch commits to them atomically.
    """
    logical_date = col("logical_date")
    routed_df = with_route(
        runs_df.filter(logical_date.isNotNull()), logical_date, day_lookup_df
    ).select(
        *map(quoted, runs_df.columns),
        logical_date.cast("date").alias("run_date"),
        "route",
        branch(logical_date).alias("branch"),
    )
    writer = warehouse.sink(table).writer(routed_df, "branch")
    return writer.option("checkpointLocation", warehouse.progress(table).path)
