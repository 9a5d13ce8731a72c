"""Helpers for listing and selecting a table's hourly snapshots.

A list of hours grows by at most 8,784 entries per year, regardless of row count. Jobs can
therefore safely collect it to the driver and broadcast tables with one row per hour.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from starloom.functions.hours import EARLIEST_HOUR, HOUR, validate_hour, is_hour_in
from starloom.operators.sizing import get_broadcast_threshold, expected_bytes
from starloom.sources.folders import staged


def hours_in(rows: DataFrame) -> list[str]:
    """The hours that have rows, in order; ``ValueError`` if a run key is not a real hour."""
    return sorted(
        validate_hour(row[HOUR]) for row in rows.select(HOUR).distinct().collect()
    )


def get_latest_hour(rows: DataFrame) -> str:
    """Return the latest hour in the table, or ``EARLIEST_HOUR`` if it is empty."""
    return rows.agg(F.max(HOUR)).first()[0] or EARLIEST_HOUR


def filter_by_hours(rows: DataFrame, hours: Iterable[str]) -> DataFrame:
    """Filter to the given hours. On a partitioned table, all other partitions are pruned."""
    return rows.filter(is_hour_in(hours))


def get_snapshot(rows: DataFrame, hour: str) -> DataFrame:
    """Return one hour's rows without the run key. The result is empty if the hour is missing."""
    return filter_by_hours(rows, [hour]).drop(HOUR)


def current_snapshot(rows: DataFrame) -> DataFrame:
    """Return the rows for the table's latest hour, without the run key.

    The planner estimates a filtered file at its full size. The snapshot of a large history is
    therefore staged, so a join can broadcast it if its actual size is within the threshold.
    """
    snapshot_df = get_snapshot(rows, get_latest_hour(rows))
    exceeds_threshold = (
        0 < get_broadcast_threshold(rows.sparkSession) < expected_bytes(snapshot_df)
    )
    return staged(snapshot_df) if exceeds_threshold else snapshot_df


def build_hour_lookup(
    spark: SparkSession, values_by_hour: Mapping[str, Sequence], **column_types: str
) -> DataFrame:
    """Build a broadcast lookup table keyed by hour, with the given column names and Arrow types."""
    schema = pa.schema({HOUR: "string", **column_types})
    records = [
        dict(zip(schema.names, (hour, *row))) for hour, row in values_by_hour.items()
    ]
    return broadcast(spark.createDataFrame(pa.Table.from_pylist(records, schema)))
