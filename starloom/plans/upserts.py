"""Upserts into stored tables, keeping the latest row for each key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull

from starloom.functions.hours import HOUR, first_hour_of_day, hour_key
from starloom.operators.dimensions import upsert_latest_members
from starloom.operators.frames import union_all
from starloom.operators.orders import get_latest_amounts, extract_order_records
from starloom.operators.snapshots import filter_by_hours, hours_in
from starloom.sources.folders import staging
from starloom.sources.tables import IndexTable, MergedTable, ReplacedTable
from starloom.sources.warehouse import Warehouse


def upsert_members(
    table: ReplacedTable, snapshots_df: DataFrame, key: str = "id"
) -> DataFrame:
    """Upsert dimension snapshots using ``upsert_latest_members`` and return the stored result.

    A full snapshot affects every member, so the whole table is rewritten.
    """
    existing_df = table.read() if table.attach() else None
    return table.replace(upsert_latest_members(snapshots_df, existing_df, key))


def upsert_orders(
    warehouse: Warehouse, table_name: str, documents_df: DataFrame
) -> MergedTable:
    """Upsert order documents into a table of the latest amount per order and return the table.

    Documents are parsed once, then each ``received_at`` day is merged and committed separately.
    An order stays permanently in the partition of the day it was first seen, as recorded in the
    ``<table_name>_homes`` index. A daily merge therefore rewrites only partitions with
    redelivered orders, usually recent ones, which switch to new files only once fully written.
    """
    orders_table = warehouse.merged(table_name)
    partition_index = warehouse.index(f"{table_name}_homes")
    received_day = first_hour_of_day(hour_key(col("received_at")))
    daily_df = get_latest_amounts(
        extract_order_records(documents_df.withColumn("day", received_day), "day"),
        "day",
    )
    with staging(assign_partitions(daily_df, partition_index)) as staged_df:
        partition_index.append(staged_df.filter(col("is_new")).select("order_id", HOUR))
        days = hours_in(staged_df.select(col("day").alias(HOUR)))
        for day in days or [""]:
            _upsert_daily_orders(
                orders_table, staged_df.filter(col("day") == day).drop("day", "is_new")
            )
    return orders_table


def assign_partitions(daily_df: DataFrame, partition_index: IndexTable) -> DataFrame:
    """Assign a partition to each (order, day) row; ``is_new`` flags an order's first occurrence."""
    num_buckets = int(daily_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_index.define(
        daily_df.select("order_id", col("day").alias("home")).schema, num_buckets
    )
    first_day = F.min("day").over(Window.partitionBy("order_id"))
    return daily_df.join(partition_index.read(), "order_id", "left").select(
        *daily_df.columns,
        coalesce("home", first_day).alias(HOUR),
        (isnull("home") & (col("day") == first_day)).alias("is_new"),
    )


def _upsert_daily_orders(table: MergedTable, updates_df: DataFrame) -> None:
    affected_hours = hours_in(updates_df)
    existing_dfs = (
        [filter_by_hours(table.read(), affected_hours)] if table.attach() else []
    )
    table.replace(
        get_latest_amounts(union_all([*existing_dfs, updates_df]), HOUR), affected_hours
    )
