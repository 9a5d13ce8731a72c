"""Process the backlog of landed batches so that a bad batch fails only its own hour's run.

Two small tables, with at most a few rows per hour, record the outcome: ``<wide table>_runs`` holds
each hour's ``status``, and ``<wide table>_refusals`` lists the currently rejected batches.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starloom.execution import run_concurrently
from starloom.functions.hours import HOUR
from starloom.operators.frames import union_all
from starloom.plans.config import StarConfig
from starloom.plans.history import backfill_runs
from starloom.plans.star_run import (
    rebuild_semantic_tables,
    rebuild_wide_table,
    read_stored_tables,
)
from starloom.sources.hour_folders import HourFolders
from starloom.sources.schemas import SchemaConflict, conform, match_columns
from starloom.sources.tables import ReplacedTable
from starloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DONE = "done"
INCOMPLETE = "incomplete"
FAILED = "failed"

# Spark error conditions for files with conflicting column types and for invalid Parquet files.
_UNREADABLE_FILE_ERRORS = ("CANNOT_MERGE_SCHEMAS", "CANNOT_READ_FILE_FOOTER")


class BatchRejection(NamedTuple):
    """A batch's column type conflict. Column name and types are null for an unreadable schema."""

    table_name: str
    partition_time: str
    column_name: str | None = None
    stored_type: str | None = None
    batch_type: str | None = None


def get_run_status_table(warehouse: Warehouse, config: StarConfig) -> ReplacedTable:
    """Return the hourly status table: ``failed`` (batch rejected), ``incomplete`` or ``done``."""
    return warehouse.replaced(f"{config.wide_table}_runs")


def get_rejections_table(warehouse: Warehouse, config: StarConfig) -> ReplacedTable:
    """Return the table of ``BatchRejection`` rows not yet resolved by a valid batch."""
    return warehouse.replaced(f"{config.wide_table}_refusals")


def process_landed_batches(
    warehouse: Warehouse, config: StarConfig, batches: Sequence[tuple[str, str]]
) -> list[str]:
    """Load ``(table, hour)`` batches, given in arrival order, and process the complete hours.

    Each complete hour is written to the wide and semantic history tables. The current wide and
    semantic tables are rebuilt from the complete hour that landed last, so the result is the same
    whether batches are passed together or one at a time. Returns processed hours in arrival order.
    """
    hours = list(dict.fromkeys(hour for _, hour in reversed(batches)))[::-1]
    rejections_table = get_rejections_table(warehouse, config)
    status_table = get_run_status_table(warehouse, config)
    incoming_batches = set(batches)
    rejections = [
        BatchRejection(*row)
        for row in _kept(rejections_table)
        if row[:2] not in incoming_batches
    ]

    def load_table(table_name: str) -> list[BatchRejection]:
        return _load_compatible_batches(
            warehouse,
            table_name,
            [hour for table, hour in batches if table == table_name],
        )

    for table_rejections in run_concurrently(
        warehouse.spark, load_table, config.source_names
    ):
        rejections += table_rejections
    hours_per_source = [
        set(warehouse.partitioned(name).hours()) for name in config.source_names
    ]
    status_by_hour = dict(_kept(status_table))
    status_by_hour |= {
        hour: (
            DONE
            if all(hour in stored_hours for stored_hours in hours_per_source)
            else INCOMPLETE
        )
        for hour in hours
    }
    status_by_hour |= {rejection.partition_time: FAILED for rejection in rejections}
    ready_hours = [hour for hour in hours if status_by_hour[hour] == DONE]
    tasks = [
        lambda: _overwrite_table(rejections_table, BatchRejection._fields, rejections)
    ]
    if ready_hours:
        tables = read_stored_tables(warehouse, config)

        def publish() -> None:
            rebuild_wide_table(warehouse, config, ready_hours[-1], tables)
            rebuild_semantic_tables(warehouse, config)

        tasks += [
            lambda: backfill_runs(warehouse, config, tables, ready_hours),
            publish,
        ]
    run_concurrently(warehouse.spark, lambda task: task(), tasks)
    _overwrite_table(status_table, (HOUR, "status"), status_by_hour.items())
    return ready_hours


def _load_compatible_batches(
    warehouse: Warehouse, table_name: str, hours: Sequence[str]
) -> list[BatchRejection]:
    """Validate each hour's schema, load the compatible hours together and return the rejections."""
    if not hours:
        return []
    table = warehouse.hourly(table_name)
    landing_folders = warehouse.landing.table(table_name)
    target_schema = table.schema() if table.attach() else StructType()
    combined_df = _try_read_landed(landing_folders, hours)
    if combined_df is not None and all(
        match.allowed for match in match_columns(target_schema, combined_df.schema)
    ):
        table.load(combined_df, hours, regroup=False)
        return []
    hours_by_schema, rejections = {}, []
    batch_dfs = run_concurrently(
        warehouse.spark, lambda hour: _try_read_landed(landing_folders, [hour]), hours
    )
    for hour, batch_df in zip(hours, batch_dfs):
        if batch_df is None:
            log.warning(
                "the files of %s for %s have no readable schema", table_name, hour
            )
            rejections.append(BatchRejection(table_name, hour))
            continue
        try:
            target_schema = conform(batch_df, target_schema, table_name).schema
            hours_by_schema.setdefault(tuple(batch_df.dtypes), []).append(hour)
        except SchemaConflict as error:
            log.warning("%s (hour %s)", error, hour)
            for column in error.conflicts:
                types = column.stored_type, column.batch_type
                rejections.append(BatchRejection(table_name, hour, column.name, *types))
    if hours_by_schema:
        valid_hours = [
            hour for schema_hours in hours_by_schema.values() for hour in schema_hours
        ]
        table.load(
            union_all(map(landing_folders.read, hours_by_schema.values())),
            valid_hours,
            regroup=False,
        )
    return rejections


def _try_read_landed(
    landing_folders: HourFolders, hours: Sequence[str]
) -> DataFrame | None:
    try:
        return landing_folders.read(hours)
    except Py4JJavaError as error:
        if any(condition in str(error) for condition in _UNREADABLE_FILE_ERRORS):
            return None
        raise


def _kept(table: ReplacedTable) -> list[tuple]:
    return list(map(tuple, table.read().collect())) if table.attach() else []


def _overwrite_table(
    table: ReplacedTable, column_names: Sequence[str], rows: Iterable[tuple]
) -> None:
    records = pa.array(
        list(map(tuple, rows)), pa.struct(dict.fromkeys(column_names, pa.string()))
    )
    table.replace(
        table.spark.createDataFrame(pa.Table.from_struct_array(records)).coalesce(1)
    )
