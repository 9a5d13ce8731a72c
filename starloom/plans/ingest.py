"""Ingest batches into hour-partitioned tables, via the landing zone or with a quarantine table."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.execution import run_concurrently
from starloom.operators.reruns import RERUN_ID_COLUMN, RerunIdsByHour, filter_rerun_rows
from starloom.operators.snapshots import filter_by_hours, hours_in, build_hour_lookup
from starloom.operators.validation import OK, VERDICT, validate_facts, repair_numbers
from starloom.sources.schemas import SchemaConflict, match_columns
from starloom.sources.tables import HourlyTable
from starloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def get_quarantine_name(table_name: str) -> str:
    """Return the name of the quarantine table for rows rejected from ``table_name``."""
    return f"{table_name}_quarantine"


def ingest(
    warehouse: Warehouse, table_name: str, df: DataFrame, hours: Sequence[str]
) -> None:
    """Land and load the given hours, overwriting them in both the landing zone and the table.

    If ``hours`` is empty, nothing is landed but the table is still created.
    """
    if hours:
        warehouse.landing.land(table_name, df, hours)
        load_landed(warehouse, table_name, hours)
    else:
        warehouse.hourly(table_name).load(df, [])


def ingest_all_hours(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> None:
    """Ingest every hour of each DataFrame in ``tables``, keyed by table name."""

    def ingest_table(name: str) -> None:
        ingest(warehouse, name, tables[name], hours_in(tables[name]))

    run_concurrently(warehouse.spark, ingest_table, tables)


def load_landed(warehouse: Warehouse, table_name: str, hours: Sequence[str]) -> None:
    """Overwrite hourly partitions from the landing zone, using the landed files' schema."""
    landing_folders = warehouse.landing.table(table_name)
    if missing_hours := [hour for hour in hours if not landing_folders.has(hour)]:
        raise FileNotFoundError(
            f"{table_name} has not landed for {', '.join(missing_hours)}"
        )
    if hours:
        warehouse.hourly(table_name).load(
            landing_folders.read(hours), hours, regroup=False
        )


def ingest_reruns(
    warehouse: Warehouse,
    table_name: str,
    reruns_df: DataFrame,
    rerun_ids: RerunIdsByHour,
) -> None:
    """Overwrite each hour in ``rerun_ids`` with its selected rerun, even if that rerun is empty."""
    ingest(
        warehouse,
        table_name,
        filter_rerun_rows(reruns_df, rerun_ids).drop(RERUN_ID_COLUMN),
        sorted(rerun_ids),
    )


def try_load_hours(
    table: HourlyTable, df: DataFrame, hours: Sequence[str]
) -> DataFrame:
    """Attempt a load, reporting a schema conflict instead of raising it.

    Returns one row per hour with its ``status`` (``loaded`` or ``rejected``) and the first
    ``conflict_column``. The hours share one schema, so they are all loaded or all rejected.
    """
    try:
        table.load(df, hours)
        outcome = ("loaded", None)
    except SchemaConflict as error:
        log.warning("%s (hours %s)", error, ", ".join(hours))
        outcome = ("rejected", error.conflicts[0].name)
    outcomes = dict.fromkeys(hours, outcome)
    return build_hour_lookup(
        table.spark, outcomes, status="string", conflict_column="string"
    )


def load_validated(
    warehouse: Warehouse, table_name: str, facts: DataFrame, hours: Sequence[str]
) -> None:
    """Load the facts that pass ``validate_facts`` and quarantine the rest with their verdict."""
    validated_df = validate_facts(filter_by_hours(facts, hours))
    is_valid = col(VERDICT) == OK
    _load_with_quarantine(
        warehouse,
        table_name,
        validated_df.filter(is_valid).drop(VERDICT),
        validated_df.filter(~is_valid),
        hours,
    )


def load_repaired(
    warehouse: Warehouse, table_name: str, batch_df: DataFrame, hours: Sequence[str]
) -> None:
    """Load a batch, casting string columns to double where the table schema requires it.

    Rows with unparseable values are quarantined unchanged. Any other type change is still
    rejected.
    """
    columns = match_columns(warehouse.hourly(table_name).read().schema, batch_df.schema)
    columns_to_cast = [
        column.batch.name
        for column in columns
        if (column.stored_type, column.batch_type) == ("double", "string")
    ]
    repaired_df, unparseable_df = repair_numbers(batch_df, columns_to_cast)
    _load_with_quarantine(warehouse, table_name, repaired_df, unparseable_df, hours)


def _load_with_quarantine(
    warehouse: Warehouse,
    table_name: str,
    valid_df: DataFrame,
    invalid_df: DataFrame,
    hours: Sequence[str],
) -> None:
    """Overwrite the hours in a table and its quarantine, or in neither on a schema conflict."""
    tables = warehouse.hourly(table_name), warehouse.hourly(
        get_quarantine_name(table_name)
    )
    writes = [
        (target, target.conform(df))
        for target, df in zip(tables, (valid_df, invalid_df))
    ]
    run_concurrently(
        warehouse.spark, lambda write: write[0].load(write[1], hours), writes
    )
