"""Hourly history of the wide and semantic tables, stored in ``<table>_history``.

Multiple hours are joined at once with the hour in the join key, or in slices if the dimensions are
large. Reprocessing an hour overwrites only that partition, leaving it empty if there are no rows.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.execution import cached, run_concurrently
from starloom.functions.columns import metric_columns
from starloom.functions.hours import HOUR
from starloom.operators.reruns import (
    RERUN_ID_COLUMN,
    RerunIdsByHour,
    get_latest_reruns,
    filter_rerun_rows,
    with_rerun_id,
)
from starloom.operators.slices import Slice, staging_in_slices
from starloom.operators.snapshots import filter_by_hours, hours_in, get_snapshot
from starloom.operators.star import Dimension, weighted_join
from starloom.operators.totals import (
    ROW_COUNT,
    key_name,
    total_name,
    totals,
    aggregate_grouping_sets,
)
from starloom.plans.config import SemanticTable, StarConfig
from starloom.plans.star_run import (
    Tables,
    build_dimensions,
    union_hourly_runs,
    build_semantic_rows,
    build_wide_slices,
)
from starloom.sources.tables import HourlyTable
from starloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

HOURS_PER_STEP = 24


def get_history_table(warehouse: Warehouse, table_name: str) -> HourlyTable:
    """Return the hourly history table for a wide or semantic table."""
    return warehouse.hourly(f"{table_name}_history")


def backfill_wide(
    warehouse: Warehouse,
    config: StarConfig,
    tables: Tables,
    hours: Sequence[str],
    *,
    only_missing: bool = False,
    hours_per_step: int = HOURS_PER_STEP,
) -> None:
    """Backfill the wide table's history for the given hours using the configured join.

    Each chunk is committed separately, limiting shuffle size and the work lost on failure. Use
    ``only_missing`` to resume with the hours not yet written. With large dimensions, a chunk is
    processed hour by hour, so its rows need no repartitioning before the write.
    """
    history_table = get_history_table(warehouse, config.wide_table)
    if only_missing:
        hours = _find_missing_hours(hours, history_table)
    for chunk in _chunk_hours(hours, hours_per_step):
        history_table.load_slices(build_wide_slices(config, tables, chunk))
        log.info("stored %d hours in %s", len(chunk), history_table.name)


def backfill_semantic(
    warehouse: Warehouse,
    config: StarConfig,
    tables: Tables,
    hours: Sequence[str],
    *,
    only_missing: bool = False,
    hours_per_step: int = HOURS_PER_STEP,
) -> None:
    """Backfill every semantic table for the given hours, in chunks like ``backfill_wide``.

    Grouped tables also get a ``row_count``. With the default join, they share one weighted join
    that reads only the required columns. Any other configuration needs the full wide rows and
    is delegated to ``backfill_runs``.
    """
    semantic_tables = config.semantic_tables
    if only_missing:
        hours = _find_missing_hours(
            hours,
            *(get_history_table(warehouse, table.name) for table in semantic_tables),
        )
    if not config.has_plain_join or any(table.query for table in semantic_tables):
        backfill_runs(warehouse, config, tables, hours, hours_per_step=hours_per_step)
    elif semantic_tables:
        paths = [
            path
            for table in semantic_tables
            for path in (*table.group_by, *(table.metrics or ()))
        ]
        facts = tables[config.fact.name]
        dimensions = build_dimensions(config, tables)
        grouped_tables = _with_default_metrics(semantic_tables, facts)

        def aggregate_slice(data_slice: Slice) -> DataFrame:
            return _aggregate_semantic_tables(
                grouped_tables,
                weighted_join(
                    data_slice.facts, data_slice.dimensions, paths, data_slice.hours
                ),
            )

        for chunk in _chunk_hours(hours, hours_per_step):
            with staging_in_slices(
                aggregate_slice, Slice(facts, dimensions, chunk)
            ) as combined_df:
                _store_grouped_totals(warehouse, grouped_tables, combined_df, chunk)
            log.info("stored %d hours of the semantic tables", len(chunk))


def backfill_runs(
    warehouse: Warehouse,
    config: StarConfig,
    tables: Tables,
    hours: Sequence[str],
    *,
    only_missing: bool = False,
    hours_per_step: int = HOURS_PER_STEP,
) -> None:
    """Backfill the wide rows for the given hours, then derive every semantic table from them.

    Each chunk is joined once. Custom queries run separately on each stored hourly partition,
    as they would in a single run.
    """
    if only_missing:
        table_names = [
            config.wide_table,
            *(table.name for table in config.semantic_tables),
        ]
        hours = _find_missing_hours(
            hours, *(get_history_table(warehouse, name) for name in table_names)
        )
    grouped_tables = [table for table in config.semantic_tables if table.query is None]
    query_table_names = [
        table.name for table in config.semantic_tables if table.query is not None
    ]
    for chunk in _chunk_hours(hours, hours_per_step):
        backfill_wide(warehouse, config, tables, chunk, hours_per_step=hours_per_step)
        wide_df = filter_by_hours(
            get_history_table(warehouse, config.wide_table).read(), chunk
        )
        if grouped_tables:
            resolved_tables = _with_default_metrics(grouped_tables, wide_df)
            _store_grouped_totals(
                warehouse,
                resolved_tables,
                _aggregate_semantic_tables(resolved_tables, wide_df),
                chunk,
            )
        for name in query_table_names:
            get_history_table(warehouse, name).load(
                _run_semantic_query_per_hour(config, name, wide_df, tables, chunk),
                chunk,
            )


def _run_semantic_query_per_hour(
    config: StarConfig,
    table_name: str,
    wide_df: DataFrame,
    tables: Tables,
    hours: Sequence[str],
) -> DataFrame:
    return union_hourly_runs(
        lambda hour: build_semantic_rows(
            config, table_name, get_snapshot(wide_df, hour), hour, tables
        ),
        hours,
    )


def _with_default_metrics(
    tables: Sequence[SemanticTable], df: DataFrame
) -> list[SemanticTable]:
    """Return the tables with unset ``metrics`` defaulted to all metric columns of ``df``."""
    return [
        replace(t, metrics=metric_columns(df)) if t.metrics is None else t
        for t in tables
    ]


def _aggregate_semantic_tables(
    tables: Sequence[SemanticTable], wide_df: DataFrame
) -> DataFrame:
    all_metrics = list(
        dict.fromkeys(name for table in tables for name in table.metrics)
    )
    return aggregate_grouping_sets(
        wide_df, {t.name: [HOUR, *t.group_by] for t in tables}, all_metrics
    )


def _store_grouped_totals(
    warehouse: Warehouse,
    tables: Sequence[SemanticTable],
    combined_df: DataFrame,
    hours: Sequence[str],
) -> None:
    def write_table(table: SemanticTable) -> None:
        columns = [
            HOUR,
            *map(key_name, table.group_by),
            ROW_COUNT,
            *map(total_name, table.metrics),
        ]
        table_df = combined_df.filter(col("grouping") == table.name)
        get_history_table(warehouse, table.name).load(table_df.select(*columns), hours)

    with cached(combined_df):
        run_concurrently(warehouse.spark, write_table, tables)


def _find_missing_hours(
    hours: Sequence[str], *history_tables: HourlyTable
) -> list[str]:
    hours_per_table = [set(table.hours()) for table in history_tables]
    return [
        hour
        for hour in hours
        if not all(hour in stored_hours for stored_hours in hours_per_table)
    ]


def _chunk_hours(hours: Sequence[str], chunk_size: int) -> Iterator[list[str]]:
    """Chunk the sorted, distinct hours. Empty input yields one chunk so the table is created."""
    sorted_hours = sorted(set(hours))
    for start in range(0, max(len(sorted_hours), 1), chunk_size):
        yield sorted_hours[start : start + chunk_size]


def store_hourly_totals(
    table: HourlyTable,
    facts: DataFrame,
    dimensions: Sequence[Dimension],
    keys: Sequence[str],
    hours: Sequence[str],
    rerun_ids: RerunIdsByHour | None = None,
) -> None:
    """Overwrite the totals for the given hours, recording each source rerun in ``rerun_id``."""
    hourly_df = totals(
        weighted_join(facts, dimensions, keys, hours), [HOUR, *keys], count=True
    )
    table.load(with_rerun_id(hourly_df, rerun_ids or {}), hours)


def refresh_hourly_totals(
    table: HourlyTable,
    reruns_df: DataFrame,
    dimensions: Sequence[Dimension],
    keys: Sequence[str],
    rerun_ids: RerunIdsByHour,
) -> list[str]:
    """Recompute and return the hours whose stored totals are not from their selected rerun.

    An hour left with no rows is dropped, and a marker file records which rerun emptied it.
    """

    def get_empty_marker_name(hour: str) -> str:
        return f"_emptied-{hour}-{rerun_ids[hour]}"

    def is_current(hour: str) -> bool:
        if hour in stored_hours:
            return stored_rerun_ids.get(hour) == rerun_ids[hour]
        return (table.folder / get_empty_marker_name(hour)).exists()

    stored_rerun_ids = get_latest_reruns(filter_by_hours(table.read(), rerun_ids))
    stored_hours = set(table.hours())
    pending_reruns = {
        hour: rerun_id for hour, rerun_id in rerun_ids.items() if not is_current(hour)
    }
    if pending_reruns:
        facts = filter_rerun_rows(reruns_df, pending_reruns).drop(RERUN_ID_COLUMN)
        store_hourly_totals(
            table, facts, dimensions, keys, sorted(pending_reruns), pending_reruns
        )
        for hour in pending_reruns.keys() - hours_in(
            filter_by_hours(table.read(), pending_reruns)
        ):
            table.expire(hour)
            if not (table.folder / get_empty_marker_name(hour)).exists():
                table.folder.write_text(get_empty_marker_name(hour))
    return sorted(pending_reruns)
