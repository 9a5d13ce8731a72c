"""Incrementally maintain the star join and its totals as rows or complete batches arrive."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import DataStreamWriter

from starloom.execution import run_concurrently
from starloom.functions.columns import any_of, metric_columns, quoted
from starloom.functions.hours import HOUR
from starloom.operators.frames import union_with_label, union_all
from starloom.operators.slices import Slice, split_into_slices, staging_in_slices
from starloom.operators.snapshots import filter_by_hours, hours_in
from starloom.operators.star import (
    Dimension,
    filter_matching_facts,
    star_join,
    weighted_join,
)
from starloom.operators.totals import combine_totals, key_name, totals
from starloom.plans.backlog import process_landed_batches
from starloom.plans.config import StarConfig
from starloom.plans.star_run import Tables, build_dimensions
from starloom.sources.tables import BATCH_ID
from starloom.sources.warehouse import Warehouse
from starloom.streaming.files import for_each_batch

log = logging.getLogger(__name__)

_SOURCE = "table_name"


def maintain_running_totals(
    warehouse: Warehouse,
    table: str,
    facts_df: DataFrame,
    dimensions: Callable[[], Sequence[Dimension]],
    keys: Sequence[str],
) -> DataStreamWriter:
    """Maintain a table of running totals by hour and ``keys`` from a stream of facts.

    ``dimensions`` is called for every micro-batch to pick up snapshots written since the stream
    started. Each fact is joined to the snapshots available when it arrives.
    """
    required_columns = {
        HOUR,
        *metric_columns(facts_df),
        *(dim.foreign_key for dim in dimensions()),
    }
    required_columns.update(key.partition(".")[0] for key in keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        add_to_totals(warehouse, table, dimensions(), keys, batch_df, batch_id)

    projected_df = facts_df.select(
        *(name for name in facts_df.columns if name in required_columns)
    )
    return for_each_batch(projected_df, warehouse, table, process_batch)


def add_to_totals(
    warehouse: Warehouse,
    table: str,
    dimensions: Sequence[Dimension],
    keys: Sequence[str],
    facts_df: DataFrame,
    batch_id: int,
) -> None:
    """Aggregate a micro-batch and merge it into the stored totals for the affected hours.

    Each hour's version is labelled with the ID of the micro-batch that wrote it, so a replay
    skips the hours it has already committed. Facts for expired hours are ignored.
    """
    totals_table = warehouse.merged(table)
    committed_hours = [
        hour for hour, label in totals_table.labels().items() if label == str(batch_id)
    ]
    hours = sorted(
        set(hours_in(facts_df)).difference(
            committed_hours, totals_table.expired_hours()
        )
    )

    def aggregate_slice(hour_slice: Slice) -> DataFrame:
        wide_df = weighted_join(
            hour_slice.facts, hour_slice.dimensions, keys, hour_slice.hours
        )
        return totals(wide_df, [HOUR, *keys], count=True)

    with staging_in_slices(
        aggregate_slice, Slice(facts_df, dimensions, hours)
    ) as totals_df:
        if totals_table.attach():
            combined_df = union_all(
                [filter_by_hours(totals_table.read(), hours), totals_df]
            )
            totals_df = combine_totals(combined_df, [HOUR, *map(key_name, keys)])
        totals_table.replace(totals_df, hours, label=str(batch_id))


def join_streams(
    warehouse: Warehouse, config: StarConfig, streams: Tables
) -> DataStreamWriter:
    """Append each joined row to the wide table once its fact and all dimension rows have arrived.

    ``streams`` has one stream per source table, and rows may arrive out of order and arbitrarily
    late. Chained stream-stream joins would keep every fact in executor state indefinitely and
    send a hot key to a single task, so rows are buffered in ``<table>_arrived`` tables instead.
    """
    if not config.has_plain_join:
        raise ValueError(
            "streams can be joined only by the default join, as rows never change"
        )

    def pack_into_struct(name: str) -> DataFrame:
        fields = map(quoted, streams[name].drop(HOUR).columns)
        return streams[name].select(HOUR, F.struct(*fields).alias(f"{name}_row"))

    arrivals = union_with_label(
        {name: pack_into_struct(name) for name in config.source_names}, _SOURCE
    )
    process_batch = partial(join_arrivals, warehouse, config)
    return for_each_batch(arrivals, warehouse, config.wide_table, process_batch)


def join_arrivals(
    warehouse: Warehouse, config: StarConfig, arrivals: DataFrame, batch_id: int
) -> None:
    """Buffer a ``join_streams`` micro-batch and append newly joined rows to the wide table.

    A joined row is new if its fact or any of its dimension rows came from this micro-batch.
    Previously buffered facts are rejoined only if they reference a new dimension row.
    """
    buffer_tables = {
        name: warehouse.batched(f"{name}_arrived") for name in config.source_names
    }

    def buffer_source_rows(name: str) -> list[str]:
        source_df = arrivals.filter(col(_SOURCE) == name).select(HOUR, f"{name}_row.*")
        return buffer_tables[name].add(source_df, batch_id)

    fact_hours, *dimension_hours = run_concurrently(
        warehouse.spark, buffer_source_rows, buffer_tables
    )
    rejoin_hours = set().union(*dimension_hours)
    affected_hours = sorted(rejoin_hours.union(fact_hours))
    buffered_dfs = run_concurrently(
        warehouse.spark,
        lambda table: table.read(affected_hours),
        buffer_tables.values(),
    )
    facts_df = buffered_dfs[0]
    dimensions = build_dimensions(config, dict(zip(buffer_tables, buffered_dfs)))
    is_new = col(BATCH_ID) == batch_id
    dim_structs = {dim.alias: col(dim.alias) for dim in config.dimensions}
    batch_id_columns = [
        col(BATCH_ID),
        *(struct[BATCH_ID] for struct in dim_structs.values()),
    ]

    def join_new_rows(hour_slice: Slice) -> DataFrame:
        dimension_deltas = [
            dim.with_rows(dim.rows.filter(is_new))
            for dim, hours in zip(hour_slice.dimensions, dimension_hours)
            if set(hours).intersection(hour_slice.hours)
        ]
        rejoin_facts_df = filter_matching_facts(
            filter_by_hours(hour_slice.facts, rejoin_hours).filter(~is_new),
            dimension_deltas,
        )
        return (
            star_join(
                hour_slice.facts.filter(is_new).unionByName(rejoin_facts_df),
                hour_slice.dimensions,
            )
            .filter(any_of(column == batch_id for column in batch_id_columns))
            .withColumns(
                {
                    alias: struct.dropFields(BATCH_ID)
                    for alias, struct in dim_structs.items()
                }
            )
        )

    slices = split_into_slices(Slice(facts_df, dimensions, affected_hours))
    wide_slices = run_concurrently(
        warehouse.spark,
        lambda hour_slice: (join_new_rows(hour_slice), hour_slice.hours),
        slices,
    )
    warehouse.batched(config.wide_table).add_slices(wide_slices, batch_id)


def run_on_landing(warehouse: Warehouse, config: StarConfig) -> DataStreamWriter:
    """Run the star job whenever all batches for an hour have landed, or one is redelivered.

    Batches are loaded as they land. A rejected batch fails only its own hour and blocks no others.
    """
    sources = {name.lower(): name for name in config.source_names}

    def process_batch(arrivals: DataFrame, _: int) -> None:
        latest_df = arrivals.groupBy(HOUR, _SOURCE).agg(
            coalesce(F.max("landed_at"), lit(0))
        )
        sorted_arrivals = sorted(
            (landed_at, hour, table) for hour, table, landed_at in latest_df.collect()
        )
        batches = [
            (sources[table], hour)
            for _, hour, table in sorted_arrivals
            if table in sources and warehouse.landing.table(table).has(hour)
        ]
        if processed_hours := process_landed_batches(warehouse, config, batches):
            log.info("ran %s for %s", config.dataset, ", ".join(processed_hours))

    checkpoint_name = f"{config.wide_table}_on_landing"
    return for_each_batch(
        warehouse.landing.arrivals(), warehouse, checkpoint_name, process_batch
    )
