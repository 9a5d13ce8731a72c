"""Hourly star schema job: ingest the sources, then build the wide table and the semantic tables.

The wide and semantic tables hold only the most recently executed run, even if it was for an
older hour. ``starloom.plans.history`` retains them for every hour.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.execution import run_concurrently
from starloom.functions.columns import WEIGHT
from starloom.functions.hours import EARLIEST_HOUR, HOUR, validate_hour
from starloom.operators.audits import compare_groups
from starloom.operators.frames import union_with_label, union_all
from starloom.operators.slices import Slice, split_into_slices
from starloom.operators.star import Dimension, configured_join, whole_table_join
from starloom.operators.totals import totals
from starloom.plans.config import SourceTable, StarConfig, load_config
from starloom.plans.ingest import ingest, load_landed
from starloom.plans.transforms import run_statement
from starloom.sources.batched import BatchedTable
from starloom.sources.generator import generate_table
from starloom.sources.inputs import read_table
from starloom.sources.tables import BATCH_ID
from starloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]
"""Source DataFrames of a star schema, keyed by table name."""


def run_star_job(
    spark: SparkSession,
    config_file: str | Path,
    hour: str,
    *,
    data_dir: str | None = None,
    root: str | None = None,
) -> Warehouse:
    """Run the star schema job defined in ``config_file`` for one hour and return its warehouse.

    Batches that are not generated are read from ``data_dir``. The warehouse is located at
    ``root``, or in a scratch folder by default. The run key is validated before any write.
    """
    validate_hour(hour)
    config = load_config(config_file)
    batches = get_source_batches(spark, config, hour, data_dir)
    if root is None:
        warehouse = Warehouse.scratch(spark, config.dataset)
    else:
        warehouse = Warehouse(spark, root, config.dataset)
    run_hour(warehouse, config, hour, batches)
    return warehouse


def get_source_batches(
    spark: SparkSession, config: StarConfig, hour: str, data_dir: str | None = None
) -> Tables:
    """Return each source table's input batch for a run, generated or read from ``data_dir``."""

    def get_batch(table: SourceTable) -> DataFrame:
        if table.generate is not None:
            return generate_table(
                spark, table.generate, f"{config.seed}/{table.name}/{hour}"
            )
        if data_dir is None:
            raise ValueError(
                f"{table.name} is not generated, so the job needs a data folder"
            )
        return read_table(spark, data_dir, table.name)

    return dict(
        zip(config.source_names, run_concurrently(spark, get_batch, config.sources))
    )


def run_hour(
    warehouse: Warehouse, config: StarConfig, hour: str, batches: Tables
) -> None:
    """Ingest ``batches`` under a run key, then rebuild the wide and semantic tables for it.

    Inputs with a run key column are filtered to that hour; other inputs are ingested in full.
    Tables missing from ``batches`` keep their stored data, so a correction only needs to
    include the tables that changed.
    """
    validate_hour(hour)
    if unknown_tables := batches.keys() - config.source_names:
        raise ValueError(
            f"not source tables of {config.dataset}: {sorted(unknown_tables)}"
        )

    def ingest_batch(name: str) -> None:
        batch_df = batches[name]
        keyed_df = (
            batch_df
            if HOUR in batch_df.columns
            else batch_df.withColumn(HOUR, lit(hour))
        )
        ingest(warehouse, name, keyed_df, [hour])
        log.info("ingested %s for %s", name, hour)

    run_concurrently(warehouse.spark, ingest_batch, batches)
    rebuild_derived(warehouse, config, hour)


def resume_hour(warehouse: Warehouse, config: StarConfig, hour: str) -> None:
    """Resume a run interrupted after its batches landed, using only the stored files."""
    validate_hour(hour)
    run_concurrently(
        warehouse.spark,
        lambda name: load_landed(warehouse, name, [hour]),
        config.source_names,
    )
    rebuild_derived(warehouse, config, hour)


def rebuild_derived(warehouse: Warehouse, config: StarConfig, hour: str) -> None:
    """Rebuild the wide table from the loaded sources, then every semantic table from it."""
    rebuild_wide_table(warehouse, config, hour, read_stored_tables(warehouse, config))
    rebuild_semantic_tables(warehouse, config)


def rebuild_semantic_tables(warehouse: Warehouse, config: StarConfig) -> None:
    """Rebuild every semantic table from the stored wide table."""
    run_concurrently(
        warehouse.spark,
        lambda table: rebuild_semantic_table(warehouse, config, table.name),
        config.semantic_tables,
    )


def rebuild_wide_table(
    warehouse: Warehouse, config: StarConfig, hour: str, tables: Tables
) -> DataFrame:
    """Overwrite the wide table with one hour's join of ``tables`` and return the stored result."""
    wide_df = wide_rows(config, tables, [hour]).drop(HOUR)
    stored_df = warehouse.replaced(config.wide_table).replace(wide_df, label=hour)
    log.info("rebuilt %s for %s", config.wide_table, hour)
    return stored_df


def wide_rows(config: StarConfig, tables: Tables, hours: Sequence[str]) -> DataFrame:
    """Return the result of the configured join for ``hours``, including the run key column."""
    fact_df = tables[config.fact.name]
    dimensions = build_dimensions(config, tables)
    if query := config.wide_query:
        build_params = partial(_build_query_params, config, query, tables=tables)
        return union_hourly_runs(
            lambda hour: run_statement(fact_df.sparkSession, query, build_params(hour)),
            hours,
        )
    if config.join_whole_tables:
        return union_hourly_runs(
            lambda _: whole_table_join(fact_df.drop(HOUR), dimensions), hours
        )
    return configured_join(fact_df, dimensions, hours)


def build_wide_slices(
    config: StarConfig, tables: Tables, hours: Sequence[str]
) -> list[tuple[DataFrame, Sequence[str]]]:
    """Return ``wide_rows`` as ``(df, hours)`` slices chosen to minimize join and write cost."""
    if config.wide_query or config.join_whole_tables:
        return [(wide_rows(config, tables, hours), hours)]
    full_slice = Slice(
        tables[config.fact.name], build_dimensions(config, tables), hours
    )
    spark = full_slice.facts.sparkSession
    return run_concurrently(
        spark,
        lambda part: (configured_join(*part), part.hours),
        split_into_slices(full_slice),
    )


def union_hourly_runs(
    build_run: Callable[[str], DataFrame], hours: Sequence[str]
) -> DataFrame:
    """Union each hour's result, adding its run key. With no hours, return the columns but no rows."""
    run_dfs = (
        build_run(hour).withColumn(HOUR, lit(hour)) for hour in hours or [EARLIEST_HOUR]
    )
    return union_all(run_dfs) if hours else next(run_dfs).limit(0)


def rebuild_semantic_table(
    warehouse: Warehouse, config: StarConfig, name: str
) -> DataFrame:
    """Rebuild one semantic table from the stored wide table and return the stored result."""
    stored_df = warehouse.replaced(name).replace(
        _compute_expected_rows(warehouse, config, name)
    )
    log.info("rebuilt %s", name)
    return stored_df


def check_semantic_tables(warehouse: Warehouse, config: StarConfig) -> DataFrame:
    """Reconcile every stored semantic table against the current wide table, group by group.

    They differ if a run was interrupted between the two steps; use ``resume_hour`` to recover.
    """

    def reconcile_table(name: str) -> DataFrame:
        expected_df = _compute_expected_rows(warehouse, config, name)
        table = warehouse.replaced(name)
        return compare_groups(
            expected_df, table.read() if table.attach() else expected_df.limit(0)
        )

    if not config.semantic_tables:
        raise ValueError(f"{config.dataset} has no semantic table to check")
    names = [table.name for table in config.semantic_tables]
    return union_with_label(
        {name: reconcile_table(name) for name in names}, "semantic_table"
    )


def _compute_expected_rows(
    warehouse: Warehouse, config: StarConfig, name: str
) -> DataFrame:
    table_config = config.semantic_table(name)
    wide_table = warehouse.replaced(config.wide_table)
    tables = read_stored_tables(
        warehouse,
        config,
        _find_referenced_sources(config, table_config.query or "").values(),
    )
    return build_semantic_rows(
        config, name, wide_table.read(), wide_table.label(), tables
    )


def build_semantic_rows(
    config: StarConfig,
    name: str,
    wide_df: DataFrame,
    hour: str = "",
    tables: Tables | None = None,
) -> DataFrame:
    """Compute a semantic table from ``wide_df``. Its query may require ``hour`` and ``tables``."""
    table_config = config.semantic_table(name)
    if table_config.query is None:
        return totals(
            wide_df,
            table_config.group_by,
            table_config.metrics,
            count=table_config.count,
        )
    if table_config.weighted_fields is not None and WEIGHT not in wide_df.columns:
        wide_df = wide_df.withColumn(WEIGHT, lit(1).cast("bigint"))
    params = {
        **_build_query_params(config, table_config.query, hour, tables or {}),
        **table_config.params,
    }
    return run_statement(
        wide_df.sparkSession, table_config.query, {**params, "wide_table": wide_df}
    )


def _find_referenced_sources(config: StarConfig, query: str) -> dict[str, str]:
    source_by_param = {
        **{name: name for name in config.source_names},
        "fact_table": config.fact.name,
    }
    return {
        param: name for param, name in source_by_param.items() if f":{param}" in query
    }


def _build_query_params(
    config: StarConfig, query: str, hour: str, tables: Tables
) -> dict:
    sources = {
        param: tables[name]
        for param, name in _find_referenced_sources(config, query).items()
    }
    return {"run_hour": hour, **sources}


def read_stored_tables(
    warehouse: Warehouse, config: StarConfig, names: Iterable[str] | None = None
) -> Tables:
    """Read all hours of the loaded or streamed source tables, optionally limited to ``names``."""

    def read_source(name: str) -> DataFrame:
        table = warehouse.partitioned(name)
        return (
            table.read().drop(BATCH_ID)
            if isinstance(table, BatchedTable)
            else table.read()
        )

    names = config.source_names if names is None else list(dict.fromkeys(names))
    return dict(zip(names, run_concurrently(warehouse.spark, read_source, names)))


def build_dimensions(config: StarConfig, tables: Tables) -> list[Dimension]:
    """Build the configured dimensions from the DataFrames in ``tables``."""
    return [
        Dimension(
            tables[dim_config.name],
            dim_config.foreign_key,
            dim_config.alias,
            dim_config.key,
            optional=dim_config.optional,
            earlier_snapshot=dim_config.earlier_snapshot,
        )
        for dim_config in config.dimensions
    ]
