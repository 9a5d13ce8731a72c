"""Queries that run the star job, or its individual steps, for the latest fact partition."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.reruns import (
    RERUN_ID_COLUMN,
    select_last_rerun,
    get_latest_completed_reruns,
    filter_rerun_rows,
)
from starloom.operators.snapshots import get_latest_hour
from starloom.operators.star import flatten
from starloom.plans.config import BUNDLED_CONFIG_DIR, load_config
from starloom.plans.ingest import ingest_all_hours
from starloom.plans.star_run import (
    check_semantic_tables,
    rebuild_derived,
    rebuild_semantic_table,
    rebuild_semantic_tables,
    rebuild_wide_table,
    run_hour,
    run_star_job,
    build_semantic_rows,
    get_source_batches,
)
from starloom.plans.transforms import transform_to_table
from starloom.queries.common import (
    FACT,
    FACTS_AFTER_RERUNS_SQL,
    LAST_HOUR_SQL,
    LAST_WIDE_SQL,
    STAR_CONFIG,
    STAR_CONFIG_PATH,
    TOTALS_SQL,
    WIDE_SQL,
    read_sources,
    read_weighted,
    semantic_history_sql,
    union_semantic_tables,
    wide_sql,
)
from starloom.sources.generator import TableShape, generate_table
from starloom.sources.inputs import read_table, read_tables
from starloom.sources.warehouse import Warehouse


def hourly_star_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full star job for the latest hour and return the union of its three semantic tables.

    The four batches are landed and loaded, joined into the stored wide table, and aggregated.
    """
    hour = get_latest_hour(read_table(spark, data_dir, FACT))
    warehouse = run_star_job(spark, STAR_CONFIG_PATH, hour, data_dir=data_dir)
    table_names = [table.name for table in STAR_CONFIG.semantic_tables]
    return union_semantic_tables(
        {name: warehouse.replaced(name).read() for name in table_names}
    )


HOURLY_STAR_RUN_SQL = f"""
SELECT * EXCLUDE (partition_time, row_count) FROM ({semantic_history_sql(LAST_WIDE_SQL)})
"""


def _create_warehouse_with_wide_table(spark: SparkSession, data_dir: str) -> Warehouse:
    tables = read_sources(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    rebuild_wide_table(warehouse, STAR_CONFIG, get_latest_hour(tables[FACT]), tables)
    return warehouse


def build_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest hour's facts with one struct per dimension, and return them flattened."""
    return flatten(
        _create_warehouse_with_wide_table(spark, data_dir)
        .replaced(STAR_CONFIG.wide_table)
        .read()
    )


BUILD_WIDE_TABLE_SQL = f"SELECT * EXCLUDE (partition_time) FROM {LAST_WIDE_SQL}"


def semantic_code_1_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the totals by the fact's ``code1`` from the stored wide table."""
    warehouse = _create_warehouse_with_wide_table(spark, data_dir)
    return rebuild_semantic_table(warehouse, STAR_CONFIG, "semantic_code_1_totals")


SEMANTIC_CODE_1_TOTALS_SQL = (
    f"SELECT code1, {TOTALS_SQL} FROM {LAST_WIDE_SQL} GROUP BY ALL"
)


def semantic_dim_1_code_1_2_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the totals by ``dim_1.code1`` and ``dim_1.code2`` from the stored wide table."""
    warehouse = _create_warehouse_with_wide_table(spark, data_dir)
    return rebuild_semantic_table(
        warehouse, STAR_CONFIG, "semantic_dim_1_code_1_2_totals"
    )


SEMANTIC_DIM_1_CODE_1_2_TOTALS_SQL = f"""
SELECT dim_1_code1, dim_1_code2, {TOTALS_SQL} FROM {LAST_WIDE_SQL} GROUP BY ALL
"""


def semantic_dim_2_code_1_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the totals by ``dim_2.code1`` from the stored wide table."""
    warehouse = _create_warehouse_with_wide_table(spark, data_dir)
    return rebuild_semantic_table(
        warehouse, STAR_CONFIG, "semantic_dim_2_code_1_totals"
    )


SEMANTIC_DIM_2_CODE_1_TOTALS_SQL = f"""
SELECT dim_2_code1, {TOTALS_SQL} FROM {LAST_WIDE_SQL} GROUP BY ALL
"""


def semantic_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the derived tables and reconcile each semantic table against the wide table."""
    warehouse = _create_warehouse_with_wide_table(spark, data_dir)
    rebuild_semantic_tables(warehouse, STAR_CONFIG)
    return check_semantic_tables(warehouse, STAR_CONFIG)


SEMANTIC_TOTALS_CHECK_SQL = f"""
SELECT semantic_table, count(row_count) AS group_count, 0::BIGINT AS differing_groups,
    true AS agrees
FROM (SELECT unnest({[table.name for table in STAR_CONFIG.semantic_tables]}) AS semantic_table)
LEFT JOIN ({semantic_history_sql(LAST_WIDE_SQL)}) USING (semantic_table)
GROUP BY semantic_table
"""


def two_dimension_count_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the latest hour of a two-dimension star, join the full tables and count by code."""
    hour = get_latest_hour(read_table(spark, data_dir, FACT))
    warehouse = run_star_job(
        spark, BUNDLED_CONFIG_DIR / "two_dimension_count.toml", hour, data_dir=data_dir
    )
    return warehouse.replaced("code_1_counts").read()


TWO_DIMENSION_COUNT_RUN_SQL = f"""
SELECT f.code1, count(*) AS row_count
FROM fact_table f
JOIN dimension_1 a ON a.partition_time = f.partition_time AND a.id = f.id_1
JOIN dimension_2 b ON b.partition_time = f.partition_time AND b.id = f.id_2
WHERE f.partition_time = {LAST_HOUR_SQL}
GROUP BY ALL
"""


def generate_source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic synthetic fact table with the same row count as the real one."""
    row_count = read_table(spark, data_dir, FACT).count()
    return generate_table(spark, TableShape(row_count, keys=3, codes=3, metrics=5))


def generated_star_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full star job on one synthetic hour with as many rows as the entire fact table.

    Returns the stored wide table, flattened. Every generated key matches exactly one dimension row.
    """
    facts = read_table(spark, data_dir, FACT)
    config = load_config(BUNDLED_CONFIG_DIR / "generated_star.toml")
    shape = replace(config.fact.generate, rows=facts.count())
    config = replace(config, fact=replace(config.fact, generate=shape))
    hour = get_latest_hour(facts)
    warehouse = Warehouse.scratch(spark, config.dataset)
    run_hour(warehouse, config, hour, get_source_batches(spark, config, hour))
    return flatten(warehouse.replaced(config.wide_table).read())


def rerun_old_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the latest hour, then apply the last completed rerun with its corrected facts.

    Returns the stored totals by the fact's ``code1``, which then cover only the rerun's hour.
    """
    tables = read_sources(spark, data_dir)
    reruns, rerun_log = read_tables(spark, data_dir, "fact_reruns", "rerun_log")
    warehouse = Warehouse.scratch(spark)
    ingest_all_hours(warehouse, tables)
    rebuild_derived(warehouse, STAR_CONFIG, get_latest_hour(tables[FACT]))
    for hour, rerun_id in select_last_rerun(
        get_latest_completed_reruns(rerun_log)
    ).items():
        corrected_df = filter_rerun_rows(reruns, {hour: rerun_id}).drop(RERUN_ID_COLUMN)
        run_hour(warehouse, STAR_CONFIG, hour, {FACT: corrected_df})
    return warehouse.replaced("semantic_code_1_totals").read()


RERUN_OLD_HOUR_SQL = f"""
SELECT code1, {TOTALS_SQL}
FROM {wide_sql(FACTS_AFTER_RERUNS_SQL)}
WHERE partition_time = coalesce(
    (SELECT arg_max(partition_time, rerun_id) FROM rerun_log WHERE completed), {LAST_HOUR_SQL}
)
GROUP BY ALL
"""


def dimension_weighted_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a SQL-defined semantic table that sums quantity times price across all hours."""
    config = load_config(BUNDLED_CONFIG_DIR / "weighted_star.toml")
    table = config.semantic_table("dimension_weighted_totals")
    totals_df = build_semantic_rows(
        config, table.name, read_weighted(spark, data_dir, *table.weighted_fields)
    )
    return Warehouse.scratch(spark).replaced(table.name).replace(totals_df)


DIMENSION_WEIGHTED_TOTALS_SQL = f"""
SELECT dim_1_code2, dim_3_code1, count(*) AS row_count, sum(metric_1) AS total_weight,
    sum(metric_1 * dim_1_metric_1) AS total_value,
    total_value / nullif(total_weight, 0) AS weighted_rate
FROM {WIDE_SQL}
WHERE metric_1 * dim_1_metric_1 IS NOT NULL
GROUP BY dim_1_code2, dim_3_code1
"""


def sql_transform_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table twice with parameterized SQL over the facts and return its contents.

    The first query is an inline row count. The second comes from a file, which takes precedence
    over inline SQL. It aggregates facts at or above a threshold, replacing both data and schema.
    """
    destination = Warehouse.scratch(spark).replaced("fact_summary")
    source_params = {"source": read_table(spark, data_dir, FACT)}
    count_query = "SELECT count(*) AS fact_rows FROM IDENTIFIER(:source)"
    transform_to_table(destination, query=count_query, params=source_params)
    query_path = BUNDLED_CONFIG_DIR / "totals_from_floor.sql"
    return transform_to_table(
        destination,
        query_file=query_path,
        query=count_query,
        params={**source_params, "floor": 50},
    )


SQL_TRANSFORM_TO_TABLE_SQL = """
SELECT partition_time, code3, count(*) AS row_count, sum(metric_1) AS total_metric_1
FROM fact_table
WHERE metric_1 >= 50
GROUP BY ALL
"""
