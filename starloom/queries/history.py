"""Queries that backfill hourly wide rows and totals, and refresh them after reruns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, when

from starloom.execution import run_concurrently
from starloom.functions.hours import HOUR
from starloom.operators.reruns import RERUN_ID_COLUMN, get_latest_completed_reruns
from starloom.operators.snapshots import hours_in
from starloom.operators.star import flatten
from starloom.operators.totals import counts, totals
from starloom.plans.backlog import DONE, process_landed_batches, get_run_status_table
from starloom.plans.config import BUNDLED_CONFIG_DIR, load_config
from starloom.plans.history import (
    backfill_runs,
    backfill_semantic,
    backfill_wide,
    get_history_table,
    refresh_hourly_totals,
    store_hourly_totals,
)
from starloom.plans.star_run import read_stored_tables
from starloom.queries.common import (
    FACT,
    FACTS_AFTER_RERUNS_SQL,
    STAR_CONFIG,
    TOTALS_SQL,
    WIDE_SQL,
    WINNERS_SQL,
    overwrite_hours_sql,
    read_semantic_histories,
    read_sources,
    read_star,
    semantic_history_sql,
    wide_sql,
    move_columns_first,
)
from starloom.sources.inputs import read_tables
from starloom.sources.warehouse import Warehouse


def backfill_wide_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the wide history table for every hour and return it flattened."""
    tables = read_sources(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    backfill_wide(
        warehouse, STAR_CONFIG, tables, hours_in(tables[FACT]), only_missing=True
    )
    return flatten(
        move_columns_first(
            get_history_table(warehouse, STAR_CONFIG.wide_table).read(), HOUR
        )
    )


BACKFILL_WIDE_HISTORY_SQL = f"SELECT * FROM {WIDE_SQL}"


def backfill_semantic_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all three semantic history tables for every hour and return their union."""
    tables = read_sources(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    backfill_semantic(warehouse, STAR_CONFIG, tables, hours_in(tables[FACT]))
    return read_semantic_histories(warehouse)


BACKFILL_SEMANTIC_HISTORY_SQL = semantic_history_sql(WIDE_SQL)


def refresh_totals_after_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly totals, then recompute only the hours that completed reruns replaced."""
    facts, dimensions = read_star(spark, data_dir)
    reruns, rerun_log = read_tables(spark, data_dir, "fact_reruns", "rerun_log")
    table = Warehouse.scratch(spark).hourly("hourly_totals")
    group_keys = ["dim_2.code1"]
    store_hourly_totals(table, facts, dimensions, group_keys, hours_in(facts))
    refresh_hourly_totals(
        table, reruns, dimensions, group_keys, get_latest_completed_reruns(rerun_log)
    )
    return move_columns_first(table.read(), HOUR, "dim_2_code1", RERUN_ID_COLUMN)


REFRESH_TOTALS_AFTER_RERUNS_SQL = f"""
SELECT partition_time, dim_2_code1, rerun_id, count(*) AS row_count, {TOTALS_SQL}
FROM {wide_sql(FACTS_AFTER_RERUNS_SQL)} LEFT JOIN {WINNERS_SQL} USING (partition_time)
GROUP BY ALL
"""


def configured_join_star_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every hour with a lenient join config that drops fewer facts, and return the totals.

    The first dimension is optional, and the other two may fall back to an earlier snapshot.
    """
    config = load_config(BUNDLED_CONFIG_DIR / "lenient_star.toml")
    tables = read_sources(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    backfill_runs(warehouse, config, tables, hours_in(tables[FACT]))
    return read_semantic_histories(warehouse)


CONFIGURED_JOIN_STAR_RUNS_SQL = semantic_history_sql("""(
    SELECT f.*, a.code1 AS dim_1_code1, a.code2 AS dim_1_code2, b.code1 AS dim_2_code1
    FROM (
        SELECT * FROM fact_table
        ASOF JOIN (SELECT DISTINCT partition_time AS at_2 FROM dimension_2)
            ON partition_time >= at_2
        ASOF JOIN (SELECT DISTINCT partition_time AS at_3 FROM dimension_3)
            ON partition_time >= at_3
    ) f
    LEFT JOIN dimension_1 a ON a.partition_time = f.partition_time AND a.id = f.id_1
    JOIN dimension_2 b ON b.partition_time = at_2 AND b.id = f.id_2
    JOIN dimension_3 c ON c.partition_time = at_3 AND c.id = f.id_3
)""")


def sql_semantic_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a SQL-defined semantic table of hourly active and new member counts per code."""
    config = load_config(BUNDLED_CONFIG_DIR / "member_activity.toml")
    tables = read_sources(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    hours = hours_in(tables[FACT])
    # Partition the facts by hour so that each run can read its lookback window cheaply.
    warehouse.hourly(FACT).load(tables[FACT], hours)
    backfill_runs(
        warehouse, config, {**tables, FACT: warehouse.hourly(FACT).read()}, hours
    )
    return get_history_table(warehouse, "member_activity").read().drop(HOUR)


SQL_SEMANTIC_HISTORY_SQL = f"""
WITH seen AS (SELECT DISTINCT id_1, strptime(partition_time, '%Y%m%d%H') AS seen_at FROM fact_table)
SELECT run_start, dim_1_code1, count(DISTINCT id_1) AS member_count,
    count(DISTINCT id_1) FILTER (NOT EXISTS (
        FROM seen
        WHERE seen.id_1 = w.id_1 AND date_diff('hour', seen_at, run_start) BETWEEN 1 AND 24
    )) AS new_members,
    sum(metric_1) AS total_metric_1
FROM (SELECT *, strptime(partition_time, '%Y%m%d%H') AS run_start FROM {WIDE_SQL}) w
GROUP BY run_start, dim_1_code1
"""


def catch_up_star_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process a backlog of landed batches with mixed schemas and report each hour's outcome.

    The evolved facts and the retyped second dimension override their source tables for the hours
    they cover. A retyped batch is rejected, which fails only that hour.
    """
    tables = read_sources(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    override_dfs = read_tables(spark, data_dir, "fact_evolved", "dimension_2_retyped")
    overrides = dict(zip([FACT, "dimension_2"], override_dfs))

    def land_table(name: str) -> list[tuple[str, str]]:
        warehouse.hourly(name).load(tables[name], [])
        landed_hours = set()
        for df in (
            [overrides[name], tables[name]] if name in overrides else [tables[name]]
        ):
            hours = sorted(set(hours_in(df)) - landed_hours)
            warehouse.landing.land(name, df, hours)
            landed_hours.update(hours)
        return [(name, hour) for hour in landed_hours]

    backlog = [
        batch
        for batches in run_concurrently(spark, land_table, tables)
        for batch in batches
    ]
    if not process_landed_batches(
        warehouse, STAR_CONFIG, sorted(backlog, key=lambda batch: batch[1])
    ):
        backfill_wide(warehouse, STAR_CONFIG, tables, [])
    return _summarize_run_outcomes(warehouse)


def _summarize_run_outcomes(warehouse: Warehouse) -> DataFrame:
    facts, *dimensions = read_stored_tables(warehouse, STAR_CONFIG).values()
    if "metric_6" not in facts.columns:
        facts = facts.withColumn("metric_6", lit(None).cast("double"))
    wide_df = get_history_table(warehouse, STAR_CONFIG.wide_table).read()
    count_columns = [
        "fact_rows",
        *(f"{dim.alias}_rows" for dim in STAR_CONFIG.dimensions),
    ]
    report = get_run_status_table(warehouse, STAR_CONFIG).read()
    for hourly_stats in (
        totals(facts, [HOUR], ["metric_6"], count=True).toDF(
            HOUR, count_columns[0], "fact_total_metric_6"
        ),
        *(
            counts(df, [HOUR]).toDF(HOUR, name)
            for df, name in zip(dimensions, count_columns[1:])
        ),
        totals(wide_df, [HOUR], ["metric_1"], count=True).toDF(
            HOUR, "wide_rows", "wide_total"
        ),
    ):
        report = report.join(broadcast(hourly_stats), HOUR, "left")
    is_done = col("status") == DONE
    return report.fillna(0, [*count_columns, "wide_rows"]).select(
        HOUR,
        "status",
        *count_columns,
        "fact_total_metric_6",
        when(is_done, col("wide_rows")).alias("wide_rows"),
        when(is_done, col("wide_total")).alias("wide_total_metric_1"),
    )


CATCH_UP_STAR_RUNS_SQL = f"""
WITH facts AS {overwrite_hours_sql(FACT, "fact_evolved")},
landed AS (
    SELECT partition_time, 'fact' AS batch, metric_6 FROM facts
    UNION ALL SELECT partition_time, 'dim_1', NULL FROM dimension_1
    UNION ALL SELECT partition_time, 'dim_2', NULL
        FROM dimension_2 ANTI JOIN dimension_2_retyped USING (partition_time)
    UNION ALL SELECT partition_time, 'dim_3', NULL FROM dimension_3
    UNION ALL SELECT partition_time, 'refused', NULL FROM dimension_2_retyped
),
runs AS (
    SELECT partition_time,
        CASE WHEN bool_or(batch = 'refused') THEN 'failed'
            WHEN count(DISTINCT batch) < 4 THEN 'incomplete' ELSE 'done' END AS status,
        count(*) FILTER (batch = 'fact') AS fact_rows,
        count(*) FILTER (batch = 'dim_1') AS dim_1_rows,
        count(*) FILTER (batch = 'dim_2') AS dim_2_rows,
        count(*) FILTER (batch = 'dim_3') AS dim_3_rows,
        sum(metric_6) AS fact_total_metric_6
    FROM landed GROUP BY partition_time
)
SELECT runs.*, if(status = 'done', coalesce(size, 0), NULL) AS wide_rows,
    if(status = 'done', total, NULL) AS wide_total_metric_1
FROM runs LEFT JOIN (
    SELECT partition_time, count(*) AS size, sum(metric_1) AS total
    FROM {wide_sql("facts")} GROUP BY ALL
) USING (partition_time)
"""
