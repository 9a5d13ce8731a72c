"""Ingestion queries: reruns, schema evolution, quarantine, table recovery and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from starloom.execution import run_concurrently
from starloom.functions.hours import HOUR, hour_folder
from starloom.operators.frames import union_with_label, union_all
from starloom.operators.reruns import (
    RERUN_ID_COLUMN,
    select_last_rerun,
    get_latest_reruns,
    get_latest_completed_reruns,
    filter_rerun_rows,
)
from starloom.operators.snapshots import hours_in
from starloom.operators.totals import ROW_COUNT, counts, totals
from starloom.operators.validation import OK, VERDICT
from starloom.plans.ingest import (
    ingest,
    ingest_all_hours,
    ingest_reruns,
    load_repaired,
    load_validated,
    try_load_hours,
    get_quarantine_name,
)
from starloom.plans.retention import expire_hours
from starloom.queries.common import (
    FACT,
    FACTS_AFTER_RERUNS_SQL,
    LAST_HOUR_SQL,
    NEWEST_RERUN_ROWS_SQL,
    STAR_CONFIG,
    reorder_source_columns,
    overwrite_hours_sql,
    read_sources,
)
from starloom.sources.folders import staged
from starloom.sources.inputs import read_table, read_tables
from starloom.sources.warehouse import Warehouse

_EVOLVED_COLUMNS_SQL = """
    id, id_1, id_2, id_3, code1, code2, code3,
    metric_1, metric_2, metric_3, metric_4, metric_5, metric_6, partition_time
"""


def _all_tables_sql(facts_sql: str = FACT) -> str:
    sources = {name: name for name in STAR_CONFIG.source_names} | {FACT: facts_sql}
    selects = (
        f"SELECT '{name}' AS table_name, * FROM {relation}"
        for name, relation in sources.items()
    )
    return f"({' UNION ALL BY NAME '.join(selects)})"


def ingest_table_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all facts, then ingest the last rerun's batch twice, and return the full table.

    The batch overwrites only its own hourly partition. Ingesting it is idempotent.
    """
    facts, reruns = read_tables(spark, data_dir, FACT, "fact_reruns")
    warehouse = Warehouse.scratch(spark)
    ingest(warehouse, FACT, facts, hours_in(facts))
    last_rerun = select_last_rerun(get_latest_reruns(reruns))
    for _ in range(2):
        ingest_reruns(warehouse, FACT, reruns, last_rerun)
    return warehouse.hourly(FACT).read()


_LAST_BATCH_SQL = """(
    SELECT * EXCLUDE (rerun_id) FROM fact_reruns
    QUALIFY rank() OVER (ORDER BY rerun_id DESC, partition_time DESC) = 1
)"""

INGEST_TABLE_HOUR_SQL = f"SELECT * FROM {overwrite_hours_sql(FACT, _LAST_BATCH_SQL)}"


def apply_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rerun log to the ingested facts and return the full table.

    Each hour's latest completed rerun overwrites its partition. An empty rerun clears it.
    """
    facts, reruns, rerun_log = read_tables(
        spark, data_dir, FACT, "fact_reruns", "rerun_log"
    )
    warehouse = Warehouse.scratch(spark)
    ingest(warehouse, FACT, facts, hours_in(facts))
    ingest_reruns(warehouse, FACT, reruns, get_latest_completed_reruns(rerun_log))
    return warehouse.hourly(FACT).read()


APPLY_RERUNS_SQL = f"SELECT * FROM {FACTS_AFTER_RERUNS_SQL}"


def land_all_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four source tables to the landing zone twice and summarize each partition."""
    tables = read_sources(spark, data_dir)
    landing = Warehouse.scratch(spark).landing

    def land_twice(name: str) -> DataFrame:
        hours = hours_in(tables[name])
        for _ in range(2):
            landing.land(name, tables[name], hours)
        landed_df = landing.table(name).read() if hours else tables[name]
        return landed_df.select(HOUR, "id", "metric_1")

    combined_df = union_with_label(
        dict(zip(tables, run_concurrently(spark, land_twice, tables))), "table_name"
    )
    partition_stats = combined_df.groupBy("table_name", HOUR).agg(
        count("*").alias(ROW_COUNT),
        count_distinct("id").alias("distinct_ids"),
        F.sum("metric_1").alias("total_metric_1"),
    )
    folder = hour_folder(col("table_name"), col(HOUR)).alias("folder")
    return partition_stats.select(
        "table_name", HOUR, folder, ROW_COUNT, "distinct_ids", "total_metric_1"
    )


LAND_ALL_HOURS_SQL = f"""
SELECT table_name, partition_time, table_name || '/partition_time=' || partition_time AS folder,
    count(*) AS row_count, count(DISTINCT id) AS distinct_ids, sum(metric_1) AS total_metric_1
FROM {_all_tables_sql()}
GROUP BY ALL
"""


def load_added_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load batches that add ``metric_6`` to the fact schema; older partitions read it as null."""
    facts, evolved_df = read_tables(spark, data_dir, FACT, "fact_evolved")
    table = Warehouse.scratch(spark).hourly(FACT)
    table.load(facts)
    table.load(evolved_df)
    return table.read()


LOAD_ADDED_COLUMNS_SQL = (
    f"SELECT {_EVOLVED_COLUMNS_SQL} FROM {overwrite_hours_sql(FACT, 'fact_evolved')}"
)


def load_relaxed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load late batches with the old schema into an evolved table; missing columns are null."""
    evolved_df, reruns = read_tables(spark, data_dir, "fact_evolved", "fact_reruns")
    table = Warehouse.scratch(spark).hourly(FACT)
    table.load(evolved_df)
    latest_reruns = get_latest_reruns(reruns)
    table.load(
        filter_rerun_rows(reruns, latest_reruns).drop(RERUN_ID_COLUMN),
        sorted(latest_reruns),
    )
    return reorder_source_columns(table.read())


LOAD_RELAXED_COLUMNS_SQL = f"""
SELECT {_EVOLVED_COLUMNS_SQL} FROM {overwrite_hours_sql("fact_evolved", NEWEST_RERUN_ROWS_SQL)}
"""


def load_reject_type_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to load batches with a string ``metric_1``, and show that the dimension is unchanged.

    Returns, per hour, the load status and a summary of the table after the attempt.
    """
    existing_df, incoming_df = read_tables(
        spark, data_dir, "dimension_2", "dimension_2_retyped"
    )
    table = Warehouse.scratch(spark).hourly("dimension_2")
    table.load(existing_df)
    outcomes = try_load_hours(table, incoming_df, hours_in(incoming_df))
    sides = {
        "offered": incoming_df.select(HOUR),
        "stored": table.read().select(HOUR, "metric_1"),
    }
    hourly_stats = (
        union_with_label(sides, "side")
        .groupBy(HOUR)
        .agg(
            *(count_if(col("side") == side).alias(f"{side}_rows") for side in sides),
            F.sum("metric_1").alias("stored_total_metric_1"),
        )
    )
    report = hourly_stats.join(outcomes, HOUR, "left").fillna("untouched", "status")
    return report.select(*outcomes.columns, *hourly_stats.drop(HOUR).columns)


LOAD_REJECT_TYPE_CHANGE_SQL = """
WITH offered AS (SELECT partition_time, count(*) AS size FROM dimension_2_retyped GROUP BY ALL),
kept AS (
    SELECT partition_time, count(*) AS size, sum(metric_1) AS total FROM dimension_2 GROUP BY ALL
)
SELECT partition_time,
    if(offered.size > 0, 'rejected', 'untouched') AS status,
    if(offered.size > 0, 'metric_1', NULL) AS conflict_column,
    coalesce(offered.size, 0) AS offered_rows,
    coalesce(kept.size, 0) AS stored_rows,
    kept.total AS stored_total_metric_1
FROM offered FULL JOIN kept USING (partition_time)
"""


def load_repaired_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the retyped dimension batches after casting their string metric back to a number.

    Rows with unparseable values are quarantined. Returns the full table.
    """
    existing_df, incoming_df = read_tables(
        spark, data_dir, "dimension_2", "dimension_2_retyped"
    )
    warehouse = Warehouse.scratch(spark)
    warehouse.hourly("dimension_2").load(existing_df)
    load_repaired(warehouse, "dimension_2", incoming_df, hours_in(incoming_df))
    return reorder_source_columns(warehouse.hourly("dimension_2").read())


LOAD_REPAIRED_BATCH_SQL = r"""
SELECT * REPLACE (try_cast(trim(metric_1) AS DOUBLE) AS metric_1)
FROM dimension_2_retyped AS batch
WHERE coalesce(regexp_full_match(batch.metric_1, ' *-?[0-9]+(\.[0-9]+)? *'), true)
UNION ALL BY NAME
SELECT * FROM dimension_2 ANTI JOIN dimension_2_retyped USING (partition_time)
"""


def load_validated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the facts that pass row-level validation and quarantine the rest.

    Returns the union of both tables, so every fact appears once with its validation result.
    """
    facts = read_table(spark, data_dir, FACT)
    warehouse = Warehouse.scratch(spark)
    load_validated(warehouse, FACT, facts, hours_in(facts))
    valid_df = warehouse.hourly(FACT).read().withColumn(VERDICT, lit(OK))
    return union_all([valid_df, warehouse.hourly(get_quarantine_name(FACT)).read()])


LOAD_VALIDATED_FACTS_SQL = """
SELECT *, CASE
    WHEN count(*) OVER (PARTITION BY partition_time, id) > 1 THEN 'repeated_id'
    WHEN id_1 IS NULL OR id_2 IS NULL OR id_3 IS NULL THEN 'null_key'
    WHEN list_bool_or([NOT regexp_full_match(c, '[A-Za-z]{10}') FOR c IN [code1, code2, code3]])
        THEN 'bad_code'
    WHEN list_bool_or(
        [m NOT BETWEEN 1 AND 100 FOR m IN [metric_1, metric_2, metric_3, metric_4, metric_5]]
    ) THEN 'bad_metric'
    ELSE 'ok'
END AS verdict
FROM fact_table
"""


def reattach_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load four tables, evolve one, drop their catalog entries and re-register them from files.

    Returns counts and totals per table and hour, read from the reattached tables.
    """
    sources = read_sources(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    tables = {name: warehouse.hourly(name) for name in sources}
    run_concurrently(spark, lambda name: tables[name].load(sources[name]), sources)
    tables[FACT].load(read_table(spark, data_dir, "fact_evolved"))
    for table in tables.values():
        table.detach()
    attached_tables = {
        name.partition(".")[2]: spark.table(name) for name in warehouse.attach()
    }
    # Union with an empty DataFrame so the report columns exist even if no file contains them.
    null_columns = (
        f"string(NULL) AS {HOUR}",
        "double(NULL) AS metric_1",
        "double(NULL) AS metric_6",
    )
    combined_df = union_with_label(
        {"": spark.range(0).selectExpr(*null_columns), **attached_tables}, "table_name"
    )
    return totals(
        combined_df, ["table_name", HOUR], ["metric_1", "metric_6"], count=True
    )


REATTACH_STORED_TABLES_SQL = f"""
SELECT table_name, partition_time, count(*) AS row_count,
    sum(metric_1) AS total_metric_1, sum(metric_6) AS total_metric_6
FROM {_all_tables_sql(overwrite_hours_sql(FACT, "fact_evolved"))}
GROUP BY ALL
"""

RETENTION_HOURS = 48


def expire_old_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete hourly partitions that are more than two days older than the latest facts.

    Partitions are removed from the landing zone and all four tables. Returns row counts per table
    and hour, before and after deletion.
    """
    sources = read_sources(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    ingest_all_hours(warehouse, sources)

    def count_stored_rows(count_column: str) -> DataFrame:
        hour_dfs = {
            name: warehouse.hourly(name).read().select(HOUR) for name in sources
        }
        row_counts = counts(
            union_with_label(hour_dfs, "table_name"), ["table_name", HOUR]
        )
        return row_counts.withColumnRenamed(ROW_COUNT, count_column)

    counts_before = staged(count_stored_rows("rows_before"))
    for latest_hour in warehouse.hourly(FACT).hours()[-1:]:
        for name in sources:
            expire_hours(warehouse, name, latest_hour, RETENTION_HOURS)
    return counts_before.join(
        count_stored_rows("rows_after"), ["table_name", HOUR], "left"
    ).select(
        "table_name",
        HOUR,
        when(isnull("rows_after"), "deleted").otherwise("kept").alias("action"),
        "rows_before",
        coalesce("rows_after", lit(0)).alias("rows_after"),
    )


EXPIRE_OLD_HOURS_SQL = f"""
WITH sizes AS (
    SELECT table_name, partition_time, count(*) AS rows_before,
        strptime(partition_time, '%Y%m%d%H') + INTERVAL {RETENTION_HOURS} HOURS
            < strptime({LAST_HOUR_SQL}, '%Y%m%d%H') AS is_old
    FROM {_all_tables_sql()}
    GROUP BY table_name, partition_time
)
SELECT table_name, partition_time, if(is_old, 'deleted', 'kept') AS action,
    rows_before, if(is_old, 0, rows_before) AS rows_after
FROM sizes
"""
