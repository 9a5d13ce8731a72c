"""Data quality checks for missing, duplicate, unmatched or changed source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.hours import HOUR
from starloom.operators.audits import (
    audit_batch_sizes,
    find_orphan_keys,
    audit_readiness,
    reconcile_join,
    find_duplicate_members,
)
from starloom.operators.frames import union_with_label
from starloom.operators.profiling import profile_columns, detect_schema_drift
from starloom.operators.reruns import (
    diff_rerun_rows,
    diff_rerun_totals,
    get_latest_completed_reruns,
)
from starloom.queries.common import (
    FACT,
    FACTS_AFTER_RERUNS_SQL,
    STAR_CONFIG,
    WIDE_SQL,
    WINNERS_SQL,
    read_sources,
    read_star,
    wide_sql,
)
from starloom.sources.inputs import read_table, read_tables


def run_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which batches exist for each clock hour, to detect gaps before joining."""
    return audit_readiness(*read_star(spark, data_dir))


RUN_READINESS_SQL = """
WITH arrived AS (
    SELECT strptime(partition_time, '%Y%m%d%H') AS moment, source
    FROM (
        SELECT partition_time, 0 AS source FROM fact_table
        UNION ALL SELECT partition_time, 1 FROM dimension_1
        UNION ALL SELECT partition_time, 2 FROM dimension_2
        UNION ALL SELECT partition_time, 3 FROM dimension_3
    )
), clock AS (
    SELECT unnest(generate_series(min(moment), max(moment), INTERVAL 1 HOUR)) AS moment FROM arrived
)
SELECT strftime(moment, '%Y%m%d%H') AS partition_time,
    count(*) FILTER (source = 0) AS fact_rows,
    count(*) FILTER (source = 1) AS dim_1_rows,
    count(*) FILTER (source = 2) AS dim_2_rows,
    count(*) FILTER (source = 3) AS dim_3_rows,
    CASE count(DISTINCT source) WHEN 4 THEN 'ready' WHEN 0 THEN 'no_run' ELSE 'incomplete' END
        AS status
FROM clock LEFT JOIN arrived USING (moment)
GROUP BY moment
"""


def batch_size_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag batches that are missing, or much smaller or larger than preceding batches."""
    return audit_batch_sizes(read_sources(spark, data_dir), history=24, factor=1.5)


_RUN_HOURS_SQL = " UNION ".join(
    f"SELECT partition_time FROM {name}" for name in STAR_CONFIG.source_names
)

BATCH_SIZE_ALERTS_SQL = " UNION ALL ".join(f"""(
    SELECT '{name}' AS table_name, partition_time, coalesce(size, 0) AS row_count,
        median(size) OVER earlier AS usual_rows,
        CASE
            WHEN size IS NULL THEN 'missing'
            WHEN count(size) OVER earlier < 3 THEN NULL
            WHEN size * 1.5 < quantile_cont(size, 0.1) OVER earlier THEN 'short'
            WHEN size > quantile_cont(size, 0.9) OVER earlier * 1.5 THEN 'swollen'
        END AS alert
    FROM ({_RUN_HOURS_SQL})
    LEFT JOIN (SELECT partition_time, count(*) AS size FROM {name} GROUP BY ALL)
        USING (partition_time)
    WINDOW earlier AS (ORDER BY partition_time ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
    )""" for name in STAR_CONFIG.source_names)


def star_join_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row counts and metric totals that the star join drops or fans out, per hour."""
    return reconcile_join(*read_star(spark, data_dir), metric="metric_1")


_FACTOR_SQL = " * ".join(
    f"(SELECT count(*) FROM dimension_{n} WHERE partition_time = f.partition_time AND id = id_{n})"
    for n in (1, 2, 3)
)

STAR_JOIN_RECONCILIATION_SQL = f"""
SELECT partition_time, count(*) AS fact_rows,
    count(*) FILTER (factor = 0) AS dropped_rows,
    count(*) FILTER (factor > 1) AS multiplied_rows,
    sum(factor)::BIGINT AS wide_rows,
    coalesce(sum(metric_1), 0) AS fact_total,
    coalesce(sum(metric_1) FILTER (factor = 0), 0) AS dropped_total,
    coalesce(sum(metric_1 * factor) FILTER (factor > 0), 0) AS wide_total
FROM (SELECT *, {_FACTOR_SQL} AS factor FROM fact_table f)
GROUP BY ALL
"""


def orphan_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmatched foreign keys, with the reason and the metric total the star join drops."""
    return find_orphan_keys(*read_star(spark, data_dir), metric="metric_1")


ORPHAN_FOREIGN_KEYS_SQL = " UNION ALL ".join(f"""
    SELECT {n} AS dimension, partition_time, id_{n} AS key_value,
        CASE
            WHEN id_{n} IS NULL THEN 'null_key'
            WHEN partition_time NOT IN (SELECT partition_time FROM dimension_{n}) THEN 'no_snapshot'
            WHEN id_{n} IN (SELECT id FROM dimension_{n}) THEN 'other_hours_only'
            ELSE 'unknown_id'
        END AS reason,
        count(*) AS fact_rows, sum(metric_1) AS total_metric_1
    FROM fact_table f
    ANTI JOIN dimension_{n} d ON d.partition_time = f.partition_time AND d.id = f.id_{n}
    GROUP BY partition_time, id_{n}
    """ for n in (1, 2, 3))


def duplicate_dimension_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids within a dimension snapshot and count the facts each would fan out."""
    return find_duplicate_members(*read_star(spark, data_dir))


DUPLICATE_DIMENSION_IDS_SQL = " UNION ALL ".join(f"""
    SELECT {n} AS dimension, partition_time, id, count(*) AS row_count,
        count(DISTINCT d) AS distinct_rows,
        (
            SELECT count(*) FROM fact_table f
            WHERE f.partition_time = d.partition_time AND f.id_{n} = d.id
        ) AS fact_rows
    FROM dimension_{n} d
    GROUP BY partition_time, id
    HAVING count(*) > 1
    """ for n in (1, 2, 3))


def fact_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of each hourly fact batch: null count, distinct count and range."""
    return profile_columns(read_table(spark, data_dir, FACT))


_EXTENTS_SQL = {
    **{name: name for name in ("id", "id_1", "id_2", "id_3")},
    **{f"code{n}": f"length(code{n})" for n in range(1, 4)},
    **{
        f"metric_{n}": f"if(isfinite(metric_{n}), metric_{n}, NULL)"
        for n in range(1, 6)
    },
}

FACT_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT partition_time, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
        min({expr})::DOUBLE AS min_value, max({expr})::DOUBLE AS max_value
    FROM fact_table
    GROUP BY partition_time
    """ for name, expr in _EXTENTS_SQL.items())

_BATCH_FOR_TABLE = {FACT: "fact_evolved", "dimension_2": "dimension_2_retyped"}


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-column schema drift between incoming batches and stored tables before a load."""
    reports = {
        table: detect_schema_drift(*read_tables(spark, data_dir, table, batch))
        for table, batch in _BATCH_FOR_TABLE.items()
    }
    return union_with_label(reports, "table_name")


def _column_stats_sql(table: str, prefix: str) -> str:
    return f"""(
        SELECT column_name, replace(lower(column_type), 'varchar', 'string') AS {prefix}_type,
            {prefix}_nulls
        FROM (DESCRIBE {table})
        JOIN (
            UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE partition_time)) FROM {table})
            ON COLUMNS(*) INTO NAME column_name VALUE {prefix}_nulls
        ) USING (column_name)
    )"""


SCHEMA_DRIFT_REPORT_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, stored_type, batch_type,
        CASE
            WHEN stored_type IS NULL THEN 'added'
            WHEN batch_type IS NULL THEN 'absent'
            WHEN stored_type = batch_type THEN 'same'
            ELSE 'retyped'
        END AS change,
        change <> 'retyped' AS allowed, stored_nulls, batch_nulls
    FROM {_column_stats_sql(table, "stored")}
    FULL JOIN {_column_stats_sql(batch, "batch")} USING (column_name)
    """ for table, batch in _BATCH_FOR_TABLE.items())


def rerun_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the facts each rerun added, removed or changed relative to the original load."""
    fact_df, reruns_df, rerun_log_df = read_tables(
        spark, data_dir, FACT, "fact_reruns", "rerun_log"
    )
    return diff_rerun_rows(
        fact_df, reruns_df, get_latest_completed_reruns(rerun_log_df)
    )


RERUN_ROW_CHANGES_SQL = f"""
WITH earlier AS (
    SELECT partition_time, id, list_sort(list(f)) AS copies FROM fact_table f GROUP BY ALL
), later AS (
    SELECT partition_time, id, list_sort(list(f)) AS copies
    FROM {FACTS_AFTER_RERUNS_SQL} f GROUP BY ALL
)
SELECT partition_time, id, rerun_id,
    CASE
        WHEN earlier.copies IS NULL THEN 'added'
        WHEN later.copies IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change,
    coalesce(len(earlier.copies), 0) AS old_rows, coalesce(len(later.copies), 0) AS new_rows
FROM earlier FULL JOIN later USING (partition_time, id)
JOIN {WINNERS_SQL} USING (partition_time)
WHERE earlier.copies IS DISTINCT FROM later.copies
"""


def restated_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly totals by ``dim_2.code1`` before and after each rerun."""
    fact_df, dimensions = read_star(spark, data_dir)
    reruns_df, rerun_log_df = read_tables(spark, data_dir, "fact_reruns", "rerun_log")
    return diff_rerun_totals(
        fact_df,
        reruns_df,
        get_latest_completed_reruns(rerun_log_df),
        dimensions,
        "dim_2.code1",
        "metric_1",
    )


RESTATED_TOTALS_SQL = f"""
SELECT partition_time, rerun_id, dim_2_code1,
    count(*) FILTER (NOT is_new) AS old_rows,
    count(*) FILTER (is_new) AS new_rows,
    coalesce(sum(metric_1) FILTER (NOT is_new), 0) AS old_total,
    coalesce(sum(metric_1) FILTER (is_new), 0) AS new_total
FROM (
    SELECT *, false AS is_new FROM {WIDE_SQL}
    UNION ALL
    SELECT *, true FROM {wide_sql(FACTS_AFTER_RERUNS_SQL)}
)
JOIN {WINNERS_SQL} USING (partition_time)
GROUP BY ALL
"""
