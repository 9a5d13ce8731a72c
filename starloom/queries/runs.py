"""Queries over scheduled job runs: run keys and day-of-week routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.functions.hours import (
    hour_folder,
    hour_key,
    interval_start,
    parse_hour_key,
)
from starloom.operators.routing import route_runs
from starloom.sources.inputs import read_table, read_tables


def run_hour_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn each run's logical date into its run key, that hour's start and its landing folder."""
    logical_date = col("logical_date")
    return read_table(spark, data_dir, "job_runs").select(
        "run_id",
        hour_key(logical_date).alias("run_key"),
        interval_start(logical_date, minutes=60).alias("hour_start"),
        hour_folder(col("job_name"), hour_key(logical_date)).alias("folder"),
    )


RUN_HOUR_KEYS_SQL = """
SELECT run_id, strftime(logical_date, '%Y%m%d%H') AS run_key,
    date_trunc('hour', logical_date) AS hour_start,
    job_name || '/partition_time=' || run_key AS folder
FROM job_runs
"""


def parse_requested_keys(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Validate manually entered run keys and parse the valid ones into hour start timestamps.

    With ``strict``, an invalid key fails the job.
    """
    key = col("requested_key")
    hour_start = parse_hour_key(key, strict=strict)
    return (
        read_table(spark, data_dir, "job_runs")
        .filter(key.isNotNull())
        .select(
            "run_id",
            key,
            hour_start.isNotNull().alias("is_valid"),
            hour_start.alias("hour_start"),
        )
    )


PARSE_REQUESTED_KEYS_SQL = """
SELECT run_id, requested_key,
    coalesce(
        regexp_full_match(requested_key, '[0-9]{10}') AND requested_key >= '0001'
            AND strftime(parsed, '%Y%m%d%H') = requested_key,
        false
    ) AS is_valid,
    if(is_valid, parsed, NULL) AS hour_start
FROM (SELECT *, try_strptime(requested_key, '%Y%m%d%H') AS parsed FROM job_runs)
WHERE requested_key IS NOT NULL
"""


def route_runs_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every run to its weekday or weekend activity, with route label and message."""
    routed_df = route_runs(*read_tables(spark, data_dir, "job_runs", "day_lookup"))
    return routed_df.select(
        "run_id",
        "branch",
        "day_name",
        "is_weekday",
        "activity",
        "route",
        "message",
        "on_branch",
    )


ROUTES_SQL = """(
    SELECT *,
        if(is_weekday, 'weekday', 'weekend') || '_activities.' || replace(activity, ' ', '_') route
    FROM day_lookup
)"""

BRANCH_SQL = "CASE isodow(logical_date) > 5 WHEN true THEN 'weekend' WHEN false THEN 'weekday' END"

ROUTE_RUNS_BY_DAY_SQL = f"""
SELECT run_id, {BRANCH_SQL} AS branch, day_name, is_weekday, activity, route,
    if(is_weekday, printf('It''s %s and I''m busy with %s.', dayname(start_date), activity), NULL)
        AS message,
    is_weekday = (branch = 'weekday') AS on_branch
FROM (SELECT *, lower(dayname(start_date)) AS day_name FROM job_runs)
LEFT JOIN {ROUTES_SQL} USING (day_name)
"""
