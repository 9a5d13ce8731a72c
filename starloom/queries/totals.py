"""Aggregate queries over the wide rows of all hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.functions.hours import HOUR
from starloom.operators.reruns import overwrite_hours
from starloom.operators.routing import with_route
from starloom.operators.star import deduplicated_join, weighted_join
from starloom.operators.totals import (
    compute_cube_totals,
    compute_daily_totals,
    compute_top_n_totals,
    totals,
    compute_totals_trend,
)
from starloom.queries.common import (
    FACT,
    TOTALS_SQL,
    WIDE_SQL,
    overwrite_hours_sql,
    read_star,
    read_weighted,
    wide_sql,
)
from starloom.queries.runs import ROUTES_SQL
from starloom.sources.inputs import read_table


def evolved_star_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all metrics, including one added by schema evolution, by hour and dimension code."""
    facts, dimensions = read_star(spark, data_dir)
    evolved_facts = overwrite_hours(facts, read_table(spark, data_dir, "fact_evolved"))
    group_keys = [HOUR, "dim_2.code1"]
    return totals(weighted_join(evolved_facts, dimensions, group_keys), group_keys)


EVOLVED_STAR_TOTALS_SQL = f"""
SELECT partition_time, dim_2_code1, {TOTALS_SQL}, sum(metric_6) AS total_metric_6
FROM {wide_sql(overwrite_hours_sql(FACT, "fact_evolved"))}
GROUP BY ALL
"""


def deduplicated_star_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly totals after deduplicating fact rows and dimension ids."""
    wide_df = deduplicated_join(*read_star(spark, data_dir))
    return totals(wide_df, [HOUR, "dim_2.code1"], count=True)


DEDUPLICATED_STAR_TOTALS_SQL = f"""
SELECT f.partition_time, dim_2_code1, count(*) AS row_count, {TOTALS_SQL}
FROM (SELECT DISTINCT * FROM fact_table) f
SEMI JOIN dimension_1 a ON a.partition_time = f.partition_time AND a.id = f.id_1
SEMI JOIN dimension_3 c ON c.partition_time = f.partition_time AND c.id = f.id_3
JOIN (SELECT partition_time, id, min(code1) AS dim_2_code1 FROM dimension_2 GROUP BY ALL) b
    ON b.partition_time = f.partition_time AND b.id = f.id_2
GROUP BY ALL
"""


def star_totals_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of totals over the three dimensions' codes, including the grand total."""
    group_keys = ["dim_1.code1", "dim_2.code1", "dim_3.code1"]
    return compute_cube_totals(read_weighted(spark, data_dir, *group_keys), group_keys)


STAR_TOTALS_CUBE_SQL = f"""
SELECT grouping(dim_1_code1, dim_2_code1, dim_3_code1)::INTEGER AS level,
    dim_1_code1, dim_2_code1, dim_3_code1, count(*) AS row_count, {TOTALS_SQL}
FROM {WIDE_SQL}
GROUP BY CUBE (dim_1_code1, dim_2_code1, dim_3_code1)
HAVING count(*) > 0
"""


def top_codes_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten fact codes by total for each code of the first dimension."""
    wide_df = read_weighted(spark, data_dir, "dim_1.code1")
    return compute_top_n_totals(
        wide_df, "dim_1.code1", "code1", "metric_1", how_many=10
    )


TOP_CODES_PER_GROUP_SQL = f"""
SELECT dim_1_code1,
    (row_number() OVER (
        PARTITION BY dim_1_code1 ORDER BY round(sum(metric_1), 4) DESC, code1 NULLS LAST
    ))::INTEGER AS position,
    code1, count(*) AS row_count, sum(metric_1) AS total_metric_1
FROM {WIDE_SQL}
GROUP BY dim_1_code1, code1
HAVING count(metric_1) > 0
QUALIFY position <= 10
"""


def star_totals_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the run-over-run trend in totals for each code of the second dimension."""
    return compute_totals_trend(
        read_weighted(spark, data_dir, "dim_2.code1"), "dim_2.code1", "metric_1"
    )


STAR_TOTALS_TREND_SQL = f"""
SELECT *,
    lag(partition_time) OVER history AS previous_hour,
    lag(total_metric_1) OVER history AS previous_total,
    sum(total_metric_1) OVER history AS running_total,
    total_metric_1 / nullif(sum(total_metric_1) OVER (PARTITION BY partition_time), 0) AS hour_share
FROM (
    SELECT partition_time, dim_2_code1, sum(metric_1) AS total_metric_1 FROM {WIDE_SQL} GROUP BY ALL
)
WINDOW history AS (PARTITION BY dim_2_code1 ORDER BY partition_time)
"""


def star_totals_by_day_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the wide rows by calendar day and add each day's weekday or weekend route."""
    daily_totals = compute_daily_totals(read_weighted(spark, data_dir))
    routed_df = with_route(
        daily_totals, col("run_date"), read_table(spark, data_dir, "day_lookup")
    )
    return routed_df.select(
        "run_date", "day_name", "route", *daily_totals.drop("run_date").columns
    )


STAR_TOTALS_BY_DAY_ROUTE_SQL = f"""
SELECT run_date, day_name, route,
    count(DISTINCT partition_time) AS run_count, count(*) AS row_count, {TOTALS_SQL}
FROM (
    SELECT *, strptime(partition_time, '%Y%m%d%H')::DATE AS run_date,
        lower(dayname(run_date)) AS day_name
    FROM {WIDE_SQL}
)
LEFT JOIN {ROUTES_SQL} USING (day_name)
GROUP BY ALL
"""
