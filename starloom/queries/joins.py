"""Star join variants that provide alternatives to the same-hour inner join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.execution import run_concurrently
from starloom.functions.hours import HOUR
from starloom.operators.slices import Slice, compute_in_slices
from starloom.operators.snapshots import current_snapshot
from starloom.operators.star import (
    Dimension,
    fallback_join,
    flatten,
    last_known_join,
    star_join,
    whole_table_join,
)
from starloom.queries.common import FACT, read_star, wide_sql, move_columns_first
from starloom.sources.inputs import read_tables


def whole_table_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join facts from all hours to the latest snapshots of two dimensions."""
    facts, *histories = read_tables(spark, data_dir, FACT, "dimension_1", "dimension_2")
    dim_1_df, dim_2_df = run_concurrently(spark, current_snapshot, histories)
    dimensions = [
        Dimension(dim_1_df, "id_1", "dim1"),
        Dimension(dim_2_df, "id_2", "dim2"),
    ]
    return flatten(whole_table_join(facts, dimensions))


WHOLE_TABLE_STAR_JOIN_SQL = r"""
SELECT * EXCLUDE (dim1_partition_time, dim2_partition_time)
FROM fact_table
JOIN (SELECT COLUMNS('(.+)') AS 'dim1_\1' FROM dimension_1) ON dim1_id = id_1
JOIN (SELECT COLUMNS('(.+)') AS 'dim2_\1' FROM dimension_2) ON dim2_id = id_2
WHERE dim1_partition_time = (SELECT max(partition_time) FROM dimension_1)
    AND dim2_partition_time = (SELECT max(partition_time) FROM dimension_2)
"""


def star_join_keep_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build wide rows with left joins, keeping every fact and leaving unmatched dimensions null."""
    facts, dimensions = read_star(spark, data_dir)
    star = Slice(move_columns_first(facts, HOUR), dimensions)
    return flatten(
        compute_in_slices(
            lambda star_slice: star_join(*star_slice, keep_unmatched=True), star
        )
    )


STAR_JOIN_KEEP_UNMATCHED_SQL = f"SELECT * FROM {wide_sql(join='LEFT JOIN')}"


def star_join_snapshot_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build wide rows for all hours, using the latest earlier snapshot where one is missing."""
    facts, dimensions = read_star(spark, data_dir)
    dim_columns = (
        f"{dim.alias}_{column}" for dim in dimensions for column in ("hour", "code1")
    )
    return flatten(fallback_join(facts, dimensions)).select(
        HOUR, "id", "code1", "metric_1", *dim_columns
    )


STAR_JOIN_SNAPSHOT_FALLBACK_SQL = """
WITH chosen AS (
    SELECT f.*,
        (SELECT max(partition_time) FROM dimension_1 WHERE partition_time <= f.partition_time) h1,
        (SELECT max(partition_time) FROM dimension_2 WHERE partition_time <= f.partition_time) h2,
        (SELECT max(partition_time) FROM dimension_3 WHERE partition_time <= f.partition_time) h3
    FROM fact_table f
)
SELECT f.partition_time, f.id, f.code1, f.metric_1,
    h1 AS dim_1_hour, a.code1 AS dim_1_code1,
    h2 AS dim_2_hour, b.code1 AS dim_2_code1,
    h3 AS dim_3_hour, c.code1 AS dim_3_code1
FROM chosen f
JOIN dimension_1 a ON a.partition_time = h1 AND a.id = f.id_1
JOIN dimension_2 b ON b.partition_time = h2 AND b.id = f.id_2
JOIN dimension_3 c ON c.partition_time = h3 AND c.id = f.id_3
"""


def star_join_last_known_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build wide rows for all hours, using each member's last known record as of that hour."""
    facts, dimensions = read_star(spark, data_dir)
    dim_columns = (
        f"{dim.alias}_{column}"
        for dim in dimensions
        for column in ("last_seen", "code1")
    )
    wide_df = flatten(last_known_join(facts, dimensions))
    return wide_df.select(HOUR, "id", "code1", "metric_1", *dim_columns)


_LAST_KNOWN_JOINS_SQL = "".join(f"""
    ASOF JOIN (SELECT DISTINCT id, partition_time FROM dimension_{n}) seen{n}
        ON seen{n}.id = f.id_{n} AND f.partition_time >= seen{n}.partition_time
    JOIN dimension_{n} d{n} ON d{n}.id = seen{n}.id AND d{n}.partition_time = seen{n}.partition_time
    """ for n in (1, 2, 3))

STAR_JOIN_LAST_KNOWN_MEMBER_SQL = f"""
SELECT f.partition_time, f.id, f.code1, f.metric_1,
    d1.partition_time AS dim_1_last_seen, d1.code1 AS dim_1_code1,
    d2.partition_time AS dim_2_last_seen, d2.code1 AS dim_2_code1,
    d3.partition_time AS dim_3_last_seen, d3.code1 AS dim_3_code1
FROM fact_table f {_LAST_KNOWN_JOINS_SQL}
"""
