"""Change feed, SCD Type 2 history and current members of ``dimension_1``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.hours import is_hour_in
from starloom.operators.dimensions import diff_snapshots, build_scd2_history
from starloom.operators.sizing import repartition_for_parallelism
from starloom.operators.snapshots import get_latest_hour
from starloom.plans.upserts import upsert_members
from starloom.sources.inputs import read_table
from starloom.sources.warehouse import Warehouse

_SNAPSHOTS_SQL = """(
    SELECT partition_time, row_number() OVER hours AS place,
        lag(partition_time) OVER hours AS previous_hour,
        lead(partition_time) OVER hours AS next_hour
    FROM (SELECT DISTINCT partition_time FROM dimension_1)
    WINDOW hours AS (ORDER BY partition_time)
)"""


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(read_table(spark, data_dir, "dimension_1"), "id")


def dimension_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change feed of added, removed and changed members from full snapshots."""
    return diff_snapshots(_read_snapshots(spark, data_dir))


DIMENSION_SNAPSHOT_CHANGES_SQL = f"""
WITH states AS (
    SELECT id, place,
        list_sort(list(DISTINCT row(code1, code2, metric_1, metric_2, metric_3))) AS state
    FROM dimension_1 JOIN {_SNAPSHOTS_SQL} USING (partition_time)
    GROUP BY ALL
)
SELECT partition_time, id, previous_hour,
    CASE WHEN earlier IS NULL THEN 'added' WHEN state IS NULL THEN 'removed' ELSE 'changed' END
        AS change
FROM states
FULL JOIN (SELECT id, place + 1 AS place, state AS earlier FROM states) USING (id, place)
JOIN {_SNAPSHOTS_SQL} USING (place)
WHERE place > 1 AND state IS DISTINCT FROM earlier
"""


def dimension_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each member's codes, with validity ranges."""
    return build_scd2_history(_read_snapshots(spark, data_dir), ["code1", "code2"])


DIMENSION_VERSION_HISTORY_SQL = f"""
WITH chosen AS (
    SELECT * FROM dimension_1 JOIN {_SNAPSHOTS_SQL} USING (partition_time)
    QUALIFY row_number() OVER (PARTITION BY id, place ORDER BY code1, code2) = 1
), stretches AS (
    SELECT *, place - row_number() OVER (PARTITION BY id, code1, code2 ORDER BY place) AS stretch
    FROM chosen
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY min(place)))::INTEGER AS version,
    code1, code2, min(partition_time) AS valid_from, arg_max_null(next_hour, place) AS valid_to
FROM stretches
GROUP BY id, code1, code2, stretch
"""


def dimension_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each member's latest row from the earlier hours, then upsert the latest snapshot."""
    snapshots_df = read_table(spark, data_dir, "dimension_1")
    is_latest_hour = is_hour_in([get_latest_hour(snapshots_df)])
    table = Warehouse.scratch(spark).replaced("dimension_1_current")
    upsert_members(
        table, repartition_for_parallelism(snapshots_df.filter(~is_latest_hour), "id")
    )
    return upsert_members(table, snapshots_df.filter(is_latest_hour))


DIMENSION_CURRENT_UPSERT_SQL = """
SELECT * EXCLUDE (partition_time),
    min(partition_time) OVER (PARTITION BY id) AS first_seen,
    partition_time AS last_seen,
    partition_time = max(partition_time) OVER () AS is_active
FROM dimension_1
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY partition_time DESC, code1, code2, metric_1, metric_2, metric_3
) = 1
"""
