"""Tests for jobs where each dimension snapshot can be broadcast but the full history is too large."""

import duckdb
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, raise_error, when

from starloom.operators.snapshots import hours_in
from starloom.operators.star import flatten, star_join
from starloom.plans.history import backfill_wide, get_history_table
from starloom.queries import history, joins, streams
from starloom.queries.common import FACT, STAR_CONFIG, read_sources, read_star
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.helpers import settings

HOUR_SQL = "'202403010' || hour"
LONG_CODE_SQL = " || ".join(
    f"md5(concat_ws('/', n, hour, {salt}))" for salt in range(10)
)


def metrics(count: int) -> str:
    return ", ".join(
        f"nullif(n % {m + 4}, 0)::DOUBLE AS metric_{m}" for m in range(1, count + 1)
    )


def write_star(data_dir, fact_hour: str = HOUR_SQL) -> str:
    """Write four hours of test data with null, unmatched and duplicate keys and missing snapshots."""

    def build_dimension_sql(
        extra_codes_sql: str, metric_count: int, missing_hour: int
    ) -> str:
        return f"""SELECT n % 58 AS id, {LONG_CODE_SQL} AS code1, {extra_codes_sql}
            {metrics(metric_count)}, {HOUR_SQL} AS partition_time
            FROM range(60) a(n), range(4) b(hour) WHERE hour != {missing_hour}"""

    tables = {
        "fact_table": f"""SELECT n % 1490 AS id, nullif(n % 61, 5) AS id_1, n * 7 % 60 AS id_2,
            n * 11 % 59 AS id_3, md5(hour || '/' || n) AS code1, 'b' AS code2, 'c' AS code3,
            {metrics(5)}, {fact_hour} AS partition_time FROM range(1500) a(n), range(4) b(hour)""",
        "dimension_1": build_dimension_sql(
            "nullif(n % 3, 0)::VARCHAR AS code2,", 3, missing_hour=-1
        ),
        "dimension_2": build_dimension_sql("", 4, missing_hour=-1),
        "dimension_3": build_dimension_sql("", 5, missing_hour=1),
        "fact_reruns": "SELECT *, 1::BIGINT AS rerun_id FROM fact_table WHERE id % 9 > 0",
        "fact_evolved": "SELECT *, metric_1 AS metric_6 FROM fact_table LIMIT 0",
        "dimension_2_retyped": """SELECT * REPLACE (metric_1::VARCHAR AS metric_1)
            FROM dimension_2 WHERE partition_time = '2024030102'""",
    }
    with duckdb.connect() as connection:
        for name, statement in tables.items():
            connection.sql(f"CREATE TABLE {name} AS {statement}")
            connection.table(name).write_parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.fixture
def plans_of(spark, tmp_path, monkeypatch):
    """Provide a runner that checks a job against reference SQL and returns its result and write plans."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    def write_spy(writer, *args, **kwargs):
        record_plan(writer._df)
        original_write(writer, *args, **kwargs)

    def run(job, reference_sql, **data_options):
        data_dir = write_star(tmp_path, **data_options)
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
            assert_matches_sql(
                record_plan(job(spark, data_dir)), reference_sql, data_dir
            )
        return plans

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return run


def assert_no_shuffle_join(plans):
    join_plans = [plan for plan in plans if "Join" in plan]
    assert join_plans
    assert not [
        plan for plan in join_plans if "SortMergeJoin" in plan or "REBALANCE" in plan
    ]


def test_unmatched_facts_are_preserved_without_shuffle_join(plans_of):
    job = joins.star_join_keep_unmatched
    reference_sql = joins.STAR_JOIN_KEEP_UNMATCHED_SQL
    assert_no_shuffle_join(plans_of(job, reference_sql))


@pytest.mark.parametrize("key", ["NULL", "'noon'"])
def test_facts_with_null_or_invalid_hour_are_preserved(plans_of, key):
    job = joins.star_join_keep_unmatched
    reference_sql = joins.STAR_JOIN_KEEP_UNMATCHED_SQL
    plans_of(job, reference_sql, fact_hour=f"if(n = 3, {key}, {HOUR_SQL})")


def test_stream_triggered_runs_avoid_shuffle_join(plans_of):
    job = streams.stream_triggered_star_runs
    reference_sql = streams.STREAM_TRIGGERED_STAR_RUNS_SQL
    plans = plans_of(job, reference_sql)
    [rerun_landing_plan] = [plan for plan in plans if "rerun_id" in plan]
    assert "dim_1" not in rerun_landing_plan
    assert_no_shuffle_join([plan for plan in plans if plan != rerun_landing_plan])


def test_streaming_wide_rows_avoid_shuffle_join(plans_of):
    job = streams.stream_wide_rows
    reference_sql = streams.STREAM_WIDE_ROWS_SQL
    assert_no_shuffle_join(plans_of(job, reference_sql))


def test_current_snapshots_are_broadcast_based_on_snapshot_size(plans_of):
    job = joins.whole_table_star_join
    reference_sql = joins.WHOLE_TABLE_STAR_JOIN_SQL
    assert_no_shuffle_join(plans_of(job, reference_sql))


def test_optional_and_earlier_snapshots_avoid_shuffle_join(plans_of):
    job = history.configured_join_star_runs
    reference_sql = history.CONFIGURED_JOIN_STAR_RUNS_SQL
    assert_no_shuffle_join(plans_of(job, reference_sql))


def test_wide_rows_for_custom_query_avoid_shuffle_join(plans_of):
    plans = plans_of(history.sql_semantic_history, history.SQL_SEMANTIC_HISTORY_SQL)
    assert_no_shuffle_join([plan for plan in plans if "recent_id" not in plan])


def test_catch_up_runs_avoid_shuffle_join(plans_of):
    job = history.catch_up_star_runs
    reference_sql = history.CATCH_UP_STAR_RUNS_SQL
    assert_no_shuffle_join(plans_of(job, reference_sql))


def test_wide_backfill_avoids_shuffle_join(plans_of):
    job = history.backfill_wide_history
    reference_sql = history.BACKFILL_WIDE_HISTORY_SQL
    assert_no_shuffle_join(plans_of(job, reference_sql))


@pytest.mark.parametrize(
    "limit", ["32k", "1k"], ids=["small snapshots", "large snapshots"]
)
def test_backfill_resumes_after_single_hour_failure(spark, warehouse, tmp_path, limit):
    data_dir = write_star(tmp_path)
    tables = read_sources(spark, data_dir)
    history_table = get_history_table(warehouse, STAR_CONFIG.wide_table)
    hours = hours_in(tables[FACT])
    error_expr = when(col("partition_time") == hours[2], raise_error("made-up fault"))
    failing_df = tables[FACT].withColumn("code2", error_expr.otherwise(col("code2")))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        with pytest.raises(Exception, match="made-up fault"):
            backfill_wide(warehouse, STAR_CONFIG, {**tables, FACT: failing_df}, hours)
        assert history_table.hours() == [*hours[:2], hours[3]]
        backfill_wide(warehouse, STAR_CONFIG, tables, hours, only_missing=True)
    expected = flatten(star_join(*read_star(spark, data_dir)))
    assert_rows_equal(flatten(history_table.read()).select(expected.columns), expected)


def test_streaming_totals_avoid_shuffle_join(plans_of):
    job = streams.stream_star_totals
    reference_sql = streams.STREAM_STAR_TOTALS_SQL
    assert_no_shuffle_join(plans_of(job, reference_sql))


def test_semantic_backfill_avoids_shuffle_join(plans_of):
    job = history.backfill_semantic_history
    reference_sql = history.BACKFILL_SEMANTIC_HISTORY_SQL
    assert_no_shuffle_join(plans_of(job, reference_sql))
