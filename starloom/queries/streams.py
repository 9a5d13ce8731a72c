"""Streaming jobs that process the stored tables' files until all available data is consumed.

Each job then reads its result from the stored output. Pass a custom ``feed`` to override the
stream sources and how the queries are started and stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, lit

from starloom.execution import run_concurrently
from starloom.functions.hours import HOUR
from starloom.operators.reruns import (
    RERUN_ID_COLUMN,
    get_latest_reruns,
    filter_rerun_rows,
)
from starloom.operators.snapshots import hours_in, build_hour_lookup
from starloom.operators.star import flatten
from starloom.operators.totals import ROW_COUNT, counts, totals
from starloom.plans.history import backfill_semantic
from starloom.queries.common import (
    FACT,
    NEWEST_RERUN_ROWS_SQL,
    STAR_CONFIG,
    TOTALS_SQL,
    WIDE_SQL,
    overwrite_hours_sql,
    read_semantic_histories,
    read_sources,
    read_star,
    semantic_history_sql,
    wide_sql,
    move_columns_first,
)
from starloom.queries.orders import PARSED_ORDERS_SQL
from starloom.queries.runs import BRANCH_SQL, ROUTES_SQL
from starloom.sources.inputs import read_table, read_tables
from starloom.sources.tables import BATCH_ID
from starloom.sources.warehouse import Warehouse
from starloom.streaming.files import FileStreamSource, run_available_now
from starloom.streaming.loads import append_rows, replace_hours
from starloom.streaming.orders import maintain_window_totals
from starloom.streaming.routing import route_to_branches
from starloom.streaming.star import (
    join_streams,
    run_on_landing,
    maintain_running_totals,
)


def stream_ingest_facts(
    spark: SparkSession, data_dir: str, feed: FileStreamSource | None = None
) -> DataFrame:
    """Ingest incoming fact files into an hour-partitioned table, exactly once across restarts."""
    warehouse = Warehouse.scratch(spark)
    feed = feed or FileStreamSource(spark, data_dir)
    feed.run(append_rows(warehouse, FACT, feed.stream(FACT)))
    return warehouse.batched(FACT).read().drop(BATCH_ID)


STREAM_INGEST_FACTS_SQL = "SELECT * FROM fact_table"


def compact_streamed_hours(
    spark: SparkSession, data_dir: str, feed: FileStreamSource | None = None
) -> DataFrame:
    """Compact the streamed facts' small files and return hourly totals and file statistics."""
    warehouse = Warehouse.scratch(spark)
    feed = feed or FileStreamSource(spark, data_dir)
    feed.run(append_rows(warehouse, FACT, feed.stream(FACT)))
    table = warehouse.batched(FACT)
    sizes_before = table.file_sizes()
    table.compact(target_bytes=128 * 2**20)
    file_stats = {
        hour: (len(sizes_before[hour]), len(sizes), sum(sizes))
        for hour, sizes in table.file_sizes().items()
    }
    column_types = dict.fromkeys(
        ["files_before", "files_after", "stored_bytes"], "int64"
    )
    facts = table.read()
    # Count distinct ids separately: a combined aggregation would keep partial sums for every id.
    id_counts = facts.groupBy(HOUR).agg(count_distinct("id").alias("distinct_ids"))
    hourly_totals = totals(facts, [HOUR], count=True).join(id_counts, HOUR)
    hourly_totals = move_columns_first(hourly_totals, HOUR, ROW_COUNT, "distinct_ids")
    return hourly_totals.join(
        build_hour_lookup(spark, file_stats, **column_types), HOUR
    )


def stream_replace_hours(
    spark: SparkSession, data_dir: str, feed: FileStreamSource | None = None
) -> DataFrame:
    """Update the stored facts from a stream of reruns, each overwriting its hourly partition."""
    facts, reruns = read_tables(spark, data_dir, FACT, "fact_reruns")
    warehouse = Warehouse.scratch(spark)
    feed = feed or FileStreamSource(spark, data_dir)
    warehouse.hourly(FACT).load(
        facts.withColumn(RERUN_ID_COLUMN, lit(None).cast("bigint"))
    )
    feed.run(replace_hours(warehouse, FACT, feed.stream("fact_reruns")))
    return warehouse.hourly(FACT).read().select(*reruns.columns)


STREAM_REPLACE_HOURS_SQL = (
    f"SELECT * FROM {overwrite_hours_sql(FACT, NEWEST_RERUN_ROWS_SQL)}"
)


def stream_star_totals(
    spark: SparkSession, data_dir: str, feed: FileStreamSource | None = None
) -> DataFrame:
    """Incrementally update hourly totals by the first dimension's codes from a fact stream."""
    _, dimensions = read_star(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    feed = feed or FileStreamSource(spark, data_dir)
    group_keys = ["dim_1.code1", "dim_1.code2"]
    feed.run(
        maintain_running_totals(
            warehouse, "totals", feed.stream(FACT), lambda: dimensions, group_keys
        )
    )
    return move_columns_first(warehouse.merged("totals").read(), HOUR)


STREAM_STAR_TOTALS_SQL = f"""
SELECT partition_time, dim_1_code1, dim_1_code2, count(*) AS row_count, {TOTALS_SQL}
FROM {WIDE_SQL}
GROUP BY ALL
"""


def stream_wide_rows(
    spark: SparkSession, data_dir: str, feed: FileStreamSource | None = None
) -> DataFrame:
    """Join fact and dimension snapshot streams into wide rows, regardless of arrival order."""
    fact_columns = [HOUR, "id", "id_1", "id_2", "id_3", "code1", "metric_1"]
    warehouse = Warehouse.scratch(spark)
    feed = feed or FileStreamSource(spark, data_dir)
    source_streams = zip(
        STAR_CONFIG.source_names,
        run_concurrently(spark, feed.stream, STAR_CONFIG.source_names),
    )
    projected_streams = {
        name: df.select(fact_columns if name == FACT else [HOUR, "id", "code1"])
        for name, df in source_streams
    }
    feed.run(join_streams(warehouse, STAR_CONFIG, projected_streams))
    code_columns = (f"{dimension.alias}_code1" for dimension in STAR_CONFIG.dimensions)
    return flatten(warehouse.batched(STAR_CONFIG.wide_table).read()).select(
        *fact_columns, *code_columns
    )


STREAM_WIDE_ROWS_SQL = f"""
SELECT partition_time, id, id_1, id_2, id_3, code1, metric_1, dim_1_code1, dim_2_code1, dim_3_code1
FROM {WIDE_SQL}
"""


def stream_order_totals(
    spark: SparkSession, data_dir: str, feed: FileStreamSource | None = None
) -> DataFrame:
    """Aggregate a stream of order documents into 30-minute windows by creation time.

    Redeliveries are deduplicated. Invalid documents and those over two hours late are excluded.
    """
    warehouse = Warehouse.scratch(spark)
    feed = feed or FileStreamSource(spark, data_dir)
    feed.run(
        maintain_window_totals(warehouse, "order_totals", feed.stream("order_docs"))
    )
    return warehouse.merged("order_totals").read().drop(HOUR)


STREAM_ORDER_TOTALS_SQL = f"""
WITH {PARSED_ORDERS_SQL}
SELECT time_bucket(INTERVAL 30 MINUTES, created_at) AS window_start, count(*) AS document_count,
    sum(order_count)::BIGINT AS order_count, sum(total_order_value) AS total_order_value
FROM (
    SELECT DISTINCT ON (doc_id, created_at, payload) * FROM documents
    WHERE status = 'good' AND received_at <= created_at + INTERVAL 2 HOURS
)
GROUP BY window_start
"""


def stream_route_runs(
    spark: SparkSession, data_dir: str, feed: FileStreamSource | None = None
) -> DataFrame:
    """Route a stream of runs to weekday and weekend outputs and return daily run counts."""
    day_lookup = read_table(spark, data_dir, "day_lookup")
    warehouse = Warehouse.scratch(spark)
    feed = feed or FileStreamSource(spark, data_dir)
    feed.run(
        route_to_branches(warehouse, "routed_runs", feed.stream("job_runs"), day_lookup)
    )
    daily_counts = counts(
        warehouse.sink("routed_runs").read(), ["run_date", "branch", "route"]
    )
    return daily_counts.withColumnRenamed(ROW_COUNT, "run_count")


STREAM_ROUTE_RUNS_SQL = f"""
SELECT logical_date::DATE AS run_date, {BRANCH_SQL} AS branch, route, count(*) AS run_count
FROM job_runs LEFT JOIN {ROUTES_SQL} ON day_name = lower(dayname(logical_date))
WHERE logical_date IS NOT NULL
GROUP BY ALL
"""


def stream_triggered_star_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigger the star job as batches land and return the histories of its semantic tables.

    All four tables land first. The watcher processes complete hours and leaves the rest pending.
    The latest rerun of each hour then lands, and only those hours are reprocessed.
    """
    tables = read_sources(spark, data_dir)
    reruns = read_table(spark, data_dir, "fact_reruns")
    warehouse = Warehouse.scratch(spark)
    landing = warehouse.landing
    watcher = run_on_landing(warehouse, STAR_CONFIG)

    def land_all_hours(table_name: str) -> None:
        landing.land(table_name, tables[table_name], hours_in(tables[table_name]))

    run_concurrently(spark, land_all_hours, tables)
    run_available_now(watcher)
    latest_reruns = get_latest_reruns(reruns)
    landing.land(
        FACT,
        filter_rerun_rows(reruns, latest_reruns).drop(RERUN_ID_COLUMN),
        sorted(latest_reruns),
    )
    run_available_now(watcher)
    if not warehouse.replaced(STAR_CONFIG.wide_table).attach():
        # No hour was complete, so the history tables do not exist yet.
        backfill_semantic(warehouse, STAR_CONFIG, tables, [])
    return read_semantic_histories(warehouse)


STREAM_TRIGGERED_STAR_RUNS_SQL = semantic_history_sql(
    wide_sql(overwrite_hours_sql(FACT, NEWEST_RERUN_ROWS_SQL))
)
