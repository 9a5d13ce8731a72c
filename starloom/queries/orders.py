"""Queries that parse JSON order documents into entries, totals and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starloom.functions.documents import report_line
from starloom.functions.hours import HOUR, interval_start
from starloom.operators.frames import union_all
from starloom.operators.orders import (
    TOTAL_COLUMN,
    explode_orders,
    order_report,
    parse_orders,
)
from starloom.operators.sizing import repartition_for_parallelism
from starloom.plans.reports import report_orders, split_by_days
from starloom.plans.upserts import upsert_orders
from starloom.sources.inputs import read_table
from starloom.sources.warehouse import Warehouse

# Defines the ``entries`` and ``documents`` CTEs. DuckDB's JSON parser accepts trailing commas, NaN
# and infinity, so a regex detects them after masking the payload's string literals.
PARSED_ORDERS_SQL = r"""
checked AS MATERIALIZED (
    SELECT *, row_number() OVER () AS delivery,
        CASE
            WHEN payload IS NULL THEN 'missing'
            WHEN NOT json_valid(payload) OR regexp_matches(
                regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[]}]|nan|inf'
            ) THEN 'malformed'
            WHEN NOT regexp_matches(payload, '^\s*\{') THEN 'not_object'
        END AS fault
    FROM order_docs
), kept AS (
    SELECT delivery, key AS order_id,
        if(type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(value AS DOUBLE), NULL) AS amount
    FROM checked, json_each(if(fault IS NULL, payload, '{}')) AS entry
    QUALIFY row_number() OVER (PARTITION BY delivery, key ORDER BY entry.id DESC) = 1
), documents AS (
    SELECT checked.* EXCLUDE (fault),
        coalesce(fault, if(size > numbers, 'bad_amount', 'good')) AS status,
        if(status = 'good', coalesce(size, 0), NULL) AS order_count,
        if(status = 'good', coalesce(total, 0), NULL) AS total_order_value
    FROM checked LEFT JOIN (
        SELECT delivery, count(*) AS size, count(amount) AS numbers, sum(amount) AS total
        FROM kept GROUP BY ALL
    ) USING (delivery)
), entries AS (
    SELECT doc_id, received_at, order_id, amount
    FROM documents JOIN kept USING (delivery) WHERE status = 'good'
)
"""

_LINE_SQL = "printf('Total order value is: %.2f', total_order_value) AS report_line"

_REPORT_SQL = """
    count(*) FILTER (status = 'good') AS good_documents,
    count(*) FILTER (status <> 'good') AS bad_documents,
    coalesce(sum(order_count), 0)::BIGINT AS order_count,
    coalesce(sum(total_order_value), 0) AS total_order_value
"""


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(read_table(spark, data_dir, "order_docs"))


def order_total_report(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Sum the amounts across all order documents and print the total order value.

    Invalid documents are counted and quarantined, or fail the job if ``strict`` is set.
    """
    documents = _documents(spark, data_dir)
    return report_orders(
        Warehouse.scratch(spark), "order_report", documents, strict=strict
    )


ORDER_TOTAL_REPORT_SQL = f"""
WITH {PARSED_ORDERS_SQL} SELECT *, {_LINE_SQL} FROM (SELECT {_REPORT_SQL} FROM documents)
"""


def order_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid documents into one row per order, with its amount."""
    return explode_orders(
        parse_orders(_documents(spark, data_dir)), "doc_id", "received_at"
    )


ORDER_ENTRIES_SQL = f"WITH {PARSED_ORDERS_SQL} SELECT * FROM entries"


def order_document_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and report line, or the reason it is invalid."""
    report_line_col = report_line(col(TOTAL_COLUMN)).alias("report_line")
    parsed_df = parse_orders(_documents(spark, data_dir))
    return parsed_df.select(
        "doc_id", "received_at", "status", "order_count", TOTAL_COLUMN, report_line_col
    )


ORDER_DOCUMENT_TOTALS_SQL = f"""
WITH {PARSED_ORDERS_SQL}
SELECT doc_id, received_at, status, order_count, total_order_value, {_LINE_SQL} FROM documents
"""


def order_interval_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce the order total report for every half hour in which documents were received."""
    window_start = interval_start(col("received_at"), minutes=30).alias(
        "interval_start"
    )
    return order_report(parse_orders(_documents(spark, data_dir)), window_start).drop(
        "order_count"
    )


ORDER_INTERVAL_REPORTS_SQL = f"""
WITH {PARSED_ORDERS_SQL}
SELECT * EXCLUDE (order_count), {_LINE_SQL}
FROM (
    SELECT time_bucket(INTERVAL 30 MINUTES, received_at) AS interval_start, {_REPORT_SQL}
    FROM documents GROUP BY interval_start
)
"""


def order_amount_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest amount for each order, batching documents by the day they were received."""
    table = upsert_orders(
        Warehouse.scratch(spark), "order_amounts", _documents(spark, data_dir)
    )
    return table.read().drop(HOUR)


ORDER_AMOUNT_UPSERT_SQL = f"""
WITH {PARSED_ORDERS_SQL}
SELECT order_id, amount, doc_id, received_at,
    min(received_at) OVER (PARTITION BY order_id) AS first_received_at
FROM entries
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY received_at DESC, doc_id DESC, amount DESC
) = 1
"""


def weekend_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store documents created on weekends and weekdays separately, and return the labeled union."""
    documents = read_table(spark, data_dir, "order_docs")
    splits = split_by_days(
        Warehouse.scratch(spark), "order_docs", documents, "created_at"
    )
    return union_all(df.withColumn("side", lit(label)) for label, df in splits.items())


WEEKEND_SPLIT_SQL = """
SELECT *, if(isodow(created_at) > 5, 'weekend', 'weekday') AS side
FROM order_docs
WHERE created_at IS NOT NULL
"""
