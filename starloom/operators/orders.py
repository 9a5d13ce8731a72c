"""Operators for order documents, whose ``payload`` is a JSON object mapping order id to amount."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    inline,
    lit,
    raise_error,
    size,
    struct,
    when,
)

from starloom.functions.documents import (
    sum_entries,
    is_json_value,
    parse_unique_entries,
    report_line,
)

STATUS_GOOD = "good"
TOTAL_COLUMN = "total_order_value"


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated only once per row.

    Spark inlines a regular column's expression into every filter on it, which would parse each
    document several times. Wrapping the columns in a generator prevents this inlining.
    """
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(fields)))


def parse_orders(documents_df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Parse payloads and add ``status``, ``entries``, ``order_count`` and ``total_order_value``.

    Duplicate keys keep their last value. ``status`` is the first that applies: ``missing`` for a
    null payload, ``malformed`` unless it is exactly one standard JSON value, ``not_object``,
    ``bad_amount`` if a retained value is not a number, and otherwise ``good``. The other three
    columns are null for invalid documents. With ``strict``, an invalid document fails the job.
    """
    payload = col("payload")
    unique_entries = col("_kept")
    total = col("_total")
    error_status = (
        when(payload.isNull(), "missing")
        .when(unique_entries.isNotNull(), "bad_amount")
        .when(is_json_value(payload), "not_object")
        .otherwise("malformed")
    )
    if strict:
        error_status = raise_error(concat(lit("bad order document: "), error_status))
    is_valid = total.isNotNull()
    parsed_df = documents_df.withColumn("_kept", parse_unique_entries(payload))
    validated_df = _with_columns_evaluated_once(
        parsed_df.withColumn("_total", sum_entries(unique_entries)),
        status=when(is_valid, STATUS_GOOD).otherwise(error_status),
        entries=when(is_valid, unique_entries),
        order_count=when(is_valid, size(unique_entries).cast("bigint")),
        total_order_value=total,
    )
    return validated_df.drop("_kept", "_total")


def explode_orders(parsed_df: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode valid documents to one row per order: ``keep_columns``, ``order_id``, ``amount``."""
    return parsed_df.select(
        *keep_columns, inline("entries").alias("order_id", "amount")
    )


def order_report(parsed_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute document counts, order count, total and report line per group, or for the whole table.

    Uses the precomputed document totals, so entries are neither exploded nor shuffled.
    """
    is_valid = col("status") == STATUS_GOOD
    totals_df = parsed_df.groupBy(*keys).agg(
        count_if(is_valid).alias("good_documents"),
        count_if(~is_valid).alias("bad_documents"),
        coalesce(F.sum("order_count"), lit(0)).alias("order_count"),
        coalesce(F.sum(TOTAL_COLUMN), lit(0.0)).alias(TOTAL_COLUMN),
    )
    return totals_df.withColumn("report_line", report_line(col(TOTAL_COLUMN)))


def extract_order_records(documents_df: DataFrame, *keep_columns: str) -> DataFrame:
    """Extract all order records from valid documents, in the schema ``get_latest_amounts`` expects."""
    records_df = explode_orders(
        parse_orders(documents_df), "doc_id", "received_at", *keep_columns
    )
    return records_df.withColumn("first_received_at", col("received_at"))


def get_latest_amounts(records_df: DataFrame, *keys: str) -> DataFrame:
    """Return the latest amount for each combination of ``order_id`` and any additional ``keys``.

    Keeps the record with the greatest ``received_at``, then ``doc_id``, then ``amount``. The
    output has the input's schema, so results can be merged repeatedly and in any order.
    """
    latest_record = F.max(struct("received_at", "doc_id", "amount")).alias("_latest")
    first_received_at = F.min("first_received_at").alias("first_received_at")
    latest_columns = (f"_latest.{name}" for name in ("amount", "doc_id", "received_at"))
    grouped_df = records_df.groupBy("order_id", *keys).agg(
        latest_record, first_received_at
    )
    return grouped_df.select("order_id", *latest_columns, "first_received_at", *keys)
