"""Windowed aggregation over a stream of order documents."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, sha2, unhex, when
from pyspark.sql.streaming import DataStreamWriter

from starloom.execution import run_concurrently
from starloom.functions.hours import (
    HOUR,
    first_hour_of_day,
    hour_key,
    interval_start,
    is_hour_in,
)
from starloom.operators.frames import union_all
from starloom.operators.orders import STATUS_GOOD, TOTAL_COLUMN, parse_orders
from starloom.operators.sizing import repartition_for_parallelism
from starloom.operators.snapshots import filter_by_hours
from starloom.plans.ingest import get_quarantine_name
from starloom.sources.warehouse import Warehouse
from starloom.streaming.files import for_each_batch

_DEDUP_KEYS = ["doc_id", "created_at", "payload_digest"]
_ACCEPTED_COLUMNS = ["window_start", *_DEDUP_KEYS, "order_count", TOTAL_COLUMN]


def maintain_window_totals(
    warehouse: Warehouse,
    table: str,
    documents_df: DataFrame,
    window_minutes: int = 30,
    allowed_delay: timedelta = timedelta(hours=2),
) -> DataStreamWriter:
    """Maintain a table of document count, order count and total per ``created_at`` window.

    Documents are deduplicated on ``doc_id``, ``created_at`` and payload. A document is
    quarantined with a ``reason`` if its payload is invalid, its ``created_at`` is null, or it
    was received more than ``allowed_delay`` after ``created_at``. Lateness is computed from
    the row alone, so the result does not depend on micro-batch boundaries.
    """
    validate = partial(
        _validate_documents, window_minutes=window_minutes, allowed_delay=allowed_delay
    )
    process_batch = partial(_process_document_batch, warehouse, table)
    return for_each_batch(
        documents_df, warehouse, table, process_batch, prepare=validate
    )


def _validate_documents(
    batch: DataFrame, window_minutes: int, allowed_delay: timedelta
) -> DataFrame:
    """Parse documents, assign their windows, and set a rejection ``reason`` on invalid ones."""
    created_at = col("created_at")
    received_at = col("received_at")
    reason = (
        when(col("status") != STATUS_GOOD, col("status"))
        .when(created_at.isNull(), "no_created_at")
        .when(received_at > created_at + lit(allowed_delay), "late")
    )
    is_valid = isnull("reason")
    return (
        parse_orders(repartition_for_parallelism(batch))
        .withColumns(
            {
                "reason": reason,
                "window_start": interval_start(created_at, window_minutes),
            }
        )
        .withColumns(
            {
                HOUR: first_hour_of_day(
                    hour_key(when(is_valid, created_at).otherwise(received_at))
                ),
                "window_hour": when(is_valid, hour_key(col("window_start"))),
                "payload_digest": when(is_valid, unhex(sha2("payload", 256))),
                "payload": when(~is_valid, col("payload")),
            }
        )
        .drop("entries", "status")
    )


def _process_document_batch(
    warehouse: Warehouse, table: str, judged: DataFrame, batch_id: int
) -> None:
    """Write a validated micro-batch to daily partitions and recompute the affected window totals.

    Accepted documents store a digest and totals instead of the payload. Each file spans a few
    hours, so Parquet statistics let the scan skip files for other windows. Totals are left
    unchanged for days whose documents have expired.
    """
    accepted_table = warehouse.batched(f"{table}_documents")
    totals_table = warehouse.merged(table)
    is_valid = isnull("reason")
    is_expired = is_hour_in(
        accepted_table.expired_hours() + totals_table.expired_hours()
    )
    affected = (
        judged.filter(is_valid & ~is_expired)
        .select(HOUR, "window_hour")
        .distinct()
        .collect()
    )
    days = sorted({day for day, _ in affected})
    window_hours = [hour for _, hour in affected]
    outputs = {
        accepted_table: judged.filter(is_valid).select(
            HOUR, "window_hour", *_ACCEPTED_COLUMNS
        ),
        warehouse.batched(get_quarantine_name(table)): judged.filter(~is_valid).drop(
            "window_start", "window_hour", "payload_digest", "order_count", TOTAL_COLUMN
        ),
    }
    run_concurrently(
        warehouse.spark, lambda target: target.add(outputs[target], batch_id), outputs
    )

    totals_df = (
        accepted_table.read(days)
        .filter(col("window_hour").isin(window_hours))
        .select(HOUR, *_ACCEPTED_COLUMNS)
        .distinct()
        .groupBy(HOUR, "window_start")
        .agg(
            count("*").alias("document_count"),
            F.sum("order_count").alias("order_count"),
            F.sum(TOTAL_COLUMN).alias(TOTAL_COLUMN),
        )
    )
    if totals_table.attach():
        is_unaffected = ~hour_key(col("window_start")).isin(window_hours)
        totals_df = union_all(
            [
                filter_by_hours(totals_table.read(), days).filter(is_unaffected),
                totals_df,
            ]
        )
    totals_table.replace(totals_df, days)
