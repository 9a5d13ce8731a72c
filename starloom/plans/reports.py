"""Jobs that report on order documents and split a table by day of week."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from starloom.execution import cached, run_concurrently
from starloom.functions.days import WEEKEND, branch
from starloom.operators.orders import (
    STATUS_GOOD,
    TOTAL_COLUMN,
    order_report,
    parse_orders,
)
from starloom.plans.ingest import get_quarantine_name
from starloom.sources.warehouse import Warehouse


def report_orders(
    warehouse: Warehouse,
    table_name: str,
    documents_df: DataFrame,
    *,
    strict: bool = False,
) -> DataFrame:
    """Aggregate all documents into a single-row table, print its report line and return the table.

    Invalid documents are quarantined with their ``status`` and original payload, or fail the
    job if ``strict``. Documents are parsed once and cached for both writes; the cache excludes
    the payloads and entries of valid documents.
    """
    is_invalid = col("status") != STATUS_GOOD
    parsed_df = parse_orders(documents_df, strict=strict).drop("entries")
    with cached(
        parsed_df.withColumn("payload", when(is_invalid, col("payload")))
    ) as cached_df:
        invalid_df = cached_df.filter(is_invalid).drop("order_count", TOTAL_COLUMN)
        warehouse.replaced(get_quarantine_name(table_name)).replace(invalid_df)
        report_df = warehouse.replaced(table_name).replace(order_report(cached_df))
    print(report_df.first().report_line)
    return report_df


def split_by_days(
    warehouse: Warehouse,
    table_name: str,
    df: DataFrame,
    timestamp_col: str,
    days: Iterable[str] = WEEKEND,
) -> dict[str, DataFrame]:
    """Split rows into ``<table_name>_weekend`` and ``<table_name>_weekday``, overwriting both.

    Rows whose ``timestamp_col`` falls on ``days`` go to the weekend table and the rest to the
    weekday table; rows with a null timestamp are dropped. Returns both stored tables, keyed by
    suffix.
    """
    day_type = branch(col(timestamp_col), days)

    def write_split(suffix: str) -> DataFrame:
        return warehouse.replaced(f"{table_name}_{suffix}").replace(
            df.filter(day_type == suffix)
        )

    suffixes = ("weekend", "weekday")
    return dict(zip(suffixes, run_concurrently(warehouse.spark, write_split, suffixes)))
