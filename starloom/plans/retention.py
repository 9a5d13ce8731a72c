"""Retention: expire old hourly partitions from the landing zone and warehouse tables."""

from __future__ import annotations

from starloom.functions.hours import shift_hour
from starloom.sources.warehouse import Warehouse


def expire_hours(
    warehouse: Warehouse, table_name: str, latest_hour: str, keep_hours: int
) -> list[str]:
    """Expire a table's partitions more than ``keep_hours`` clock hours before ``latest_hour``.

    Only folders and catalog entries are modified; no rows are read or rewritten. Returns the
    hours expired by this call. See ``HourFolders.expire`` for how their files are handled.
    """
    if keep_hours < 0:
        raise ValueError("the retention period cannot be negative")
    cutoff = shift_hour(latest_hour, -keep_hours)
    table = warehouse.partitioned(table_name)
    landing_table = warehouse.landing.table(table_name)
    expired_table_hours = [hour for hour in table.files.hours() if hour < cutoff]
    expired_landing_hours = [hour for hour in landing_table.hours() if hour < cutoff]
    for hour in expired_table_hours:
        table.expire(hour)
    for hour in expired_landing_hours:
        landing_table.expire(hour)
    return sorted({*expired_table_hours, *expired_landing_hours})


def list_obsolete_folders(warehouse: Warehouse, table_name: str) -> list[str]:
    """List a table's folders that are no longer read because they were expired or compacted."""
    landing_folders = warehouse.landing.table(table_name).expired_folders()
    return [*landing_folders, *warehouse.partitioned(table_name).unused_folders()]
