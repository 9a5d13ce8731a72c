"""Storage layout for a dataset's landing zone, tables and streaming checkpoints under one root."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from starloom.execution import run_concurrently
from starloom.sources.batched import BatchedTable
from starloom.sources.folders import Folder, ScratchFolder
from starloom.sources.landing import LandingZone
from starloom.sources.names import check_name, quote_sql_string
from starloom.sources.tables import (
    HourlyTable,
    HourPartitionedTable,
    IndexTable,
    MergedTable,
    ReplacedTable,
    SinkTable,
)

# Each table type has its own directory, which identifies a table's type after a restart.
_TABLE_FOLDERS = {
    HourlyTable: "hourly",
    ReplacedTable: "replaced",
    BatchedTable: "batched",
    MergedTable: "merged",
    IndexTable: "indexes",
    SinkTable: "streamed",
}


class Warehouse:
    """Manages tables stored under ``root`` and registered in the ``dataset`` database.

    The landing zone is also under ``root``, unless ``landing`` gives another directory or bucket.
    The constructor writes nothing; the database is created lazily on first table access.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | Folder,
        dataset: str,
        landing: str | None = None,
    ):
        self.spark = spark
        self.root = root if isinstance(root, Folder) else Folder(spark, root)
        self.dataset = check_name(dataset)
        self.landing = LandingZone(
            Folder(spark, landing) if landing else self.root / "landing"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, dataset: str = "star") -> Warehouse:
        """Create an empty, uniquely named warehouse that lasts until the application ends."""
        return cls(
            spark,
            ScratchFolder(spark, "warehouse"),
            f"{dataset}_{uuid.uuid4().hex[:12]}",
        )

    def hourly(self, name: str) -> HourlyTable:
        """Return a table whose loads overwrite entire hour partitions."""
        return self._table(HourlyTable, name)

    def replaced(self, name: str) -> ReplacedTable:
        """Return a table that is fully overwritten on each write."""
        return self._table(ReplacedTable, name)

    def batched(self, name: str) -> BatchedTable:
        """Return a table that streaming micro-batches are appended to."""
        return self._table(BatchedTable, name)

    def merged(self, name: str) -> MergedTable:
        """Return a table whose hour partitions are computed from their previous contents."""
        return self._table(MergedTable, name)

    def index(self, name: str) -> IndexTable:
        """Return an append-only table, bucketed so that key lookups do not shuffle it."""
        return self._table(IndexTable, name)

    def partitioned(self, name: str) -> HourPartitionedTable:
        """Return an hour-partitioned table, detecting its type from storage (default: hourly)."""
        for table_cls in (BatchedTable, MergedTable):
            if (self.root / _TABLE_FOLDERS[table_cls] / check_name(name)).exists():
                return self._table(table_cls, name)
        return self.hourly(name)

    def sink(self, name: str) -> SinkTable:
        """Return a table written directly by Spark's streaming file sink."""
        return self._table(SinkTable, name)

    def progress(self, stream_name: str) -> Folder:
        """Return the checkpoint directory for the named stream."""
        return self.root / "progress" / check_name(stream_name)

    def attach(self) -> list[str]:
        """Register all tables found in storage, without rewriting data, and return their names."""
        tables = [
            self._table(table_cls, name)
            for table_cls, folder in _TABLE_FOLDERS.items()
            for name in (self.root / folder).find("[a-z]*")
        ]
        attach_results = run_concurrently(
            self.spark, lambda table: table.attach(), tables
        )
        return [
            table.name for table, has_files in zip(tables, attach_results) if has_files
        ]

    def _table(self, table_cls: type, name: str):
        name = check_name(name)
        if not self.spark.catalog.databaseExists(self.dataset):
            # No table is stored under the database location, so dropping it deletes no data.
            location = quote_sql_string((self.root / "catalog").path)
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.dataset} LOCATION {location}"
            )
        return table_cls(
            f"{self.dataset}.{name}", self.root / _TABLE_FOLDERS[table_cls] / name
        )
