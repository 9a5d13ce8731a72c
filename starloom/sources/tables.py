"""Parquet table abstractions, with one class per write strategy.

All are external tables in the session catalog, so they can be queried with Spark SQL. The files
are the source of truth: they are written first, and ``read`` syncs the catalog with them. A failed
write therefore changes nothing, a lost catalog can be rebuilt, and sessions with separate catalogs
can write one after another. Each table expects a single writer at a time.
"""

from __future__ import annotations

import json
import secrets
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from starloom.execution import MAX_CONCURRENT_JOINS, run_concurrently
from starloom.functions.hours import HOUR, validate_hour, is_hour_in
from starloom.operators.snapshots import filter_by_hours, hours_in
from starloom.sources.folders import Folder
from starloom.sources.hour_folders import (
    HourFolders,
    rebalance_by_hour,
    replace_partitions,
)
from starloom.sources.inputs import cast_hour_to_string
from starloom.sources.names import quote_sql_string
from starloom.sources.schemas import conform, match_columns

BATCH_ID = "batch_id"
"""Name of the column holding the ID of the micro-batch that wrote each row."""

_PARTITIONS_PER_STATEMENT = 500

# A unique attempt ID prevents an append from committing files left by a crashed writer.
_ATTEMPT_ID_SETTING = "mapreduce.job.application.attempt.id"


class _TableVersion(NamedTuple):
    """A committed version in the blue or green directory, as recorded by its marker file."""

    number: int = 0
    label: str = ""
    side: str = "green"

    MARKS = "_version-*"

    @classmethod
    def marked(cls, side: str, marker: str) -> _TableVersion:
        number, _, label = marker.removeprefix("_version-").partition("-")
        return cls(int(number), label, side)

    def following(self, label: str) -> _TableVersion:
        return _TableVersion(
            self.number + 1, label, "green" if self.side == "blue" else "blue"
        )

    def mark(self) -> str:
        return f"_version-{self.number}-{self.label}"


class StoredTable(ABC):
    """Base class for external tables, defined by a catalog name and a data directory."""

    def __init__(self, name: str, folder: Folder):
        self.name = name
        self.folder = folder
        self.spark = folder.spark

    def attach(self) -> bool:
        """Register the table if needed. Return False if there are no files to register."""
        return self._location() is not None or self._register_files()

    def detach(self) -> None:
        """Drop the table from the catalog without deleting its files."""
        if self._location():
            self.spark.sql(f"DROP TABLE {self.name}")

    def read(self) -> DataFrame:
        """Refresh the table and return its current rows."""
        if not self.attach():
            raise FileNotFoundError(f"nothing has been stored in {self.name} yet")
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def _location(self) -> str | None:
        """Return the catalog location, if any. Raise if another table or view has this name."""
        if not self.spark.catalog.tableExists(self.name):
            return None
        [(details,)] = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name} AS JSON"
        ).collect()
        location = json.loads(details).get("location", "a view")
        if self.folder.path not in (location, location.rpartition("/")[0]):
            raise ValueError(
                f"the name {self.name} belongs to {location}, not {self.folder.path}"
            )
        return location

    @abstractmethod
    def _register_files(self) -> bool:
        """Create the catalog entry from existing files. Return False if there are none."""

    def _create(
        self,
        schema: StructType,
        location: Folder,
        partition_columns: Sequence[str] = (),
    ) -> None:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_columns)})"
            if partition_columns
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.name} ({schema.toNullable().toDDL()}) USING parquet {partition_clause} "
            f"OPTIONS (partitionOverwriteMode 'dynamic') LOCATION {quote_sql_string(location.path)}"
        )

    def _point_at(self, location: Folder) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {quote_sql_string(location.path)}"
        )


class ReplacedTable(StoredTable):
    """A table whose data and schema are fully overwritten, such as a wide or semantic table.

    Writes alternate between blue and green directories, and the table location switches only once
    a write completes. Readers never see partial results, a query can read the table it overwrites,
    and at most two copies exist. A DataFrame from ``read`` stays valid across one overwrite.
    """

    def attach(self) -> bool:
        """Register the latest version committed by any session. Return False if there is none."""
        version = self._version()
        location = self._location()
        if location and version.number and self._registered_version() != version.number:
            self.detach()
            location = None
        return location is not None or self._register_files()

    def replace(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with ``rows`` and return a DataFrame that reads the new version."""
        is_registered = self._location()
        version = self._version().following(label)
        target = self.folder / version.side
        rows.write.mode("overwrite").parquet(target.path)
        target.write_text(version.mark())
        if is_registered and self.spark.table(self.name).dtypes == rows.dtypes:
            self._point_at(target)
        else:
            self.detach()
            self._create(rows.schema, target)
        self._note(version)
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def label(self) -> str:
        """Return the label of the current version, such as its run hour."""
        return self._version().label

    def _version(self) -> _TableVersion:
        markers = self.folder.find(f"*/{_TableVersion.MARKS}")
        return max(
            (_TableVersion.marked(*marker.split("/")) for marker in markers),
            default=_TableVersion(),
        )

    def _note(self, version: _TableVersion) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES (version = {version.number})"
        )

    def _registered_version(self) -> int:
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        return int(properties.get("version", 0))

    def _register_files(self) -> bool:
        version = self._version()
        if version.number:
            latest_folder = self.folder / version.side
            self._create(
                self.spark.read.parquet(latest_folder.path).schema, latest_folder
            )
            self._note(version)
        return version.number > 0


class HourPartitionedTable(StoredTable):
    """An hour-partitioned table with additive schema evolution.

    The schema is saved next to the data whenever columns are added, so sessions do not have to
    infer it from all the data files.
    """

    partition_columns: tuple[str, ...] = (HOUR,)

    def __init__(self, name: str, folder: Folder):
        super().__init__(name, folder)
        self.files = HourFolders(folder)

    def attach(self) -> bool:
        """Register the table or sync new columns to the catalog. Return False if it has no files."""
        if self._location() is None:
            return self._register_files()
        if saved_schema := self._saved_schema():
            self._declare(saved_schema)
        return True

    def read(self) -> DataFrame:
        """Sync the catalog's partitions with storage and return the current rows."""
        if not self.attach():
            raise FileNotFoundError(f"nothing has been stored in {self.name} yet")
        registered = {
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        live = set(self._live_partitions())
        self._switch(live - registered, registered - live)
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).drop(*self.partition_columns[1:])

    def hours(self) -> list[str]:
        """Return the stored hours in sorted order, including empty partitions."""
        return self.files.hours()

    def expire(self, hour: str) -> None:
        """Drop an hour partition so that reattaching the table does not restore it."""
        if self._location():
            partitions_df = self.spark.sql(
                f"SHOW PARTITIONS {self.name} {_build_partition_clause(hour_path(hour))}"
            )
            self._switch([], [row[0] for row in partitions_df.collect()])
        self.files.expire(hour)

    def unused_folders(self) -> list[str]:
        """Return the paths that still contain files but are no longer read."""
        return self.files.expired_folders()

    def conform(self, rows: DataFrame) -> DataFrame:
        """Align a batch with the table schema. Raise ``SchemaConflict`` on a column type change."""
        if HOUR not in rows.columns:
            raise ValueError(f"rows for {self.name} need the column {HOUR}")
        return conform(rows, self.schema(), self.name) if self.attach() else rows

    def schema(self) -> StructType:
        """Return the table schema. The table must already be attached."""
        return self.spark.table(self.name).drop(*self.partition_columns[1:]).schema

    def _live_partitions(self) -> Iterable[str]:
        """Return the partition paths visible to readers, relative to the table directory."""
        return map(hour_path, self.hours())

    def _register(
        self, schema: StructType, added: Iterable[str], dropped: Iterable[str] = ()
    ) -> None:
        schema = self._declare(schema)
        if not (self.folder / (name := f"_schema-{len(schema):05}")).exists():
            self.folder.write_text(name, schema.json())
        self._switch(added, dropped)

    def _register_files(self) -> bool:
        schema = self._saved_schema()
        if schema is None and (hours := self.hours()):
            schema = self.files.read(hours).drop(*self.partition_columns[1:]).schema
        if schema is not None:
            self._declare(schema)
            self._switch(self._live_partitions(), [])
        return schema is not None

    def _saved_schema(self) -> StructType | None:
        for name in self.folder.find("_schema-*")[-1:]:
            return StructType.fromJson(json.loads(self.folder.read_text(name)))
        return None

    def _declare(self, schema: StructType) -> StructType:
        """Create the catalog table or add its missing columns, and return the merged schema."""
        if not self.spark.catalog.tableExists(self.name):
            catalog_schema = StructType(list(schema))
            for name in self.partition_columns[1:]:
                catalog_schema.add(name, "string")
            self._create(catalog_schema, self.folder, self.partition_columns)
            return schema
        columns = match_columns(self.schema(), schema)
        if new_fields := [
            column.batch for column in columns if column.change == "added"
        ]:
            columns_ddl = StructType(new_fields).toNullable().toDDL()
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({columns_ddl})")
        return StructType([column.stored or column.batch for column in columns])

    def _switch(self, added: Iterable[str], dropped: Iterable[str]) -> None:
        changes = (("DROP IF EXISTS", ", ", dropped), ("ADD IF NOT EXISTS", " ", added))
        for operation, separator, paths in changes:
            clauses = list(map(_build_partition_clause, paths))
            for start in range(0, len(clauses), _PARTITIONS_PER_STATEMENT):
                partition_specs = separator.join(
                    clauses[start : start + _PARTITIONS_PER_STATEMENT]
                )
                self.spark.sql(f"ALTER TABLE {self.name} {operation} {partition_specs}")


class HourlyTable(HourPartitionedTable):
    """A table whose loads overwrite entire hour partitions, making reruns idempotent."""

    def load(
        self,
        rows: DataFrame,
        hours: Sequence[str] | None = None,
        *,
        regroup: bool = True,
    ) -> None:
        """Overwrite ``hours`` (default: the hours in ``rows``), even those with no input rows.

        The first load creates the table. New columns are added and read as null in other
        partitions, and columns missing from the batch are set to null. A type change raises
        ``SchemaConflict`` before anything is written. For ``regroup`` see ``HourFolders.replace``.
        """
        rows = self.conform(rows)
        hours = hours_in(rows) if hours is None else hours
        self.files.replace(rows, hours, regroup=regroup)
        self._register(rows.schema, map(hour_path, hours))

    def load_slices(self, slices: Sequence[tuple[DataFrame, Sequence[str]]]) -> None:
        """Overwrite each slice's hours with bounded concurrency, committing each independently.

        The slices must have the same columns and disjoint hours.
        """
        slices = [(self.conform(df), hours) for df, hours in slices]
        run_concurrently(
            self.spark,
            lambda hour_slice: self.files.replace(*hour_slice),
            slices,
            MAX_CONCURRENT_JOINS,
        )
        self._register(
            slices[0][0].schema,
            (hour_path(hour) for _, hours in slices for hour in hours),
        )

    def extend(self, rows: DataFrame, hours: Sequence[str]) -> None:
        """Append rows to the given hours. Unlike ``load``, repeating this creates duplicates."""
        rows = rebalance_by_hour(filter_by_hours(self.conform(rows), hours), hours)
        writer = rows.write.option(_ATTEMPT_ID_SETTING, secrets.randbits(31))
        writer.mode("append").partitionBy(HOUR).parquet(self.folder.path)
        self._register(rows.schema, map(hour_path, hours))


class AccumulatedTable(HourPartitionedTable):
    """A table whose hour partitions are built incrementally, so no single write can rebuild one."""

    def expire(self, hour: str) -> None:
        """Permanently drop an hour. A tombstone stops late rows from partially recreating it."""
        if not (
            self.folder / (tombstone := f"_expired-{validate_hour(hour)}")
        ).exists():
            self.folder.write_text(tombstone)
        super().expire(hour)

    def expired_hours(self) -> list[str]:
        """Return the expired hours, which no longer accept writes."""
        return [
            tombstone.partition("-")[2] for tombstone in self.folder.find("_expired-*")
        ]


class MergedTable(AccumulatedTable):
    """A table whose partitions are computed from their previous contents, such as running totals.

    That data cannot be reloaded, so it is never overwritten while in use. Each hour alternates
    between blue and green directories, and switches only once a write completes.
    """

    partition_columns = (HOUR, "side")

    def replace(self, rows: DataFrame, hours: Sequence[str], label: str = "") -> None:
        """Write a new version of each given hour, even if empty, tagged with ``label``."""
        if expired := sorted(set(hours).intersection(self.expired_hours())):
            raise ValueError(
                f"{self.name} has lost the earlier rows of {', '.join(expired)}"
            )
        rows = filter_by_hours(self.conform(rows), hours)
        current_versions = self._versions()
        new_versions = {
            hour: current_versions.get(hour, _TableVersion()).following(label)
            for hour in hours
        }
        paths = {
            hour: self._path(hour, version) for hour, version in new_versions.items()
        }
        is_blue = is_hour_in(
            hour for hour in hours if new_versions[hour].side == "blue"
        )
        output_df = rows.withColumn("side", when(is_blue, "blue").otherwise("green"))
        replace_partitions(
            rebalance_by_hour(output_df, hours), self.folder, list(paths.values())
        )
        for hour, version in new_versions.items():
            self.folder.below(paths[hour]).write_text(version.mark())
        previous_paths = (
            self._path(hour, current_versions[hour])
            for hour in hours
            if hour in current_versions
        )
        self._register(rows.schema, paths.values(), previous_paths)

    def labels(self) -> dict[str, str]:
        """Return the label of each hour's current version."""
        return {hour: version.label for hour, version in self._versions().items()}

    def _versions(self) -> dict[str, _TableVersion]:
        stored_hours, latest = set(self.hours()), {}
        for marker in self.folder.find(f"{HOUR}=*/side=*/{_TableVersion.MARKS}"):
            hour, side, name = (
                segment.rpartition("=")[2] for segment in marker.split("/")
            )
            if hour in stored_hours:
                latest[hour] = max(
                    latest.get(hour, _TableVersion()), _TableVersion.marked(side, name)
                )
        return latest

    def _live_partitions(self) -> Iterable[str]:
        return (self._path(hour, version) for hour, version in self._versions().items())

    @staticmethod
    def _path(hour: str, version: _TableVersion) -> str:
        return f"{hour_path(hour)}/side={version.side}"


class IndexTable(StoredTable):
    """An append-only table, bucketed by its first column so that lookups do not shuffle it."""

    def define(self, schema: StructType, buckets: int) -> None:
        """Create the table if it does not exist. The bucket count cannot be changed afterwards."""
        if not self.attach():
            self.folder.write_text(f"_buckets-{buckets:d}", schema.json())
            self.attach()

    def append(self, rows: DataFrame) -> None:
        """Append rows. Their column order must match the table's."""
        options = f"WITH ('{_ATTEMPT_ID_SETTING}' = '{secrets.randbits(31)}')"
        repartitioned_df = rows.repartition(self._buckets()[0], rows.columns[0])
        self.spark.sql(
            f"INSERT INTO {self.name} {options} SELECT * FROM {{rows}}",
            rows=repartitioned_df,
        )

    def _buckets(self) -> list[int]:
        return [int(name.partition("-")[2]) for name in self.folder.find("_buckets-*")]

    def _register_files(self) -> bool:
        for buckets in self._buckets():
            schema = StructType.fromJson(
                json.loads(self.folder.read_text(f"_buckets-{buckets}"))
            )
            self.spark.sql(
                f"CREATE TABLE {self.name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({schema.names[0]}) INTO {buckets} BUCKETS "
                f"LOCATION {quote_sql_string(self.folder.path)}"
            )
            return True
        return False


class SinkTable(StoredTable):
    """A table written by Spark's streaming file sink, whose metadata log makes it exactly-once."""

    def writer(self, stream_df: DataFrame, partition_column: str) -> DataStreamWriter:
        """Create the table if needed and return a configured stream writer without starting it."""
        if not self._location():
            self._define(stream_df.schema, partition_column)
        writer = stream_df.writeStream.format("parquet").partitionBy(partition_column)
        return writer.option("path", self.folder.path)

    def _register_files(self) -> bool:
        partitions = self.folder.find("*=*")
        if partitions:
            df = cast_hour_to_string(
                self.spark.read.parquet(self.folder.path, mergeSchema=True)
            )
            self._define(df.schema, partitions[0].partition("=")[0])
        return bool(partitions)

    def _define(self, schema: StructType, partition_column: str) -> None:
        # Spark discards the schema of a partitioned table created over a file sink's metadata log.
        self.folder.create()
        self._create(schema, self.folder / "_empty", [partition_column])
        self._point_at(self.folder)


def hour_path(hour: str) -> str:
    """Return the partition path for an hour, relative to the table directory."""
    return f"{HOUR}={validate_hour(hour)}"


def _build_partition_clause(path: str) -> str:
    segments = (segment.partition("=") for segment in path.split("/"))
    return f"PARTITION ({', '.join(f'{name} = {quote_sql_string(value)}' for name, _, value in segments)})"
