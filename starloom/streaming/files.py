"""Helpers for reading incoming Parquet files and stored tables as file streams."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from starloom.execution import cached
from starloom.operators.sizing import expected_bytes
from starloom.sources.folders import Folder
from starloom.sources.inputs import read_table
from starloom.sources.warehouse import Warehouse


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Read Parquet files as a stream, discovering them recursively under ``path``.

    ``batch_bytes`` limits how much of a backlog each micro-batch processes.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(path)


def for_each_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    action: Callable[[DataFrame, int], None],
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Return a writer that calls ``action`` with each prepared, cached micro-batch and its ID.

    The checkpoint is stored in the warehouse under ``name``. After a restart, the last micro-batch
    may be replayed with the same ID and rows.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(prepare(batch_df)) as prepared_df:
            action(prepared_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(process_batch)
    return writer.option("checkpointLocation", warehouse.progress(name).path)


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a query from its checkpoint and block until it has processed all available data."""
    writer.trigger(availableNow=True).start().awaitTermination()


@dataclass
class FileStreamSource:
    """Reads the tables in a data directory as file streams, leaving their files in place.

    Each micro-batch is limited to the smaller of ``batch_bytes`` and a third of the table size,
    but always includes at least one whole file.
    """

    spark: SparkSession
    data_dir: str
    batch_bytes: int = 2**38

    def stream(self, table: str) -> DataFrame:
        """Return a streaming DataFrame over the table's existing and newly arriving files."""
        static_df = read_table(self.spark, self.data_dir, table)
        max_bytes = min(self.batch_bytes, expected_bytes(static_df) // 3 + 1)
        reader = self.spark.readStream.schema(static_df.schema).option(
            "maxBytesPerTrigger", max_bytes
        )
        folder = Folder(self.spark, f"{self.data_dir}/{table}.parquet")
        if folder.is_folder():
            return reader.parquet(folder.path)
        # The streaming file source only accepts a single file's path as a glob pattern.
        return reader.parquet(f"{self.data_dir}/{table}.{{parquet}}")

    def run(self, writer: DataStreamWriter) -> None:
        """Run a streaming job until it has processed all available data."""
        run_available_now(writer)
