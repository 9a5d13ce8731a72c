"""The landing zone, where batches wait as delivered: ``<table>/partition_time=<key>/``."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from starloom.functions.hours import HOUR
from starloom.sources.folders import Folder
from starloom.sources.hour_folders import HourFolders
from starloom.sources.names import check_name

# Table names cannot contain a dash, so this never collides with one.
_RECEIPTS_FOLDER = "landed-batches"


class LandingZone:
    """Landed batches for any number of tables, with a receipt file per completed delivery."""

    def __init__(self, root: Folder):
        self.root = root

    def table(self, table_name: str) -> HourFolders:
        """Return a table's hourly partitions in the landing zone."""
        return HourFolders(self.root / check_name(table_name))

    def land(self, table_name: str, df: DataFrame, hours: Sequence[str]) -> None:
        """Overwrite a table's landed partitions for the given hours and write a receipt."""
        self.table(table_name).replace(df, hours)
        self.announce(table_name, hours)

    def announce(self, table_name: str, hours: Sequence[str]) -> None:
        """Write a receipt for fully landed hours. Call this for files written by other tools."""
        receipt = {"table_name": check_name(table_name), "landed_at": time.time_ns()}
        lines = [json.dumps({**receipt, HOUR: hour}) for hour in hours]
        (self.root / _RECEIPTS_FOLDER).write_text(
            f"{uuid.uuid4().hex}.json", "\n".join(lines)
        )

    def arrivals(self) -> DataFrame:
        """Return a stream with the ``table_name``, hour key and ``landed_at`` (ns) of each batch.

        The stream reads receipts rather than data files, so it never reports a partial batch and
        lists only one small file per delivery, regardless of batch size.
        """
        return self._read_receipts(self.root.spark.readStream)

    def receipts(self) -> DataFrame:
        """Return all ``arrivals`` so far as a batch DataFrame."""
        return self._read_receipts(self.root.spark.read)

    def _read_receipts(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        folder = self.root / _RECEIPTS_FOLDER
        folder.create()
        return reader.schema(f"table_name string, {HOUR} string, landed_at long").json(
            folder.path
        )
