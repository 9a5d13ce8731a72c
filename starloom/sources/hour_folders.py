"""Hour-partitioned Parquet layout, used by both landed batches and stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starloom.functions.hours import HOUR, validate_hour, is_hour_in
from starloom.sources.folders import Folder, ScratchFolder
from starloom.sources.inputs import cast_hour_to_string

EXPIRED_MARKER = "_EXPIRED"


def rebalance_by_hour(rows: DataFrame, hours: Sequence[str]) -> DataFrame:
    """Rebalance rows by hour to avoid every task writing a file to every partition.

    Small hours share a task, and a large hour is split across tasks according to its size.
    A single hour is not shuffled, and its key becomes a literal so the write can skip sorting.
    All rows must belong to ``hours``.
    """
    if len(hours) == 1:
        return rows.withColumn(HOUR, lit(*hours))
    return rows.hint("rebalance", HOUR) if hours else rows


def overwrite_partitions(rows: DataFrame, folder: Folder, *columns: str) -> None:
    """Overwrite only the partitions present in ``rows``, committing once all are written.

    A failed job leaves every partition unchanged. Dynamic overwrite mode is set on the writer to
    override the session default, which would also clear the other partitions.
    """
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*columns).parquet(folder.path)


def replace_partitions(rows: DataFrame, folder: Folder, paths: Sequence[str]) -> None:
    """Overwrite exactly the partitions at the relative ``paths``, which must cover all ``rows``.

    Spark skips partitions without rows, so those are overwritten with an empty batch afterwards.
    """
    if not paths:
        return
    partition_columns = [
        component.partition("=")[0] for component in paths[0].split("/")
    ]
    previous_files = {
        partition: partition.any_data_file() for partition in map(folder.below, paths)
    }
    overwrite_partitions(rows, folder, *partition_columns)
    for partition, previous_file in previous_files.items():
        if (
            (partition / previous_file).exists()
            if previous_file
            else partition.any_data_file() is None
        ):
            rows.drop(*partition_columns).limit(0).write.mode("overwrite").parquet(
                partition.path
            )


class HourFolders:
    """The ``partition_time=<key>`` folders of one table. The key is in the path, not the files."""

    def __init__(self, root: Folder):
        self.root = root

    def folder(self, hour: str) -> Folder:
        """Return the partition folder for an hour, whether or not it exists."""
        return self.root / f"{HOUR}={validate_hour(hour)}"

    def has(self, hour: str) -> bool:
        """Return whether the hour has an unexpired partition, even an empty one."""
        folder = self.folder(hour)
        return folder.exists() and not (folder / EXPIRED_MARKER).exists()

    def hours(self) -> list[str]:
        """Return the unexpired hours in sorted order."""
        existing_hours = {
            name.partition("=")[2] for name in self.root.find(f"{HOUR}=*")
        }
        return sorted(existing_hours.difference(self.expired_hours()))

    def read(self, hours: Sequence[str] | None = None) -> DataFrame:
        """Read the given hours, or all unexpired hours, merging the schemas of their files."""
        paths = [
            self.folder(hour).path
            for hour in (self.hours() if hours is None else hours)
        ]
        if not paths:
            raise FileNotFoundError(f"no hours to read in {self.root.path}")
        reader = self.root.spark.read.options(basePath=self.root.path, mergeSchema=True)
        return cast_hour_to_string(reader.parquet(*paths))

    def replace(
        self, rows: DataFrame, hours: Sequence[str], *, regroup: bool = True
    ) -> None:
        """Overwrite exactly ``hours`` with their ``rows``; an hour with no rows becomes empty.

        Other partitions are left untouched. Set ``regroup=False`` to avoid a shuffle when each
        input file already contains a single hour.
        """
        rows = rows.filter(is_hour_in(hours))
        paths = [f"{HOUR}={hour}" for hour in hours]
        replace_partitions(
            rebalance_by_hour(rows, hours) if regroup else rows, self.root, paths
        )

    def expire(self, hour: str) -> None:
        """Expire an hour's partition until it is redelivered.

        In scratch space its files are deleted. In a caller-supplied folder the partition is only
        marked as expired, and ``expired_folders`` lists it for the storage owner to clean up.
        """
        folder = self.folder(hour)
        if isinstance(folder, ScratchFolder):
            folder.remove()
        else:
            folder.write_text(EXPIRED_MARKER)

    def expired_hours(self) -> list[str]:
        """Return the expired hours whose files have not been deleted."""
        marker_paths = self.root.find(f"{HOUR}=*/{EXPIRED_MARKER}")
        return [path.split("/")[0].partition("=")[2] for path in marker_paths]

    def expired_folders(self) -> list[str]:
        """Return the partition paths of ``expired_hours``."""
        return [self.folder(hour).path for hour in self.expired_hours()]
