"""Folder helpers for any Spark-accessible file system, and scratch space shared by the cluster.

Only paths and small marker files are handled directly. Data is always read and written by Spark.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class Folder:
    """A path on a Hadoop file system, such as a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(hadoop_path).toString()

    def __repr__(self) -> str:
        return f"{type(self).__name__}({self.path!r})"

    def __truediv__(self, name: str) -> Folder:
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"{name!r} is not the name of an entry in a folder")
        child = object.__new__(type(self))
        vars(child).update(vars(self), path=f"{self.path}/{name}")
        return child

    def below(self, path: str) -> Folder:
        """Resolve a relative path of one or more components against this folder."""
        return reduce(Folder.__truediv__, path.split("/"), self)

    def exists(self) -> bool:
        """Return whether this path exists. I/O errors are raised, not treated as a missing path."""
        return self._system.exists(self._new_path(self.path))

    def is_folder(self) -> bool:
        """Return whether this path is a directory. The path must exist."""
        return self._system.getFileStatus(self._new_path(self.path)).isDirectory()

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._system.mkdirs(self._new_path(self.path))

    def find(self, pattern: str = "*") -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this folder."""
        statuses = (
            self._system.globStatus(self._new_path(f"{self.path}/{pattern}")) or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def any_data_file(self) -> str | None:
        """Return the name of one data file, or ``None``, stopping at the first match."""
        if not self.exists():
            return None
        statuses = self._system.listStatusIterator(self._new_path(self.path))
        while statuses.hasNext():
            name = statuses.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name
        return None

    def data_file_sizes(self) -> list[int]:
        """Return the sizes in bytes of the data files directly in this folder."""
        statuses = self._system.globStatus(self._new_path(f"{self.path}/[^_.]*")) or []
        return [status.getLen() for status in statuses]

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._new_path((self / name).path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str = "") -> None:
        """Create a small file atomically, so readers never see a partial write."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._new_path(temp_file.path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def move_to(self, target: Folder) -> None:
        """Rename this path to ``target``, which must not exist yet."""
        source = self._new_path(self.path)
        destination = self._new_path(target.path)
        if target.exists() or not self._system.rename(source, destination):
            raise OSError(f"cannot move {self.path} to {target.path}")


class ScratchFolder(Folder):
    """A uniquely named temporary folder under the shared checkpoint folder, or a path inside one.

    It is deleted when the Spark application exits. It contains only files created by this run,
    so it is the only kind of folder that the library will delete.
    """

    def __init__(self, spark: SparkSession, label: str):
        checkpoint_root = Folder(spark, _get_checkpoint_root(spark))
        super().__init__(spark, (checkpoint_root / f"{label}-{uuid.uuid4().hex}").path)
        self.create()
        self._system.deleteOnExit(self._new_path(self.path))

    def remove(self) -> None:
        """Delete this path recursively."""
        self._system.delete(self._new_path(self.path), True)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir():
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()


def staged(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in shared scratch space and return a DataFrame that reads them back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so a later join broadcasts the result only if it is actually small.
    """
    return _materialize_to_parquet(ScratchFolder(rows.sparkSession, "staged"), rows)


@contextmanager
def staging(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``staged``, but as a context manager that deletes the staged files on exit."""
    folder = ScratchFolder(rows.sparkSession, "staged")
    try:
        yield _materialize_to_parquet(folder, rows)
    finally:
        folder.remove()


def _materialize_to_parquet(folder: ScratchFolder, rows: DataFrame) -> DataFrame:
    rows.write.mode("append").parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
