"""Helpers for folders on the cluster's shared file system and for intermediate results that survive executor loss."""

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from retailstream.session import is_local_mode

NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
"""Skips the ``_SUCCESS`` marker, saving a file per write. For folders that are only read once complete."""


class Folder:
    """A path on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @functools.cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @functools.cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, for readers that don't know Spark's default file system."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> "Folder":
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def names(self) -> list[str]:
        """List the entry names in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        entry_names = (
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def remember(self, value: str) -> str:
        """Store ``value`` if none is set and return the stored value. It is written atomically as a subfolder name."""
        if not self.names():
            (self / quote(value, safe="")).create()
        return unquote(self.names()[0])

    def rename(self, target: "Folder") -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders that the caller created in this run."""
        self._file_system.delete(self._hadoop_path, True)

    @contextmanager
    def scratch(self) -> Iterator["Folder"]:
        """Yield a temporary path inside a hidden subfolder that is deleted on exit."""
        folder = self / f"_scratch-{uuid.uuid4().hex}"
        try:
            yield folder / "rows"
        finally:
            folder.remove()


@functools.cache
def _local_work_root() -> str:
    root = tempfile.mkdtemp(prefix="retailstream-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return root


def work_folder(spark: SparkSession, prefix: str) -> Folder:
    """A new folder under ``spark.checkpoint.dir``. Only a session on one machine may leave that unset."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _local_work_root()
    return Folder(spark, root) / f"{prefix}-{uuid.uuid4().hex}"


def resolve_folder(spark: SparkSession, path: str | None, prefix: str) -> Folder:
    """Return the folder at ``path``, or a new work folder if no path is given."""
    return Folder(spark, path) if path else work_folder(spark, prefix)


def materialize(rows: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, computing them once and truncating the lineage."""
    folder = folder or work_folder(rows.sparkSession, "rows")
    rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on the executors and unpersist on exit. Lost cache blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
