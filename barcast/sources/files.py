"""Helpers for markers and other small files on any Hadoop-compatible file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory accessed through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def version(self) -> dict:
        """Return a fingerprint (URI, size and modification time) for change detection."""
        get_summary = self._system.getContentSummary
        get_status = self._system.getFileStatus
        return {
            "path": self.uri,
            "bytes": get_summary(self._path).getLength(),
            "modified": get_status(self._path).getModificationTime(),
        }

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the path is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: "Location") -> None:
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, name: str, content: bytes = b"") -> None:
        """Atomically create a new file in this directory by renaming a temporary file."""
        temp_file = self / f"_{name}.draft"
        temp_file.write_bytes(content)
        temp_file.move_to(self / name)

    def write_table(self, table: pa.Table) -> None:
        """Write a small Arrow table to this directory as Parquet, without running a Spark job."""
        buffer = pa.BufferOutputStream()
        pq.write_table(table, buffer, use_dictionary=False)
        (self / "part-00000.parquet").write_bytes(buffer.getvalue().to_pybytes())


def create_scratch_dir(spark: SparkSession) -> Location:
    """Make a new folder under `spark.checkpoint.dir` that lasts until the application ends."""
    scratch_dir = (
        Location(spark, _get_shared_dir(spark)) / f"barcast-{uuid.uuid4().hex}"
    )
    scratch_dir.make_folder()
    scratch_dir._system.deleteOnExit(scratch_dir._path)
    return scratch_dir


@contextmanager
def brief_scratch(spark: SparkSession) -> Iterator[Location]:
    """Yield a new scratch directory and delete it when the context exits."""
    scratch_dir = create_scratch_dir(spark)
    try:
        yield scratch_dir
    finally:
        scratch_dir._system.delete(scratch_dir._path, True)


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
