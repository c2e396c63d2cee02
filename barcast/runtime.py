"""Cluster runtime helpers: shipping this package to executors and running Spark jobs concurrently."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from barcast.sources.files import create_scratch_dir

_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = threading.RLock()

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_contexts:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, source in _iter_source_files(
                resources.files(__package__), __package__
            ):
                archive.writestr(name, source)
        zip_path = create_scratch_dir(spark) / f"{__package__}-workers.zip"
        zip_path.write_bytes(zip_buffer.getvalue())
        sc.addPyFile(zip_path.uri)
        _shipped_contexts.add(sc)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def run_concurrently(
    spark: SparkSession, *actions: Callable, max_workers: int = 6
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of the block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query created in this block as soon as it completes.

    The setting is session-wide, so a lock allows only one thread in the block at a time.
    """
    with _cleanup_lock:
        previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def arrow_batches_of(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Flush Arrow batches to Python once they reach `n_bytes`, for jobs run in this block.

    The setting is thread-local, and a session-level batch size takes precedence.
    """
    sc = spark.sparkContext
    previous_value = sc.getLocalProperty(_ARROW_BATCH_BYTES_CONF)
    sc.setLocalProperty(_ARROW_BATCH_BYTES_CONF, str(n_bytes))
    try:
        yield
    finally:
        sc.setLocalProperty(_ARROW_BATCH_BYTES_CONF, previous_value)
