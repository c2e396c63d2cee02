"""Tree reduction of a DataFrame to a fixed-size NumPy summary, such as a gradient or covariance."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barcast import config
from barcast.runtime import freeing_shuffles, ship_package

# Number of summaries merged at each node of the reduction tree.
FAN_IN = 64

_SUMMARY_SCHEMA = "task int, summary binary"


def as_matrix(arrays: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix. Null elements become NaN."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), width)


def as_arrays(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow column of arrays."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.float64).ravel())


def tree_reduce[T](
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], Iterable[T]],
    merge: Callable[[T, T], T],
    n_partitions: int | None = None,
    max_collected: int = FAN_IN,
) -> T | None:
    """Summarize every Arrow batch and merge the summaries. Return `None` if there are none.

    `n_partitions`, the partition count of `df`, sets the depth of the reduction tree. If it is
    unknown, at least one level is merged on the executors. Summaries merge in partition order, so
    the result is deterministic for the same partitions. At most `max_collected` summaries are
    collected to the driver.
    """
    spark = df.sparkSession
    ship_package(spark)
    n_partitions = n_partitions or max(config.get_shuffle_partitions(spark), 2 * FAN_IN)

    def merge_summaries(summaries: Iterable[T]) -> T | None:
        acc = None
        for summary in summaries:
            acc = summary if acc is None else merge(acc, summary)
        return acc

    def make_partition_reducer(get_summaries: Callable[[pa.RecordBatch], Iterable[T]]):
        def reduce_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            merged = merge_summaries(
                summary for batch in batches for summary in get_summaries(batch)
            )
            if merged is not None:
                partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
                yield pa.record_batch(
                    {"task": partition_id, "summary": [pickle.dumps(merged)]}
                )

        return reduce_partition

    def deserialize(batch: pa.RecordBatch | pa.Table) -> Iterable[T]:
        return (pickle.loads(summary.as_buffer()) for summary in batch["summary"])

    partials_df = df.mapInArrow(make_partition_reducer(summarize), _SUMMARY_SCHEMA)
    while n_partitions > max_collected:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        shuffled_df = partials_df.repartitionById(
            n_partitions, col("task")
        ).sortWithinPartitions("task")
        partials_df = shuffled_df.mapInArrow(
            make_partition_reducer(deserialize), _SUMMARY_SCHEMA
        )
    with freeing_shuffles(spark):
        summaries_df = partials_df.select("summary")
    return merge_summaries(deserialize(summaries_df.toArrow()))
