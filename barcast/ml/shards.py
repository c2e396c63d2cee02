"""Training data sharded into NumPy blocks that are cached on the executors between passes.

Rows are hash-partitioned into shards by key, and the shard count is derived from the row count.
Results are therefore independent of input order and cluster size.
"""

import functools
import math
import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    xxhash64,
)

from barcast.operators.reduction import FAN_IN, as_matrix, tree_reduce
from barcast.operators.splits import TRAIN, VAL
from barcast.runtime import arrow_batches_of, freeing_shuffles, ship_package
from barcast.sources.workspace import staged

# Launching a task and merging its result cost about as much as training on a shard, so each task
# handles several shards. Beyond `_TASKS_PER_CORE`, tasks grow in size rather than in number.
_SHARDS_PER_TASK = 5
_TASKS_PER_CORE = 8
_MAX_SHARDS_PER_TASK = 64

# Smaller than a full shard, so Python processes one shard while Spark prepares the next.
_BATCH_BYTES = 2**20

_BLOCKS_SCHEMA = "model_name string, shard long, width long, train binary, val binary"
_STATES_SCHEMA = "model_name string, state binary, shared binary"
_RESULTS_SCHEMA = "model_name string, part long, result binary"


class Shard(NamedTuple):
    """Training and validation rows as matrices whose first column is the label."""

    number: int
    train: np.ndarray
    val: np.ndarray

    @classmethod
    def of(cls, examples: pa.Table, shard_id: int = 0) -> "Shard":
        """Build a shard from `as_examples` rows, sorted by ID for a deterministic order."""
        ordered = examples.sort_by("example_id")
        values = as_matrix(ordered["values"], len(ordered["values"][0]))
        is_training = ordered["is_training"].to_numpy()
        return cls(shard_id, values[is_training], values[~is_training])


def as_examples(
    df: DataFrame, model_name: Column, keys: Sequence[str], values: Column
) -> DataFrame:
    """Select training and validation examples. `values` holds the label, then the features."""
    return df.filter(col("split").isin(TRAIN, VAL)).select(
        model_name.alias("model_name"),
        xxhash64(lit("example"), *keys).alias("example_id"),
        (col("split") == TRAIN).alias("is_training"),
        values.alias("values"),
    )


class LocalShards:
    """One model's examples, sharded the same way as in `Shards` but held within a single task."""

    def __init__(self, examples: pa.Table, n_shards: int):
        shard_ids = examples["example_id"].to_numpy() % n_shards
        unique_ids = np.unique(shard_ids).tolist()
        self._shards = [
            Shard.of(examples.filter(shard_ids == shard_id), shard_id)
            for shard_id in unique_ids
        ]

    def reduce[S, T](
        self,
        shared: Mapping[str, S],
        map_shard: Callable[[S, Shard], T],
        merge: Callable[[T, T], T],
    ) -> dict[str, T]:
        ((name, shared_state),) = shared.items()
        return {
            name: functools.reduce(
                merge, (map_shard(shared_state, shard) for shard in self._shards)
            )
        }


class Shards:
    """Sharded examples for one or more models, cached for the duration of a `with` block.

    `n_shards` maps each model to its shard count. Blocks on a lost executor are recomputed.
    """

    def __init__(self, examples: DataFrame, n_shards: Mapping[str, int]):
        ship_package(examples.sparkSession)
        counts = list(n_shards.values())
        n_cores = examples.sparkSession.sparkContext.defaultParallelism
        self.n_tasks = _balanced_task_count(sum(counts), n_cores)
        self._n_shards = n_shards
        self._blocks = (
            examples.filter(col("model_name").isin(*n_shards))
            .withColumn("shard", pmod("example_id", self._per_model(counts)))
            .withColumn("task", self._task)
            .repartitionById(self.n_tasks, "task")
            .groupBy("task", "model_name", "shard")
            .applyInArrow(_serialize_shard, _BLOCKS_SCHEMA)
        )

    def _per_model(self, values: Sequence[int]) -> Column:
        return map_from_arrays(lit(list(self._n_shards)), lit(values))[
            col("model_name")
        ]

    @property
    def _task(self) -> Column:
        """The task index for each (`model_name`, `shard`) pair, assigned round-robin."""
        shard_offset = self._per_model([0, *accumulate(self._n_shards.values())][:-1])
        return ((shard_offset + col("shard")) % self.n_tasks).cast("int")

    def __enter__(self) -> "Shards":
        self._blocks.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        self._blocks.unpersist()

    def reduce[S, T](
        self,
        shared: Mapping[str, S],
        map_shard: Callable[[S, Shard], T],
        merge: Callable[[T, T], T],
    ) -> dict[str, T]:
        """Apply `map_shard` to each shard of the models in `shared` and merge results per model.

        Runs in one pass. All merging happens on the executors, so the data collected to the driver
        does not grow with the shard count.
        """

        def map_batch(batch: pa.RecordBatch) -> Iterator[dict[str, T]]:
            for name, shard in _deserialize_shards(batch):
                if name in broadcast.value:
                    yield {name: map_shard(broadcast.value[name], shard)}

        merge_all = functools.partial(_merge_by_name, merge)
        blocks = self._blocks
        spark = self._blocks.sparkSession
        broadcast = spark.sparkContext.broadcast(dict(shared))
        try:
            with arrow_batches_of(spark, _BATCH_BYTES):
                merged = tree_reduce(
                    blocks, map_batch, merge_all, self.n_tasks, max_collected=1
                )
            return merged or {}
        finally:
            broadcast.destroy()


class ResidentShards(Shards):
    """Shards for many models, with model state stored in a table rather than broadcast.

    A `slot` identifies one model's shards within one task. States are shuffled to their slots, so
    the cached blocks do not have to move.
    """

    def __init__(self, examples: DataFrame, n_shards: Mapping[str, int]):
        super().__init__(examples, n_shards)
        self._n_slots = [min(count, self.n_tasks) for count in n_shards.values()]
        self._each_slot = explode(sequence(lit(0), self._per_model(self._n_slots) - 1))
        self._slot = (
            self._per_model(list(range(len(n_shards)))) * self.n_tasks + self._task
        )
        self._blocks = self._in_slots(self._blocks)

    def _in_slots(self, df: DataFrame) -> DataFrame:
        return df.withColumn("slot", self._slot).repartitionById(self.n_tasks, "slot")

    @contextmanager
    def iterate[R, S, T](
        self,
        initialize: Callable[[str], tuple[R, S]],
        map_shard: Callable[[S, Shard], T],
        merge: Callable[[T, T], T],
        update: Callable[[R, S, T], tuple[R, S]],
        n_passes: int,
    ) -> Iterator[DataFrame]:
        """Yield a DataFrame of `model_name` and pickled `state` after `n_passes` over the shards.

        `initialize` returns a model's state and the value shared with its shards. Each pass works
        like `reduce`, then `update` returns the next pair. Only the latest pass's table is kept.
        """
        spark = self._blocks.sparkSession
        n_partitions = spark.sparkContext.defaultParallelism

        def group_by_model(df: DataFrame) -> GroupedData:
            return df.repartition(n_partitions, "model_name").groupBy("model_name")

        def init_state(model: pa.Table) -> pa.Table:
            return _serialize_state(model, *initialize(model["model_name"][0].as_py()))

        def update_state(model: pa.Table, results: pa.Table) -> pa.Table:
            state = _deserialize(model["state"][0])
            shared = _deserialize(model["shared"][0])
            return _serialize_state(
                model, *update(state, shared, _merged(merge, results))
            )

        # Materialize the cache first: Spark only knows the blocks' partitioning once they are cached.
        self._blocks.count()
        names = spark.createDataFrame(pa.table({"model_name": list(self._n_shards)}))
        with ExitStack() as stack:
            states = stack.enter_context(
                staged(group_by_model(names).applyInArrow(init_state, _STATES_SCHEMA))
            )
            for _ in range(n_passes):
                groups = group_by_model(states).cogroup(
                    group_by_model(self._results(states, map_shard, merge))
                )
                with stack.pop_all(), freeing_shuffles(spark):
                    states = stack.enter_context(
                        staged(groups.applyInArrow(update_state, _STATES_SCHEMA))
                    )
            yield states.drop("shared")

    def _results[S, T](
        self,
        states: DataFrame,
        map_shard: Callable[[S, Shard], T],
        merge: Callable[[T, T], T],
    ) -> DataFrame:
        """Apply `map_shard` to each shard and tree-reduce to at most `FAN_IN` results per model."""

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, T]]:
            for batch in batches:
                blocks = _deserialize_shards(batch.drop_columns(["slot", "shared"]))
                for (name, shard), shared in zip(blocks, batch["shared"], strict=True):
                    yield name, map_shard(_deserialize(shared), shard)

        def reduce_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for name, group in groupby(map_batches(batches), itemgetter(0)):
                merged = functools.reduce(merge, (result for _, result in group))
                yield from _serialize_result(
                    name, TaskContext.get().partitionId(), merged
                ).to_batches()

        def merge_group(key: tuple[pa.Scalar, ...], results: pa.Table) -> pa.Table:
            return _serialize_result(
                *(part.as_py() for part in key), _merged(merge, results)
            )

        slot_states = self._in_slots(
            states.drop("state").withColumn("shard", self._each_slot)
        )
        joined_df = self._blocks.join(
            slot_states.select("slot", "shared").hint("shuffle_hash"), "slot"
        )
        results, n_parts = (
            joined_df.mapInArrow(reduce_slots, _RESULTS_SCHEMA),
            self.n_tasks,
        )
        while min(n_parts, max(self._n_slots)) > FAN_IN:
            n_parts = math.ceil(n_parts / FAN_IN)
            rekeyed_df = results.withColumn("part", col("part") % n_parts)
            results = rekeyed_df.groupBy("model_name", "part").applyInArrow(
                merge_group, _RESULTS_SCHEMA
            )
        return results


def _balanced_task_count(n_shards: int, n_cores: int) -> int:
    """Return a task count that divides evenly across cores, where the shard count allows."""
    per_core = min(math.ceil(n_shards / (n_cores * _SHARDS_PER_TASK)), _TASKS_PER_CORE)
    return max(
        min(n_shards, per_core * n_cores), math.ceil(n_shards / _MAX_SHARDS_PER_TASK)
    )


def _serialize_state(model: pa.Table, state: object, shared: object) -> pa.Table:
    pickled = {"state": [pickle.dumps(state)], "shared": [pickle.dumps(shared)]}
    return pa.table({"model_name": model["model_name"], **pickled})


def _serialize_result(model_name: str, part: int, result: object) -> pa.Table:
    return pa.table(
        {"model_name": [model_name], "part": [part], "result": [pickle.dumps(result)]}
    )


def _merged[T](merge: Callable[[T, T], T], results: pa.Table) -> T:
    order = np.argsort(results["part"], kind="stable").tolist()
    return functools.reduce(
        merge, (_deserialize(results["result"][row]) for row in order)
    )


def _deserialize(pickled: pa.Scalar):
    return pickle.loads(pickled.as_buffer())


class SharedShards(NamedTuple):
    """One model's shards, shared by several training runs in the same pass."""

    shards: Shards
    model_name: str

    def reduce[S, T](
        self,
        shared: Mapping[str, S],
        map_shard: Callable[[S, Shard], T],
        merge: Callable[[T, T], T],
    ) -> dict[str, T]:
        def map_runs(runs: Mapping[str, S], shard: Shard) -> dict[str, T]:
            return {
                name: map_shard(shared_state, shard)
                for name, shared_state in runs.items()
            }

        merge_runs = functools.partial(_merge_by_name, merge)
        merged = self.shards.reduce({self.model_name: shared}, map_runs, merge_runs)
        return merged.get(self.model_name, {})


def _merge_by_name[T](
    merge: Callable[[T, T], T], left: dict[str, T], right: dict[str, T]
) -> dict[str, T]:
    merged = {
        name: merge(left[name], right[name]) for name in left.keys() & right.keys()
    }
    return left | right | merged


def _serialize_shard(key: tuple[pa.Scalar, ...], examples: pa.Table) -> pa.Table:
    _, model_name, shard_id = (part.as_py() for part in key)
    shard = Shard.of(examples)
    block = {"model_name": model_name, "shard": shard_id, "width": shard.train.shape[1]}
    block |= {"train": shard.train.tobytes(), "val": shard.val.tobytes()}
    return pa.Table.from_pylist([block])


def _deserialize_shards(batch: pa.RecordBatch) -> Iterator[tuple[str, Shard]]:
    for name, shard_id, width, *blocks in zip(*batch.columns, strict=True):
        matrices = (
            np.frombuffer(block.as_buffer()).reshape(-1, width.as_py())
            for block in blocks
        )
        yield name.as_py(), Shard(shard_id.as_py(), *matrices)
