"""Sharding by jump consistent hashing (Lamping and Veach 2014), using only built-in Spark functions.

A row's shard depends only on its key and the shard count, so no hash ring is needed. Adding a shard
moves only the rows assigned to it: one in `n_shards + 1`.
"""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    call_function,
    col,
    floor,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from barcast import config
from barcast.llm import frames

# The multiplier and modulus of the published linear congruential generator.
_MULTIPLIER = 2862933555777941757
_MODULUS = Decimal(2**64)

# A key jumps about ln(n_shards) times. The probability that any of the 2**64 keys needs this many
# jumps is below 1e-30, even for 2**31 shards.
_MAX_JUMPS = 128


def jump_hash(key: Column, n_shards: int) -> Column:
    """Map a 64-bit key to a shard in `[0, n_shards)`, using decimals for unsigned arithmetic."""
    if not 0 < n_shards < 2**31:
        raise ValueError("shards must be between 1 and 2**31 - 1")

    def make_state(seed: Column, shard: Column, target: Column) -> Column:
        return struct(seed.alias("seed"), shard.alias("shard"), target.alias("target"))

    def advance_seed(seed: Column) -> Column:
        product = seed.cast("decimal(20, 0)") * _MULTIPLIER + 1
        return pmod(product, lit(_MODULUS)).cast("decimal(20, 0)")

    def jump(state: Column, _: Column) -> Column:
        random_value = call_function("div", state["seed"], lit(2**33)) + 1
        target = floor((state["target"] + 1) * (2.0**31 / random_value))
        next_state = make_state(advance_seed(state["seed"]), state["target"], target)
        return when(state["target"] < n_shards, next_state).otherwise(state)

    zero = lit(0).cast("bigint")
    jumps = array_repeat(lit(0), min(n_shards, _MAX_JUMPS))
    return aggregate(jumps, make_state(advance_seed(key), zero, zero), jump)[
        "shard"
    ].cast("int")


def shard_for_key(key: Column | str, n_shards: int) -> Column:
    """Return the shard for a key of any type. All null keys map to the same shard."""
    return jump_hash(xxhash64(key), n_shards)


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    shuffle_by: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Add each row's `shard` and `slot`, a consecutive zero-based index within the shard.

    Rows with equal keys, including null, share a shard, so `key="text"` colocates duplicates.
    Within a shard, rows are ordered pseudo-randomly by the hash of `shuffle_by`. Ties and duplicate
    rows get consecutive slots. These columns are scanned twice, so omit the text if ids are known
    to be mostly unique.

    Slots are assigned per hash range, so no task processes an entire shard or an entire hot key.
    """
    n_slices = math.ceil(
        8 * config.get_shuffle_partitions(docs.sparkSession) / max(n_shards, 1)
    )
    sort_key = shiftrightunsigned(xxhash64(lit("slot"), *shuffle_by), 2)
    rows = frames.pack(
        docs, shard_for_key(key, n_shards).alias("shard"), sort_key.alias("draw")
    )
    slice_width = lit(2**62 // n_slices + 1)
    rows = rows.withColumn("slice", call_function("div", col("draw"), slice_width))

    # The offsets table has one row per shard and slice, regardless of the document count.
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("slice"))
    offsets = (
        rows.groupBy("shard", "slice")
        .count()
        .withColumn("first", running_count - col("count"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "slice").orderBy("draw")
    )
    joined = rows.join(broadcast(offsets), ["shard", "slice"], "left")
    return frames.unpack(
        joined, {"shard": col("shard"), "slot": col("first") + row_number - 1}
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` as Parquet, partitioned by shard and sorted by slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
