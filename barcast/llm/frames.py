"""Shared DataFrame utilities for the corpus operators: join keys, staging and salted joins."""

import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from barcast.sources.files import Location, brief_scratch, create_scratch_dir

type Stage = Callable[[DataFrame], DataFrame]

KEY = ["id", "tag"]
NULL_ID_SENTINEL = 2**63 - 1

_ROWS_PER_SALT = 256
# Cap the number of salted keys so the list can be broadcast. Any key beyond the cap accounts for
# less than 1/100,000 of the rows and is joined without salting.
_MAX_HOT_KEYS = 2**17

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def key_columns() -> list[Column]:
    """Return the non-null `KEY` columns, which distinguish texts with a shared or null `doc_id`."""
    return [
        coalesce(col("doc_id").cast("bigint"), lit(NULL_ID_SENTINEL)).alias("id"),
        xxhash64("text").alias("tag"),
    ]


def pack(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions with working columns."""
    return docs.select(struct("*").alias("row"), *columns)


def unpack(packed_df: DataFrame, result_cols: Mapping[str, Column]) -> DataFrame:
    """Restore the columns nested by `pack` and append `result_cols`, replacing same-named ones."""
    replaced_names = {name.lower() for name in result_cols}
    names = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    # Use two projections; in one, the unpacked columns would shadow the results' lambda variables.
    computed_df = packed_df.select(
        "row", *(column.alias(name) for name, column in result_cols.items())
    )
    return computed_df.select(
        *(col("row")[name].alias(name) for name in names), *result_cols
    )


def materialize_to_scratch(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared scratch storage that persists until the application ends."""
    return _write_and_reload(df, create_scratch_dir(df.sparkSession) / "rows")


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like `materialize_to_scratch` whose tables are deleted on context exit."""
    with brief_scratch(spark) as scratch_dir:
        table_ids = itertools.count()
        yield lambda df: _write_and_reload(df, scratch_dir / str(next(table_ids)))


def _write_and_reload(df: DataFrame, target: Location) -> DataFrame:
    """Write `df` to Parquet and read it back.

    Its shuffle files are cleaned up immediately because they are never read again.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(target.path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(target.path)


def salted_join(
    df: DataFrame,
    groups_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `groups_df`, salting hot keys to mitigate skew.

    `groups_df` must be a staged table with one row per key and the matching row count in `n_rows`.
    The rows of a hot key are distributed across tasks by the hash of `salt_cols`.
    """
    hot_keys_df = broadcast(
        groups_df.filter(col("n_rows") > _ROWS_PER_SALT)
        .orderBy(desc("n_rows"), *join_keys)
        .limit(_MAX_HOT_KEYS)
        .select(*join_keys, ceil(col("n_rows") / _ROWS_PER_SALT).alias("n_salts"))
    )

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        return (
            input_df.join(hot_keys_df, list(join_keys), "left")
            .withColumn("salt", salt)
            .drop("n_salts")
        )

    n_salts = coalesce("n_salts", lit(1))
    left_df = add_salt(df, pmod(xxhash64(*salt_cols), n_salts))
    right_df = add_salt(
        groups_df, explode(sequence(lit(0).cast("bigint"), n_salts - 1))
    )
    return left_df.join(right_df, [*join_keys, "salt"], how).drop("salt")


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by `key` so no group is split, yielding (batch, group offsets) pairs."""

    def concat_with_offsets(
        slices: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        combined = pa.concat_batches(slices)
        keys = combined[key].to_numpy()
        return combined, np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])

    pending, pending_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and keys[-1] != pending_key):
            yield concat_with_offsets([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
        pending_key = keys[-1]
    if pending:
        yield concat_with_offsets(pending)


def explode_structs(docs: DataFrame, structs: Column, *columns: Column) -> DataFrame:
    """Explode `structs` into one row per element, with `KEY`, `columns` and the element's fields.

    The array is computed and exploded in the same projection. Assigning it to a column first would
    evaluate it twice, because Spark then infers a filter on empty arrays.
    """
    keyed_df = docs.select(*key_columns(), *columns, "text")
    return keyed_df.select(*keyed_df.columns[:-1], inline(structs))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if a lambda reuses it."""
    return transform(array(value), func)[0]
