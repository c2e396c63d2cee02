"""Bottom-k document fingerprints, implemented with built-in Spark functions only.

A sketch holds the `k` smallest distinct 64-bit hashes of a text's word shingles in ascending order.
It is a uniform sample of the shingle set, and sketches can be merged to get the sketch of a union.
All estimates are exact for sets of fewer than `k` shingles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from barcast.llm.frames import bind_once

SKETCH_SIZE = 128

_SHINGLES_PER_CHUNK = 4096
_MAX_HASH = 2**63 - 1


def fingerprint(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_size: int = 5
) -> DataFrame:
    """Add each row's `sketch` and `n_shingles`, its estimated number of distinct shingles.

    The result depends only on the text, so IDs may be null or duplicated and identical texts get
    identical sketches. Null, empty and blank texts have an empty sketch.
    """
    sketched_df = docs.withColumn("sketch", build_sketch(col("text"), k, shingle_size))
    return sketched_df.withColumn(
        "n_shingles", estimate_distinct_count(col("sketch"), k)
    )


def build_sketch(text: Column, k: int = SKETCH_SIZE, shingle_size: int = 5) -> Column:
    """Build a sketch from a text's lowercased words.

    A text with fewer than `shingle_size` words forms one shingle. Long texts are sketched in chunks
    and merged incrementally to avoid holding all hashes in memory.
    """

    def sketch_words(words: Column) -> Column:
        last_start = greatest(size(words) - shingle_size, lit(0))

        def hash_shingle(start: Column) -> Column:
            return xxhash64(F.slice(words, start + 1, shingle_size))

        def merge_chunk(sketch: Column, chunk_start: Column) -> Column:
            starts = sequence(
                chunk_start, least(chunk_start + _SHINGLES_PER_CHUNK - 1, last_start)
            )
            return merge(sketch, transform(starts, hash_shingle), k)

        chunk_starts = sequence(lit(0), last_start, lit(_SHINGLES_PER_CHUNK))
        empty = array().cast("array<bigint>")
        return when(
            size(words) > 0, aggregate(chunk_starts, empty, merge_chunk)
        ).otherwise(empty)

    return bind_once(array_remove(split(lower(text), r"\s+"), ""), sketch_words)


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets.

    Merging the sketches of chunks that overlap by `shingle_size - 1` words gives the sketch of the
    full text.
    """
    return F.slice(sort_array(array_union(left, right)), 1, k)


def merge_sketches_by(
    df: DataFrame, group_cols: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Group by `group_cols` and merge the `sketch` column, e.g. to get one sketch per source.

    Each task keeps only its `k` smallest hashes per group, so groups can be arbitrarily large. Null
    keys form their own group, and null sketches are treated as empty.
    """
    hash_window = Window.partitionBy("group").orderBy(asc_nulls_last("hash"))
    return (
        df.select(
            struct(*group_cols).alias("group"), explode_outer("sketch").alias("hash")
        )
        .distinct()
        .withColumn("rank", row_number().over(hash_window))
        .filter(col("rank") <= k)
        .groupBy("group")
        .agg(sort_array(collect_list("hash")).alias("sketch"))
        .select("group.*", "sketch")
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate Jaccard similarity as the fraction of the union sketch found in both inputs.

    Returns 1 if the union is empty.
    """

    def compute_overlap(union: Column) -> Column:
        return _size_ratio(array_intersect(array_intersect(union, left), right), union)

    return bind_once(merge(left, right, k), compute_overlap)


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the shingles in `query` that also occur in `reference`.

    Only hashes within the range covered by `reference` are compared. Returns 1 if `query` is empty,
    and null if its set is so much smaller that none of its hashes fall in that range.
    """
    max_hash = coalesce(get(reference, k - 1), lit(_MAX_HASH))
    hashes_in_range = bind_once(
        max_hash, lambda limit: F.filter(query, lambda value: value <= limit)
    )
    can_estimate = (size(hashes_in_range) > 0) | (size(query) == 0)
    return when(
        can_estimate, _size_ratio(array_intersect(query, reference), hashes_in_range)
    )


def estimate_distinct_count(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the distinct shingle count from the fraction of hash space a full sketch covers."""
    coverage = get(sketch, k - 1).cast("double") / 2.0**64 + 0.5
    return coalesce(try_divide(lit(k - 1), coverage), size(sketch).cast("double"))


def as_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")


def _size_ratio(subset: Column, superset: Column) -> Column:
    return when(size(superset) == 0, 1.0).otherwise(size(subset) / size(superset))
