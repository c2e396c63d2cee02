"""Near-duplicate detection using MinHash LSH, odd sketch filtering and exact Jaccard verification.

1. Documents with identical shingle sets are deduplicated, keeping the first. Each distinct set gets
   a surrogate id for use in the graph, because `doc_id` may be duplicated or null.
2. Within each LSH bucket, every member is compared with the first. This connects a large cluster of
   near duplicates in time linear in its size.
3. If a bucket still contains several components, members outside the largest are compared with the
   rest, in tiles. Buckets are never capped, and no edge that could merge two components is skipped.
   Parity bitmaps prune pairs below the threshold, which abound in large, loosely similar clusters.

Candidate pairs are never materialized. Similar documents are partitioned into *blocks*, and the
filter only selects which documents to compare for each pair of blocks. Each document is shuffled
once to that *candidate group* (the `meeting` column), where a pair is verified only if it would
merge two components.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from barcast.llm import frames, text
from barcast.llm.components import find_connected_components
from barcast.llm.frames import KEY, NULL_ID_SENTINEL, Stage, salted_join
from barcast.llm.odd_sketch import SKETCH_SCHEMA, SimilarityCriteria, Sketches

_BLOCK_SHINGLES, _BLOCK_ROWS = 2**16, 128
_CANDIDATE_GROUPS_SCHEMA = pa.schema(
    {"meeting": pa.int64(), "ids": pa.list_(pa.int64())}
)


def find_near_duplicates(
    docs: DataFrame,
    criteria: SimilarityCriteria = SimilarityCriteria(),
    tile_rows: int = 256,
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the minimum id in the connected component) and `kept`.

    Text is split on ASCII whitespace, with A to Z lowercased. Shingles are compared by 64-bit
    hash. `tile_rows` sets the tile size within a bucket and does not affect the result.

    One document is kept per component: the first by id (nulls last), then by text hash. Rows with
    the same id and text count as one document and get the same result. Different texts are
    evaluated independently, even if their ids are equal or null. `component_id` is null only if no
    member has an id. A text that is null or has no words produces no shingles, matches nothing
    and is kept.
    """
    assignments = _assign_components(docs, criteria, tile_rows)
    rows = frames.pack(docs, *frames.key_columns()).join(assignments, KEY, "left")
    results = {
        "n_shingles": col("n_shingles"),
        "component_id": coalesce(
            nullif("component", lit(NULL_ID_SENTINEL)), "row.doc_id"
        ),
        "kept": col("component").isNull(),
    }
    return frames.unpack(rows, results)


def keep_one_per_group(
    docs: DataFrame,
    criteria: SimilarityCriteria = SimilarityCriteria(),
    tile_rows: int = 256,
) -> DataFrame:
    """Return the original rows that `find_near_duplicates` keeps, deduplicated by id and text."""
    duplicates = _assign_components(docs, criteria, tile_rows).filter(
        col("component").isNotNull()
    )
    row_number = F.row_number().over(Window.partitionBy(*KEY).orderBy(lit(0)))
    rows = (
        frames.pack(docs, *frames.key_columns())
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return frames.unpack(rows.join(duplicates, KEY, "left_anti"), {})


def _assign_components(
    docs: DataFrame, criteria: SimilarityCriteria, tile_rows: int
) -> DataFrame:
    """Return `n_shingles` and `component` per key. `component` is null for documents to keep."""
    sketch = text.map_texts(docs, criteria.sketch, SKETCH_SCHEMA).alias("sketch")
    with frames.staging(docs.sparkSession) as stage:
        sketches = stage(
            docs.select(*frames.key_columns(), sketch).select(*KEY, "sketch.*")
        )
        unique_sketches = stage(
            _deduplicate_sketches(sketches.filter("n_shingles > 0"))
        )
        members = stage(_find_shared_buckets(unique_sketches, stage))
        nodes = stage(_build_nodes(members, unique_sketches, docs, criteria))

        singletons = nodes.withColumn("label", col("id"))
        components = find_connected_components(
            _verify_candidates(
                _find_bucket_candidates(members, nodes, criteria), singletons, criteria
            ),
            stage,
        )
        tiles = _build_tiles(
            _with_component_labels(members, components), nodes, tile_rows, stage
        )
        tile_edges = _verify_candidates(
            _find_tile_candidates(tiles, criteria),
            _with_component_labels(nodes, components),
            criteria,
        )
        representatives = stage(
            _find_representatives(
                unique_sketches,
                find_connected_components(components.union(tile_edges), stage),
                stage,
            )
        )
        keys = sketches.select(*KEY, "n_shingles", "digest").distinct()
        joined = salted_join(keys, representatives, ["digest"], KEY, "left")
        component_id = when(struct(*KEY) != col("leader"), col("leader.id"))
        return frames.materialize_to_scratch(
            joined.select(*KEY, "n_shingles", component_id.alias("component"))
        )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Return one sketch per distinct shingle set, with the `key` of its first document.

    `id` is a unique surrogate id that increases with the key.
    """
    first = F.min(struct(*KEY, "n_shingles", "bands", "odd")).alias("first")
    unique_sketches = sketches.groupBy("digest").agg(count("*").alias("n_rows"), first)
    ordered = unique_sketches.select("digest", "n_rows", "first.*").orderBy(*KEY)
    surrogate_id = monotonically_increasing_id().alias("id")
    key = struct(*KEY).alias("key")
    return ordered.select(
        surrogate_id, key, "digest", "n_rows", "n_shingles", "bands", "odd"
    )


def _find_representatives(
    unique_sketches: DataFrame, components: DataFrame, stage: Stage
) -> DataFrame:
    """Map each digest with duplicates to drop to its component's representative key, `leader`."""
    sizes = components.groupBy("low").agg(count("*").alias("n_rows"))
    roots = stage(
        sizes.join(unique_sketches.selectExpr("id AS low", "key AS leader"), "low")
    )
    leaves = salted_join(components, roots, ["low"], ["high"]).selectExpr(
        "high AS id", "leader"
    )
    return (
        unique_sketches.join(leaves, "id", "left")
        .filter("n_rows > 1 OR leader IS NOT NULL")
        .select("digest", "n_rows", coalesce("leader", "key").alias("leader"))
    )


def _find_shared_buckets(unique_sketches: DataFrame, stage: Stage) -> DataFrame:
    """Return each `id` in a multi-member LSH `bucket`, with the bucket's size and `first` id."""
    banded = unique_sketches.select("id", explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        count("*").alias("n_rows"), F.min("id").alias("first")
    )
    return salted_join(banded, stage(buckets.filter("n_rows > 1")), ["bucket"], ["id"])


def _build_nodes(
    members: DataFrame,
    unique_sketches: DataFrame,
    docs: DataFrame,
    criteria: SimilarityCriteria,
) -> DataFrame:
    """Return `node`, `text`, `parities` and `n_rows` for each bucket member.

    `n_rows` is the size of the largest bucket in which the member is first. Blocks are assigned by
    hash partitioning each member's largest bucket, with more blocks for longer texts.
    """
    largest_buckets = members.groupBy("id").agg(
        F.max(struct("n_rows", "first")).alias("home"),
        F.max(expr("if(id = first, n_rows, 0)")).alias("n_rows"),
    )
    block_fraction = greatest(col("n_shingles") / _BLOCK_SHINGLES, lit(1 / _BLOCK_ROWS))
    n_blocks = ceil(col("home.n_rows") * block_fraction)
    block_index = pmod(xxhash64("id"), n_blocks)
    # Keep block ids below 2**62 so the sum of two can key a candidate group without overflow.
    block = shiftrightunsigned(xxhash64("home.first", block_index), 2).alias("block")
    nodes = largest_buckets.join(unique_sketches.drop("n_rows"), "id").select(
        "key.*", "n_rows", struct("id", block, "n_shingles", "odd").alias("node")
    )
    texts = docs.select(*frames.key_columns(), "text").join(nodes, KEY)
    texts = texts.select("node.id", "n_rows", "node", "text").dropDuplicates(["id"])
    return texts.withColumn(
        "parities", text.map_texts(docs, criteria.parities, "binary")
    )


def _with_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add `label`, the minimum id in each row's current connected component."""
    joined = df.join(components.toDF("id", "label"), "id", "left")
    return joined.withColumn("label", coalesce("label", "id"))


def _find_bucket_candidates(
    members: DataFrame, nodes: DataFrame, criteria: SimilarityCriteria
) -> DataFrame:
    """Group each `id` with the first member of each of its buckets if their sketches are close."""
    other_members = members.filter("id != first").select("id", "first").distinct()
    other_members = other_members.join(nodes.select("id", col("node").alias("a")), "id")
    first_members = nodes.selectExpr("id AS first", "n_rows", "node AS b")
    return (
        salted_join(other_members, first_members, ["first"], ["id"])
        .filter(criteria.may_hold(col("a"), col("b")))
        .selectExpr("a.block + b.block AS meeting", "explode(array(id, first)) AS id")
    )


def _build_tiles(
    members: DataFrame, nodes: DataFrame, tile_rows: int, stage: Stage
) -> DataFrame:
    """Tile the cross product of a bucket's members and those `outside` its `main` component."""
    other_members = stage(
        members.filter("id != first AND n_rows > 2").select("bucket", "id", "label")
    )
    mixed_buckets = stage(
        other_members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("n_rows"),
            F.max(struct("count", "label")).alias("largest"),
        )
        .selectExpr(
            "bucket",
            "n_rows",
            "n_rows - largest.count AS n_out",
            "largest.label AS main",
        )
        .filter("n_out > 0")
    )

    def make_tile(row: Column, column: Column, is_outside: bool) -> Column:
        tile_id = xxhash64("bucket", row, column)
        return struct(tile_id.alias("tile"), lit(is_outside).alias("outside"))

    height, width = (
        ceil(col(name) / tile_rows).cast("int") for name in ("n_out", "n_rows")
    )
    row = pmod(F.hash("id"), height)
    column = pmod(F.hash("id"), width)
    column_tiles = transform(
        sequence(lit(0), height - 1), lambda i: make_tile(i, column, False)
    )
    row_tiles = transform(
        sequence(lit(0), width - 1), lambda j: make_tile(row, j, True)
    )
    tiles = when(col("label") == col("main"), column_tiles).otherwise(
        concat(column_tiles, row_tiles)
    )
    return (
        salted_join(other_members, mixed_buckets, ["bucket"], ["id"])
        .join(nodes.select("node.*", "parities"), "id")
        .select(
            "id",
            "block",
            "n_shingles",
            "odd",
            "parities",
            "label",
            "main",
            inline(tiles),
        )
    )


def _find_tile_candidates(tiles: DataFrame, criteria: SimilarityCriteria) -> DataFrame:
    """Assign candidate groups to each `id` whose sketch is close to one in another component."""

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets in frames.rebatch_by_group(batches, "tile"):
            names = ("id", "block", "label", "main", "outside")
            ids, blocks, labels, main_labels, is_outside = (
                np.asarray(batch[name]) for name in names
            )
            sketches = Sketches.of(batch)
            groups = defaultdict(set)
            for start, stop in pairwise(offsets):
                members = start + np.flatnonzero(~is_outside[start:stop])
                for i in start + np.flatnonzero(is_outside[start:stop]):
                    should_compare = (labels[members] < labels[i]) | (
                        labels[members] == main_labels[i]
                    )
                    neighbors = sketches.nearest_first(
                        i, members[should_compare], criteria
                    )
                    for block in set(blocks[neighbors]):
                        block_neighbors = neighbors[blocks[neighbors] == block]
                        groups[block + blocks[i]].update(
                            [ids[i], *ids[block_neighbors].tolist()]
                        )
            yield pa.record_batch(
                [list(groups), list(map(list, groups.values()))],
                _CANDIDATE_GROUPS_SCHEMA,
            )

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(filter_candidates, "meeting bigint, ids array<bigint>")
        .select("meeting", explode("ids").alias("id"))
    )


def _verify_candidates(
    candidates: DataFrame, nodes: DataFrame, criteria: SimilarityCriteria
) -> DataFrame:
    """Return edges between the component labels of candidates that pass the exact Jaccard check."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in frames.rebatch_by_group(batches, "meeting"):
            chunks = (
                batch["text"][batch_slice]
                for batch_slice in text.iter_batch_slices(batch["text"], 2**20)
            )
            shingle_sets = chain.from_iterable(map(criteria.shingle_sets, chunks))
            merged_labels = [
                _merge_labels(
                    batch[start:stop],
                    list(islice(shingle_sets, stop - start)),
                    criteria,
                )
                for start, stop in pairwise(offsets.tolist())
            ]
            high = batch["label"].to_numpy()
            low = np.concatenate(merged_labels)
            yield pa.record_batch({"high": high[low < high], "low": low[low < high]})

    return (
        candidates.distinct()
        .join(nodes.select("node.*", "parities", "label", "text"), "id")
        .repartition("meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(verify_batches, "high bigint, low bigint")
    )


def _merge_labels(
    candidates: pa.RecordBatch,
    shingle_sets: list[np.ndarray],
    criteria: SimilarityCriteria,
) -> np.ndarray:
    """Merge the labels of near duplicates in one candidate group and return the updated labels.

    If the group spans two blocks, only cross-block pairs are compared.
    """
    labels = candidates["label"].to_numpy().copy()
    blocks = candidates["block"].to_numpy()
    sketches = Sketches.of(candidates)
    is_single_block = (blocks == blocks[0]).all()
    for i in range(1, len(candidates)):
        should_compare = (labels[:i] != labels[i]) & (
            is_single_block | (blocks[:i] != blocks[i])
        )
        for j in sketches.nearest_first(i, np.flatnonzero(should_compare), criteria):
            low, high = sorted((labels[i], labels[j]))
            if low != high and criteria.holds(shingle_sets[i], shingle_sets[j]):
                labels[labels == high] = low
    return labels
