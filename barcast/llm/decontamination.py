"""Benchmark contamination detection using size-partitioned MinHash containment search.

An item contained in a long document has low Jaccard similarity to it, so plain MinHash misses it.
As in LSH Ensemble (Zhu et al. 2016), items are partitioned by size, here in powers of two. For each
partition, documents are scanned in sliding windows of twice its upper size bound, with 50% overlap.
Within these bounds the containment threshold implies a minimum Jaccard similarity, which sets the
partition's MinHash signature length. Candidates are then verified against the document's full
shingle set.

The small item index is broadcast, so the search itself does not shuffle documents.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from barcast.llm import frames, text
from barcast.llm.frames import KEY

_MATCHES_SCHEMA = "array<struct<item_id bigint, containment double>>"
_SHINGLE_BATCH_SIZE = 4096
_FILTER_SIZE = 2**22
# Index overhead of one item's MinHash signature, in equivalent bytes of text.
_ITEM_OVERHEAD = 256


def find_contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    false_negative_rate: float = 1e-6,
    block_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Add `matches` (each matched item's `item_id` and `containment`) and a `contaminated` flag.

    Containment is the fraction of an item's distinct shingles found in the text, and must be at
    least `threshold`. Case, whitespace and punctuation are ignored. A passage exactly at the
    threshold is missed with probability at most `false_negative_rate`; a fully contained item is
    missed far less often.

    `items_df` has `item_id` and `text` columns. Its size is measured and it is indexed in blocks of
    about `block_bytes`, with one pass over the documents per block. Items are deduplicated, and
    their ids may be null. Items with null text or no words never match.

    An item or text with fewer than `shingle_words` words forms a single shingle. A short item thus
    only matches texts that consist of exactly its words, not longer texts containing the phrase.

    A row's result depends only on its text, so `doc_id` may be null or duplicated. Null and empty
    texts are never flagged, and nothing is flagged if there are no items.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    items_df = (
        items_df.select(col("item_id").cast("bigint"), "text")
        .dropna(subset="text")
        .distinct()
    )
    n_bytes = (
        items_df.select(F.sum(octet_length("text") + _ITEM_OVERHEAD)).first()[0] or 1
    )
    n_blocks = math.ceil(n_bytes / block_bytes)

    def build_match_column(block: int) -> tuple[Column, Broadcast]:
        block_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        )
        index = ItemIndex(
            block_df.toArrow(), threshold, shingle_words, false_negative_rate
        )
        broadcast_index = docs_df.sparkSession.sparkContext.broadcast(index)
        return (
            text.map_texts(
                docs_df,
                lambda texts: broadcast_index.value.search(texts),
                _MATCHES_SCHEMA,
            ),
            broadcast_index,
        )

    def materialize_matches(block: int) -> DataFrame:
        matches, broadcast_index = build_match_column(block)
        matches_df = frames.materialize_to_scratch(
            frames.explode_structs(docs_df, matches)
        )
        broadcast_index.destroy()
        return matches_df

    if n_blocks == 1:
        packed_df = frames.pack(docs_df, build_match_column(0)[0].alias("matches"))
    else:
        matches_df = reduce(DataFrame.union, map(materialize_matches, range(n_blocks)))
        match = struct("item_id", "containment")
        text_matches_df = matches_df.groupBy(*KEY).agg(
            collect_set(match).alias("matches")
        )
        packed_df = frames.pack(docs_df, *frames.key_columns()).join(
            text_matches_df, KEY, "left"
        )
    matches = sort_array(
        array_distinct(coalesce("matches", array().cast(_MATCHES_SCHEMA)))
    )
    return frames.unpack(
        packed_df, {"matches": matches, "contaminated": size(matches) > 0}
    )


class _SizePartition(NamedTuple):
    """Sorted MinHash values, `n_samples` per item, for items with up to `2**level` shingles."""

    level: int
    n_samples: int
    samples: np.ndarray
    items: np.ndarray


class ItemIndex:
    """A size-partitioned MinHash index over one block of items, with their shingle sets."""

    def __init__(
        self,
        items: pa.Table,
        threshold: float,
        shingle_words: int,
        false_negative_rate: float,
    ):
        self._threshold = threshold
        self._width = shingle_words
        words = text.split_alphanumeric(items["text"].combine_chunks()).hashes()
        nonempty_rows = np.flatnonzero(words.sizes)
        shingle_sets = list(
            map(
                text.distinct,
                text.hash_shingles(words.take(nonempty_rows), shingle_words).rows(),
            )
        )
        sizes = np.array([len(hashes) for hashes in shingle_sets], np.int64)
        self._ids = items["item_id"].combine_chunks().take(nonempty_rows)
        self._sets = text.Ragged.of_sizes(
            np.concatenate([words.values[:0], *shingle_sets]), sizes
        )

        self._partitions = {}
        self._may_be_sample = np.zeros(_FILTER_SIZE, bool)
        levels = np.ceil(np.log2(sizes)).astype(np.int64)
        for level in np.unique(levels).tolist():
            members = np.flatnonzero(levels == level)
            min_size = sizes[members].min()
            min_jaccard = (
                threshold * min_size / (2 * 2**level + (1 - threshold) * min_size)
            )
            n_samples = math.ceil(
                math.log(false_negative_rate) / math.log1p(-min_jaccard)
            )
            minhashes = np.concatenate(
                [
                    _permute_hashes(shingle_sets[item], n_samples).min(0)
                    for item in members
                ]
            )
            order = np.argsort(minhashes)
            item_indices = members[order // n_samples].astype(np.int32)
            self._partitions[level] = _SizePartition(
                level, n_samples, minhashes[order], item_indices
            )
            self._may_be_sample[(minhashes >> 1) & (_FILTER_SIZE - 1)] = True

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the matching items for each text, verified by exact containment."""
        shingles = text.hash_shingles(
            text.split_alphanumeric(texts).hashes(), self._width
        )
        buckets = {}
        for row, bucket in self._collisions(shingles):
            buckets.setdefault(row, set()).add(bucket)

        matched_items = [np.empty(0, np.int32)]
        containments = [np.empty(0)]
        counts = np.zeros(len(texts) + 1, np.int64)
        for row in sorted(buckets):
            posting_lists = [
                self._partitions[level].items[low:high]
                for level, low, high in buckets[row]
            ]
            candidates = text.distinct(np.concatenate(posting_lists))
            doc_shingles = np.sort(
                shingles.values[shingles.offsets[row] : shingles.offsets[row + 1]]
            )
            item_shingles = self._sets.take(candidates)
            n_shared = np.add.reduceat(
                text.isin_sorted(item_shingles.values, doc_shingles),
                item_shingles.offsets[:-1],
            )
            containment = n_shared / item_shingles.sizes
            matched_items.append(candidates[containment >= self._threshold])
            containments.append(containment[containment >= self._threshold])
            counts[row + 1] = len(matched_items[-1])
        ids = self._ids.take(np.concatenate(matched_items))
        matches = text.as_structs(item_id=ids, containment=np.concatenate(containments))
        return text.as_lists(matches, np.cumsum(counts))

    def _collisions(
        self, shingles: text.Ragged
    ) -> Iterator[tuple[int, tuple[int, int, int]]]:
        """Yield the text row and `(level, low, high)` posting list slice of each MinHash collision.

        Windows can cross text boundaries, and a collision counts for every text the window overlaps.
        """
        for partition, offset, minhashes in self._window_samples(shingles.values):
            positions = np.flatnonzero(
                self._may_be_sample.take((minhashes >> 1) & (_FILTER_SIZE - 1))
            )
            positions = positions[
                text.isin_sorted(minhashes.take(positions), partition.samples)
            ]
            if not len(positions):
                continue
            starts = offset + (positions // partition.n_samples << partition.level)
            stops = np.minimum(starts + (2 << partition.level), len(shingles.values))
            hits = (
                shingles.row_of(starts),
                shingles.row_of(stops - 1),
                np.searchsorted(partition.samples, minhashes.take(positions)),
                np.searchsorted(partition.samples, minhashes.take(positions), "right"),
            )
            for first_row, last_row, low, high in set(
                map(tuple, np.column_stack(hits).tolist())
            ):
                yield from (
                    (row, (partition.level, low, high))
                    for row in range(first_row, last_row + 1)
                )

    def _window_samples(
        self, hashes: np.ndarray
    ) -> Iterator[tuple[_SizePartition, int, np.ndarray]]:
        """Yield MinHash signatures for all windows.

        Each level is computed from the pairwise minima of the previous level.
        """
        if not self._partitions:
            return
        max_level = max(self._partitions)
        n_samples = max(partition.n_samples for partition in self._partitions.values())
        batch_size = max(_SHINGLE_BATCH_SIZE, 2**max_level)
        padded = np.concatenate(
            [hashes, np.zeros(-len(hashes) % 2**max_level + 2**max_level, np.uint64)]
        )
        for offset in range(0, len(hashes), batch_size):
            minhashes = _permute_hashes(
                padded[offset : offset + batch_size + 2**max_level], n_samples
            )
            for level in range(max_level + 1):
                if level:
                    minhashes = np.minimum(minhashes[::2], minhashes[1::2])
                if partition := self._partitions.get(level):
                    half_windows = minhashes[:, : partition.n_samples]
                    yield partition, offset, np.minimum(
                        half_windows[:-1], half_windows[1:]
                    )


def _permute_hashes(hashes: np.ndarray, n_samples: int) -> np.ndarray:
    """Return a hash matrix with one row per shingle and one column per MinHash permutation."""
    return (hashes.astype(np.uint32) | 1)[:, None] * text.odd_constants(
        n_samples
    ).astype(np.uint32)
