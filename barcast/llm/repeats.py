"""Exact substring deduplication across a corpus using a sparse suffix array.

A *window* is a substring of the target length. Its *anchor* (minimizer) is the position of its
n-gram with the lowest hash. Equal windows have anchors at the same offset, and adjacent windows
usually share one, so only suffixes at anchors need sorting: about one in seventy. A *piece* is a
run of windows that share an anchor, and its *context* is the bytes they cover.

1. Count pieces by anchor hash. A piece with a unique hash contains no duplicates.
2. Join the remaining pieces to their contexts and partition by anchor hash. Sort the suffixes at
   the anchors both forwards and backwards. Two windows are equal if and only if they match far
   enough on both sides of the anchor, as given by the longest common prefixes of adjacent suffixes.
3. Emit the windows that have *no* duplicate. A context with millions of copies is therefore sorted
   only once, and no results need to be joined back to the copies.
"""

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from barcast.llm import frames, spans, text
from barcast.llm.frames import KEY, Stage
from barcast.llm.suffix_sort import powers, prefix_hashes, sort_suffixes

_RUNS_SCHEMA = "id bigint, tag bigint, start int, stop int"
_ANCHOR_BASE = 0x9E3779B97F4A7C15
_BLOCK_WINDOWS = 2**15
_NARROW_WINDOWS = 16


def remove_repeats(
    docs: DataFrame, length: int = 200, group_rows: int = 256
) -> DataFrame:
    """Remove every substring of `length` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document.
    Substrings never span documents and are matched against the original input. The result is exact:
    hashes are only used to partition and sort suffixes, and every match is verified byte for byte.

    Adds `removed`, the maximal removed spans as `start` and `stop` byte offsets, and `kept`, the
    remaining bytes. `kept` is binary because a span may end inside a multibyte character.

    Nothing is removed from null, empty or short texts. Each row is a separate document, even if its
    id is null or duplicated, so duplicate rows match each other. Anchors with more than
    `group_rows` pieces are split further, which affects partitioning but not the result.
    """
    if length < 1:
        raise ValueError("length must be positive")
    content = coalesce("text", lit("")).cast("binary").alias("content")
    rows = frames.pack(docs, *frames.key_columns(), content)
    pieces_col = text.map_texts(
        docs,
        partial(_find_pieces, length=length),
        "array<struct<anchor bigint, start int, stop int, lead int>>",
    )
    with frames.staging(docs.sparkSession) as stage:
        pieces = stage(frames.explode_structs(docs, pieces_col))
        anchored = pieces.filter(col("anchor").isNotNull())
        anchor_counts = stage(_find_hot_anchors(anchored, 1))
        shared_pieces = frames.salted_join(
            anchored, anchor_counts, ["anchor"], ["id", "start"]
        )
        candidates = stage(_with_contexts(shared_pieces, rows, length))
        unique_runs = (
            _split_hot_anchors(candidates, length, group_rows, stage)
            .repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(partial(_find_unique_runs, length=length), _RUNS_SCHEMA)
        )
        periodic_runs = pieces.filter(col("anchor").isNull()).select(
            unique_runs.columns
        )
        candidate_runs = candidates.select(unique_runs.columns).union(periodic_runs)
        removals = frames.materialize_to_scratch(
            _collect_removal_boundaries(candidate_runs, unique_runs, length)
        )
    boundaries = spans.empty_if_null(col("edges"))
    remaining_bytes = spans.remove_spans(col("content"), boundaries).cast("binary")
    results = {"removed": spans.as_spans(boundaries), "kept": remaining_bytes}
    return frames.unpack(rows.join(removals, KEY, "left"), results)


def _find_hot_anchors(pieces: DataFrame, threshold: int) -> DataFrame:
    anchor_counts = pieces.groupBy("anchor").agg(F.count("*").alias("n_rows"))
    return anchor_counts.filter(col("n_rows") > threshold)


def _with_contexts(pieces: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    fields = ["anchor", "n_rows", "start", "stop", "lead"]
    pieces_by_doc = pieces.groupBy(*KEY).agg(
        collect_set(struct(*fields)).alias("pieces")
    )

    def with_context(piece: Column) -> Column:
        size = piece["stop"] - piece["start"] + length - 1
        return piece.withField(
            "context", col("content").substr(piece["start"] + 1, size)
        )

    return docs.join(pieces_by_doc, KEY).select(
        *KEY, inline(transform("pieces", with_context))
    )


def _split_hot_anchors(
    pieces: DataFrame, length: int, group_rows: int, stage: Stage
) -> DataFrame:
    """Reduce skew by rekeying hot anchors on most of each window, then on all of it if needed."""
    pieces = pieces.withColumn("copies", lit(1).cast("bigint"))
    is_hot = col("n_rows") > group_rows
    refined = stage(
        _refine_anchors(pieces.filter(is_hot), length, min(_NARROW_WINDOWS, length))
    )
    hot_anchors = stage(_find_hot_anchors(refined, group_rows))
    still_hot = frames.salted_join(
        refined, hot_anchors, ["anchor"], ["context"], "left_semi"
    )
    rebalanced = frames.salted_join(
        refined, hot_anchors, ["anchor"], ["context"], "left_anti"
    )
    unskewed = pieces.filter(~is_hot).select(refined.columns)
    return unskewed.unionByName(rebalanced).unionByName(
        _refine_anchors(still_hot, length, 1)
    )


def _refine_anchors(pieces: DataFrame, length: int, step: int) -> DataFrame:
    """Split pieces where the anchor offset crosses a multiple of `step`, then merge duplicates.

    The new `anchor` is a hash of the bytes common to all windows with offsets in the same step.
    """
    lead = col("lead")
    context = col("context")
    offset = col("offset")
    last_window = F.length(context) - length
    min_offset = lead - last_window
    first = greatest(lead - offset - step + 1, lit(0))
    last = least(lead - offset, last_window)
    location_aggs = [F.min(name).alias(name) for name in (*KEY, "start")]
    common_bytes = context.substr(lead - offset + 1, lit(length - step + 1))
    return (
        pieces.withColumn(
            "offset", explode(sequence(min_offset - min_offset % step, lead, lit(step)))
        )
        .withColumns(
            {
                "anchor": xxhash64(offset, common_bytes),
                "start": col("start") + first,
                "lead": lead - first,
                "context": context.substr(first + 1, last - first + length),
            }
        )
        .groupBy("anchor", "lead", "context")
        .agg(*location_aggs, F.sum("copies").alias("copies"))
    )


def _collect_removal_boundaries(
    candidate_runs: DataFrame, unique_runs: DataFrame, length: int
) -> DataFrame:
    """Return the boundaries of byte spans covered by non-unique candidate windows, per document."""
    runs = candidate_runs.selectExpr("*", "false AS unique").union(
        unique_runs.selectExpr("*", "true")
    )

    def collect_boundaries(condition: Column) -> Column:
        starts, stops = (
            collect_set(when(condition, col(name))) for name in ("start", "stop")
        )
        return spans.symmetric_difference(starts, stops)

    def merge_spans(boundaries: Column) -> Column:
        def borders_gap(boundary: Column, index: Column) -> Column:
            after_gap = get(boundaries, index - 1) < boundary
            before_gap = boundary < get(boundaries, index + 1)
            return coalesce(
                when(index % 2 == 0, after_gap).otherwise(before_gap), lit(True)
            )

        return F.filter(boundaries, borders_gap)

    window_boundaries = spans.symmetric_difference(
        collect_boundaries(~col("unique")), collect_boundaries(col("unique"))
    )
    byte_boundaries = transform(
        window_boundaries, lambda boundary, index: boundary + index % 2 * (length - 1)
    )
    return runs.groupBy(*KEY).agg(
        frames.bind_once(byte_boundaries, merge_spans).alias("edges")
    )


def _find_pieces(texts: pa.Array, length: int) -> pa.Array:
    """Split each text into pieces: windows `start` to `stop`, anchored at `start + lead`."""
    raw = text.as_bytes(texts)
    starts, anchor_positions, hashes = _find_anchor_runs(raw.values, length)
    window_stops = np.maximum(raw.offsets[1:] - length + 1, raw.offsets[:-1])
    boundaries = text.distinct(np.concatenate([starts, raw.offsets, window_stops]))
    in_bounds = boundaries[:-1] < window_stops[raw.row_of(boundaries[:-1])]
    run_indices = np.searchsorted(starts, boundaries[:-1][in_bounds], "right") - 1
    starts = boundaries[:-1][in_bounds]
    stops = boundaries[1:][in_bounds]
    anchor_positions = anchor_positions[run_indices]
    hashes = hashes[run_indices]

    is_periodic = _mark_periodic_repeats(raw.values, starts, stops, hashes, length)
    first_indices = np.flatnonzero(
        ~(is_periodic & np.roll(is_periodic, 1)) | text.isin_sorted(starts, raw.offsets)
    )
    starts = starts[first_indices]
    stops = stops[np.r_[first_indices, len(stops)][1:] - 1]
    doc_offsets = raw.offsets[raw.row_of(starts)]
    pieces = text.as_structs(
        anchor=pa.array(
            hashes[first_indices].view(np.int64), mask=is_periodic[first_indices]
        ),
        start=(starts - doc_offsets).astype(np.int32),
        stop=(stops - doc_offsets).astype(np.int32),
        lead=(anchor_positions[first_indices] - starts).astype(np.int32),
    )
    return text.as_lists(pieces, np.searchsorted(starts, raw.offsets))


@cache
def _rolling_weights(count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inverse = pow(_ANCHOR_BASE, -1, 2**64)
    inverse_weights = powers(inverse, count) * text.odd_constants(1)
    return (
        powers(_ANCHOR_BASE, count),
        inverse_weights,
        np.arange(count, dtype=np.uint64),
    )


def _find_anchor_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Return the start, anchor position and anchor hash of each run of windows with one anchor."""
    ngram_size = max(length // 3, 1)
    ngrams_per_window = length - ngram_size + 1
    weights, inverse_weights, positions = _rolling_weights(_BLOCK_WINDOWS + length)
    position_mask = np.uint64(2 ** len(positions).bit_length() - 1)
    runs = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for block_start in range(0, len(data) - length + 1, _BLOCK_WINDOWS):
        prefix_sums = prefix_hashes(
            data[block_start : block_start + _BLOCK_WINDOWS + length - 1], weights
        )
        hashes = (
            prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
        ) * inverse_weights[: len(prefix_sums) - ngram_size]
        minimizers = (hashes & ~position_mask) | positions[: len(hashes)]
        width = 1
        while (step := min(width, ngrams_per_window - width)) > 0:
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        starts = np.flatnonzero(np.r_[True, minimizers[1:] != minimizers[:-1]])
        anchor_positions = (minimizers[starts] & position_mask).astype(np.int64)
        runs.append(
            (
                block_start + starts,
                block_start + anchor_positions,
                hashes[anchor_positions],
            )
        )
    return tuple(map(np.concatenate, zip(*runs, strict=True)))


def _mark_periodic_repeats(
    data: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    hashes: np.ndarray,
    length: int,
) -> np.ndarray:
    """Mark pieces that are identical to the previous two, as in a long run of dashes.

    Periodic text yields one piece per period. Marked pieces are known duplicates, so only the first
    two need to be matched.
    """
    sizes = stops - starts
    may_match_previous = (
        (hashes[1:] == hashes[:-1])
        & (starts[1:] == stops[:-1])
        & (sizes[1:] == sizes[:-1])
    )
    candidates = np.flatnonzero(may_match_previous) + 1
    is_duplicate = np.zeros(len(starts), bool)
    for period in np.unique(sizes[candidates]):
        pieces = candidates[sizes[candidates] == period]
        low = starts[pieces[0]]
        high = stops[pieces[-1]] + length - 1
        differs = data[low:high] != data[low - period : high - period]
        mismatches = low + np.flatnonzero(np.r_[differs, True])
        next_mismatch = mismatches[np.searchsorted(mismatches, starts[pieces])]
        is_duplicate[pieces] = next_mismatch >= stops[pieces] + length - 1
    return is_duplicate & np.roll(is_duplicate, 1)


def _find_unique_runs(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that are unique within their anchor group."""
    for pieces, group_offsets in frames.rebatch_by_group(batches, "anchor"):
        contexts = text.as_bytes(pieces["context"])
        data = contexts.values
        prefix_lengths = pieces["lead"].to_numpy().astype(np.int64)
        anchor_positions = contexts.offsets[:-1] + prefix_lengths
        suffix_lengths = contexts.sizes - prefix_lengths
        forward_suffixes = sort_suffixes(
            data, anchor_positions, suffix_lengths, group_offsets
        )
        backward_suffixes = sort_suffixes(
            data[::-1], len(data) - anchor_positions, prefix_lengths, group_offsets
        )

        is_single_copy = pieces["copies"].to_numpy() == 1
        is_unique = np.zeros((len(pieces), prefix_lengths.max() + 3), bool)
        for offset in range(prefix_lengths.max() + 1):
            piece_indices = np.flatnonzero(
                (prefix_lengths >= offset) & (suffix_lengths >= length - offset)
            )
            window_keys = backward_suffixes.classes(
                offset
            ) << 32 | forward_suffixes.classes(length - offset)
            sorted_keys = np.sort(window_keys[piece_indices])
            duplicate_keys = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
            unique_indices = piece_indices[
                is_single_copy[piece_indices]
                & ~text.isin_sorted(window_keys[piece_indices], duplicate_keys)
            ]
            is_unique[unique_indices, prefix_lengths[unique_indices] - offset + 1] = (
                True
            )

        piece_indices, boundaries = np.nonzero(is_unique[:, 1:] != is_unique[:, :-1])
        boundaries = (pieces["start"].to_numpy()[piece_indices] + boundaries).astype(
            np.int32
        )
        doc_keys = {name: pieces[name].take(piece_indices[::2]) for name in KEY}
        yield pa.record_batch(
            doc_keys | {"start": boundaries[::2], "stop": boundaries[1::2]}
        )
