"""Deduplicate lines or paragraphs across a corpus, keeping the first occurrence of each.

Each unit (line, paragraph or sentence) is normalized to its lowercased words and hashed to a
128-bit digest. Only digests and offsets are aggregated. The texts are shuffled once, to join them
with the spans to remove.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    isnull,
    lit,
    struct,
    when,
)

from barcast.llm import frames, spans, text
from barcast.llm.frames import KEY

# Minimum number of newlines in the whitespace that ends a unit.
_LINE_BREAKS_BY_UNIT = {"line": 1, "paragraph": 2}
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_UNITS_SCHEMA = "array<struct<digest_high bigint, digest_low bigint, start int, stop int, parent int>>"


def remove_repeated_lines(
    docs: DataFrame,
    unit: str = "line",
    min_letters: int = 30,
    sentences: bool = True,
    rank: Column | str | None = None,
) -> DataFrame:
    """Add `kept_text`, the deduplicated text, and `removed`, the spans of the duplicate units.

    `removed` holds merged spans as `start` and `stop` UTF-8 byte offsets into the original text. A
    unit is removed along with its trailing line breaks.

    Args:
        docs: Input documents. Null and empty texts get an empty `kept_text` and no removed spans.
        unit: `line` or `paragraph`. Comparison ignores case, whitespace and punctuation. Any unit
            containing a word is compared, regardless of length; units with no words are kept.
        min_letters: Minimum number of alphanumeric bytes for a sentence to be its own unit. Does
            not apply to full lines or paragraphs.
        sentences: Whether to also deduplicate the sentences within a unit, which catches passages
            pasted into the middle of a line. A short sentence is merged into the next one.
        rank: Document sort key, ascending with nulls last. Ties are broken by `doc_id` (nulls
            last), then text hash, then offset, all ascending. Rows with the same ID and text are
            treated as one document and keep the same units.
    """
    if unit not in _LINE_BREAKS_BY_UNIT:
        raise ValueError(f"unit must be one of {', '.join(_LINE_BREAKS_BY_UNIT)}")
    rank = col(rank) if isinstance(rank, str) else lit(0) if rank is None else rank
    find_units = partial(
        _find_units,
        breaks=_LINE_BREAKS_BY_UNIT[unit],
        min_letters=max(min_letters, 1),
        sentences=sentences,
    )
    unit_structs = text.map_texts(docs, find_units, _UNITS_SCHEMA)
    location = struct(*KEY, "start")
    with frames.staging(docs.sparkSession) as stage:
        units_df = stage(frames.explode_structs(docs, unit_structs, rank.alias("rank")))
        first_location = F.min(struct(isnull("rank"), "rank", location.alias("place")))[
            "place"
        ]
        duplicates_df = stage(
            units_df.groupBy(*_DIGEST_COLUMNS)
            .agg(count("*").alias("n_rows"), first_location.alias("earliest"))
            .filter("n_rows > 1")
        )
        occurrences_df = frames.salted_join(
            units_df, duplicates_df, _DIGEST_COLUMNS, [*KEY, "start"]
        )
        removed_df = frames.materialize_to_scratch(
            _collect_unit_boundaries(occurrences_df.filter(location != col("earliest")))
        )

    content = coalesce("text", lit("")).cast("binary").alias("content")
    packed_df = frames.pack(docs, *frames.key_columns(), content).join(
        removed_df, KEY, "left"
    )
    boundaries = spans.empty_if_null(col("edges"))
    deduplicated_text = spans.remove_spans(col("content"), boundaries)
    return frames.unpack(
        packed_df,
        {"kept_text": deduplicated_text, "removed": spans.as_spans(boundaries)},
    )


def _collect_unit_boundaries(units_df: DataFrame) -> DataFrame:
    """Collect span boundaries per document, ignoring sentences whose entire `parent` is removed."""

    def outermost_offsets(offset_col: str) -> Column:
        parent_offset = F.max(when(isnull("parent"), col(offset_col)))
        return (
            when(isnull(parent_offset), collect_set(offset_col))
            .otherwise(array(parent_offset))
            .alias(offset_col)
        )

    starts, stops = (
        flatten(collect_list(offset_col)) for offset_col in ("start", "stop")
    )
    return (
        units_df.repartition(*KEY)
        .groupBy(*KEY, coalesce("parent", "start"))
        .agg(outermost_offsets("start"), outermost_offsets("stop"))
        .groupBy(*KEY)
        .agg(spans.symmetric_difference(starts, stops).alias("edges"))
    )


def _find_units(
    texts: pa.Array, breaks: int, min_letters: int, sentences: bool
) -> pa.Array:
    """Extract each text's units. A sentence's `parent` is the start of its line or paragraph."""
    raw = text.as_bytes(texts)
    outer_boundaries, boundaries = _find_boundaries(raw, breaks)
    words = text.split_alphanumeric(
        text.as_strings(text.Ragged(raw.values, boundaries))
    )
    hashes = words.hashes().values
    cum_letters = np.r_[0, np.cumsum(words.stops - words.starts)][words.offsets]

    is_outer = text.isin_sorted(boundaries, outer_boundaries)
    levels = [np.flatnonzero(is_outer)]
    if sentences:
        levels.append(
            np.flatnonzero(is_outer | (np.diff(cum_letters, prepend=0) >= min_letters))
        )
    digests = np.hstack(
        [
            _compute_digests(text.Ragged(hashes, words.offsets[level]))
            for level in levels
        ]
    )
    start_idx = np.concatenate([level[:-1] for level in levels])
    stop_idx = np.concatenate([level[1:] for level in levels])
    is_top_level = np.arange(len(start_idx)) < len(levels[0]) - 1
    is_distinct_span = is_top_level | ~(is_outer[start_idx] & is_outer[stop_idx])
    min_lengths = np.where(is_top_level, 1, min_letters)
    selected = np.flatnonzero(
        is_distinct_span
        & (cum_letters[stop_idx] - cum_letters[start_idx] >= min_lengths)
    )
    selected = selected[np.argsort(start_idx[selected], kind="stable")]

    starts = boundaries[start_idx[selected]]
    stops = boundaries[stop_idx[selected]]
    doc_starts = raw.offsets[raw.row_of(starts)]
    parent_starts = outer_boundaries[
        np.searchsorted(outer_boundaries, starts, "right") - 1
    ]
    units = text.as_structs(
        digest_high=digests[0, selected],
        digest_low=digests[1, selected],
        start=(starts - doc_starts).astype(np.int32),
        stop=(stops - doc_starts).astype(np.int32),
        parent=pa.array(
            (parent_starts - doc_starts).astype(np.int32), mask=is_top_level[selected]
        ),
    )
    return text.as_lists(units, np.searchsorted(starts, raw.offsets))


def _find_boundaries(raw: text.Ragged, breaks: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the line or paragraph boundaries, and their union with the sentence boundaries."""
    gaps = text.split_words(raw, text.is_space(raw.values))
    newlines = np.flatnonzero(raw.values == ord("\n"))
    newline_gap_ids = np.searchsorted(gaps.starts, newlines, "right")
    last_in_gap = np.flatnonzero(np.diff(newline_gap_ids, append=-1))
    unit_stops = newlines[last_in_gap[np.diff(last_in_gap, prepend=-1) >= breaks]] + 1
    outer_boundaries = text.distinct(np.concatenate([raw.offsets, unit_stops]))

    ends_sentence = np.isin(raw.values[gaps.starts - 1], list(b".!?"))
    starts = gaps.starts[ends_sentence]
    stops = gaps.stops[ends_sentence]
    is_interior = np.searchsorted(outer_boundaries, starts) == np.searchsorted(
        outer_boundaries, stops, "right"
    )
    return outer_boundaries, text.distinct(
        np.concatenate([outer_boundaries, stops[is_interior]])
    )


def _compute_digests(word_hashes: text.Ragged) -> np.ndarray:
    """Compute two independent 64-bit hashes per sequence of word hashes, returned as two rows."""
    positions = text.ranges(np.ones_like(word_hashes.sizes), word_hashes.sizes).astype(
        np.uint64
    )
    prefix_sums = np.zeros((2, len(positions) + 1), np.uint64)
    for row, multiplier in zip(prefix_sums, text.odd_constants(2), strict=True):
        np.cumsum(text.mix64(word_hashes.values + positions * multiplier), out=row[1:])
    return np.diff(prefix_sums[:, word_hashes.offsets]).astype(np.int64)
