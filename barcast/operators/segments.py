"""Range partitioning of long ordered series into segments that can be processed in parallel.

Segment boundaries are sampled keys, so they adapt to data skew. They are embedded in the query
plan as literals: a row's segment depends only on its key, so the assignment is deterministic
across task retries.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from barcast import config
from barcast.functions.numeric import quoted
from barcast.operators.selection import with_column_no_pushdown

SEGMENT_COL = "_segment"
OVERLAP_COL = "_borrowed"

# Segments grow beyond their configured size rather than exceed this count. This bounds the size
# of the sample, the literals in the plan, and every table with one row per segment.
MAX_SEGMENTS = 2**17
_SAMPLES_PER_SEGMENT = 50

# A single-series table has no other source of parallelism, so it is segmented at a smaller size.
_SINGLE_SERIES_SEGMENTS = 16
_MIN_SEGMENT_ROWS = 256

# Fraction of a segment that is replicated into the next one, unless the lookback requires more.
_OVERLAP_FRACTION = 0.01

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class SegmentBoundary(NamedTuple):
    """The first key of a segment. Keys are JSON strings that only Spark parses and orders."""

    series_hash: int
    key: str
    sampled_before: str
    overlap_from: str | None = None


@dataclass(frozen=True)
class Segments:
    """Segment boundaries for the long series of a table. Short series are not split.

    `crowded` indicates that some segment has far more raw rows than usable ones, so rows should
    be deduplicated and filtered before they are shuffled by segment.
    """

    by: tuple[str, ...]
    key_type: StructType
    size: int
    cuts: tuple[SegmentBoundary, ...] = ()
    crowded: bool = False

    @property
    def key(self) -> Column:
        """The series key and sort columns as one comparable struct."""
        return struct(*self.key_type.names)

    @property
    def key_text(self) -> Column:
        return to_json(self.key, _JSON_OPTIONS)

    def key_array(self, json_keys: Sequence[str]) -> Column:
        """Parse keys serialized by `key_text` into a constant array."""
        return from_json(
            lit(f"[{','.join(json_keys)}]"), ArrayType(self.key_type), _JSON_OPTIONS
        )

    @property
    def _series_hash(self) -> str:
        return f"xxhash64({', '.join(['0', *map(quoted, self.by)])})"

    @property
    def is_cut(self) -> Column:
        """Whether a row's series has more than one segment."""
        hashes = ", ".join(
            f"{value}L"
            for value in sorted({boundary.series_hash for boundary in self.cuts})
        )
        return expr(f"{self._series_hash} IN ({hashes})" if hashes else "false")

    def holds(self, segment: int) -> Column:
        """Return a predicate testing whether a row of a multi-segment series is in `segment`."""
        bounds = ["null", *(boundary.key for boundary in self.cuts), "null"][
            segment : segment + 2
        ]
        start = self.key_array(bounds)[0]
        end = self.key_array(bounds)[1]
        return (start.isNull() | (start <= self.key)) & (
            end.isNull() | (self.key < end)
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Add `SEGMENT_COL`: the number of boundaries <= a row's key, or -1 in a short series.

        Uses a binary search with one projection per level, which Spark compiles into one loop.
        """
        if not self.cuts:
            return df.withColumn(SEGMENT_COL, lit(0))
        start_keys = [boundary.key for boundary in self.cuts]
        node = col(SEGMENT_COL)
        search_df = df.withColumns(
            {"_sought": self.key, SEGMENT_COL: when(self.is_cut, 0)}
        )
        for level in reversed(range(len(start_keys).bit_length())):
            pivot = get(
                self.key_array(start_keys[2**level - 1 :: 2 ** (level + 1)]), node
            )
            is_right_branch = (pivot <= col("_sought")).eqNullSafe(True)
            search_df = search_df.withColumn(
                SEGMENT_COL, 2 * node + is_right_branch.cast("int")
            )
        return with_column_no_pushdown(
            search_df.drop("_sought"), SEGMENT_COL, coalesce(node, lit(-1))
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `SEGMENT_COL` and copy overlap rows to the next segment, flagged by `OVERLAP_COL`."""
        segmented_df = self.place(df)
        if not self.cuts or self.cuts[0].overlap_from is None:
            return segmented_df.withColumn(OVERLAP_COL, lit(False))
        overlap_starts = self.key_array(
            [boundary.overlap_from for boundary in self.cuts]
        )
        is_in_overlap = get(overlap_starts, SEGMENT_COL) <= self.key
        overlap_flags = when(is_in_overlap, lit([False, True])).otherwise(lit([False]))
        return segmented_df.withColumn(OVERLAP_COL, explode(overlap_flags)).withColumn(
            SEGMENT_COL, col(SEGMENT_COL) + col(OVERLAP_COL).cast("int")
        )

    def cut_by_sample(self, keys_df: DataFrame) -> "Segments":
        """Choose evenly spaced boundaries from a key sample bounded in size by `MAX_SEGMENTS`."""
        spacing = max(2, min(_SAMPLES_PER_SEGMENT, self.size))
        adjacent_keys = (
            keys_df.sample(min(spacing / self.size, 1.0), seed=0)
            .repartition(1)
            .sortWithinPartitions(*keys_df.columns)
            .filter(monotonically_increasing_id() % spacing >= spacing - 2)
            .select(expr(self._series_hash), self.key_text)
            .collect()
        )
        pairs = zip(adjacent_keys[::2], adjacent_keys[1::2], strict=False)
        candidates = [
            SegmentBoundary(series_hash, key, prev_key)
            for (_, prev_key), (series_hash, key) in pairs
        ]
        counts_by_series = Counter(boundary.series_hash for boundary in candidates)
        long_series_boundaries = [
            b for b in candidates if counts_by_series[b.series_hash] > 1
        ]
        boundaries = tuple(
            next(group)
            for _, group in groupby(long_series_boundaries, attrgetter("key"))
        )
        return replace(
            self, cuts=boundaries, crowded=len(boundaries) < len(long_series_boundaries)
        )

    def overlapping(
        self, df: DataFrame, lookback: int, keys_were_sampled: bool
    ) -> "Segments":
        """Extend each segment with an overlap of at least `lookback` rows before its boundary.

        The overlap is measured on a subsample of keys, which can only widen it. A boundary with
        too few preceding keys is dropped, so an overlap never spans two boundaries.
        `keys_were_sampled` means the boundaries were sampled from the keys of `df`, so the sample
        already provides a row before each boundary.
        """
        if not self.cuts or not lookback:
            return self
        if (
            keys_were_sampled
            and lookback == 1
            and all(b.sampled_before != b.key for b in self.cuts)
        ):
            boundaries = (b._replace(overlap_from=b.sampled_before) for b in self.cuts)
            return replace(self, cuts=tuple(boundaries))

        stride = max(1, int(self.size * _OVERLAP_FRACTION / lookback))
        is_sampled = pmod(xxhash64(self.key), lit(stride)) == 0
        descending_window = Window.partitionBy(SEGMENT_COL).orderBy(
            *map(desc, self.key_type.names)
        )
        overlap_starts = dict(
            self.place(df.filter(self.is_cut & is_sampled))
            .withColumn("_back", row_number().over(descending_window))
            .filter(col("_back") == lookback)
            .select(SEGMENT_COL, self.key_text)
            .collect()
        )
        boundaries = tuple(
            boundary._replace(overlap_from=overlap_starts[segment])
            for segment, boundary in enumerate(self.cuts)
            if segment in overlap_starts
        )
        return replace(
            self,
            cuts=boundaries,
            crowded=self.crowded or len(boundaries) < len(self.cuts),
        )


def plan_segments(
    df: DataFrame, order_by: Sequence[str], by: Sequence[str] = ()
) -> Segments:
    """Compute boundaries for every series longer than a segment. Reads only the key columns."""
    keys_df = df.select(*by, *order_by)
    n_rows = keys_df.count()
    size = config.segment_rows(df.sparkSession)
    if not by:
        size = min(size, max(n_rows // _SINGLE_SERIES_SEGMENTS, _MIN_SEGMENT_ROWS))
    base_plan = Segments(
        tuple(by), keys_df.schema, max(size, math.ceil(n_rows / MAX_SEGMENTS))
    )
    return (
        base_plan if n_rows <= 2 * base_plan.size else base_plan.cut_by_sample(keys_df)
    )
