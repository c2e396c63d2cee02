"""Train, validation and test splits. Every operator adds a `split` column.

Ungrouped splits look up a few boundary keys and then label the rows in place, so the rows
themselves are never shuffled. The key columns are scanned several times, so materialize an
expensive input first.
"""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    floor,
    lit,
    percentile_approx,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from barcast import config
from barcast.operators.segments import (
    MAX_SEGMENTS,
    SEGMENT_COL,
    Segments,
    plan_segments,
)
from barcast.operators.series import Series

TRAIN, VAL, TEST = SPLITS = ("train", "val", "test")
SEED = 42
_SEGMENTS_PER_PARTITION = 16

Count = int | Column

# Maps a row count to the 1-based row numbers of the last training row and last validation row.
SplitRule = Callable[[Count], tuple[Count, Count]]


def two_way(train: float = 0.8) -> SplitRule:
    """Assign the first `train` fraction of rows, rounded down, to train and the rest to test."""
    return lambda n: (_floor_fraction(n, train), _floor_fraction(n, train))


def three_way(train: float = 0.6, val_of_rest: float = 0.5) -> SplitRule:
    """Assign the first `train` fraction to train and split the rest, rounding in favor of test."""

    def get_split_boundaries(n: Count) -> tuple[Count, Count]:
        n_train = _floor_fraction(n, train)
        return n_train, n_train + _floor_fraction(n - n_train, val_of_rest)

    return get_split_boundaries


def with_holdout(train: float = 0.8, holdout: float = 0.1) -> SplitRule:
    """Extend `two_way` with a validation set.

    The last `holdout` fraction of the training rows, rounded up, is assigned to validation.
    """
    return lambda n: (
        _floor_fraction(_floor_fraction(n, train), 1 - holdout),
        _floor_fraction(n, train),
    )


def _floor_fraction(n: Count, fraction: float) -> Count:
    """Return `n * fraction` rounded down, using integer arithmetic."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share lies between 0 and 1, not at {fraction}")
    numerator, denominator = (
        Fraction(fraction).limit_denominator(10_000).as_integer_ratio()
    )
    if isinstance(n, int):
        return n * numerator // denominator
    return call_function("div", n * numerator, lit(denominator))


def split_with_row_numbers(series: Series, rule: SplitRule) -> DataFrame:
    """Split each series by `rule`, and also add `row_no` and `n_rows`."""
    return series.numbered().withColumn(
        "split", _split_label(col("row_no"), *rule(col("n_rows")))
    )


def split_in_order(
    df: DataFrame, order_by: Sequence[str], rule: SplitRule, by: Sequence[str] = ()
) -> DataFrame:
    """Split the table, or each group, into exact sizes by the unique sort key `order_by`."""
    if by:
        return split_with_row_numbers(Series(df, order_by, by), rule).drop(
            "row_no", "n_rows"
        )
    return split_with_counts(df, order_by, rule)[0]


def split_with_counts(
    df: DataFrame,
    order_by: Sequence[str],
    rule: SplitRule,
    segments: Segments | None = None,
) -> tuple[DataFrame, dict[str, int]]:
    """Split the whole table by `order_by`, and also return `n_train`, `n_val` and `n_test`.

    Per-segment row counts (at most `MAX_SEGMENTS`) identify the two segments that need sorting.
    """
    segments = segments or plan_segments(df, order_by)
    segment_counts = sorted(segments.place(df).groupBy(SEGMENT_COL).count().collect())
    n_rows = sum(count for _, count in segment_counts)
    last_train, last_val = rule(n_rows)
    boundary_keys = segments.key_array(
        _get_keys_at_rows(df, segments, segment_counts, [last_train, last_val])
    )
    sizes = {
        "n_train": last_train,
        "n_val": last_val - last_train,
        "n_test": n_rows - last_val,
    }
    return (
        df.withColumn(
            "split", _split_label(segments.key, boundary_keys[0], boundary_keys[1])
        ),
        sizes,
    )


def _get_keys_at_rows(
    df: DataFrame,
    segments: Segments,
    segment_counts: Sequence[Row],
    row_numbers: Sequence[int],
) -> list[str]:
    """Return the JSON-encoded keys at the given 1-based row numbers."""
    row_offsets = [0, *accumulate(count for _, count in segment_counts)]

    def locate_row(row_no: int) -> tuple[int, int]:
        index = bisect_left(row_offsets, row_no) - 1
        return (
            (segment_counts[index][SEGMENT_COL], row_no - row_offsets[index])
            if row_no
            else (0, 0)
        )

    positions = list(map(locate_row, row_numbers))
    segment_window = Window.partitionBy(SEGMENT_COL).orderBy(*segments.key_type.names)
    matched_df = (
        segments.place(
            df.filter(
                reduce(or_, (segments.holds(segment) for segment, _ in positions))
            )
        )
        .withColumn("_place", row_number().over(segment_window))
        .filter(
            reduce(
                or_,
                (
                    expr(f"{SEGMENT_COL} = {segment} AND _place = {rank}")
                    for segment, rank in positions
                ),
            )
        )
        .select(SEGMENT_COL, "_place", segments.key_text)
    )
    keys_by_position = {
        (segment, rank): key for segment, rank, key in matched_df.collect()
    }
    return [keys_by_position.get(position, "null") for position in positions]


@dataclass(frozen=True)
class _UniformSegments(Segments):
    """Equal-width ranges of a leading key uniform in [0, 1). Requires no counting or sampling."""

    count: int = 1

    @property
    def _number(self) -> Column:
        return floor(col(self.key_type.names[0]) * self.count)

    def holds(self, segment: int) -> Column:
        return self._number == segment

    def place(self, df: DataFrame) -> DataFrame:
        return df.withColumn(SEGMENT_COL, self._number)


def _split_label(position: Column, last_train: Column, last_val: Column) -> Column:
    return (
        when(position <= last_train, TRAIN)
        .when(position <= last_val, VAL)
        .otherwise(TEST)
    )


def ordered_split(
    df: DataFrame, order_by: Sequence[str], train: float = 0.8, by: Sequence[str] = ()
) -> DataFrame:
    """Assign the first `train` fraction of rows to train and the rest to test."""
    return split_in_order(df, order_by, two_way(train), by)


def ordered_three_way_split(
    df: DataFrame, order_by: Sequence[str], train: float = 0.6, by: Sequence[str] = ()
) -> DataFrame:
    """Assign the first `train` fraction to train and the rest evenly to validation and test."""
    return split_in_order(df, order_by, three_way(train), by)


def validation_holdout(
    df: DataFrame,
    order_by: Sequence[str],
    fraction: float = 0.1,
    train: float = 1.0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Split by `train`, then hold out the last `fraction` of the training rows for validation."""
    return split_in_order(df, order_by, with_holdout(train, fraction), by)


def hash_uniform(keys: Sequence[str], seed: int = SEED) -> Column:
    """Hash the keys and seed to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)


def random_split(
    df: DataFrame,
    keys: Sequence[str],
    holdout: float = 0.4,
    test: float = 0.5,
    seed: int = SEED,
    by: Sequence[str] = (),
) -> DataFrame:
    """Hold out an exact-size random fraction of rows, and assign its `test` fraction to test.

    Both sizes are rounded up. `keys` must uniquely identify a row within its group.
    """
    hashed_df = df.withColumn("_draw", hash_uniform([*by, *keys], seed))
    order_by = ["_draw", *keys]
    rule = three_way(1 - holdout, 1 - test)
    if by:
        return split_in_order(hashed_df, order_by, rule, by).drop("_draw")
    n_segments = min(
        _SEGMENTS_PER_PARTITION * config.get_shuffle_partitions(df.sparkSession),
        MAX_SEGMENTS,
    )
    segments = _UniformSegments(
        (), hashed_df.select(order_by).schema, size=0, count=n_segments
    )
    return split_with_counts(hashed_df, order_by, rule, segments)[0].drop("_draw")


def hashed_split(
    df: DataFrame,
    keys: Sequence[str],
    train: float = 0.6,
    val: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Assign splits by key hash. Sizes are approximate, but a row's split never changes."""
    label = _split_label(hash_uniform(keys, seed), lit(train), lit(train + val))
    return df.withColumn("split", label)


def quantile_split(
    df: DataFrame, time_col: str, train: float = 0.6, val: float = 0.2
) -> DataFrame:
    """Split at two approximate quantiles of `time_col`, so equal timestamps share a split."""
    cutoffs = df.select(
        percentile_approx(time_col, [train, train + val], 10_000)
    ).scalar()
    return df.withColumn("split", _split_label(col(time_col), cutoffs[0], cutoffs[1]))


def split_sizes(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows in each split as `n_rows`."""
    return df.groupBy(*by, "split").agg(F.count("*").alias("n_rows"))


def count_splits(df: DataFrame) -> dict[str, int]:
    """Return the row counts of the three splits as `n_train`, `n_val` and `n_test`."""
    sizes = dict(split_sizes(df.filter(col("split").isin(*SPLITS))).collect())
    return {f"n_{split}": sizes.get(split, 0) for split in SPLITS}
