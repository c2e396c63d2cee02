"""Window functions, row numbers and running aggregates over series of any length.

A plain window processes a whole series in one task. `Series` gives the same results with long
series split into segments: bounded lookbacks use overlap rows from the previous segment, and
running aggregates are carried across boundaries through a table with one row per segment.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    row_number,
    struct,
)

from barcast.operators.revisions import latest
from barcast.operators.segments import OVERLAP_COL, SEGMENT_COL, plan_segments


class Series:
    """The rows of `df` as one series per `by` key, sorted ascending by `order_by`.

    Args:
        df: Input rows. The key columns are scanned up to three times to plan the segments, so
            materialize an expensive input first or provide `like`.
        order_by: Sort columns. Must be unique within a series unless `version` is given.
        by: The series key; empty for a single-series table.
        version: Column to deduplicate by, keeping the row with the highest value for each key.
            Deduplication normally reuses the window's shuffle and sort.
        keep: Filter condition, applied after deduplication.
        lookback: Number of preceding rows that expressions over `window` may read. `row_number`
            over `window` is exact up to this number, and greater than it for all later rows.
        like: A DataFrame with roughly the same keys that is cheaper to scan, used to sample the
            segment boundaries.
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        by: Sequence[str] = (),
        *,
        version: str | None = None,
        keep: Column | None = None,
        lookback: int = 0,
        like: DataFrame | None = None,
    ):
        def deduplicate_and_filter(
            input_df: DataFrame, *partition_cols: str
        ) -> DataFrame:
            input_df = (
                latest(input_df, [*partition_cols, *order_by], version)
                if version
                else input_df
            )
            return input_df if keep is None else input_df.filter(keep)

        self.by = tuple(by)
        self.order_by = tuple(order_by)
        self._settled = deduplicate_and_filter(df, *by)
        segment_plan = plan_segments(df if like is None else like, order_by, by)
        self.segments = segment_plan.overlapping(
            self._settled, lookback, like is None and keep is None
        )
        self.piece = (SEGMENT_COL, *by) if self.segments.cuts else self.by
        self.window = Window.partitionBy(*self.piece).orderBy(*order_by)
        if self.segments.crowded or not (version and self.piece):
            self.rows = self.segments.assign(self._settled)
        else:
            self.rows = deduplicate_and_filter(
                self.segments.assign(df).repartition(*self.piece), *self.piece
            )

    @staticmethod
    def finish(df: DataFrame) -> DataFrame:
        """Drop the overlap rows and helper columns from a DataFrame derived from `Series.rows`."""
        return df.filter(f"NOT {OVERLAP_COL}").drop(SEGMENT_COL, OVERLAP_COL)

    def with_columns(self, columns: Mapping[str, Column]) -> DataFrame:
        """Add columns computed over `window`."""
        return self.finish(self.rows.withColumns(dict(columns)))

    def numbered(self, columns: Mapping[str, Column] | None = None) -> DataFrame:
        """Add a 1-based `row_no`, the series length `n_rows`, and any `columns` over `window`."""
        unbounded_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        non_overlap_df = self.rows.withColumns(dict(columns or {})).filter(
            f"NOT {OVERLAP_COL}"
        )
        df = non_overlap_df.withColumns(
            {
                "row_no": row_number().over(self.window).cast("bigint"),
                "n_rows": count("*").over(unbounded_window),
            }
        )
        if self.segments.cuts:
            df = self._with_totals(df, count("*"), F.sum).withColumns(
                {
                    "row_no": expr("row_no + coalesce(_before, 0)"),
                    "n_rows": coalesce("_overall", "n_rows"),
                }
            )
        return self.finish(df.drop("_before", "_overall"))

    def running_sum(self, name: str, value: Column) -> DataFrame:
        """Add the running sum of `value` within each series, including the current row."""
        return self._running(name, value, F.sum, lambda a, b: coalesce(a + b, a, b), 0)

    def running_min(self, name: str, value: Column) -> DataFrame:
        """Add the running minimum of `value` within each series, including the current row."""
        return self._running(name, value, F.min, least, 0)

    def earlier_max(self, name: str, value: Column) -> DataFrame:
        """Add the running maximum of `value` within each series, excluding the current row."""
        return self._running(name, value, F.max, greatest, -1)

    def attach(self, df: DataFrame, per_segment_df: DataFrame) -> DataFrame:
        """Left join a table with one row per segment of each multi-segment series.

        The table is broadcast, since it has at most two rows per boundary and there are at most
        `MAX_SEGMENTS` boundaries. Rows of other series get nulls.
        """
        join_key = struct(*self.piece)
        lookup_df = per_segment_df.withColumn("_piece", join_key).drop(*self.piece)
        joined_df = df.withColumn("_piece", join_key).join(
            broadcast(lookup_df), "_piece", "left"
        )
        return joined_df.drop("_piece")

    def _running(
        self,
        name: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        frame_end: int,
    ) -> DataFrame:
        running_window = self.window.rowsBetween(Window.unboundedPreceding, frame_end)
        df = self.rows.filter(f"NOT {OVERLAP_COL}").withColumn(
            name, aggregate(value).over(running_window)
        )
        if self.segments.cuts:
            df = self._with_totals(df, aggregate(value), aggregate)
            df = df.withColumn(name, combine(col("_before"), col(name)))
        return self.finish(df.drop("_before", "_overall"))

    def _with_totals(
        self,
        df: DataFrame,
        segment_total: Column,
        aggregate: Callable[[Column], Column],
    ) -> DataFrame:
        """Aggregate `segment_total` per series over prior segments (`_before`) and all (`_overall`).

        These windows process one row per segment, so they stay small even without a series key.
        """
        series_window = Window.partitionBy(*self.by)
        preceding_window = series_window.orderBy(SEGMENT_COL).rowsBetween(
            Window.unboundedPreceding, -1
        )
        totals_df = (
            self.segments.place(self._settled.filter(self.segments.is_cut))
            .groupBy(*self.piece)
            .agg(segment_total.alias("_total"))
            .select(
                *self.piece,
                aggregate(col("_total")).over(preceding_window).alias("_before"),
                aggregate(col("_total")).over(series_window).alias("_overall"),
            )
        )
        return self.attach(df, totals_df)
