"""An incremental lagged table that matches a full rebuild despite late, duplicate or corrected bars.

An incoming bar affects at most its own feature-target pair and that of the next bar. A per-symbol
index of trading days locates the days adjacent to those in a batch, regardless of gaps, so only
the affected and adjacent days are read to recompute lags.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    isnull,
    lag,
    lead,
    lit,
    struct,
    to_date,
    when,
)

from barcast.columns import (
    BAR_KEY,
    PRICE_LAGS,
    PRICE_COLUMNS,
    TARGET,
    double_columns_ddl,
)
from barcast.functions.numeric import all_finite
from barcast.incremental.store import MergeFn, RevisionStore, Table, WriteFn, upsert
from barcast.operators.bars import filter_dated_bars, build_time_ordered_pairs
from barcast.operators.joins import join_lookup
from barcast.operators.lags import lag_columns
from barcast.runtime import run_concurrently
from barcast.sources.workspace import staged

_VALUE_COLUMNS = (TARGET, *PRICE_LAGS)
_DAY_KEY = ("symbol", "day")
_PAIR_KEY = (*_DAY_KEY, "date")
_MAX_IN_LIST_SIZE = 1000


def _merge_days(days: DataFrame) -> DataFrame:
    bounds = F.min("first_date").alias("first_date"), F.max("last_date").alias(
        "last_date"
    )
    return days.groupBy(*_DAY_KEY).agg(*bounds)


BARS = Table(
    "bars",
    f"symbol string, day date, date timestamp_ntz, bar_id bigint, {double_columns_ddl(PRICE_COLUMNS)}",
    upsert(_PAIR_KEY, "bar_id"),
)
DAYS = Table(
    "days",
    "symbol string, day date, first_date timestamp_ntz, last_date timestamp_ntz",
    _merge_days,
)
PAIRS = Table(
    "pairs",
    f"symbol string, day date, date timestamp_ntz, change_kind string, {double_columns_ddl(_VALUE_COLUMNS)}",
    upsert(_PAIR_KEY),
)


class LaggedTable(RevisionStore):
    """Stores feature-target pairs as a changelog of each commit's inserts, updates and deletes."""

    tables = (BARS, DAYS, PAIRS)

    def pairs(self) -> DataFrame:
        """Return the current snapshot of the lagged table."""
        return self._live_pairs().drop("day", "change_kind")

    def last_changes(self) -> DataFrame:
        """Return the changes from the latest commit. Deleted pairs have null values."""
        return self.read_last(PAIRS).drop("day")

    def unseen(self, batch_df: DataFrame) -> DataFrame:
        return self.newer_than(BARS, filter_dated_bars(batch_df), BAR_KEY, "bar_id")

    def update(self, batch_df: DataFrame, write: WriteFn) -> None:
        batch_df = _with_day(filter_dated_bars(batch_df))
        bounds_df = batch_df.selectExpr(
            *_DAY_KEY, "date AS first_date", "date AS last_date"
        )
        incoming_df, affected_days_df = run_concurrently(
            self.spark,
            lambda: write(BARS, batch_df.sortWithinPartitions(*_DAY_KEY)),
            lambda: write(DAYS, _merge_days(bounds_df)),
        )
        if not self.n_commits:
            inserts_df = _with_day(build_time_ordered_pairs(incoming_df)).withColumn(
                "change_kind", lit("insert")
            )
            write(PAIRS, inserts_df.sortWithinPartitions(*_DAY_KEY))
            return
        with staged(self._days_near(affected_days_df)) as scan_days_df:
            write(
                PAIRS,
                self._changes(incoming_df, scan_days_df).sortWithinPartitions(
                    *_DAY_KEY
                ),
            )

    def _changes(self, incoming_df: DataFrame, scan_days_df: DataFrame) -> DataFrame:
        """Recompute pairs for incoming bars and their successors, and diff against stored pairs."""
        pruning_filter = _build_pruning_filter(
            scan_days_df, "symbol"
        ) & _build_pruning_filter(scan_days_df, "day")

        def filter_to_scan_days(df: DataFrame) -> DataFrame:
            return join_lookup(
                df.filter(pruning_filter), scan_days_df, _DAY_KEY, "date", "left_semi"
            )

        stored_df = self.read_unmerged(BARS).filter(pruning_filter)
        neighbours_df = join_lookup(stored_df, scan_days_df, _DAY_KEY, "bar_id").filter(
            "touched OR follows AND date = first_date OR precedes AND date = last_date"
        )
        bars_df = incoming_df.withColumn("is_new", lit(True)).unionByName(
            neighbours_df.select(*stored_df.columns), allowMissingColumns=True
        )
        lagged_df = lag_columns(
            bars_df, [*PRICE_COLUMNS, "is_new"], ["date"], ["symbol"], version="bar_id"
        )

        values = struct(*_VALUE_COLUMNS)
        new_df = lagged_df.filter("is_new OR lag_is_new").select(
            *_PAIR_KEY, when(all_finite(*_VALUE_COLUMNS), values).alias("new")
        )
        old_df = self._live_pairs(filter_to_scan_days).select(
            *_PAIR_KEY, values.alias("old")
        )
        change_kind = (
            when(isnull("old"), "insert")
            .when(isnull("new"), "delete")
            .otherwise("update")
        )
        return (
            new_df.join(old_df, list(_PAIR_KEY), "left")
            .filter("NOT old <=> new")
            .select(*_PAIR_KEY, change_kind.alias("change_kind"), "new.*")
        )

    def _live_pairs(self, key_filter: MergeFn | None = None) -> DataFrame:
        return self.read(PAIRS, key_filter).filter("change_kind != 'delete'")

    def _days_near(self, affected_days_df: DataFrame) -> DataFrame:
        """Return each affected day plus the previous and next trading day for its symbol."""
        day_window = Window.partitionBy("symbol").orderBy("day")
        symbols_df = affected_days_df.select("symbol").distinct()
        return (
            join_lookup(
                self.read_unmerged(DAYS), symbols_df, ["symbol"], "day", "left_semi"
            )
            .withColumn("touched", lit(False))
            .unionByName(affected_days_df.withColumn("touched", lit(True)))
            .groupBy(*_DAY_KEY)
            .agg(
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
                bool_or("touched").alias("touched"),
            )
            .withColumns(
                {
                    "follows": lag("touched", 1, False).over(day_window),
                    "precedes": lead("touched", 1, False).over(day_window),
                }
            )
            .filter("touched OR follows OR precedes")
        )


def _build_pruning_filter(df: DataFrame, column: str) -> Column:
    """Build an IN predicate on the column's distinct values so that scans can skip files.

    Falls back to an always-true predicate if there are too many values.
    """
    values = [
        value for (value,) in df.select(column).distinct().take(_MAX_IN_LIST_SIZE + 1)
    ]
    return col(column).isin(values) if len(values) <= _MAX_IN_LIST_SIZE else lit(True)


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", to_date("date"))
