"""Deduplicate bars, build lagged pairs and run data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    greatest,
    least,
    when,
)

from barcast.columns import (
    BAR_KEY,
    BAR_SECONDS,
    INDICATOR_COLUMNS,
    PRICE_COLUMNS,
    OHLC_COLUMNS,
    TARGET,
)
from barcast.functions.numeric import all_finite, finite_or_null
from barcast.operators.joins import join_lookup
from barcast.operators.lags import lag_columns, build_supervised_pairs
from barcast.operators.revisions import latest
from barcast.operators.selection import with_column_no_pushdown
from barcast.sources.workspace import materialize


def filter_dated_bars(bars: DataFrame) -> DataFrame:
    """Keep only the records with a non-null `date`."""
    return bars.filter("date IS NOT NULL")


def get_latest_bars(bars: DataFrame, version: str = "bar_id") -> DataFrame:
    """Return the latest version of each bar with a non-null `date`."""
    return latest(filter_dated_bars(bars), BAR_KEY, version)


def build_time_ordered_pairs(
    bars: DataFrame, cols: Sequence[str] = PRICE_COLUMNS, version: str = "bar_id"
) -> DataFrame:
    """Pair each deduplicated bar's close with `cols` of its symbol's previous bar.

    Pairs with any non-finite value are dropped.
    """
    return build_supervised_pairs(
        filter_dated_bars(bars), TARGET, cols, ["date"], ["symbol"], version=version
    )


def get_finite_close_bars(bars: DataFrame, version: str = "bar_id") -> DataFrame:
    """Return the latest version of each bar, keeping only those with a finite close."""
    return get_latest_bars(bars, version).filter(all_finite(TARGET))


def build_price_ordered_pairs(bars: DataFrame, version: str = "bar_id") -> DataFrame:
    """Pair each bar from `get_finite_close_bars` with the prices of its symbol's next cheaper bar.

    This leaks the target: the next lower close is nearly the close itself, so scores on these
    pairs do not measure forecast accuracy. Use them to reproduce and audit results made that way.
    """
    finite_bars = get_finite_close_bars(bars, version)
    order_by = [TARGET, version]
    keys = [*BAR_KEY, version]
    return build_supervised_pairs(
        finite_bars, TARGET, PRICE_COLUMNS, order_by, ["symbol"], keys, like=bars
    )


def bar_gaps(bars: DataFrame) -> DataFrame:
    """Find gaps of at least one missing bar between consecutive bars on the same day."""
    lagged = lag_columns(
        filter_dated_bars(bars), ["date"], ["date"], ["symbol"], version="date"
    )
    return (
        lagged.filter("to_date(lag_date) = to_date(date)")
        .selectExpr(
            "symbol",
            "lag_date AS gap_start",
            "date AS gap_end",
            f"bigint(date - lag_date) div {BAR_SECONDS} - 1 AS missing_bars",
        )
        .filter("missing_bars >= 1")
    )


def with_rule_violations(bars: DataFrame) -> DataFrame:
    """Add `faults`, the names of the data quality rules that each record violates."""
    duplicate_keys = (
        filter_dated_bars(bars)
        .groupBy(*BAR_KEY)
        .agg(F.max("bar_id").alias("_last_id"), count("*").alias("_deliveries"))
        .filter("_deliveries > 1")
        .drop("_deliveries")
    )
    out_of_range = (col("high") < greatest(*OHLC_COLUMNS)) | (
        col("low") > least(*OHLC_COLUMNS)
    )
    rules = {
        "missing_date": col("date").isNull(),
        "missing_price": ~all_finite(*OHLC_COLUMNS),
        "nonpositive_price": least(*map(finite_or_null, OHLC_COLUMNS)) <= 0,
        "bad_range": all_finite(*OHLC_COLUMNS) & out_of_range,
        "missing_indicator": ~all_finite(*INDICATOR_COLUMNS),
        "negative_volume": col("volume") < 0,
        "superseded": col("bar_id") < col("_last_id"),
    }
    violations = array(*(when(condition, name) for name, condition in rules.items()))
    joined = join_lookup(bars, materialize(duplicate_keys), BAR_KEY, "bar_id", "left")
    return with_column_no_pushdown(joined, "faults", array_compact(violations)).drop(
        "_last_id"
    )
