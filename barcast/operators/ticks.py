"""Aggregation of individual trades into five-minute bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, window

from barcast.columns import BAR_KEY, BAR_SECONDS
from barcast.functions.numeric import all_finite
from barcast.operators.series import Series


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Return the ticks with a non-null timestamp and a finite, positive price."""
    return ticks.filter(expr("ts IS NOT NULL AND price > 0") & all_finite("price"))


def aggregate_partial_bars(
    ticks: DataFrame, order_by: Sequence[str] = ("ts", "tick_id")
) -> DataFrame:
    """Aggregate deduplicated ticks into bars, keeping the first and last tick for later merges."""
    tick = struct(*order_by, "price")
    single_tick_bars = ticks.select(
        "symbol",
        window("ts", f"{BAR_SECONDS} seconds").start.alias("date"),
        tick.alias("first_tick"),
        tick.alias("last_tick"),
        col("price").alias("high"),
        col("price").alias("low"),
        expr("greatest(quantity, 0L) AS volume"),
        expr("1L AS n_ticks"),
    )
    return merge_partial_bars(single_tick_bars)


def merge_partial_bars(partials: DataFrame) -> DataFrame:
    """Merge partial bars into one per symbol and interval."""
    agg_fns = {
        "first_tick": F.min,
        "last_tick": F.max,
        "high": F.max,
        "low": F.min,
        "volume": F.sum,
        "n_ticks": F.sum,
    }
    agg_exprs = (agg_fn(name).alias(name) for name, agg_fn in agg_fns.items())
    return partials.groupBy(*BAR_KEY).agg(*agg_exprs)


def finalize_bars(partials: DataFrame) -> DataFrame:
    """Convert merged partial bars to OHLCV bars with a tick count."""
    prices = ("first_tick.price AS open", "high", "low", "last_tick.price AS close")
    return partials.selectExpr(*BAR_KEY, *prices, "volume", "n_ticks")


def build_event_bars(events: DataFrame, start_cents: int = 1_000_000) -> DataFrame:
    """Build bars from a synthetic price series per event type, with the event count as volume.

    An event moves the price by a tenth of its value: up for an even id, down for an odd one.
    Price changes are integer cents, so the running sum is exact.
    """
    order_by = ["ts", "event_id", "value"]
    valid_events = (
        events.select("event_type", *order_by).dropna().filter("abs(value) < 1e9")
    )
    delta_cents = expr(
        "bigint(round(value * 100)) div 10 * if(event_id % 2 = 0, 1, -1)"
    )
    price_path = Series(
        valid_events, order_by, ["event_type"], version="event_id"
    ).running_sum("cents", delta_cents)
    ticks = price_path.select(
        col("event_type").alias("symbol"),
        *order_by,
        ((col("cents") + start_cents) / 100).alias("price"),
        lit(1).alias("quantity"),
    )
    return finalize_bars(aggregate_partial_bars(ticks, order_by))
