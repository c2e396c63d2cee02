"""Streaming jobs that ingest raw files, ticks and bars into the tables used for training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit

from barcast.columns import BAR_KEY, PRICE_COLUMNS
from barcast.incremental.file_loads import LEDGER, FileLoads
from barcast.incremental.lagged_table import LaggedTable
from barcast.incremental.store import Store, Table, WriteFn, upsert
from barcast.operators.selection import melt, column_name_at
from barcast.operators.ticks import (
    finalize_bars,
    merge_partial_bars,
    aggregate_partial_bars,
    filter_valid_ticks,
)
from barcast.runtime import run_concurrently
from barcast.sources.tables import SCHEMAS
from barcast.streaming.feeds import (
    DEFAULT_NUM_BATCHES,
    Feed,
    process_available_batches,
    replay,
)

ALLOWED_LATENESS = "10 minutes"

FILE_FEED = Feed("bar_lines", arrival="hash(file_name)")
TICK_FEED = Feed("ticks", arrival="received_at")
PRICE_FEED = Feed(
    "bars", arrival="bar_id", columns=("bar_id", *BAR_KEY, *PRICE_COLUMNS)
)

_TICK_STRUCT = "struct<ts: timestamp_ntz, tick_id: bigint, price: double>"
PARTIAL_BARS = Table(
    "bars",
    f"symbol string, date timestamp_ntz, first_tick {_TICK_STRUCT}, last_tick {_TICK_STRUCT}, "
    "high double, low double, volume bigint, n_ticks bigint",
    merge_partial_bars,
)
LATE_TICKS = Table("late_ticks", SCHEMAS["ticks"])
DEDUP_STATE = Table("frontier", "tick_id bigint, received_at timestamp_ntz")
RANGES = Table(
    "ranges",
    "symbol string, column_name string, n_values bigint, n_missing bigint, "
    "min_value double, max_value double, mean double",
    upsert(["symbol", "column_name"]),
)


class LiveBars(Store):
    """Bars that can be queried from their first tick onward, plus a table of late ticks.

    Duplicates within a batch are removed with a regular shuffle. The only deduplication state kept
    between batches is the tick IDs received within `ALLOWED_LATENESS` of the latest arrival.
    """

    tables = (PARTIAL_BARS, LATE_TICKS, DEDUP_STATE)

    def bars(self) -> DataFrame:
        return finalize_bars(self.read(PARTIAL_BARS))

    def update(self, batch_df: DataFrame, write: WriteFn) -> None:
        is_late = expr(f"received_at > ts + INTERVAL {ALLOWED_LATENESS}")
        seen_ticks = self.read_last(DEDUP_STATE)
        arrivals = seen_ticks.unionByName(batch_df.select(seen_ticks.columns))
        if self.n_commits:
            batch_df = batch_df.filter(_is_within_watermark(seen_ticks)).join(
                seen_ticks, "tick_id", "left_anti"
            )
        run_concurrently(
            self.spark,
            lambda: write(
                PARTIAL_BARS,
                aggregate_partial_bars(batch_df.filter(~is_late).distinct()),
            ),
            lambda: write(LATE_TICKS, batch_df.filter(is_late).distinct()),
            lambda: write(
                DEDUP_STATE, arrivals.filter(_is_within_watermark(arrivals)).distinct()
            ),
        )


def _is_within_watermark(ticks: DataFrame) -> Column:
    """Check that `received_at` is at or after the watermark. Always true if `ticks` is empty.

    The watermark is the latest arrival time in `ticks` minus `ALLOWED_LATENESS`.
    """
    watermark = ticks.selectExpr(
        f"max(received_at) - INTERVAL {ALLOWED_LATENESS}"
    ).scalar()
    return coalesce(col("received_at") >= watermark, lit(True))


class RunningRanges(Store):
    """The latest running statistics for each symbol and price column."""

    tables = (RANGES,)

    def update(self, batch_df: DataFrame, write: WriteFn) -> None:
        write(RANGES, batch_df)


def follow_bar_files(spark: SparkSession, landing: str, output: str) -> FileLoads:
    """Ingest new CSV lines from `landing`. All lines of a file must arrive together."""
    store = FileLoads(spark, output)
    process_available_batches(FILE_FEED.stream(spark, landing), store)
    return store


def follow_ticks(
    spark: SparkSession, landing: str, output: str, batch_bytes: int = 0
) -> LiveBars:
    """Aggregate new ticks from `landing` into bars, in arrival order.

    Duplicates keep their original arrival time, so any tick behind the watermark is a duplicate.
    An invalid event time far in the future cannot make other ticks appear late. `batch_bytes`
    splits a backlog into micro-batches and requires its files to be written in arrival order.
    """
    store = LiveBars(spark, output)
    process_available_batches(
        filter_valid_ticks(TICK_FEED.stream(spark, landing, batch_bytes)), store
    )
    return store


def follow_lagged_rows(spark: SparkSession, landing: str, output: str) -> LaggedTable:
    """Update the lagged table with new bars, which may arrive out of order."""
    store = LaggedTable(spark, output)
    process_available_batches(PRICE_FEED.stream(spark, landing), store)
    return store


def follow_ranges(spark: SparkSession, landing: str, output: str) -> RunningRanges:
    """Update each symbol's running statistics with new bars, which may arrive out of order."""
    stats_df = (
        melt(PRICE_FEED.stream(spark, landing), PRICE_COLUMNS, keep=["symbol"])
        .groupBy("symbol", "pos")
        .agg(
            count("value").alias("n_values"),
            expr("count_if(value IS NULL) AS n_missing"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean"),
        )
        .withColumn("column_name", column_name_at(PRICE_COLUMNS))
    )
    store = RunningRanges(spark, output)
    process_available_batches(stats_df, store, stateful=True)
    return store


def stream_ingest_bar_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Ingest each CSV file of bars exactly once as it arrives, and return the load ledger."""
    return replay(spark, data_dir, [FILE_FEED], follow_bar_files, output, batches).read(
        LEDGER
    )


def stream_ticks_to_bars(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Build five-minute bars from a tick feed, quarantining ticks more than ten minutes late."""
    return replay(spark, data_dir, [TICK_FEED], follow_ticks, output, batches).bars()


def stream_lagged_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Incrementally update the lagged table from a bar feed, with no limit on lateness."""
    return replay(
        spark, data_dir, [PRICE_FEED], follow_lagged_rows, output, batches
    ).pairs()


def stream_running_ranges(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain each symbol's running price ranges and means over all received bars."""
    return replay(spark, data_dir, [PRICE_FEED], follow_ranges, output, batches).read(
        RANGES
    )
