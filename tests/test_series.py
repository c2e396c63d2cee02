"""Tests that segmenting a series changes only its partitioning, never the results."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lit, row_number

from barcast.operators.lags import lag_by_value, lag_columns, build_supervised_pairs
from barcast.operators.recurrence import RecurrenceStep, solve_recurrences
from barcast.operators.segments import OVERLAP_COL, plan_segments
from barcast.operators.series import Series
from tests.support import (
    force_large_table_paths,
    assert_same_rows,
    to_pandas,
    get_executed_plan,
    settings,
)


def reference_window():
    return Window.partitionBy("key").orderBy("rank", "id")


@pytest.fixture(scope="module")
def rows(spark):
    """Return rows skewed toward a null key, with ties, nulls and non-finite values in the sort column."""
    rng = random.Random(1)
    ranks = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        *[1.5] * 6,
        *map(float, range(9)),
    ]
    keys = [None] * 12 + ["long"] * 7 + ["short"]
    values = [None, *range(-9, 10)]
    data = [
        (rng.choice(keys), rng.choice(ranks), n, rng.choice(values))
        for n in range(2000)
    ]
    return spark.createDataFrame(
        data, "key string, rank double, id long, value long"
    ).cache()


@pytest.fixture(scope="module")
def prices(spark):
    closes = [10.0, 12.0, 11.0, 15.0, 15.0, 18.0, 17.0, 20.0]
    data = [
        (n, close, None if n < 3 else close - 1)
        for n, close in enumerate(closes, start=1)
    ]
    return spark.createDataFrame(data, "seq int, close double, average double")


@pytest.mark.parametrize(
    ("segment_rows", "n"), [(3, 1), (50, 1), (50, 40), (20, 150), (400, 1)]
)
def test_lags_match_reference_window(spark, rows, segment_rows, n):
    with force_large_table_paths(spark, segment_rows):
        lagged = lag_columns(rows, ["value"], ["rank", "id"], ["key"], n)
    assert_same_rows(
        lagged, rows.withColumn("lag_value", lag("value", n).over(reference_window()))
    )


def test_row_numbers_and_running_aggregates_match_reference_window(spark, rows):
    with force_large_table_paths(spark):
        series = Series(rows, ["rank", "id"], ["key"])
    assert len(series.segments.cuts) > 20
    numbering_cols = {
        "row_no": row_number().over(reference_window()).cast("bigint"),
        "n_rows": count("*").over(Window.partitionBy("key")),
    }
    assert_same_rows(series.numbered(), rows.withColumns(numbering_cols))
    preceding_window = reference_window().rowsBetween(Window.unboundedPreceding, -1)
    for running_agg, expected_col in [
        (series.running_sum, F.sum("value").over(reference_window())),
        (series.running_min, F.min("value").over(reference_window())),
        (series.earlier_max, F.max("value").over(preceding_window)),
    ]:
        assert_same_rows(
            running_agg("result", col("value")), rows.withColumn("result", expected_col)
        )


@pytest.mark.parametrize("seed", range(5))
def test_lags_with_deduplication_and_filter_match_reference_window(spark, seed):
    rng = random.Random(seed)
    segment_rows, n = [(5, 1), (40, 1), (40, 7), (900, 1), (900, 3)][seed % 5]
    df = spark.range(12_000).selectExpr(
        "id",
        f"least(pmod(hash(id, {seed}), 12), {rng.randint(0, 6)}) AS key",
        f"greatest(pmod(hash({seed}, id), {rng.choice([300, 9000])}), {rng.randint(0, 99)}) AS t",
    )
    predicate = rng.choice([None, expr("id % 5 > 0"), expr("t % 200 < 20")])
    with force_large_table_paths(spark, segment_rows):
        lagged = lag_columns(
            df, ["id"], ["t"], ["key"], n, version="id", keep=predicate
        )
    deduplicated_df = (
        df.groupBy("key", "t").agg(F.max("id").alias("id")).select(*df.columns)
    )
    filtered_df = (
        deduplicated_df if predicate is None else deduplicated_df.where(predicate)
    )
    expected_lag = lag("id", n).over(Window.partitionBy("key").orderBy("t"))
    assert_same_rows(lagged, filtered_df.withColumn("lag_id", expected_lag))


def test_lag_spans_large_gap_of_filtered_rows(spark):
    df = spark.range(3000)
    predicate = expr("id < 200 OR id > 2800")
    with force_large_table_paths(spark):
        series = Series(df, ["id"], version="id", keep=predicate, lookback=1)
    lagged = series.with_columns({"earlier": lag("id").over(series.window)})
    expected = df.where(predicate).withColumn(
        "earlier", lag("id").over(Window.orderBy("id"))
    )
    assert_same_rows(lagged, expected)


def test_non_decaying_recurrence_carries_state_across_segments_and_batches(spark, rows):
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    with force_large_table_paths(spark), settings(spark, small_batch_conf):
        series = Series(rows, ["rank", "id"], ["key"], lookback=1)
        total = {"total": RecurrenceStep(lit(1.0), expr("double(coalesce(value, 0))"))}
        nested_total = {"nested": RecurrenceStep(lit(1.0), col("total"))}
        actual = series.finish(
            solve_recurrences(series, series.rows, total, nested_total)
        )
        expected = rows.withColumn(
            "total", F.sum(total["total"].inflow).over(reference_window())
        )
        assert_same_rows(
            actual,
            expected.withColumn("nested", F.sum("total").over(reference_window())),
        )


@pytest.mark.parametrize(
    "time",
    ["id", "if(id % 3 = 0, id / 1e9, id)", "if(id % 3 = 0, 7, id)"],
    ids=["evenly spread", "a third in one second", "a third are copies"],
)
def test_hot_key_partitions_stay_below_twice_the_segment_size(spark, time):
    key_expr = "if(id % 3 = 1, id % 99, -1) AS key"
    df = spark.range(90_000).selectExpr("id", key_expr, f"{time} AS t")
    with force_large_table_paths(spark, 2000):
        series = Series(df, ["t"], ["key"], version="id", lookback=1)
    assert (
        series.rows.groupBy(*series.piece).count().agg(F.max("count")).first()[0] < 4000
    )
    assert series.rows.where(OVERLAP_COL).count() < 1800
    assert series.segments.crowded == ("7" in time)


def test_short_series_are_not_segmented(spark):
    df = spark.range(50_000).withColumn("key", col("id") % 100)
    with force_large_table_paths(spark, 2000):
        assert plan_segments(df, ["id"], ["key"]).cuts == ()


def test_deduplication_and_lag_share_one_shuffle_and_sort(spark):
    df = spark.range(20_000).selectExpr("id", "id % 2 AS key", "id div 3 AS t")
    with force_large_table_paths(spark, 1000):
        plan = get_executed_plan(lag_columns(df, ["id"], ["t"], ["key"], version="id"))
    assert plan.count("Exchange") == 1
    assert plan.count("- Sort ") == 1


def test_lag_by_value_returns_previous_value_in_sort_order(prices):
    lagged = lag_by_value(prices, ["close"], "close", ["seq"]).orderBy("seq").collect()
    assert [row.lag_close for row in lagged] == [None, 11, 10, 12, 15, 17, 15, 18]


def test_supervised_pairs_drop_rows_with_null_lagged_features(prices):
    pairs = to_pandas(
        build_supervised_pairs(prices, "close", ["close", "average"], ["seq"]), "seq"
    )
    assert list(pairs.columns) == ["seq", "close", "lag_close", "lag_average"]
    assert list(pairs.seq) == [4, 5, 6, 7, 8]
    assert build_supervised_pairs(prices, "close", ["close"], ["seq"]).count() == 7


def test_lag_rejects_negative_offset(prices):
    with pytest.raises(ValueError, match="at least one row"):
        lag_columns(prices, ["close"], ["seq"], n=-1)
