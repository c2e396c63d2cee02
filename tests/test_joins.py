import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from barcast.operators.joins import SALT_COL, join_lookup, salt_hot_keys
from barcast.operators.matching import match_first_bar_within
from tests.support import (
    START,
    force_large_table_paths,
    assert_same_rows,
    minutes_after_start,
    get_executed_plan,
)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(9000).selectExpr(
        "id", "nullif(if(id % 3 = 2, id % 500, id % 3), 1) AS key"
    )


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.range(250).selectExpr("nullif(id, 1) AS key", "-id AS found")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_broadcasts_only_small_tables(spark, rows, lookup, how):
    expected = rows.join(
        lookup.toDF("other", "found"), expr("key <=> other"), how
    ).drop("other")
    broadcast_df = join_lookup(rows, lookup, ["key"], "id", how)
    with force_large_table_paths(spark):
        salted_df = join_lookup(rows, lookup, ["key"], "id", how)
    assert "SortMergeJoin" not in get_executed_plan(broadcast_df)
    assert "SortMergeJoin" in get_executed_plan(salted_df)
    assert_same_rows(broadcast_df, expected)
    assert_same_rows(salted_df, expected)


def test_salting_limits_skew_from_hot_and_null_keys(spark, rows, lookup):
    with force_large_table_paths(spark, 100):
        salted_df, _ = salt_hot_keys(rows, lookup, "key", "id")
    assert (
        salted_df.groupBy("key", SALT_COL).count().agg(F.max("count")).first()[0] < 200
    )


def test_matches_first_bar_within_time_window_on_large_tables(spark):
    rng = random.Random(3)
    arrival_times = {bar_id: rng.randrange(0, 2000, 10) for bar_id in range(60)}
    issue_times = {
        forecast_id: rng.randrange(-100, 2100, 10) for forecast_id in range(900)
    }
    bars = spark.createDataFrame(
        [
            (bar_id, "S", START, 1.0, minutes_after_start(minute))
            for bar_id, minute in arrival_times.items()
        ],
        "bar_id long, symbol string, date timestamp_ntz, close double, received_at timestamp_ntz",
    )
    forecasts = spark.createDataFrame(
        [
            (forecast_id, "S", START, minutes_after_start(minute))
            for forecast_id, minute in issue_times.items()
        ],
        "forecast_id long, symbol string, date timestamp_ntz, issued_at timestamp_ntz",
    )
    with force_large_table_paths(spark, 8):
        matches = match_first_bar_within(forecasts, bars, 3600).select(
            "forecast_id", "bar.bar_id"
        )
    assert dict(matches.collect()) == {
        forecast_id: min(
            (
                b
                for b, received in arrival_times.items()
                if 0 <= received - issued <= 60
            ),
            default=None,
        )
        for forecast_id, issued in issue_times.items()
    }
