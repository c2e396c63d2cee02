import math

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql.functions import lit

from barcast.columns import PRICE_LAGS
from barcast.functions import metrics
from barcast.operators import profiling, selection
from barcast.operators.correlation import select_correlated, target_correlation
from barcast.operators.moments import column_moments
from barcast.operators.reduction import FAN_IN, tree_reduce
from barcast.operators.summaries import exact_summary
from barcast.plans import exploration, exploration_sql, monitoring, screening
from barcast.plans.exploration_sql import LAG_SCREEN
from barcast.plans.monitoring_sql import FORECASTS_WITH_ACTUALS
from barcast.plans.shared_sql import MEASURE_PAIRS
from tests.support import (
    force_large_table_paths,
    assert_same_rows,
    to_pandas,
    run_sql,
    sql_to_pandas,
)


@pytest.fixture(scope="module")
def pairs(spark):
    closes = [10.0, 12.0, 11.0, 15.0, 15.0, 18.0, 17.0, 20.0]
    data = [
        (n, closes[n], closes[n - 1], 100 - closes[n - 1], 0.1) for n in range(1, 8)
    ]
    return spark.createDataFrame(data, ["seq", "close", "lag", "mirror", "flat"])


def assert_rank_is_close(values, estimate, probability):
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_regression_metrics_match_spark_ml(pairs):
    scores = pairs.agg(*metrics.regression_metrics("close", "lag")).first()
    assert tuple(scores) == pytest.approx(
        (7, 5.714286, 2.390457, 2, 0.351852), abs=1e-6
    )
    for name in ("mse", "rmse", "mae", "r2"):
        evaluator = RegressionEvaluator(
            labelCol="close", predictionCol="lag", metricName=name
        )
        assert scores[name] == pytest.approx(evaluator.evaluate(pairs))


def test_pearson_and_r2_are_null_for_constant_column(pairs):
    scores = pairs.agg(
        metrics.pearson("close", "flat"), metrics.r2("flat", "close")
    ).first()
    assert tuple(scores) == (None, None)


def test_select_correlated_uses_signed_correlation_by_default(pairs):
    candidates = ["lag", "mirror", "flat"]
    assert select_correlated(pairs, "close", candidates).columns == [
        "seq",
        "close",
        "lag",
    ]
    assert (
        "mirror" in select_correlated(pairs, "close", candidates, absolute=True).columns
    )
    assert select_correlated(pairs, "close", candidates, threshold=0.9).columns == [
        "seq",
        "close",
    ]


def test_correlation_skips_non_finite_values_per_column(spark):
    data = [
        (1.0, 1.0, math.nan),
        (2.0, math.inf, 5.0),
        (3.0, 3.0, 4.0),
        (None, 9.0, 9.0),
    ]
    df = spark.createDataFrame(data, ["y", "a", "b"])
    actual = to_pandas(target_correlation(df, "y", ["a", "b"]), "pos")
    assert list(actual.n_rows) == [2, 2]
    assert list(actual.r) == pytest.approx([1, -1])


def test_quartiles_are_interpolated(spark):
    df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (4, "c"), (8, "d")], "x long, text string"
    )
    (summary,) = profiling.describe(df).collect()
    assert (summary.column_name, summary.q25, summary.q50, summary.q75) == (
        "x",
        1.75,
        3,
        5,
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_bracketed_quantiles_are_exact(spark, by):
    columns = {
        "smooth": "sin(id) * 1e6",
        "tied": "double(if(id % 3 = 0, 40, id % 101))",
        "two_values": "double(id % 2)",
        "sparse": "if(id % 9973 < 3, sqrt(id), double('nan'))",
        "absent": "double(NULL)",
    }
    df = spark.range(60_002).selectExpr(
        "if(id % 50 = 0, id % 7, NULL) AS key",
        *(f"{sql} AS {name}" for name, sql in columns.items()),
    )
    probabilities = [0, 0.25, 0.251, 0.5, 0.75, 1]
    with force_large_table_paths(spark, 1000):
        summaries = exact_summary(df, list(columns), probabilities, by).collect()
    rows = to_pandas(df.fillna(-1, "key"))
    assert len(summaries) == len(columns) * (8 if by else 1)
    for row in summaries:
        group = rows[rows.key == (-1 if row.key is None else row.key)] if by else rows
        values = group.iloc[:, row.pos].dropna()
        assert row.n_values == len(values)
        if len(values):
            assert row.quantiles == pytest.approx(
                np.quantile(values, probabilities), rel=1e-9
            )


def test_moments_are_numerically_stable_with_large_offset(spark):
    df = spark.range(0, 5000, 1, 11).selectExpr(
        "1e9 + sin(id) AS a", "sin(id) + cos(id) AS b"
    )
    expected = np.corrcoef(to_pandas(df).to_numpy().T)[0, 1]
    assert column_moments(df, ["a", "b"]).correlation(0, 1) == pytest.approx(
        expected, abs=1e-6
    )


def test_tree_reduce_merges_more_partitions_than_fan_in(spark):
    n_tasks = FAN_IN + 6
    df = spark.range(0, 700, 1, n_tasks)
    total = tree_reduce(
        df, lambda batch: batch["id"].to_pylist(), lambda a, b: a + b, n_tasks
    )
    assert total == sum(range(700))


def test_head_tail_and_shape(pairs):
    assert [row.seq for row in selection.head(pairs, ["seq"], 2).collect()] == [1, 2]
    assert [row.seq for row in selection.tail(pairs, ["seq"], 2).collect()] == [6, 7]
    assert tuple(profiling.table_shape(pairs).first()) == (7, 5)


def test_report_sections_match_reference_sql(spark, awkward_dir, tmp_path):
    with force_large_table_paths(spark):
        exploration.explore_bars_report(spark, awkward_dir, str(tmp_path))
    preview_sql = "(SELECT *, '{}' AS side FROM bars ORDER BY bar_id {} LIMIT 5)"
    sections = {
        "preview": f"{preview_sql.format('head', 'ASC')} UNION ALL {preview_sql.format('tail', 'DESC')}",
        "shape": "SELECT count(*) AS n_rows, 31 AS n_columns FROM bars",
        "profile": exploration_sql.COLUMN_PROFILE,
        "statistics": exploration_sql.COLUMN_STATISTICS,
        "charts": exploration_sql.CHART_BUCKETS,
        "correlations": LAG_SCREEN,
        "selected_features": f"SELECT pos, feature FROM ({LAG_SCREEN}) WHERE selected",
    }
    assert {path.name for path in tmp_path.iterdir()} == set(sections)
    for name, sql in sections.items():
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{name}"), run_sql(awkward_dir, sql)
        )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approx_quartiles_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    bars = sql_to_pandas(data_dir, "SELECT * FROM bars")
    summaries = exploration.approx_describe(spark, data_dir).collect()
    assert len(summaries) == 26
    for row in summaries:
        values = bars[row.column_name][np.isfinite(bars[row.column_name])]
        expected = (len(values), values.mean(), values.min(), values.max())
        assert (row.n_values, row.mean, row.min_value, row.max_value) == pytest.approx(
            expected
        )
        for name, probability in profiling.QUARTILES.items():
            assert_rank_is_close(values, row[name], probability)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approx_error_quantiles_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    errors = (
        sql_to_pandas(data_dir, f"SELECT * FROM {FORECASTS_WITH_ACTUALS}")
        .groupby("model_name")
        .abs_error
    )
    estimates = monitoring.approx_error_quantiles(spark, data_dir).collect()
    assert len(estimates) == errors.ngroups
    for row in estimates:
        values = errors.get_group(row.model_name)
        assert (row.n_rows, row.max_error) == (len(values), values.max())
        for name, probability in monitoring.ERROR_QUANTILES.items():
            assert_rank_is_close(values, row[name], probability)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_sampled_lag_correlations_approximate_full_dataset(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    full = sql_to_pandas(data_dir, f"{LAG_SCREEN} ORDER BY feature")
    sampled = to_pandas(screening.sampled_lag_screen(spark, data_dir), "feature")
    assert sampled.n_rows.equals(full.n_rows)
    assert (
        abs(sampled.n_sampled - full.n_rows / 10) <= 1.5 * np.sqrt(full.n_rows) + 3
    ).all()
    assert (abs(sampled.r - full.r) <= 5 / np.sqrt(sampled.n_sampled)).all()
    assert sampled.selected.equals(sampled.r > 0.7)


def test_feature_selection_keeps_only_price_lags(spark, small_dir):
    selected_df = screening.keep_screened_lags(spark, small_dir)
    columns = ", ".join(["symbol", "date", "close", *PRICE_LAGS])
    assert_same_rows(
        selected_df, run_sql(small_dir, f"SELECT {columns} FROM {MEASURE_PAIRS}")
    )


def test_drop_incomplete_removes_null_and_nan_but_keeps_infinity(spark):
    base_df = spark.createDataFrame(
        [(1.0,), (None,), (math.nan,), (math.inf,)], "x double"
    )
    df = base_df.withColumn("y", lit(None).cast("double"))
    assert list(to_pandas(selection.drop_incomplete(df, ["x"]), "x").x) == [
        1.0,
        math.inf,
    ]
    assert selection.drop_incomplete(df).isEmpty()
