import math

import pytest

from barcast.operators import vectors
from barcast.operators.scaling import fit_minmax, minmax_inverse, minmax_scale
from barcast.plans import preparation
from barcast.sources.scalers import load_scaler, save_scaler
from tests.support import to_pandas


@pytest.fixture(scope="module")
def rows(spark):
    data = [(1, 10.0, 0.0), (2, 12.0, 0.0), (3, 20.0, 0.0)]
    return spark.createDataFrame(data, "seq int, close double, flat double")


def test_constant_column_scales_to_zero_or_configured_value(rows):
    scaler = fit_minmax(rows, ["close", "flat"])
    scaled = to_pandas(minmax_scale(rows, scaler), "seq")
    assert (list(scaled.scaled_close), list(scaled.scaled_flat)) == (
        [0, 0.2, 1],
        [0, 0, 0],
    )
    assert set(to_pandas(minmax_scale(rows, scaler, constant=0.5)).scaled_flat) == {0.5}


def test_out_of_range_values_round_trip_without_clipping(rows):
    scaler = fit_minmax(rows.where("seq < 3"), ["close"])
    scaled = minmax_scale(rows, scaler)
    assert list(to_pandas(scaled, "seq").scaled_close) == [0, 1, 5]
    restored = to_pandas(minmax_inverse(scaled, scaler, {"scaled_close": "close"}))
    assert restored.scaled_close.equals(restored.close)


def test_scaler_ignores_non_finite_values_and_round_trips_through_storage(
    spark, tmp_path
):
    data = [(0.1 + 0.2, None), (math.inf, math.nan), (math.nan, None), (-1e-300, None)]
    scaler = fit_minmax(
        spark.createDataFrame(data, "z double, `a.b` double"), ["z", "a.b"]
    )
    assert scaler == ((0, "z", -1e-300, 0.1 + 0.2), (1, "a.b", None, None))
    save_scaler(spark, scaler, str(tmp_path))
    assert load_scaler(spark, str(tmp_path)) == scaler


def test_vectors_preserve_zeros_and_column_order(rows):
    assembled = vectors.assemble_vector(rows, ["flat", "close"], "vector")
    unpacked = to_pandas(
        vectors.unpack_vector(assembled, "vector", ["x1", "x2"]).drop("vector"), "seq"
    )
    assert (list(unpacked.x1), list(unpacked.x2)) == ([0, 0, 0], [10, 12, 20])
    assert vectors.feature_dimension(assembled, "vector").first().n_features == 2


def test_price_order_job_writes_csv_vectors_and_summary(spark, small_dir, tmp_path):
    pdf = to_pandas(
        preparation.prepare_features_price_order(spark, small_dir, str(tmp_path))
    )
    n_train = 4 * len(pdf) // 5
    summary = spark.read.parquet(f"{tmp_path}/summary").first()
    assert tuple(summary) == (n_train, len(pdf) - n_train, 24)
    assert spark.read.csv(f"{tmp_path}/pairs", header=True).count() == len(pdf)
    stored_row = spark.read.parquet(f"{tmp_path}/splits").first()
    assert (stored_row.scaled_features.size, stored_row.scaled_features[0]) == (
        24,
        stored_row.target_close,
    )
