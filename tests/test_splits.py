import math

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from barcast.columns import PRICE_LAGS
from barcast.operators import splits
from barcast.plans import preparation, splitting
from barcast.plans.lagging_sql import LAGGED_TABLE
from barcast.plans.splitting_sql import SERIES_SPLIT
from barcast.sources.scalers import load_scaler
from barcast.sources.splits import read_split
from tests.support import (
    force_large_table_paths,
    assert_same_rows,
    to_pandas,
    get_executed_plan,
    read_rows,
    sql_to_pandas,
)


def sizes(df):
    return tuple(splits.count_splits(df).values())


@pytest.mark.parametrize(
    ("n", "two_way", "three_way", "with_holdout"),
    [
        (0, (0, 0, 0), (0, 0, 0), (0, 0, 0)),
        (1, (0, 0, 1), (0, 0, 1), (0, 0, 1)),
        (7, (5, 0, 2), (4, 1, 2), (4, 1, 2)),
        (11, (8, 0, 3), (6, 2, 3), (7, 1, 3)),
        (100, (80, 0, 20), (60, 20, 20), (72, 8, 20)),
        (982, (785, 0, 197), (589, 196, 197), (706, 79, 197)),
    ],
)
def test_split_sizes_are_exact(spark, n, two_way, three_way, with_holdout):
    df = spark.range(n)
    assert sizes(splits.ordered_split(df, ["id"])) == two_way
    assert sizes(splits.ordered_three_way_split(df, ["id"])) == three_way
    assert sizes(splits.random_split(df, ["id"])) == three_way
    assert sizes(splits.validation_holdout(df, ["id"], train=0.8)) == with_holdout


def test_ungrouped_split_avoids_shuffle(spark):
    split_df = splits.random_split(spark.range(5000), ["id"])
    assert "Exchange" not in get_executed_plan(split_df)


def test_random_split_depends_on_seed_not_row_order(spark):
    df = spark.range(3000)
    original = splits.random_split(df, ["id"])
    with force_large_table_paths(spark):
        assert_same_rows(original, splits.random_split(df.orderBy(desc("id")), ["id"]))
    reseeded = to_pandas(splits.random_split(df, ["id"], seed=1), "id")
    assert 0.35 < (to_pandas(original, "id").split == reseeded.split).mean() < 0.53
    assert np.allclose(reseeded.groupby("split").id.mean(), 1500, atol=150)


def test_groups_are_split_independently(spark):
    df = spark.range(111).withColumn("key", col("id") < 11)
    split_df = splits.random_split(df, ["id"], by=["key"])
    assert sizes(split_df.where("key")) == (6, 2, 3)
    assert sizes(split_df.where("NOT key")) == (60, 20, 20)


def test_split_rejects_fraction_above_one(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.ordered_split(spark.range(3), ["id"], train=80)


def test_per_series_random_split_has_exact_sizes(spark, awkward_dir):
    with force_large_table_paths(spark):
        segmented_df = splitting.random_split_each_series(spark, awkward_dir)
    assert_same_rows(
        segmented_df, splitting.random_split_each_series(spark, awkward_dir)
    )
    random_pdf = to_pandas(segmented_df, "symbol", "date")
    ordered_pdf = sql_to_pandas(awkward_dir, SERIES_SPLIT)
    group_cols = ["symbol", "n_rows", "split"]
    assert (
        random_pdf.groupby(group_cols)
        .size()
        .equals(ordered_pdf.groupby(group_cols).size())
    )
    is_training = (random_pdf[random_pdf.symbol == "HOT"].split == "train").to_numpy()
    assert abs(np.corrcoef(is_training, np.arange(len(is_training)))[0, 1]) < 0.15


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approx_time_split_has_non_overlapping_time_ranges(spark, request, tables):
    pdf = to_pandas(splitting.approx_time_split(spark, request.getfixturevalue(tables)))
    train, val, test = (pdf.date[pdf.split == split] for split in splits.SPLITS)
    assert train.max() < val.min() <= val.max() < test.min()
    tolerance = 0.002 * len(pdf) + pdf.date.value_counts().max() + 1
    assert abs(len(train) - 0.6 * len(pdf)) <= tolerance
    assert abs(len(test) - 0.2 * len(pdf)) <= tolerance


def test_hash_split_assignment_is_stable_as_table_grows(spark, medium_dir, make_dir):
    full_df = splitting.approx_random_split(spark, medium_dir)
    subset_dir = make_dir(bars=read_rows(medium_dir, "bars")[::3])
    subset_df = splitting.approx_random_split(spark, subset_dir)
    assert subset_df.subtract(full_df).isEmpty()
    pdf = to_pandas(full_df)
    for _, group in [
        ("all", pdf),
        *pdf.groupby("symbol"),
        *pdf.groupby(pdf.date.dt.month),
    ]:
        for split, probability in zip(splits.SPLITS, (0.6, 0.2, 0.2), strict=True):
            tolerance = 5 * math.sqrt(len(group) * probability * (1 - probability)) + 3
            assert (
                abs((group.split == split).sum() - probability * len(group))
                <= tolerance
            )


def test_training_splits_are_scaled_saved_and_overwritten(
    spark, awkward_dir, small_dir, tmp_path
):
    preparation.build_training_splits(spark, small_dir, str(tmp_path))
    stored_df = preparation.build_training_splits(spark, awkward_dir, str(tmp_path))
    pdf = to_pandas(stored_df, "symbol", "date")
    pairs = sql_to_pandas(awkward_dir, f"{LAGGED_TABLE} ORDER BY symbol, date").iloc[
        :, 2:
    ]
    assert np.allclose(
        pdf.iloc[:, 3:], (pairs - pairs.min()) / (pairs.max() - pairs.min())
    )
    n_holdout = math.ceil(2 * len(pairs) / 5)
    assert sizes(stored_df) == (
        len(pairs) - n_holdout,
        n_holdout // 2,
        math.ceil(n_holdout / 2),
    )

    assert_same_rows(
        read_split(spark, f"{tmp_path}/splits", "val"), stored_df.where("split = 'val'")
    )
    (target_range,) = load_scaler(spark, f"{tmp_path}/target_scaler")
    assert target_range[1:] == ("close", pairs.close.min(), pairs.close.max())
    feature_scaler = load_scaler(spark, f"{tmp_path}/feature_scaler")
    assert tuple(column_range.feature for column_range in feature_scaler) == PRICE_LAGS
