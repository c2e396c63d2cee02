"""Batch inference and evaluation for saved models."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_set, count, explode, expr, lit
from pyspark.sql.types import DoubleType, StructField, StructType

from barcast import config
from barcast.functions import metrics
from barcast.functions.numeric import (
    all_finite,
    double_array,
    is_finite_array,
    range_width,
)
from barcast.ml.catalog import DEFAULT_MODEL_NAME, Catalog, Forecaster
from barcast.operators.joins import SALT_COL, join_lookup, salt_hot_keys
from barcast.operators.reduction import as_matrix
from barcast.operators.splits import SPLITS
from barcast.runtime import ship_package
from barcast.sources.workspace import materialize


def predict(
    df: DataFrame, model: Forecaster, output_col: str = "predicted"
) -> DataFrame:
    """Add a model's forecast in original units, computed from its unscaled feature columns.

    The forecast is null if any input is non-finite. The model is broadcast; its size depends on
    its architecture and does not grow with the data.
    """
    model.places_in(df.columns)
    ship_package(df.sparkSession)
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    @arrow_udf(DoubleType())
    def forecast(features: pa.Array) -> pa.Array:
        return pa.array(
            _predict_arrays(
                broadcast_model.value, features, broadcast_model.value.features
            ),
            from_pandas=True,
        )

    return df.withColumn(output_col, forecast(double_array(model.features)))


def predict_by_name(
    df: DataFrame,
    catalog: Catalog,
    salt_by: str,
    output_col: str = "prediction",
    feature_names: Sequence[str] | None = None,
) -> DataFrame:
    """Replace each row's `features` array with the prediction of the model named in `model_name`.

    With `feature_names`, the array holds those unscaled columns and the prediction is in original
    units; otherwise both are in the model's scaled units. The prediction is null if the model is
    missing, or if the array has the wrong length or a non-finite element.

    A small catalog is broadcast. A large one is cogrouped with the input, and hot model names are
    salted using the `salt_by` column to distribute their rows across tasks.
    """
    ship_package(df.sparkSession)
    passthrough_fields = [field for field in df.schema if field.name != "features"]
    schema = StructType([*passthrough_fields, StructField(output_col, DoubleType())])

    def add_predictions[T: (pa.Table, pa.RecordBatch)](
        batch: T, models: Mapping[str, Forecaster]
    ) -> T:
        outputs = np.full(len(batch), np.nan)
        for name in models.keys() & set(pc.unique(batch["model_name"]).to_pylist()):
            indices = pc.indices_nonzero(pc.equal(batch["model_name"], name)).to_numpy()
            outputs[indices] = _predict_arrays(
                models[name], batch["features"].take(indices), feature_names
            )
        column = pa.array(outputs, from_pandas=True)
        return batch.select(schema.names[:-1]).append_column(output_col, column)

    if catalog.fits_broadcast:
        broadcast_models = df.sparkSession.sparkContext.broadcast(catalog.load())

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (add_predictions(batch, broadcast_models.value) for batch in batches)

        return df.mapInArrow(score_batches, schema)

    def score_group(key: tuple, batch: pa.Table, parts: pa.Table) -> pa.Table:
        can_score = len(batch) and parts["layer"].null_count < len(parts)
        return add_predictions(
            batch, {key[0].as_py(): Forecaster.from_parts(parts)} if can_score else {}
        )

    df, parts = salt_hot_keys(df, catalog.parts, "model_name", salt_by)
    groups = df.groupBy("model_name", SALT_COL).cogroup(
        parts.groupBy("model_name", SALT_COL)
    )
    return groups.applyInArrow(score_group, schema)


def _predict_arrays(
    model: Forecaster, features: pa.Array, names: Sequence[str] | None
) -> np.ndarray:
    """Return a prediction per array, or NaN if it has the wrong length or non-finite values."""
    n_features = model.network.widths[0] if names is None else len(names)
    valid_indices = pc.indices_nonzero(
        pc.equal(pc.list_value_length(features), n_features)
    ).to_numpy()
    values = as_matrix(features.take(valid_indices), n_features)
    is_finite = np.isfinite(values).all(axis=1)
    outputs = np.full(len(features), np.nan)
    if names is None:
        outputs[valid_indices[is_finite]] = model.network.predict(values[is_finite])
    else:
        outputs[valid_indices[is_finite]] = model.forecast(values[is_finite], names)
    return outputs


def predict_with_all_models(
    df: DataFrame, catalog: Catalog, salt_by: str, feature_names: Sequence[str]
) -> DataFrame:
    """Score every row with every model, adding `model_name` and `predicted`."""
    model_names = catalog.layers.select(collect_set("model_name")).scalar()
    exploded_df = df.withColumn("_names", model_names).withColumn(
        "model_name", explode("_names")
    )
    return predict_by_name(
        exploded_df.drop("_names"), catalog, salt_by, "predicted", feature_names
    )


def score_splits(df: DataFrame, catalog: Catalog, salt_by: str = "row_id") -> DataFrame:
    """Compute `regression_metrics` for each model and split, in scaled units.

    Rows that have no finite label or cannot be scored by their model are excluded.
    """
    labelled_df = df.where(col("split").isin(*SPLITS) & all_finite("label"))
    input_df = labelled_df.select(salt_by, "model_name", "split", "label", "features")
    return (
        predict_by_name(input_df, catalog, salt_by)
        .where("prediction IS NOT NULL")
        .groupBy("model_name", "split")
        .agg(*metrics.regression_metrics("label", "prediction"))
    )


def evaluate_holdout(
    df: DataFrame, catalog: Catalog, salt_by: str = "row_id"
) -> DataFrame:
    """Compute each model's `n_rows`, `rmse` and `r2` on its scaled test rows, in original units.

    Inverse scaling multiplies all of a model's errors by the width of its target range and leaves
    R-squared unchanged, so it is applied to the aggregated metrics rather than to every row.
    """
    if "model_name" not in df.columns:
        df = df.withColumn("model_name", lit(DEFAULT_MODEL_NAME))
    scores = score_splits(df.where("split = 'test'"), catalog, salt_by)
    target_range = range_width(col("min_value"), col("max_value"))
    return scores.join(catalog.ranges.where("pos = 0"), "model_name").select(
        "model_name", "n_rows", (col("rmse") * target_range).alias("rmse"), "r2"
    )


def compute_ablation_errors(
    df: DataFrame, catalog: Catalog, n_features: int
) -> DataFrame:
    """Compute each model's `n_rows` and `rmse` with the feature at `pos` replaced by its mean.

    `pos` 0 is the baseline, with no features replaced.
    """
    valid_df = df.where(all_finite("label") & is_finite_array("features", n_features))
    means_sql = ", ".join(f"avg(features[{index}])" for index in range(n_features))
    means_df = valid_df.groupBy("model_name").agg(expr(f"array({means_sql}) AS means"))
    ablated_sql = ", ".join(
        f"if(pos = {i + 1}, means[{i}], features[{i}])" for i in range(n_features)
    )

    # Repartition explicitly: each row needs many forward passes, so its size understates its cost.
    repartitioned_df = valid_df.repartition(
        config.get_shuffle_partitions(df.sparkSession), "row_id"
    )
    ablated_df = (
        join_lookup(repartitioned_df, materialize(means_df), ["model_name"], "row_id")
        .selectExpr("*", f"explode(sequence(0, {n_features})) AS pos")
        .selectExpr(
            "row_id", "model_name", "pos", "label", f"array({ablated_sql}) AS features"
        )
    )
    return (
        predict_by_name(ablated_df, catalog, "row_id")
        .where("prediction IS NOT NULL")
        .groupBy("model_name", "pos")
        .agg(
            count("*").alias("n_rows"),
            metrics.rmse("label", "prediction").alias("rmse"),
        )
    )


def compare_to_naive_forecast(
    forecasts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute RMSE and R-squared for `predicted` and for the naive `lag_close` baseline."""
    return forecasts.groupBy(*by).agg(
        count("*").alias("n_rows"),
        metrics.rmse("close", "predicted").alias("rmse"),
        metrics.r2("close", "predicted").alias("r2"),
        metrics.rmse("close", "lag_close").alias("baseline_rmse"),
        metrics.r2("close", "lag_close").alias("baseline_r2"),
    )
