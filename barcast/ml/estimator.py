"""A Spark ML pipeline stage that combines min-max scaling with the dense network."""

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol, HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from barcast.columns import BAR_KEY, PRICE_LAGS, TARGET, scaled_column_names
from barcast.ml.catalog import Forecaster, load_model, save_model
from barcast.ml.epochs import DEFAULT_SETTINGS, WIDE_SETTINGS, TrainingSettings
from barcast.ml.scoring import predict
from barcast.ml.training import train_mlp, training_history
from barcast.operators.scaling import fit_minmax, minmax_scale


def _param(name: str, doc: str, converter) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class DenseRegressor(
    Estimator,
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    HasSeed,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Min-max scales finite, unscaled columns and fits a dense network across the executors.

    The input needs a `split` column that marks training rows `train` and validation rows `val`.
    """

    keyCols = _param(
        "keyCols", "columns that identify a row", TypeConverters.toListString
    )
    hidden = _param(
        "hidden", "widths of the hidden ReLU layers", TypeConverters.toListInt
    )
    epochs = _param(
        "epochs", "passes over the rows; 0 for two per input", TypeConverters.toInt
    )
    batchSize = _param("batchSize", "rows per Adam step", TypeConverters.toInt)
    stepSize = _param("stepSize", "Adam's learning rate", TypeConverters.toFloat)
    workers = _param("workers", "shards that learn side by side", TypeConverters.toInt)
    shardRows = _param("shardRows", "the most rows of a shard", TypeConverters.toInt)
    keepBest = _param(
        "keepBest", "keep the best epoch, not the last", TypeConverters.toBoolean
    )
    scaleOnAll = _param(
        "scaleOnAll", "fit the ranges on every split", TypeConverters.toBoolean
    )

    def __init__(self, settings: TrainingSettings = DEFAULT_SETTINGS, **params):
        super().__init__()
        self._setDefault(
            inputCols=list(PRICE_LAGS),
            labelCol=TARGET,
            predictionCol="predicted",
            keyCols=list(BAR_KEY),
            keepBest=True,
            scaleOnAll=False,
            hidden=list(settings.hidden),
            epochs=settings.epochs or 0,
            batchSize=settings.batch_size,
            stepSize=settings.learning_rate,
            seed=settings.seed,
            workers=settings.workers,
            shardRows=settings.shard_rows,
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "DenseRegressorModel":
        get_param = self.getOrDefault
        settings = TrainingSettings(
            hidden=tuple(get_param("hidden")),
            epochs=get_param("epochs"),
            batch_size=get_param("batchSize"),
            learning_rate=get_param("stepSize"),
            seed=get_param("seed"),
            workers=get_param("workers"),
            shard_rows=get_param("shardRows"),
        )
        columns = [self.getLabelCol(), *self.getInputCols()]
        scaler_fit_df = (
            dataset if get_param("scaleOnAll") else dataset.filter("split = 'train'")
        )
        scaler = fit_minmax(scaler_fit_df, columns)
        label, *features = scaled_column_names(columns)
        scaled_df = minmax_scale(dataset, scaler)
        run = train_mlp(
            scaled_df, label, features, get_param("keyCols"), settings, scaler=scaler
        )
        model = DenseRegressorModel(
            Forecaster(run.best if get_param("keepBest") else run.latest, scaler),
            training_history(dataset.sparkSession, run),
        )
        return self._copyValues(model)


class DenseRegressorModel(
    Model, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds a prediction column in the label's original units. `history` is not persisted."""

    def __init__(
        self, forecaster: Forecaster | None = None, history: DataFrame | None = None
    ):
        super().__init__()
        self.forecaster = forecaster
        self.history = history

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return predict(dataset, self.forecaster, self.getPredictionCol())

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_model(self.sparkSession, self.instance.forecaster, path)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> DenseRegressorModel:
        model = super().load(path)
        model.forecaster = load_model(self.sparkSession, path)
        return model


def train_mlp_synchronous(
    df: DataFrame, settings: TrainingSettings = WIDE_SETTINGS
) -> DenseRegressorModel:
    """Fit the scaler on all rows and the wide network on lagged pairs, keeping the last epoch."""
    return DenseRegressor(settings, keepBest=False, scaleOnAll=True).fit(df)
