"""Conversions between columns, arrays and Spark ML vectors."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, when

from barcast.functions.numeric import double_array, quoted


def select_features_and_label(
    df: DataFrame,
    label: str,
    keys: Sequence[str] = (),
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Select `keys`, a `features` array and `label`. By default all other columns are features."""
    if features is None:
        features = [name for name in df.columns if name != label and name not in keys]
    return df.select(
        *keys, double_array(features).alias("features"), F.col(label).alias("label")
    )


def assemble_vector(
    df: DataFrame, cols: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """Assemble `cols` into an ML vector column. They must have no missing values."""
    return VectorAssembler(inputCols=list(cols), outputCol=output_col).transform(df)


def unpack_vector(df: DataFrame, col: str, output_cols: Sequence[str]) -> DataFrame:
    """Add one column per element of a vector or array. All are null on a length mismatch."""
    values = _as_array(df, col)
    with_elements = df.withColumn(
        "_elements", when(array_size(values) == len(output_cols), values)
    )
    element_exprs = (
        f"_elements[{index}] AS {quoted(name)}"
        for index, name in enumerate(output_cols)
    )
    return with_elements.selectExpr("* EXCEPT (_elements)", *element_exprs)


def feature_dimension(df: DataFrame, col: str = "features") -> DataFrame:
    """Add `n_features`, the length of a vector or array."""
    return df.withColumn("n_features", array_size(_as_array(df, col)))


def build_scaling_pipeline(features: Sequence[str], target: str) -> Pipeline:
    """Build a min-max scaling pipeline that adds `scaled_features` and `scaled_target` vectors.

    Intended for use with downstream Spark ML estimators. A constant column scales to 0.5.
    """
    stages = []
    for name, cols in (("target", [target]), ("features", list(features))):
        stages.append(VectorAssembler(inputCols=cols, outputCol=f"raw_{name}"))
        stages.append(MinMaxScaler(inputCol=f"raw_{name}", outputCol=f"scaled_{name}"))
    return Pipeline(stages=stages)


def _as_array(df: DataFrame, col: str) -> Column:
    is_vector = isinstance(df.schema[col].dataType, VectorUDT)
    return vector_to_array(F.col(col)) if is_vector else F.col(col)
