"""Save and load fitted scalers as small Parquet tables that preserve column order."""

from pyspark.sql import DataFrame, SparkSession

from barcast.operators.scaling import ColumnRange, Scaler
from barcast.sources.files import Location
from barcast.sources.tables import arrow_table
from barcast.sources.workspace import Workspace

RANGES_SCHEMA = "pos int, feature string, min_value double, max_value double"
TARGET_SCALER = "target_scaler"
FEATURE_SCALER = "feature_scaler"


def save_scaler(spark: SparkSession, scaler: Scaler, path: str) -> None:
    """Save the scaler's ranges to `path`, overwriting any previously saved scaler."""
    Location(spark, path).write_table(
        arrow_table(map(ColumnRange._asdict, scaler), RANGES_SCHEMA)
    )


def save_scalers(workspace: Workspace, scaler: Scaler) -> None:
    """Save a forecaster's target and feature scalers so they can be loaded independently."""
    save_scaler(workspace.spark, scaler[:1], workspace.path(TARGET_SCALER))
    save_scaler(workspace.spark, scaler[1:], workspace.path(FEATURE_SCALER))


def read_ranges(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the ranges of one or more saved scalers into a DataFrame."""
    return spark.read.schema(RANGES_SCHEMA).parquet(*paths)


def load_scaler(spark: SparkSession, *paths: str) -> Scaler:
    """Load one or more saved scalers into a single `Scaler`, ordered by `pos`."""
    return tuple(
        sorted(ColumnRange(*row) for row in read_ranges(spark, *paths).collect())
    )
