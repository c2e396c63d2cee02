"""Input table schemas and a reader that validates against them."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barcast.columns import MEASURE_COLUMNS, OHLC_COLUMNS, double_columns_ddl

EPOCH_METRICS = ("loss", "rmse", "mae", "val_loss", "val_rmse", "val_mae")

SCHEMAS = {
    "bars": (
        f"bar_id bigint, symbol string, date timestamp_ntz, {double_columns_ddl(MEASURE_COLUMNS)}, "
        "volume bigint, received_at timestamp_ntz"
    ),
    "bar_lines": "line_id bigint, file_name string, symbol string, line_text string",
    "candles": (
        f"candle_id bigint, symbol string, date timestamp_ntz, {double_columns_ddl(OHLC_COLUMNS)}, "
        "volume bigint, received_at timestamp_ntz"
    ),
    "ticks": (
        "tick_id bigint, symbol string, ts timestamp_ntz, price double, quantity bigint, "
        "received_at timestamp_ntz"
    ),
    "events": "event_id bigint, ts timestamp_ntz, event_type string, value double",
    "scaled_rows": (
        "row_id bigint, model_name string, split string, features array<double>, label double"
    ),
    "forecasts": (
        "forecast_id bigint, model_name string, symbol string, date timestamp_ntz, "
        "predicted double, issued_at timestamp_ntz"
    ),
    "epoch_logs": (
        f"log_id bigint, run_id bigint, layout string, epoch int, {double_columns_ddl(EPOCH_METRICS)}"
    ),
    "model_layers": (
        "model_name string, layer int, activation string, weights array<array<double>>, "
        "bias array<double>"
    ),
    "scaler_ranges": (
        "model_name string, pos int, feature string, min_value double, max_value double"
    ),
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read and validate `columns` of an input table, defaulting to all columns in its schema."""
    column_types = dict(field.split() for field in SCHEMAS[name].split(", "))
    expected_types = {
        column: column_types[column] for column in columns or column_types
    }
    df = spark.read.parquet(table_path(data_dir, name))
    require_columns(df, expected_types, name)
    return df.selectExpr(*expected_types)


def require_columns(
    df: DataFrame, expected_types: Mapping[str, str], table_name: str
) -> None:
    """Validate the schema, raising a `SchemaError` that lists every missing or mistyped column."""
    actual_types = {name.lower(): data_type for name, data_type in df.dtypes}
    errors = [
        f"{name} should be {data_type} but is {actual_types.get(name.lower(), 'missing')}"
        for name, data_type in expected_types.items()
        if actual_types.get(name.lower()) != data_type
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")


def arrow_table(rows: Iterable[Mapping], schema: str) -> pa.Table:
    """Build a small Arrow table from local rows, such as fitted ranges or a training history."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def local_table(spark: SparkSession, rows: Iterable[Mapping], schema: str) -> DataFrame:
    """Build a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    return spark.createDataFrame(arrow_table(rows, schema), schema)
