"""Shared readers for the `bars` table, the input to most jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from barcast.columns import BAR_BASE_COLUMNS, BAR_KEY, PRICE_COLUMNS, TARGET
from barcast.operators.bars import build_time_ordered_pairs
from barcast.sources.tables import read_table, table_path


def read_bars(
    spark: SparkSession, data_dir: str, cols: Sequence[str] = ()
) -> DataFrame:
    """Read the ID, key and `cols` of every bar revision, validating column presence and types."""
    return read_table(spark, data_dir, "bars", ["bar_id", *BAR_KEY, *cols])


def read_bars_with_measures(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    """Return the full `bars` table and the names of its numeric measure columns."""
    read_bars(spark, data_dir, [TARGET])
    bars = spark.read.parquet(table_path(data_dir, "bars"))
    numeric_cols = (
        field.name for field in bars.schema if isinstance(field.dataType, NumericType)
    )
    return bars, [name for name in numeric_cols if name not in BAR_BASE_COLUMNS]


def read_pairs(
    spark: SparkSession, data_dir: str, cols: Sequence[str] = PRICE_COLUMNS
) -> DataFrame:
    """Pair each deduplicated bar's close with the previous bar's `cols`, where all are finite."""
    return build_time_ordered_pairs(read_bars(spark, data_dir, cols), cols)
