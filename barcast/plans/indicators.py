"""Jobs that compute technical indicators from raw candles."""

from pyspark.sql import DataFrame, SparkSession

from barcast.columns import BAR_KEY
from barcast.operators import indicators
from barcast.sources.tables import read_table


def moving_averages_and_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the simple and triangular moving averages, Bollinger bands and typical price."""
    return _compute_indicator_family(spark, data_dir, indicators.MOVING_AVERAGES)


def price_oscillators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-bar rate of change (ROC) and commodity channel index (CCI)."""
    return _compute_indicator_family(spark, data_dir, indicators.OSCILLATORS)


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four exponential moving averages (EMA) over each symbol's full history."""
    return _compute_indicator_family(spark, data_dir, indicators.EXPONENTIAL_AVERAGES)


def adaptive_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three Kaufman adaptive moving averages (KAMA), which track trends and damp noise."""
    return _compute_indicator_family(spark, data_dir, indicators.ADAPTIVE_AVERAGES)


def trend_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-bar average directional index (ADX)."""
    return _compute_indicator_family(spark, data_dir, indicators.TREND_STRENGTH)


def hilbert_trendline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Hilbert transform trendline, which averages out the dominant price cycle."""
    return _compute_indicator_family(spark, data_dir, indicators.TRENDLINE)


def _compute_indicator_family(
    spark: SparkSession, data_dir: str, family: indicators.IndicatorFamily
) -> DataFrame:
    input_cols = ["candle_id", "close", "high", "low"]
    candles = read_table(spark, data_dir, "candles", [*BAR_KEY, *input_cols])
    return indicators.with_indicators(candles, [family]).drop(*input_cols)
