"""Column names for the bars table, and helpers for naming derived columns."""

from collections.abc import Iterable

# The measures quoted in price units, in schema order. Their lags are the model's input features.
PRICE_COLUMNS = (
    "close",
    "high",
    "low",
    "open",
    "sma5",
    "sma10",
    "sma15",
    "sma20",
    "ema5",
    "ema10",
    "ema15",
    "ema20",
    "upperband",
    "middleband",
    "lowerband",
    "ht_trendline",
    "kama10",
    "kama20",
    "kama30",
    "trima5",
    "trima10",
    "trima20",
    "typprice",
)
OSCILLATOR_COLUMNS = ("adx5", "roc5", "cci5")
MEASURE_COLUMNS = PRICE_COLUMNS + OSCILLATOR_COLUMNS
OHLC_COLUMNS = MEASURE_COLUMNS[:4]
INDICATOR_COLUMNS = MEASURE_COLUMNS[4:]

TARGET = "close"
BAR_KEY = ("symbol", "date")
# The non-measure columns of a bar.
BAR_BASE_COLUMNS = ("bar_id", *BAR_KEY, "volume", "received_at")
TIME_ORDER = ("date", "symbol")
BAR_SECONDS = 300

LAG_PREFIX = "lag_"
SCALED_PREFIX = "scaled_"


def lag_column_names(names: Iterable[str]) -> tuple[str, ...]:
    """Return the names of the columns that hold the previous bar's values."""
    return tuple(LAG_PREFIX + name for name in names)


def scaled_column_names(names: Iterable[str]) -> tuple[str, ...]:
    """Return the names of the columns that hold min-max scaled values."""
    return tuple(SCALED_PREFIX + name for name in names)


def double_columns_ddl(names: Iterable[str]) -> str:
    """Return a DDL schema string that declares each column as a double."""
    return ", ".join(f"{name} double" for name in names)


PRICE_LAGS = lag_column_names(PRICE_COLUMNS)
MEASURE_LAGS = lag_column_names(MEASURE_COLUMNS)
