"""Arithmetic on UTC `timestamp_ntz` values, independent of the session time zone.

Many built-in functions implicitly cast to a session-local timestamp, which shifts values that fall
in a daylight saving time gap.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, expr, to_date, trunc, unix_micros

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_MICROSECOND = "INTERVAL 1 MICROSECOND"


def period_start(time_col: str, period: str) -> Column:
    """Truncate a timestamp to the first day of its `month` or `quarter`."""
    return trunc(to_date(time_col), period)


def epoch_micros(time_col: str) -> Column:
    """Return microseconds since the Unix epoch."""
    return call_function("div", col(time_col) - expr(_EPOCH), expr(_MICROSECOND))


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a `timestamp` to a `timestamp_ntz` in UTC."""
    return expr(_EPOCH) + unix_micros(timestamp) * expr(_MICROSECOND)
