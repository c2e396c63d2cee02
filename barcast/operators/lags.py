"""Build lag features within each series. Extra `options` are passed to `Series`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from barcast.columns import LAG_PREFIX, lag_column_names
from barcast.functions.numeric import all_finite, quoted
from barcast.operators.series import Series


def lag_columns(
    df: DataFrame,
    cols: Sequence[str],
    order_by: Sequence[str],
    by: Sequence[str] = (),
    n: int = 1,
    prefix: str = LAG_PREFIX,
    **options,
) -> DataFrame:
    """Add each column's value from `n` rows earlier. Missing values are not skipped or filled."""
    if n < 1:
        raise ValueError("a lag reaches at least one row back")
    # Pack the values in a struct so they are copied as a unit through the shuffle, sort and window.
    packed = df.withColumn("_values", expr(f"struct({', '.join(map(quoted, cols))})"))
    series = Series(packed, order_by, by, lookback=n, **options)
    lagged = series.with_columns({"_values": F.lag("_values", n).over(series.window)})
    lag_exprs = (f"_values.{quoted(name)} AS {quoted(prefix + name)}" for name in cols)
    return lagged.selectExpr("* EXCEPT (_values)", *lag_exprs)


def lag_by_value(
    df: DataFrame,
    cols: Sequence[str],
    value_col: str,
    tiebreak_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Lag in ascending order of `value_col`, so that "previous" means the next lower value.

    When `value_col` is the forecast target, these lags cause target leakage.
    """
    return lag_columns(df, cols, [value_col, *tiebreak_cols], by)


def lag_history_names(col: str, n_lags: int) -> list[str]:
    """Return the names of the columns that `lag_history` adds, starting with lag 1."""
    return [f"lag{lag}_{col}" for lag in range(1, n_lags + 1)]


def lag_history(
    df: DataFrame,
    col: str,
    n_lags: int,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    **options,
) -> DataFrame:
    """Add the previous `n_lags` values of `col` as separate columns."""
    series = Series(df, order_by, by, lookback=n_lags, **options)
    names = enumerate(lag_history_names(col, n_lags), start=1)
    return series.with_columns(
        {name: F.lag(col, lag).over(series.window) for lag, name in names}
    )


def build_supervised_pairs(
    df: DataFrame,
    target: str,
    cols: Sequence[str],
    order_by: Sequence[str],
    by: Sequence[str] = (),
    keys: Sequence[str] | None = None,
    **options,
) -> DataFrame:
    """Pair each row's `target` with the previous row's `cols`, keeping only finite pairs.

    Pairs are filtered after lagging, so the lag never skips over an incomplete row.
    `keys` are the columns that identify a pair; by default, `by` and `order_by`.
    """
    value_cols = [target, *lag_column_names(cols)]
    keys = [*by, *order_by] if keys is None else keys
    pairs = lag_columns(df, cols, order_by, by, **options)
    return pairs.selectExpr(*map(quoted, [*keys, *value_cols])).filter(
        all_finite(*value_cols)
    )
