"""Column selection, row filtering and reshaping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    element_at,
    explode,
    lit,
    posexplode,
    split,
)

from barcast.functions.numeric import double_array, finite_or_null, quoted


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop the named columns. Unknown names are ignored."""
    return df.drop(*cols)


def keep_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Select the named columns in schema order. Unknown names are ignored."""
    return df.selectExpr(*(quoted(name) for name in df.columns if name in cols))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with null or NaN in any column, or in any of `subset`. Infinite values are kept."""
    return df.dropna(how="any", subset=None if subset is None else list(subset))


def head(
    df: DataFrame, order_by: Sequence[str], n: int = 5, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `n` rows in ascending order, or the first `n` of each group."""
    if by:
        return top_per_group(df, [asc(name) for name in order_by], n, by).drop("place")
    return df.orderBy(*order_by).limit(n)


def tail(
    df: DataFrame, order_by: Sequence[str], n: int = 5, by: Sequence[str] = ()
) -> DataFrame:
    """Return the last `n` rows in ascending order, or the last `n` of each group."""
    descending_cols = [desc(name) for name in order_by]
    if by:
        return top_per_group(df, descending_cols, n, by).drop("place")
    return df.orderBy(*descending_cols).limit(n).orderBy(*order_by)


def top_per_group(
    df: DataFrame, sort_cols: Sequence[Column], n: int, by: Sequence[str]
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based row number in `place`.

    Spark limits each group to `n` rows in every task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*sort_cols))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def melt(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot `cols` into rows of `keep`, the 1-based column `pos` and `value` (null unless finite).

    A single aggregate over the long format compiles and runs faster than the same aggregate
    repeated for dozens of columns.
    """
    exploded_df = df.select(
        *keep, posexplode(double_array(cols)).alias("_index", "_cell")
    )
    pos = col("_index") + 1
    return exploded_df.select(
        *keep, pos.alias("pos"), finite_or_null("_cell").alias("value")
    )


def column_name_at(cols: Sequence[str], pos: str = "pos") -> Column:
    """Look up the column name for a position produced by `melt`."""
    return element_at(split(lit("\n".join(cols)), "\n"), col(pos))


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that per-column statistics return a row even for an empty table."""
    return df.unionByName(
        df.sparkSession.range(0, 1, 1, 1).select(), allowMissingColumns=True
    )


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so later filters don't recompute it."""
    return df.withColumn(name, explode(array(value)))
