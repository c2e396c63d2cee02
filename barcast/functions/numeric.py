"""Expressions for handling missing and non-finite numbers.

Spark orders NaN above every number, so `NaN > 0.7` is true and `max` returns NaN. Apply these
expressions before computing statistics. "Finite" means neither null, NaN nor infinite.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier.

    A single parsed SQL expression is much faster to plan than many small Column expressions.
    """
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float | None) -> str:
    """Format a double as a SQL literal without losing precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def is_finite_sql(sql: str) -> str:
    """Return a SQL predicate: true for a finite number, false for NaN or infinity, null for null."""
    return f"abs(double({sql})) < double('inf')"


def all_finite(*names: str) -> Column:
    """Return true when every named column is finite, otherwise false."""
    predicate = " AND ".join(is_finite_sql(quoted(name)) for name in names) or "true"
    return expr(f"coalesce({predicate}, false)")


def finite_or_null(name: str) -> Column:
    """Replace the column's non-finite values with null."""
    return expr(f"if({is_finite_sql(quoted(name))}, {quoted(name)}, NULL)")


def snap_to_zero(value: Column, tolerance: float) -> Column:
    """Replace values within `tolerance` of zero with exactly 0 to remove rounding error."""
    return when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def is_finite_array(name: str, length: int) -> Column:
    """Return true when the array has exactly `length` elements, all finite, otherwise false."""
    elements_finite = f"forall({quoted(name)}, x -> {is_finite_sql('x')})"
    return expr(
        f"coalesce(array_size({quoted(name)}) = {length} AND {elements_finite}, false)"
    )


def double_array(names: Iterable[str]) -> Column:
    """Combine the named columns into an array of doubles, in the order given."""
    return expr(f"CAST(array({', '.join(map(quoted, names))}) AS array<double>)")


def range_width(low: Column, high: Column) -> Column:
    """Return the denominator for min-max scaling, or 1 if the range is zero."""
    return when(high == low, 1.0).otherwise(high - low)
