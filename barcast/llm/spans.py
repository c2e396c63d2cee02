"""Column expressions for removing byte spans from texts.

Disjoint spans are stored as *boundaries*: one sorted array of start, stop, start, stop, ...
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    coalesce,
    concat,
    length,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)


def symmetric_difference(left: Column, right: Column) -> Column:
    """Return the sorted values that appear in exactly one of the two arrays.

    Given the starts and the stops of disjoint spans, this returns the boundaries of their union.
    Given two boundary arrays where one covers the other, it returns those of their difference.
    """
    return sort_array(concat(array_except(left, right), array_except(right, left)))


def empty_if_null(boundaries: Column) -> Column:
    return coalesce(boundaries, array().cast("array<int>"))


def as_spans(boundaries: Column) -> Column:
    """Convert a boundary array to an array of (`start`, `stop`) structs."""
    starts = F.filter(boundaries, lambda _, index: index % 2 == 0)
    stops = F.filter(boundaries, lambda _, index: index % 2 == 1)
    return zip_with(
        starts, stops, lambda a, b: struct(a.alias("start"), b.alias("stop"))
    )


def total_size(spans: Column) -> Column:
    zero = lit(0).cast("bigint")
    return aggregate(spans, zero, lambda acc, span: acc + span["stop"] - span["start"])


def remove_spans(content: Column, boundaries: Column) -> Column:
    """Remove the spans from a binary value and return the remaining bytes as a string."""
    gaps = as_spans(concat(array(lit(0)), boundaries, array(length(content))))
    parts = transform(
        gaps,
        lambda gap: content.substr(gap["start"] + 1, gap["stop"] - gap["start"]).cast(
            "string"
        ),
    )
    return array_join(parts, "")
