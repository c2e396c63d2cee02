"""Parse raw CSV lines using the header of each source file.

Spark's CSV reader applies one header to all files and does not report why it rejected a line, so
the lines are parsed with column expressions instead.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    lower,
    posexplode,
    transform,
    translate,
    when,
)

from barcast.columns import MEASURE_COLUMNS
from barcast.functions import parsing
from barcast.functions.numeric import all_finite
from barcast.operators.joins import join_lookup
from barcast.operators.selection import with_column_no_pushdown
from barcast.sources.workspace import materialize

_KNOWN_COLUMNS = ["date", "volume", *MEASURE_COLUMNS]
_LINE_TEXT_EXPR = "coalesce(line_text, '')"


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return the first line of each file as `header_id` and `header_text`."""
    first_line = expr(
        f"min(struct(line_id AS header_id, {_LINE_TEXT_EXPR} AS header_text))"
    )
    headers = lines.groupBy("file_name").agg(first_line.alias("header"))
    return materialize(headers.select("file_name", "header.*"))


def _join_file_layouts(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join each line to its file's column layout.

    Parsing costs far more than a shuffle, so the lines are repartitioned first when there are
    fewer input files than cores.
    """
    n_cores = lines.sparkSession.sparkContext.defaultParallelism
    if 0 < len(lines.inputFiles()) < n_cores:
        lines = lines.repartition(n_cores, "line_id")
    return join_lookup(lines, layouts, ["file_name"], "line_id")


def parse_bar_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Add `status` to each line and parse `date`, `volume` and the measures of accepted lines.

    The status is `header`, `accepted`, or the first rejection reason that applies: `blank`,
    `repeated_header`, `field_count`, `bad_date` or `bad_number`. Pass an existing result of
    `extract_file_headers` as `headers` to avoid an extra scan.
    """
    lower_header = translate(
        "header_text", string.ascii_uppercase, string.ascii_lowercase
    )
    layouts = (
        (extract_file_headers(lines) if headers is None else headers)
        .withColumn("_names", parsing.split_fields(lower_header))
        .withColumns(
            {
                "_width": array_size("_names"),
                "_places": transform(
                    lit(_KNOWN_COLUMNS),
                    lambda name: array_position("_names", name).cast("int"),
                ),
            }
        )
        .drop("_names")
    )
    df = _join_file_layouts(lines, layouts)
    df = with_column_no_pushdown(df, "_fields", parsing.split_fields(col("line_text")))
    known_fields = expr(
        "transform(_places, place -> nullif(get(_fields, place - 1), ''))"
    )
    df = with_column_no_pushdown(df, "_known", known_fields)
    raw_date = col("_known")[0]
    raw_volume = col("_known")[1]
    df = with_column_no_pushdown(df, "date", parsing.parse_timestamp(raw_date))
    df = df.withColumn("volume", parsing.parse_integer(raw_volume))

    numbers_are_valid = (raw_volume.isNull() | col("volume").isNotNull()) & (
        parsing.all_decimal_or_empty(F.slice("_known", 3, len(MEASURE_COLUMNS)))
    )
    status = (
        when(expr("line_id = header_id"), "header")
        .when(expr(f"trim({_LINE_TEXT_EXPR}) = ''"), "blank")
        .when(expr("line_text = header_text"), "repeated_header")
        .when(expr("array_size(_fields) != _width"), "field_count")
        .when(col("date").isNull(), "bad_date")
        .when(~numbers_are_valid, "bad_number")
        .otherwise("accepted")
    )
    measure_exprs = (
        f"try_cast(_known[{index}] AS double) AS {name}"
        for index, name in enumerate(MEASURE_COLUMNS, start=2)
    )
    classified = with_column_no_pushdown(df, "status", status)
    return classified.selectExpr(
        *lines.columns, "status", "date", *measure_exprs, "volume"
    )


def get_accepted_bars(parsed: DataFrame) -> DataFrame:
    """Return the accepted lines as typed bars."""
    accepted = parsed.filter("status = 'accepted'")
    return accepted.selectExpr("line_id", "symbol", "date", *MEASURE_COLUMNS, "volume")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their full text and rejection `reason`."""
    rejected = parsed.filter("status NOT IN ('header', 'accepted')")
    return rejected.selectExpr("line_id", "file_name", "status AS reason", "line_text")


def summarize_files(parsed: DataFrame) -> DataFrame:
    """Return the accepted and rejected line counts and the accepted date range for each file."""
    accepted_date = expr("if(status = 'accepted', date, NULL)")
    return parsed.groupBy("file_name").agg(
        count(accepted_date).alias("n_accepted"),
        expr("count_if(status NOT IN ('header', 'accepted')) AS n_rejected"),
        F.min(accepted_date).alias("first_date"),
        F.max(accepted_date).alias("last_date"),
    )


def find_numeric_columns(accepted: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the `index` and lowercase `name` of each file's all-numeric columns.

    `accepted` holds the `fields` of the accepted lines. A column must have at least one finite
    value and be the first occurrence of its name. `date` and `volume` are excluded.
    """
    field = col("field")
    is_number = parsing.matches(field, parsing.DECIMAL_PATTERN)
    numeric_columns = (
        accepted.select("file_name", posexplode("fields").alias("index", "field"))
        .filter(field != "")
        .withColumn("value", field.try_cast("double"))
        .groupBy("file_name", "index")
        .agg((bool_and(is_number) & bool_or(all_finite("value"))).alias("is_numeric"))
        .filter("is_numeric")
    )
    return (
        headers.withColumn("names", parsing.split_fields(lower("header_text")))
        .select("file_name", "names", posexplode("names").alias("index", "name"))
        .filter(
            "array_position(names, name) = index + 1 AND name NOT IN ('date', 'volume')"
        )
        .join(numeric_columns, ["file_name", "index"], "left_semi")
        .drop("names")
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file."""
    headers = extract_file_headers(lines)
    header_fields = parsing.split_fields(col("header_text"))
    layouts = headers.withColumn("_width", array_size(header_fields))
    data_lines = _join_file_layouts(lines, layouts).filter(
        f"{_LINE_TEXT_EXPR} != header_text"
    )

    field = col("field")
    type_checks = {
        "bigint": parsing.parse_integer(field).isNotNull(),
        "double": parsing.matches(field, parsing.DECIMAL_PATTERN),
        "timestamp": parsing.parse_timestamp(field).isNotNull(),
    }
    column_stats = (
        with_column_no_pushdown(
            data_lines, "_fields", parsing.split_fields(col("line_text"))
        )
        .filter("array_size(_fields) = _width")
        .select("file_name", posexplode("_fields").alias("index", "field"))
        .filter(field != "")
        .groupBy("file_name", "index")
        .agg(
            count("*").alias("n_values"),
            *(
                bool_and(check).alias(f"all_{dtype}")
                for dtype, check in type_checks.items()
            ),
        )
    )
    columns = headers.select(
        "file_name", posexplode(header_fields).alias("index", "column_name")
    )
    inferred_type = coalesce(
        *(when(col(f"all_{dtype}"), dtype) for dtype in type_checks), lit("string")
    )
    return columns.join(column_stats, ["file_name", "index"], "left").select(
        "file_name",
        (col("index") + 1).alias("pos"),
        "column_name",
        inferred_type.alias("inferred_type"),
        expr("coalesce(n_values, 0) AS n_values"),
    )
