"""Jobs that ingest raw files and ticks as bars, validate them, and upsert revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
)
from pyspark.sql.types import NumericType

from barcast.columns import BAR_BASE_COLUMNS, BAR_KEY, MEASURE_COLUMNS, TARGET
from barcast.functions.numeric import quoted
from barcast.functions.times import period_start, to_utc_timestamp_ntz
from barcast.incremental import current_bars, file_loads
from barcast.operators import bar_lines
from barcast.operators.bars import with_rule_violations
from barcast.operators.joins import join_lookup
from barcast.operators.series import Series
from barcast.operators.ticks import (
    finalize_bars,
    aggregate_partial_bars,
    filter_valid_ticks,
)
from barcast.runtime import run_concurrently
from barcast.sources.csv import read_csv
from barcast.sources.tables import SchemaError, read_table, table_path
from barcast.sources.workspace import Workspace, materialize, staged, write_table


def import_csv_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import well-formed CSV files into a `bars` table, so that `output` can be any job's input.

    `data_dir` is a CSV file or a directory of CSV files with at least `date` and `close` columns.
    All other numeric columns are kept, with lowercased names. If there is no `symbol` column, the
    file stem is used as the symbol. Files are ordered by path and later rows supersede earlier
    ones, so corrections must go in a file whose name sorts later.
    """
    raw_df = read_csv(spark, data_dir)
    types = {field.name.lower(): field.dataType for field in raw_df.schema}
    if missing := [name for name in ("date", TARGET) if name not in types]:
        raise SchemaError(f"{data_dir} lacks the columns {missing}")
    numeric = [name for name in types if isinstance(types[name], NumericType)]
    measures = [name for name in MEASURE_COLUMNS if name in types]
    measures += [
        name for name in numeric if name not in (*MEASURE_COLUMNS, *BAR_BASE_COLUMNS)
    ]

    # Spark URL-encodes the file name but leaves "+" as is. Escape it so it isn't decoded as a space.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    file_stem = regexp_replace(file_name, r"(?i)\.csv(\.\w+)?$", "")
    lines = raw_df.select(
        (col("symbol").cast("string") if "symbol" in types else file_stem).alias(
            "symbol"
        ),
        to_utc_timestamp_ntz(col("date").cast("timestamp")).alias("date"),
        *(col(quoted(name)).cast("double").alias(name) for name in measures),
        expr("volume" if "volume" in types else "NULL").cast("bigint").alias("volume"),
        to_utc_timestamp_ntz(col("_metadata.file_modification_time")).alias(
            "received_at"
        ),
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_block"),
        monotonically_increasing_id().alias("_line"),
    )
    with staged(lines) as staged_lines:
        path = table_path(Workspace(spark, output).root.path, "bars")
        return write_table(_assign_bar_ids(staged_lines), path)


def _assign_bar_ids(lines: DataFrame) -> DataFrame:
    """Assign a sequential `bar_id`. `_line` is consecutive only within a `_block` of a `_file`."""
    block_key = ["_file", "_block"]
    sizes = lines.groupBy(*block_key).agg(
        count("*").alias("_size"), F.max("_line").alias("_last")
    )
    block_ends = Series(materialize(sizes), block_key).running_sum("_end", col("_size"))
    offsets = materialize(block_ends.selectExpr(*block_key, "_end - _last AS _shift"))
    joined = join_lookup(lines, offsets, block_key, "_line")
    return joined.selectExpr("_line + _shift AS bar_id", "*").drop(
        *block_key, "_line", "_shift"
    )


def ingest_bar_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load raw CSV files into a typed table of bars, skipping files that are already loaded.

    Maintains the `bars`, `quarantine` and `ledger` tables, and returns `bars`.
    """
    store = file_loads.FileLoads(spark, Workspace(spark, output).root.path)
    store.commit(read_table(spark, data_dir, "bar_lines"))
    return store.read(file_loads.BARS)


def quarantine_bar_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write CSV lines that cannot be parsed as bars to `quarantine`, with a rejection reason."""
    parsed = bar_lines.parse_bar_lines(read_table(spark, data_dir, "bar_lines"))
    return Workspace(spark, output).write(
        "quarantine", bar_lines.get_rejected_lines(parsed)
    )


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types from all its lines, to detect schema drift."""
    return bar_lines.infer_column_types(read_table(spark, data_dir, "bar_lines"))


def validate_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid rows to `sound_bars` and invalid rows to `faulty_bars`; return the violations."""
    checked = with_rule_violations(read_table(spark, data_dir, "bars"))
    workspace = Workspace(spark, output)
    is_valid = array_size("faults") == 0
    invalid_bars, _ = run_concurrently(
        spark,
        lambda: workspace.write("faulty_bars", checked.filter(~is_valid)),
        lambda: workspace.write("sound_bars", checked.filter(is_valid).drop("faults")),
    )
    return invalid_bars.select("bar_id", explode("faults").alias("rule_name"), *BAR_KEY)


def upsert_bar_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert bar revisions into a table of the latest bars, in one batch per arrival month.

    Maintains the `bars` and `undated` tables, and returns `bars`.
    """
    month = period_start("received_at", "month")
    revisions = read_table(spark, data_dir, "bars").withColumn("month", month)
    store = current_bars.CurrentBars(spark, Workspace(spark, output).root.path)
    with staged(revisions, partition_by=["month"]) as batches:
        for (month_start,) in sorted(batches.select("month").distinct().collect()):
            store.commit(
                batches.filter(col("month") == month_start),
                label=f"{month_start:%Y-%m}",
            )
    return store.read(current_bars.BARS).selectExpr(*BAR_KEY, "* EXCEPT (symbol, date)")


def ticks_to_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate raw ticks into five-minute bars and write them to `bars`."""
    ticks = read_table(
        spark, data_dir, "ticks", ["tick_id", "symbol", "ts", "price", "quantity"]
    )
    bars = finalize_bars(aggregate_partial_bars(filter_valid_ticks(ticks).distinct()))
    return Workspace(spark, output).write("bars", bars)
