import math
from datetime import datetime

import pytest

from barcast.columns import MEASURE_COLUMNS
from barcast.plans import evaluation, exploration, ingestion, lagging, screening
from barcast.plans.lagging_sql import LAGGED_TABLE
from barcast.sources.csv import export_csv, read_csv
from barcast.sources.files import Location, create_scratch_dir
from barcast.sources.splits import read_split, write_splits
from barcast.sources.tables import SchemaError, read_table
from barcast.sources.workspace import Workspace, staged
from tests.support import (
    assert_same_rows,
    minutes_after_start,
    get_executed_plan,
    run_sql,
    settings,
    sql_to_pandas,
)


def test_csv_export_round_trips_all_values(spark, tmp_path):
    texts = [
        "",
        None,
        " padded ",
        "a,b",
        'say "x"',
        "two\nlines",
        "c\r\nd",
        "\\",
        "#1",
        "Ø",
        "\\N",
    ]
    numbers = [
        0.1 + 0.2,
        None,
        math.nan,
        math.inf,
        -math.inf,
        5e-324,
        1e308,
        -0.0,
        1.0,
        2.0,
        3.0,
    ]
    timestamp = datetime(2023, 3, 12, 2, 30, 0, 123_456)
    df = spark.createDataFrame(
        [
            (text, number, timestamp)
            for text, number in zip(texts, numbers, strict=True)
        ],
        "text string, number double, moment timestamp_ntz",
    )
    export_csv(df.union(df), str(tmp_path))
    assert_same_rows(export_csv(df, str(tmp_path)), df, tolerance=0)


def test_read_csv_infers_schema_when_omitted(spark, tmp_path):
    (tmp_path / "bars.csv").write_text(
        "date;close;volume\n"
        "2023-03-08 11:05:00+02:00;10.5;5000000000\n"
        "2023-03-08 11:10:00+02:00;;7\n"
    )
    bars = read_csv(spark, str(tmp_path), sep=";")
    assert bars.dtypes == [
        ("date", "timestamp"),
        ("close", "double"),
        ("volume", "bigint"),
    ]
    summary = bars.selectExpr("string(min(date))", "count(close)").first()
    assert summary == ("2023-03-08 09:05:00", 1)


def test_imported_csv_is_valid_input_for_downstream_jobs(spark, small_dir, tmp_path):
    top_symbol_sql = "SELECT mode(symbol) FROM bars"
    bars = sql_to_pandas(
        small_dir,
        f"SELECT * FROM bars WHERE symbol = ({top_symbol_sql}) ORDER BY bar_id",
    )
    localized_bars = bars.assign(
        date=bars.date.dt.tz_localize("UTC").dt.tz_convert("Asia/Kathmandu")
    )
    csv_text = (
        localized_bars[["date", *MEASURE_COLUMNS]]
        .rename(columns=str.upper)
        .to_csv(index=False)
    )
    (tmp_path / "index.csv").write_text(csv_text)

    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        ingestion.import_csv_bars(spark, f"{tmp_path}/index.csv", str(tmp_path))
    pairs_sql = f"SELECT * REPLACE ('index' AS symbol) FROM ({LAGGED_TABLE}) WHERE symbol = ({top_symbol_sql})"
    assert_same_rows(
        lagging.export_lagged_table(spark, str(tmp_path)), run_sql(small_dir, pairs_sql)
    )

    (tmp_path / "short.csv").write_text("date,open\n2023-03-08 11:05:00,1\n")
    with pytest.raises(SchemaError, match="lacks the columns"):
        ingestion.import_csv_bars(spark, f"{tmp_path}/short.csv")


def write_daily_csv(path, closes):
    lines = (
        f"{minutes_after_start(5 * n)},{close},{2 * close},{n % 2},x\n"
        for n, close in enumerate(closes)
    )
    path.write_text("date,Close,My Avg.3,parity,note\n" + "".join(lines))


@pytest.mark.parametrize("split_bytes", [300, 2**27])
def test_corrections_in_later_larger_file_override_earlier_rows(
    spark, tmp_path, split_bytes
):
    for day, closes in (("1", range(20)), ("2", range(100, 160))):
        (tmp_path / day).mkdir()
        write_daily_csv(tmp_path / day / "index.csv", closes)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        bars = ingestion.import_csv_bars(
            spark, f"{tmp_path}/?/*.csv", f"{tmp_path}/tables"
        )
    ordered_rows = bars.orderBy("bar_id").select("bar_id", "close").collect()
    assert ordered_rows == list(enumerate([*range(20), *range(100, 160)], start=1))

    screened_df = screening.keep_screened_lags(spark, f"{tmp_path}/tables")
    assert screened_df.columns == [
        "symbol",
        "date",
        "close",
        "lag_close",
        "lag_my avg.3",
    ]
    assert sorted(row.close for row in screened_df.collect()) == list(range(101, 160))


def test_file_names_become_symbols_unchanged(spark, tmp_path):
    names = {"M&M 50", "A+B", "100%", "%41 + %2B"}
    for name in names:
        write_daily_csv(tmp_path / f"{name}.csv", [1])
    bars = ingestion.import_csv_bars(spark, str(tmp_path))
    assert {row.symbol for row in bars.collect()} == names


def test_read_split_prunes_other_partitions(spark, tmp_path):
    split_names = ["test", "Test", None, "train", "", "é/" * 300]
    df = spark.createDataFrame(enumerate(split_names, start=1), ["id", "split"])
    assert_same_rows(write_splits(df, str(tmp_path)), df)
    # Deliberately corrupt the train partition so that any attempt to read it fails.
    (train_file,) = (tmp_path / "subset=train").glob("*.parquet")
    train_file.write_text("damaged on purpose")
    assert read_split(spark, str(tmp_path), "test").collect() == [(1, "test")]
    assert read_split(spark, str(tmp_path), "Test").collect() == [(2, "Test")]


def test_schema_error_reports_all_missing_and_mistyped_columns(
    spark, small_dir, tmp_path
):
    bars = read_table(spark, small_dir, "bars")
    invalid_df = bars.drop("sma5").withColumn("close", bars.close.cast("string"))
    invalid_df.write.parquet(f"{tmp_path}/bars.parquet")
    with pytest.raises(
        SchemaError, match="close should be double but is string; sma5 .* missing"
    ):
        lagging.export_lagged_table(spark, str(tmp_path))
    assert exploration.find_bar_gaps(spark, str(tmp_path)).count() > 0


def test_every_bar_is_written_as_either_valid_or_invalid(spark, awkward_dir, tmp_path):
    violations_df = ingestion.validate_bars(spark, awkward_dir, str(tmp_path))
    valid_df, invalid_df = (
        spark.read.parquet(f"{tmp_path}/{name}_bars") for name in ("sound", "faulty")
    )
    assert_same_rows(
        invalid_df.select("bar_id"), violations_df.select("bar_id").distinct()
    )
    assert_same_rows(
        valid_df.union(invalid_df.drop("faults")),
        read_table(spark, awkward_dir, "bars"),
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_executed_plan(evaluation.last_close_baseline(spark, small_dir))
    assert (
        "ReadSchema: struct<bar_id:bigint,symbol:string,date:timestamp_ntz,close:double>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(date)]" in plan


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    first = create_scratch_dir(spark)
    second = create_scratch_dir(spark)
    assert first.path.startswith(checkpoint_dir) and first.path != second.path


def test_staged_files_are_deleted_on_exit(spark):
    with staged(spark.range(3)) as df:
        files = [Location(spark, path) for path in df.inputFiles()]
        assert df.count() == 3
    assert files and not any(file.exists() for file in files)


def test_stage_reruns_after_failure_and_is_skipped_after_success(spark, tmp_path):
    calls = []
    with pytest.raises(ZeroDivisionError):
        Workspace(spark, str(tmp_path)).stage("load", lambda: 1 / 0)
    for _ in range(2):
        Workspace(spark, str(tmp_path)).stage("load", lambda: calls.append("done"))
    assert calls == ["done"]
