"""Test that tables reach the same state when loads are reordered, replayed or interrupted."""

from dataclasses import replace
from pathlib import Path
from shutil import copytree

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, month, pmod, to_date

from barcast.incremental import current_bars, file_loads, lagged_table
from barcast.incremental.lagged_table import LaggedTable
from barcast.jobs import JOBS
from barcast.plans import ingestion, lagging, scoring
from barcast.plans.ingestion_sql import ACCEPTED_BARS, REJECTED_LINES
from barcast.plans.lagging_sql import LAGGED_TABLE
from barcast.plans.shared_sql import LATEST_BARS
from barcast.sources.files import Location
from barcast.sources.tables import read_table
from barcast.streaming import accuracy, advancing, intake
from barcast.streaming.feeds import replay
from tests.support import assert_same_rows, minutes_after_start, run_sql
from tests.test_jobs_match_sql import STATEMENTS


def fail_at_second_commit(monkeypatch, after_marker: bool) -> None:
    original_publish = Location.publish

    def publish_or_fail(location, name, content=b""):
        should_fail = location.path.endswith("_commits") and int(name) == 1
        if after_marker or not should_fail:
            original_publish(location, name, content)
        if should_fail:
            raise OSError("stopped for the test")

    monkeypatch.setattr(Location, "publish", publish_or_fail)


def test_replayed_and_reordered_loads_are_merged_and_compacted(
    spark, awkward_dir, tmp_path
):
    bars = read_table(spark, awkward_dir, "bars")
    for bucket in (6, 2, 0, 2, 8, 5, 3, 6, 1, 7, 4):
        store = current_bars.CurrentBars(spark, str(tmp_path))
        store.commit(bars.filter(pmod(F.hash("bar_id"), lit(9)) == bucket))
    merged_df = store.read(current_bars.BARS)
    assert_same_rows(merged_df, run_sql(awkward_dir, LATEST_BARS))
    assert_same_rows(store.read(current_bars.UNDATED), bars.filter("date IS NULL"))
    active_dirs = {Path(file).parent.name for file in merged_df.inputFiles()}
    unused_dirs = {Path(folder).name for folder in store.unused_folders()}
    assert (len(active_dirs), len(unused_dirs), active_dirs & unused_dirs) == (
        2,
        8,
        set(),
    )


def test_interrupted_load_preserves_last_committed_state(
    spark, small_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        fail_at_second_commit(patch, after_marker=False)
        ingestion.upsert_bar_revisions(spark, small_dir, str(tmp_path))
    partial_df = current_bars.CurrentBars(spark, str(tmp_path)).read(current_bars.BARS)
    assert partial_df.select(month("received_at")).distinct().collect() == [(1,)]
    final_df = ingestion.upsert_bar_revisions(spark, small_dir, str(tmp_path))
    assert_same_rows(final_df, run_sql(small_dir, STATEMENTS["upsert_bar_revisions"]))


def test_files_are_loaded_only_once(spark, awkward_dir, tmp_path):
    lines = read_table(spark, awkward_dir, "bar_lines")
    file_loads.FileLoads(spark, str(tmp_path)).commit(lines.filter("file_name < '2'"))
    for _ in range(2):
        bars = ingestion.ingest_bar_files(spark, awkward_dir, str(tmp_path))
    assert_same_rows(bars, run_sql(awkward_dir, ACCEPTED_BARS))
    quarantine = file_loads.FileLoads(spark, str(tmp_path)).read(file_loads.QUARANTINE)
    assert_same_rows(quarantine, run_sql(awkward_dir, REJECTED_LINES))


def test_refresh_matches_full_rebuild_and_is_idempotent(spark, awkward_dir, tmp_path):
    changes = lagging.refresh_lagged_table(spark, awkward_dir, str(tmp_path))
    assert {row.change_kind for row in changes.collect()} == {
        "insert",
        "update",
        "delete",
    }
    assert lagging.refresh_lagged_table(spark, awkward_dir, str(tmp_path)).isEmpty()
    assert_same_rows(
        LaggedTable(spark, str(tmp_path)).pairs(), run_sql(awkward_dir, LAGGED_TABLE)
    )


@pytest.mark.parametrize("job", ["upsert_bar_revisions", "refresh_lagged_table"])
def test_rerun_writes_no_new_files(spark, awkward_dir, tmp_path, job):
    JOBS[job](spark, awkward_dir, str(tmp_path))
    paths_before = set(tmp_path.rglob("*"))
    JOBS[job](spark, awkward_dir, str(tmp_path))
    assert set(tmp_path.rglob("*")) == paths_before


def test_late_bar_merges_only_affected_days(spark, medium_dir, tmp_path, monkeypatch):
    bars = read_table(spark, medium_dir, "bars")
    table = LaggedTable(spark, str(tmp_path))
    late_bar_id = run_sql(
        medium_dir, f"SELECT quantile_disc(bar_id, 0.5) FROM {LATEST_BARS}"
    )[0][0]
    table.commit(bars.filter(f"bar_id != {late_bar_id}"))
    merged_days = []
    original_merge = lagged_table.PAIRS.merge

    def record_merged_days(pairs):
        merged_days.extend(pairs.select("symbol", "day").distinct().collect())
        return original_merge(pairs)

    monkeypatch.setattr(
        lagged_table, "PAIRS", replace(lagged_table.PAIRS, merge=record_merged_days)
    )
    table.commit(bars.filter(f"bar_id = {late_bar_id}"))
    assert 1 <= len(merged_days) <= 3
    assert_same_rows(table.pairs(), run_sql(medium_dir, LAGGED_TABLE))


def test_lagged_table_handles_out_of_order_days(spark, awkward_dir, tmp_path):
    bars = read_table(spark, awkward_dir, "bars")
    table = LaggedTable(spark, str(tmp_path))
    for bucket in (3, 1, 0, 2):
        table.commit(bars.filter(pmod(F.hash(to_date("date")), lit(4)) == bucket))
    assert_same_rows(table.pairs(), run_sql(awkward_dir, LAGGED_TABLE))


def test_publishing_forecasts_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        forecasts = scoring.forecast_next_close(spark, awkward_dir, str(tmp_path))
    store = scoring.PublishedForecasts(spark, str(tmp_path))
    assert_same_rows(store.read_unmerged(scoring.PUBLISHED_FORECASTS), forecasts)


@pytest.mark.parametrize("job", [name for name in JOBS if name.startswith("stream_")])
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    for after_marker in (False, True):
        with monkeypatch.context() as patch:
            fail_at_second_commit(patch, after_marker)
            with pytest.raises(StreamingQueryException, match="stopped"):
                JOBS[job](spark, awkward_dir, str(tmp_path), batches=5)
    final_df = JOBS[job](spark, awkward_dir, str(tmp_path), batches=5)
    assert_same_rows(final_df, run_sql(awkward_dir, STATEMENTS[job]))
    assert len(list((tmp_path / "_commits").glob("0*"))) >= 3


def test_replay_resumes_only_with_same_model(spark, small_dir, awkward_dir, tmp_path):
    for _ in range(2):
        forecasts = advancing.stream_next_close(
            spark, small_dir, str(tmp_path), batches=1
        )
        assert_same_rows(forecasts, run_sql(small_dir, STATEMENTS["stream_next_close"]))
    with pytest.raises(ValueError, match="other input or other settings"):
        advancing.stream_next_close(
            spark, small_dir, str(tmp_path), batches=1, models=awkward_dir
        )


def test_replay_delivers_batches_in_arrival_order(spark, small_dir, tmp_path):
    snapshots = []

    def record_landed_ids(session, landing_dir, output_dir):
        snapshots.append(
            sorted(pq.read_table(f"{landing_dir}/bars")["bar_id"].to_pylist())
        )

    replay(
        spark,
        small_dir,
        [intake.PRICE_FEED],
        record_landed_ids,
        str(tmp_path),
        batches=12,
    )
    assert len(snapshots) == 12
    assert all(ids == snapshots[-1][: len(ids)] for ids in snapshots)


def test_late_ticks_are_quarantined_without_duplicates(spark, awkward_dir, tmp_path):
    intake.stream_ticks_to_bars(spark, awkward_dir, str(tmp_path))
    late_ticks_sql = """
        SELECT DISTINCT * FROM ticks
        WHERE received_at > ts + INTERVAL 10 MINUTES AND isfinite(price) AND price > 0
    """
    late_ticks = intake.LiveBars(spark, str(tmp_path)).read(intake.LATE_TICKS)
    assert_same_rows(late_ticks, run_sql(awkward_dir, late_ticks_sql))


def test_ticks_are_deduplicated_across_batches(spark, make_dir, tmp_path):
    def make_tick(tick_id):
        timestamps = {
            "ts": minutes_after_start(tick_id),
            "received_at": minutes_after_start(tick_id),
        }
        return {
            "tick_id": tick_id,
            "symbol": "S",
            "price": 10.0 + tick_id,
            "quantity": 5,
            **timestamps,
        }

    for batch, tick_ids in enumerate([(0, 1), (1, 2), (0, 2, 3)]):
        copytree(
            make_dir(ticks=map(make_tick, tick_ids)),
            tmp_path / f"landing/ticks/{batch}",
        )
        store = intake.follow_ticks(spark, f"{tmp_path}/landing", f"{tmp_path}/tables")
    assert store.bars().collect() == [
        ("S", minutes_after_start(0), 10, 13, 10, 13, 20, 4)
    ]


@pytest.mark.parametrize(("batch_bytes", "n_batches"), [(0, 1), (1, 3)])
def test_dedup_state_retains_only_latest_ticks_from_backlog(
    spark, make_dir, tmp_path, batch_bytes, n_batches
):
    for part in range(3):
        ticks = [
            {
                "tick_id": n,
                "symbol": "S",
                "price": 1.0,
                "ts": minutes_after_start(n),
                "received_at": minutes_after_start(n),
            }
            for n in range(1000 * part, 1000 * part + 1005)
        ]
        copytree(make_dir(ticks=ticks * 2), tmp_path / f"landing/ticks/{part}")
    store = intake.follow_ticks(
        spark, f"{tmp_path}/landing", f"{tmp_path}/tables", batch_bytes
    )
    assert store.n_commits == n_batches
    assert store.read(intake.DEDUP_STATE).count() == 11 * n_batches
    assert store.bars().select(F.sum("n_ticks")).first() == (3005,)


def test_accuracy_stream_evicts_old_state(spark, medium_dir, tmp_path):
    accuracy.stream_forecast_accuracy(spark, medium_dir, str(tmp_path), batches=2)
    store = accuracy.LiveAccuracy(spark, str(tmp_path))
    assert (
        store.read_last(accuracy.RECENT_FORECASTS).filter("NOT is_settled").count() < 50
    )
    assert store.read_last(accuracy.RECENT_BARS).count() < 50
