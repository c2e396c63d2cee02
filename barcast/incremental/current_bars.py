"""The current bars table, maintained by upserting new, late-arriving and corrected bars."""

from pyspark.sql import DataFrame

from barcast.columns import BAR_KEY
from barcast.incremental.store import RevisionStore, Table, WriteFn, upsert
from barcast.operators.bars import get_latest_bars, filter_dated_bars
from barcast.runtime import run_concurrently
from barcast.sources.tables import SCHEMAS

BARS = Table("bars", SCHEMAS["bars"], upsert(BAR_KEY, "bar_id"))
UNDATED = Table("undated", SCHEMAS["bars"], upsert(["bar_id"]))


class CurrentBars(RevisionStore):
    """Keeps the highest `bar_id` per key, so batches can be replayed or arrive out of order."""

    tables = (BARS, UNDATED)

    def unseen(self, batch_df: DataFrame) -> DataFrame:
        dated_df, undated_df = run_concurrently(
            self.spark,
            lambda: self.newer_than(
                BARS, filter_dated_bars(batch_df), BAR_KEY, "bar_id"
            ),
            lambda: self.newer_than(
                UNDATED, batch_df.filter("date IS NULL"), ["bar_id"], "bar_id"
            ),
        )
        return dated_df.unionByName(undated_df)

    def update(self, batch_df: DataFrame, write: WriteFn) -> None:
        run_concurrently(
            self.spark,
            lambda: write(BARS, get_latest_bars(batch_df)),
            lambda: write(UNDATED, batch_df.filter("date IS NULL")),
        )
