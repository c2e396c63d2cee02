"""Incremental ingestion of raw CSV files into typed bars, quarantined lines and a file ledger."""

from pyspark.sql import DataFrame

from barcast.columns import MEASURE_COLUMNS, double_columns_ddl
from barcast.incremental.store import Store, Table, WriteFn, upsert
from barcast.operators import bar_lines
from barcast.operators.joins import join_lookup
from barcast.runtime import cached, run_concurrently

BARS = Table(
    "bars",
    f"line_id bigint, symbol string, date timestamp_ntz, {double_columns_ddl(MEASURE_COLUMNS)}, volume bigint",
)
QUARANTINE = Table(
    "quarantine", "line_id bigint, file_name string, reason string, line_text string"
)
LEDGER = Table(
    "ledger",
    "file_name string, n_accepted bigint, n_rejected bigint, "
    "first_date timestamp_ntz, last_date timestamp_ntz",
    upsert(["file_name"]),
)


class FileLoads(Store):
    """Ingests each file in full, exactly once. The ledger tracks processed file names."""

    tables = (BARS, QUARANTINE, LEDGER)

    def update(self, batch_df: DataFrame, write: WriteFn) -> None:
        if self.n_commits:
            loaded_files_df = self.read_unmerged(LEDGER).select("file_name")
            batch_df = join_lookup(
                batch_df, loaded_files_df, ["file_name"], "line_id", "left_anti"
            )
        with cached(bar_lines.parse_bar_lines(batch_df)) as parsed_df:
            write(BARS, bar_lines.get_accepted_bars(parsed_df))
            run_concurrently(
                self.spark,
                lambda: write(QUARANTINE, bar_lines.get_rejected_lines(parsed_df)),
                lambda: write(LEDGER, bar_lines.summarize_files(parsed_df)),
            )
