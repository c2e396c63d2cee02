"""Merge-on-read Parquet tables, updated through incremental commits.

A commit writes one new directory per table, followed by a commit marker. Readers only see commits
with a marker, so a failed write leaves the previous snapshot readable and all tables in a store
update atomically. Data files are immutable: a table's `merge` function resolves duplicate keys at
read time, so commit cost scales with batch size, even for late-arriving rows. A store supports
only one writer at a time.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from barcast.operators.revisions import latest
from barcast.sources.files import Location
from barcast.sources.workspace import staged, write_table

COMMITS = "commits"

# Every eight directories in the same tier are compacted into one, so reads only scan a few.
_COMPACTION_FACTOR = 8

MergeFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Table:
    """A table definition within a store. Tables without a `merge` function are append-only.

    The function must accept its own output, since compacted data is merged again later.
    """

    name: str
    schema: str
    merge: MergeFn | None = None

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names


WriteFn = Callable[[Table, DataFrame], DataFrame]


def upsert(keys: Sequence[str], version_col: str = COMMITS) -> MergeFn:
    """Return a merge function that keeps each key's highest version (default: its latest commit)."""
    return lambda df: latest(df, keys, version_col)


class Store(ABC):
    """A directory of `tables` that are committed atomically."""

    tables: Sequence[Table]

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, path)
        self._markers = self.root / "_commits"
        self.n_commits = len(self._markers.names())

    @property
    def last_label(self) -> str | None:
        """The label of the latest commit, or None if there are no commits."""
        if not self.n_commits:
            return None
        return (
            (self._markers / _format_commit_id(self.n_commits - 1))
            .read_bytes()
            .decode()
        )

    def read(self, table: Table, key_filter: MergeFn | None = None) -> DataFrame:
        """Read the table as of the latest commit.

        `key_filter` is applied before merging and must keep all or none of each key's rows.
        """
        return self._merged(table, self._spans(table), key_filter)

    def read_unmerged(self, table: Table) -> DataFrame:
        """Read the table with superseded rows, for callers that deduplicate in their own shuffle."""
        return self._scan(table, self._spans(table)).drop(COMMITS)

    def read_last(self, table: Table) -> DataFrame:
        """Read only the rows written by the latest commit."""
        commit_ranges = (
            [range(self.n_commits - 1, self.n_commits)] if self.n_commits else []
        )
        return self._scan(table, commit_ranges).drop(COMMITS)

    @abstractmethod
    def update(self, batch_df: DataFrame, write: WriteFn) -> None:
        """Compute a batch's changes and call `write(table, df)` once for each table.

        `write` returns the rows read back from storage. Store reads still see the previous snapshot.
        """

    def commit(self, batch_df: DataFrame, label: str = "") -> None:
        """Commit one batch. On failure, the next commit overwrites any partial output."""
        commit_range = range(self.n_commits, self.n_commits + 1)
        pending_tables = {table.name for table in self.tables}

        def write(table: Table, df: DataFrame) -> DataFrame:
            pending_tables.remove(table.name)
            return write_table(
                df.selectExpr(*table.columns), self._folder(table, commit_range)
            )

        self.update(batch_df, write)
        if pending_tables:
            raise ValueError(f"the commit left out {sorted(pending_tables)}")
        self._fold(commit_range)
        self._markers.publish(_format_commit_id(self.n_commits), label.encode())
        self.n_commits += 1

    def unused_folders(self) -> list[str]:
        """List directories superseded by compaction. They can be deleted once readers finish."""
        unused_paths = []
        for table in self.tables:
            table_dir = self.root / table.name
            active_paths = {
                self._folder(table, commits) for commits in self._spans(table)
            }
            older_names = (
                n
                for n in table_dir.names()
                if int(n.rpartition("-")[2]) < self.n_commits - 1
            )
            unused_paths += sorted(
                {(table_dir / name).path for name in older_names} - active_paths
            )
        return unused_paths

    def _fold(self, new_range: range) -> None:
        compacted_range = _get_compaction_ranges(new_range.stop)[-1]
        for table in self.tables:
            if table.merge and compacted_range != new_range:
                source_ranges = [
                    commits
                    for commits in self._spans(table)
                    if commits.start in compacted_range
                ]
                write_table(
                    self._merged(table, [*source_ranges, new_range]),
                    self._folder(table, compacted_range),
                )

    def _spans(self, table: Table) -> list[range]:
        if table.merge:
            return _get_compaction_ranges(self.n_commits)
        return [range(commit_id, commit_id + 1) for commit_id in range(self.n_commits)]

    def _folder(self, table: Table, commit_range: range) -> str:
        name = f"{COMMITS}={_format_commit_id(commit_range[0])}-{_format_commit_id(commit_range[-1])}"
        return (self.root / table.name / name).path

    def _scan(self, table: Table, commit_ranges: Sequence[range]) -> DataFrame:
        reader = self.spark.read.schema(f"{table.schema}, {COMMITS} string")
        if commit_ranges:
            reader = reader.option("basePath", (self.root / table.name).path)
        return reader.parquet(
            *(self._folder(table, commits) for commits in commit_ranges)
        )

    def _merged(
        self,
        table: Table,
        commit_ranges: Sequence[range],
        key_filter: MergeFn | None = None,
    ) -> DataFrame:
        df = self._scan(table, commit_ranges)
        df = key_filter(df) if key_filter else df
        return (table.merge(df) if table.merge else df).selectExpr(*table.columns)


class RevisionStore(Store):
    """A store of records versioned by increasing ids.

    After the initial commit, batches with no new revisions are skipped.
    """

    @abstractmethod
    def unseen(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows in the batch that would change the store."""

    def commit(self, batch_df: DataFrame, label: str = "") -> None:
        if not self.n_commits:
            super().commit(batch_df, label)
            return
        with staged(self.unseen(batch_df)) as new_df:
            if not new_df.isEmpty():
                super().commit(new_df, label)

    def newer_than(
        self, table: Table, df: DataFrame, keys: Sequence[str], id_col: str
    ) -> DataFrame:
        """Return the latest row per key, unless `table` already has one with an equal or higher id.

        The scan skips files whose ids are all below the minimum in `df`, so a batch of new data
        reads almost no stored files.
        """
        min_id = df.select(F.min(id_col)).first()[0]
        stored_df = self.read_unmerged(table).filter(col(id_col) >= min_id)
        max_ids_df = stored_df.groupBy(*keys).agg(F.max(id_col).alias("_known"))
        joined_df = latest(df, keys, id_col).join(max_ids_df, list(keys), "left")
        return joined_df.filter(f"_known IS NULL OR _known < {id_col}").select(
            df.columns
        )


def _format_commit_id(commit_id: int) -> str:
    return f"{commit_id:010d}"


def _get_compaction_ranges(n_commits: int) -> list[range]:
    """Split the first `n_commits` into the fewest ranges of size 1, 8, 64, ..., oldest first."""
    commit_ranges, start = [], 0
    while start < n_commits:
        size = 1
        while start + size * _COMPACTION_FACTOR <= n_commits:
            size *= _COMPACTION_FACTOR
        commit_ranges.append(range(start, start + size))
        start += size
    return commit_ranges
