"""A job's output directory, holding named Parquet tables and stage completion markers."""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from barcast.functions.numeric import quoted
from barcast.sources.files import Location, brief_scratch, create_scratch_dir
from barcast.sources.tables import arrow_table, table_path

_RUN_MARKER_FILE = "_run.json"


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at `path` and read it back."""
    # Prices have high cardinality, so dictionary encoding only benefits string columns.
    options = {"parquet.enable.dictionary": False}
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            options[f"parquet.enable.dictionary#{field.name}"] = True
    df.write.mode("overwrite").options(**options).partitionBy(*partition_by).parquet(
        path
    )
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*map(quoted, df.columns)) if partition_by else stored_df


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once by writing it to shared scratch storage and reading it back.

    Later reads benefit from column pruning, and the data survives executor loss.
    """
    return Workspace(df.sparkSession).write("rows", df)


@contextmanager
def staged(df: DataFrame, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the scratch files when the context exits."""
    with brief_scratch(df.sparkSession) as scratch_dir:
        yield write_table(df, (scratch_dir / "rows").path, partition_by)


class Workspace:
    """A directory of named outputs. `root` defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = create_scratch_dir(spark) if root is None else Location(spark, root)

    def path(self, name: str) -> str:
        return (self.root / name).path

    def folder(self, name: str) -> "Workspace":
        return Workspace(self.spark, self.path(name))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table `name` and read it back."""
        return write_table(df, self.path(name), partition_by)

    def write_report(
        self, name: str, rows: Iterable[Mapping], schema: str
    ) -> DataFrame:
        """Overwrite the table `name` with a small set of local rows and read it back."""
        (self.root / name).write_table(arrow_table(rows, schema))
        return self.spark.read.schema(schema).parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def claim(
        self, job: str, data_dir: str, tables: Sequence[str], **settings: object
    ) -> None:
        """Record the job, input versions and settings; raise if they differ from a previous run."""
        inputs = [
            Location(self.spark, table_path(data_dir, name)).version()
            for name in tables
        ]
        manifest = json.dumps(
            {"job": job, "inputs": inputs, "settings": settings}
        ).encode()
        if not (self.root / _RUN_MARKER_FILE).exists():
            self.root.publish(_RUN_MARKER_FILE, manifest)
        elif (
            previous_manifest := (self.root / _RUN_MARKER_FILE).read_bytes()
        ) != manifest:
            message = f"{self.root.path} holds a run with other input or other settings"
            raise ValueError(
                f"{message}; choose a new folder. It was {previous_manifest.decode()}"
            )

    def stage(self, name: str, stage_fn: Callable[[], object]) -> None:
        """Run `stage_fn` unless the stage `name` is already marked complete in this workspace."""
        marker_dir = self.root / "_finished"
        if not (marker_dir / name).exists():
            stage_fn()
            marker_dir.publish(name)
