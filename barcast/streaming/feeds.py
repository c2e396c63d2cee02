"""Feeding stores from folders in which files land, and replaying stored tables into them."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, lpad, percentile_approx

from barcast.incremental.store import Store
from barcast.runtime import cached
from barcast.sources.tables import SCHEMAS, read_table
from barcast.sources.workspace import Workspace

DEFAULT_NUM_BATCHES = 3

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Feed:
    """Some `columns` of an input table, whose rows arrive in the order of the SQL `arrival`."""

    table: str
    arrival: str
    columns: Sequence[str] = ()

    def stream(
        self, spark: SparkSession, landing: str, batch_bytes: int = 0
    ) -> DataFrame:
        """A stream of the Parquet files that land anywhere below `<landing>/<table>`.

        With `batch_bytes`, a backlog comes in batches of about that size, oldest files first.
        """
        reader = spark.readStream.schema(SCHEMAS[self.table]).option(
            "recursiveFileLookup", True
        )
        if batch_bytes:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        return reader.parquet(f"{landing}/{self.table}").selectExpr(
            *self.columns or "*"
        )


def process_available_batches(
    stream: DataFrame, store: Store, stateful: bool = False
) -> None:
    """Commit everything that has landed since the last call, and then stop.

    A commit is labelled with its batch number. When Spark repeats a batch after a stop, the label
    tells whether it was already taken in, so no row is lost or doubled. A `stateful` stream is one
    for which Spark keeps state, so that each batch has to be computed exactly once.
    """

    def commit_once(batch: DataFrame, number: int) -> None:
        if number > int(store.last_label or -1):
            store.commit(batch, label=str(number))

    def compute_then_commit(batch: DataFrame, number: int) -> None:
        with cached(batch):
            if batch.count():
                commit_once(batch, number)

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", (store.root / "_stream").path)
        .trigger(availableNow=True)
        .foreachBatch(compute_then_commit if stateful else commit_once)
    )
    with _disable_no_data_batches(stream.sparkSession):
        query = writer.start()
    query.awaitTermination()


@contextmanager
def _disable_no_data_batches(spark: SparkSession) -> Iterator[None]:
    """Queries started here expire old state with their next rows, not in a batch of its own."""
    setting = "spark.sql.streaming.noDataMicroBatches.enabled"
    with _query_start_lock:
        earlier = spark.conf.get(setting)
        spark.conf.set(setting, False)
        try:
            yield
        finally:
            spark.conf.set(setting, earlier)


def replay[S: Store](
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[Feed],
    follow: Callable[[SparkSession, str, str], S],
    output: str | None,
    batches: int,
    **settings: object,
) -> S:
    """Run stored tables through a streaming job, as if they were arriving now.

    The table of each feed is cut into `batches` slices along its order of arrival. The slices
    land one after another, and `follow(spark, landing, output)` is restarted from its checkpoint
    for each. A replay that was stopped goes on with the slices that have not landed, unless its
    input, `batches` or the `settings` that `follow` depends on have changed.
    """
    workspace = Workspace(spark, output)
    tables = [feed.table for feed in feeds]
    workspace.claim(follow.__name__, data_dir, tables, batches=batches, **settings)
    waiting = workspace.folder("waiting")
    landing = workspace.folder("landing")

    def cut_into_slices() -> None:
        for feed in feeds:
            rows = read_table(spark, data_dir, feed.table, feed.columns)
            sliced = rows.withColumn(
                "slice", _batch_label(rows, expr(feed.arrival), batches)
            )
            waiting.write(feed.table, sliced, partition_by=["slice"])
            (landing.root / feed.table).make_folder()

    workspace.stage("sliced", cut_into_slices)
    slices = {feed.table: (waiting.root / feed.table).names() for feed in feeds}
    while True:
        for table, names in slices.items():
            if names:
                name = names.pop(0)
                (waiting.root / table / name).move_to(landing.root / table / name)
        store = follow(spark, landing.root.path, workspace.root.path)
        if not any(slices.values()):
            return store


def _batch_label(rows: DataFrame, order: Column, batches: int) -> Column:
    """Names that sort in the order of arrival, for slices of about equal size."""
    shares = [number / batches for number in range(1, batches + 1)]
    ends = rows.select(percentile_approx(order, shares, 100)).scalar()
    number = sum(
        ((order > ends[index]).cast("int") for index in range(batches - 1)), lit(0)
    )
    return lpad(number.cast("string"), len(str(batches)), "0")
