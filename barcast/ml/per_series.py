"""Train one network per series.

Short series train in parallel, each entirely within one task, while the shards of a long series
are distributed across the cluster. Both paths use the same sharding and averaging, so length only
determines where training runs. Networks are never collected to the driver during training.
"""

import pickle
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Row
from pyspark.sql.functions import arrays_zip, col, get, lit, posexplode

from barcast import config
from barcast.columns import scaled_column_names
from barcast.functions.numeric import double_array
from barcast.ml.catalog import LAYERS, RANGES, Catalog, to_layer_rows, new_save
from barcast.ml.epochs import Run, TrainingSettings, train_epochs, train_on_executors
from barcast.ml.shards import LocalShards, ResidentShards, as_examples
from barcast.operators.joins import join_lookup
from barcast.operators.scaling import as_scaler, group_ranges, scale_by_group
from barcast.runtime import ship_package
from barcast.sources.tables import SCHEMAS, arrow_table, table_path
from barcast.sources.workspace import materialize, write_table

# Number of long series trained together. Limits the names and ranges embedded in one query plan.
_SERIES_BATCH_SIZE = 128

# Series lengths are heavily skewed, so use more tasks than the usual shuffle partition count.
_TASKS_PER_PARTITION = 4

_TRAINED_LAYERS_SCHEMA = f"{SCHEMAS[LAYERS]}, best_epoch int"


def train_each_series(
    df: DataFrame,
    series_col: str,
    time_col: str,
    columns: Sequence[str],
    settings: TrainingSettings,
    path: str,
) -> tuple[Catalog, DataFrame]:
    """Scale and train each series independently, saving its best network to `path` by series name.

    `df` must have a `split` column, and `columns` lists its unscaled target and features. Returns
    the saved models and the `best_epoch` of each `model_name`.
    """
    spark = df.sparkSession
    ship_package(spark)
    ranges = materialize(group_ranges(df, columns, [series_col]))
    scaled_df = scale_by_group(df, ranges, columns, [series_col], time_col)
    examples = as_examples(
        scaled_df,
        col(series_col),
        [time_col],
        double_array(scaled_column_names(columns)),
    )
    ranges = ranges.withColumnRenamed(series_col, "model_name")
    sizes = (
        examples.groupBy("model_name")
        .count()
        .filter(col("count") > config.group_rows(spark))
    )
    long_series = materialize(sizes.join(ranges, "model_name"))
    empty_layers = arrow_table([], _TRAINED_LAYERS_SCHEMA)

    def init_run(range_row: Mapping | Row) -> Run:
        scaler = as_scaler(columns, range_row["lows"], range_row["highs"])
        return Run.start(len(columns) - 1, settings, scaler)

    def train_short_series(
        series_examples: pa.Table, series_ranges: pa.Table
    ) -> pa.Table:
        if not len(series_examples):
            return empty_layers
        (range_row,) = series_ranges.to_pylist()
        name = range_row["model_name"]
        shards = LocalShards(
            series_examples, settings.count_shards(len(series_examples))
        )
        return _get_best_layers(
            name, dict(train_epochs(shards, {name: init_run(range_row)}))[name]
        )

    def train_long_series(batch: Mapping[str, Row], output_path: str) -> None:
        shard_counts = {
            name: settings.count_shards(row["count"]) for name, row in batch.items()
        }
        n_epochs = settings.count_epochs(len(columns) - 1)
        with (
            ResidentShards(examples, shard_counts) as shards,
            train_on_executors(
                shards, lambda name: init_run(batch[name]), n_epochs
            ) as runs,
        ):
            runs.mapInArrow(_extract_best_layers, _TRAINED_LAYERS_SCHEMA).write.mode(
                "append"
            ).parquet(output_path)

    def group_by_series(input_df: DataFrame) -> GroupedData:
        n_tasks = _TASKS_PER_PARTITION * config.get_shuffle_partitions(spark)
        return input_df.repartition(n_tasks, "model_name").groupBy("model_name")

    long_names = long_series.select("model_name")
    short_df = join_lookup(
        examples, long_names, ["model_name"], "example_id", "left_anti"
    )
    trained_df = (
        group_by_series(short_df)
        .cogroup(group_by_series(ranges))
        .applyInArrow(train_short_series, _TRAINED_LAYERS_SCHEMA)
    )
    with new_save(spark, path) as save_dir:
        layers_path = table_path(save_dir, LAYERS)
        write_table(trained_df, layers_path)
        for batch in batched(long_series.toLocalIterator(), _SERIES_BATCH_SIZE):
            train_long_series({row["model_name"]: row for row in batch}, layers_path)
        stored_ranges = write_table(
            _to_range_rows(ranges, columns), table_path(save_dir, RANGES)
        )

    stored_layers = spark.read.schema(_TRAINED_LAYERS_SCHEMA).parquet(layers_path)
    best_epochs = stored_layers.filter("layer = 1").select("model_name", "best_epoch")
    return Catalog(stored_layers.drop("best_epoch"), stored_ranges), best_epochs


def _get_best_layers(name: str, run: Run) -> pa.Table:
    layers = to_layer_rows(name, run.best)
    epoch = pa.scalar(run.best_scores["epoch"], pa.int32())
    return layers.append_column("best_epoch", pa.repeat(epoch, len(layers)))


def _extract_best_layers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, run in zip(batch["model_name"], batch["state"], strict=True):
            yield from _get_best_layers(
                name.as_py(), pickle.loads(run.as_buffer())
            ).to_batches()


def _to_range_rows(ranges: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode the output of `group_ranges` into rows of the `scaler_ranges` table."""
    bounds = posexplode(arrays_zip("lows", "highs")).alias("pos", "ends")
    return ranges.select("model_name", bounds).select(
        "model_name",
        "pos",
        get(lit(list(columns)), "pos").alias("feature"),
        col("ends.lows").alias("min_value"),
        col("ends.highs").alias("max_value"),
    )
