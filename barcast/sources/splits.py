"""Read and write training, validation and test data, partitioned by split."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from barcast.operators.splits import SPLITS
from barcast.sources.files import Location
from barcast.sources.workspace import write_table

_SCHEMA_FILE = "_schema.json"

# Unrecognized split names share one partition. As directory names, they could be too long, create
# too many partitions, or collide on a case-insensitive file system.
_FOLDER, _STRAYS = "subset", "other"


def write_splits(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path`, partitioned by split, and read it back."""
    partition_col = when(col("split").isin(*SPLITS), col("split")).otherwise(_STRAYS)
    stored_df = write_table(
        df.withColumn(_FOLDER, partition_col), path, partition_by=[_FOLDER]
    )
    # Save the schema, since an empty table has no data files to infer it from.
    (Location(df.sparkSession, path) / _SCHEMA_FILE).write_bytes(
        stored_df.schema.json().encode()
    )
    return stored_df.drop(_FOLDER)


def read_split(spark: SparkSession, path: str, *splits: str) -> DataFrame:
    """Read the given splits, using partition pruning to skip the others."""
    schema = StructType.fromJson(
        json.loads((Location(spark, path) / _SCHEMA_FILE).read_bytes())
    )
    partitions = [split if split in SPLITS else _STRAYS for split in splits]
    df = spark.read.schema(schema).parquet(path)
    return df.filter(col(_FOLDER).isin(partitions) & col("split").isin(*splits)).drop(
        _FOLDER
    )
