"""Deduplication of versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number


def latest(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Deduplicate by `keys`, keeping the entire row with the highest `version`.

    Spark applies the limit in each task before the shuffle, so even a heavily duplicated key
    shuffles only one row per task.
    """
    version_window = Window.partitionBy(*keys).orderBy(desc(version))
    ranked_df = df.withColumn("_revision", row_number().over(version_window))
    return ranked_df.filter("_revision = 1").drop("_revision")
