"""Size limits, read from the Spark session config so they can be tuned with `--conf`."""

from pyspark.sql import SparkSession

SEGMENT_ROWS_KEY = "spark.barcast.segmentRows"
BROADCAST_BYTES_KEY = "spark.barcast.broadcastBytes"


def segment_rows(spark: SparkSession) -> int:
    """Return the rows per segment used to split a long series or a hot key across tasks."""
    return int(spark.conf.get(SEGMENT_ROWS_KEY, "50000"))


def group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key to process in a single task."""
    return 2 * segment_rows(spark)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, for broadcasting a lookup table or model set."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(16 * 2**20)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
