"""SparkSession setup for running jobs from the command line."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Cluster configuration comes from `spark-submit` and `conf`."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Capturing a call site for every column expression slows query planning on wide tables.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**defaults, **(conf or {})}).getOrCreate()
