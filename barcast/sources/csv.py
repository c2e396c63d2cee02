"""CSV readers and writers that round-trip values losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Overwrite the CSV directory at `path`, with a header per file and microsecond timestamps."""
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS,
        sep=sep,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    sep: str = ",",
) -> DataFrame:
    """Read CSV files with a header and one record per line, so that large files are splittable.

    Without a `schema`, types are inferred from all rows, which costs an extra pass. Timestamps
    without an offset are interpreted as UTC. Files with mismatched headers raise an error.
    """
    return spark.read.options(
        **_CSV_OPTIONS,
        sep=sep,
        inferSchema=schema is None,
        enforceSchema=False,
        timeZone="UTC",
    ).csv(path, schema)


def read_export_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the header column names of a directory written by `write_csv`."""
    return spark.read.options(**_CSV_OPTIONS).csv(path).columns


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a directory written by `write_csv`, failing on a header mismatch or malformed record."""
    return spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        lineSep="\n",
        enforceSchema=False,
        mode="FAILFAST",
        # Only an unquoted empty field is null; the default would also read empty strings as null.
        nullValue="\0",
    ).csv(path, schema)


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV directory at `path` and read it back as a DataFrame."""
    write_csv(df, path)
    return read_export(df.sparkSession, path, df.schema)
