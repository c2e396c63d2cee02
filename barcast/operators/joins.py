"""Join a DataFrame to a lookup table when the join keys may be skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from barcast import config

SALT_COL = "_salt"

# Only this many of the largest keys are salted, which keeps their list small enough to broadcast.
# Any other key holds less than a hundred-thousandth of the rows, and is joined without salt.
_MAX_HOT_KEYS = 2**17


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a `lookup` that has few rows per key, using null-safe key equality.

    The lookup is measured first and broadcast if it is small. Otherwise both sides are shuffled,
    and hot keys are salted with a hash of the `salt_by` column. `how` is `inner`, `left`,
    `left_semi` or `left_anti`.
    """
    can_broadcast = fits_broadcast(lookup)
    df = df.withColumn("_key", struct(*keys))
    lookup = lookup.withColumn("_key", struct(*keys)).drop(*keys)
    if can_broadcast:
        return df.join(broadcast(lookup), "_key", how).drop("_key")
    df, lookup = salt_hot_keys(df, lookup, "_key", salt_by)
    return df.join(lookup.hint("merge"), ["_key", SALT_COL], how).drop("_key", SALT_COL)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether `df`, serialized as JSON, fits within the configured broadcast threshold."""
    n_bytes = df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0]
    return (n_bytes or 0) <= config.get_broadcast_threshold(df.sparkSession)


def salt_hot_keys(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT_COL` to both sides to bound the number of `df` rows per key and salt.

    A hot key's lookup rows are replicated for each of its salts. All other keys get salt 0.
    """
    spark = df.sparkSession
    hot_keys = broadcast(
        df.groupBy(key)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > config.group_rows(spark))
        .orderBy(desc("_rows"), key)
        .limit(_MAX_HOT_KEYS)
        .select(key, ceil(col("_rows") / config.segment_rows(spark)))
        .toDF("_hot_key", "_salts")
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(hot_keys, col(key).eqNullSafe(col("_hot_key")), "left")
        return joined.withColumn(SALT_COL, salt).drop(*hot_keys.columns)

    n_salts = coalesce("_salts", lit(1))
    all_salts = explode(sequence(lit(0).cast("bigint"), n_salts - 1))
    return add_salt(df, pmod(xxhash64(salt_by), n_salts)), add_salt(lookup, all_salts)
