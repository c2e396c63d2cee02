"""Connected components by alternating small-star and large-star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from barcast.llm.frames import Stage, salted_join


def find_connected_components(edges_df: DataFrame, stage: Stage) -> DataFrame:
    """Map each node to its component's minimum node, given edges from `high` to a smaller `low`.

    The minimum node itself has no row. The iteration count is logarithmic in the length of the
    longest chain, the edge count never grows, and salting spreads high-degree nodes across tasks.
    """
    use_small_star = False
    while True:
        edges_df = stage(edges_df.distinct())
        inner_nodes_df = stage(_find_inner_nodes(edges_df))
        needs_small_star, needs_large_star = inner_nodes_df.selectExpr(
            "any(n_lower > 1)", "any(n_rows > n_lower)"
        ).first()
        if not (needs_small_star or needs_large_star):
            return edges_df
        use_small_star = needs_small_star and not (use_small_star and needs_large_star)
        edges_df = (
            _small_star(edges_df, inner_nodes_df)
            if use_small_star
            else _large_star(edges_df, inner_nodes_df)
        )


def _find_inner_nodes(edges_df: DataFrame) -> DataFrame:
    """Return nodes that are neither a star's centre nor a leaf, with their minimum neighbour."""
    return (
        edges_df.selectExpr("stack(2, high, low, low, NULL) AS (node, lower)")
        .groupBy("node")
        .agg(
            count("*").alias("n_rows"),
            count("lower").alias("n_lower"),
            F.min("lower").alias("least"),
        )
        .filter("n_lower > 0 AND n_rows > 1")
    )


def _small_star(edges_df: DataFrame, inner_nodes_df: DataFrame) -> DataFrame:
    """Connect each node's smaller neighbours to its minimum neighbour."""
    joined_df = salted_join(
        edges_df,
        inner_nodes_df.withColumnRenamed("node", "high"),
        ["high"],
        ["low"],
        "left",
    )
    return joined_df.selectExpr(
        "if(least < low, low, high) AS high", "coalesce(least, low) AS low"
    )


def _large_star(edges_df: DataFrame, inner_nodes_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined_df = salted_join(
        edges_df,
        inner_nodes_df.withColumnRenamed("node", "low"),
        ["low"],
        ["high"],
        "left",
    )
    return joined_df.selectExpr("high", "coalesce(least, low) AS low")
