"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge list never
grows, and the number of iterations is logarithmic rather than linear in the path length.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from settlebook.operators.skew import skew_join
from settlebook.runtime.scratch import materialize, materialize_steps


def connected_components(df: DataFrame) -> DataFrame:
    """Map each connected `node` to the minimum node of its `component`, omitting that root node.

    `df` has two columns holding the non-null endpoints of undirected edges.
    """
    endpoint_cols = df.columns
    edges = df.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    edges = materialize(edges.filter("high <> low").distinct())
    while not _is_star_forest(edges):
        edges = materialize_steps(df.sparkSession, partial(_run_star_iteration, edges))
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _run_star_iteration(edges: DataFrame) -> DataFrame:
    return _small_star(materialize(_large_star(edges)))


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined_df = skew_join(edges, _min_neighbours(edges, "low"), "low", "left")
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = skew_join(edges, _min_neighbours(edges, "high"), "high")
    return joined_df.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    is_unconverged = F.max("is_high") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
