"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in component size, even for a chain. A node's neighbours are only
aggregated and joined, never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendline.llm.workspace import CheckpointFn
from spendline.operators.frames import prepare_skew_join


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return prepare_skew_join(
        edges.groupBy(F.col("high").alias(join_key)).agg(F.min("low").alias("least"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges, "high"), "high")
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or a leaf connected to exactly one centre."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("sum(is_high) + 1 - min(is_high) AS roles"))
        .filter("roles > 1")
        .count()
        == 0
    )


def connected_components(input_edges: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the minimum ID in its ``component``.

    The minimum node of each component is omitted from the result.
    """
    pairs = input_edges.toDF("one", "other").filter("one != other")
    edges = checkpoint(
        pairs.selectExpr(
            "greatest(one, other) AS high", "least(one, other) AS low"
        ).distinct()
    )
    while not _has_converged(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")
