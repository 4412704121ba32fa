"""Connected components by alternating large-star and small-star passes.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long
paths contract geometrically rather than one edge per iteration, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr

from queuetally.workspace import materialize


def connected_components(input_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where ``root`` is the smallest node in its component.

    ``input_df`` has two columns, the endpoints of an undirected edge. A node absent from the result is its own root.
    """
    endpoints_df = input_df.toDF("one", "other").filter("one != other")
    edges_df = materialize(
        endpoints_df.selectExpr(
            "greatest(one, other) AS high", "least(one, other) AS low"
        )
    )
    while True:
        edges_df = materialize(
            _large_star(materialize(_small_star(edges_df))).distinct()
        )
        if _is_star_forest(edges_df):
            return edges_df.toDF("node", "root")


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    # Materialize the aggregate so that the join can split a skewed, high-degree node across tasks.
    joined_df = edges_df.join(
        materialize(_min_neighbours(edges_df)), expr("low = node"), "left"
    )
    return joined_df.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = edges_df.join(_min_neighbours(edges_df), expr("high = node"))
    return joined_df.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node is either a leaf with a single edge to its root, or has only incoming edges."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, points)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        bool_or("points").alias("points"), count("*").alias("n_edges")
    )
    return degrees_df.filter("points AND n_edges > 1").isEmpty()
