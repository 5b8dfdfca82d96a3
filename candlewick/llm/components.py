"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from candlewick.operators.skew import salted_join
from candlewick.runtime import checkpoint


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``doc_id, component_id`` for each non-root node. A component's root is its minimum ID, used as its label.

    ``pairs`` has two ID columns. The edge count never grows, chains converge in logarithmically many steps, and
    each step is checkpointed. A node's neighbours are only aggregated to their minimum, never collected into a list.
    """
    edges = pairs.toDF("one", "other").selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )
    edges = checkpoint(edges.filter("high != low").distinct())
    while not _is_forest_of_stars(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges.toDF("doc_id", "component_id")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges).withColumnRenamed("high", "low")
    return salted_join(edges, min_neighbours_df, ["low"], "left", "high").selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    joined_df = salted_join(edges, _min_neighbours(edges), ["high"], "inner", "low")
    return joined_df.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    return (
        not endpoints_df.groupBy("node")
        .agg(expr("bool_or(is_high) AND count(*) > 1 AS inside"))
        .filter("inside")
        .count()
    )
