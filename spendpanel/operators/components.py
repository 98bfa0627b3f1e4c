"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from spendpanel.operators.joins import null_safe_join, with_group_aggregates
from spendpanel.runtime import RollingCheckpoint


def with_connected_component(
    nodes: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the smallest node in each node's connected component.

    ``edges`` has two node columns. Edge direction, duplicates, self-loops and edges with a null
    endpoint are ignored.
    """
    components = _contract_to_stars(edges).toDF(node_col, output_col)
    return null_safe_join(nodes, components, [node_col], "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )


def _contract_to_stars(raw_edges: DataFrame) -> DataFrame:
    """Contract each component to a star rooted at its smallest node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, a chain of n nodes takes about
    log n iterations, and no step collects a node's neighbours into a single task.
    """
    ordered = raw_edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    checkpoint = RollingCheckpoint()
    edges = checkpoint.store(ordered.filter("high > low").distinct())
    while not _is_forest_of_stars(edges):
        edges = checkpoint.store(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    joined = null_safe_join(edges, min_neighbours, ["low"], "left")
    return joined.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_neighbour = with_group_aggregates(edges, ["high"], smallest=F.min("low"))
    return with_min_neighbour.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    violation_flags = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1").alias("tangled")
    )
    return violation_flags.filter("tangled").count() == 0
