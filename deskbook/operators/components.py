"""Connected components using alternating large-star and small-star operations.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows
logarithmically with component size rather than with path length, and the edge count never increases.
"""

from pyspark.sql import DataFrame

from deskbook.functions.columns import named_columns
from deskbook.operators.joins import skew_aware_join
from deskbook.storage.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each connected `node` with its component's minimum node as `root`."""
    src_col, dst_col = edge_list.columns
    edges = edge_list.selectExpr(
        f"greatest({src_col}, {dst_col}) AS high", f"least({src_col}, {dst_col}) AS low"
    )
    edges = materialize(edges.filter("high != low").distinct(), "edges")
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges.selectExpr(
        "explode(array(high, low)) AS node", "low AS root"
    ).distinct()


def _find_min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(*named_columns(least_low="min(low)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _find_min_neighbour(edges).withColumnRenamed("high", "low")
    return skew_aware_join(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(least_low, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    joined_df = skew_aware_join(edges, _find_min_neighbour(edges), ["high"])
    return joined_df.selectExpr(
        "if(low = least_low, high, low) AS high", "least_low AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node is either a root or has exactly one edge, which points to a root."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, leads_down)"
    )
    nodes = endpoints.groupBy("node").agg(
        *named_columns(unsettled="bool_or(leads_down) AND count(*) > 1")
    )
    return nodes.filter("unsettled").isEmpty()
