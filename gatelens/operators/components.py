"""Connected components of an undirected graph.

Large graphs are contracted by the alternating large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014), which converge in few iterations even for long chains. Graphs with at
most ``SMALL_GRAPH_EDGES`` edges skip the iteration and are labelled with union-find on the driver.
"""

from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.operators.lookups import join_lookup
from gatelens.runtime import checkpoint, create_small_df

SMALL_GRAPH_EDGES = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with its ``component``, identified by the component's smallest node.

    Use self-loops to include isolated nodes.
    """
    links = edges.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS component"
    ).distinct()
    local_links = links.take(SMALL_GRAPH_EDGES + 1)
    if len(local_links) <= SMALL_GRAPH_EDGES:
        return create_small_df(
            edges.sparkSession, _union_find(local_links).items(), links.schema
        )
    links = checkpoint(links)
    stars = links.filter("node <> component")
    while not _is_star_forest(stars):
        edge_count = stars.count()
        stars = checkpoint(
            _small_star(
                checkpoint(_large_star(stars, edge_count)), edge_count
            ).distinct()
        )
    nodes = links.selectExpr("explode(array(node, component)) AS node").selectExpr(
        "node", "node AS component"
    )
    return checkpoint(
        stars.union(nodes).groupBy("node").agg(F.expr("min(component) AS component"))
    )


def _large_star(links: DataFrame, size: int) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = links.groupBy(F.expr("node AS parent")).agg(
        F.expr("min(component) AS smallest")
    )
    joined = join_lookup(
        links.withColumnRenamed("component", "parent"),
        min_neighbours,
        ["parent"],
        "left",
        size,
    )
    return joined.selectExpr("node", "coalesce(smallest, parent) AS component")


def _small_star(links: DataFrame, size: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = links.groupBy("node").agg(F.expr("min(component) AS smallest"))
    return join_lookup(links, min_neighbours, ["node"], size=size).selectExpr(
        "IF(component = smallest, node, component) AS node", "smallest AS component"
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = links.selectExpr(
        "stack(2, node, true, component, false) AS (node, points)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(points) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def _union_find(links: Iterable[tuple[Hashable, Hashable]]) -> dict:
    parent: dict = {}

    def find_root(node: Hashable) -> Hashable:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in links:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
