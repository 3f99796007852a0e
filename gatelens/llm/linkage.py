"""Shared similarity join utilities: duplicate grouping, tiled candidate comparison, and connected components.

Rows with identical content form an equivalence *class*, which is compared once. Candidate classes share a *bucket*.
Each bucket is split into blocks of bounded size, and a *tile* is one block or a pair of blocks. For each class, a
tile emits its link count and one edge to the smallest class connected to it. Pairs are never materialised as rows.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.operators.lookups import HOT_ROWS, join_salted
from gatelens.runtime import (
    SHUFFLE_PARTITIONS_SETTING,
    checkpoint,
    scratch_table,
    repartition_for_compute,
)

_NODE = "struct<id: bigint, digest: binary>"
_PROBE_INTERVAL = 64


def with_leaders(entries: DataFrame) -> DataFrame:
    """Return the ``(member, key)`` entries that share a key, with its approximate ``count`` and a ``leader`` member.

    ``entries`` must be materialised. Entries with hot keys are not shuffled, and the rest are shuffled once. Hot keys
    are detected by sampling members, and the most frequent (at most four per partition) are broadcast with their
    leaders.
    """
    num_partitions = int(entries.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))
    sample = entries.filter(f"pmod(xxhash64(member), {_PROBE_INTERVAL}) = 0").groupBy(
        "key"
    )
    key_stats = sample.agg(
        F.expr(f"{_PROBE_INTERVAL} * count(*) AS count"),
        F.expr("min(member) AS leader"),
    )
    top_keys = (
        key_stats.filter(f"count >= {HOT_ROWS}")
        .orderBy(F.desc("count"), "key")
        .limit(4 * num_partitions)
    )
    hot_keys = F.broadcast(checkpoint(top_keys))
    non_hot_entries = entries.join(hot_keys, "key", "left_anti").selectExpr(
        "*",
        "count(*) OVER (PARTITION BY key) AS count",
        "min(member) OVER (PARTITION BY key) AS leader",
    )
    return non_hot_entries.filter("count > 1").unionByName(
        entries.join(hot_keys, "key")
    )


def compare_in_tiles(
    members: DataFrame, compare: Callable[[pa.Table, np.ndarray], np.ndarray]
) -> DataFrame:
    """Return each linked class's ``node``, linked row count (``links``) and component ``root``, once per tile.

    Each member has ``id``, ``digest`` and ``copies``, and belongs to a ``block`` within a ``bucket``. That block is
    compared with the blocks in ``partners``. ``compare`` takes a tile's members and a square mask of the candidate
    pairs assigned to the tile, and returns a mask of the pairs that match.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by(
            [("id", "ascending"), ("digest", "ascending")]
        ).combine_chunks()
        blocks = tile["block"].to_numpy()
        ranks = np.arange(len(tile)) if tile["low"][0] == tile["high"][0] else blocks
        pair_mask = ranks[:, None] < ranks
        if pair_mask.any():
            pair_mask = compare(tile, pair_mask)
            pair_mask |= pair_mask.T
        link_counts = np.broadcast_to(tile["copies"].to_numpy(), pair_mask.shape).sum(
            axis=1, where=pair_mask
        )
        matched = np.flatnonzero(link_counts)
        nodes = pa.StructArray.from_arrays(
            [tile["id"].chunk(0), tile["digest"].chunk(0)], ["id", "digest"]
        )
        return pa.table(
            {
                "node": nodes.take(matched),
                "root": nodes.take(_find_component_roots(pair_mask, matched)),
                "links": link_counts[matched],
            }
        )

    exploded = members.withColumn("partner", F.explode("partners"))
    tiled = exploded.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    tiles = repartition_for_compute(
        tiled.drop("partner", "partners"), "bucket", "low", "high"
    )
    return tiles.groupBy("bucket", "low", "high").applyInArrow(
        compare_tile, f"node {_NODE}, root {_NODE}, links bigint"
    )


def clique_links(members: DataFrame) -> DataFrame:
    """Return tile links without comparisons, for materialised members where each ``bucket`` is a known clique."""
    nodes = members.selectExpr("bucket", "struct(id, digest) AS node", "copies")
    agg_exprs = map(
        F.expr, ("min(node) AS root", "sum(copies) AS total", "count(*) AS count")
    )
    cliques = scratch_table(nodes.groupBy("bucket").agg(*agg_exprs))
    joined = join_salted(nodes, cliques, ["bucket"], counts=cliques, stored=True)
    return joined.selectExpr("node", "root", "total - copies AS links")


def with_components(
    df: DataFrame, classes: DataFrame, tile_links: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to materialised rows that have an ``id`` and a class ``digest``.

    ``classes`` holds the minimum ``id`` and number of ``copies`` per digest. Rows with a null digest have no links.
    """
    links = scratch_table(tile_links)
    labels = components(links.selectExpr("node AS a", "root AS b"))
    duplicates = classes.filter("copies > 1")
    class_stats = (
        duplicates.selectExpr("digest", "copies - 1 AS links", "id AS reached")
        .union(links.select("node.digest", "links", "node.id"))
        .union(labels.selectExpr("node.digest", "0L", "component.id"))
        .groupBy("digest")
        .agg(F.expr("sum(links) AS links"), F.expr("min(reached) AS reached"))
    )
    counts = duplicates.selectExpr("digest", "copies AS count")
    joined = join_salted(
        df.filter("digest IS NOT NULL"),
        class_stats,
        ["digest"],
        "left",
        counts,
        stored=True,
    )
    all_rows = joined.unionByName(df.filter("digest IS NULL"), allowMissingColumns=True)
    component_exprs = (
        "coalesce(links, 0) AS n_links",
        "coalesce(reached, id) AS component_id",
    )
    return all_rows.selectExpr(*df.columns, *component_exprs)


def components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of edges ``(a, b)``, returning each non-root ``node`` and its ``component``.

    A component is identified by its root, the smallest node in it. A node's parent is the minimum of its smaller
    neighbours. Each iteration redirects parent edges to the grandparent and moves other edges to the parents of their
    endpoints, halving path lengths (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected
    Components", 2019). The graph is never collected to the driver, regardless of size.
    """
    while True:
        oriented = edges.filter("a <> b").selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS component"
        )
        links = scratch_table(oriented.distinct())
        endpoints = links.selectExpr(
            "stack(2, node, component, component, NULL) AS (node, smaller)"
        ).groupBy("node")
        hubs = scratch_table(
            endpoints.agg(
                F.expr("min(smaller) AS parent"), F.expr("count(*) AS count")
            ).filter("count > 1")
        )
        internal_nodes = hubs.filter("parent IS NOT NULL").select("node", "parent")
        if internal_nodes.isEmpty():
            return links
        parent_lookup = internal_nodes.toDF("component", "above")
        counts = hubs.withColumnRenamed("node", "component")
        with_parents = join_salted(
            links, parent_lookup, ["component"], "left", counts, stored=True
        )
        edges = join_salted(
            with_parents,
            internal_nodes,
            ["node"],
            "left",
            hubs.filter("parent IS NOT NULL"),
        ).selectExpr(
            "IF(parent <> component, parent, node) AS a",
            "coalesce(above, component) AS b",
        )


def _find_component_roots(adjacency: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given a symmetric adjacency matrix and ascending nodes."""
    roots = np.full(len(adjacency), -1)
    for start_node in nodes:
        frontier = [start_node] if roots[start_node] < 0 else []
        while len(frontier):
            roots[frontier] = start_node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots[nodes]
