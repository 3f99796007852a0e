"""Exact 2D neighbour searches that are robust to spatial skew.

Points with identical coordinates are first deduplicated into weighted *locations*. These are partitioned into
compact *tiles* of bounded size by sort-tile-recursive packing (Leutenegger, Lopez and Edgington, 1997): into strips
by ``q``, then into tiles by ``s``. Spark joins tiles on their bounding boxes, and NumPy computes distances for one
tile pair at a time. The pairwise cross join of points is never materialised as rows.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.functions.geometry import (
    BOUNDING_BOX,
    max_squared_distance,
    min_squared_distance,
)
from gatelens.functions.numbers import double
from gatelens.operators.lookups import join_lookup
from gatelens.runtime import checkpoint, get_parallelism, repartition_for_compute

_MIN_TILE_SIZE = 256
_TILES_PER_PARTITION = 4
_BLOCK_SIZE = 64


@dataclass(frozen=True)
class Tiling:
    """Tiles with the columns ``tile``, ``strip``, ``box`` and the parallel arrays ``q``, ``s`` and ``weight``."""

    tiles: DataFrame
    location_count: int
    strips: int

    def locations(self) -> DataFrame:
        """Return one row per location, with its ``id``, ``tile``, ``q`` and ``s``."""
        exploded = self.tiles.selectExpr("tile", "posexplode(arrays_zip(q, s))")
        return exploded.selectExpr(
            f"{_location_id_sql('tile', 'pos')} AS id", "tile", "col.q", "col.s"
        )

    def pairs_within(self, query_tiles: DataFrame) -> DataFrame:
        """Pair each query tile with every ``partner`` tile within squared distance ``reach`` of its ``box``."""
        extents = (
            self.tiles.groupBy("strip")
            .agg(F.min("box.q_low"), F.max("box.q_high"))
            .collect()
        )
        strips = ", ".join(
            f"({strip}, {double(low)}, {double(high)})" for strip, low, high in extents
        )
        strips_in_range = f"""filter(CAST(array({strips}) AS array<struct<strip: int, low: double, high: double>>),
                             other -> pow(greatest(other.low - box.q_high, box.q_low - other.high, 0), 2) <= reach)"""
        probes = query_tiles.selectExpr(
            "tile", "box", "reach", f"explode({strips_in_range}.strip) AS strip"
        )
        partners = self.tiles.selectExpr(
            "strip", "tile AS partner", "box AS partner_box"
        )
        candidate_pairs = join_lookup(probes, partners, ["strip"], size=self.strips**2)
        return candidate_pairs.where(
            f"{min_squared_distance('box', 'partner_box')} <= reach"
        )

    def with_contents(self, pairs: DataFrame, tile_data: DataFrame) -> DataFrame:
        """Join each tile pair to its partner's arrays, and to ``tile_data`` on ``tile``."""
        partners = self.tiles.selectExpr(
            "tile AS partner", *(f"{x} AS partner_{x}" for x in ("q", "s", "weight"))
        )
        joined = pairs.select("tile", "partner").join(
            partners.hint("shuffle_hash"), "partner"
        )
        return repartition_for_compute(joined, "tile").join(
            tile_data.hint("shuffle_hash"), "tile"
        )

    def to_points(
        self, points: DataFrame, by_location: DataFrame, column: str
    ) -> DataFrame:
        """Left-join a per-location ``column`` onto the points; unmatched points get null."""
        joined = join_lookup(
            points,
            by_location.select("q", "s", column),
            ["q", "s"],
            "left",
            self.location_count,
        )
        return joined.select(*points.columns, column)


def pack_tiles(points: DataFrame, max_tile_size: int) -> Tiling:
    """Pack distinct locations into tiles of about ``max_tile_size``, or smaller if needed to use all cores."""
    locations = checkpoint(points.groupBy("q", "s").agg(F.expr("count(*) AS weight")))
    count = locations.count()
    size_for_parallelism = count // (
        _TILES_PER_PARTITION * get_parallelism(points.sparkSession)
    )
    num_strips = max(
        1,
        math.ceil(
            math.sqrt(
                count / min(max_tile_size, max(size_for_parallelism, _MIN_TILE_SIZE))
            )
        ),
    )
    tiles = (
        locations.repartitionByRange(num_strips, "q", "s")
        .withColumn("strip", F.spark_partition_id())
        .selectExpr(
            "*",
            f"strip * {num_strips}L + ntile({num_strips}) OVER (PARTITION BY strip ORDER BY s, q) AS tile",
        )
        .groupBy("strip", "tile")
        .agg(
            F.expr(f"{BOUNDING_BOX} AS box"),
            F.expr("collect_list(struct(q, s, weight)) AS members"),
        )
        .selectExpr("tile", "strip", "box", "members.q", "members.s", "members.weight")
    )
    return Tiling(checkpoint(tiles), count, num_strips)


def count_neighbours(
    points: DataFrame, radius: float, tile_size: int = 8192
) -> DataFrame:
    """Add ``neighbours``: the exact number of points within ``radius``, including the point itself.

    A partner tile entirely within the radius of every point in a tile contributes its total weight without any
    pairwise comparisons. Only partially covered tiles are scanned, so the cost scales with the perimeter of the
    search circle rather than its area.
    """
    tiling = pack_tiles(points, tile_size)
    radius_sq = radius * radius
    pairs = tiling.pairs_within(
        tiling.tiles.selectExpr("tile", "box", f"{double(radius_sq)} AS reach")
    )
    fully_covered = f"{max_squared_distance('box', 'partner_box')} <= reach"

    @F.pandas_udf("array<bigint>")
    def sum_weights_udf(*arrays: pd.Series) -> pd.Series:
        return pd.Series(
            [
                _sum_weights_within_radius(*pair, radius_sq)
                for pair in zip(*arrays, strict=True)
            ]
        )

    boundary_counts = (
        tiling.with_contents(
            pairs.where(f"NOT {fully_covered}"), tiling.tiles.select("tile", "q", "s")
        )
        .select(
            "tile",
            F.posexplode(
                sum_weights_udf("q", "s", "partner_q", "partner_s", "partner_weight")
            ),
        )
        .groupBy(F.expr(f"{_location_id_sql('tile', 'pos')} AS id"))
        .agg(F.expr("sum(col) AS cut"))
    )
    totals = tiling.tiles.selectExpr(
        "tile AS partner", "aggregate(weight, 0L, (a, b) -> a + b) AS total"
    )
    interior_counts = (
        pairs.where(fully_covered)
        .join(totals, "partner")
        .groupBy("tile")
        .agg(F.expr("sum(total) AS whole"))
    )
    counts = (
        tiling.locations()
        .join(interior_counts, "tile", "left")
        .join(boundary_counts, "id", "left")
        .selectExpr("q", "s", "coalesce(cut, 0) + coalesce(whole, 0) AS neighbours")
    )
    return tiling.to_points(points, counts, "neighbours")


def nearest_neighbours(tiling: Tiling, k: int) -> DataFrame:
    """Return each location's ``k`` nearest other locations, as rows of ``id``, ``neighbour`` and ``distance``.

    The distance to the ``k``-th nearest neighbour in the same tile bounds the search radius, so most locations
    need no comparisons with other tiles.
    """

    @F.pandas_udf("array<double>")
    def search_bounds_udf(*arrays: pd.Series) -> pd.Series:
        return pd.Series(
            [
                _kth_nearest_squared_distance(q, s, k)
                for q, s in zip(*arrays, strict=True)
            ]
        )

    @F.pandas_udf(
        "position array<int>, partner_position array<int>, squared array<double>"
    )
    def knn_candidates_udf(*arrays: pd.Series) -> pd.DataFrame:
        candidates = [
            _knn_within_bound(*pair, k + 1) for pair in zip(*arrays, strict=True)
        ]
        return pd.DataFrame(
            candidates, columns=["position", "partner_position", "squared"]
        )

    bounded = checkpoint(
        repartition_for_compute(tiling.tiles, "tile").withColumn(
            "bound", search_bounds_udf("q", "s")
        )
    )
    pairs = tiling.pairs_within(
        bounded.selectExpr("tile", "box", "array_max(bound) AS reach")
    )
    return (
        tiling.with_contents(pairs, bounded)
        .withColumn(
            "found", knn_candidates_udf("q", "s", "bound", "partner_q", "partner_s")
        )
        .selectExpr(
            "tile",
            "partner",
            "inline(arrays_zip(found.position, found.partner_position, found.squared))",
        )
        .selectExpr(
            f"{_location_id_sql('tile', 'position')} AS id",
            f"{_location_id_sql('partner', 'partner_position')} AS neighbour",
            "sqrt(squared) AS distance",
        )
        .where("id <> neighbour")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY id ORDER BY distance, neighbour) AS rank",
        )
        .where(f"rank <= {k}")
        .drop("rank")
    )


def _location_id_sql(tile: str, position: str) -> str:
    return f"shiftleft({tile}, 24) + {position}"


def _squared_distances(
    q: np.ndarray, s: np.ndarray, other_q: np.ndarray, other_s: np.ndarray
) -> np.ndarray:
    """Return the ``(len(q), len(other_q))`` matrix of squared distances. In-place operations halve the runtime."""
    dist_sq = np.subtract.outer(q, other_q)
    delta_s = np.subtract.outer(s, other_s)
    dist_sq *= dist_sq
    dist_sq += np.square(delta_s, out=delta_s)
    return dist_sq


def _squared_distances_to_bbox(
    q: np.ndarray, s: np.ndarray, other_q: np.ndarray, other_s: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each location to the bounding box of ``other_q`` and ``other_s``."""
    return np.square(q - q.clip(other_q.min(), other_q.max())) + np.square(
        s - s.clip(other_s.min(), other_s.max())
    )


def _sum_weights_within_radius(
    q: np.ndarray,
    s: np.ndarray,
    other_q: np.ndarray,
    other_s: np.ndarray,
    weight: np.ndarray,
    radius_sq: float,
) -> np.ndarray:
    """For each location, sum the weights of the partner locations within squared distance ``radius_sq``.

    Applies the same bounding-box pruning to blocks that :func:`count_neighbours` applies to tiles.
    """
    totals = np.zeros(len(q), np.int64)
    num_splits = math.ceil(math.sqrt(len(other_q) / _BLOCK_SIZE))
    for strip in np.array_split(np.argsort(other_q), num_splits):
        for block in np.array_split(strip[np.argsort(other_s[strip])], num_splits):
            block_q, block_s = other_q[block], other_s[block]
            max_delta_q = np.maximum(q - block_q.min(), block_q.max() - q)
            max_delta_s = np.maximum(s - block_s.min(), block_s.max() - s)
            fully_covered = np.square(max_delta_q) + np.square(max_delta_s) <= radius_sq
            boundary = np.flatnonzero(
                ~fully_covered
                & (_squared_distances_to_bbox(q, s, block_q, block_s) <= radius_sq)
            )
            totals += fully_covered * weight[block].sum()
            totals[boundary] += (
                _squared_distances(q[boundary], s[boundary], block_q, block_s)
                <= radius_sq
            ) @ weight[block]
    return totals


def _kth_nearest_squared_distance(q: np.ndarray, s: np.ndarray, k: int) -> np.ndarray:
    """Return each location's squared distance to its ``k``-th nearest neighbour, or infinity if there are too few."""
    if len(q) <= k:
        return np.full(len(q), np.inf)
    return np.partition(_squared_distances(q, s, q, s), k, axis=1)[:, k].copy()


def _knn_within_bound(
    q: np.ndarray,
    s: np.ndarray,
    bound: np.ndarray,
    other_q: np.ndarray,
    other_s: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find up to ``k`` nearest partner locations within each location's squared distance ``bound``.

    Returns parallel arrays of location indices, partner indices and squared distances.
    """
    query_idx = np.flatnonzero(
        _squared_distances_to_bbox(q, s, other_q, other_s) <= bound
    )
    dist_sq = _squared_distances(q[query_idx], s[query_idx], other_q, other_s)
    nearest_idx = np.argpartition(dist_sq, min(k, len(other_q)) - 1, axis=1)[:, :k]
    dist_sq = np.take_along_axis(dist_sq, nearest_idx, axis=1)
    rows, columns = np.nonzero(dist_sq <= bound[query_idx, None])
    return (
        query_idx[rows].astype(np.int32),
        nearest_idx[rows, columns].astype(np.int32),
        dist_sq[rows, columns],
    )
