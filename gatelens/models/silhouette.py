"""Approximate mean Euclidean silhouette score over all points, without computing all pairwise distances.

Each cluster is aggregated into grid cells with a weight, centroid and variance (``spread``). The plane is partitioned
into patches, and a task scores the fine cells of one patch. It uses fine cells for adjacent patches too, and doubles
the cell size with each ring of patches beyond them. Work per task is therefore logarithmic in the extent of the data.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from gatelens.functions.numbers import double
from gatelens.models.cells import squared_distances
from gatelens.runtime import checkpoint, repartition_for_compute

# A level-k patch is 2^(5 + k) fine cells wide. Distant patches are approximated by 2^3 coarse cells per side.
# Level -1 denotes level-0 patches at full resolution.
_PATCH_BITS, _COARSE_BITS, _FINE = 5, 3, -1
_DISTANCE_BATCH_SIZE = 1 << 18


def silhouette(clustered: DataFrame, resolution: float = 0.01) -> DataFrame:
    """Return one row with ``points``, ``group_count`` and the mean ``silhouette`` (null for fewer than two clusters).

    Fine cells have side length ``resolution``, and coarse cells are used only at a distance of at least eight side
    lengths. The error in a mean distance between cells is therefore at most ``0.71 * resolution`` or 0.3%, regardless
    of data size. For clusters 0.6 apart, as density-based clusters are, the default keeps the score error below 0.02.
    """
    indices = (
        F.expr(f"floor({axis} / {double(resolution)}) AS cell_{axis}") for axis in "qs"
    )
    points = clustered.selectExpr("cluster", "q", "s", "1L AS weight", "0D AS spread")
    cells = checkpoint(_merge_cells(points.groupBy("cluster", *indices)))
    width = (
        "coalesce(greatest(max(cell_q) - min(cell_q), max(cell_s) - min(cell_s)), 0)"
    )
    n_points, k, extent = cells.selectExpr(
        "coalesce(sum(weight), 0)", "count(DISTINCT cluster)", width
    ).first()
    pairs = _build_interaction_lists(
        cells, levels=max(1, math.ceil(math.log2(extent + 1)) - _PATCH_BITS)
    )
    patches = repartition_for_compute(
        pairs if k > 1 else pairs.limit(0), "own_q", "own_s"
    ).groupBy("own_q", "own_s")
    return patches.applyInPandas(_sum_scores, "score double").selectExpr(
        f"{n_points}L AS points",
        f"{k}L AS group_count",
        f"sum(score) / {max(n_points, 1)} AS silhouette",
    )


def _merge_cells(grouped: GroupedData) -> DataFrame:
    def mean(value: str) -> str:
        return f"sum(weight * ({value})) / sum(weight)"

    return grouped.agg(
        F.expr("sum(weight) AS weight"),
        F.expr(f"{mean('q')} AS q"),
        F.expr(f"{mean('s')} AS s"),
        F.expr(
            f"greatest(0, {mean('spread + q * q + s * s')} - pow({mean('q')}, 2) - pow({mean('s')}, 2)) AS spread"
        ),
    )


def _build_interaction_lists(cells: DataFrame, levels: int) -> DataFrame:
    """Pair each non-empty patch with a set of cells that covers every point exactly once.

    Each coarse level contributes the patches that are not adjacent to the target patch but whose parents are adjacent
    to its parent.
    """
    by_level = cells.selectExpr(
        "*", f"explode(sequence({_FINE}, {levels - 1})) AS level"
    )
    patch_bits = f"greatest(level, 0) + {_PATCH_BITS}"
    cell_bits = f"IF(level = {_FINE}, 0, {patch_bits} - {_COARSE_BITS})"
    patch_keys = (
        F.expr(f"shiftright(cell_{axis}, {patch_bits}) AS patch_{axis}")
        for axis in "qs"
    )
    cell_keys = (
        F.expr(f"shiftright(cell_{axis}, {cell_bits}) AS cell_{axis}") for axis in "qs"
    )
    sources = _merge_cells(
        by_level.groupBy("level", "cluster", *patch_keys, *cell_keys)
    )
    targets = cells.selectExpr(
        *(f"shiftright(cell_{axis}, {_PATCH_BITS}) AS own_{axis}" for axis in "qs")
    ).distinct()
    targets = targets.selectExpr(
        "*", f"explode(sequence({_FINE}, {levels - 1})) AS level"
    )
    for axis in "qs":
        start = f"2 * shiftright(own_{axis}, greatest(level, 0) + 1) - 2"
        targets = targets.selectExpr(
            "*", f"explode(sequence({start}, {start} + 5)) AS patch_{axis}"
        )
    dists = ", ".join(
        f"abs(patch_{axis} - shiftright(own_{axis}, greatest(level, 0)))"
        for axis in "qs"
    )
    pairs = targets.where(f"(greatest({dists}) <= 1) = (level = {_FINE})").join(
        sources, ["level", "patch_q", "patch_s"]
    )
    return pairs.selectExpr(
        "own_q",
        "own_s",
        f"greatest({dists}) = 0 AS is_own",
        "cluster",
        "weight",
        "q",
        "s",
        "spread",
    )


def _sum_scores(seen: pd.DataFrame) -> pd.DataFrame:
    cells = seen.sort_values("cluster")[
        ["cluster", "weight", "spread", "q", "s"]
    ].to_numpy(float)
    targets = seen.loc[
        seen["is_own"], ["cluster", "weight", "spread", "q", "s"]
    ].to_numpy(float)
    batches = np.array_split(
        targets,
        min(len(targets), len(targets) * len(cells) // _DISTANCE_BATCH_SIZE + 1),
    )
    return pd.DataFrame(
        {"score": [sum(batch[:, 1] @ _score_cells(batch, cells) for batch in batches)]}
    )


def _score_cells(targets: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Compute the silhouette score of the points in each target cell.

    Rows are ``(cluster, weight, spread, q, s)``, and ``cells`` must be sorted by cluster.
    """
    # Only the half of a cell's variance perpendicular to the line between centroids adds to the mean distance.
    distances = np.sqrt(
        squared_distances(targets[:, 3:], cells[:, 3:])
        + (targets[:, [2]] + cells[:, 2]) / 2
    )
    clusters, starts = np.unique(cells[:, 0], return_index=True)
    sizes = np.add.reduceat(cells[:, 1], starts)
    totals = np.add.reduceat(distances * cells[:, 1], starts, axis=1)
    same_cluster = targets[:, [0]] == clusters
    n_others = same_cluster @ sizes - 1
    intra_dist = totals[same_cluster] / np.maximum(n_others, 1)
    inter_dist = np.where(same_cluster, np.inf, totals / sizes).min(axis=1)
    denom = np.maximum(intra_dist, inter_dist)
    return np.divide(
        inter_dist - intra_dist,
        denom,
        out=np.zeros(len(targets)),
        where=(n_others > 0) & (denom > 0),
    )
