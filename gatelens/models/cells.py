"""Summarise any number of points by binning them into a bounded number of grid cells.

Iterative models evaluate random initialisations and kernel settings on this summary. The best candidate is a warm
start that converges in one or two passes over the full data, whereas a cold start takes dozens.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.functions.numbers import double

# Each refinement costs a full pass. Refine only if the resolution can grow by at least this factor, and only while
# refining reveals more structure or very few cells are occupied.
_MIN_REFINEMENT = 5
_FEW_CELLS = 32
_MAX_GRID_RESOLUTION = 2.0**44
_ROUNDING_DIGITS = 10


@dataclass(frozen=True)
class Cells:
    """The weight, centroid and additional expression means of each occupied cell, in grid order.

    ``widest`` is the maximum range of the points within a single cell along any axis.
    """

    weights: np.ndarray
    positions: np.ndarray
    averages: np.ndarray
    widest: float


def summarise_to_grid(
    points: DataFrame,
    axes: Sequence[str] = ("q", "s"),
    averages: Sequence[str] = (),
    weight: str = "1",
    max_cells: int = 16_384,
) -> Cells:
    """Aggregate all points into at most ``max_cells`` cells.

    The grid spans the range of the points. If they are concentrated in a small region, it is refined as far as
    ``max_cells`` allows, so that extreme outliers don't mask the structure of the dense region.
    """
    ranges = points.selectExpr(
        *(f"array(min({axis}), max({axis}) - min({axis}))" for axis in axes)
    ).first()
    origins = {axis: low or 0.0 for axis, (low, _) in zip(axes, ranges, strict=True)}
    # The margin keeps the largest value inside the last cell.
    extent = 1.001 * max(span or 0.0 for _, span in ranges) or 1.0
    resolution = _integer_root(max_cells, len(axes))
    prev_occupied = 0
    while True:
        cells = _aggregate_cells(points, origins, extent / resolution, averages, weight)
        num_occupied = len(cells.weights)
        refinement_factor = _integer_root(max_cells // max(num_occupied, 1), len(axes))
        has_converged = (
            cells.widest == 0 or _FEW_CELLS <= num_occupied < 2 * prev_occupied
        )
        if (
            has_converged
            or refinement_factor < _MIN_REFINEMENT
            or resolution > _MAX_GRID_RESOLUTION
        ):
            return cells
        resolution = resolution * refinement_factor
        prev_occupied = num_occupied


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances with shape ``(len(left), len(right))``."""
    squared = np.zeros((len(left), len(right)))
    diffs = np.empty_like(squared)
    for left_coords, right_coords in zip(
        left.T, np.ascontiguousarray(right.T), strict=True
    ):
        squared += np.square(
            np.subtract.outer(left_coords, right_coords, out=diffs), out=diffs
        )
    return squared


def _aggregate_cells(
    points: DataFrame,
    origins: dict[str, float],
    cell_size: float,
    averages: Sequence[str],
    weight: str,
) -> Cells:
    def weighted_mean(expr: str) -> str:
        return f"sum({weight} * ({expr})) / sum({weight})"

    keys = [
        F.expr(f"floor(({axis} - {double(origin)}) / {double(cell_size)})")
        for axis, origin in origins.items()
    ]
    agg_groups = [
        [f"sum({weight})"],
        [f"min({axis})" for axis in origins],
        [f"max({axis})" for axis in origins],
        [weighted_mean(axis) for axis in origins],
        [weighted_mean(expr) for expr in averages],
    ]
    table = (
        points.groupBy(*keys)
        .agg(*(F.expr(expr) for group in agg_groups for expr in group))
        .toArrow()
    )
    rows = np.column_stack([column.to_numpy() for column in table.columns]).astype(
        float
    )
    rows = rows[np.lexsort(rows[:, : len(keys)].T)]
    _, weights, mins, maxs, means, extra_means, _ = np.hsplit(
        rows, np.cumsum([len(keys), *map(len, agg_groups)])
    )
    # Floating-point sums vary slightly with row order. Rounding keeps fits reproducible.
    centroids = means.round(_ROUNDING_DIGITS).clip(mins, maxs)
    return Cells(
        weights[:, 0],
        centroids,
        extra_means.round(_ROUNDING_DIGITS),
        float((maxs - mins).max(initial=0)),
    )


def _integer_root(value: int, degree: int) -> int:
    return math.floor(value ** (1 / degree) + 1e-9)
