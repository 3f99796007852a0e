"""Exact grid-based DBSCAN (Gunawan, 2013) that avoids pairwise comparisons in dense regions.

Cells are small enough that all points in a cell are neighbours. A dense cell therefore contains only core points,
and all core points in a cell belong to the same cluster. Pairwise distances are needed only for the few points in
sparse cells; clusters are the connected components of the cell graph.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.functions.geometry import (
    BOUNDING_BOX,
    min_squared_distance,
    squared_distance,
)
from gatelens.functions.numbers import double
from gatelens.operators.components import connected_components
from gatelens.operators.lookups import join_lookup
from gatelens.operators.running import number_rows
from gatelens.runtime import checkpoint

NOISE = -1

# With a cell size of 2/3 of the radius, the diagonal is within the radius and points three cells away are outside it.
_CELLS_PER_RADIUS = 1.5
_ROW_BITS = 32
_NEARBY = [(dx << _ROW_BITS) + dy for dx in range(-2, 3) for dy in range(-2, 3)]
_PATCHES_PER_SIDE = 4
_MAX_DEPTH = 24


@dataclass(frozen=True)
class Dbscan:
    """DBSCAN clustering, where a core point has at least ``min_points`` points, including itself, within ``radius``.

    Points are uniquely keyed by ``service``. The input is read several times, so cache or checkpoint it first.
    """

    radius: float = 0.6
    min_points: int = 3

    def __post_init__(self) -> None:
        if self.radius <= 0 or self.min_points < 1:
            raise ValueError("the radius must be positive and min_points at least 1")

    def cluster(self, points: DataFrame) -> DataFrame:
        """Add ``cluster`` and ``point_kind`` ('core', 'border' or 'noise') columns.

        Clusters are numbered from 0 in order of their smallest core service, and noise is -1. A border point
        within the radius of several clusters is assigned the lowest cluster ID.
        """
        binned = self._with_cell(points)
        core, non_core, size = self._split(binned)
        clusters = self._cell_clusters(core, size)
        border_clusters = (
            self._near(non_core, core, size)
            .select("probe.service", "cell")
            .distinct()
            .transform(join_lookup, clusters, ["cell"], size=size)
        )
        non_core_assignments = checkpoint(
            border_clusters.unionByName(
                non_core.select("service"), allowMissingColumns=True
            )
            .groupBy("service")
            .agg(F.expr(f"coalesce(min(cluster), {NOISE}) AS joined"))
        )
        return (
            binned.transform(join_lookup, clusters, ["cell"], "left", size)
            .transform(join_lookup, non_core_assignments, ["service"], "left", size)
            .selectExpr(
                *points.columns,
                "coalesce(joined, cluster) AS cluster",
                f"CASE WHEN joined IS NULL THEN 'core' WHEN joined = {NOISE} THEN 'noise' ELSE 'border' END point_kind",
            )
        )

    def flag_noise(self, points: DataFrame, name: str) -> DataFrame:
        """Add a boolean column flagging points with no core point within the radius, without computing clusters."""
        core, non_core, size = self._split(self._with_cell(points))
        border = self._near(non_core, core, size).select("probe.service").distinct()
        noise = checkpoint(
            join_lookup(non_core, border, ["service"], "left_anti", size)
        )
        flags = noise.selectExpr("service", f"true AS {name}")
        return join_lookup(points, flags, ["service"], "left", size).fillna(False, name)

    def _with_cell(self, points: DataFrame) -> DataFrame:
        return points.selectExpr(
            "*",
            f"shiftleft({self._index('q')}, {_ROW_BITS}) + {self._index('s')} AS cell",
        )

    def _split(self, binned: DataFrame) -> tuple[DataFrame, DataFrame, int]:
        """Return core points, non-core points and an upper bound on the non-core point and occupied cell counts."""
        cell_counts = checkpoint(binned.groupBy("cell").count())
        size = cell_counts.count() * self.min_points
        sparse = join_lookup(
            binned,
            cell_counts.filter(f"count < {self.min_points}"),
            ["cell"],
            "left_semi",
            size,
        )
        neighbour_counts = self._near(sparse, binned, size).groupBy("probe").count()
        non_core = checkpoint(
            neighbour_counts.filter(f"count < {self.min_points}").select("probe.*")
        )
        return (
            join_lookup(
                binned, non_core.select("service"), ["service"], "left_anti", size
            ),
            non_core,
            size,
        )

    def _near(self, probes: DataFrame, points: DataFrame, size: int) -> DataFrame:
        """Join each point to every ``probe`` within the radius. Probes come from sparse cells, so fan-out is low."""
        exploded = probes.selectExpr(
            "struct(service, q, s, cell) AS probe",
            f"{_explode_cell_offsets('cell', _NEARBY)} AS cell",
        )
        candidate_pairs = join_lookup(
            points, exploded, ["cell"], size=size * len(_NEARBY)
        )
        return candidate_pairs.filter(
            self._within(squared_distance("probe", "struct(q, s)"))
        )

    def _cell_clusters(self, core: DataFrame, size: int) -> DataFrame:
        """Assign a ``cluster`` to every ``cell`` that contains core points."""
        components = self._connect(core, size).toDF("cell", "component")
        members = join_lookup(core, components, ["cell"], size=size)
        min_keys = members.groupBy("component").agg(F.expr("min(service) AS service"))
        numbered = join_lookup(
            components,
            number_rows(min_keys, ["service"], "number", size),
            ["component"],
            size=size,
        )
        return checkpoint(numbered.selectExpr("cell", "int(number) AS cluster"))

    def _connect(self, core: DataFrame, size: int) -> DataFrame:
        """Find connected components of cells, linking ``a`` and ``b`` if they have core points within the radius.

        Cells are subdivided into patches. A pair of patches confirms an edge if their sample points are within the
        radius, and is pruned if their bounding boxes are not. The remaining pairs are subdivided further, but only
        in the rare case that their cells are not already known to be connected.
        """
        patches = self._patches(core, 1)
        neighbours = _as_join_side(patches, "a").selectExpr(
            "*", f"{_explode_cell_offsets('a', [x for x in _NEARBY if x > 0])} AS b"
        )
        pairs = join_lookup(
            neighbours,
            _as_join_side(patches, "b"),
            ["b"],
            size=size * _PATCHES_PER_SIDE**2,
        )
        components = patches.select("cell", "cell")
        for depth in range(1, _MAX_DEPTH):
            edges = pairs.filter(
                self._within(squared_distance("a_sample", "b_sample"))
            ).select("a", "b")
            components = connected_components(edges.union(components))
            unresolved = checkpoint(
                pairs.filter(self._within(min_squared_distance("a_box", "b_box")))
                .transform(
                    join_lookup, components.toDF("a", "a_component"), ["a"], size=size
                )
                .transform(
                    join_lookup, components.toDF("b", "b_component"), ["b"], size=size
                )
                .filter("a_component <> b_component")
                .selectExpr("a_patch AS a_parent", "b_patch AS b_parent")
            )
            if unresolved.isEmpty():
                return components
            to_refine = checkpoint(
                unresolved.selectExpr(
                    "explode(array(a_parent, b_parent)) AS patch"
                ).distinct()
            )
            core = join_lookup(
                core.withColumn("patch", F.expr(self._patch(depth))),
                to_refine,
                ["patch"],
                "left_semi",
            )
            patches = self._patches(core, depth + 1)
            pairs = unresolved.join(_as_join_side(patches, "a"), "a_parent").join(
                _as_join_side(patches, "b"), "b_parent"
            )
        raise ArithmeticError(
            "some points lie too close to the radius for double precision to tell if they link"
        )

    def _patches(self, core: DataFrame, depth: int) -> DataFrame:
        patch = F.expr(f"{self._patch(depth)} AS patch")
        parent = F.expr(f"{self._patch(depth - 1)} AS parent")
        sample = F.expr("struct(min(q) AS q, min_by(s, q) AS s) AS sample")
        return checkpoint(
            core.groupBy("cell", parent, patch).agg(
                F.expr(f"{BOUNDING_BOX} AS box"), sample
            )
        )

    def _index(self, axis: str, depth: int = 0) -> str:
        return f"floor({axis} / {double(self.radius / _CELLS_PER_RADIUS)} * {double(_PATCHES_PER_SIDE**depth)})"

    def _patch(self, depth: int) -> str:
        return f"struct({self._index('q', depth)} AS q, {self._index('s', depth)} AS s)"

    def _within(self, squared_dist: str) -> str:
        return f"{squared_dist} <= {double(self.radius * self.radius)}"


def _explode_cell_offsets(cell: str, offsets: list[int]) -> str:
    return f"explode(array({', '.join(f'{cell} + {offset}' for offset in offsets)}))"


def _as_join_side(patches: DataFrame, name: str) -> DataFrame:
    """Alias columns for a self-join: rename the cell column to ``name`` and prefix the others with it."""
    return patches.toDF(name, *(f"{name}_{column}" for column in patches.columns[1:]))
