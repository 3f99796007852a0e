"""Full-batch, mini-batch and incremental k-means.

All initialisations of a fit are updated in the same pass over the points, and each pass shuffles one row per centre
per task. Results are independent of row order and partitioning.
"""

import itertools
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelens.functions.geometry import squared_distance
from gatelens.functions.numbers import double
from gatelens.models.cells import summarise_to_grid
from gatelens.models.starts import MiniBatchKMeansRun, cluster_cells
from gatelens.operators.lookups import join_lookup
from gatelens.runtime import cached, checkpoint, create_small_df

# Prune runs whose inertia exceeds the best by this factor: having already converged on the grid summary,
# they won't close that gap on the full data.
_HOPELESS = 1.02
_SETTLED = 0.02
_BATCHES_PER_PASS = 32


@dataclass(frozen=True)
class Centres:
    """Cluster centres ``(q, s)`` and the inertia of the fit. Cluster IDs are indices into ``positions``."""

    positions: tuple[tuple[float, float], ...] = ()
    inertia: float = 0.0

    @classmethod
    def in_order(cls, positions: Iterable[Sequence[float]]) -> Self:
        """Create centres sorted by ascending q, then s."""
        return cls(tuple(sorted((float(q), float(s)) for q, s in positions)))

    def literal(self) -> str:
        """Return a SQL struct literal with a ``centre_<id>`` point per centre, or one null point if there are none."""
        coordinates = [tuple(map(double, position)) for position in self.positions] or [
            ("double(NULL)",) * 2
        ]
        return f"struct({', '.join(f'({q} AS q, {s} AS s) AS centre_{i}' for i, (q, s) in enumerate(coordinates))})"

    def assign(self, points: DataFrame) -> DataFrame:
        """Add the ``cluster``, ``centre_q``, ``centre_s`` and ``squared_distance`` of each point's nearest centre.

        Ties go to the lowest cluster ID. If there are no centres, all four columns are null.
        """
        return _assign_clusters(
            points.selectExpr("*", f"{self.literal()} AS centres"), len(self.positions)
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per centre."""
        rows = [
            (cluster_id, *position)
            for cluster_id, position in enumerate(self.positions)
        ]
        return create_small_df(
            spark, rows, "cluster int, centre_q double, centre_s double"
        )


@dataclass(frozen=True)
class _IterationResult:
    """Result of one Lloyd iteration: the input centres with their inertia, and each cluster's weight and mean."""

    centres: Centres
    weights: np.ndarray
    means: np.ndarray

    def is_settled(self) -> bool:
        """Check convergence relative to the RMS cluster radius, so tight clusters are fitted as well as wide ones."""
        radius = math.sqrt(self.centres.inertia / self.weights.sum())
        return np.abs(self.means - self.centres.positions).max() <= _SETTLED * min(
            radius, 1.0
        )


def fit_kmeans(
    points: DataFrame, clusters: int = 4, starts: int = 10, seed: int = 0
) -> Centres:
    """Fit k-means from several k-means++ initialisations and return the best centres.

    If there are fewer distinct points than ``clusters``, each becomes a centre.
    """
    best = _fit(points, "1", clusters, starts, seed)
    return best.centres if best else Centres()


def fit_minibatch_kmeans(
    points: DataFrame,
    clusters: int = 4,
    starts: int = 10,
    batch_size: int = 128,
    patience: int = 10,
    seed: int = 0,
) -> Centres:
    """Fit mini-batch k-means (Sculley, 2010), whose training sample size doesn't grow with the data.

    Each batch is resampled from all points, and a run stops after ``patience`` batches without improvement.
    Each pass samples the next few batches for all active runs, and a final pass selects the best run.
    """
    cells = summarise_to_grid(points)
    rng = np.random.default_rng(seed)
    if not len(cells.weights):
        return Centres()
    runs = [MiniBatchKMeansRun(cells, clusters, rng) for _ in range(starts)]
    pass_counter = itertools.count()
    while active_run_ids := [
        run_id for run_id, run in enumerate(runs) if run.idle < patience
    ]:
        sample_rate = batch_size * _BATCHES_PER_PASS / cells.weights.sum()
        samples = (
            _draw(points, active_run_ids, sample_rate, f"{seed}, {next(pass_counter)}")
            .toArrow()
            .to_pandas()
        )
        for run_id, run_samples in samples.sort_values(["turn", "q", "s"]).groupby(
            "start"
        ):
            for batch in np.array_split(
                run_samples[["q", "s"]].to_numpy(),
                max(1, len(run_samples) // batch_size),
            ):
                if runs[run_id].idle < patience:
                    runs[run_id].learn(batch)
    return _select_best_result(
        _lloyd_pass(points, "1", [Centres.in_order(run.centres) for run in runs])
    ).centres


def update_centres(
    weighted_centres: DataFrame, points: DataFrame, clusters: int = 4
) -> DataFrame:
    """Incrementally update centres ``(q, s, weight)`` with a batch of points, without rereading earlier batches.

    Each centre acts as a weighted point representing its previous members, and is clustered with the new points.
    Centres usually just drift, but two can also merge, freeing one to cover a new region.
    """
    with cached(
        weighted_centres.unionByName(points.selectExpr("q", "s", "1L AS weight"))
    ) as combined_df:
        best = _fit(combined_df, "weight", clusters, starts=10, seed=0)
    cluster_stats = zip(best.means.tolist(), best.weights, strict=True) if best else ()
    rows = [(q, s, int(weight)) for (q, s), weight in cluster_stats if weight]
    return create_small_df(points.sparkSession, rows, weighted_centres.schema)


def cluster_sizes(points: DataFrame, centres: Centres) -> DataFrame:
    """Return one row per centre with the count and inertia of its assigned points."""
    centres_df = centres.to_frame(points.sparkSession)
    return (
        centres.assign(points)
        .unionByName(centres_df, allowMissingColumns=True)
        .groupBy(*centres_df.columns)
        .agg(
            F.expr("count(q) AS members"),
            F.expr("coalesce(sum(squared_distance), 0) AS inertia"),
        )
    )


def match_centres(
    points: DataFrame, centres: Centres, other_centres: Centres
) -> DataFrame:
    """Match each centre to the nearest in ``other_centres``, and count its points whose assignments disagree."""
    matches_df = other_centres.assign(
        centres.to_frame(points.sparkSession).toDF("number", "q", "s")
    ).selectExpr(
        "number AS cluster",
        "q AS centre_q",
        "s AS centre_s",
        "cluster AS matched_cluster",
        "centre_q AS matched_q",
        "centre_s AS matched_s",
        "sqrt(squared_distance) AS distance",
    )
    assigned_df = centres.assign(
        other_centres.assign(points).selectExpr("q", "s", "cluster AS other")
    )
    overlaps_df = checkpoint(assigned_df.groupBy("cluster", "other").count())
    return (
        join_lookup(
            matches_df,
            overlaps_df,
            ["cluster"],
            "left",
            size=len(centres.positions) * len(other_centres.positions),
        )
        .groupBy(*matches_df.columns)
        .agg(
            F.expr("coalesce(sum(count), 0) AS members"),
            F.expr(
                "coalesce(sum(count) FILTER (WHERE other <> matched_cluster), 0) AS disagreeing"
            ),
        )
    )


def assign_nearest_behaviour(
    labelled_points: DataFrame, points: DataFrame
) -> DataFrame:
    """Assign each point to the nearest 'anomalous', 'error_free' or 'ordinary' centroid of the labelled points."""
    behaviour_expr = "CASE WHEN label = 1 THEN 'anomalous' WHEN s = 0 THEN 'error_free' ELSE 'ordinary' END"
    centroids = sorted(
        labelled_points.groupBy(F.expr(behaviour_expr)).avg("q", "s").collect()
    )
    names = ", ".join(f"'{name}'" for name, _, _ in centroids)
    assigned_df = Centres(tuple((q, s) for _, q, s in centroids)).assign(
        points if centroids else points.limit(0)
    )
    return assigned_df.selectExpr(
        "service",
        "q",
        "s",
        f"string(array({names})[cluster]) AS centre",
        "sqrt(squared_distance) AS distance",
    )


def _fit(
    points: DataFrame, weight: str, clusters: int, starts: int, seed: int
) -> _IterationResult | None:
    cells = summarise_to_grid(points, weight=weight)
    if not len(cells.weights):
        return None
    rng = np.random.default_rng(seed)
    candidates = list(
        dict.fromkeys(
            Centres.in_order(cluster_cells(cells, clusters, rng)) for _ in range(starts)
        )
    )
    converged: list[_IterationResult] = []
    while candidates:
        results = _lloyd_pass(points, weight, candidates)
        prune_threshold = (
            _HOPELESS * _select_best_result(converged + results).centres.inertia
        )
        results = [
            result for result in results if result.centres.inertia <= prune_threshold
        ]
        converged += [result for result in results if result.is_settled()]
        candidates = [
            Centres.in_order(result.means)
            for result in results
            if not result.is_settled()
        ]
    return _select_best_result(converged)


def _draw(
    points: DataFrame, starts: Sequence[int], sample_rate: float, salt: str
) -> DataFrame:
    """Sample each point ``sample_rate`` times on average per ``start``, giving each copy a random sort key ``turn``."""
    uniform_expr = (
        f"shiftrightunsigned(xxhash64(service, start, {salt}), 11) / {double(2**53)}"
    )
    exploded_df = points.selectExpr(
        "service", "q", "s", f"explode(array({', '.join(map(str, starts))})) AS start"
    )
    sampled_df = exploded_df.selectExpr(
        "*", f"floor({double(sample_rate)} + {uniform_expr}) AS times"
    ).where("times > 0")
    replicated_df = sampled_df.selectExpr("*", "explode(sequence(1, times)) AS copy")
    return replicated_df.selectExpr(
        "start", "q", "s", f"xxhash64(service, start, copy, {salt}) AS turn"
    )


def _assign_clusters(df: DataFrame, count: int) -> DataFrame:
    """Assign each row to the nearest of the ``count`` centres in its ``centres`` column.

    Passing the centres as data lets Spark compile one short loop and reuse it for all passes.
    """
    centre_cols = [f"centres.centre_{cluster_id}" for cluster_id in range(count or 1)]
    distances_sql = ", ".join(
        squared_distance("struct(q, s)", centre) for centre in centre_cols
    )
    nearest_exprs = (
        f"array({', '.join(f'{c}.{axis}' for c in centre_cols)})[cluster] AS centre_{axis}"
        for axis in "qs"
    )
    return (
        df.selectExpr("*", f"array({distances_sql}) AS gaps")
        .selectExpr("*", "array_min(gaps) AS squared_distance")
        .selectExpr("*", "int(array_position(gaps, squared_distance)) - 1 AS cluster")
        .selectExpr("* EXCEPT (centres, gaps)", *nearest_exprs)
    )


def _lloyd_pass(
    points: DataFrame, weight: str, candidates: Sequence[Centres]
) -> list[_IterationResult]:
    candidates_sql = ", ".join(centres.literal() for centres in candidates)
    exploded_df = points.selectExpr(
        "q",
        "s",
        f"{weight} AS w",
        f"posexplode(array({candidates_sql})) AS (candidate, centres)",
    )
    rows = (
        _assign_clusters(exploded_df, len(candidates[0].positions))
        .groupBy("candidate", "cluster")
        .agg(
            *(
                F.expr(f"sum(w * ({value}))")
                for value in ("1", "q - centre_q", "s - centre_s", "squared_distance")
            )
        )
        .collect()
    )
    sums = [np.zeros((len(centres.positions), 4)) for centres in candidates]
    for candidate, cluster, *values in rows:
        sums[candidate][cluster] = values
    results = []
    for centres, cluster_sums in zip(candidates, sums, strict=True):
        means = centres.positions + cluster_sums[:, 1:3] / np.maximum(
            cluster_sums[:, :1], 1
        )
        results.append(
            _IterationResult(
                Centres(centres.positions, float(cluster_sums[:, 3].sum())),
                cluster_sums[:, 0],
                means,
            )
        )
    return results


def _select_best_result(results: Sequence[_IterationResult]) -> _IterationResult:
    """Return the result with the lowest inertia.

    Inertia is compared in single precision so that ties are broken by centre position, not floating-point error.
    """
    return min(
        results,
        key=lambda result: (
            np.float32(result.centres.inertia),
            result.centres.positions,
        ),
    )
