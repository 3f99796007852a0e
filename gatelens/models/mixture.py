"""Gaussian mixtures with full covariances, fitted by expectation maximisation (EM).

Most services have no failures and lie exactly on the line ``s = 0``. One component collapses onto that line, and
only the variance floor keeps its density finite. MLlib's mixture has no such floor, which is why it isn't used.
"""

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelens.functions.geometry import Axis
from gatelens.functions.numbers import double
from gatelens.models.cells import Cells, squared_distances, summarise_to_grid
from gatelens.models.gaussian import OUTLIER_DENSITY, Gaussian
from gatelens.models.starts import cluster_cells
from gatelens.operators.points import MANUAL_RULE
from gatelens.operators.running import number_rows
from gatelens.runtime import create_small_df

DETECTOR_COMPONENTS = 3

# Sufficient statistics: a Gaussian's log density is linear in these terms, and the M-step uses their weighted sums.
_TERMS = ("1", "q", "s", "q * q", "q * s", "s * s")


@dataclass(frozen=True)
class Mixture:
    """Weighted Gaussian components sorted by ascending mean, and the mean log likelihood of the training data."""

    weights: tuple[float, ...]
    components: tuple[Gaussian, ...]
    mean_log_likelihood: float = -math.inf

    def log_joints(self) -> str:
        """Return SQL for an array of each component's ``log(weight * density)`` at ``(q, s)``."""
        pairs = zip(self.weights, self.components, strict=True)
        return f"array({', '.join(f'{double(math.log(weight))} + {comp.log_density()}' for weight, comp in pairs)})"


def fit_mixtures(
    points: DataFrame,
    k_values: Sequence[int] = (1, 2, 3),
    starts: int = 4,
    tolerance: float = 1e-3,
    seed: int = 0,
) -> dict[int, Mixture]:
    """Fit a mixture for each component count in ``k_values`` that doesn't exceed the number of distinct points.

    All mixtures are updated in the same pass over the points. A mixture has converged once it has been fitted to the
    full data and a further iteration improves its mean log likelihood by less than ``tolerance``.
    """
    cells = summarise_to_grid(points, averages=_TERMS)
    active = {
        k: _select_best_initialisation(cells, k, starts, tolerance, seed)
        for k in k_values
        if k <= len(cells.weights)
    }
    fitted: dict[int, Mixture] = {}
    for iteration in itertools.count():
        if not active:
            break
        for k, (log_likelihood, updated) in _em_pass(points, active).items():
            current = replace(active.pop(k), mean_log_likelihood=log_likelihood)
            if (
                iteration < 2
                or log_likelihood - fitted[k].mean_log_likelihood >= tolerance
            ):
                fitted[k], active[k] = current, updated
    return dict(sorted(fitted.items()))


def fit_detector(points: DataFrame) -> Mixture | None:
    """Fit the mixture used for anomaly detection, or return None if there are too few distinct points."""
    return fit_mixtures(points, [DETECTOR_COMPONENTS]).get(DETECTOR_COMPONENTS)


def score_mixtures(points: DataFrame, mixtures: Mapping[int, Mixture]) -> DataFrame:
    """Return the most likely ``component``, its ``probability`` and ``log_likelihood`` per mixture ``k`` and point."""
    return _with_likelihood(points, mixtures).selectExpr(
        "k",
        *points.columns,
        "int(array_position(joints, top)) - 1 AS component",
        "1 / relative_density AS probability",
        "log_likelihood",
    )


def with_log_likelihood(
    points: DataFrame, mixture: Mixture | None, name: str
) -> DataFrame:
    """Add each point's log density as column ``name``; null if ``mixture`` is None (too few points to fit)."""
    if mixture is None:
        return points.selectExpr("*", f"double(NULL) AS {name}")
    scored = _with_likelihood(points, {len(mixture.weights): mixture})
    return scored.selectExpr(*points.columns, f"log_likelihood AS {name}")


def describe_mixtures(
    spark: SparkSession, mixtures: Mapping[int, Mixture]
) -> DataFrame:
    """Return one row of parameters per mixture and component."""
    rows = [
        (k, i, weight, *astuple(component), mixture.mean_log_likelihood)
        for k, mixture in mixtures.items()
        for i, (weight, component) in enumerate(
            zip(mixture.weights, mixture.components, strict=True)
        )
    ]
    schema = """k int, component int, weight double, mean_q double, mean_s double,
                var_q double, cov_qs double, var_s double, mean_log_likelihood double"""
    return create_small_df(spark, rows, schema)


def likelihood_grid(
    spark: SparkSession, mixtures: Mapping[int, Mixture], q_axis: Axis, s_axis: Axis
) -> DataFrame:
    """Evaluate each mixture's negative log density on a regular grid, for contour plots."""
    grid = (
        spark.range(q_axis.steps)
        .selectExpr("int(id) AS i", f"explode(sequence(0, {s_axis.steps - 1})) AS j")
        .selectExpr("*", f"{q_axis.at('i')} AS q", f"{s_axis.at('j')} AS s")
    )
    return _with_likelihood(grid, mixtures).selectExpr(
        "k",
        "i",
        "j",
        "q AS grid_q",
        "s AS grid_s",
        "-log_likelihood AS negative_log_likelihood",
    )


def rank_anomalies(
    points: DataFrame,
    mixture: Mixture | None,
    threshold: float = OUTLIER_DENSITY,
    min_q: float = MANUAL_RULE.min_q,
) -> DataFrame:
    """Classify points and rank the anomalies by ascending likelihood, starting at 1.

    Points with density below ``threshold`` are 'anomaly' if ``q > min_q``, else 'low_traffic'. The rest are 'normal'.
    """
    verdict = f"""CASE WHEN NOT coalesce(log_likelihood < {double(math.log(threshold))}, false) THEN 'normal'
                       WHEN q > {double(min_q)} THEN 'anomaly' ELSE 'low_traffic' END AS verdict"""
    scored = with_log_likelihood(points, mixture, "log_likelihood").selectExpr(
        "*", verdict
    )
    anomalies = number_rows(
        scored.filter("verdict = 'anomaly'"), ["log_likelihood", "service"], "place"
    )
    ranked = anomalies.selectExpr(*scored.columns, "place + 1 AS anomaly_rank")
    return ranked.unionByName(
        scored.filter("verdict <> 'anomaly'"), allowMissingColumns=True
    )


def _with_likelihood(points: DataFrame, mixtures: Mapping[int, Mixture]) -> DataFrame:
    """Compute ``log_likelihood`` per point and mixture, using log-sum-exp to stay finite when densities underflow."""
    mixtures_sql = ", ".join(
        f"struct({k}, {mixture.log_joints()})" for k, mixture in mixtures.items()
    )
    relative_densities = (
        f"coalesce(exp(get(joints, {i}) - top), 0)"
        for i in range(max(mixtures, default=1))
    )
    return (
        points.selectExpr(
            "*",
            f"inline(CAST(array({mixtures_sql}) AS array<struct<k: int, joints: array<double>>>))",
        )
        .selectExpr("*", "array_max(joints) AS top")
        .selectExpr("*", f"{' + '.join(relative_densities)} AS relative_density")
        .selectExpr("*", "top + ln(relative_density) AS log_likelihood")
    )


def _em_pass(
    points: DataFrame, mixtures: Mapping[int, Mixture]
) -> dict[int, tuple[float, Mixture]]:
    """Run one EM iteration on all points and return each input mixture's mean log likelihood and updated fit."""
    rows = (
        _with_likelihood(points, mixtures)
        .selectExpr(
            "k", "q", "s", "log_likelihood", "posexplode(joints) AS (component, joint)"
        )
        .selectExpr("*", "exp(joint - log_likelihood) AS share")
        .groupBy("k", "component")
        .agg(
            F.expr("avg(log_likelihood) AS likelihood"),
            *(F.expr(f"sum(share * {term})") for term in _TERMS),
        )
        .collect()
    )
    results = {}
    for k in mixtures:
        component_stats = sorted(row for row in rows if row.k == k)
        results[k] = component_stats[0].likelihood, _m_step(
            np.array([stats[3:] for stats in component_stats])
        )
    return results


def _m_step(sufficient_stats: np.ndarray) -> Mixture:
    """Estimate the mixture parameters from each component's responsibility-weighted sums of ``_TERMS``."""
    soft_counts = np.maximum(sufficient_stats[:, 0], 1e-200)
    components = [
        Gaussian(q, s, max(qq - q * q, 0.0), qs - q * s, max(ss - s * s, 0.0)).floored()
        for _, q, s, qq, qs, ss in (sufficient_stats / soft_counts[:, None]).tolist()
    ]
    order = sorted(
        range(len(components)),
        key=lambda i: (components[i].mean_q, components[i].mean_s),
    )
    return Mixture(
        tuple((soft_counts[order] / soft_counts.sum()).tolist()),
        tuple(components[i] for i in order),
    )


def _select_best_initialisation(
    cells: Cells, k: int, starts: int, tolerance: float, seed: int
) -> Mixture:
    """Run EM on the grid summary from several initialisations and return the best fit.

    Tries k-means assignments as well as uniform responsibilities, which are equivalent to a single Gaussian.
    """
    rng = np.random.default_rng([seed, k])
    initialisations = [np.full((len(cells.weights), k), 1 / k)]
    for _ in range(starts if k > 1 else 0):
        centres = cluster_cells(cells, k, rng)
        initialisations.append(
            np.eye(k)[squared_distances(cells.positions, centres).argmin(axis=1)]
        )
    candidates = [
        _em_on_cells(cells, responsibilities, tolerance / 100)
        for responsibilities in initialisations
    ]
    return max(candidates, key=lambda mixture: np.float32(mixture.mean_log_likelihood))


def _em_on_cells(
    cells: Cells, responsibilities: np.ndarray, tolerance: float
) -> Mixture:
    """Run EM with responsibilities shared by all points in a cell (Verbeek, Nunnink and Vlassis, 2006)."""
    log_likelihood = -math.inf
    while True:
        mixture = _m_step((responsibilities.T * cells.weights) @ cells.averages)
        log_joints = (
            cells.averages
            @ np.array(
                [_log_density_coefficients(comp) for comp in mixture.components]
            ).T
        )
        log_joints += np.log(mixture.weights)
        log_densities = np.logaddexp.reduce(log_joints, axis=1)
        responsibilities = np.exp(log_joints - log_densities[:, None])
        previous = log_likelihood
        log_likelihood = float(np.average(log_densities, weights=cells.weights))
        if not log_likelihood - previous >= tolerance:
            return replace(mixture, mean_log_likelihood=log_likelihood)


def _log_density_coefficients(component: Gaussian) -> list[float]:
    """Return the coefficients that express the log density as a linear combination of ``_TERMS``."""
    covariance = np.array(
        [[component.var_q, component.cov_qs], [component.cov_qs, component.var_s]]
    )
    mean = np.array([component.mean_q, component.mean_s])
    precision = np.linalg.inv(covariance)
    constant = (
        -math.log(2 * math.pi)
        - (np.linalg.slogdet(covariance)[1] + mean @ precision @ mean) / 2
    )
    return [
        constant,
        *(precision @ mean),
        -precision[0, 0] / 2,
        -precision[0, 1],
        -precision[1, 1] / 2,
    ]
