"""Single-Gaussian models: a density-based outlier detector with independent features, and full-covariance scoring."""

import math
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.functions.numbers import double
from gatelens.operators.lookups import join_lookup
from gatelens.operators.points import with_log_features
from gatelens.runtime import checkpoint

OUTLIER_DENSITY = 3e-4
VARIANCE_FLOOR = 1e-6

# Force the variance of a constant feature to exactly 0, since merging partial aggregates can leave rounding error.
_MOMENTS = {
    "mean_q": "avg(q)",
    "mean_s": "avg(s)",
    "var_q": "IF(min(q) = max(q), 0, var_pop(q))",
    "cov_qs": "IF(min(q) = max(q) OR min(s) = max(s), 0, covar_pop(q, s))",
    "var_s": "IF(min(s) = max(s), 0, var_pop(s))",
}


@dataclass(frozen=True)
class Gaussian:
    """A bivariate Gaussian defined by the mean and population covariance of a set of points."""

    mean_q: float
    mean_s: float
    var_q: float
    cov_qs: float
    var_s: float

    def floored(self) -> Self:
        """Add ``VARIANCE_FLOOR`` to both variances so the density is defined even for collinear or identical points."""
        return replace(
            self, var_q=self.var_q + VARIANCE_FLOOR, var_s=self.var_s + VARIANCE_FLOOR
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the five parameters as constant columns."""
        return df.selectExpr(
            "*", *(f"{double(value)} AS {name}" for name, value in asdict(self).items())
        )

    def squared_distance(self) -> str:
        """Return SQL for the squared Mahalanobis distance of ``(q, s)``, as a term for q plus one for s given q."""
        dq = f"(q - {double(self.mean_q)})"
        ds = f"(s - {double(self.mean_s)})"
        residual = f"{ds} - {double(self.cov_qs / self.var_q)} * {dq}"
        return f"(pow({dq}, 2) / {double(self.var_q)} + pow({residual}, 2) / {double(self._residual_variance)})"

    def log_density(self) -> str:
        """Return SQL for the natural log of the density at ``(q, s)``."""
        log_normaliser = (
            -math.log(2 * math.pi) - math.log(self.var_q * self._residual_variance) / 2
        )
        return f"({double(log_normaliser)} - {self.squared_distance()} / 2)"

    @property
    def _residual_variance(self) -> float:
        return self.var_s - self.cov_qs**2 / self.var_q


def moments_by(points: DataFrame, *keys: str) -> DataFrame:
    """Compute the point count and :class:`Gaussian` parameters for each group."""
    parameters = (
        F.expr(f"coalesce({aggregate}, 0) AS {name}")
        for name, aggregate in _MOMENTS.items()
    )
    return points.groupBy(*keys).agg(F.expr("count(*) AS points"), *parameters)


def fit_gaussian(points: DataFrame) -> Gaussian:
    """Fit a Gaussian in one pass. All parameters are 0 for empty input."""
    return Gaussian(*moments_by(points).drop("points").first())


def score_density(
    points: DataFrame, model: Gaussian, threshold: float = OUTLIER_DENSITY
) -> DataFrame:
    """Add the model's parameters, ``log_density`` (treating q and s as independent) and ``is_outlier``.

    If either feature has zero variance, ``log_density`` is null and no point is flagged as an outlier.
    """
    return _with_density(model.attach(points), threshold)


def score_full_covariance(points: DataFrame, model: Gaussian) -> DataFrame:
    """Add ``squared_distance`` and ``log_likelihood``, accounting for the covariance of traffic and failures."""
    regularised = model.floored()
    return points.selectExpr(
        "*",
        f"{regularised.squared_distance()} AS squared_distance",
        f"{regularised.log_density()} AS log_likelihood",
    )


def score_service_history(
    intervals: DataFrame, threshold: float = OUTLIER_DENSITY
) -> DataFrame:
    """Score intervals against a Gaussian fitted per service, excluding those with no service name or no queries."""
    active_intervals = with_log_features(
        intervals.filter("service <> '' AND query > 0"), "query", "status_error"
    )
    history = checkpoint(active_intervals.select("service", "seconds", "q", "s"))
    history_with_moments = join_lookup(
        history, checkpoint(moments_by(history, "service")), ["service"]
    )
    return _with_density(history_with_moments, threshold).select(
        *history.columns, "log_density", "is_outlier"
    )


def _with_density(points_with_moments: DataFrame, threshold: float) -> DataFrame:
    exponent = "pow(q - mean_q, 2) / var_q + pow(s - mean_s, 2) / var_s"
    log_density = f"IF(var_q > 0 AND var_s > 0, -({exponent} + ln(var_q) + ln(var_s)) / 2 - ln(2 * pi()), NULL)"
    return points_with_moments.selectExpr(
        "*", f"{log_density} AS log_density"
    ).selectExpr(
        "*",
        f"coalesce(log_density < {double(math.log(threshold))}, false) AS is_outlier",
    )
