"""Least-squares linear regression of failures on traffic, computed from the same moments as the Gaussian model."""

from pyspark.sql import DataFrame

from gatelens.functions.numbers import double
from gatelens.models.gaussian import Gaussian, moments_by
from gatelens.operators.lookups import join_lookup
from gatelens.operators.points import explode_training_sets

REGRESSION_SETS = ("all", "nonzero", "normal")


def fit_lines(points: DataFrame) -> DataFrame:
    """Return the slope, intercept, MSE and R-squared per non-empty training set. The slope is 0 if q is constant."""
    return (
        moments_by(explode_training_sets(points, REGRESSION_SETS), "training_set")
        .selectExpr("*", "coalesce(try_divide(cov_qs, var_q), 0) AS slope")
        .selectExpr(
            "*",
            "mean_s - slope * mean_q AS intercept",
            "greatest(var_s - slope * cov_qs, 0) AS mse",
        )
        .selectExpr(
            "training_set",
            "points",
            "slope",
            "intercept",
            "mse",
            "1 - try_divide(mse, var_s) AS r_squared",
        )
    )


def line_residuals(points: DataFrame) -> DataFrame:
    """Return the fitted value and residual for each point in each training set."""
    training_points = explode_training_sets(points, REGRESSION_SETS)
    return (
        join_lookup(
            training_points,
            fit_lines(points),
            ["training_set"],
            size=len(REGRESSION_SETS),
        )
        .selectExpr(
            "training_set", "service", "q", "s", "intercept + slope * q AS predicted_s"
        )
        .selectExpr("*", "s - predicted_s AS residual")
    )


def expected_failures(model: Gaussian) -> str:
    """Return SQL that predicts ``s`` from ``q`` using the regression line implied by the moments of ``model``."""
    slope = model.cov_qs / model.var_q if model.var_q else 0.0
    return f"({double(model.mean_s)} + {double(slope)} * (q - {double(model.mean_q)}))"
