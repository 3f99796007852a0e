"""Gaussian process models that predict a service's anomaly label, and its failures given its traffic."""

from pyspark.sql import DataFrame

from gatelens.functions.geometry import Axis
from gatelens.functions.numbers import double
from gatelens.models.gaussian_process import GaussianProcesses, Regression, Tiling
from gatelens.operators.lookups import join_lookup
from gatelens.operators.points import TRAINING_SETS, explode_training_sets
from gatelens.runtime import checkpoint

FAILURE_SETS = ("normal", "nonzero", "nonzero_normal")
TRAFFIC_AXIS = Axis(0, 7, 100)

_LABEL_REGRESSION = Regression(
    inputs=("q", "s"),
    target="label",
    amplitudes=(0.1, 1000),
    length_scales=(0.001, 1000),
    tiling=Tiling(side=8, halo=3, search_cells=16, fit_cells=32, tolerance=1e-4),
)
_FAILURE_REGRESSION = Regression(
    inputs=("q",),
    target="s",
    amplitudes=(0.001, 1000),
    length_scales=(0.01, 100),
    tiling=Tiling(side=40, halo=16, search_cells=16, fit_cells=1024, tolerance=1e-11),
)
_EXPLODE_FAILURE_SETS = f"explode(array{FAILURE_SETS}) AS training_set"


def fit_label_model(points: DataFrame) -> GaussianProcesses:
    """Fit a model that predicts the rule-based label from ``q`` and ``s``, using the 'all' training set."""
    return GaussianProcesses(explode_training_sets(points, ["all"]), _LABEL_REGRESSION)


def predict_labels(points: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Add the predicted label, and set ``is_flagged`` where the absolute error exceeds ``threshold``."""
    model = fit_label_model(points)
    predictions = checkpoint(model.predict(model.rows))
    mse = predictions.selectExpr(
        "coalesce(avg(pow(prediction - label, 2)), 0)"
    ).first()[0]
    return predictions.selectExpr(
        *points.columns,
        "prediction",
        "std",
        f"abs(prediction - label) > {double(threshold)} AS is_flagged",
        "amplitude",
        "length_scale",
        f"{double(mse)} AS mse",
    )


def fit_failure_models(points: DataFrame) -> GaussianProcesses:
    """Fit a model that predicts ``s`` from ``q`` for each non-empty training set in ``FAILURE_SETS``."""
    return GaussianProcesses(
        explode_training_sets(points, FAILURE_SETS), _FAILURE_REGRESSION
    )


def failure_bands(models: GaussianProcesses) -> DataFrame:
    """Return each model's predicted failures along the traffic axis, with a 95% credible interval."""
    steps = models.rows.sparkSession.range(TRAFFIC_AXIS.steps, numPartitions=1)
    grid = steps.selectExpr(
        _EXPLODE_FAILURE_SETS, "int(id) AS i", f"{TRAFFIC_AXIS.at('id')} AS q"
    )
    return models.predict(grid, size=len(FAILURE_SETS) * TRAFFIC_AXIS.steps).selectExpr(
        "training_set",
        "i",
        "q AS grid_q",
        "prediction",
        "std",
        "prediction - 1.96D * std AS band_low",
        "prediction + 1.96D * std AS band_high",
        "amplitude",
        "length_scale",
    )


def excess_failures(points: DataFrame, models: GaussianProcesses) -> DataFrame:
    """Return the failures predicted from traffic, and the observed excess, for each model and anomalous point."""
    training_errors = checkpoint(models.describe().select("training_set", "mse"))
    predictions = models.predict(
        points.filter(TRAINING_SETS["anomalous"]).selectExpr(_EXPLODE_FAILURE_SETS, "*")
    )
    return join_lookup(
        predictions, training_errors, ["training_set"], size=len(FAILURE_SETS)
    ).selectExpr(
        "training_set",
        "service",
        "q",
        "s",
        "prediction",
        "std",
        "s - prediction AS excess",
        "mse AS training_mse",
        "amplitude",
        "length_scale",
    )
