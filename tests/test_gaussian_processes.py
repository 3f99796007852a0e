"""Test inducing-point Gaussian processes against the exact posterior from the full kernel matrix."""

import numpy as np
import pytest

from gatelens.models import expectations, gaussian_process
from gatelens.queries import detectors, inputs
from tests.odd_tables import make_export_rows, write_tables
from tests.support import distance_matrix, make_points_df

TRAINING_SET_FILTERS = {
    "normal": "label == 0",
    "nonzero": "s > 0",
    "nonzero_normal": "s > 0 and label == 0",
}
TABLE_FIXTURES = ["sample_tables", "small_tables", "odd_tables", "tables_with_a_giant"]


@pytest.fixture(scope="module")
def tables_with_a_giant(spark, tmp_path_factory):
    rng = np.random.default_rng(0)
    queries = np.rint(10 ** rng.uniform(0, 6, 700))
    failures = np.rint(
        queries ** rng.choice([0, 0.3, 0.9], 700, p=[0.5, 0.45, 0.05])
        * rng.uniform(0, 1, 700)
    )
    rows = make_export_rows([*zip(queries, failures), (1e90, 3)])
    return write_tables(tmp_path_factory.mktemp("giant"), service_export_old=rows)


class ExactGaussianProcess:
    def __init__(self, coords, targets, amplitude, length_scale):
        self.places = np.asarray(coords)
        self.amplitude = amplitude
        self.length_scale = length_scale
        self.mean = targets.mean()
        self.std = targets.std(ddof=0) or 1.0
        self.factor = np.linalg.cholesky(
            self.kernel(self.places) + 0.1 * np.eye(len(coords))
        )
        self.whitened = np.linalg.solve(self.factor, (targets - self.mean) / self.std)
        self.evidence = (
            -self.whitened @ self.whitened / 2 - np.log(np.diag(self.factor)).sum()
        )

    def kernel(self, coords):
        return self.amplitude * np.exp(
            -np.square(distance_matrix(self.places, coords) / self.length_scale) / 2
        )

    def at(self, coords):
        weights = np.linalg.solve(self.factor, self.kernel(np.asarray(coords)))
        variance = self.amplitude - np.square(weights).sum(axis=0)
        return self.mean + self.std * self.whitened @ weights, self.std * np.sqrt(
            variance.clip(0)
        )


@pytest.mark.parametrize("tables", TABLE_FIXTURES)
def test_failure_models_match_exact_posterior(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points = inputs.points(spark, data_dir).toPandas()
    bands = detectors.gp_error_bands(spark, data_dir).toPandas()
    anomalies = detectors.gp_anomaly_predictions(spark, data_dir).toPandas()
    for name, condition in TRAINING_SET_FILTERS.items():
        train_df, band, predictions = points.query(condition), *(
            df[df.training_set == name] for df in (bands, anomalies)
        )
        (kernel_params,) = {
            *zip(band.amplitude, band.length_scale),
            *zip(predictions.amplitude, predictions.length_scale),
        }
        exact_gp = ExactGaussianProcess(train_df[["q"]], train_df.s, *kernel_params)

        assert 0.001 <= kernel_params[0] <= 1000 and 0.01 <= kernel_params[1] <= 100
        assert (
            exact_gp.evidence
            > ExactGaussianProcess(train_df[["q"]], train_df.s, 1, 10).evidence
        )
        assert (
            len(band) == 100
            and np.allclose(band.grid_q, 7 * band.i / 99)
            and len(predictions) == points.label.sum()
        )
        assert np.allclose(
            [band.prediction, band["std"]], exact_gp.at(band[["grid_q"]]), atol=0.002
        )
        assert np.allclose(
            [predictions.prediction, predictions["std"]],
            exact_gp.at(predictions[["q"]]),
            atol=0.002,
        )
        assert np.allclose(
            [band.prediction - band.band_low, band.band_high - band.prediction],
            1.96 * band["std"],
        )
        assert np.allclose(predictions.excess, predictions.s - predictions.prediction)
        assert np.allclose(
            predictions.training_mse,
            np.square(exact_gp.at(train_df[["q"]])[0] - train_df.s).mean(),
            rtol=1e-3,
        )


@pytest.mark.parametrize("tables", TABLE_FIXTURES)
def test_label_model_explains_most_label_variance(spark, request, tables):
    result = detectors.gp_label_regression(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    coords = result[["q", "s"]]
    errors = result.prediction - result.label
    exact_gp = ExactGaussianProcess(
        coords, result.label, result.amplitude[0], result.length_scale[0]
    )

    assert (
        np.allclose(result.mse, np.square(errors).mean(), rtol=1e-9)
        and result.mse[0] < result.label.var(ddof=0) / 4
    )
    assert list(result.is_flagged) == list(errors.abs() > 0.01)
    assert (result.groupby(["q", "s"])[["prediction", "std"]].nunique() == 1).all(
        axis=None
    )
    assert (
        exact_gp.evidence > ExactGaussianProcess(coords, result.label, 1, 10).evidence
    )
    assert (
        np.abs(
            np.subtract([result.prediction, result["std"]], exact_gp.at(coords))
        ).mean()
        < 0.005
    )


def test_length_scale_locally_maximises_exact_marginal_likelihood(spark):
    rng = np.random.default_rng(1)
    coords = rng.uniform([2.4, 1.6], [3, 2.2], (700, 2))
    points_df = make_points_df(spark, coords)
    labels = points_df.toPandas().label
    kernel = expectations.fit_label_model(points_df).kernels["all"]

    def compute_max_log_evidence(step):
        length_scale = kernel.length_scale * 10 ** (step / 6)
        amplitudes = kernel.amplitude * 1.4 ** np.arange(-2, 3)
        return max(
            ExactGaussianProcess(coords, labels, amplitude, length_scale).evidence
            for amplitude in amplitudes.clip(0.1)
        )

    assert (
        compute_max_log_evidence(-1)
        < compute_max_log_evidence(0)
        > compute_max_log_evidence(1)
        and kernel.length_scale < 0.1
    )
    kernel_with_outlier = expectations.fit_label_model(
        make_points_df(spark, [*coords, (90, 0)])
    ).kernels["all"]
    assert kernel_with_outlier[1:] == kernel[1:]


def test_splitting_dense_tile_across_tasks_preserves_mse(
    spark, small_tables, monkeypatch
):
    models = expectations.fit_failure_models(inputs.points(spark, small_tables))
    baseline = models.describe().toPandas().sort_values("training_set")
    monkeypatch.setattr(gaussian_process, "ROWS_PER_TASK", 20)
    assert np.allclose(
        models.describe().toPandas().sort_values("training_set").mse, baseline.mse
    )


def test_constant_targets_are_predicted_exactly(spark):
    points_df = make_points_df(spark, [(0.3, 0), (0.3, 0), (2, 0)])
    bands = expectations.failure_bands(
        expectations.fit_failure_models(points_df)
    ).toPandas()
    labels = expectations.predict_labels(points_df).toPandas()
    assert set(bands.training_set) == {"normal"} and (bands.prediction == 0).all()
    assert (
        len(labels) == 3 and (labels.prediction == 0).all() and (labels.mse == 0).all()
    )
