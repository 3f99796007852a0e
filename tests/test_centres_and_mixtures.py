"""Test the defining properties of k-means and Gaussian mixtures against NumPy calculations."""

import numpy as np
import pandas as pd
import pytest

from gatelens.models import kmeans, mixture
from gatelens.models.cells import summarise_to_grid
from gatelens.models.starts import MiniBatchKMeansRun
from gatelens.queries import clusters, detectors, inputs
from tests.support import (
    assert_same_rows,
    distance_matrix,
    make_points_df,
    collect_rows,
)


def reference_min_inertia(coords, k=4, n_init=60):
    rng = np.random.default_rng(0)
    min_inertia = np.inf
    for _ in range(n_init):
        centres = rng.permutation(np.unique(coords, axis=0))[:k]
        for _ in range(40):
            labels = distance_matrix(coords, centres).argmin(axis=1)
            centres = np.array(
                [
                    coords[labels == cluster_id].mean(axis=0)
                    for cluster_id in np.unique(labels)
                ]
            )
        min_inertia = min(
            min_inertia, np.square(distance_matrix(coords, centres).min(axis=1)).sum()
        )
    return min_inertia


def log_joints(coords, weights, means, covariances):
    columns = []
    for weight, mean, covariance in zip(weights, means, covariances):
        mahalanobis_sq = np.einsum(
            "ni,ij,nj->n", coords - mean, np.linalg.inv(covariance), coords - mean
        )
        columns.append(
            np.log(weight / (2 * np.pi * np.sqrt(np.linalg.det(covariance))))
            - mahalanobis_sq / 2
        )
    return np.column_stack(columns)


def extract_mixture_parameters(fit, k):
    components = fit[fit.k == k].sort_values("component")
    covariances = (
        components[["var_q", "cov_qs", "cov_qs", "var_s"]].to_numpy().reshape(-1, 2, 2)
    )
    return (
        components.weight.to_numpy(),
        components[["mean_q", "mean_s"]].to_numpy(),
        covariances,
    )


@pytest.fixture(scope="module")
def places(spark, sample_tables):
    return inputs.points(spark, sample_tables).toPandas()[["q", "s"]].to_numpy()


@pytest.fixture(scope="module")
def fit(spark, sample_tables):
    return detectors.mixture_fit(spark, sample_tables).toPandas()


@pytest.mark.parametrize("tables", ["sample_tables", "small_tables", "odd_tables"])
@pytest.mark.parametrize(
    ("report", "slack"),
    [(clusters.kmeans_clusters, 1.01), (clusters.minibatch_kmeans_clusters, 1.1)],
)
def test_kmeans_is_near_optimal_and_assigns_points_to_nearest_centre(
    spark, request, tables, report, slack
):
    result = report(spark, request.getfixturevalue(tables)).toPandas()
    coords = result[["q", "s"]].to_numpy()
    centres = result.groupby("cluster")[["centre_q", "centre_s"]].first().to_numpy()
    distances = distance_matrix(coords, centres)

    assert len(centres) == 4 and centres.tolist() == sorted(centres.tolist())
    assert list(result.cluster) == list(distances.argmin(axis=1))
    assert result.inertia.to_numpy() == pytest.approx(
        np.square(distances.min(axis=1)).sum()
    )
    assert result.inertia[0] <= slack * reference_min_inertia(coords)
    if report is clusters.kmeans_clusters:
        assert centres == pytest.approx(
            result.groupby("cluster")[["q", "s"]].mean().to_numpy(), abs=0.02
        )


def test_fits_are_independent_of_row_order_and_partitioning(spark, sample_tables):
    points_df = inputs.points(spark, sample_tables)
    shuffled_df = points_df.repartition(7, "service").sortWithinPartitions("s")
    for fit_centres in (kmeans.fit_kmeans, kmeans.fit_minibatch_kmeans):
        assert np.allclose(
            fit_centres(points_df).positions,
            fit_centres(shuffled_df).positions,
            rtol=0,
            atol=1e-10,
        )
    original_fit, shuffled_fit = (
        mixture.describe_mixtures(spark, mixture.fit_mixtures(df))
        for df in (points_df, shuffled_df)
    )
    assert_same_rows(original_fit, collect_rows(shuffled_fit))


def test_minibatch_kmeans_samples_new_batches_while_improving(spark, monkeypatch):
    batches = []
    original_learn = MiniBatchKMeansRun.learn

    def learn_with_delayed_early_stopping(run, batch):
        original_learn(run, batch)
        batches.append(batch)
        run.idle = max(0, len(batches) - 140)

    monkeypatch.setattr(MiniBatchKMeansRun, "learn", learn_with_delayed_early_stopping)
    points_df = spark.range(200_000).selectExpr(
        "string(id) AS service", "double(id) AS q", "0D AS s"
    )
    kmeans.fit_minibatch_kmeans(points_df, starts=1)
    assert (
        len(batches) == 150
        and min(map(len, batches)) >= 128
        and len(np.unique(np.vstack(batches))) > 18_000
    )


def test_grid_summary_respects_max_cells_and_preserves_weight_and_mean(spark):
    points_df = spark.range(50_000).selectExpr("rand(1) AS q", "rand(2) AS s")
    cells = summarise_to_grid(points_df, max_cells=400)
    assert len(cells.weights) <= 400 and cells.weights.sum() == 50_000
    assert np.average(cells.positions, axis=0, weights=cells.weights) == pytest.approx(
        points_df.groupBy().avg().first()
    )


def test_centre_matching_is_consistent_with_both_clusterings(spark, sample_tables):
    full_batch, minibatch = (
        report(spark, sample_tables).toPandas().set_index("service").sort_index()
        for report in (clusters.kmeans_clusters, clusters.minibatch_kmeans_clusters)
    )
    centres, minibatch_centres = (
        df.groupby("cluster")[["centre_q", "centre_s"]].first().to_numpy()
        for df in (full_batch, minibatch)
    )
    expected = []
    for cluster_id, distances in enumerate(distance_matrix(centres, minibatch_centres)):
        match = distances.argmin()
        minibatch_labels = minibatch.cluster[full_batch.cluster == cluster_id]
        counts = len(minibatch_labels), int((minibatch_labels != match).sum())
        expected.append(
            (
                cluster_id,
                *centres[cluster_id],
                int(match),
                *minibatch_centres[match],
                distances.min(),
                *counts,
            )
        )
    assert_same_rows(clusters.kmeans_centre_matching(spark, sample_tables), expected)


@pytest.mark.parametrize("k", [1, 2, 3])
def test_mixtures_converge(fit, places, k):
    weights, means, covariances = extract_mixture_parameters(fit, k)
    log_probs = log_joints(places, weights, means, covariances)
    log_densities = np.logaddexp.reduce(log_probs, axis=1)
    responsibilities = np.exp(log_probs - log_densities[:, None]).T
    next_means = [np.average(places, axis=0, weights=resp) for resp in responsibilities]
    next_covariances = [
        np.cov(places.T, aweights=resp, bias=True) + 1e-6 * np.eye(2)
        for resp in responsibilities
    ]
    next_log_densities = np.logaddexp.reduce(
        log_joints(places, responsibilities.mean(axis=1), next_means, next_covariances),
        axis=1,
    )

    assert weights.sum() == pytest.approx(1) and means.tolist() == sorted(
        means.tolist()
    )
    assert fit[fit.k == k].mean_log_likelihood.to_numpy() == pytest.approx(
        log_densities.mean()
    )
    assert next_log_densities.mean() - log_densities.mean() < 0.001
    if k == 1:
        assert np.allclose(means, next_means, rtol=1e-12) and np.allclose(
            covariances, next_covariances, rtol=1e-12
        )
    else:
        assert log_densities.mean() > fit[fit.k == 1].mean_log_likelihood.max()


def test_point_scores_and_likelihood_grid_match_fitted_parameters(
    spark, sample_tables, fit
):
    scores = detectors.mixture_point_scores(spark, sample_tables).toPandas()
    grid = detectors.mixture_likelihood_grid(spark, sample_tables).toPandas()
    assert len(grid) == 300_000 and np.allclose(grid.grid_q, 11 * grid.i / 99 - 1)
    assert np.allclose(grid.grid_s, 6 * grid.j / 999 - 1)
    for k in (1, 2, 3):
        model_scores = scores[scores.k == k]
        model_grid = grid[grid.k == k]
        log_probs = log_joints(
            model_scores[["q", "s"]].to_numpy(), *extract_mixture_parameters(fit, k)
        )
        assert list(model_scores.component) == list(log_probs.argmax(axis=1))
        assert np.allclose(
            model_scores.log_likelihood, np.logaddexp.reduce(log_probs, axis=1)
        )
        assert np.allclose(
            model_scores.probability,
            np.exp(log_probs.max(axis=1) - model_scores.log_likelihood),
        )
        grid_log_probs = log_joints(
            model_grid[["grid_q", "grid_s"]].to_numpy(),
            *extract_mixture_parameters(fit, k),
        )
        assert np.allclose(
            model_grid.negative_log_likelihood,
            -np.logaddexp.reduce(grid_log_probs, axis=1),
        )


def test_low_likelihood_high_traffic_services_are_ranked_as_anomalies(
    spark, sample_tables, fit
):
    result = (
        detectors.mixture_anomalies(spark, sample_tables)
        .toPandas()
        .sort_values(["log_likelihood", "service"])
    )
    densities = np.exp(
        log_joints(result[["q", "s"]].to_numpy(), *extract_mixture_parameters(fit, 3))
    ).sum(axis=1)
    verdicts = np.where(
        densities >= 0.0003,
        "normal",
        np.where(result.q > 2.5, "anomaly", "low_traffic"),
    )
    ranks = result.anomaly_rank[verdicts == "anomaly"]
    assert list(result.verdict) == list(verdicts)
    assert len(ranks) > 0 and list(ranks) == list(range(1, len(ranks) + 1))
    assert pd.isna(result.anomaly_rank[verdicts != "anomaly"]).all()


@pytest.mark.parametrize(
    "different", [[(1, 0)], [(1, 0), (1 + 1e-9, 0)], [(0, 0), (1, 1), (300, 300)]]
)
def test_mixtures_handle_few_distinct_points(spark, different):
    models = mixture.fit_mixtures(make_points_df(spark, different * 5))
    assert list(models) == list(range(1, len(different) + 1))
    assert all(
        model.mean_log_likelihood >= models[1].mean_log_likelihood - 1e-9
        for model in models.values()
    )
