"""Test neighbour searches, DBSCAN and clustering metrics against brute-force reference implementations."""

import math
from collections import Counter

import numpy as np
import pytest

from gatelens.models.cluster_scores import ClusterAgreement
from gatelens.models.dbscan import Dbscan
from gatelens.models.local_outliers import local_outlier_factors
from gatelens.models.silhouette import silhouette
from gatelens.operators.tiles import count_neighbours
from gatelens.queries import clusters
from gatelens.runtime import create_small_df
from tests.support import (
    assert_same_rows,
    distance_matrix,
    make_points_df,
    collect_rows,
)


def reference_dbscan(coords, radius, min_points):
    is_neighbour = distance_matrix(coords) <= radius
    is_core = is_neighbour.sum(axis=1) >= min_points
    labels = np.full(len(coords), -1)
    for start in np.flatnonzero(is_core):
        if labels[start] < 0:
            cluster_id, frontier = labels.max() + 1, [start]
            while frontier:
                neighbours = np.flatnonzero(
                    is_neighbour[frontier].any(axis=0) & (labels < 0)
                )
                labels[neighbours] = cluster_id
                frontier = list(neighbours[is_core[neighbours]])
    return labels, np.where(is_core, "core", np.where(labels < 0, "noise", "border"))


def reference_outlier_factors(coords, k):
    unique_coords, inverse_indices = np.unique(coords, axis=0, return_inverse=True)
    distances = distance_matrix(unique_coords)
    knn_indices = np.argsort(distances, axis=1)[:, 1 : k + 1]
    knn_distances = np.take_along_axis(distances, knn_indices, axis=1)
    density = 1 / np.maximum(knn_distances, knn_distances[:, -1][knn_indices]).mean(
        axis=1
    )
    return (density[knn_indices].mean(axis=1) / density)[inverse_indices]


def reference_silhouette(coords, labels):
    distances, scores = distance_matrix(coords), []
    for row, label in zip(distances, labels):
        in_cluster = labels == label
        intra_dist = row[in_cluster].sum() / max(in_cluster.sum() - 1, 1)
        inter_dist = min(row[labels == other].mean() for other in set(labels) - {label})
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if in_cluster.sum() > 1
            else 0
        )
    return np.mean(scores)


def reference_agreement_scores(labels, cluster_ids):
    n = len(labels)
    a = Counter(labels)
    b = Counter(cluster_ids)
    contingency = Counter(zip(labels, cluster_ids))
    entropies = [
        -sum(size / n * math.log(size / n) for size in sizes.values())
        for sizes in (a, b)
    ]
    mutual_info = sum(
        size / n * math.log(n * size / a[i] / b[j])
        for (i, j), size in contingency.items()
    )
    expected_mutual_info = sum(
        k
        / n
        * math.log(n * k / x / y)
        * (math.comb(y, k) * math.comb(n - y, x - k) / math.comb(n, x))
        for x in a.values()
        for y in b.values()
        for k in range(1, min(x, y) + 1)
    )
    pairs_a, pairs_b, pairs_both = (
        sum(math.comb(size, 2) for size in sizes.values())
        for sizes in (a, b, contingency)
    )
    expected_pairs = pairs_a * pairs_b / math.comb(n, 2)
    homogeneity, completeness = (mutual_info / entropy for entropy in entropies)
    adjusted_rand = (pairs_both - expected_pairs) / (
        (pairs_a + pairs_b) / 2 - expected_pairs
    )
    v_measure = 2 * homogeneity * completeness / (homogeneity + completeness)
    quality = (
        n,
        len(b.keys() - {-1}),
        b[-1],
        homogeneity,
        completeness,
        v_measure,
        adjusted_rand,
    )
    return quality, (
        *entropies,
        mutual_info,
        (mutual_info - expected_mutual_info)
        / (sum(entropies) / 2 - expected_mutual_info),
    )


def in_order(df):
    return df.toPandas().sort_values(
        "service", key=lambda names: names.str.encode("utf-8"), ignore_index=True
    )


def make_parallel_lines(gap):
    line = np.linspace(0, 1, 150)[:, None] * [1, 1]
    return np.vstack([line, line + np.array([1, -1]) * gap / math.sqrt(2)])


def make_skewed_points(seed):
    rng = np.random.default_rng(seed)
    axis_points = np.column_stack([rng.uniform(0, 3, 250), np.zeros(250)])
    return np.vstack(
        [
            rng.normal(1, 0.2, (400, 2)),
            axis_points,
            rng.uniform(-9, 9, (60, 2)),
            np.ones((350, 2)),
        ]
    )


DBSCAN_CASES = {
    "scattered": (np.random.default_rng(0).uniform(-6, 6, (330, 2)), 0.6, 3),
    "shared_border_points": (np.random.default_rng(1).uniform(0, 9, (400, 2)), 0.6, 7),
    "uneven": (make_skewed_points(2), 0.6, 3),
    "lines_just_apart": (make_parallel_lines(0.60001), 0.6, 3),
    "lines_just_touching": (make_parallel_lines(0.59999), 0.6, 3),
    "exactly_the_radius": (
        np.array([[0, 0], [0.5, 0], [1, 0], [1.5, 0], [2.001, 0]]),
        0.5,
        3,
    ),
    "core_by_copies": (np.array([[5, 5]] * 2 + [[1, 1]] * 3, float), 0.6, 3),
    "only_noise": (np.array([[0, 0], [300, 300]], float), 0.6, 3),
}


def assert_dbscan_matches_reference(spark, case_name):
    coords, radius, min_points = DBSCAN_CASES[case_name]
    result = in_order(Dbscan(radius, min_points).cluster(make_points_df(spark, coords)))
    labels, point_kinds = reference_dbscan(coords, radius, min_points)
    assert list(result.cluster) == list(labels) and list(result.point_kind) == list(
        point_kinds
    )


@pytest.mark.parametrize("shape", DBSCAN_CASES)
def test_dbscan_matches_reference(spark, shape):
    assert_dbscan_matches_reference(spark, shape)


def test_dbscan_without_broadcasts(spark, as_if_large):
    assert_dbscan_matches_reference(spark, "scattered")


def test_dbscan_reports_match_reference_on_sample_data(spark, sample_tables):
    result = in_order(clusters.dbscan_clusters(spark, sample_tables))
    coords = result[["q", "s"]].to_numpy()
    cluster_ids, point_kinds = reference_dbscan(coords, 0.6, 3)
    quality, mutual_info_scores = reference_agreement_scores(
        [q > 2.5 and s / q > 0.7 for q, s in coords], cluster_ids.tolist()
    )

    assert list(result.cluster) == list(cluster_ids) and list(
        result.point_kind
    ) == list(point_kinds)
    assert_same_rows(clusters.dbscan_quality_scores(spark, sample_tables), [quality])
    assert_same_rows(
        clusters.dbscan_adjusted_mutual_information(spark, sample_tables),
        [mutual_info_scores],
    )
    expected = pytest.approx(reference_silhouette(coords, cluster_ids), abs=0.002)
    assert collect_rows(clusters.dbscan_silhouette(spark, sample_tables)) == [
        (len(coords), len(set(cluster_ids)), expected)
    ]


@pytest.mark.parametrize(
    ("pairs", "quality", "adjusted"),
    [
        ([(0, 0)] * 3, (1.0, 1.0, 1.0, 1.0), 1.0),
        ([(0, 5), (0, 5), (1, -1)], (1.0, 1.0, 1.0, 1.0), 1.0),
        ([(0, 0), (0, 1), (0, 1)], (1.0, 0.0, 0.0, 0.0), 0.0),
        ([(0, 0), (0, 1), (1, 0), (1, 1)], (0.0, 0.0, 0.0, -0.5), -0.5),
    ],
)
def test_agreement_scores_for_trivial_clusterings(spark, pairs, quality, adjusted):
    agreement = ClusterAgreement(
        create_small_df(spark, pairs, "label int, cluster int")
    )
    assert agreement.quality_scores().first()[3:] == pytest.approx(quality)
    assert agreement.adjusted_mutual_information().first()[3] == pytest.approx(adjusted)


def test_silhouette_handles_dense_cells_singleton_and_single_cluster(spark):
    coords = np.vstack([np.random.default_rng(4).normal(0, 0.03, (900, 2)), [[9, 9]]])
    labels = np.array([0] * 450 + [1] * 450 + [-1])
    coords[labels == 1] += 0.6
    df = create_small_df(
        spark,
        zip(*coords.T.tolist(), labels.tolist()),
        "q double, s double, cluster int",
    )
    assert collect_rows(silhouette(df)) == [
        (901, 3, pytest.approx(reference_silhouette(coords, labels), abs=0.005))
    ]
    assert collect_rows(silhouette(df.where("cluster = 0"))) == [(450, 1, None)]


def test_silhouette_handles_many_clusters_over_wide_range(spark):
    rng = np.random.default_rng(7)
    labels = rng.integers(60, size=600)
    coords = rng.normal(0, 1, (60, 2))[labels] ** 5 + rng.normal(0, 0.1, (600, 2))
    df = create_small_df(
        spark,
        zip(*coords.T.tolist(), labels.tolist()),
        "q double, s double, cluster int",
    )
    assert collect_rows(silhouette(df)) == [
        (600, 60, pytest.approx(reference_silhouette(coords, labels), abs=0.001))
    ]


@pytest.mark.parametrize("tile_size", [12, 8192])
def test_neighbour_counts_are_exact(spark, tile_size):
    coords = make_skewed_points(5)
    result = in_order(count_neighbours(make_points_df(spark, coords), 0.6, tile_size))
    assert list(result.neighbours) == list((distance_matrix(coords) <= 0.6).sum(axis=1))


@pytest.mark.parametrize(("rows", "tile_size"), [(None, 15), (None, 60), (7, 512)])
def test_local_outlier_factors_are_exact(spark, rows, tile_size):
    coords = make_skewed_points(6)[:rows]
    result = in_order(
        local_outlier_factors(make_points_df(spark, coords), tile_size=tile_size)
    )
    assert result.outlier_factor.to_numpy() == pytest.approx(
        reference_outlier_factors(coords, 20)
    )


def test_outlier_factor_is_null_when_all_points_are_identical(spark):
    factors = local_outlier_factors(make_points_df(spark, [(1, 1)] * 3)).select(
        "outlier_factor"
    )
    assert collect_rows(factors) == [(None,)] * 3


def test_outlier_factors_on_sample_data_match_reference_except_for_ties(
    spark, sample_tables
):
    result = clusters.local_outlier_factors(spark, sample_tables).toPandas()
    relative_errors = np.abs(
        result.outlier_factor
        / reference_outlier_factors(result[["q", "s"]].to_numpy(), 20)
        - 1
    )
    assert (relative_errors < 1e-9).mean() > 0.9 and relative_errors.max() < 0.05
