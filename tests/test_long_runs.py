"""Test that jobs needing unusually many iterations or tasks either complete or raise an error."""

import numpy as np
import pytest

from gatelens.models import dbscan, kmeans, mixture
from gatelens.operators.incidents import error_episodes
from tests.support import assert_same_rows, make_points_df, collect_rows

COORDINATES = [(0, 0), (0, 1), (1, 0), (1, 1)]


def test_kmeans_iterates_until_centres_converge(spark, monkeypatch):
    def fake_lloyd_pass(points, weight, candidates):
        q, s = candidates[0].positions[0]
        return [
            kmeans._IterationResult(
                kmeans.Centres(((q, s),), 2000 - q),
                np.ones(1),
                np.array([[min(q + 1, 1000), s]]),
            )
        ]

    monkeypatch.setattr(kmeans, "_lloyd_pass", fake_lloyd_pass)
    assert kmeans.fit_kmeans(
        make_points_df(spark, COORDINATES), clusters=1
    ).positions == ((1000, 0.5),)


def test_mixture_iterates_until_likelihood_converges(spark, monkeypatch):
    def fake_em_pass(points, mixtures):
        log_likelihood = next(log_likelihoods, 999)
        return {k: (log_likelihood, model) for k, model in mixtures.items()}

    log_likelihoods = iter(range(1000))
    monkeypatch.setattr(mixture, "_em_pass", fake_em_pass)
    assert (
        mixture.fit_mixtures(make_points_df(spark, COORDINATES), [1])[
            1
        ].mean_log_likelihood
        == 999
    )


def test_dbscan_raises_when_connectivity_is_unresolved_at_max_depth(spark, monkeypatch):
    # Only the second and third points connect the two pairs, but at coarse resolution the first represents the second.
    points_df = make_points_df(spark, [(0.01, 0), (0.09, 0), (0.685, 0), (0.695, 0)])
    model = dbscan.Dbscan(radius=0.6, min_points=2)
    assert set(collect_rows(model.cluster(points_df).select("cluster"))) == {(0,)}
    monkeypatch.setattr(dbscan, "_MAX_DEPTH", 2)
    with pytest.raises(ArithmeticError):
        model.cluster(points_df)


def test_error_episodes_are_not_split_at_partition_boundaries(spark, as_if_large):
    entries_df = (
        spark.range(3000)
        .filter("id DIV 3 <> 900")
        .selectExpr(
            "id DIV 3 * 300000000 AS time_usec",
            "'flaky' AS service",
            *(
                f"0 AS {name}_count"
                for name in ("operation", "check_error", "quota_error")
            ),
            "14 AS status_code",
        )
    )
    episodes_df = error_episodes(entries_df, 300).select(
        "start_seconds", "end_seconds", "failures", "top_code"
    )
    assert_same_rows(episodes_df, [(0, 270_000, 2700, 14), (270_300, 300_000, 297, 14)])
