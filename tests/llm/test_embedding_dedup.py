"""Tests for embedding deduplication with spherical-cap filters, against brute-force cosine similarity."""

import math
from itertools import product

import numpy as np
import pytest

from gatelens.llm import embedding_dedup, queries
from gatelens.llm.embedding_dedup import CapFilters, EmbeddingDedup
from gatelens.llm.linkage import compare_in_tiles
from gatelens.runtime import create_small_df
from tests.llm.corpus import min_component_ids, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows


def make_embeddings_df(spark, rows, element_type="double"):
    return with_conflicting_columns(
        create_small_df(spark, rows, f"vec_id bigint, embedding array<{element_type}>")
    )


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_with_similarity(rng, vectors, cosine):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalise(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(ids, vectors):
    adjacency = (l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.95) & ~np.eye(
        len(ids), dtype=bool
    )
    min_ids = min_component_ids(ids, zip(*np.nonzero(np.triu(adjacency))))
    return [
        (vec_id, int(degree), min_id, vec_id == min_id)
        for vec_id, degree, min_id in zip(ids, adjacency.sum(axis=1), min_ids)
    ]


def test_list_decoding_returns_exactly_the_matching_filters():
    filters = CapFilters.design(vectors=1, threshold=0.95, miss_rate=0.01, seed=0)
    directions = np.array(
        [np.concatenate(codewords) for codewords in product(*filters.codebooks)]
    )
    points = l2_normalise(
        np.random.default_rng(0).standard_normal((300, directions.shape[1]))
    )
    expected = set(zip(*np.nonzero(points @ directions.T >= filters.bound)))
    assert set(zip(*filters.decode(points))) == expected and 600 < len(expected) < 1200


@pytest.mark.parametrize("block_vectors", [768, 40])
def test_links_match_brute_force(spark, block_vectors):
    rng = np.random.default_rng(1)
    originals = l2_normalise(rng.standard_normal((300, 64)))
    chain = [originals[:1]]
    for _ in range(12):
        chain.append(make_vectors_with_similarity(rng, chain[-1], 0.96))
    cluster = make_vectors_with_similarity(rng, originals[[1] * 300], 0.975)
    duplicates = originals[[1] * 280]
    above_threshold = make_vectors_with_similarity(rng, originals[2:40], 0.9501)
    below_threshold = make_vectors_with_similarity(rng, originals[40:80], 0.9499)
    vectors = np.vstack(
        [
            originals,
            *chain,
            cluster,
            duplicates,
            7 * above_threshold,
            below_threshold,
            -originals[:5],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    dedup = EmbeddingDedup(miss_rate=1e-9, block_vectors=block_vectors)
    assert_same_rows(
        dedup.link(make_embeddings_df(spark, zip(ids, vectors.tolist()))),
        brute_force_dedup(ids, vectors),
    )


def test_clusters_with_core_and_border_points_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centre = l2_normalise(rng.standard_normal((1, 8)))
    centres = np.vstack([centre, make_vectors_with_similarity(rng, centre, 0.94)])
    rings = [
        make_vectors_with_similarity(rng, centres[[0, 1] * 40], cosine)
        for cosine in (0.9999, 0.999, 0.988, 0.987, 0.96)
    ]
    vectors = np.vstack(
        [*rings, rings[0][:9], l2_normalise(rng.standard_normal((100, 8)))]
    )
    ids = rng.permutation(len(vectors)).tolist()
    norms = 2.0 ** rng.choice([-900, 0, 900], (len(vectors), 1))
    embeddings = make_embeddings_df(spark, zip(ids, (vectors * norms).tolist()))
    assert_same_rows(
        EmbeddingDedup(miss_rate=1e-9, block_vectors=60).link(embeddings),
        brute_force_dedup(ids, vectors),
    )


def test_dense_cluster_avoids_pairwise_block_comparisons(spark, monkeypatch):
    def spy_compare_in_tiles(members, compare):
        comparison_counts.append(members.selectExpr("explode(partners)").count())
        return compare_in_tiles(members, compare)

    rng = np.random.default_rng(4)
    comparison_counts = []
    monkeypatch.setattr(embedding_dedup, "compare_in_tiles", spy_compare_in_tiles)
    cluster = make_vectors_with_similarity(
        rng, l2_normalise(rng.standard_normal((1, 64)))[[0] * 2000], 0.995
    )
    actual = EmbeddingDedup(block_vectors=20).link(
        make_embeddings_df(spark, enumerate(cluster.tolist()), "float")
    )
    assert_same_rows(actual, [(vec_id, 1999, 0, vec_id == 0) for vec_id in range(2000)])
    assert sum(comparison_counts) < 5 * len(cluster)


def test_report_finds_pairs_just_above_threshold_across_dimensions(spark, tmp_path):
    rng, vectors = np.random.default_rng(2), []
    for dimensions in (32, 64, 300):
        originals = l2_normalise(rng.standard_normal((400, dimensions)))
        vectors += [
            *originals.tolist(),
            *make_vectors_with_similarity(rng, originals, 0.95001).tolist(),
        ]
    make_embeddings_df(spark, enumerate(vectors), "float").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    degrees = [
        count
        for (count,) in collect_rows(
            queries.embedding_components(spark, str(tmp_path)).select("n_links")
        )
    ]
    assert max(degrees) == 1 and np.mean(degrees) >= 0.998


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    unmatched = [
        *enumerate(invalid_vectors * 2),
        (None, [1.0, 2.0]),
        (20, [1.0, 2.0, 0.0]),
    ]
    duplicates = [
        (30, [1.0, 2.0]),
        (30, [1.0, 2.0]),
        (31, [1e300, 2e300]),
        (32, [1e-300, 2e-300]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in unmatched] + [
        (vec_id, 3, 30, vec_id == 30) for vec_id, _ in duplicates
    ]
    assert_same_rows(
        EmbeddingDedup().link(make_embeddings_df(spark, unmatched + duplicates)),
        expected,
    )


def test_empty_input_produces_no_links(spark):
    assert EmbeddingDedup().link(make_embeddings_df(spark, [])).isEmpty()
