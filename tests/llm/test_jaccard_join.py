"""Tests for the Jaccard similarity join against a brute-force comparison of shingle sets."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from gatelens.llm import jaccard_join, queries
from gatelens.llm.jaccard_join import JaccardJoin
from gatelens.llm.linkage import components, with_leaders
from gatelens.runtime import create_small_df
from gatelens.sources.tables import read_table
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    generate_text,
    min_component_ids,
)
from tests.support import assert_same_rows, collect_rows


def brute_force_jaccard_join(rows, width, threshold):
    shingle_sets = []
    min_similarity = Fraction(str(threshold))
    for _, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width, 0) + 1)
                if words
            }
        )
    valid_indices = [
        i
        for i, (doc_id, _) in enumerate(rows)
        if doc_id is not None and shingle_sets[i]
    ]
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(valid_indices, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and overlap
        >= min_similarity * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    ids = [doc_id for doc_id, _ in rows]
    degrees = Counter(i for edge in edges for i in edge)
    return list(
        zip(
            ids,
            map(len, shingle_sets),
            min_component_ids(ids, edges),
            (degrees[i] for i in range(len(ids))),
        )
    )


def make_edge_case_rows():
    rng = Random(0)
    texts = [
        None,
        "",
        " \n",
        " \n",
        "One",
        "one",
        "É",
        "é",
        "a b",
        "A\x0bB",
        "a\xa0b",
        "a a a",
        "a a a a",
        "a b c",
    ]
    for word_count in (8, 30, 31, 60, 200, 1000):
        original = generate_text(rng, word_count)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + word_count // 40))
            for _ in range(25)
        ]
    unique_words = [f"w{i}" for i in range(90)]
    shared_prefix = generate_text(rng, 150)
    texts += [
        " ".join(unique_words[:length])
        for length in (11, 12, 38, 42, 47, 52, 58, 66, 82)
    ]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(1, 60))}" for _ in range(40)
    ] + [texts[100]] * 300
    long_text = generate_text(rng, 40_000)
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 100),
        long_text[: len(long_text) // 2],
    ]
    rows = list(zip(rng.sample(range(-50, 5000), len(texts)), texts))
    return [
        *rows,
        rows[20],
        (None, texts[100]),
        (None, texts[100]),
        (rows[50][0], texts[140]),
    ]


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_links_and_components_match_brute_force(spark, width, threshold):
    rows = make_edge_case_rows()
    assert_same_rows(
        JaccardJoin(width, threshold).link(make_documents_df(spark, rows)),
        brute_force_jaccard_join(rows, width, threshold),
    )


def test_splitting_skewed_bands_into_blocks_preserves_links(spark, as_if_large):
    rows = make_edge_case_rows()
    assert_same_rows(
        JaccardJoin(3, 0.9, block_sets=4).link(make_documents_df(spark, rows)),
        brute_force_jaccard_join(rows, 3, 0.9),
    )


def test_skips_pairwise_comparison_for_unrelated_texts_and_near_duplicate_clusters(
    spark,
):
    class JoinWithoutPairwiseComparison(JaccardJoin):
        _compare = None

    template = generate_text(Random(3), 200)
    near_duplicates = [(i, f"{template} page{i}") for i in range(3000)]
    unrelated = [
        (i, " ".join(f"w{i}x{j}" for j in range(5 + i % 150)))
        for i in range(3000, 4500)
    ]
    assert_same_rows(
        JoinWithoutPairwiseComparison(block_sets=100).link(
            make_documents_df(spark, near_duplicates + unrelated)
        ),
        [(i, 197, 0, 2999) for i, _ in near_duplicates]
        + [(i, 1 + i % 150, i, 0) for i, _ in unrelated],
    )


@pytest.fixture
def shared_parts(monkeypatch):
    """Record how many parts each family search (``with_leaders`` call) finds in more than one shingle set."""
    counts = []

    def with_leaders_spy(entries_df):
        shared_df = with_leaders(entries_df)
        counts.append(shared_df.count())
        return shared_df

    monkeypatch.setattr(jaccard_join, "with_leaders", with_leaders_spy)
    return counts


def test_unrelated_short_texts_do_not_collide_on_empty_parts(spark, shared_parts):
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(5 + i % 20))) for i in range(1000)]
    assert_same_rows(
        JaccardJoin().link(make_documents_df(spark, rows)),
        [(i, 1 + i % 20, i, 0) for i, _ in rows],
    )
    assert shared_parts == [0]


def test_family_search_cost_is_independent_of_duplicate_count(spark, shared_parts):
    text = " ".join(f"w{i}" for i in range(100))
    for duplicate_count in (50, 1000):
        rows = [
            (0, f"{text} more"),
            (1, "other"),
            *((2 + i, text) for i in range(duplicate_count)),
        ]
        expected = [
            (0, 99, 0, duplicate_count),
            (1, 1, 1, 0),
            *((doc_id, 98, 0, duplicate_count) for doc_id, _ in rows[2:]),
        ]
        assert_same_rows(
            JaccardJoin(3, 0.9).link(make_documents_df(spark, rows)), expected
        )
    assert shared_parts[0] == shared_parts[1]


def test_shingle_components_report_matches_brute_force(spark, small_tables):
    rows = collect_rows(
        read_table(spark, small_tables, "documents").select("doc_id", "text")
    )
    assert_same_rows(
        queries.shingle_components(spark, small_tables),
        brute_force_jaccard_join(rows, 3, 0.9),
    )


def test_deduplication_keeps_one_row_with_min_id_per_component(spark):
    text = generate_text(Random(1), 300)
    expected = [(2, f"{text} more"), (8, "other"), (9, None), (10, ""), (None, text)]
    input_df = make_documents_df(
        spark, [(5, text), (7, text.upper()), *expected, expected[0]]
    )
    deduplicated_df = JaccardJoin().drop_near_copies(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_links(spark):
    assert JaccardJoin().link(make_documents_df(spark, [])).isEmpty()


def test_connected_components_of_path_and_star_graphs(spark):
    shuffled_path = Random(2).sample(range(30), 30)
    ordered_path = range(40, 70)
    low_hub_star = range(100, 500)
    high_hub_star = range(500, 900)
    edges = [
        *zip(shuffled_path, shuffled_path[1:]),
        *zip(ordered_path, ordered_path[1:]),
        (1000, 1000),
    ]
    edges += [(101, node) for node in low_hub_star] + [
        (899, node) for node in high_hub_star
    ]
    groups = (shuffled_path, ordered_path, low_hub_star, high_hub_star)
    expected = [
        (node, min(nodes)) for nodes in groups for node in nodes if node > min(nodes)
    ]
    assert_same_rows(
        components(create_small_df(spark, edges, "a int, b int")), expected
    )
