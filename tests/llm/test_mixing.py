"""Tests for hierarchical token budgets against hand-computed values, and prefix selection against a running sum."""

from collections import Counter
from dataclasses import replace
from random import Random

import pytest

from gatelens.llm.mixing import Level, Mixture
from tests.llm.corpus import make_documents_df
from tests.support import assert_same_rows, collect_rows

LEVELS = (Level("lang", {"en": 3, "de": 1}), Level("source"))


def collect_budgets(spark, mixture, **word_counts):
    rows = [
        (i, "w " * count, *leaf.split("_"))
        for i, (leaf, count) in enumerate(word_counts.items())
    ]
    return {
        "_".join(leaf): budget
        for leaf, _, budget in collect_rows(
            mixture.budgets(make_documents_df(spark, rows))
        )
    }


@pytest.mark.parametrize(
    ("words", "expected"),
    [
        (
            {"en_a": 900, "en_b": 900, "de_a": 900},
            {"en_a": 150, "en_b": 150, "de_a": 100},
        ),
        (
            {"en_a": 20, "en_b": 900, "de_a": 900},
            {"en_a": 40, "en_b": 260, "de_a": 100},
        ),
        (
            {"en_a": 20, "en_b": 55, "de_a": 900, "de_b": 50},
            {"en_a": 40, "en_b": 110, "de_a": 150, "de_b": 100},
        ),
        ({"en_a": 20, "de_a": 30, "de_b": 0}, {"en_a": 40, "de_a": 60}),
    ],
)
def test_unused_budget_is_reallocated_to_siblings_before_ancestors(
    spark, words, expected
):
    assert (
        collect_budgets(spark, Mixture(LEVELS, total_tokens=400, max_epochs=2), **words)
        == expected
    )


def test_path_weights_override_name_weights_and_rounded_budgets_sum_to_total(spark):
    levels = (
        Level("lang", {"en": 3, "de": 1}),
        Level("source", {"a": 0, ("de", "a"): 2}),
    )
    budgets = collect_budgets(
        spark, Mixture(levels, 103, 1), en_a=900, en_b=10, de_a=900, de_b=900, de_c=900
    )
    assert (budgets.pop("en_b"), sum(budgets.values())) == (10, 93)
    assert budgets == pytest.approx(
        {"de_a": 46.5, "de_b": 23.25, "de_c": 23.25}, abs=0.99
    )


@pytest.mark.parametrize("large", [False, True])
def test_selects_shortest_prefix_across_epochs_that_meets_each_leaf_budget(
    spark, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    rng = Random(0)
    leaves = [("en", "hot")] * 12 + [
        ("en", "b"),
        ("en", None),
        ("de", "b"),
        (None, "b"),
    ]
    rows = [
        (i, rng.choice([None, "w " * rng.randint(0, 40)] * 5), *rng.choice(leaves))
        for i in range(1500)
    ]
    input_df = make_documents_df(spark, [*rows, (-1, "w " * 90_000, "fr", "long")])
    mixture = Mixture(LEVELS, 20_000, 3, seed=7)
    candidates_df = (
        replace(mixture, total_tokens=10**9)
        .select(input_df)
        .selectExpr("document.doc_id", "* EXCEPT (document)")
    )
    remaining_budgets = {
        tuple(leaf): budget
        for leaf, _, budget in collect_rows(mixture.budgets(input_df))
    }
    expected = []
    for doc_id, leaf, tokens, _, epoch, _ in sorted(
        collect_rows(candidates_df), key=lambda row: row[-2:]
    ):
        if remaining_budgets[tuple(leaf)] > 0:
            remaining_budgets[tuple(leaf)] -= tokens
            expected.append((doc_id, epoch))

    assert_same_rows(
        mixture.select(input_df.repartition(5)).select("document.doc_id", "epoch"),
        expected,
    )
    assert (
        {epoch for _, epoch in expected} == {0, 1, 2}
        and (-1, 0) in expected
        and max(remaining_budgets.values()) <= 0
    )


def test_duplicate_and_null_ids_are_selected_together_and_keep_their_columns(spark):
    input_df = make_documents_df(
        spark,
        [(1, "a b", "en", "a")] * 2
        + [(None, "c", "de", "a"), (None, "d", "de", "a"), (2, "")],
    )
    mixed_df = Mixture(LEVELS, total_tokens=4).mix(input_df)
    assert mixed_df.columns == input_df.columns
    assert Counter(collect_rows(mixed_df.select("text", "epoch"))) == {
        ("a b", "own"): 2,
        ("c", "own"): 1,
        ("d", "own"): 1,
    }


def test_empty_input_returns_empty_mixture(spark):
    assert Mixture(LEVELS).mix(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "wrong",
    [
        lambda: Level("lang", {"en": -1}),
        lambda: Mixture(()),
        lambda: Mixture(LEVELS, -1),
    ],
)
def test_rejects_invalid_mixture_config(wrong):
    with pytest.raises(ValueError):
        wrong()
