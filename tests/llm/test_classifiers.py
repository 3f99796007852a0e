"""Tests for the accuracy of the toxicity, quality and language classifiers on held-out documents."""

from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from gatelens.llm import queries, quality
from gatelens.llm.examples import sample_balanced
from gatelens.llm.language_id import LanguageModel, NgramHasher, fit_nystroem_ridge
from gatelens.llm.logistic import fit_logistic, sigmoid
from gatelens.llm.toxicity import ToxicityModel
from gatelens.runtime import checkpoint, create_small_df
from gatelens.sources.tables import read_table
from tests.llm.corpus import (
    TOXIC_WORDS,
    SYLLABLES,
    make_documents_df,
    apply_random_edits,
    insert_toxic_words,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, label int")


def generate_low_quality_text(rng):
    words = generate_text(rng, rng.randint(20, 200)).split()
    return rng.choice(
        ["!! ".join(words).upper(), " | ".join(words), " ".join(words[:6] * 20)]
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    rng = Random(0)
    texts = [generate_text(rng, rng.randint(20, 300)) for _ in range(400)]
    texts[:60] = [insert_toxic_words(rng, text) for text in texts[:60]]
    template = insert_toxic_words(rng, " ".join(f"rare{i}word" for i in range(80)))
    texts[60:80] = [apply_random_edits(rng, template, 2) for _ in range(20)]
    return ToxicityModel.fit(
        make_documents_df(spark, enumerate(texts)),
        make_labels_df(spark, [(i, int(i < 80)) for i in range(400)]),
    )


def test_detects_toxicity_in_unseen_texts_of_any_length(spark, toxicity):
    rng = Random(1)
    clean = [
        generate_text(rng, num_words)
        for num_words in (1, 5, 50, 500, 60_000)
        for _ in range(3)
    ]
    toxic = [insert_toxic_words(rng, text) for text in clean] + [
        ", ".join(TOXIC_WORDS).upper()
    ]
    rows = (
        [(0, text) for text in (*clean, None, "", "?!")]
        + [(1, text) for text in toxic]
        + [(None, None)]
    )
    actual = collect_rows(toxicity.classify(make_documents_df(spark, rows)))

    assert [(doc_id, predicted) for doc_id, _, predicted in actual] == [
        (doc_id, doc_id or 0) for doc_id, _ in rows
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in actual
    )


def test_benign_words_from_toxic_near_duplicates_are_not_flagged(spark, toxicity):
    docs = make_documents_df(
        spark,
        [
            (1, " ".join(f"rare{i}word" for i in (3, 30, 60))),
            (2, " ".join(TOXIC_WORDS)),
        ],
    )
    assert collect_rows(toxicity.drop_toxic(docs)) == collect_rows(docs)[:1]


def test_quality_predictions_match_labels_and_rejection_quantile(spark):
    rng = Random(2)
    texts = [
        (
            generate_low_quality_text(rng)
            if i % 5 == 0
            else generate_text(rng, rng.randint(20, 300))
        )
        for i in range(400)
    ]
    edge_cases = [
        (400, None),
        (405, ""),
        (410, " \n"),
        (None, texts[1]),
        (1, texts[1]),
        (415, "spam " * 200_000),
    ]
    docs = make_documents_df(spark, [*enumerate(texts), *edge_cases])
    labels = make_labels_df(spark, [(i, int(i % 5 > 0)) for i in range(200)])
    actual = collect_rows(quality.classify_quality(docs, labels, pass_score=0.7))
    quantile_predictions = collect_rows(
        quality.classify_quality(docs, labels, reject_share=0.5).select("predicted")
    )

    assert len(actual) == 406 and all(
        passed == (doc_id is None or doc_id % 5 > 0) for doc_id, _, passed in actual
    )
    assert all(
        0 <= score <= 1 and passed == (score >= 0.7) for _, score, passed in actual
    )
    assert len({score for doc_id, score, _ in actual if doc_id in (1, None)}) == 1
    assert np.mean(quantile_predictions) == pytest.approx(0.5, abs=0.03)


def test_learns_ranking_from_preference_pairs(spark):
    rng = Random(3)
    texts = [generate_text(rng, 400) for _ in range(60)]
    partly_uppercased = [
        text[: len(text) * i // 60].upper() + text[len(text) * i // 60 :]
        for i, text in enumerate(texts)
    ]
    features = checkpoint(
        quality.text_features(make_documents_df(spark, enumerate(partly_uppercased)))
    )
    pairs = [sorted(rng.sample(range(60), 2)) for _ in range(300)] + [
        (None, 1),
        (1, 999),
    ]
    ranking = quality.Ranking.from_preferences(
        features, create_small_df(spark, pairs, "preferred_id long, other_id long")
    )
    assert (
        np.corrcoef(np.array(collect_rows(ranking.strengths(features))).T)[0, 1] < -0.98
    )


def test_language_id_handles_unseen_texts_and_edge_cases(spark):
    rng = Random(4)
    langs = ["en"] * 12 + list(SYLLABLES)
    train_rows = [
        (i, generate_text(rng, rng.randint(10, 200), langs[i % 16]), langs[i % 16])
        for i in range(480)
    ]
    model = LanguageModel.fit(
        make_documents_df(spark, [*train_rows, (500, None, "xx"), (501, "text", None)]),
        100,
        landmarks=32,
    )
    unseen = [
        (lang, generate_text(rng, num_words, lang).upper())
        for lang in ("en", "es", "el")
        for num_words in (8, 100, 50_000)
    ]
    unseen += [
        ("de", generate_text(rng, 30, "de")),
        *(("und", text) for text in (None, "", "12 + 3 \U0001f600")),
    ]
    ids = [None, 1, *range(1, len(unseen) - 1)]
    actual = model.predict(
        make_documents_df(
            spark, [(doc_id, text, "xx") for doc_id, (_, text) in zip(ids, unseen)]
        )
    ).toArrow()

    assert model.languages == sorted(SYLLABLES)
    assert_same_rows(
        actual.drop_columns("score"),
        [(doc_id, lang) for doc_id, (lang, _) in zip(ids, unseen)],
    )
    assert all(
        0 < score <= 1 if lang != "und" else score == 0
        for _, lang, score in collect_rows(actual)
    )


def test_kernel_counts_shared_ngrams_and_nystroem_with_all_landmarks_matches_exact_ridge():
    texts = ["Banana", "bandana", "ανανάς", "nab"]
    ngrams = [
        {f" {t.lower()} "[i : i + n] for n in (1, 2, 3) for i in range(len(t) + 3 - n)}
        for t in texts
    ]
    features = next(NgramHasher(longest=3, bits=20).presence(pa.array(texts))).astype(
        float
    )
    kernel = features @ features.T
    targets = np.eye(2)[[0, 0, 1, 0]]

    assert kernel.tolist() == [
        [len(left & right) for right in ngrams] for left in ngrams
    ]
    assert np.allclose(
        fit_nystroem_ridge(kernel, kernel, targets, 0.3),
        np.linalg.solve(kernel + 0.3 * np.eye(4), targets),
    )


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (2, None)]])
def test_classifiers_return_defaults_without_training_labels(spark, rows):
    docs = make_documents_df(spark, rows)
    empty_labels = make_labels_df(spark, [])
    toxicity_df = ToxicityModel.fit(docs, empty_labels).classify(docs)
    quality_df = quality.classify_quality(docs, empty_labels)
    assert_same_rows(toxicity_df.drop("score"), [(doc_id, 0) for doc_id, _ in rows])
    assert_same_rows(
        quality_df.drop("score"), [(doc_id, int(bool(text))) for doc_id, text in rows]
    )
    assert_same_rows(
        LanguageModel.fit(docs).predict(docs),
        [(doc_id, "und", 0.0) for doc_id, _ in rows],
    )


@pytest.mark.parametrize(
    ("report", "folds", "held", "is_right"),
    [
        (queries.toxicity_scores, 5, 0, "predicted = toxic"),
        (queries.quality_scores, 4, 2, "predicted = quality"),
        (queries.language_predictions, 4, 2, "lang_pred = lang"),
    ],
)
def test_reports_do_not_train_on_held_out_labels(
    spark, sample_tables, tmp_path, report, folds, held, is_right
):
    docs, labels = (
        read_table(spark, sample_tables, name) for name in ("documents", "labels")
    )
    held_out_expr = f"crc32(string(doc_id)) % {folds} = {held}"
    flipped_labels = (
        f"IF({held_out_expr}, 1 - {name}, {name}) AS {name}"
        for name in ("toxic", "quality")
    )
    mislabelled_docs = docs.selectExpr(
        "doc_id", "text", f"IF({held_out_expr}, 'xx', lang) AS lang"
    )
    mislabelled_docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.selectExpr("doc_id", *flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    predictions = (
        report(spark, str(tmp_path)).join(docs, "doc_id").join(labels, "doc_id", "left")
    )
    rows = collect_rows(predictions.selectExpr("doc_id", "held_out", is_right))

    assert len(rows) == docs.count()
    assert all(
        is_held_out == (crc32(str(doc_id).encode()) % folds == held)
        for doc_id, is_held_out, _ in rows
    )
    assert (
        np.mean(
            [
                is_correct
                for _, is_held_out, is_correct in rows
                if is_held_out and is_correct is not None
            ]
        )
        >= 0.97
    )


def test_balanced_sample_respects_size_limit_and_excludes_conflicting_labels(spark):
    docs = make_documents_df(
        spark, [(i, f"t{i}") for i in range(300)] + [(0, "u"), (None, "v")]
    )
    label_rows = [(i, int(i < 10)) for i in range(400)] + [
        (0, 1),
        (1, 0),
        (2, None),
        (None, 1),
    ]
    sample = collect_rows(
        sample_balanced(
            docs, "text", make_labels_df(spark, label_rows), max_examples=60
        )
    )
    assert len(sample) == 60 and {text for label, text in sample if label} == {
        "u",
        *(f"t{i}" for i in range(2, 10)),
    }


def test_logistic_regression_recovers_true_coefficients():
    features = np.random.default_rng(0).standard_normal((500, 2))
    assert fit_logistic(
        features, sigmoid(features @ [3.0, -1.0]), ridge=1e-9
    ) == pytest.approx([3, -1], abs=1e-5)
