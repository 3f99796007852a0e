"""Tests for weakly supervised PII detection. All names, addresses and numbers are synthetic."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from gatelens.llm import queries
from gatelens.llm.personal_data import (
    fit_label_model,
    find_personal_data,
    propose_spans,
)
from tests.llm.corpus import make_documents_df, generate_text, uses_python_workers
from tests.support import assert_same_rows, collect_rows


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    "1",
    "007",
    "255",
    "256",
    ".",
    ".1.",
    "4111 1111",
    "11111111",
    " ",
    "-",
    "+",
    "+49",
    "(",
    ")",
    "@",
    "_",
]
TEXT_FRAGMENTS += ["ab", "x@y.z", "\n", "\U0001f600", "é"]


def reference_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_base_spans_match_reference_regexes_and_are_always_retained(spark, tmp_path):
    rng = Random(0)
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "version 1.2.3.4.5",
        "order 4111111111111111x",
        "\U0001f600 1.2.3.4 " * 9000,
    ]
    texts += ["".join(rng.choices(TEXT_FRAGMENTS, k=50)) for _ in range(1500)]
    rows = [*enumerate(texts), (None, "a@b.c"), (2, texts[2])]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report = queries.personal_data_spans(spark, str(tmp_path)).toArrow()

    def make_expected_row(doc_id, text):
        spans = reference_spans(text)
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_RULES
        ]
        return doc_id, *counts, sha256(",".join(spans).encode()).hexdigest()

    assert_same_rows(
        report.drop_columns("spans"), [make_expected_row(*row) for row in rows]
    )
    spans_by_doc_id = dict(collect_rows(report.select(["doc_id", "spans"])))
    assert all(
        set(reference_spans(text)) <= set(spans_by_doc_id[doc_id].split(","))
        for doc_id, text in rows
    )
    assert {
        span.split(":")[0] for text in texts[6:] for span in reference_spans(text)
    } == set(REFERENCE_RULES)


def test_classifier_adds_spans_without_false_positives(spark):
    pii_examples = [
        ("name", "Signed by ", "Maria Exampleton", " today."),
        ("address", "Please deliver to ", "12 Madeup Street", "."),
        ("phone", "Call ", "(202) 555-0143", " now."),
        ("email", "Write to ", "someone [at] example [dot] com", " soon."),
        ("ssn", "SSN: ", "123-45-6789", ""),
        ("iban", "Our IBAN is ", "GB82 WEST 1234 5698 7654 32", "."),
    ]
    non_pii_texts = [
        "Released under the MIT License. All Rights Reserved. New York is large.",
        "It was order 1234567890123456 of version 999.1.1.1, part 000-12-3456.",
        "See 12 Angry Men, or read about GB00 WEST 1234 5698 7654 32.",
        generate_text(Random(1), 3000),
    ]
    texts = ["".join(parts) for _, *parts in pii_examples] + non_pii_texts * 50
    spans_df = find_personal_data(
        make_documents_df(spark, enumerate(texts))
    ).selectExpr("doc_id", "inline(spans)")
    assert_same_rows(
        spans_df.drop("probability"),
        [
            (i, kind, len(prefix), len(prefix + value), False)
            for i, (kind, prefix, value, _) in enumerate(pii_examples)
        ],
    )


def test_label_model_recovers_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], 40_000, p=[0.7, 0.3])
    is_correct, has_vote = rng.random((2, len(true_labels), 4)) < [
        [true_reliabilities],
        [[0.8] * 4],
    ]
    votes, counts = np.unique(
        true_labels[:, None] * (2 * is_correct - 1) * has_vote,
        axis=0,
        return_counts=True,
    )
    reliabilities, probabilities = fit_label_model(
        votes, np.ones((len(votes), 1)), counts
    )

    assert reliabilities == pytest.approx(true_reliabilities, abs=0.015)
    assert np.average(probabilities, weights=counts) == pytest.approx(0.3, abs=0.01)


def test_long_repetitive_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "1" * 400_000,
        "1 " * 200_000,
        "a" * 400_000 + "@",
        "+1" + "." * 400_000,
        "a@b" + ".c" * 200_000,
    ]
    input_df = make_documents_df(spark, enumerate(texts))
    spans_df = (
        find_personal_data(input_df)
        .selectExpr("doc_id", "inline(spans)")
        .select("doc_id", "kind", "end")
    )
    assert collect_rows(spans_df) == [
        (4, "email", 400_003)
    ] and not uses_python_workers(propose_spans(input_df))


def test_empty_input_returns_no_spans(spark):
    assert find_personal_data(make_documents_df(spark, [])).isEmpty()
