"""Tests for chunk-based exact deduplication, against grouping by full text."""

from hashlib import sha256
from random import Random

from gatelens.llm import queries
from gatelens.llm.exact_dedup import ExactDedup
from tests.llm.corpus import make_documents_df, generate_text, uses_python_workers
from tests.support import assert_matches_sql, assert_same_rows, collect_rows

LONG_TEXT = generate_text(Random(0), 60_000)
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "café",
    "café",
    "\U0001f600.",
    ".\n" * 3000,
    "x" * 300_000,
]
TEXTS += [
    LONG_TEXT,
    LONG_TEXT + ".",
    LONG_TEXT[1:],
    "one. two. ",
    " two.one. ",
    "same. " * 900,
    "same. " * 901,
]
ROWS = [
    *enumerate(TEXTS * 2),
    (None, "a"),
    (None, "no id"),
    (3, "id reused"),
    *[(99, "twice")] * 2,
]
ROWS += [(100 + i, "hot") for i in range(600)]


def expected_groups():
    for doc_id, text in ROWS:
        matching_ids = [
            other_id
            for other_id, other_text in ROWS
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in matching_ids if other_id is not None),
            default=None,
        )
        yield doc_id, keep_id, len(matching_ids), doc_id == keep_id, sha256(
            (text or "").encode()
        ).hexdigest()


def test_duplicate_groups_match_grouping_by_text(spark):
    assert_same_rows(
        ExactDedup().groups(make_documents_df(spark, ROWS)), expected_groups()
    )


def test_fingerprint_collisions_are_resolved_by_content(spark, as_if_large):
    assert_same_rows(
        ExactDedup(sentences=2, fingerprint_bits=2).groups(
            make_documents_df(spark, ROWS)
        ),
        expected_groups(),
    )


def test_chunks_reconstruct_text_and_are_stable_under_insertion(spark):
    chunks = ExactDedup().chunks(
        make_documents_df(
            spark, [(0, LONG_TEXT), (1, f"A new start. {LONG_TEXT}"), (2, "x" * 10**6)]
        )
    )
    rows = sorted(collect_rows(chunks.select("row_key.doc_id", "position", "chunk")))
    original, shifted, undelimited = (
        [chunk for chunk_doc_id, _, chunk in rows if chunk_doc_id == doc_id]
        for doc_id in range(3)
    )

    assert (
        "".join(original) == LONG_TEXT
        and len(original) > 100
        and len(set(original) - set(shifted)) <= 2
    )
    assert max(map(len, undelimited)) <= 256 * 1024 and not uses_python_workers(chunks)


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = make_documents_df(spark, ROWS)
    deduplicated = ExactDedup().drop_copies(docs)
    expected = {
        (doc_id, text)
        for (doc_id, text), group_row in zip(ROWS, expected_groups())
        if group_row[3]
    }

    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text", "kept"),
        [(*row, "own") for row in expected],
    )


def test_empty_input_produces_no_groups(spark):
    assert ExactDedup().groups(make_documents_df(spark, [])).isEmpty()


def test_report_matches_reference_sql(spark, sample_tables):
    assert_matches_sql(
        queries.exact_copy_groups(spark, sample_tables),
        sample_tables,
        queries.EXACT_COPY_GROUPS_SQL,
    )
