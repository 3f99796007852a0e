"""Tests for chunked BPE encoding, using unchunked tiktoken encoding as the reference."""

import subprocess
import sys
import tracemalloc
from hashlib import sha256
from random import Random

import pytest
import tiktoken
from pyspark import cloudpickle

from gatelens.llm import byte_bpe, queries
from gatelens.llm.documents import portions
from gatelens.runtime import create_small_df
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import assert_same_rows, collect_rows

TEXT_FRAGMENTS = [
    "'",
    "'re",
    "'ll",
    "s",
    "we",
    " ",
    "   ",
    "\n",
    "\r\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "12",
    "٣",
    "½",
]
TEXT_FRAGMENTS += [
    "!?",
    "é",
    "é",
    "漢字",
    "\U0001f600",
    "\0",
    "<|endoftext|>",
    "x" * 40,
    " " * 40,
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def in_one_go(vocabulary):
    pattern = byte_bpe.SPLIT_PATTERN
    encoding = tiktoken.Encoding(
        "whole", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.mark.parametrize(("chunk_chars", "overlap"), [(1, 0), (7, 7), (50, 12)])
def test_token_ids_are_independent_of_chunk_boundaries(
    spark, vocabulary, in_one_go, chunk_chars, overlap
):
    rng = Random(chunk_chars)
    texts = [
        None,
        "",
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 80)))
            for _ in range(200)
        ),
    ]
    rows = [
        *enumerate(texts),
        (9, texts[9]),
        (9, texts[10]),
        (None, texts[11]),
        (None, texts[11]),
    ]
    encoded = byte_bpe.encode(
        make_documents_df(spark, rows), vocabulary, chunk_chars, overlap
    )
    expected = [
        (doc_id, in_one_go(text), (text or "").encode()) for doc_id, text in rows
    ]
    assert_same_rows(byte_bpe.decode(encoded, vocabulary), expected)


def test_stitch_uses_candidate_boundaries_from_first_shared_boundary(vocabulary):
    assert vocabulary.stitch("we're all here now", [[0, 2], [3, 4, 5, 9, 12, 18]]) == [
        0,
        2,
        5,
        9,
        12,
        18,
    ]


def test_round_trip_report_handles_long_texts_and_unicode(spark, tmp_path, in_one_go):
    characters = "".join(
        chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000
    )
    texts = [
        None,
        "short",
        generate_text(Random(0), 80_000, "es"),
        "ab" * 40_000,
        "'s a".join(characters[:0x34000:7]),
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    def expected_row(doc_id, text):
        ids = in_one_go(text)
        return (
            doc_id,
            len(ids),
            *(
                sha256(x.encode()).hexdigest()
                for x in (",".join(map(str, ids)), text or "")
            ),
        )

    assert_same_rows(
        queries.token_round_trip(spark, str(tmp_path)),
        [expected_row(*row) for row in enumerate(texts)],
    )


def measure_encoding_memory(vocabulary, texts):
    """Return the retained and peak memory, in bytes, allocated while encoding the texts."""
    vocabulary.encode([["word"]])
    tracemalloc.start()
    try:
        for pretokens in texts:
            vocabulary.encode([pretokens])
        return tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()


def test_long_pretokens_do_not_accumulate_in_worker_memory(vocabulary, in_one_go):
    # Synthetic DNA sequences, each of which is a single pre-token.
    bases = "".join(Random(0).choices("ACGT", k=6000))
    retained_bytes, _ = measure_encoding_memory(
        vocabulary, ([bases[start : start + 2000]] for start in range(4000))
    )
    assert retained_bytes < 8 << 20
    assert vocabulary.encode([[bases[:2000]], ["word"]]).to_pylist() == [
        in_one_go(bases[:2000]),
        in_one_go("word"),
    ]


def test_peak_encoding_memory_is_proportional_to_output_size(vocabulary, in_one_go):
    pretokens = [" the"] * 500_000
    _, peak_bytes = measure_encoding_memory(vocabulary, [pretokens])
    assert peak_bytes < 3 * 4 * len(pretokens) * len(in_one_go(" the"))


def test_encode_limits_arrow_batch_size(spark, vocabulary, in_one_go, monkeypatch):
    def split_with_size_check(batches):
        for batch in batches:
            if batch.nbytes > 4 << 20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from portions([batch])

    monkeypatch.setattr(byte_bpe, "portions", split_with_size_check)
    docs = spark.range(0, 1000, 1, 4).selectExpr(
        "id AS doc_id", "repeat(' information', 2000) AS text"
    )
    token_count = byte_bpe.encode(docs, vocabulary).selectExpr("sum(size(ids))")
    assert collect_rows(token_count) == [
        (1000 * len(in_one_go(" information" * 2000)),)
    ]


def test_encode_preserves_configured_arrow_batch_limit(spark, vocabulary):
    session = spark.newSession()
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(conf_key, "32m")
    byte_bpe.encode(
        session.range(4).selectExpr("id AS doc_id", "'word' AS text"), vocabulary
    )
    assert session.conf.get(conf_key) == "32m"


def test_decode_preserves_incomplete_utf8_sequences(spark, vocabulary):
    rows = [([vocabulary.ranks[b"\xc3"]],), ([],), (None,), ([None],)]
    decoded = byte_bpe.decode(
        create_small_df(spark, rows, "ids array<int>"), vocabulary
    )
    assert collect_rows(decoded.select("decoded")) == [
        (b"\xc3",),
        (b"",),
        (None,),
        (None,),
    ]


def test_pickled_vocabulary_works_without_gatelens_installed(vocabulary):
    script = "import pickle, sys; sys.modules['gatelens'] = None; pickle.load(sys.stdin.buffer).encode([['word']])"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(vocabulary), check=True
    )


def test_round_trip_handles_empty_input(spark, vocabulary):
    assert byte_bpe.decode(
        byte_bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary
    ).isEmpty()
