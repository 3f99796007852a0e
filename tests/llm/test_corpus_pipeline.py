"""End-to-end pipeline tests on a corpus with injected toxic words and duplicates."""

from collections import Counter
from hashlib import sha256
from random import Random

import corpus_pipeline
from gatelens.runtime import scratch_table, create_small_df
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    insert_toxic_words,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows


def write_corpus(spark, data_dir, rows, toxic_ids):
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id, *_ in rows[::2]]
    create_small_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = Random(0)
    clean = {i: generate_text(rng, rng.randint(150, 300)) for i in range(100, 400)} | {
        400: generate_text(rng, 20_000)
    }
    toxic = {
        i: insert_toxic_words(rng, generate_text(rng, 200)) for i in range(1000, 1100)
    }
    exact_duplicates = {i: clean[100 + i % 3] for i in range(20)} | {20: None}
    near_duplicates = {
        2000 + i: f"{apply_random_edits(rng, clean[110 + i % 5], 1)} x{i}"
        for i in range(20)
    }
    texts = clean | toxic | exact_duplicates | near_duplicates | {21: ""}
    languages = ["en", "en", "en", "de", None]
    rows = [
        (i, text, languages[i % 5], "src1" if i % 9 == 0 else "src0")
        for i, text in texts.items()
    ]
    data_dir = write_corpus(spark, tmp_path, [*rows, rows[50]], toxic)
    input_docs = make_documents_df(spark, [*rows, rows[50]])
    outputs = {}
    docs = input_docs
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_docs.columns
        docs = scratch_table(stage(spark, docs, data_dir))
        outputs[name] = Counter(
            doc_id for (doc_id,) in collect_rows(docs.select("doc_id"))
        )

    assert outputs["toxicity"] == Counter([*texts.keys() - toxic.keys(), rows[50][0]])
    assert outputs["exact_dedup"] == Counter([*clean, *near_duplicates, 21])
    assert outputs["jaccard_join"] == Counter([*clean, 21])
    assert outputs["mixing"].keys() < clean.keys() and set(
        outputs["mixing"].values()
    ) == {1, 2}
    digests = [
        (doc_id, sha256(texts[doc_id].encode()).hexdigest())
        for doc_id in outputs["mixing"].elements()
    ]
    assert_same_rows(docs.select("doc_id", "decoded_sha256"), digests)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], ())).isEmpty()
