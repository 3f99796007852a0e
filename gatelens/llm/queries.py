"""Corpus operators with their production settings, each exposed as a function of ``(spark, sf_dir)``.

``sf_dir`` contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) and ``embeddings``
(vec_id, embedding). Reports return digests in place of large outputs; the underlying operators return full outputs.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gatelens.llm import byte_bpe
from gatelens.llm.embedding_dedup import EmbeddingDedup
from gatelens.llm.exact_dedup import ExactDedup
from gatelens.llm.jaccard_join import JaccardJoin
from gatelens.llm.language_id import LanguageModel
from gatelens.llm.mixing import Level, Mixture
from gatelens.llm.personal_data import find_personal_data
from gatelens.llm.quality import classify_quality
from gatelens.llm.secret_scan import BASE_RULES, BlobLedger
from gatelens.llm.spans import format_spans, index_in
from gatelens.llm.toxicity import ToxicityModel
from gatelens.runtime import new_scratch_path, spread
from gatelens.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Predicates for the documents whose labels are held out from training to evaluate classifier accuracy.
TOXICITY_HELD_OUT = "crc32(string(doc_id)) % 5 <=> 0"
QUALITY_HELD_OUT = LANGUAGE_HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"

# Map curated sources to domains. All other sources are treated as web text.
SOURCE_DOMAIN = """CASE
    WHEN source IN ('src1', 'src2', 'src3') THEN 'encyclopedia'
    WHEN source IN ('src4', 'src5', 'src6', 'src7', 'src8') THEN 'books'
    ELSE 'web' END"""

# Match the corpus word count, using each document at most twice. Sources are weighted equally within a language.
TRAINING_MIXTURE = Mixture(
    levels=(
        Level(SOURCE_DOMAIN, {"web": 0.5, "books": 0.3, "encyclopedia": 0.2}),
        Level("lang", {"en": 0.46, "de": 0.18, "es": 0.18, "fr": 0.18}, default=0.02),
        Level("source"),
    ),
    max_epochs=2,
)


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per document and epoch in the training mixture, with its leaf and the leaf's token budget."""
    return TRAINING_MIXTURE.select(read_table(spark, sf_dir, "documents")).selectExpr(
        "document.doc_id",
        "epoch",
        "leaf[0] AS domain",
        "document.lang",
        "document.source",
        "n_tokens",
        "draw",
        "budget AS leaf_budget",
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the base spans."""
    spans_df = find_personal_data(read_table(spark, sf_dir, "documents"))
    return _build_span_report(spans_df, ["email", "ip", "card", "phone"], "span.base")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of base rule matches. Uses a new ledger per run."""
    spans_df = BlobLedger(spark, new_scratch_path(spark)).scan(
        read_table(spark, sf_dir, "documents")
    )
    kinds = [rule.kind for rule in BASE_RULES]
    return _build_span_report(spans_df, kinds, f"{index_in(kinds, 'span.kind')} > 0")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    documents = read_table(spark, sf_dir, "documents")
    return byte_bpe.encode(
        documents, load_multilingual_vocabulary(), decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def shingle_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's 3-word shingles, and its links and connected component at Jaccard similarity >= 0.9."""
    return JaccardJoin(shingle_words=3, threshold=0.9).link(
        read_table(spark, sf_dir, "documents")
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's held-out flag, toxicity score and prediction (score >= 0.5)."""
    classified = toxicity_model(spark, sf_dir).classify(
        spread(read_table(spark, sf_dir, "documents"))
    )
    return classified.selectExpr(
        "doc_id", f"{TOXICITY_HELD_OUT} AS held_out", "score", "predicted"
    )


def embedding_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's links, connected component and deduplication keep flag at cosine similarity >= 0.95."""
    return EmbeddingDedup(threshold=0.95).link(read_table(spark, sf_dir, "embeddings"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's held-out flag, quality score and prediction (score >= 0.7)."""
    labels = _load_training_labels(spark, sf_dir, "quality", QUALITY_HELD_OUT)
    classified = classify_quality(
        read_table(spark, sf_dir, "documents"), labels, pass_score=0.7
    )
    return classified.selectExpr(
        "doc_id", f"{QUALITY_HELD_OUT} AS held_out", "score", "predicted"
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's held-out flag, predicted language and prediction score."""
    documents = read_table(spark, sf_dir, "documents")
    predictions = LanguageModel.fit(
        documents.filter(f"NOT ({LANGUAGE_HELD_OUT})")
    ).predict(documents)
    return predictions.selectExpr(
        "doc_id", f"{LANGUAGE_HELD_OUT} AS held_out", "lang_pred", "score"
    )


EXACT_COPY_GROUPS_SQL = """
    SELECT doc_id, max(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size,
           doc_id IS NOT DISTINCT FROM max(doc_id) OVER same_text AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents WINDOW same_text AS (PARTITION BY coalesce(text, ''))"""


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact duplicate group size and the id to keep, which is the largest in the group."""
    return ExactDedup().groups(read_table(spark, sf_dir, "documents"))


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled training documents in ``sf_dir``."""
    labels = _load_training_labels(spark, sf_dir, "toxic", TOXICITY_HELD_OUT)
    return ToxicityModel.fit(read_table(spark, sf_dir, "documents"), labels)


def load_multilingual_vocabulary(
    tokenizer_dir: str | None = None,
) -> byte_bpe.Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return byte_bpe.Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def _load_training_labels(
    spark: SparkSession, sf_dir: str, label_col: str, held_out_predicate: str
) -> DataFrame:
    labels = read_table(spark, sf_dir, "labels").selectExpr(
        "doc_id", f"int({label_col}) AS label"
    )
    return labels.filter(f"NOT ({held_out_predicate})")


def _build_span_report(
    spans_df: DataFrame, kinds: list[str], base_predicate: str
) -> DataFrame:
    base_spans_sql = f"filter(spans, span -> {base_predicate})"
    return spans_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter({base_spans_sql}, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans(base_spans_sql)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )
