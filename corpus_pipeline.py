"""Build a tokenised training set from raw documents: filter, deduplicate, mix and encode.

Each stage is a function of ``(spark, docs, sf_dir)`` that transforms the full output of the previous stage.
``sf_dir`` is the directory containing the ``documents`` and ``labels`` tables. Every stage except the last preserves
its input columns, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from gatelens.llm import byte_bpe
from gatelens.llm.exact_dedup import ExactDedup
from gatelens.llm.jaccard_join import JaccardJoin
from gatelens.llm.queries import (
    TRAINING_MIXTURE,
    load_multilingual_vocabulary,
    toxicity_model,
)
from gatelens.runtime import scratch_table
from gatelens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model trained on the ``sf_dir`` labels. Null and empty texts are kept."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the largest id. Null and empty texts are treated as equal."""
    return ExactDedup().drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (5-word shingles, Jaccard threshold 0.8), keeping the smallest id per connected component.

    Rows with no words or a null id are kept.
    """
    return JaccardJoin(shingle_words=5, threshold=0.8).drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture: upsample scarce sources, downsample abundant ones and drop texts with no words."""
    return TRAINING_MIXTURE.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row, returning ``doc_id``, ``n_tokens``, token ``ids`` and the SHA-256 of the decoded bytes."""
    encoded_df = byte_bpe.encode(docs, load_multilingual_vocabulary(), decoded=True)
    return encoded_df.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix_sources),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
