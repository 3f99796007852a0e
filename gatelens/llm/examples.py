"""Sampling of labelled training examples for classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.operators.lookups import join_lookup
from gatelens.runtime import checkpoint


def sample_balanced(
    df: DataFrame, feature_col: str, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``feature_col`` and ``label`` for a roughly class-balanced sample of up to ``max_examples`` documents.

    Rare labels are included in full, and sampling is deterministic by id. ``labels`` has ``doc_id`` and ``label``.
    Duplicate labels count once; null ids, null labels and ids with conflicting labels are dropped. For rows that
    share an id, the maximum value of ``feature_col`` is used.
    """
    by_id = labels.select("doc_id", "label").dropna().groupBy("doc_id")
    label_ranges = by_id.agg(
        F.expr("min(label) AS label"), F.expr("max(label) AS last")
    )
    valid_labels = label_ranges.filter("label = last").join(
        df.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    valid_labels = checkpoint(valid_labels.select("doc_id", "label"))
    with_counts = join_lookup(
        valid_labels, checkpoint(valid_labels.groupBy("label").count()), ["label"]
    )
    sort_key = F.expr("shiftrightunsigned(xxhash64(doc_id), 1) * double(count)")
    sampled = (
        with_counts.orderBy(sort_key, "doc_id")
        .limit(max_examples)
        .select("doc_id", "label")
    )
    examples = join_lookup(
        df.select("doc_id", feature_col),
        checkpoint(sampled),
        ["doc_id"],
        size=max_examples,
    )
    return (
        examples.groupBy("doc_id", "label")
        .agg(F.max(feature_col).alias(feature_col))
        .drop("doc_id")
    )
