"""Shared helpers for corpus operators: text selection and batching, row keys and deduplication."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.operators.lookups import join_lookup
from gatelens.runtime import checkpoint

TEXT_OR_EMPTY = "coalesce(text, '')"

# Join key that distinguishes rows with null or duplicate ids. Structs with null fields compare equal in joins.
ROW_KEY = f"struct(doc_id, xxhash64({TEXT_OR_EMPTY}) AS text_hash)"


def select_texts(documents_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents_df.selectExpr("doc_id", f"{TEXT_OR_EMPTY} AS text")


def portions(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that each contain at most ``max_bytes`` of ``text`` plus one document."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        _, starts = np.unique(
            (np.cumsum(lengths) - lengths) // max_bytes, return_index=True
        )
        for start, length in zip(
            starts, np.diff(starts, append=len(batch)), strict=True
        ):
            yield batch.slice(start, length)


def iter_text_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Split an array of texts into size-limited slices using :func:`portions`."""
    return (batch["text"] for batch in portions([pa.record_batch({"text": texts})]))


def remove_duplicates(documents_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Apply deduplication decisions, returning each retained document once with all its columns.

    ``decisions_df`` has one row per ``row_key``, with that key's row count (``repeats``) and whether to retain
    it (``kept``). The corpus is not shuffled as long as the dropped and duplicated keys can be broadcast.
    """
    affected_keys_df = checkpoint(
        decisions_df.filter("NOT kept OR repeats > 1").select("row_key", "kept")
    )
    keyed_df = documents_df.selectExpr(f"{ROW_KEY} AS row_key", "struct(*) AS document")
    retained_df = join_lookup(
        keyed_df, affected_keys_df.select("row_key"), ["row_key"], "left_anti"
    )
    duplicate_keys_df = affected_keys_df.filter("kept").select("row_key")
    if not duplicate_keys_df.isEmpty():
        duplicate_groups = join_lookup(
            keyed_df, duplicate_keys_df, ["row_key"], "left_semi"
        ).groupBy("row_key")
        retained_df = retained_df.union(
            duplicate_groups.agg(
                F.expr("min_by(document, string(document)) AS document")
            )
        )
    return retained_df.select("document.*")
