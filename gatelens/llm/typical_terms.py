"""Feature selection for two compression dictionaries: find the discriminative terms of each text class.

A *term* is a lower-case word or a stem (a prefix of a longer word, marked with a trailing hyphen). Spark counts the
terms in the labelled examples, and only the most frequent discriminative terms are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.llm.documents import portions
from gatelens.llm.words import Words, hash_strings, shingle_set, sorted_distinct
from gatelens.runtime import checkpoint

STEM_LETTERS = range(3, 9)
DICTIONARY_TERMS = 2048

_MAX_CANDIDATES = 16 * DICTIONARY_TERMS
_FEW_EXAMPLES = 3
# A term is typical of a class if it is this many times as frequent there and the difference is significant.
_MIN_RATE_RATIO = 16.0
_MIN_LOG_LIKELIHOOD_RATIO = 9.0
# Examples are treated as near-duplicates, or as sharing a passage, if their bottom-k shingle sketches overlap.
_SKETCH_SHINGLES, _SKETCHES_COMPARED = 16, 32


def split_terms(texts: pa.Array) -> tuple[Words, pa.Array, np.ndarray]:
    """Tokenise texts into words, a term vocabulary and a row of term indices per distinct word (padded with -1)."""
    words = Words.of(pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN]+"))
    lengths = pc.utf8_length(words.distinct)
    forms = [words.distinct]
    for stem_length in STEM_LETTERS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words.distinct, 0, stem_length), "-", ""
        )
        forms.append(pc.if_else(pc.greater(lengths, stem_length), stems, None))
    terms = pa.concat_arrays(forms).dictionary_encode()
    return (
        words,
        terms.dictionary,
        terms.indices.fill_null(-1).to_numpy().reshape(len(forms), -1).T,
    )


@dataclass(frozen=True)
class TermOccurrences:
    """An inverted index of discriminative terms.

    ``holders`` contains each term's posting list, in which an example appears once per distinct word with that term.
    Each example has an ID, a ``positive`` flag, a term count in ``sizes`` and a shingle sketch in ``sketches``.
    """

    examples: np.ndarray
    positive: np.ndarray
    sizes: np.ndarray
    sketches: np.ndarray
    terms: list[str]
    holders: list[np.ndarray]

    @classmethod
    def of(cls, examples: DataFrame) -> "TermOccurrences":
        """Index a bounded, materialised sample with a unique ``example`` ID, a ``label`` and a ``text``."""
        candidates = _select_discriminative_terms(examples)

        def extract_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in portions(batches):
                words, terms, docs = _terms_per_distinct_word(batch["text"])
                term_ids = pc.index_in(terms, candidates).fill_null(-1).to_numpy()
                shingles = (
                    shingle_set(doc, 3).view(np.int64)
                    for doc in words.by_text(hash_strings(words.distinct))
                )
                columns = {
                    "example": batch["example"],
                    "positive": pc.equal(batch["label"], 1),
                    "size": pa.array(map(len, docs), pa.int64()),
                    "sketch": pa.array(
                        [hashes[:_SKETCH_SHINGLES] for hashes in shingles],
                        pa.list_(pa.int64()),
                    ),
                    "held": pa.array(
                        [term_ids[doc][term_ids[doc] >= 0] for doc in docs],
                        pa.list_(pa.int32()),
                    ),
                }
                yield pa.record_batch(columns)

        schema = "example bigint, positive boolean, size bigint, sketch array<bigint>, held array<int>"
        table = (
            examples.mapInArrow(extract_features, schema).toArrow().sort_by("example")
        )
        doc_terms = table["held"].combine_chunks()
        term_ids = doc_terms.flatten().to_numpy()
        rows = pc.list_parent_indices(doc_terms).to_numpy().astype(np.int32)
        end_offsets = np.cumsum(np.bincount(term_ids, minlength=len(candidates)))
        posting_lists = np.split(
            rows[np.argsort(term_ids, kind="stable")], end_offsets
        )[:-1]
        features = (
            table[name].to_numpy() for name in ("example", "positive", "size", "sketch")
        )
        return cls(*features, candidates.to_pylist(), posting_lists)

    def typical(self, target: np.ndarray, other: np.ndarray) -> list[str]:
        """Greedily select terms that cover the examples in the ``target`` mask but not in ``other``, best first.

        A single hit may be chance, so covering an example takes two. A term is skipped if it newly covers more
        examples of the other class than it helps to cover in the target class. Terms that occur mostly in
        near-duplicates are ranked last. These, and terms that overlap a selected term through a stem, must also
        match several target examples that have no hits yet.
        """
        if not (self.terms and self.sizes[target].any() and self.sizes[other].any()):
            return []
        hits, misses = (
            np.array([np.count_nonzero(mask[rows]) for rows in self.holders])
            for mask in (target, other)
        )
        scores = _log_likelihood_ratios(
            hits, misses, self.sizes[target].sum() / self.sizes[target | other].sum()
        )
        candidates = np.flatnonzero(scores >= _MIN_LOG_LIKELIHOOD_RATIO)
        from_duplicates = {
            i: self._are_copies(self.holders[i], target) for i in candidates
        }
        ranked = sorted(
            candidates,
            key=lambda i: (
                from_duplicates[i],
                -scores[i],
                -len(self.terms[i].strip("-")),
            ),
        )
        selected = {}
        selected_stems = set()
        coverage = np.zeros(len(target), np.int64)
        for i in ranked:
            term, postings = self.terms[i], self.holders[i]
            gain = np.count_nonzero(target[postings] & (coverage[postings] < 2))
            stems = _stems(term)
            needs_new_coverage = (
                from_duplicates[i] or term in selected_stems or selected.keys() & stems
            )
            if (
                needs_new_coverage
                and np.count_nonzero(target[postings] & (coverage[postings] == 0))
                < _FEW_EXAMPLES
            ):
                continue
            other_rows, new_hits = np.unique(
                postings[other[postings] & (coverage[postings] < 2)], return_counts=True
            )
            if gain < np.count_nonzero(coverage[other_rows] + new_hits >= 2):
                continue
            np.add.at(coverage, postings, 1)
            selected[term] = None
            selected_stems |= stems
            if len(selected) == DICTIONARY_TERMS:
                break
        return list(selected)

    def _are_copies(self, postings: np.ndarray, class_mask: np.ndarray) -> bool:
        """Return whether most of a class's examples in a posting list share a shingle."""
        sketches = self.sketches[
            sorted_distinct(postings[class_mask[postings]])[:_SKETCHES_COMPARED]
        ]
        shingles = np.sort(np.concatenate(sketches))
        half = len(sketches) // 2
        return bool((shingles[half:] == shingles[: len(shingles) - half]).any())


def _terms_per_distinct_word(
    texts: pa.Array,
) -> tuple[Words, pa.Array, list[np.ndarray]]:
    words, terms, term_ids = split_terms(texts)
    ids_by_text = (
        term_ids[sorted_distinct(word_ids)]
        for word_ids in words.by_text(np.arange(len(term_ids)))
    )
    return words, terms, [ids[ids >= 0] for ids in ids_by_text]


def _select_discriminative_terms(examples: DataFrame) -> pa.Array:
    """Return each class's most frequent terms among those much rarer in the other class, as one sorted array."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 2 << 20):
            _, terms, docs = _terms_per_distinct_word(batch["text"])
            term_ids, positive = np.concatenate(docs), np.repeat(
                batch["label"].to_numpy() == 1, list(map(len, docs))
            )
            counts = [
                np.bincount(term_ids[mask], minlength=len(terms))
                for mask in (positive, ~positive)
            ]
            yield pa.record_batch([terms, *counts], ["term", "positive", "negative"])

    num_positive, num_negative = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    counts_by_term = examples.mapInArrow(
        count_terms, "term string, positive bigint, negative bigint"
    ).groupBy("term")
    rates = counts_by_term.agg(
        F.expr(f"sum(positive) / {max(num_positive, 1)} AS positive"),
        F.expr(f"sum(negative) / {max(num_negative, 1)} AS negative"),
        F.expr("sum(positive + negative) AS holders"),
    )
    is_discriminative = f"greatest(positive, negative) >= {_MIN_RATE_RATIO / 2} * least(positive, negative)"
    candidates = checkpoint(rates.filter(f"holders >= 3 AND {is_discriminative}"))
    top_positive = (
        candidates.filter("positive > negative")
        .orderBy(F.desc("positive"), "term")
        .limit(_MAX_CANDIDATES)
    )
    top_negative = (
        candidates.filter("negative > positive")
        .orderBy(F.desc("negative"), "term")
        .limit(_MAX_CANDIDATES)
    )
    return (
        top_positive.union(top_negative)
        .select("term")
        .toArrow()["term"]
        .combine_chunks()
        .sort()
    )


def _log_likelihood_ratios(
    hits: np.ndarray, misses: np.ndarray, prior: float
) -> np.ndarray:
    """Compute log-likelihood ratios against term-class independence; ``prior`` is the class's share of all terms."""
    totals = np.maximum(hits + misses, 1)
    ratios = hits * np.log(np.maximum(hits, 1) / (totals * prior))
    ratios += misses * np.log(np.maximum(misses, 1) / (totals * (1 - prior)))
    return np.where(hits * (1 - prior) >= _MIN_RATE_RATIO * misses * prior, ratios, 0.0)


def _stems(term: str) -> set[str]:
    return {
        f"{term[:stem_length]}-"
        for stem_length in STEM_LETTERS
        if stem_length < len(term)
    }
