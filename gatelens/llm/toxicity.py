"""Compression-based toxicity classification using two zstandard dictionaries.

One dictionary is trained on toxic text and one on ordinary text. A window's *saving* is its compressed length under
the ordinary dictionary minus that under the toxic one. A text is scored by its maximum rolling sum of savings, so a
toxic passage is detected regardless of text length. The threshold is calibrated on out-of-fold savings.

Toxic text consists mostly of common words, and zstandard's built-in trainer fills both dictionaries with them, so
random differences between the two outweigh the few informative terms. The dictionaries are therefore trained
contrastively, each keeping the discriminative terms of its class. Each word and stem is also encoded as a
fixed-width code, so the compressor matches whole terms rather than substrings of other words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelens.llm.documents import TEXT_OR_EMPTY, iter_text_batches, select_texts
from gatelens.llm.examples import sample_balanced
from gatelens.llm.logistic import fit_logistic, sigmoid
from gatelens.llm.typical_terms import TermOccurrences, split_terms
from gatelens.llm.words import hash_strings
from gatelens.runtime import checkpoint, repartition_for_compute

# A window holds 128 eight-byte codes, or about 35 words.
WINDOW_BYTES, RUN_WINDOWS = 1024, 6

_FOLDS = 4


@dataclass(frozen=True)
class Dictionaries:
    """The vocabularies used to build the two raw-content zstandard dictionaries."""

    toxic: list[str]
    ordinary: list[str]

    @classmethod
    def train(
        cls, occurrences: TermOccurrences, train_mask: np.ndarray
    ) -> "Dictionaries":
        """Train both dictionaries on the examples selected by ``train_mask``."""
        toxic_mask = train_mask & occurrences.positive
        ordinary_mask = train_mask & ~occurrences.positive
        return cls(
            occurrences.typical(toxic_mask, ordinary_mask),
            occurrences.typical(ordinary_mask, toxic_mask),
        )

    def savings(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum saving in bytes, summed over up to ``RUN_WINDOWS`` consecutive windows."""
        compress_toxic = _build_compressor(self.toxic).compress
        compress_ordinary = _build_compressor(self.ordinary).compress
        max_savings = []
        for encoded in _encode_texts(texts):
            windows = (
                _pad_codes(encoded[i : i + WINDOW_BYTES])
                for i in range(0, len(encoded), WINDOW_BYTES)
            )
            savings = [
                len(compress_ordinary(window)) - len(compress_toxic(window))
                for window in windows
            ]
            max_savings.append(
                max(
                    (sum(savings[i : i + RUN_WINDOWS]) for i in range(len(savings))),
                    default=0,
                )
            )
        return np.array(max_savings, np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """A pair of dictionaries, a decision threshold (the saving in bytes that scores 0.5) and a logistic slope."""

    dictionaries: Dictionaries
    threshold: float
    steepness: float

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
    ) -> "ToxicityModel":
        """Train on the full text of at most ``max_examples`` documents whose ``label`` is 1 (toxic) or 0.

        Examples are deduplicated. If either class is missing, the dictionaries are empty and no text is flagged.
        """
        sample = sample_balanced(
            select_texts(documents),
            "text",
            labels.filter("label IN (0, 1)"),
            max_examples,
        )
        with_ids = sample.withColumn("example", F.expr("xxhash64(text, label)"))
        examples = checkpoint(
            repartition_for_compute(with_ids.dropDuplicates(["example"]))
        )
        occurrences = TermOccurrences.of(examples)
        folds = occurrences.examples % _FOLDS
        fold_dictionaries = [
            Dictionaries.train(occurrences, folds != fold) for fold in range(_FOLDS)
        ]

        @F.arrow_udf("bigint")
        def holdout_savings(texts: pa.Array, example_ids: pa.Array) -> pa.Array:
            savings = np.zeros(len(texts), np.int64)
            for fold, dictionaries in enumerate(fold_dictionaries):
                fold_mask = example_ids.to_numpy() % _FOLDS == fold
                savings[fold_mask] = dictionaries.savings(texts.filter(fold_mask))
            return pa.array(savings)

        groups = examples.select(
            holdout_savings("text", "example").alias("saving"), "label"
        ).groupBy("saving", "label")
        savings, is_toxic, counts = (
            np.array(sorted(groups.count().collect()), float).reshape(-1, 3).T
        )
        return cls(
            Dictionaries.train(occurrences, folds >= 0),
            *_calibrate(savings, is_toxic, counts),
        )

    def score(self) -> Column:
        """Return a column scoring the full ``text`` from 0 to 1. Nulls and texts without words score below 0.5."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    self.steepness
                    * _margins(self.dictionaries.savings(texts), self.threshold)
                )
            )

        return toxicity(F.expr(TEXT_OR_EMPTY))

    def classify(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least 0.5) for each row.

        IDs may be null or duplicated, identical texts get the same score, and empty input returns an empty result.
        """
        scored = documents.select("doc_id", self.score().alias("score"))
        return scored.withColumn("predicted", F.expr("int(score >= 0.5)"))

    def drop_toxic(self, documents: DataFrame) -> DataFrame:
        """Filter to the rows that score below 0.5, keeping all columns."""
        return documents.filter(self.score() < 0.5)


def _encode_texts(texts: pa.Array) -> Iterator[bytes]:
    """Encode each text as the hashes of its words and their stems, in order."""
    for batch in iter_text_batches(texts):
        words, terms, term_ids = split_terms(batch)
        codes = hash_strings(terms)
        yield from (codes[ids[ids >= 0]].tobytes() for ids in words.by_text(term_ids))


def _build_compressor(terms: list[str]) -> "zstandard.ZstdCompressor":
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=5,
        window_log=16,
        hash_log=16,
        chain_log=15,
        search_log=3,
    )
    content = _pad_codes(
        hash_strings(pa.array(terms, pa.string())).tobytes(), tail=b"end of the terms"
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _pad_codes(codes: bytes, tail: bytes = b"window closed") -> bytes:
    """Pad ``codes`` with leading zeros and a ``tail``.

    The zeros stop zstandard from storing the data raw when compression gains too little. The tail is needed
    because it does not search for matches at the end of the input.
    """
    return bytes(64) + codes + tail


def _calibrate(
    savings: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Return the lower median of the positive thresholds that minimise errors, and a logistic slope fitted there."""
    thresholds = np.arange(0.5, savings.max(initial=0) + 1)
    errors = np.array(
        [counts @ ((savings > threshold) != labels) for threshold in thresholds]
    )
    best_thresholds = thresholds[errors == errors.min()]
    threshold = float(best_thresholds[(len(best_thresholds) - 1) // 2])
    return threshold, max(
        1.0,
        float(fit_logistic(_margins(savings, threshold)[:, None], labels, counts)[0]),
    )


def _margins(savings: np.ndarray, threshold: float) -> np.ndarray:
    return np.arcsinh(savings) - np.arcsinh(threshold)
