"""Score document quality with a Bradley-Terry ranking model.

A document's *strength* is a weighted sum of surface features, and the probability of preferring one document to
another is the sigmoid of their strength difference. Weights are fitted to preference pairs using logistic loss on
feature differences. Pairs only define an ordering, so the pass threshold is a quantile of the corpus strengths.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.llm.documents import portions, select_texts
from gatelens.llm.examples import sample_balanced
from gatelens.llm.logistic import fit_logistic
from gatelens.llm.words import Words, mix64, shingle_set
from gatelens.operators.lookups import join_lookup
from gatelens.runtime import checkpoint, scratch_table, spread

# Word categories. The fraction of a text's words in each category is a feature.
WORD_KINDS = {
    "shouted": r"^\PL*\p{Lu}{2,}\PL*$",
    "capitalised": r"^\PL*\p{Lu}\p{Ll}",
    "with_symbols": r"""[^\pL\pM\pN.,:;?!'"()-]|[?!]{2}""",
    "with_digits": r"\pN",
    "without_letters": r"^\PL+$",
    "short": r"^\pL{1,3}$",
    "ending_sentences": r"\pL[.?!]$",
}
FEATURES = (
    *WORD_KINDS,
    "doubled_words",
    "repeated_shingles",
    "repeated_lines",
    "log_word_length",
    "redundancy",
)

# Strengths are clipped to this range and binned, so their histogram has at most 100,001 bins.
_STRONGEST, _STEPS_PER_UNIT = 50, 1000
_PAIRS_PER_EXAMPLE = 4
# Prose of any length retains at least this fraction of its size when compressed. Only lower ratios count as redundancy.
_PROSE_COMPRESSION = 0.3


def text_features(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and full-text ``features`` in FEATURES order (null if the text has no words)."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            features = pa.array(
                list(_compute_features(batch["text"])), pa.list_(pa.float64())
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "features": features})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return spread(select_texts(documents)).mapInArrow(
        extract_features, f"doc_id {id_type}, features array<double>"
    )


@dataclass(frozen=True)
class Ranking:
    """A linear ranking model with feature ``weights`` and an ``offset`` that centres the training strengths."""

    weights: np.ndarray
    offset: float

    @classmethod
    def from_pairs(cls, preferred: np.ndarray, rejected: np.ndarray) -> "Ranking":
        """Fit on row-aligned ``preferred`` and ``rejected`` feature matrices. With no pairs, all documents tie."""
        if not len(preferred):
            return cls(np.zeros(len(FEATURES)), 0.0)
        all_features = np.vstack([preferred, rejected])
        scales = np.maximum(all_features.std(axis=0), 0.05)
        weights = (
            fit_logistic((preferred - rejected) / scales, np.ones(len(preferred)))
            / scales
        )
        return cls(weights, float(-all_features.mean(axis=0) @ weights))

    @classmethod
    def from_preferences(
        cls, features: DataFrame, preferences: DataFrame, max_pairs: int = 100_000
    ) -> "Ranking":
        """Fit on up to ``max_pairs`` distinct ``(preferred_id, other_id)`` pairs, using materialised ``features``."""
        distinct_pairs = (
            preferences.select("preferred_id", "other_id").dropna().distinct()
        )
        sample = (
            distinct_pairs.selectExpr("*", "xxhash64(*) AS pair")
            .orderBy("pair")
            .limit(max_pairs)
        )
        pair_docs = checkpoint(
            sample.selectExpr(
                "pair", "stack(2, preferred_id, true, other_id, false) AS (doc_id, won)"
            )
        )
        features_by_pair = join_lookup(
            features, pair_docs, ["doc_id"], size=2 * max_pairs
        ).groupBy("pair")
        pairs = features_by_pair.agg(
            F.expr("max(features) FILTER (WHERE won) AS preferred"),
            F.expr("max(features) FILTER (WHERE NOT won) AS other"),
        )
        table = pairs.dropna().toArrow().sort_by("pair")
        return cls.from_pairs(
            _to_feature_matrix(table["preferred"]), _to_feature_matrix(table["other"])
        )

    def strengths(self, features: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``strength`` (null if the text has no words)."""
        terms = " + ".join(
            f"{weight!r}D * features[{index}]"
            for index, weight in enumerate(self.weights.tolist())
        )
        clipped = (
            f"greatest({-_STRONGEST}, least({_STRONGEST}, {self.offset!r}D + {terms}))"
        )
        return features.selectExpr(
            "doc_id", f"IF(features IS NULL, NULL, {clipped}) AS strength"
        )


@dataclass(frozen=True)
class Quantiles:
    """Ascending strength ``thresholds`` for a corpus, with the fraction of documents below each in ``shares``."""

    thresholds: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, strengths: DataFrame) -> "Quantiles":
        """Build quantiles from a histogram of all non-null strengths. Thresholds never split a bin of width 0.001."""
        histogram = (
            strengths.dropna(subset="strength")
            .groupBy(F.expr(f"floor(strength * {_STEPS_PER_UNIT})"))
            .count()
        )
        bins, counts = np.array(sorted(histogram.collect()), float).reshape(-1, 2).T
        midpoints = (bins[:-1] + 1 + bins[1:]) / (2 * _STEPS_PER_UNIT)
        cdf = np.cumsum(counts)[:-1] / counts.sum()
        return cls(
            np.concatenate([bins[:1] / _STEPS_PER_UNIT - 1, midpoints]),
            np.concatenate([bins[:1] * 0, cdf]),
        )

    def threshold(self, fraction: float) -> float:
        """Return the highest threshold with at most ``fraction`` of the documents below it."""
        return float(
            self.thresholds[self.shares <= fraction].max(initial=-_STRONGEST - 1)
        )

    def best_share(self, positives: np.ndarray, negatives: np.ndarray) -> float:
        """Return the quantile that best separates positive and negative strengths, taking the most central on ties."""
        if not len(self.shares):
            return 0.0
        errors = np.searchsorted(np.sort(positives), self.thresholds) - np.searchsorted(
            np.sort(negatives), self.thresholds
        )
        best_indices = np.flatnonzero(errors == errors.min())
        midpoint = self.thresholds[best_indices[[0, -1]]].mean()
        return float(
            self.shares[
                best_indices[np.abs(self.thresholds[best_indices] - midpoint).argmin()]
            ]
        )


def score_quality(
    strengths: DataFrame, threshold: float, pass_score: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, a 0-1 ``score`` equal to ``pass_score`` at the threshold, and ``predicted`` (1 at or above it)."""
    shift = math.log(pass_score / (1 - pass_score)) - threshold
    score_sql = f"coalesce(1 / (1 + exp(-(strength + {shift!r}D))), 0) AS score"
    return strengths.selectExpr(
        "doc_id", score_sql, f"int(score >= {pass_score!r}D) AS predicted"
    )


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    pass_score: float = 0.5,
    max_examples: int = 20_000,
) -> DataFrame:
    """Train a ranking model that prefers documents with ``label`` 1 to those with 0, then score each row.

    At most ``max_examples`` labelled documents are paired at random. The threshold is the ``reject_share`` quantile
    of all strengths, and defaults to the quantile that best separates the examples.

    Each text is read once and in full, regardless of length. Null and blank texts score 0, and identical texts get
    the same score. If either label has no examples, all non-blank texts pass. Ids may be null or duplicated, and
    empty input produces an empty result.
    """
    features = scratch_table(text_features(documents))
    sample = sample_balanced(
        features.dropna(), "features", labels.filter("label IN (0, 1)"), max_examples
    ).toArrow()
    positives, negatives = (
        _to_feature_matrix(sample["features"].filter(pc.equal(sample["label"], label)))
        for label in (1, 0)
    )
    positives, negatives = (
        positives[np.lexsort(positives.T)],
        negatives[np.lexsort(negatives.T)],
    )
    rng = np.random.default_rng(0)
    num_pairs = (
        _PAIRS_PER_EXAMPLE * len(sample) if len(positives) and len(negatives) else 0
    )
    ranking = Ranking.from_pairs(
        *(
            matrix[rng.permutation(num_pairs) % max(len(matrix), 1)]
            for matrix in (positives, negatives)
        )
    )
    strengths = ranking.strengths(features)
    quantiles = Quantiles.of(strengths)
    if reject_share is None:
        reject_share = quantiles.best_share(
            *(
                matrix @ ranking.weights + ranking.offset
                for matrix in (positives, negatives)
            )
        )
    return score_quality(strengths, quantiles.threshold(reject_share), pass_score)


def _compute_features(texts: pa.Array) -> Iterator[list[float] | None]:
    words = Words.of(pc.utf8_split_whitespace(texts))
    kind_masks = [
        pc.match_substring_regex(words.distinct, pattern)
        for pattern in WORD_KINDS.values()
    ]
    vocab_features = np.column_stack([*kind_masks, pc.utf8_length(words.distinct)])
    vocab_hashes = mix64(np.arange(1, len(words.distinct) + 1, dtype=np.uint64))
    compress = zstandard.ZstdCompressor(level=1).compress
    for text, word_features, hashes in zip(
        texts.cast(pa.binary()),
        words.by_text(vocab_features),
        words.by_text(vocab_hashes),
        strict=True,
    ):
        if not len(word_features):
            yield None
            continue
        text_bytes = text.as_py()
        lines = [line for line in text_bytes.splitlines() if line]
        *kind_fractions, mean_word_length = word_features.mean(axis=0).tolist()
        yield [
            *kind_fractions,
            np.count_nonzero(hashes[1:] == hashes[:-1]) / len(hashes),
            1 - len(shingle_set(hashes, 3)) / max(len(hashes) - 2, 1),
            1 - len(set(lines)) / len(lines),
            math.log(min(mean_word_length, 20)),
            max(
                0.0,
                1 - len(compress(text_bytes)) / len(text_bytes) / _PROSE_COMPRESSION,
            ),
        ]


def _to_feature_matrix(features: pa.ChunkedArray) -> np.ndarray:
    return features.combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
