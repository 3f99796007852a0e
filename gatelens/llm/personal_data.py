"""Detect personal data (PII) with weak supervision, using only SQL functions to process the corpus.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. The spans are unlabelled,
so expectation-maximisation estimates each labeler's reliability from their agreement (Dawid and Skene, 1979). The
resulting probabilities train a logistic span classifier, which also uses features (traits) that the labelers ignore.

Both models need only the frequency of each combination of finder, votes and traits, which Spark aggregates over
all documents. There are at most 1,944 combinations per finder, regardless of corpus size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from gatelens.llm.documents import select_texts
from gatelens.llm.logistic import fit_logistic, sigmoid
from gatelens.llm.personal_data_rules import FINDERS, LABELERS, TRAITS, Finder
from gatelens.llm.spans import bind, quoted, index_in, sorted_by
from gatelens.runtime import checkpoint

# Prior pseudo-counts: each labeler is correct in 16 of 20 votes, and half of 20 candidates are PII.
_PRIOR_VOTES, _PRIOR_RELIABILITY = 20, 0.8
# Keep labelers better than chance but imperfect, and bound each finder's PII rate so that votes still matter.
_RELIABILITY_RANGE = (0.55, 0.99)
_SHARE_RANGE = (0.2, 0.8)


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic span classifier, with the estimated labeler ``reliabilities`` used to train it."""

    reliabilities: dict[str, float]
    finder_weights: list[float]
    evidence_weights: list[float]

    @classmethod
    def fit(
        cls, candidates: DataFrame, finders: Sequence[Finder] = FINDERS
    ) -> "SpanClassifier":
        """Fit on the output of ``propose_spans``. With no candidates, labeler reliabilities stay at the prior."""
        count_rows = (
            candidates.selectExpr("inline(candidates)")
            .groupBy("finder", "votes", "traits")
            .count()
            .collect()
        )
        table = np.array(
            sorted(
                [row.finder, row["count"], *row.votes, *row.traits]
                for row in count_rows
            ),
            np.int64,
        )
        table = table.reshape(-1, 2 + len(LABELERS) + len(TRAITS))
        finder_one_hot = np.eye(len(finders))[table[:, 0]]
        counts = table[:, 1].astype(float)
        evidence = table[:, 2:]
        reliabilities, probs = fit_label_model(
            evidence[:, : len(LABELERS)], finder_one_hot, counts
        )
        weights = fit_logistic(
            np.hstack([finder_one_hot, evidence]), probs, counts, ridge=0.1
        ).tolist()
        reliability_by_labeler = dict(
            zip(LABELERS, reliabilities.tolist(), strict=True)
        )
        return cls(
            reliability_by_labeler, weights[: len(finders)], weights[len(finders) :]
        )

    def probability(self, candidate: str) -> str:
        """Build a SQL expression for the probability that a candidate is PII."""
        evidence = [f"votes[{i}]" for i in range(len(LABELERS))] + [
            f"traits[{i}]" for i in range(len(TRAITS))
        ]
        terms = [
            f"{weight!r}D * {candidate}.{x}"
            for weight, x in zip(self.evidence_weights, evidence, strict=True)
        ]
        intercepts = ", ".join(f"{weight!r}D" for weight in self.finder_weights)
        return f"1 / (1 + exp(-(array({intercepts})[{candidate}.finder] + {' + '.join(terms)})))"


def fit_label_model(
    votes: np.ndarray, finder_one_hot: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy when it does not abstain, and each combination's probability of being PII.

    Each row is a combination of ``votes`` and a one-hot encoded finder, with its frequency in ``counts``.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    priors = np.full(finder_one_hot.shape[1], 0.5)
    while True:
        probs = sigmoid(
            finder_one_hot @ _log_odds(priors) + votes @ _log_odds(reliabilities)
        )
        prev_params = np.concatenate([reliabilities, priors])
        correct_votes = (counts * probs) @ (votes > 0) + (counts * (1 - probs)) @ (
            votes < 0
        )
        reliabilities = (correct_votes + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        priors = ((counts * probs) @ finder_one_hot + _PRIOR_VOTES / 2) / (
            counts @ finder_one_hot + _PRIOR_VOTES
        )
        reliabilities = reliabilities.clip(*_RELIABILITY_RANGE)
        priors = priors.clip(*_SHARE_RANGE)
        if np.abs(np.concatenate([reliabilities, priors]) - prev_params).max() < 1e-9:
            return reliabilities, probs


def propose_spans(
    documents: DataFrame, finders: Sequence[Finder] = FINDERS
) -> DataFrame:
    """Return each row's ``doc_id`` and ``candidates``, including the labeler votes but not the matched text."""
    candidates_sql = ", ".join(
        finder.candidates("text", index) for index, finder in enumerate(finders)
    )
    return select_texts(documents).selectExpr(
        "doc_id", f"concat({candidates_sql}) AS candidates"
    )


def find_personal_data(
    documents: DataFrame, finders: Sequence[Finder] = FINDERS, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` of ``(kind, start, end, base, probability)`` for each input row.

    Offsets are in code points, with an exclusive end. Spans are sorted by kind in finder order, then by start, and
    spans from different finders may overlap. ``base`` spans are always reported. Other candidates must reach
    ``threshold`` and have a positive vote, which must come from the cue labeler if the candidate fails its check.

    Each text is read once and in full, regardless of length. Null and empty texts have no spans, ids may be null or
    duplicated, and empty input produces an empty result.
    """
    candidates = checkpoint(propose_spans(documents, finders))
    classifier = SpanClassifier.fit(candidates, finders)
    kinds = [finder.kind for finder in finders]
    check_vote, cue_vote = (
        f"c.votes[{LABELERS.index(name)}]" for name in ("check", "cue")
    )
    span_sql = bind(
        f"""IF(base OR probability >= {threshold} AND IF({check_vote} < 0, {cue_vote}, array_max(c.votes)) > 0, named_struct(
            'kind', array({", ".join(map(quoted, kinds))})[c.finder], 'start', c.start, 'end', c.end,
            'base', base, 'probability', probability), NULL)""",
        base=f"array({', '.join(str(finder.base) for finder in finders)})[c.finder] AND {check_vote} > 0",
        probability=classifier.probability("c"),
    )
    accepted_sql = (
        f"filter(transform(candidates, c -> {span_sql}), span -> span IS NOT NULL)"
    )
    return candidates.selectExpr(
        "doc_id",
        f"{sorted_by(accepted_sql, index_in(kinds, 'item.kind'), 'item.start')} AS spans",
    )


def _log_odds(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))
