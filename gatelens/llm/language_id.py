"""Language identification using a string kernel and kernel ridge regression.

The blended-spectrum presence kernel counts the distinct character n-grams, up to a maximum length, that two texts
share, normalised so that self-similarity is 1. Texts are compared only with a small set of *landmarks* (the Nystroem
method), and a one-vs-rest ridge regression is fitted per language. The kernel is an inner product of presence
vectors, so landmarks and coefficients combine into one weight matrix, and scoring a batch is one matrix product.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.llm.documents import select_texts
from gatelens.llm.examples import sample_balanced
from gatelens.runtime import (
    broadcast_model,
    checkpoint,
    spread,
    repartition_for_compute,
)

UNDETERMINED = "und"

_LETTER = r"r'\p{L}'"
_TEXTS_AT_ONCE, _CHARS_AT_ONCE = 32, 1 << 18


@dataclass(frozen=True)
class NgramHasher:
    """Hashes lowercased n-grams of 1 to ``longest`` characters into ``2 ** bits`` features."""

    longest: int = 4
    bits: int = 16

    def presence(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield a boolean n-gram presence matrix for each mini-batch of texts."""
        for start in range(0, len(texts), _TEXTS_AT_ONCE):
            batch = texts.slice(start, _TEXTS_AT_ONCE)
            presence = np.zeros((len(batch), 1 << self.bits), bool)
            for row, text in zip(presence, batch, strict=True):
                padded = f" {text.as_py().lower()} "
                for offset in range(0, len(padded), _CHARS_AT_ONCE):
                    self._mark(
                        row, padded[offset : offset + _CHARS_AT_ONCE + self.longest - 1]
                    )
            yield presence

    def products(self, texts: pa.Array, matrix: np.ndarray) -> np.ndarray:
        """Multiply the texts' L2-normalised presence vectors by a matrix with one row per hashed feature."""
        results = [
            presence.astype(np.float32) @ matrix / _row_norms(presence)
            for presence in self.presence(texts)
        ]
        return np.vstack([np.empty((0, matrix.shape[1]), np.float32), *results])

    def _mark(self, row: np.ndarray, text: str) -> None:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        hashes = np.ones(len(code_points) + 1, np.uint64)
        for offset in range(min(self.longest, len(code_points))):
            hashes = (hashes[:-1] + code_points[offset:]) * np.uint64(
                0x9E3779B97F4A7C15
            )
            row[(hashes >> np.uint64(64 - self.bits)).view(np.int64)] = True


@dataclass(frozen=True)
class LanguageModel:
    """Linear language classifier. ``weights`` has one row per ``spectrum`` feature and one column per language."""

    spectrum: NgramHasher
    languages: list[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        max_examples: int = 8_000,
        landmarks: int = 256,
        ridge: float = 0.1,
        hasher: NgramHasher | None = None,
    ) -> "LanguageModel":
        """Train on the full texts of up to ``max_examples`` documents that have a ``lang`` and at least one letter.

        Examples and landmarks are roughly balanced across languages. Use several times as many landmarks as languages.
        """
        hasher = hasher or NgramHasher()
        labels = documents.selectExpr("doc_id", "lang AS label")
        sample = sample_balanced(
            select_texts(documents), "text", labels, max_examples
        ).where(f"text RLIKE {_LETTER}")
        examples = checkpoint(
            repartition_for_compute(
                sample.withColumn("example", F.expr("xxhash64(text, label)")), "example"
            )
        )
        packed_landmarks = _select_landmarks(examples, hasher, landmarks)
        if not len(packed_landmarks):
            return cls(
                hasher, [UNDETERMINED], np.zeros((1 << hasher.bits, 1), np.float32)
            )
        landmarks_bc = broadcast_model(documents.sparkSession, packed_landmarks)

        def compute_kernel_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            basis = _unpack_and_normalise(landmarks_bc.value).T
            for batch in batches:
                kernel = pa.array(
                    list(hasher.products(batch["text"], basis)), pa.list_(pa.float32())
                )
                yield pa.record_batch(
                    {
                        "example": batch["example"],
                        "label": batch["label"],
                        "kernel": kernel,
                    }
                )

        table = examples.mapInArrow(
            compute_kernel_rows, "example bigint, label string, kernel array<float>"
        ).toArrow()
        table = table.sort_by("example")
        kernel = (
            table["kernel"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
            .astype(np.float64)
        )
        languages, label_indices = np.unique(
            table["label"].to_numpy(), return_inverse=True
        )
        basis = _unpack_and_normalise(packed_landmarks)
        landmark_kernel = (basis @ basis.T).astype(np.float64)
        coefficients = fit_nystroem_ridge(
            kernel, landmark_kernel, np.eye(len(languages))[label_indices], ridge
        )
        return cls(
            hasher, languages.tolist(), basis.T @ coefficients.astype(np.float32)
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` (its regression output clipped to [0, 1]) for each row.

        Texts are never truncated. Null texts and texts without letters get ``und`` with score 0, as do all texts if
        there were no training examples. Ties are broken by language name in ascending order. Ids may be null or
        duplicated, and empty input gives an empty result.
        """
        model_bc = broadcast_model(documents.sparkSession, self)

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model = model_bc.value
            for batch in batches:
                scores = model.spectrum.products(batch["text"], model.weights)
                has_letters = batch["lettered"].to_numpy(zero_copy_only=False)
                label_indices = np.where(
                    has_letters, scores.argmax(axis=1), len(model.languages)
                )
                columns = {
                    "doc_id": batch["doc_id"],
                    "lang_pred": pa.array([*model.languages, UNDETERMINED]).take(
                        label_indices
                    ),
                    "score": scores.max(axis=1).astype(np.float64).clip(0, 1).round(4)
                    * has_letters,
                }
                yield pa.record_batch(columns)

        texts = spread(select_texts(documents)).withColumn(
            "lettered", F.expr(f"text RLIKE {_LETTER}")
        )
        id_type = documents.schema["doc_id"].dataType.simpleString()
        return texts.mapInArrow(
            predict_batches, f"doc_id {id_type}, lang_pred string, score double"
        )


def fit_nystroem_ridge(
    kernel: np.ndarray, landmark_kernel: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit the landmarks' ridge coefficients from the example-by-landmark ``kernel``. Tolerates duplicate landmarks."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    is_significant = eigenvalues > 1e-5 * eigenvalues.max()
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    features = kernel @ whitening
    return whitening @ np.linalg.solve(
        features.T @ features + ridge * np.eye(features.shape[1]), features.T @ targets
    )


def _select_landmarks(
    examples: DataFrame, hasher: NgramHasher, num_landmarks: int
) -> np.ndarray:
    """Select examples round-robin across languages and return their bit-packed presence vectors."""

    def pack_presence_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for presence in (
            presence for batch in batches for presence in hasher.presence(batch["text"])
        ):
            yield pa.record_batch(
                {"bits": [row.tobytes() for row in np.packbits(presence, axis=1)]}
            )

    example_labels = (
        examples.select("example", "label")
        .distinct()
        .toArrow()
        .to_pandas()
        .sort_values("example")
    )
    interleaved = example_labels.assign(
        turn=example_labels.groupby("label").cumcount()
    ).sort_values(["turn", "example"])
    selected = examples.where(
        F.col("example").isin(interleaved["example"].head(num_landmarks).tolist())
    ).dropDuplicates(["example"])
    packed_rows = sorted(
        bytes(row.bits)
        for row in selected.mapInArrow(pack_presence_vectors, "bits binary").collect()
    )
    return np.frombuffer(b"".join(packed_rows), np.uint8).reshape(
        -1, (1 << hasher.bits) // 8
    )


def _unpack_and_normalise(packed: np.ndarray) -> np.ndarray:
    presence = np.unpackbits(packed, axis=1).view(bool)
    return presence / _row_norms(presence)


def _row_norms(presence: np.ndarray) -> np.ndarray:
    return np.sqrt(np.array([[np.count_nonzero(row)] for row in presence], np.float32))
