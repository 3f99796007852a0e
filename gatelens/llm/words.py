"""Dictionary-encoded words for batches of texts, avoiding per-word Python overhead in tasks."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


@dataclass(frozen=True)
class Words:
    """Tokenised texts, where text ``i`` consists of the ``distinct`` words at ``indices[offsets[i]:offsets[i + 1]]``."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, token_lists: pa.ListArray) -> "Words":
        """Dictionary-encode tokenised texts, dropping empty tokens."""
        words = token_lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(non_empty).dictionary_encode()
        offsets = np.concatenate([[0], np.cumsum(non_empty)])[
            token_lists.offsets.to_numpy()
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Map ``values``, one per distinct word, to one array per text in word order."""
        return (
            np.split(values[self.indices], self.offsets[1:-1])
            if len(self.offsets) > 1
            else []
        )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        (xxhash.xxh3_64_intdigest(value, seed) for value in encoded),
        np.uint64,
        len(encoded),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, which permutes 64-bit values so that each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def shingle_set(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all ``width``-word shingles. Shorter inputs form a single shingle."""
    width = min(width, len(word_hashes))
    shingles = word_hashes[: len(word_hashes) - width + 1]
    for offset in range(1, width):
        shingles = mix64(shingles) + word_hashes[offset : offset + len(shingles)]
    return sorted_distinct(shingles)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values like ``np.unique``, but several times faster on short arrays."""
    values = np.sort(values, axis=None)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
