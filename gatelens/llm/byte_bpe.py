"""Byte-level BPE encoding and decoding, using overlapping chunks to encode long texts.

A split pattern pre-tokenises a text into *pieces*, which are encoded independently. Long texts are split into
overlapping chunks so that piece boundaries can be found in parallel across the cluster. A chunk may start mid-piece,
so its first boundaries may be wrong, but once it shares a boundary with the previous chunk, all later ones are correct.
Chunks are stitched at that boundary and the pieces are then encoded. A text that fits in one chunk is never shuffled.
"""

import base64
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from io import BytesIO
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.llm.documents import portions, select_texts
from gatelens.llm.spans import bind
from gatelens.runtime import broadcast_model, limit_python_batch_size, spread

# Pre-tokenisation pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Boundaries within this many characters of a chunk's end may depend on text beyond the chunk.
_LOOKAHEAD = 4
_CACHED_PIECES, _CACHED_CHARS = 1 << 17, 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: merge ranks by token and a pre-tokenisation pattern.

    The pattern must match at every position, must not use lookbehind, and must need at most four characters of
    lookahead to determine a piece.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a rank file with one base64 token and its rank per line. The file is only needed on the driver."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines},
            _with_tiktoken_classes(pattern),
        )

    @cached_property
    def splitter(self) -> "regex.Pattern":
        """The compiled split pattern."""
        return regex.compile(self.pattern, regex.VERSION1)

    def encode(self, texts: Iterable[Iterable[str]]) -> pa.ListArray:
        """Encode pre-tokenised texts, each an iterable of pieces, as lists of token ids."""
        buffer, offsets = BytesIO(), [0]
        for pieces in texts:
            buffer.writelines(map(self._piece_ids, pieces))
            offsets.append(buffer.tell() // 4)
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(buffer.getvalue(), np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to the tokens' concatenated raw bytes."""
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        tokens = self._tokens.take(
            ids.values.slice(ids.offsets[0].as_py(), offsets[-1].as_py())
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def stitch(self, text: str, chunk_boundaries: Iterable[Sequence[int]]) -> list[int]:
        """Merge per-chunk candidate boundaries into the piece boundaries of the full text.

        If a chunk does not share the last confirmed boundary, for example after a piece longer than the overlap,
        pieces are matched sequentially until the boundaries align.
        """
        boundaries = [0]
        for candidates in (*chunk_boundaries, [len(text)]):
            for index, boundary in enumerate(candidates):
                while boundaries[-1] < boundary:
                    boundaries.append(self.splitter.match(text, boundaries[-1]).end())
                if boundaries[-1] == boundary:
                    boundaries.extend(candidates[index + 1 :])
                    break
        return boundaries

    @cached_property
    def _piece_ids(self) -> Callable[[str], bytes]:
        encoder = tiktoken.Encoding(
            "pieces", pat_str=r"(?s).+", mergeable_ranks=self.ranks, special_tokens={}
        )
        return _PieceCache(encoder).__getitem__

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        return pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())

    def __reduce__(self) -> tuple:
        return type(self), (self.ranks, self.pattern)


def encode(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap: int = 128,
    decoded: bool = False,
) -> DataFrame:
    """Return one row per input row with ``doc_id`` and the token ``ids`` of its full text, without special tokens.

    Token ids do not depend on ``chunk_chars`` or ``overlap``. Null or empty texts produce no tokens, document ids may
    be null or duplicated, and empty input produces empty output. ``decoded`` adds the same column as ``decode``
    without a second Python worker per task. The session's batch size is capped by ``limit_python_batch_size``.
    """
    if not 0 <= overlap <= chunk_chars or chunk_chars < 1:
        raise ValueError(
            "chunks need a character, and cannot overlap by more than their length"
        )
    limit_python_batch_size(documents_df.sparkSession)
    vocab_bc = broadcast_model(documents_df.sparkSession, vocabulary)
    texts_df = select_texts(documents_df)
    schema = (
        f"doc_id {texts_df.schema['doc_id'].dataType.simpleString()}, ids array<int>"
    )
    schema += ", decoded binary" if decoded else ""

    def encode_batch(
        batch: pa.RecordBatch, pieces: Iterable[Iterable[str]]
    ) -> pa.RecordBatch:
        columns = {"doc_id": batch["doc_id"], "ids": vocab_bc.value.encode(pieces)}
        return pa.record_batch(
            columns | {"decoded": vocab_bc.value.decode(columns["ids"])}
            if decoded
            else columns
        )

    def encode_short_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            yield encode_batch(
                batch, map(vocab_bc.value.splitter.findall, batch["text"].to_pylist())
            )

    @F.arrow_udf("array<int>")
    def get_piece_lengths(chunks: pa.Array) -> pa.Array:
        split = vocab_bc.value.splitter.findall
        return pa.array(
            [np.fromiter(map(len, split(text.as_py())), np.int32) for text in chunks],
            pa.list_(pa.int32()),
        )

    def iter_stitched_pieces(
        text: str, lengths_by_chunk: list[list[int]]
    ) -> Iterator[str]:
        chunk_boundaries = (
            list(accumulate(lengths, initial=index * chunk_chars))
            for index, lengths in enumerate(lengths_by_chunk)
        )
        trimmed_boundaries = (
            [pos for pos in candidates if pos <= candidates[-1] - _LOOKAHEAD]
            for candidates in chunk_boundaries
        )
        return (
            text[start:end]
            for start, end in pairwise(vocab_bc.value.stitch(text, trimmed_boundaries))
        )

    def encode_long_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            lengths = (
                [chunk.values.to_numpy().tolist() for chunk in doc_chunks]
                for doc_chunks in batch["lengths"]
            )
            pieces = map(iter_stitched_pieces, batch["text"].to_pylist(), lengths)
            yield encode_batch(batch, pieces).append_column("repeats", batch["repeats"])

    is_long = F.octet_length("text") > chunk_chars
    chunks_df = _split_overlapping_chunks(
        texts_df.filter(is_long), chunk_chars, overlap
    )
    reassembled_df = _reassemble_chunks(
        chunks_df.withColumn("lengths", get_piece_lengths("chunk")), chunk_chars
    )
    long_encoded_df = reassembled_df.mapInArrow(
        encode_long_texts, f"{schema}, repeats bigint"
    )
    exploded_df = long_encoded_df.withColumn(
        "repeats", F.expr("explode(sequence(1, repeats))")
    ).drop("repeats")
    return (
        spread(texts_df.filter(~is_long))
        .mapInArrow(encode_short_texts, schema)
        .union(exploded_df)
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``ids`` column to bytes, adding or replacing the ``decoded`` column.

    The result is binary because a token sequence may end in the middle of a character. An array that is null or
    contains a null decodes to null, and an out-of-range token id raises an error.
    """
    vocab_bc = broadcast_model(encoded_df.sparkSession, vocabulary)

    @F.arrow_udf("binary")
    def concatenate_tokens(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                vocab_bc.value.decode(ids.slice(start, 256))
                for start in range(0, len(ids), 256)
            ]
        )

    return encoded_df.withColumn("decoded", concatenate_tokens("ids"))


class _PieceCache(dict[str, bytes]):
    """Cache of packed token ids by piece, cleared when the entry count or total piece length exceeds its limit."""

    def __init__(self, encoder: tiktoken.Encoding) -> None:
        self.merger, self.chars = encoder, 0

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = array("i", self.merger.encode_ordinary(piece)).tobytes()
        self.chars += len(piece)
        if len(self) > _CACHED_PIECES or self.chars > _CACHED_CHARS:
            self.clear()
            self.chars = 0
        return ids


def _with_tiktoken_classes(pattern: str) -> str:
    """Restrict the pattern's Unicode property classes to match tiktoken, whose Unicode tables may be older."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))
    byte_ranks = {bytes([value]): value for value in range(256)}

    def restrict_class(char_class: str) -> str:
        probe = tiktoken.Encoding(
            "probe",
            pat_str=f"{char_class}{{1,8}}",
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        supported = set(bytes(probe.encode_ordinary(characters)).decode())
        unsupported = np.array(
            [
                ord(character)
                for character in regex.findall(char_class, characters)
                if character not in supported
            ]
        )
        if not len(unsupported):
            return char_class
        runs = np.split(unsupported, np.flatnonzero(np.diff(unsupported) > 1) + 1)
        excluded_ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
        # Check the enclosing range first so that most characters skip the scan of individual ranges.
        return f"[{char_class}--[[{chr(unsupported[0])}-{chr(unsupported[-1])}]&&[{excluded_ranges}]]]"

    for char_class in set(regex.findall(r"\\p\{\w+\}", pattern)):
        pattern = pattern.replace(char_class, restrict_class(char_class))
    return pattern


def _split_overlapping_chunks(
    texts_df: DataFrame, chunk_chars: int, overlap: int
) -> DataFrame:
    """Split texts into numbered chunks and shuffle them, deduplicating and counting the chunks of duplicate rows."""
    chunks_expr = bind(
        f"transform(parts, (part, i) -> concat(part, left(coalesce(get(parts, i + 1), ''), {overlap})))",
        parts=f"regexp_extract_all(text, '(?s).{{1,{chunk_chars}}}+', 0)",
    )
    hashed_df = texts_df.withColumn("digest", F.expr("unhex(sha2(text, 256))"))
    chunks_df = hashed_df.selectExpr(
        "doc_id", "digest", f"posexplode({chunks_expr}) AS (number, chunk)"
    )
    return chunks_df.groupBy(*chunks_df.columns).agg(F.expr("count(*) AS repeats"))


def _reassemble_chunks(chunks_df: DataFrame, chunk_chars: int) -> DataFrame:
    """Reassemble each long ``text`` and collect its piece ``lengths`` in chunk order."""
    parts_expr = f"sort_array(collect_list(struct(number, left(chunk, {chunk_chars}) AS own, lengths))) AS parts"
    grouped_df = chunks_df.groupBy("doc_id", "digest", "repeats").agg(
        F.expr(parts_expr)
    )
    return grouped_df.selectExpr(
        "doc_id",
        "repeats",
        "concat_ws('', parts.own) AS text",
        "parts.lengths AS lengths",
    )
