"""Near-duplicate detection for embeddings using spherical-cap locality-sensitive filters.

A filter is a unit vector, and a vector passes it if their inner product exceeds a bound. Similar vectors are likely
to share a filter, and unrelated ones almost never do. Filters far outnumber vectors, so they are structured as a random
product code: each filter concatenates one codeword from each of three small codebooks, so a vector's filters can be
listed without an exhaustive search (Becker, Ducas, Gama and Laarhoven, "New Directions in Nearest Neighbor
Searching", 2016). Vectors are joined on their filters, and every candidate pair is verified in double precision.

An oversized bucket usually consists of near-duplicates of one vector. Vectors within half the maximum angle of the
bucket's centroid form its *core*. All pairs in a core match by the triangle inequality, so a core takes linear time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.llm.linkage import (
    clique_links,
    compare_in_tiles,
    with_components,
    with_leaders,
)
from gatelens.llm.spans import bind
from gatelens.operators.lookups import join_salted
from gatelens.runtime import broadcast_model, scratch_table, repartition_for_compute

_BOOKS, _BOOK_DIMENSIONS = 3, 16
_DIMENSIONS = _BOOKS * _BOOK_DIMENSIONS
# In each repetition a vector passes three filters on average, and about one filter in 256 is non-empty.
_FILTERS_PER_VECTOR, _SPARSENESS = 3, 256
_TRIAL_PAIRS = 2000
_SCORES_AT_ONCE = 1 << 18
# Safety margin on the core's cosine cutoff, so that rounding errors cannot link a pair below the threshold.
_CORE_MARGIN = 1e-9


@dataclass(frozen=True)
class CapFilters:
    """A product code and the minimum inner product to pass a filter. Each repetition applies a random rotation."""

    codebooks: np.ndarray
    bound: float
    repetitions: int
    seed: int

    @classmethod
    def design(
        cls, vectors: int, threshold: float, miss_rate: float, seed: int
    ) -> "CapFilters":
        """Build a code sized for the vector count, with enough repetitions to meet ``miss_rate`` at the threshold.

        Random rotation makes any pair of vectors equivalent to a random pair at the same angle, so calibrating on
        simulated pairs is valid for any data distribution.
        """
        rng = np.random.default_rng(seed)
        num_codewords = max(
            16, math.ceil((vectors * _FILTERS_PER_VECTOR * _SPARSENESS) ** (1 / _BOOKS))
        )
        codebooks = _l2_normalise(
            rng.standard_normal((_BOOKS, num_codewords, _BOOK_DIMENSIONS), np.float32)
        ) / math.sqrt(_BOOKS)
        anchors, tangents = _l2_normalise(
            rng.standard_normal((2, _TRIAL_PAIRS, _DIMENSIONS), np.float32)
        )
        tangents = _l2_normalise(
            tangents - anchors * (anchors * tangents).sum(axis=1, keepdims=True)
        )
        neighbours = threshold * anchors + math.sqrt(1 - threshold**2) * tangents
        scores = np.zeros((_TRIAL_PAIRS, 1))
        for codebook, subvectors in zip(
            codebooks, np.hsplit(anchors, _BOOKS), strict=True
        ):
            top_scores = np.partition(subvectors @ codebook.T, -8)[:, -8:]
            scores = (scores[:, :, None] + top_scores[:, None, :]).reshape(
                _TRIAL_PAIRS, -1
            )
        cap_filters = cls(
            codebooks,
            float(np.sort(scores, axis=None)[-_TRIAL_PAIRS * _FILTERS_PER_VECTOR]),
            1,
            seed,
        )
        anchor_hits, neighbour_hits = (
            set(zip(*cap_filters.decode(points), strict=True))
            for points in (anchors, neighbours)
        )
        recall = max(1, len({pair for pair, _ in anchor_hits & neighbour_hits})) / (
            _TRIAL_PAIRS + 1
        )
        return replace(
            cap_filters,
            repetitions=math.ceil(math.log(miss_rate) / math.log1p(-recall)),
        )

    def decode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and filter ids for every filter that the unit ``points`` pass.

        Codewords are selected one codebook at a time. A branch is pruned unless the best codewords of the remaining
        codebooks can reach the bound, so every remaining branch yields a filter.
        """
        scores = [
            subvectors @ codebook.T
            for codebook, subvectors in zip(
                self.codebooks, np.hsplit(points, _BOOKS), strict=True
            )
        ]
        max_scores = [score.max(axis=1) for score in scores]
        slack = sum(max_scores) - self.bound
        rows = np.flatnonzero(slack >= 0)
        slack = slack[rows]
        filter_ids = np.zeros(len(rows), np.int64)
        for score, max_score in zip(scores, max_scores, strict=True):
            branches, codewords = np.nonzero(
                score[rows] >= (max_score[rows] - slack)[:, None]
            )
            rows = rows[branches]
            filter_ids = filter_ids[branches] * score.shape[1] + codewords
            slack = slack[branches] - (max_score[rows] - score[rows, codewords])
        return rows, filter_ids

    def turns(self, dimensions: int) -> list[np.ndarray]:
        """Return one random orthogonal projection per repetition, from ``dimensions`` to the code's dimensions."""
        rng = np.random.default_rng([self.seed, dimensions])
        projections = []
        for _ in range(self.repetitions):
            u, _, vt = np.linalg.svd(
                rng.standard_normal((dimensions, _DIMENSIONS)), full_matrices=False
            )
            projections.append((u @ vt).astype(np.float32))
        return projections

    def passes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches with one row per ``member``, ``repetition`` and ``filter`` that its ``vector`` passes."""
        get_projections = lru_cache(8)(self.turns)
        chunk_size = max(1, _SCORES_AT_ONCE // self.codebooks.shape[1])
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            lengths = pc.list_value_length(chunk["vector"]).to_numpy()
            for length in set(lengths.tolist()):
                group = chunk.filter(lengths == length)
                points = _safe_normalise(group["vector"]).astype(np.float32)
                rows, filter_ids = zip(
                    *(
                        self.decode(_l2_normalise(points @ proj))
                        for proj in get_projections(length)
                    ),
                    strict=True,
                )
                repetitions = np.repeat(
                    np.arange(self.repetitions), [len(indices) for indices in rows]
                )
                columns = {
                    "member": group["member"].take(np.concatenate(rows)),
                    "dimensions": np.full(len(repetitions), length),
                    "repetition": repetitions,
                    "filter": np.concatenate(filter_ids),
                }
                yield pa.record_batch(columns)


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links vectors with a cosine similarity of at least ``threshold``, with no false positives.

    The false negative rate is about ``miss_rate`` at the threshold, much lower for closer pairs, and zero for
    identical vectors. ``block_vectors`` is the target number of vectors per block and does not affect results.

    A vector is never linked if it is null, empty or zero, contains a null or non-finite value, or has no id.
    Vectors of different lengths are not linked. Rows with duplicate ids are compared like any others.
    """

    threshold: float = 0.95
    miss_rate: float = 1e-4
    block_vectors: int = 768
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1 and 0 < self.miss_rate < 1 and self.block_vectors > 0
        ):
            raise ValueError(
                "the threshold and the miss rate must lie between 0 and 1, and blocks need a vector"
            )

    def link(self, embeddings: DataFrame) -> DataFrame:
        """Return one row per input row of ``vec_id`` and ``embedding``. Empty input gives an empty result.

        Output columns are ``vec_id``, ``n_links`` (the number of other rows directly linked to it), ``component_id``
        (the smallest id in its connected component) and ``kept`` (whether the row has that id).
        """
        is_valid = """vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)
            AND forall(embedding, x -> abs(x) < double('inf'))"""
        digest_sql = "concat(unhex(lpad(hex(xxhash64(embedding)), 16, '0')), unhex(hex(xxhash64(1, embedding))))"
        hashed = embeddings.selectExpr(
            "bigint(vec_id) AS id",
            f"IF({is_valid}, {digest_sql}, NULL) AS digest",
            "embedding",
        )
        by_digest = hashed.filter("digest IS NOT NULL").groupBy("digest")
        deduplicated = by_digest.agg(
            *map(
                F.expr,
                ("min(id) AS id", "count(*) AS copies", "first(embedding) AS vector"),
            )
        )
        unique_vectors = scratch_table(
            deduplicated.withColumn("member", F.monotonically_increasing_id())
        )
        tile_links = self._links(
            scratch_table(unique_vectors.join(self._buckets(unique_vectors), "member"))
        )
        linked = with_components(
            scratch_table(hashed.drop("embedding")), unique_vectors, tile_links
        )
        return linked.selectExpr(
            "id AS vec_id", "n_links", "component_id", "id <=> component_id AS kept"
        )

    def _buckets(self, unique_vectors: DataFrame) -> DataFrame:
        """Return the ``buckets`` of each member that shares a filter with another member.

        Filters with the same leader are merged into one bucket, so near-duplicates are compared in a few buckets
        rather than once per shared filter.
        """
        cap_filters = CapFilters.design(
            unique_vectors.count(), self.threshold, self.miss_rate, self.seed
        )
        filters_bc = broadcast_model(unique_vectors.sparkSession, cap_filters)
        schema = "member bigint, dimensions bigint, repetition bigint, filter bigint"
        vectors = repartition_for_compute(unique_vectors.select("member", "vector"))
        filter_hits = vectors.mapInArrow(
            lambda batches: filters_bc.value.passes(batches), schema
        )
        filter_keys = scratch_table(
            filter_hits.selectExpr(
                "member", "xxhash64(dimensions, repetition, filter) AS key"
            )
        )
        return (
            with_leaders(filter_keys)
            .groupBy("member")
            .agg(F.expr("collect_set(leader) AS buckets"))
        )

    def _links(self, members: DataFrame) -> DataFrame:
        oversized_buckets = scratch_table(
            _placed(members)
            .groupBy("bucket")
            .count()
            .filter(f"count > {self.block_vectors}")
        )
        if oversized_buckets.isEmpty():
            blocks = _placed(members).selectExpr(
                "*", "bigint(NULL) AS core", "0L AS block", "array(0L) AS partners"
            )
            return self._tile_links(blocks)
        cores = scratch_table(self._cores(members, oversized_buckets))
        with_core = scratch_table(
            members.join(cores.selectExpr("member", "bucket AS core"), "member", "left")
        )
        return self._tile_links(self._blocks(with_core)).union(clique_links(cores))

    def _cores(self, members: DataFrame, oversized_buckets: DataFrame) -> DataFrame:
        """Return each ``bucket``'s core members. A member is tested only in its largest bucket, so cores are disjoint."""
        candidates = join_salted(
            _placed(members.select("member", "buckets")),
            oversized_buckets,
            ["bucket"],
            "inner",
            oversized_buckets,
            True,
        )
        largest_buckets = candidates.groupBy("member").agg(
            F.expr("max(struct(count, bucket)).bucket AS bucket")
        )
        normalised = members.selectExpr(
            "member",
            "id",
            "digest",
            "copies",
            f"{_normalise_sql('vector')} AS direction",
        )
        bucketed = scratch_table(normalised.join(largest_buckets, "member"))
        by_axis = bucketed.selectExpr(
            "bucket", "posexplode(direction) AS (axis, x)"
        ).groupBy("bucket", "axis")
        axis_sums = by_axis.agg(F.expr("sum(x) AS x")).groupBy("bucket")
        vector_sums = axis_sums.agg(
            F.expr("sort_array(collect_list(struct(axis, x))).x AS total")
        )
        centroids = scratch_table(
            vector_sums.selectExpr("bucket", f"{_normalise_sql('total')} AS centre")
        )
        cosine_sql = "aggregate(zip_with(direction, centre, (x, y) -> x * y), 0D, (total, term) -> total + term)"
        min_cosine = math.cos(math.acos(self.threshold) / 2) + _CORE_MARGIN
        with_centroid = join_salted(
            bucketed, centroids, ["bucket"], counts=oversized_buckets, stored=True
        )
        return with_centroid.filter(f"{cosine_sql} >= {min_cosine!r}D").drop(
            "direction", "centre"
        )

    def _blocks(self, members: DataFrame) -> DataFrame:
        """Split each bucket into blocks. Its largest core's blocks come last and are paired only with the rest."""
        bucketed = _placed(members)
        block_size = self.block_vectors
        largest_core = F.expr(
            "max(struct(count, core)) FILTER (WHERE core IS NOT NULL) AS largest"
        )
        bucket_stats = (
            bucketed.groupBy("bucket", "core")
            .count()
            .groupBy("bucket")
            .agg(F.expr("sum(count) AS count"), largest_core)
        )
        layouts = scratch_table(
            bucket_stats.filter(f"count > {block_size}").selectExpr(
                *("bucket", "count", "largest.core AS largest_core"),
                f"ceil(coalesce(largest.count, 0) / {block_size}) AS core_blocks",
                f"ceil((count - coalesce(largest.count, 0)) / {block_size}) AS other_blocks",
            )
        )
        with_layout = join_salted(
            bucketed, layouts, ["bucket"], "left", counts=layouts, stored=True
        )
        with_layout = with_layout.fillna({"core_blocks": 0, "other_blocks": 1}).filter(
            "other_blocks > 0"
        )
        in_largest_core = "core = largest_core"
        hash_sql = "xxhash64(digest)"
        return with_layout.selectExpr(
            *bucketed.columns,
            f"IF({in_largest_core}, other_blocks + pmod({hash_sql}, core_blocks), pmod({hash_sql}, other_blocks)) AS block",
            f"sequence(0, other_blocks + IF({in_largest_core}, 0, core_blocks) - 1) AS partners",
        )

    def _tile_links(self, blocks: DataFrame) -> DataFrame:
        earlier_buckets_sql = (
            "filter(buckets, other -> other < bucket) AS earlier_buckets"
        )
        tile_input = blocks.selectExpr(
            "id",
            "digest",
            "copies",
            "vector",
            "core",
            "bucket",
            "block",
            "partners",
            earlier_buckets_sql,
        )
        return compare_in_tiles(tile_input, self._compare)

    def _compare(self, tile: pa.Table, pair_mask: np.ndarray) -> np.ndarray:
        """Return the mask of matching pairs, excluding those that share an earlier bucket or a core."""
        vectors = tile["vector"].chunk(0)
        earlier_buckets = tile["earlier_buckets"].chunk(0)
        lengths = pc.list_value_length(vectors).to_numpy()
        is_match = np.zeros_like(pair_mask)
        for length in set(lengths.tolist()):
            indices = np.flatnonzero(lengths == length)
            unit_vectors = _safe_normalise(vectors.take(indices))
            is_match[np.ix_(indices, indices)] = (
                unit_vectors @ unit_vectors.T >= self.threshold
            )
        buckets = earlier_buckets.flatten().to_numpy()
        row_indices = pc.list_parent_indices(earlier_buckets).to_numpy()
        order = np.argsort(buckets)
        for bucket_rows in np.split(
            row_indices[order], np.flatnonzero(np.diff(buckets[order])) + 1
        ):
            if len(bucket_rows) > 1:
                is_match[np.ix_(bucket_rows, bucket_rows)] = False
        cores = tile["core"].fill_null(-1).to_numpy()
        return pair_mask & is_match & ((cores[:, None] != cores) | (cores < 0))


def _placed(members: DataFrame) -> DataFrame:
    return members.withColumn("bucket", F.explode("buckets"))


def _normalise_sql(vector_col: str) -> str:
    """Return the SQL equivalent of ``_safe_normalise``. A zero vector yields null elements."""
    return bind(
        "transform(scaled, x -> x / norm)",
        scale=f"array_max(transform({vector_col}, x -> abs(double(x))))",
        scaled=f"transform({vector_col}, x -> try_divide(double(x), scale))",
        norm="sqrt(aggregate(scaled, 0D, (squares, x) -> squares + x * x))",
    )


def _safe_normalise(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalise vectors of equal dimension, rescaling first to avoid overflow or underflow when squaring."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return _l2_normalise(matrix / np.abs(matrix).max(axis=1, keepdims=True))


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
