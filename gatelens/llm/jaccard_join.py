"""Exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

Similar sets have similar sizes, so sets are grouped into size bands, and a tile pairs blocks from the same or
adjacent bands. Within a tile each set is hashed into a bitmap. Every bit in which two bitmaps differ implies a
shingle that only one of the sets has, so a popcount gives an upper bound on their overlap (Sandes et al., "Bitmap
Filter", 2020). The remaining candidate pairs are verified by intersecting sorted arrays.

Banding alone is still quadratic, so the corpus is first split into buckets with no links between them. The hash
space is split into more parts than the maximum symmetric difference of two linked sets, so they must agree on some
part (Deng et al., "An Efficient Partition Based Method for Exact Set Similarity Joins", 2015). Sets connected by equal
parts form a bucket, and most sets end up as singletons. None of these filters causes false negatives.

An oversized bucket usually consists of near-duplicates of one text. Sets that differ from the bucket's consensus by at
most half the allowed distance form its *core*. They match each other by the triangle inequality, so need no comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.llm.documents import ROW_KEY, TEXT_OR_EMPTY, portions, remove_duplicates
from gatelens.llm.linkage import (
    clique_links,
    compare_in_tiles,
    components,
    with_components,
    with_leaders,
)
from gatelens.llm.words import Words, hash_strings, mix64, shingle_set
from gatelens.operators.lookups import join_lookup, join_salted
from gatelens.runtime import scratch_table, spread, repartition_for_compute

# Spare parts let each set skip its most frequent parts, which are empty or come from boilerplate.
_SPARE_SHARE, _SPARE_PARTS = 0.1, 6
# The number of parts is based on the set size rounded up to a size tier. Tiers grow by at least this factor.
_LADDER_STEP = Fraction(4, 3)
_BITS_PER_DIFFERENCE = 6
_CONSENSUS_VOTERS = 32
# Duplicate groups this large are few enough to broadcast. For smaller groups, a join would cost more than it saves.
_MANY_COPIES = 32

_CUTS = "array<struct<parts: int, spare: int, keys: array<bigint>>>"
_ARROW_CUTS = pa.list_(
    pa.struct({"parts": pa.int32(), "spare": pa.int32(), "keys": pa.list_(pa.int64())})
)


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity of ``threshold`` or more.

    Texts are ASCII-lowercased and tokenised on ASCII whitespace. A text shorter than a shingle yields a single
    shingle. Shingles are compared by 64-bit hashes. ``block_sets`` is the target number of sets per block, reduced
    for sets with over 512 shingles, and does not affect results.

    Texts are never truncated. A null or blank text has no shingles and is never linked. A row without an id is
    never linked either, and its component is null. Rows with duplicate ids are compared like any others.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_sets: int = 1536

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1 or self.block_sets < 1:
            raise ValueError(
                "the threshold must lie above 0 and at most at 1, and sizes must be positive"
            )

    def link(self, documents: DataFrame) -> DataFrame:
        """Return the near-duplicate component of each input row. Empty input gives an empty result.

        Output columns are ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected component)
        and ``n_links`` (the number of other rows directly linked to it).
        """
        return self._linked(documents).selectExpr(
            "id AS doc_id", "n_shingles", "component_id", "n_links"
        )

    def drop_near_copies(self, documents: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each component, with all columns. Repeated rows appear once."""
        grouped = self._linked(documents).groupBy(
            "row_key", F.expr("id <=> component_id AS kept")
        )
        return remove_duplicates(documents, grouped.agg(F.expr("count(*) AS repeats")))

    def _linked(self, documents: DataFrame) -> DataFrame:
        texts = documents.selectExpr(
            f"{ROW_KEY} AS row_key", f"{TEXT_OR_EMPTY} AS text"
        )
        key_type = texts.schema["row_key"].dataType.simpleString()
        schema = f"row_key {key_type}, n_shingles bigint, digest binary, cuts {_CUTS}"
        profiled = spread(texts).mapInArrow(self._profiles, schema)
        with_member_id = profiled.withColumn("member", F.monotonically_increasing_id())
        profiles = scratch_table(
            with_member_id.withColumn("id", F.expr("bigint(row_key.doc_id)"))
        )
        by_digest = profiles.filter("digest IS NOT NULL").groupBy(
            "digest", "n_shingles"
        )
        representatives = by_digest.agg(
            F.expr("min(struct(id, row_key, member)) AS first"),
            F.expr("count(*) AS copies"),
        )
        unique_sets = scratch_table(
            representatives.select("digest", "n_shingles", "copies", "first.*")
        )
        buckets = self._families(
            _collapse_large_duplicate_groups(profiles, unique_sets)
        )
        candidates = scratch_table(unique_sets.join(buckets, "member").drop("member"))
        members = scratch_table(
            join_lookup(texts, candidates, ["row_key"]).drop("row_key").distinct()
        )
        tile_links = self._links(members)
        return with_components(
            profiles.select("row_key", "id", "digest", "n_shingles"),
            unique_sets,
            tile_links,
        )

    def _families(self, profiles: DataFrame) -> DataFrame:
        """Assign each non-singleton ``member`` to a ``bucket``, its connected component over shared parts.

        Linked sets share more parts than either may skip, so both retain the rarest part they share.
        """
        partitionings = profiles.selectExpr("member", "inline(cuts)")
        shared_keys = with_leaders(
            partitionings.selectExpr("member", "parts", "spare", "explode(keys) AS key")
        )
        ranked = shared_keys.groupBy("member", "parts", "spare").agg(
            F.expr(
                "sort_array(collect_list(struct(count, key, leader))) AS rarest_first"
            )
        )
        rarest_keys_sql = (
            "slice(rarest_first, 1, greatest(0, size(rarest_first) - spare))"
        )
        assignments = components(
            ranked.selectExpr(
                "member AS a", f"explode(array_distinct({rarest_keys_sql}.leader)) AS b"
            )
        )
        return assignments.union(
            assignments.select("component", "component").distinct()
        ).toDF("member", "bucket")

    def _links(self, members: DataFrame) -> DataFrame:
        oversized_buckets = scratch_table(
            self._counted(members, "bucket").filter("blocks > 1")
        )
        if oversized_buckets.isEmpty():
            return self._tile_links(
                members, members.withColumn("in_core", F.lit(False))
            )
        cores = scratch_table(self._cores(members, oversized_buckets))
        with_core_flag = members.join(
            cores.selectExpr("digest", "true AS in_core"), "digest", "left"
        ).fillna(False)
        return self._tile_links(members, with_core_flag).union(clique_links(cores))

    def _tile_links(self, members: DataFrame, with_core_flag: DataFrame) -> DataFrame:
        blocks = scratch_table(
            self._blocks(
                with_core_flag.select("digest", "bucket", "n_shingles", "in_core")
            )
        )
        return compare_in_tiles(join_lookup(members, blocks, ["digest"]), self._compare)

    def _counted(self, members: DataFrame, *keys: str) -> DataFrame:
        num_blocks_sql = f"least(count(*), ceil(sum(greatest(n_shingles, 512)) / {512 * self.block_sets}))"
        return members.groupBy(*keys).agg(
            F.expr("count(*) AS count"), F.expr(f"{num_blocks_sql} AS blocks")
        )

    def _cores(self, members: DataFrame, oversized_buckets: DataFrame) -> DataFrame:
        """Return each oversized bucket's core members. The consensus uses a sample; links are exact for any sample."""

        def compute_consensus(bucket_sample: pa.Table) -> pa.Table:
            consensus = _majority_shingles(self._all_sets(bucket_sample)).view(np.int64)
            return bucket_sample.select(["bucket", "blocks"])[:1].append_column(
                "consensus", pa.array([consensus])
            )

        def filter_core_members(block: pa.Table, consensus_table: pa.Table) -> pa.Table:
            consensus = (
                consensus_table["consensus"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .view(np.uint64)
            )
            distances = [
                len(np.setxor1d(shingles, consensus, assume_unique=True))
                for shingles in self._all_sets(block)
            ]
            return block.filter(
                distances <= self._most_differences(block["n_shingles"].to_numpy())
            ).select(columns)

        columns = ["bucket", "id", "digest", "copies"]
        keys = ["bucket", "block"]
        candidates = join_lookup(members, oversized_buckets, ["bucket"]).withColumn(
            "block", F.expr("pmod(xxhash64(digest), blocks)")
        )
        sample = candidates.filter(
            f"pmod(xxhash64(digest), count) < least({_CONSENSUS_VOTERS}, count DIV blocks)"
        )
        bucket_consensus = sample.groupBy("bucket").applyInArrow(
            compute_consensus, "bucket bigint, blocks bigint, consensus array<bigint>"
        )
        block_consensus = bucket_consensus.withColumn(
            "block", F.expr("explode(sequence(0, blocks - 1))")
        )
        cogrouped = (
            repartition_for_compute(candidates, *keys)
            .groupBy(keys)
            .cogroup(repartition_for_compute(block_consensus, *keys).groupBy(keys))
        )
        return cogrouped.applyInArrow(
            filter_core_members, members.select(columns).schema
        )

    def _blocks(self, members: DataFrame) -> DataFrame:
        """Split each bucket's size bands into consecutively numbered blocks, separating core and non-core members."""
        band_width = max(-math.log(self.threshold), 0.01) * 1.001
        group_keys = ["bucket", "band", "in_core"]
        banded = members.withColumn(
            "band", F.expr(f"floor(ln(n_shingles) / {band_width}D)")
        )
        last_block_sql = "sum(blocks) OVER (PARTITION BY bucket ORDER BY band, in_core)"
        band_window = "PARTITION BY bucket ORDER BY band RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING"
        layouts = scratch_table(
            self._counted(banded, *group_keys)
            .selectExpr(
                "*", f"sequence({last_block_sql} - blocks + 1, {last_block_sql}) AS own"
            )
            .selectExpr(
                "*",
                f"collect_list(struct(in_core, own)) OVER ({band_window}) AS neighbours",
            )
            .filter("count > 1 OR size(neighbours) > 1")
        )
        return join_salted(banded, layouts, group_keys, counts=layouts).selectExpr(
            "digest",
            "own[int(pmod(xxhash64(digest), blocks))] AS block",
            "flatten(filter(neighbours, other -> NOT (in_core AND other.in_core)).own) AS partners",
        )

    def _all_sets(self, table: pa.Table) -> list[np.ndarray]:
        return [
            shingles
            for batch in portions(table.to_batches())
            for shingles in self._sets(batch)
        ]

    def _sets(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        words = Words.of(pc.ascii_split_whitespace(pc.ascii_lower(batch["text"])))
        return [
            shingle_set(word_hashes, self.shingle_words)
            for word_hashes in words.by_text(hash_strings(words.distinct))
        ]

    def _profiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each row's shingle count and, for linkable rows, the set's digest and the keys of its parts."""
        get_plan = cache(self._spare_by_parts)
        for batch in portions(batches):
            sets = self._sets(batch)
            id_mask = batch["row_key"].field("doc_id").is_valid().to_pylist()
            digests, partitionings = [], []
            for shingles, has_id in zip(sets, id_mask, strict=True):
                is_linkable = has_id and len(shingles) > 0
                digests.append(
                    xxhash.xxh3_128_digest(shingles) if is_linkable else None
                )
                plan = get_plan(len(shingles)) if is_linkable else {}
                partitionings.append(
                    [
                        _partition_shingles(shingles, parts, spare)
                        for parts, spare in plan.items()
                    ]
                )
            columns = {
                "row_key": batch["row_key"],
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "digest": pa.array(digests, pa.binary()),
                "cuts": pa.array(partitionings, _ARROW_CUTS),
            }
            yield pa.record_batch(columns)

    def _spare_by_parts(self, size: int) -> dict[int, int]:
        """Map each part count used for a set of this size to the number of parts that it may skip.

        A pair is matched in the size tier of its larger set, so each set is partitioned both for its own tier and
        for the tier of the largest set it could match.
        """
        threshold, plan, tier_size = self._share(), {}, 1
        max_match_size = math.floor(size / threshold)
        for target_size in (size, max_match_size):
            while tier_size < target_size:
                tier_size = math.ceil(tier_size * max(_LADDER_STEP, 1 / threshold))
            parts = (
                math.ceil(self._most_differences(2 * tier_size) * (1 + _SPARE_SHARE))
                + 1
                + _SPARE_PARTS
            )
            plan[parts] = (
                parts
                - 1
                - self._most_differences(size + min(tier_size, max_match_size))
            )
        return plan

    def _compare(self, tile: pa.Table, pair_mask: np.ndarray) -> np.ndarray:
        """Verify candidate pairs. Sets are first XORed with the majority shingles, which preserves their distances."""
        sets = self._all_sets(tile)
        sizes = np.array([len(shingles) for shingles in sets])
        consensus = _majority_shingles(sets)
        sets = [
            np.setxor1d(shingles, consensus, assume_unique=True) for shingles in sets
        ]
        delta_sizes = np.array([len(shingles) for shingles in sets])
        bitmaps = _build_bitmaps(
            sets,
            1
            + _BITS_PER_DIFFERENCE * self._most_differences(2 * int(sizes.max())) // 64,
        )
        for row in np.flatnonzero(pair_mask.any(axis=1)):
            candidates = np.flatnonzero(pair_mask[row])
            max_distances = self._most_differences(sizes[row] + sizes[candidates])
            lower_bounds = np.bitwise_count(bitmaps[candidates] ^ bitmaps[row]).sum(
                axis=1, dtype=np.int64
            )
            distances = delta_sizes[row] + delta_sizes[candidates]
            undecided = (lower_bounds <= max_distances) & (distances > max_distances)
            if undecided.any():
                distances[undecided] -= 2 * _intersection_sizes(
                    sets[row], [sets[idx] for idx in candidates[undecided]]
                )
            pair_mask[row, candidates] = distances <= max_distances
        return pair_mask

    def _most_differences(self, summed_sizes: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum symmetric difference size at which two sets still meet the threshold."""
        numerator, denominator = self._share().as_integer_ratio()
        return summed_sizes * (denominator - numerator) // (denominator + numerator)

    def _share(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()


def _collapse_large_duplicate_groups(
    profiles: DataFrame, unique_sets: DataFrame
) -> DataFrame:
    """Reduce each large duplicate group to its representative ``member``, since duplicates have identical parts."""
    large_groups = unique_sets.filter(f"copies >= {_MANY_COPIES}").selectExpr(
        "digest", "member AS standing"
    )
    return join_lookup(profiles, large_groups, ["digest"], "left").filter(
        "member = coalesce(standing, member)"
    )


def _partition_shingles(
    shingles: np.ndarray, parts: int, spare: int
) -> tuple[int, int, np.ndarray]:
    """Hash-partition a set and return the part count, the remaining spare count and the keys of the retained parts.

    Sets share a key if they have the same shingles in that part. Empty parts match even between unrelated sets, so they
    rank as the most frequent, in index order. Up to ``spare`` of them are dropped here, before keys are exploded.
    """
    sums = np.zeros(parts, np.uint64)
    np.add.at(sums, (shingles % np.uint64(parts)).astype(np.intp), shingles)
    keys = (
        sums + mix64(np.arange(parts, dtype=np.uint64) + np.uint64(parts << 32))
    ).view(np.int64)
    skipped = np.flatnonzero(sums == 0)[:spare]
    return (
        parts,
        spare - len(skipped),
        np.delete(keys, skipped) if len(skipped) else keys,
    )


def _majority_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Return the shingles present in more than half of the sets."""
    values, counts = np.unique(np.concatenate(sets), return_counts=True)
    return values[2 * counts > len(sets)]


def _build_bitmaps(sets: list[np.ndarray], num_words: int) -> np.ndarray:
    """Build a bitmap of ``num_words`` 64-bit words per set, in which each shingle flips one bit."""
    set_indices = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    word_indices, bit_offsets = np.divmod(
        np.concatenate(sets) % np.uint64(64 * num_words), np.uint64(64)
    )
    bitmaps = np.zeros((len(sets), num_words), np.uint64)
    np.bitwise_xor.at(
        bitmaps,
        (set_indices, word_indices.astype(np.intp)),
        np.uint64(1) << bit_offsets,
    )
    return bitmaps


def _intersection_sizes(
    shingles: np.ndarray, other_sets: list[np.ndarray]
) -> np.ndarray:
    """Return the intersection size of the sorted ``shingles`` with each of ``other_sets``, using binary search."""
    if not len(shingles):
        return np.zeros(len(other_sets), np.int64)
    queries = np.concatenate(other_sets)
    found = shingles.take(np.searchsorted(shingles, queries), mode="clip") == queries
    return np.diff(
        np.searchsorted(np.flatnonzero(found), np.cumsum([0, *map(len, other_sets)]))
    )
