"""Set similarity join that computes exact match counts and connectivity without materialising all matching pairs.

Candidates are generated by prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). With items sorted by ascending
frequency, two sets that share ``m`` items must share one in their prefixes, which exclude the last ``m - 1`` items.
Only prefix items are used as blocking keys, so the most frequent items generate no candidates. The sets for each key
are split into blocks, and a task compares one block pair at a time and emits one row per set.

Long sets would be compared under hundreds of prefix items (Deng, Tao and Li, 2018). They are blocked by size and
median item instead, and block pairs are pruned when their set sizes and per-range item counts rule out a match.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.operators.lookups import join_lookup
from gatelens.operators.running import number_rows
from gatelens.runtime import checkpoint, repartition_for_compute

_BLOCK_PAIR_KEYS = ["is_long", "item", "low_block", "high_block"]


@dataclass(frozen=True)
class SetSimilarityJoin:
    """Match sets with at least ``min_shared`` common items and Jaccard similarity of at least ``1 / union_factor``."""

    min_shared: int = 2
    union_factor: int = 3
    long_size: int = 32
    block_size: int = 1000
    range_width: int = 32

    def find(self, sets: DataFrame) -> DataFrame:
        """Find matching sets and return the columns ``id``, ``partners`` and ``via``.

        ``sets`` must have a unique ``id``, a ``weight`` and distinct integer ``items``. Each matched set yields one or
        more rows whose ``partners`` sum to the total weight of its matches. The edges from ``id`` to ``via`` have the
        same connected components as the full match graph.
        """
        candidates = self._short_meetings(sets).unionByName(
            self._long_meetings(sets), allowMissingColumns=True
        )
        id_type = dict(sets.dtypes)["id"]
        block_pairs = repartition_for_compute(candidates, *_BLOCK_PAIR_KEYS).groupBy(
            *_BLOCK_PAIR_KEYS
        )
        return block_pairs.applyInPandas(
            lambda pdf: self._compare(pdf),
            f"id {id_type}, partners bigint, via {id_type}",
        )

    def _short_meetings(self, sets: DataFrame) -> DataFrame:
        prefix_items = checkpoint(self._visits(sets))
        shared_items = prefix_items.groupBy("item").count().where("count > 1")
        block_counts = checkpoint(
            shared_items.selectExpr(
                "item", f"ceil(count / {self.block_size}) AS blocks"
            )
        )
        return (
            join_lookup(prefix_items, block_counts, ["item"])
            .selectExpr(
                "*",
                "pmod(xxhash64(id), blocks) AS block",
                "explode(sequence(0, blocks - 1)) AS other",
            )
            .selectExpr(
                "*",
                "least(block, other) AS low_block",
                "greatest(block, other) AS high_block",
            )
        )

    def _long_meetings(self, sets: DataFrame) -> DataFrame:
        long_sets = sets.where(f"size(items) > {self.long_size}").selectExpr(
            *("id", "weight", "items", "true AS is_long", "0 AS earlier", "0 AS item"),
            "floor(log2(size(items))) AS band",
            "sort_array(items)[size(items) DIV 2] AS middle",
        )
        set_count = long_sets.count()
        if set_count <= self.block_size:
            return long_sets.selectExpr(
                "*", "0L AS block", "0L AS low_block", "0L AS high_block"
            )
        numbered = number_rows(long_sets, ["band", "middle", "id"], "number", set_count)
        blocks = checkpoint(
            numbered.withColumn("block", F.expr(f"number DIV {self.block_size}"))
        )
        block_pairs = self._possible_pairs(blocks).selectExpr(
            "low_block",
            "high_block",
            "explode(array_distinct(array(low_block, high_block))) AS block",
        )
        return repartition_for_compute(blocks, "block").join(block_pairs, "block")

    def _possible_pairs(self, blocks: DataFrame) -> DataFrame:
        """Return candidate block pairs, bounding overlap per range by the smaller of their maximum per-set counts."""
        set_items = blocks.selectExpr(
            "block", "id", "size(items) AS size", "explode(items) AS item"
        )
        range_counts = set_items.groupBy(
            "block", "id", "size", F.expr(f"floor(item / {self.range_width}) AS range")
        ).count()
        block_stats = range_counts.groupBy("block", "range").agg(
            F.max("count"), F.min("size")
        )
        low, high = (
            block_stats.toDF(f"{side}_block", "range", f"{side}_most", f"{side}_size")
            for side in ("low", "high")
        )
        bounds = (
            low.join(high, "range")
            .where("low_block <= high_block")
            .groupBy("low_block", "high_block")
            .agg(
                F.expr("sum(least(low_most, high_most)) AS shared"),
                F.expr("min(low_size) + min(high_size) AS sizes"),
            )
        )
        return bounds.where(
            f"shared >= {self.min_shared} AND {self.union_factor + 1} * shared >= sizes"
        )

    def _visits(self, sets: DataFrame) -> DataFrame:
        """Return one row per set and prefix item, with ``items`` sorted rarest first and the index in ``earlier``."""
        set_items = sets.where(
            f"size(items) <= {self.union_factor * self.long_size}"
        ).selectExpr("id", "weight", "explode(items) AS item")
        frequencies = checkpoint(set_items.groupBy("item").count())
        min_overlap = (
            f"greatest({self.min_shared}, int(ceil(size(items) / {self.union_factor})))"
        )
        return (
            join_lookup(set_items, frequencies, ["item"])
            .groupBy("id", "weight")
            .agg(F.expr("sort_array(collect_list(struct(count, item))).item AS items"))
            .selectExpr("*", "false AS is_long", "posexplode(items) AS (earlier, item)")
            .where(f"earlier <= size(items) - {min_overlap}")
        )

    def _compare(self, pdf: pd.DataFrame) -> pd.DataFrame:
        left = pdf[pdf["block"] == pdf["low_block"]]
        right = pdf[pdf["block"] == pdf["high_block"]]
        if left.empty or right.empty:
            return pd.DataFrame()
        adjacency = self._links(left, right)
        if len(left) == len(pdf):
            adjacency = np.triu(adjacency, 1)
        result = pd.DataFrame(
            {
                "id": np.concatenate([left["id"], right["id"]]),
                "partners": np.concatenate(
                    [
                        adjacency @ right["weight"].to_numpy(),
                        left["weight"].to_numpy() @ adjacency,
                    ]
                ),
                "via": left["id"].to_numpy()[_find_component_roots(adjacency)],
            }
        )
        return result[np.concatenate([adjacency.any(axis=1), adjacency.any(axis=0)])]

    def _links(self, left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
        """Return the adjacency matrix of two blocks, excluding pairs already compared under an earlier prefix item."""
        vocabulary = np.intersect1d(
            *(np.concatenate(side["items"].to_list()) for side in (left, right))
        )
        (left_all, left_prefix), (right_all, right_prefix) = _build_membership_matrices(
            left, vocabulary
        ), _build_membership_matrices(right, vocabulary)
        overlap = left_all @ right_all.T
        left_size = left["items"].map(len).to_numpy()[:, None]
        right_size = right["items"].map(len).to_numpy()
        return (
            (overlap >= self.min_shared)
            & (self.union_factor * overlap >= left_size + right_size - overlap)
            & (left_prefix @ right_prefix.T == 0)
            & (
                (np.minimum(left_size, right_size) > self.long_size)
                == left["is_long"].iloc[0]
            )
        )


def _build_membership_matrices(
    sets: pd.DataFrame, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build two binary set-by-item matrices: one for all of a set's items, one for its first ``earlier`` items."""
    sizes = sets["items"].map(len).to_numpy()
    items = np.concatenate(sets["items"].to_list())
    row_indices = np.repeat(np.arange(len(sets)), sizes)
    in_prefix = (
        np.arange(len(items))
        < (sizes.cumsum() - sizes + sets["earlier"].to_numpy())[row_indices]
    )
    in_vocabulary = np.isin(items, vocabulary)
    indices = row_indices[in_vocabulary], np.searchsorted(
        vocabulary, items[in_vocabulary]
    )
    membership, prefix_membership = np.zeros(
        (2, len(sets), len(vocabulary)), np.float32
    )
    membership[indices], prefix_membership[indices] = 1, in_prefix[in_vocabulary]
    return membership, prefix_membership


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest row index in the connected component of each row, then each column, of an adjacency matrix."""
    row_roots, column_roots = (np.zeros(size, int) for size in adjacency.shape)
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = np.arange(len(unvisited)) == root
        while frontier.any():
            unvisited &= ~frontier
            columns = adjacency[frontier].any(axis=0)
            row_roots[frontier] = column_roots[columns] = root
            frontier = unvisited & adjacency[:, columns].any(axis=1)
    return np.concatenate([row_roots, column_roots])
