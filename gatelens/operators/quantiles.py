"""Compute exact order statistics per group without sorting or collecting entire groups.

Values are aggregated into histogram bins. Cumulative counts locate the bin containing each target rank, and only
those bins are revisited, with finer binning if they are still too large. Each iteration shuffles bin counts
rather than rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.operators.lookups import join_lookup
from gatelens.runtime import checkpoint

# Eight bins per power of two, ordered from -Infinity to Infinity; no double has a binary exponent below -1100.
_MAGNITUDE_BIN = "coalesce(signum(value) * rint(8 * (log2(abs(value)) + 1100)), 0)"
_FINER_BIN = "IF(low < high, rint((value - low) / (high - low) * 4096), 0)"


def values_at_ranks(
    values: DataFrame,
    keys: Sequence[str],
    ranks: Mapping[str, str],
    max_bin_rows: int = 200_000,
) -> DataFrame:
    """Return one row per group with its ``total`` weight and a column for the value at each named rank in ``ranks``.

    ``values`` must have the non-null columns ``keys``, ``value`` and a positive integer ``weight``. Each rank is a
    1-based SQL expression over ``total``, such as ``ceil(total * 0.5)``. Bins with more than ``max_bin_rows``
    rows are subdivided before their values are sorted.
    """
    candidates = values.selectExpr(
        *keys, "value", "weight", "0L AS skipped", "bigint(NULL) AS total"
    )
    bin_expr = _MAGNITUDE_BIN
    while bin_expr != "value":
        binned = candidates.selectExpr(
            *keys, "value", "weight", "skipped", "total", f"{bin_expr} AS bin"
        )
        target_bins = checkpoint(_find_rank_bins(binned, keys, ranks))
        bin_count, largest_bin_rows = target_bins.selectExpr(
            "count(*)", "max(IF(low < high, members, 0))"
        ).first()
        candidates = join_lookup(
            binned.drop("total"), target_bins, [*keys, "skipped", "bin"], size=bin_count
        )
        candidates = candidates.withColumn("skipped", F.col("below"))
        bin_expr = (
            _FINER_BIN if bin_count and largest_bin_rows > max_bin_rows else "value"
        )
    final_bins = _find_rank_bins(
        candidates.withColumn("bin", F.col("value")), keys, ranks
    )
    return final_bins.groupBy(*keys, "total").agg(
        *(
            F.expr(f"min(low) FILTER (WHERE {_bin_contains_rank(rank)}) AS {name}")
            for name, rank in ranks.items()
        )
    )


def _find_rank_bins(
    binned: DataFrame, keys: Sequence[str], ranks: Mapping[str, str]
) -> DataFrame:
    """Return bins containing a target rank. Each parent bin is identified by ``skipped``, the total weight below it."""
    parent_window = f"PARTITION BY {', '.join(keys)}, skipped"
    bins = binned.groupBy(*keys, "skipped", "total", "bin").agg(
        F.expr("sum(weight) AS bin_weight"),
        F.expr("count(*) AS members"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
    )
    cumulative_bins = bins.withColumns(
        {
            "below": F.expr(
                f"skipped + sum(bin_weight) OVER ({parent_window} ORDER BY bin) - bin_weight"
            ),
            "total": F.expr(f"coalesce(total, sum(bin_weight) OVER ({parent_window}))"),
        }
    )
    return cumulative_bins.filter(
        " OR ".join(_bin_contains_rank(rank) for rank in ranks.values())
    )


def _bin_contains_rank(rank: str) -> str:
    return f"({rank} > below AND {rank} <= below + bin_weight)"
