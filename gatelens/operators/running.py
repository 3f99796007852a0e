"""Running aggregates over groups that may be too large for one task.

A plain window function processes each group in a single task. This module instead range-partitions rows into evenly
sized slices, regardless of group boundaries. The window runs within each slice, and for groups that span slices the
result is combined with the partial aggregates of the preceding slices.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.runtime import checkpoint

ONE_SLICE_ROWS = 100_000

_EARLIER_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class Ordering:
    """A window spec that groups by the non-null ``keys`` and sorts ascending by ``order``, which must have no ties."""

    keys: Sequence[str]
    order: Sequence[str]

    def cut(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows and add the partition ID as ``slice``, which the other methods require.

        Range boundaries are sampled, so the result is checkpointed to keep them stable.
        """
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        return checkpoint(partitioned.withColumn("slice", F.spark_partition_id()))

    def sum_before(self, partitioned: DataFrame, **exprs: str) -> DataFrame:
        """Add a column per named expression with its sum over the group's preceding rows, or 0 if there are none."""
        return self._before(
            partitioned, "sum", "coalesce({}, 0) + coalesce({}, 0)", exprs
        )

    def max_before(self, partitioned: DataFrame, **exprs: str) -> DataFrame:
        """Add a column per named expression with its max over the group's preceding rows, or null if there are none."""
        return self._before(partitioned, "max", "greatest({}, {})", exprs)

    def _before(
        self,
        partitioned: DataFrame,
        agg_func: str,
        merge_template: str,
        exprs: dict[str, str],
    ) -> DataFrame:
        keys = ", ".join(self.keys)
        slice_window = f"PARTITION BY {keys} ORDER BY slice {_EARLIER_ROWS}"
        row_window = f"PARTITION BY slice, {keys} ORDER BY {', '.join(self.order)} {_EARLIER_ROWS}"
        preceding_aggs = (
            partitioned.groupBy("slice", *self.keys)
            .agg(
                *(
                    F.expr(f"{agg_func}({expr}) AS {name}")
                    for name, expr in exprs.items()
                )
            )
            .selectExpr(
                "slice",
                *self.keys,
                f"count(*) OVER ({slice_window}) AS earlier_slices",
                *(
                    f"{agg_func}({name}) OVER ({slice_window}) AS carried_{name}"
                    for name in exprs
                ),
            )
            .filter("earlier_slices > 0")
        )
        result_exprs = (
            merge_template.format(
                f"carried_{name}", f"{agg_func}({expr}) OVER ({row_window})"
            )
            + f" AS {name}"
            for name, expr in exprs.items()
        )
        # Only a slice's first group can start in an earlier slice, so the broadcast has at most one row per slice.
        joined = partitioned.join(
            F.broadcast(preceding_aggs), ["slice", *self.keys], "left"
        )
        return joined.selectExpr(*partitioned.columns, *result_exprs)


def number_rows(
    df: DataFrame, order_by: Sequence[str], name: str, size: int | None = None
) -> DataFrame:
    """Add a global 0-based row number, sorted ascending by ``order_by``.

    ``size`` is an optional upper bound on the row count. If it is small enough, range partitioning is skipped.
    """
    if size is not None and size <= ONE_SLICE_ROWS:
        ordered = df.coalesce(1).sortWithinPartitions(*order_by)
        return ordered.withColumn(name, F.monotonically_increasing_id())
    ordering = Ordering(["everything"], order_by)
    partitioned = ordering.cut(df.withColumn("everything", F.lit(True)))
    return ordering.sum_before(partitioned, **{name: "1"}).drop("everything", "slice")
