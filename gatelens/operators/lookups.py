"""Skew-tolerant joins between a large DataFrame and a lookup table that is usually small."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from gatelens.runtime import SHUFFLE_PARTITIONS_SETTING, checkpoint

BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 32 << 20
HOT_ROWS = 256

_LONGEST_NAME_BYTES = 1024
_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join without requiring all ``rows`` for a join key to fit in one task.

    Broadcast the lookup if it passes ``fits_broadcast``; otherwise fall back to ``join_salted``.
    """
    if fits_broadcast(lookup, size):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return join_salted(rows, lookup, keys, how)


def fits_broadcast(table: DataFrame, size: int | None = None) -> bool:
    """Return whether a table has at most ``BROADCAST_ROWS`` rows and ``BROADCAST_BYTES`` estimated bytes.

    ``size`` is a known upper bound on the row count of a table containing only numbers and names. If it is missing or
    inconclusive, the table is scanned, so pass one that is materialised or cheap to compute.
    """
    variable_cols = [
        field.name
        for field in table.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH)
    ]

    def within_limits(row_count: int, data_bytes: int) -> bool:
        return (
            row_count <= BROADCAST_ROWS
            and 8 * (len(table.columns) + 1) * row_count + data_bytes <= BROADCAST_BYTES
        )

    if size is not None and within_limits(size, 0) == within_limits(
        size, size * len(variable_cols) * _LONGEST_NAME_BYTES
    ):
        return within_limits(size, 0)
    bytes_expr = " + ".join(
        f"coalesce(sum(octet_length(string(`{name}`))), 0)" for name in variable_cols
    )
    return within_limits(*table.selectExpr("count(*)", bytes_expr or "0").first())


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
    stored: bool = False,
) -> DataFrame:
    """Run a shuffle join that salts hot keys by row position, so even identical rows are spread across tasks.

    A key is hot if its row count exceeds both ``HOT_ROWS`` and a quarter of the average partition size. This gives
    fewer than four hot keys per partition, and only their lookup rows are replicated.

    ``counts`` is an optional materialised table of ``keys`` with their ``count`` in ``rows``; it may omit rare keys.
    Salts must be deterministic across task retries, so rows are sorted first unless they are ``stored``, that
    is, read from files or a checkpoint without a shuffle.
    """
    keys = list(keys)
    if counts is None:
        counts = checkpoint(rows.groupBy(*keys).count().filter(f"count > {HOT_ROWS}"))
    total_count, max_count = counts.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    threshold = max(
        HOT_ROWS,
        -(
            -total_count
            // (4 * int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING)))
        ),
    )
    if max_count <= threshold:
        return rows.join(lookup, keys, how)
    hot_keys = F.broadcast(
        counts.filter(f"count > {threshold}").selectExpr(
            *keys, f"ceil(count / {threshold}) AS _salts"
        )
    )
    ordered = (
        rows
        if stored
        else rows.selectExpr("*", "xxhash64(*) AS _salt").sortWithinPartitions("_salt")
    )
    salted = ordered.withColumn("_salt", F.monotonically_increasing_id()).join(
        hot_keys, keys, "left"
    )
    salted = salted.withColumn(
        "_salt", F.expr("pmod(xxhash64(_salt), coalesce(_salts, 1))")
    )
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", F.expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )
