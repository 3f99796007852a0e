"""Compute service counters, consumer counters and rejected lines in a single pass over raw lines.

All three outputs depend on parsing, which is the expensive step. Sharing one aggregation avoids reparsing or
caching the lines: only the much smaller aggregate has to be persisted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.operators.counters import COUNTERS, service_counters, with_interval
from gatelens.sources.entries import EMPTY_ENTRY
from gatelens.sources.log_files import LineCounts

_REJECTION_COLUMNS = ("file_name", "reason", "line_text")


def tally_lines(parsed_lines: DataFrame, interval: int) -> DataFrame:
    """Aggregate parsed lines. Cache or checkpoint the result before passing it to the functions below.

    An entry is counted once for its service and once for each operation's consumer. Each malformed line becomes an
    empty entry with a unique grouping key, so large numbers of identical lines don't cause skew.
    """
    lines = parsed_lines.selectExpr(
        *(
            f"IF(reason IS NULL, {name}, {default}) AS {name}"
            for name, default in EMPTY_ENTRY.items()
        ),
        *(f"IF(reason IS NULL, '', {name}) AS {name}" for name in _REJECTION_COLUMNS),
        "IF(reason IS NULL, 0, monotonically_increasing_id()) AS line",
    )
    exploded = with_interval(lines, interval).selectExpr(
        "* EXCEPT (service)",
        "posexplode(array_prepend(consumers, service)) AS (place, service)",
    )
    aggregated = service_counters(
        exploded,
        *_REJECTION_COLUMNS,
        "line",
        F.expr("place = 0 AS is_service"),
        "seconds",
    )
    return aggregated.withColumnRenamed("service", "name")


def service_intervals(
    aggregated: DataFrame, count_malformed: bool = False
) -> DataFrame:
    """Return service counters per interval, optionally counting malformed lines under service '' at time 0."""
    services = aggregated.filter("is_service").withColumnRenamed("name", "service")
    if count_malformed:
        return services.groupBy("seconds", "service").agg(
            *(F.sum(name).alias(name) for name in COUNTERS)
        )
    return services.filter("reason = ''").select("seconds", "service", *COUNTERS)


def consumer_intervals(aggregated: DataFrame) -> DataFrame:
    """Return consumer counters per interval."""
    return aggregated.filter("NOT is_service").selectExpr(
        "seconds", "name AS consumer", "entries AS query"
    )


def rejected_lines(aggregated: DataFrame) -> DataFrame:
    """Return each malformed line with its file name and rejection reason."""
    return aggregated.filter("reason <> ''").select(*_REJECTION_COLUMNS)


def line_counts(aggregated: DataFrame) -> LineCounts:
    """Count the accepted and rejected lines."""
    accepted_expr = (
        "coalesce(sum(entries) FILTER (WHERE is_service AND reason = ''), 0)"
    )
    return LineCounts(
        *aggregated.selectExpr(accepted_expr, "count_if(reason <> '')").first()
    )
