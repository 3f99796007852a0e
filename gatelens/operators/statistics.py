"""Statistics per service and per consumer, rolled up from their interval counters.

Minimums and maximums cover only the intervals present in the data; empty intervals are not zero-filled. Means
divide by the configured interval count, regardless of how many intervals are present.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelens.functions.numbers import count_ratio
from gatelens.operators.counters import COUNTERS, ERROR_COUNTERS, operation_consumers

SERVICE_STATS_COLUMNS = (
    "service",
    *(f"{name}_sum" for name in COUNTERS),
    "query_per_interval",
    "query_dev",
    *(f"{name}_ratio" for name in ERROR_COUNTERS),
)
CONSUMER_STATS_COLUMNS = ("consumer", "query_sum", "query_per_interval", "query_dev")


def service_stats(intervals: DataFrame, interval_count: int) -> DataFrame:
    """Compute counter totals, the mean and relative range of queries, and error ratios per service.

    Ratios are NaN or Infinity for a service with no queries.
    """
    return _aggregate_service_stats(intervals, interval_count, _relative_range("query"))


def aggregate_service_spans(intervals: DataFrame, span_expr: str) -> DataFrame:
    """Pre-aggregate counter sums and min/max query counts by service and the SQL expression ``span_expr``."""
    return intervals.groupBy(F.expr(f"{span_expr} AS span"), "service").agg(
        *(F.sum(name).alias(name) for name in COUNTERS),
        F.min("query").alias("quietest"),
        F.max("query").alias("busiest"),
    )


def service_stats_from_spans(spans: DataFrame, interval_count: int) -> DataFrame:
    """Compute the same result as :func:`service_stats` from the output of :func:`aggregate_service_spans`."""
    return _aggregate_service_stats(
        spans, interval_count, _relative_range("query", low="quietest", high="busiest")
    )


def consumer_stats(intervals: DataFrame, interval_count: int) -> DataFrame:
    """Compute the total, mean and relative range of queries per consumer."""
    return intervals.groupBy("consumer").agg(
        F.expr("double(sum(query)) AS query_sum"),
        _mean_per_interval("query", interval_count).alias("query_per_interval"),
        _relative_range("query").alias("query_dev"),
    )


def counter_summary(long_df: DataFrame, interval_count: int) -> DataFrame:
    """Compute the min, max, total, mean and relative range of each counter in the long-format table."""
    return long_df.groupBy("entity_type", "entity_name", "field_name").agg(
        F.min("field_value").alias("min_value"),
        F.max("field_value").alias("max_value"),
        F.sum("field_value").alias("total"),
        _mean_per_interval("field_value", interval_count).alias("mean_per_interval"),
        _relative_range("field_value").alias("deviation"),
    )


def consumer_errors(entries: DataFrame) -> DataFrame:
    """Compute query counts, error counts and error ratios per consumer.

    An entry's errors count once for each of its distinct consumers.
    """
    queries = operation_consumers(entries).selectExpr("consumer", "1 AS query")
    errors = entries.filter(
        "check_error_count > 0 OR quota_error_count > 0 OR status_code <> 0"
    ).selectExpr(
        "explode(array_distinct(transform(consumers, name -> coalesce(name, '')))) AS consumer",
        "check_error_count AS check_error",
        "quota_error_count AS quota_error",
        "int(status_code <> 0) AS status_error",
    )
    totals = (
        queries.unionByName(errors, allowMissingColumns=True)
        .groupBy("consumer")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}_sum") for name in COUNTERS))
    )
    return totals.selectExpr(
        "*", *(f"{name}_sum / query_sum AS {name}_ratio" for name in ERROR_COUNTERS)
    )


def top_consumers(entries: DataFrame, limit: int = 5) -> DataFrame:
    """Return each service's top consumers by query count, with their failed queries and query share.

    Spark applies the rank filter within each task before shuffling by service, so a service with millions
    of consumers is never ranked in full by a single task.
    """
    consumer_counts = (
        operation_consumers(entries, "service", "status_code")
        .groupBy("service", "consumer")
        .agg(
            F.expr("count(*) AS queries"),
            F.expr("count_if(status_code <> 0) AS failed_queries"),
        )
    )
    rank_window = Window.partitionBy("service").orderBy(F.desc("queries"), "consumer")
    ranked = consumer_counts.withColumn(
        "consumer_rank", F.row_number().over(rank_window)
    )
    totals = entries.groupBy("service").agg(
        F.expr("sum(operation_count) AS service_queries")
    )
    return (
        ranked.filter(f"consumer_rank <= {limit}")
        .join(totals, "service")
        .withColumn("query_share", F.expr("queries / service_queries"))
        .select(
            "service",
            "consumer_rank",
            "consumer",
            "queries",
            "failed_queries",
            "query_share",
        )
    )


def _aggregate_service_stats(
    df: DataFrame, interval_count: int, relative_range: Column
) -> DataFrame:
    return df.groupBy("service").agg(
        *(F.expr(f"double(sum({name})) AS {name}_sum") for name in COUNTERS),
        _mean_per_interval("query", interval_count).alias("query_per_interval"),
        relative_range.alias("query_dev"),
        *(
            F.expr(f"{count_ratio(f'sum({name})', 'sum(query)')} AS {name}_ratio")
            for name in ERROR_COUNTERS
        ),
    )


def _mean_per_interval(counter: str, interval_count: int) -> Column:
    if interval_count < 1:
        raise ValueError(f"the interval count must be at least 1, not {interval_count}")
    return F.expr(f"sum({counter}) / {interval_count}")


def _relative_range(
    counter: str, low: str | None = None, high: str | None = None
) -> Column:
    """Return ``(max - min) / sum`` of a counter across intervals, or 0 if the sum is 0."""
    return F.expr(
        f"coalesce(try_divide(max({high or counter}) - min({low or counter}), sum({counter})), 0D)"
    )
