"""Validate and aggregate the metric values reported by operations.

Redelivered entries are counted once. Deduplication runs after projecting the relevant values, so full entries
are never shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.functions.metrics import (
    BUCKET_LAYOUTS,
    VALUE_TYPES,
    bucket_edge,
    distribution_violation,
    edge_count,
    count_non_null_fields,
    is_valid_money,
    money_amount,
    value_type,
)
from gatelens.operators.flatten import VALUE_POSITION, metric_values
from gatelens.operators.lookups import join_lookup
from gatelens.operators.quantiles import values_at_ranks
from gatelens.runtime import checkpoint, compute_once

_METRIC_KEYS = ("service", "metric_name")
_BUCKET_BATCH_SIZE = 1 << 16


def invalid_values(request_log: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return values that reference an undefined metric, don't set exactly one field, or have the wrong type."""
    values = metric_values(request_log).selectExpr(
        *VALUE_POSITION,
        *_METRIC_KEYS,
        f"{count_non_null_fields('value', *VALUE_TYPES)} AS fields",
        f"{value_type('value')} AS reported_type",
    )
    expected_types = definitions.selectExpr(
        "metric_name", "value_type", "true AS defined"
    )
    reason = """CASE WHEN defined IS NULL THEN 'undefined'
                     WHEN fields <> 1 THEN 'not_one_value'
                     WHEN reported_type <> value_type THEN 'wrong_type' END AS reason"""
    validated = join_lookup(values, expected_types, ["metric_name"], "left").selectExpr(
        *VALUE_POSITION, *_METRIC_KEYS, reason
    )
    return validated.filter("reason IS NOT NULL").distinct()


def invalid_distributions(request_log: DataFrame) -> DataFrame:
    """Return the position of each inconsistent distribution and the first rule it violates."""
    return (
        _extract_distributions(request_log)
        .filter("reason IS NOT NULL")
        .select(*VALUE_POSITION, "reason")
        .distinct()
    )


def distribution_buckets(request_log: DataFrame) -> DataFrame:
    """Explode valid histograms of any bucket layout into one row per bucket with explicit bounds.

    The bucket count comes from the log and may be huge, so buckets are distributed across tasks in chunks. In the
    largest layout, the overflow bucket's index (2^31) doesn't fit the int column ``bucket`` and becomes null.
    """
    last_bucket = f"bigint({edge_count('histogram')})"
    batch_size = _BUCKET_BATCH_SIZE
    return (
        _extract_histograms(request_log)
        .selectExpr(
            "*", f"explode(sequence(0L, {last_bucket}, {batch_size}L)) AS chunk"
        )
        .distinct()
        .selectExpr(
            "*",
            f"explode(sequence(chunk, least(chunk + {batch_size - 1}, {last_bucket}))) AS bucket",
        )
        .selectExpr(
            *VALUE_POSITION,
            "try_cast(bucket AS int) AS bucket",
            f"{bucket_edge('histogram', 'bucket - 1')} AS lower_bound",
            f"{bucket_edge('histogram', 'bucket')} AS upper_bound",
            "coalesce(get(histogram.bucket_counts, try_cast(bucket AS int)), 0) AS samples",
        )
    )


def percentile_bounds(
    request_log: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Return the smallest bucket upper bound that covers each percentile, per service and metric."""
    buckets = checkpoint(
        _extract_histograms(request_log, *_METRIC_KEYS)
        .distinct()
        .selectExpr("*", "posexplode(histogram.bucket_counts) AS (bucket, samples)")
        .filter("samples > 0")
        .groupBy(
            *_METRIC_KEYS, F.expr(f"{bucket_edge('histogram', 'bucket')} AS value")
        )
        .agg(F.expr("sum(samples) AS weight"))
    )
    ranks = {
        f"p{percentile}_bound": f"ceil(total * 0.01 * {percentile})"
        for percentile in percentiles
    }
    return values_at_ranks(buckets, _METRIC_KEYS, ranks).withColumnRenamed(
        "total", "samples"
    )


def pooled_distributions(request_log: DataFrame) -> DataFrame:
    """Compute the pooled count, mean, population variance, minimum and maximum per service and metric.

    Means are centred on an initial estimate of the pooled mean, which keeps the variance numerically stable when
    the means are large relative to the spread.
    """
    stat_fields = ("count", "mean", "sum_of_squared_deviation", "minimum", "maximum")
    stats = checkpoint(
        _extract_distributions(request_log)
        .filter("distribution.count > 0 AND reason IS NULL")
        .selectExpr(
            *VALUE_POSITION,
            *_METRIC_KEYS,
            *(f"coalesce(distribution.{name}, 0) AS {name}" for name in stat_fields),
        )
        .distinct()
        .drop(*VALUE_POSITION)
    )
    initial_means = checkpoint(
        stats.groupBy(*_METRIC_KEYS).agg(
            F.expr("sum(count * mean) / sum(count) AS centre")
        )
    )
    mean_offset = "sum(count * (mean - centre)) / sum(count)"
    second_moment = (
        "sum(sum_of_squared_deviation + count * pow(mean - centre, 2)) / sum(count)"
    )
    return (
        join_lookup(stats, initial_means, _METRIC_KEYS)
        .groupBy(*_METRIC_KEYS)
        .agg(
            F.expr("count(*) AS distributions"),
            F.expr("sum(count) AS samples"),
            F.expr(f"first(centre) + {mean_offset} AS pooled_mean"),
            F.expr(
                f"greatest({second_moment} - pow({mean_offset}, 2), 0) AS pooled_variance"
            ),
            F.expr("min(minimum) AS minimum"),
            F.expr("max(maximum) AS maximum"),
        )
    )


def money_totals(request_log: DataFrame) -> DataFrame:
    """Sum valid amounts exactly and count valid and malformed ones, per service, consumer and currency."""
    return (
        metric_values(request_log, "consumer_project_id")
        .filter("value.money_value IS NOT NULL")
        .selectExpr(
            *VALUE_POSITION,
            "service",
            "coalesce(consumer_project_id, '') AS consumer",
            "coalesce(value.money_value.currency_code, '') AS currency_code",
            f"IF({is_valid_money('value.money_value')}, {money_amount('value.money_value')}, NULL) AS amount",
        )
        .distinct()
        .groupBy("service", "consumer", "currency_code")
        .agg(
            F.expr("count(amount) AS valid_values"),
            F.expr("count_if(amount IS NULL) AS invalid_values"),
            F.expr("coalesce(sum(amount), 0) AS total"),
        )
    )


def _extract_distributions(request_log: DataFrame) -> DataFrame:
    values = metric_values(request_log).filter("value.distribution_value IS NOT NULL")
    distributions = values.selectExpr(
        *VALUE_POSITION, *_METRIC_KEYS, "value.distribution_value AS distribution"
    )
    return compute_once(distributions, reason=distribution_violation("distribution"))


def _extract_histograms(request_log: DataFrame, *extra_cols: str) -> DataFrame:
    fields = ", ".join(
        f"distribution.{field}" for field in ("bucket_counts", *BUCKET_LAYOUTS)
    )
    valid = _extract_distributions(request_log).filter(
        "size(distribution.bucket_counts) > 0 AND reason IS NULL"
    )
    return valid.selectExpr(
        *VALUE_POSITION, *extra_cols, f"struct({fields}) AS histogram"
    )
