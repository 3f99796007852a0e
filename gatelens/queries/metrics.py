"""Report queries on the metric values reported by operations."""

from pyspark.sql import DataFrame, SparkSession

from gatelens.operators import flatten, metrics
from gatelens.queries import inputs
from gatelens.queries.operations import OPERATIONS
from gatelens.sources.tables import read_table

POSITION = "entry_id, op_index, set_index, value_index"

METRIC_VALUES = f"""{OPERATIONS},
value_sets AS (
    SELECT entry_id, op_index, service, consumer, unnest(op.metric_value_sets, max_depth := 2),
           (generate_subscripts(op.metric_value_sets, 1) - 1)::INT AS set_index
    FROM listed_operations),
listed_values AS (
    SELECT *, money_value AS m, distribution_value AS d,
           [name FOR name IN [IF(bool_value IS NULL, NULL, 'BOOL'), IF(int64_value IS NULL, NULL, 'INT64'),
                              IF(double_value IS NULL, NULL, 'DOUBLE'), IF(money_value IS NULL, NULL, 'MONEY'),
                              IF(distribution_value IS NULL, NULL, 'DISTRIBUTION')] IF name IS NOT NULL] AS types,
           (coalesce(money_value.units, 0)::DECIMAL(29, 9)
            + coalesce(money_value.nanos, 0) * 0.000000001)::DECIMAL(28, 9) AS amount
    FROM (SELECT entry_id, op_index, set_index, service, consumer, coalesce(metric_name, '') AS metric_name,
                 unnest(metric_values, max_depth := 2), (generate_subscripts(metric_values, 1) - 1)::INT AS value_index
          FROM value_sets)),
values_once AS (SELECT * FROM listed_values QUALIFY row_number() OVER (PARTITION BY {POSITION}) = 1)"""

DISTRIBUTIONS = f"""{METRIC_VALUES},
unpacked AS (
    SELECT {POSITION}, service, metric_name, coalesce(d.count, 0) AS n, coalesce(d.mean, 0) AS mean,
           coalesce(d.minimum, 0) AS minimum, coalesce(d.maximum, 0) AS maximum,
           coalesce(d.sum_of_squared_deviation, 0) AS deviations, coalesce(d.bucket_counts, []) AS counts,
           d.linear_buckets AS lin, d.exponential_buckets AS expo, d.explicit_buckets AS listed,
           coalesce(d.explicit_buckets.bounds, []) AS bounds
    FROM values_once WHERE d IS NOT NULL),
distributions AS (
    SELECT *, (lin IS NOT NULL)::INT + (expo IS NOT NULL)::INT + (listed IS NOT NULL)::INT AS layouts,
           IF(listed IS NULL, coalesce(lin.num_finite_buckets, expo.num_finite_buckets, 0)::BIGINT + 2, len(bounds) + 1)
               AS buckets,
           CASE WHEN list_bool_or([NOT isfinite(x) FOR x IN [mean, minimum, maximum, deviations, lin.width, lin.offset,
                                                             expo.growth_factor, expo.scale] || bounds])
                THEN 'not_finite'
                WHEN n < 0 OR deviations < 0 OR lin.num_finite_buckets < 0 OR expo.num_finite_buckets < 0
                     OR list_min(counts) < 0 THEN 'negative'
                WHEN n = 0 AND (mean <> 0 OR deviations <> 0) THEN 'empty'
                WHEN len(counts) > 0 AND layouts <> 1 OR len(counts) = 0 AND layouts > 0 THEN 'pairing'
                WHEN lin IS NOT NULL AND coalesce(lin.width, 0) <= 0
                     OR expo IS NOT NULL AND (coalesce(expo.growth_factor, 0) <= 1 OR coalesce(expo.scale, 0) <= 0)
                     OR listed IS NOT NULL AND (bounds = [] OR bounds <> list_sort(list_distinct(bounds)))
                THEN 'layout'
                WHEN len(counts) > buckets THEN 'length'
                WHEN list_sum(counts) <> n THEN 'sum' END AS reason
    FROM unpacked)"""

BUCKETS = f"""{DISTRIBUTIONS},
histograms AS (
    SELECT *, ['-inf'::DOUBLE]
              || CASE WHEN lin IS NOT NULL THEN [coalesce(lin.offset, 0) + i * lin.width FOR i IN range(buckets - 1)]
                      WHEN expo IS NOT NULL THEN [expo.scale * expo.growth_factor ^ i FOR i IN range(buckets - 1)]
                      ELSE bounds END
              || ['inf'::DOUBLE] AS edges
    FROM distributions WHERE reason IS NULL AND len(counts) > 0),
listed_buckets AS (
    SELECT *, edges[bucket + 1] AS lower_bound, edges[bucket + 2] AS upper_bound,
           coalesce(counts[bucket + 1], 0) AS samples
    FROM (SELECT *, unnest(range(buckets))::INT AS bucket FROM histograms))"""


def flat_metric_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten metric values of all types into a single table with typed columns."""
    return flatten.flat_metric_values(inputs.request_log(spark, sf_dir))


FLAT_METRIC_VALUES_SQL = f"""
WITH {METRIC_VALUES}
SELECT {POSITION}, service, metric_name, coalesce(types[1], 'NONE') AS value_type, bool_value, int64_value,
       double_value, m.currency_code, CASE WHEN m IS NOT NULL THEN amount END AS money_amount,
       CASE WHEN d IS NOT NULL THEN coalesce(d.count, 0) END AS sample_count
FROM listed_values"""


def invalid_metric_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return metric values with an undefined metric name or a type that does not match the metric definition."""
    return metrics.invalid_values(
        inputs.request_log(spark, sf_dir),
        read_table(spark, sf_dir, "metric_definitions"),
    )


INVALID_METRIC_VALUES_SQL = f"""
WITH {METRIC_VALUES}
SELECT {POSITION}, service, v.metric_name,
       CASE WHEN defined.metric_name IS NULL THEN 'undefined' WHEN len(types) <> 1 THEN 'not_one_value'
            WHEN types[1] <> value_type THEN 'wrong_type' END AS reason
FROM values_once v LEFT JOIN metric_definitions defined ON v.metric_name = defined.metric_name
WHERE reason IS NOT NULL"""


def invalid_distributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return distributions that violate a schema constraint."""
    return metrics.invalid_distributions(inputs.request_log(spark, sf_dir))


INVALID_DISTRIBUTIONS_SQL = f"""
WITH {DISTRIBUTIONS} SELECT {POSITION}, reason FROM distributions WHERE reason IS NOT NULL"""


def distribution_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode linear, exponential and explicit histograms into one row per bucket, with its bounds."""
    return metrics.distribution_buckets(inputs.request_log(spark, sf_dir))


DISTRIBUTION_BUCKETS_SQL = f"""
WITH {BUCKETS} SELECT {POSITION}, bucket, lower_bound, upper_bound, samples FROM listed_buckets"""


def distribution_percentile_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute upper bounds for p50, p95 and p99 per service and metric, supporting mixed bucket layouts."""
    return metrics.percentile_bounds(inputs.request_log(spark, sf_dir))


DISTRIBUTION_PERCENTILE_BOUNDS_SQL = f"""
WITH {BUCKETS},
running AS (
    SELECT service, metric_name, upper_bound, sum(samples) OVER (PARTITION BY service, metric_name) AS total,
           100 * sum(samples) OVER (PARTITION BY service, metric_name ORDER BY upper_bound) AS held
    FROM listed_buckets WHERE n > 0)
SELECT service, metric_name, total::BIGINT AS samples, min(upper_bound) FILTER (held >= 50 * total) AS p50_bound,
       min(upper_bound) FILTER (held >= 95 * total) AS p95_bound,
       min(upper_bound) FILTER (held >= 99 * total) AS p99_bound
FROM running GROUP BY service, metric_name, total"""


def pooled_distribution_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate distributions into count, mean, variance, minimum and maximum per service and metric."""
    return metrics.pooled_distributions(inputs.request_log(spark, sf_dir))


POOLED_DISTRIBUTION_STATS_SQL = f"""
WITH {DISTRIBUTIONS},
centred AS (
    SELECT *, fsum(n * mean) OVER metric / sum(n) OVER metric AS pooled_mean
    FROM distributions WHERE reason IS NULL AND n > 0 WINDOW metric AS (PARTITION BY service, metric_name))
SELECT service, metric_name, count(*) AS distributions, sum(n)::BIGINT AS samples, pooled_mean,
       sum(deviations + n * (mean - pooled_mean) ^ 2) / samples AS pooled_variance,
       min(minimum) AS minimum, max(maximum) AS maximum
FROM centred GROUP BY service, metric_name, pooled_mean"""


def money_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact monetary totals per service, consumer and currency."""
    return metrics.money_totals(inputs.request_log(spark, sf_dir))


MONEY_TOTALS_SQL = f"""
WITH {METRIC_VALUES},
amounts AS (
    SELECT *, coalesce(m.currency_code, '') AS currency_code,
           regexp_full_match(currency_code, '[A-Z][A-Z][A-Z]') AND coalesce(m.nanos, 0) BETWEEN -999999999 AND 999999999
           AND coalesce(sign(m.units) * sign(m.nanos), 0) >= 0 AS sound
    FROM values_once WHERE m IS NOT NULL)
SELECT service, consumer, currency_code, count(*) FILTER (sound) AS valid_values,
       count(*) FILTER (NOT sound) AS invalid_values, coalesce(sum(amount) FILTER (sound), 0) AS total
FROM amounts GROUP BY ALL"""
