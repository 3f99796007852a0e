"""Report queries on each service's traffic and failure time series over the week."""

from pyspark.sql import DataFrame, SparkSession

from gatelens.models import gaussian, seasonal
from gatelens.operators import incidents, series
from gatelens.operators.counters import service_intervals
from gatelens.plans.time_series import store_time_series
from gatelens.queries import inputs
from gatelens.queries.inputs import (
    DENSITY_SQL,
    ENTRIES_CTE,
    MOMENTS_SQL,
    WEEK,
    intervals_sql,
)
from gatelens.sources.warehouse import Warehouse

WEEK_SERIES = f"""{ENTRIES_CTE}, {intervals_sql(300)},
in_week AS (SELECT * FROM service_intervals WHERE seconds >= 1709510400 AND seconds < 1709510400 + 604800),
series AS (
    SELECT service, seconds,
           coalesce(COLUMNS(['entries', 'query', 'check_error', 'quota_error', 'status_error']), 0)::BIGINT
    FROM (SELECT service, unnest(range(1709510400, 1709510400 + 604800, 300)) AS seconds
          FROM (SELECT DISTINCT service FROM in_week))
    LEFT JOIN in_week USING (service, seconds))"""

FAILING = f"""{ENTRIES_CTE}, {intervals_sql(300)},
failing AS (SELECT * FROM service_intervals WHERE status_error >= 3 AND status_error >= entries / 2)"""


def _week_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return series.period_intervals(inputs.request_log(spark, sf_dir), WEEK)


def weekly_time_series_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the week's gap-filled time series of five-minute counters per service."""
    return store_time_series(
        inputs.request_log(spark, sf_dir), WEEK, Warehouse.scratch(spark)
    )


WEEKLY_TIME_SERIES_JOB_SQL = f"WITH {WEEK_SERIES} SELECT * FROM series"


def daily_traffic_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute baseline traffic and failure statistics per service and hour of day."""
    return series.daily_profile(_week_intervals(spark, sf_dir), WEEK)


DAILY_TRAFFIC_PROFILE_SQL = f"""
WITH {WEEK_SERIES}
SELECT service, (seconds // 3600 % 24)::INT AS hour_of_day, avg(query) AS query_mean, stddev_pop(query) AS query_std,
       avg(status_error) AS failure_mean, stddev_pop(status_error) AS failure_std
FROM series GROUP BY ALL"""


def trailing_traffic_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute five-minute traffic z-scores against each service's trailing 24 hours to detect spikes and drops."""
    return series.trailing_z_scores(
        service_intervals(inputs.entries(spark, sf_dir), WEEK.interval), WEEK.interval
    )


TRAILING_TRAFFIC_SCORES_SQL = f"""
WITH {ENTRIES_CTE}, {intervals_sql(300)},
baselines AS (
    SELECT *, coalesce(list(query) OVER (PARTITION BY service ORDER BY seconds
                                         RANGE BETWEEN 86400 PRECEDING AND 300 PRECEDING), []) AS active
    FROM service_intervals)
SELECT service, seconds, query::BIGINT AS query, len(active) AS active_intervals,
       list_avg(list_resize(active, 288, 0)) AS baseline_mean,
       list_stddev_pop(list_resize(active, 288, 0)) AS baseline_std,
       (query - baseline_mean) / nullif(baseline_std, 0) AS z_score
FROM baselines"""


def per_service_interval_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a Gaussian density model to each service's history and flag outlier intervals."""
    return gaussian.score_service_history(
        service_intervals(inputs.entries(spark, sf_dir), WEEK.interval)
    )


PER_SERVICE_INTERVAL_OUTLIERS_SQL = f"""
WITH {ENTRIES_CTE}, {intervals_sql(300)},
history AS (
    SELECT service, seconds, log10(query) AS q, log10(status_error + 1) AS s
    FROM service_intervals WHERE service <> '' AND query > 0)
SELECT history.*, {DENSITY_SQL}
FROM history JOIN (SELECT service, {MOMENTS_SQL} FROM history GROUP BY service) USING (service)"""


def traffic_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each service's hourly traffic on day seven with a forecast from the first six days."""
    return seasonal.forecast_last_day(_week_intervals(spark, sf_dir), WEEK)


TRAFFIC_FORECAST_SQL = f"""
WITH {WEEK_SERIES}
SELECT service, (seconds // 3600 % 24)::INT AS hour_of_day,
       (sum(query) FILTER (seconds >= 1709510400 + 6 * 86400))::BIGINT AS actual,
       sum(query) FILTER (seconds < 1709510400 + 6 * 86400) / 6 AS forecast
FROM series GROUP BY service, hour_of_day QUALIFY sum(forecast) OVER (PARTITION BY service) > 0"""


def time_series_anomaly_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect periods of the week when a service's query or error counts deviate from its seasonal baseline."""
    return seasonal.detect_anomalous_periods(_week_intervals(spark, sf_dir), WEEK)


def error_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge consecutive failing intervals into incidents with a time range, counts and most frequent error code."""
    return incidents.error_episodes(inputs.entries(spark, sf_dir), WEEK.interval)


ERROR_EPISODES_SQL = f"""
WITH {FAILING},
starts AS (
    SELECT service, seconds AS start_seconds FROM failing
    WHERE (service, seconds - 300) NOT IN (SELECT (service, seconds) FROM failing)),
covered AS (
    SELECT timed.*, start_seconds
    FROM timed JOIN failing USING (service, seconds)
    ASOF JOIN starts ON timed.service = starts.service AND timed.seconds >= start_seconds),
leading_codes AS (
    SELECT service, start_seconds, status_code AS top_code FROM covered WHERE status_code <> 0
    GROUP BY service, start_seconds, status_code
    QUALIFY row_number() OVER (PARTITION BY service, start_seconds ORDER BY count(*) DESC, status_code) = 1)
SELECT service, start_seconds, max(seconds) + 300 AS end_seconds, count(*) AS entries,
       count(*) FILTER (status_code <> 0) AS failures, top_code
FROM covered JOIN leading_codes USING (service, start_seconds) GROUP BY ALL"""


def co_failing_service_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group services that fail in the same intervals, which suggests a common root cause."""
    return incidents.co_failing_groups(inputs.entries(spark, sf_dir), WEEK.interval)


CO_FAILING_SERVICE_GROUPS_SQL = f"""
WITH RECURSIVE {FAILING},
sized AS (SELECT service, seconds, count(*) OVER (PARTITION BY service) AS failing_intervals FROM failing),
linked AS (
    SELECT a.service, b.service AS other, a.failing_intervals
    FROM sized a JOIN sized b ON a.seconds = b.seconds AND a.service <> b.service
    GROUP BY a.service, b.service, a.failing_intervals, b.failing_intervals
    HAVING count(*) >= 2 AND 3 * count(*) >= a.failing_intervals + b.failing_intervals - count(*)),
reached AS (
    SELECT service, other FROM linked
    UNION SELECT reached.service, linked.other FROM reached JOIN linked ON reached.other = linked.service),
grouped AS (SELECT service, min(other) AS group_name, count(*) AS group_size FROM reached GROUP BY service)
SELECT service, group_name, group_size, count(*) AS links, failing_intervals
FROM grouped JOIN linked USING (service) GROUP BY ALL"""


def config_rollout_error_shift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare failure rates between consecutive service configurations to trace anomalies to rollouts."""
    return incidents.compare_rollout_failure_rates(
        inputs.entries(spark, sf_dir, "service_config_id", "received_at")
    )


CONFIG_ROLLOUT_ERROR_SHIFT_SQL = f"""
WITH {ENTRIES_CTE},
configs AS (
    SELECT service, service_config_id AS config_id, min(received_at) AS first_received, count(*) AS entries,
           count(*) FILTER (status_code <> 0) AS failures, failures / count(*) AS failure_rate
    FROM entries WHERE service_config_id <> '' GROUP BY service, config_id)
SELECT *, lag(config_id) OVER rollouts AS previous_config_id, lag(failure_rate) OVER rollouts AS previous_failure_rate
FROM configs WINDOW rollouts AS (PARTITION BY service ORDER BY first_received, config_id)"""
