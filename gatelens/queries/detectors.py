"""Queries for the anomaly detection models (Gaussian density, mixture and regression) and their jobs."""

from pyspark.sql import DataFrame, SparkSession

from gatelens.functions.geometry import Axis
from gatelens.models import expectations, gaussian, mixture, regression
from gatelens.operators.points import with_log_features
from gatelens.operators.statistics import consumer_errors
from gatelens.plans.aggregation import AggregationOptions
from gatelens.plans.analysis import analyse_services
from gatelens.plans.anomalies import find_anomalies
from gatelens.plans.deployment import predict_services, train_models
from gatelens.queries import inputs
from gatelens.queries.counters import CONSUMER_ERROR_STATS_SQL
from gatelens.queries.features import MEMBERS
from gatelens.queries.inputs import (
    DENSITY_SQL,
    JSON_ENTRIES_CTE,
    MOMENTS_SQL,
    POINTS_CTE,
)
from gatelens.runtime import cached, checkpoint, new_scratch_path
from gatelens.sources.tables import read_table
from gatelens.sources.warehouse import Warehouse


def service_analysis_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full analysis on the old export and return the stored result for each service."""
    return analyse_services(
        read_table(spark, sf_dir, "service_export_old"), Warehouse.scratch(spark)
    )


def logs_to_anomalies_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the JSON logs into one-second intervals, then label and score services from the stored statistics."""
    log_dir = inputs.restore_json_log_files(spark, sf_dir)
    return find_anomalies(
        spark,
        AggregationOptions(
            log_dir, new_scratch_path(spark), interval=1, interval_count=10
        ),
    )


SERVICE_TOTALS = """
totals AS (
    SELECT service, sum(operation_count)::BIGINT AS query_count,
           count(*) FILTER (status_code <> 0) AS status_error_count,
           log10(query_count) AS q, log10(status_error_count + 1) AS s
    FROM entries WHERE service <> '' GROUP BY service HAVING query_count > 0)"""

LOGS_TO_ANOMALIES_JOB_SQL = f"""
WITH {JSON_ENTRIES_CTE}, {SERVICE_TOTALS}
SELECT totals.*, (q > 2.5 AND s / q > 0.7)::INT AS label, {DENSITY_SQL} FROM totals, (SELECT {MOMENTS_SQL} FROM totals)"""


def model_deploy_and_predict_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and publish models on the old export, then score the new export using only the published artifacts."""
    model_dir = new_scratch_path(spark)
    train_models(read_table(spark, sf_dir, "service_export_old"), model_dir)
    return predict_services(
        read_table(spark, sf_dir, "service_export_new"),
        model_dir,
        Warehouse.scratch(spark),
    )


def gaussian_density_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag outlier services, modelling traffic and failures as independent Gaussians."""
    points_df = inputs.points(spark, sf_dir)
    return gaussian.score_density(points_df, gaussian.fit_gaussian(points_df)).drop(
        "label", "cov_qs"
    )


GAUSSIAN_DENSITY_OUTLIERS_SQL = f"""
WITH {POINTS_CTE}
SELECT service, q, s, mean_q, mean_s, var_q, var_s, {DENSITY_SQL} FROM points, (SELECT {MOMENTS_SQL} FROM points)"""


def consumer_density_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag outlier consumers by the Gaussian density of their traffic and failures, excluding empty consumer IDs."""
    totals_df = consumer_errors(inputs.entries(spark, sf_dir)).select(
        "consumer", "query_sum", "status_error_sum"
    )
    points_df = checkpoint(
        with_log_features(
            totals_df.filter("consumer <> ''"), "query_sum", "status_error_sum"
        )
    )
    scored_df = gaussian.score_density(points_df, gaussian.fit_gaussian(points_df))
    return scored_df.select(*points_df.columns, "log_density", "is_outlier")


CONSUMER_DENSITY_OUTLIERS_SQL = f"""
WITH callers AS (
    SELECT consumer, query_sum, status_error_sum, log10(query_sum) AS q, log10(status_error_sum + 1) AS s
    FROM ({CONSUMER_ERROR_STATS_SQL}) WHERE consumer <> '')
SELECT callers.*, {DENSITY_SQL} FROM callers, (SELECT {MOMENTS_SQL} FROM callers)"""


def full_gaussian_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each service under a single Gaussian with full covariance."""
    points_df = inputs.points(spark, sf_dir)
    return gaussian.score_full_covariance(
        points_df, gaussian.fit_gaussian(points_df)
    ).drop("label")


FULL_GAUSSIAN_SCORES_SQL = f"""
WITH {POINTS_CTE},
model AS (
    SELECT *, var_q + 1e-6 AS a, var_s + 1e-6 AS d, a * d - cov_qs ^ 2 AS determinant
    FROM (SELECT {MOMENTS_SQL} FROM points))
SELECT service, q, s,
       (d * (q - mean_q) ^ 2 - 2 * cov_qs * (q - mean_q) * (s - mean_s) + a * (s - mean_s) ^ 2) / determinant
           AS squared_distance,
       -ln(2 * pi()) - ln(determinant) / 2 - squared_distance / 2 AS log_likelihood
FROM points, model"""


def mixture_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit Gaussian mixtures with one, two and three components and return their parameters."""
    with cached(inputs.points(spark, sf_dir)) as points_df:
        return mixture.describe_mixtures(spark, mixture.fit_mixtures(points_df))


def mixture_point_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each service's component and likelihood under each of the three mixtures."""
    with cached(inputs.points(spark, sf_dir)) as points_df:
        return mixture.score_mixtures(points_df, mixture.fit_mixtures(points_df)).drop(
            "label"
        )


def mixture_likelihood_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the three fitted mixtures on a 100 x 1000 grid for a contour plot."""
    with cached(inputs.points(spark, sf_dir)) as points_df:
        return mixture.likelihood_grid(
            spark, mixture.fit_mixtures(points_df), Axis(-1, 10, 100), Axis(-1, 5, 1000)
        )


def mixture_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify services with the three-component mixture and rank those with high traffic and low likelihood."""
    with cached(inputs.points(spark, sf_dir)) as points_df:
        return mixture.rank_anomalies(points_df, mixture.fit_detector(points_df)).drop(
            "label"
        )


def linear_regression_fits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit linear regressions of failures on traffic for the 'all', 'nonzero' and 'normal' training sets."""
    return regression.fit_lines(inputs.points(spark, sf_dir))


def linear_regression_residuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-service residuals for each linear regression of failures on traffic."""
    return regression.line_residuals(inputs.points(spark, sf_dir))


RESIDUALS = f"""{POINTS_CTE}, {MEMBERS},
lines AS (
    SELECT training_set, IF(min(q) = max(q), 0, regr_slope(s, q)) AS slope, avg(s) - slope * avg(q) AS intercept
    FROM members WHERE training_set IN ('all', 'nonzero', 'normal') GROUP BY training_set),
residuals AS (
    SELECT *, intercept + slope * q AS predicted_s, s - predicted_s AS residual
    FROM members JOIN lines USING (training_set))"""

LINEAR_REGRESSION_FITS_SQL = f"""
WITH {RESIDUALS}
SELECT training_set, count(*) AS points, slope, intercept, avg(residual ^ 2) AS mse,
       CASE WHEN min(s) < max(s) THEN 1 - mse / var_pop(s) END AS r_squared
FROM residuals GROUP BY training_set, slope, intercept"""

LINEAR_REGRESSION_RESIDUALS_SQL = f"""
WITH {RESIDUALS} SELECT training_set, service, q, s, predicted_s, residual FROM residuals"""


def gp_label_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a Gaussian process to the anomaly label and flag the services it predicts poorly."""
    with cached(inputs.points(spark, sf_dir)) as points_df:
        return expectations.predict_labels(points_df)


def gp_error_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict failures by traffic level, with a 95% interval, for each of three training sets."""
    with cached(inputs.points(spark, sf_dir)) as points_df:
        return expectations.failure_bands(expectations.fit_failure_models(points_df))


def gp_anomaly_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the expected and excess failures of each anomalous service, given its traffic."""
    with cached(inputs.points(spark, sf_dir)) as points_df:
        return expectations.excess_failures(
            points_df, expectations.fit_failure_models(points_df)
        )
