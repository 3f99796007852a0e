"""Queries for exploratory analysis and feature engineering on the stored service statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gatelens.operators import exploration, points
from gatelens.operators.exploration import (
    CANDIDATE_FEATURES,
    ERROR_KINDS,
    HISTOGRAM_FEATURES,
)
from gatelens.queries import inputs
from gatelens.queries.inputs import NEW_POINTS_CTE, POINTS_CTE, parse_number_sql
from gatelens.runtime import cached, checkpoint
from gatelens.sources.exports import (
    STATISTIC_COLUMNS,
    profile_columns,
    load_statistics,
    with_descriptive_names,
)
from gatelens.sources.tables import read_table
from gatelens.sources.warehouse import Warehouse

NUMBERS = f"""
numbers AS (
    SELECT service, {", ".join(f"{parse_number_sql(name)} AS {name}" for name in STATISTIC_COLUMNS)}
    FROM service_export_old WHERE service <> '')"""


def _feature_cells_sql(features: Sequence[str]) -> str:
    return f"""{NUMBERS},
features AS (SELECT * FROM unnest({list(features)}) WITH ORDINALITY AS listed(feature, place)),
cells AS (
    SELECT * FROM (SELECT service, unnest({list(features)}) AS feature, unnest([{", ".join(features)}]) AS x
                   FROM numbers)
    WHERE isfinite(x))"""


SCALED = f"""{_feature_cells_sql(CANDIDATE_FEATURES)},
scaled AS (
    SELECT service, feature, (x - min(x) OVER same) / nullif(max(x) OVER same - min(x) OVER same, 0) AS x
    FROM cells WINDOW same AS (PARTITION BY feature))"""


def load_service_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union both exports under a common typed schema, logging column types and unparsable values."""

    def load_export(name: str) -> DataFrame:
        export_df = read_table(spark, sf_dir, f"service_export_{name}")
        profile_columns(export_df)
        return with_descriptive_names(load_statistics(export_df)).selectExpr(
            f"'{name}' AS export_name", "*"
        )

    return load_export("old").union(load_export("new"))


def _load_export_sql(name: str, infix: str) -> str:
    count_exprs = (
        f"{parse_number_sql(f'{kind}{infix}_sum')} AS {kind}_error_count"
        for kind in ERROR_KINDS
    )
    ratio_exprs = (
        f"{parse_number_sql(f'{kind}{infix}_ratio')} AS {kind}_error_ratio"
        for kind in ERROR_KINDS
    )
    return f"""
SELECT '{name}' AS export_name, service, {parse_number_sql("query_sum")} AS query_count, {", ".join(count_exprs)},
       {parse_number_sql("query_per_interval")} AS query_per_interval, {parse_number_sql("query_dev")} AS query_deviation,
       {", ".join(ratio_exprs)}
FROM service_export_{name} WHERE service <> ''"""


LOAD_SERVICE_FEATURES_SQL = (
    f"{_load_export_sql('old', '')} UNION ALL {_load_export_sql('new', '_error')}"
)


def feature_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute 20-bin histograms of query counts, error counts and error ratios across services."""
    return exploration.histograms(inputs.load_export_statistics(spark, sf_dir))


def log_feature_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the feature histograms on a log scale to make heavy-tailed counts readable."""
    return exploration.histograms(
        inputs.load_export_statistics(spark, sf_dir), logarithmic=True
    )


def _histograms_sql(values_sql: str) -> str:
    return f"""
WITH {_feature_cells_sql(HISTOGRAM_FEATURES)}, observed AS ({values_sql}),
ranges AS (
    SELECT feature, IF(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS lo, max(x) + margin AS hi
    FROM observed GROUP BY feature),
counts AS (
    SELECT feature, least(19, floor(20 * (x - lo) / (hi - lo)))::INT AS bin, count(*) AS services
    FROM observed JOIN ranges USING (feature) GROUP BY ALL)
SELECT feature, bin, lo + bin * (hi - lo) / 20 AS bin_low, lo + (bin + 1) * (hi - lo) / 20 AS bin_high,
       coalesce(services, 0) AS services
FROM (SELECT *, unnest(range(20))::INT AS bin FROM ranges) LEFT JOIN counts USING (feature, bin)"""


FEATURE_HISTOGRAMS_SQL = _histograms_sql("SELECT feature, x FROM cells")
LOG_FEATURE_HISTOGRAMS_SQL = _histograms_sql(
    "SELECT feature, log10(x + 1) AS x FROM cells WHERE cells.x > -1"
)


def min_max_scaled_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each service's five candidate features, min-max scaled to [0, 1]."""
    scaled_df = exploration.min_max_scaled(inputs.load_export_statistics(spark, sf_dir))
    return scaled_df.withColumnsRenamed(
        {name: f"scaled_{name}" for name in CANDIDATE_FEATURES}
    )


MIN_MAX_SCALED_FEATURES_SQL = f"""
WITH {SCALED}
SELECT service, {", ".join(f"max(x) FILTER (feature = '{name}') AS scaled_{name}" for name in CANDIDATE_FEATURES)}
FROM numbers LEFT JOIN scaled USING (service) GROUP BY service"""


def scaled_feature_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each scaled feature."""
    with cached(
        inputs.load_export_statistics(spark, sf_dir).select(
            "service", *CANDIDATE_FEATURES
        )
    ) as features_df:
        return checkpoint(exploration.summary(exploration.min_max_scaled(features_df)))


SCALED_FEATURE_SUMMARY_SQL = f"""
WITH {SCALED}
SELECT feature, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM features LEFT JOIN scaled USING (feature) GROUP BY feature"""


def approx_feature_quartiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile all nine stored statistics, using approximate quartiles for speed."""
    return exploration.approximate_summary(
        inputs.load_export_statistics(spark, sf_dir), STATISTIC_COLUMNS
    )


def feature_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise correlations of the candidate features to identify redundant model inputs."""
    return exploration.correlations(inputs.load_export_statistics(spark, sf_dir))


FEATURE_CORRELATIONS_SQL = f"""
WITH {_feature_cells_sql(CANDIDATE_FEATURES)},
pairs AS (
    SELECT a.feature AS row_feature, b.feature AS column_feature FROM features a JOIN features b ON a.place > b.place),
observed AS (
    SELECT a.feature AS row_feature, b.feature AS column_feature, a.x, b.x AS y
    FROM cells a JOIN cells b USING (service))
SELECT row_feature, column_feature, count(x) AS services,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs LEFT JOIN observed USING (row_feature, column_feature) GROUP BY ALL"""


def services_with_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the services with check errors, quota errors or failed requests."""
    return exploration.services_with_errors(
        inputs.load_export_statistics(spark, sf_dir)
    )


SERVICES_WITH_ERRORS_SQL = f"""
WITH {NUMBERS}
SELECT * FROM (
    SELECT unnest(['check', 'quota', 'status']) AS error_kind, service,
           unnest([check_sum, quota_sum, status_sum]) AS error_count, query_sum AS query_count,
           unnest([check_ratio, quota_ratio, status_ratio]) AS error_ratio
    FROM numbers)
WHERE isfinite(error_count) AND error_count <> 0"""


def rule_labelled_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each service's two log-transformed features and its rule-based label."""
    return points.labelled_services(
        inputs.load_export_statistics(spark, sf_dir)
    ).select("service", "q", "s", "label", "usable")


RULE_LABELLED_POINTS_SQL = f"""
WITH {NUMBERS}
SELECT service,
       CASE WHEN query_sum = 0 THEN '-inf'::DOUBLE
            WHEN isfinite(query_sum) AND query_sum > 0 THEN log10(query_sum) END AS q,
       CASE WHEN isfinite(status_sum) AND status_sum >= 0 THEN log10(status_sum + 1) END AS s,
       CASE WHEN q + s IS NOT NULL THEN (q > 2.5 AND s / q > 0.7)::INT END AS label,
       coalesce(isfinite(q) AND isfinite(s), false) AS usable
FROM numbers"""


def training_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the overlapping training sets and return their sizes and centroids."""
    members_df = points.explode_training_sets(inputs.points(spark, sf_dir))
    return points.summarise_training_sets(
        Warehouse.scratch(spark).replace("training_sets", members_df, "training_set")
    )


MEMBERS = """
training_sets AS (SELECT unnest(['all', 'normal', 'anomalous', 'nonzero', 'nonzero_normal']) AS training_set),
members AS (
    SELECT * FROM training_sets JOIN points
    ON CASE training_set WHEN 'all' THEN true WHEN 'normal' THEN label = 0 WHEN 'anomalous' THEN label = 1
                         WHEN 'nonzero' THEN s > 0 ELSE s > 0 AND label = 0 END)"""

TRAINING_SETS_SQL = f"""
WITH {POINTS_CTE}, {MEMBERS}
SELECT training_set, count(q) AS points, count(*) FILTER (label = 1) AS anomalous_points,
       avg(q) AS mean_q, avg(s) AS mean_s
FROM training_sets LEFT JOIN members USING (training_set) GROUP BY training_set"""


def point_scatter_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count services per grid cell for a binned scatter plot of traffic against failures."""
    return points.scatter_grid(inputs.points(spark, sf_dir))


POINT_SCATTER_GRID_SQL = f"""
WITH {POINTS_CTE}
SELECT floor(10 * q)::INT AS q_cell, floor(10 * s)::INT AS s_cell, count(*) AS points,
       count(*) FILTER (label = 1) AS anomalous_points
FROM points GROUP BY ALL"""


def anomaly_label_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the two exports and classify each service anomaly as 'new', 'persisting', 'recovered' or 'gone'."""
    return points.label_changes(
        inputs.points(spark, sf_dir), inputs.points(spark, sf_dir, "new")
    )


ANOMALY_LABEL_CHANGES_SQL = f"""
WITH {POINTS_CTE}, {NEW_POINTS_CTE}
SELECT service,
       CASE WHEN n.label IS NULL THEN 'gone' WHEN n.label = 0 THEN 'recovered'
            WHEN o.label = 1 THEN 'persisting' ELSE 'new' END AS transition,
       o.q AS old_q, o.s AS old_s, n.q AS new_q, n.s AS new_s
FROM points o FULL JOIN new_points n USING (service) WHERE 1 IN (o.label, n.label)"""
