"""Queries that cluster services by traffic and failures, or compute their outlier scores."""

from pyspark.sql import DataFrame, SparkSession

from gatelens.functions.numbers import double
from gatelens.models import cluster_scores, gaussian, kmeans, local_outliers
from gatelens.models.dbscan import Dbscan
from gatelens.models.silhouette import silhouette
from gatelens.operators.points import detector_scores
from gatelens.operators.tiles import count_neighbours
from gatelens.queries import inputs
from gatelens.queries.inputs import DENSITY_SQL, MOMENTS_SQL, NEW_POINTS_CTE, POINTS_CTE
from gatelens.runtime import cached

DBSCAN = Dbscan(radius=0.6, min_points=3)

NEIGHBOURS = f"""{POINTS_CTE},
near AS MATERIALIZED (
    SELECT a.service, b.service AS other FROM points a JOIN points b ON sqrt((a.q - b.q) ^ 2 + (a.s - b.s) ^ 2) <= 0.6),
crowds AS (SELECT service, count(*) AS neighbours, neighbours >= 3 AS is_core FROM near GROUP BY service)"""


def radius_neighbour_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each service's exact neighbour count within the DBSCAN radius and flag core points."""
    counts_df = count_neighbours(inputs.points(spark, sf_dir), DBSCAN.radius)
    return counts_df.selectExpr(
        "service",
        "q",
        "s",
        "neighbours",
        f"neighbours >= {DBSCAN.min_points} AS is_core",
    )


RADIUS_NEIGHBOUR_COUNTS_SQL = f"""
WITH {NEIGHBOURS} SELECT service, q, s, neighbours, is_core FROM points JOIN crowds USING (service)"""


def dbscan_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster services with DBSCAN and identify noise points."""
    with cached(inputs.points(spark, sf_dir)) as points_df:
        return DBSCAN.cluster(points_df).drop("label")


def dbscan_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return DBSCAN cluster and noise counts, with agreement scores against the rule-based labels."""
    with cached(inputs.points(spark, sf_dir)) as points_df:
        return cluster_scores.ClusterAgreement(
            DBSCAN.cluster(points_df)
        ).quality_scores()


def dbscan_adjusted_mutual_information(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the adjusted mutual information between DBSCAN clusters and the rule-based labels."""
    with cached(inputs.points(spark, sf_dir)) as points_df:
        return cluster_scores.ClusterAgreement(
            DBSCAN.cluster(points_df)
        ).adjusted_mutual_information()


def dbscan_silhouette(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the silhouette score of the DBSCAN clusters."""
    with cached(inputs.points(spark, sf_dir)) as points_df:
        return silhouette(DBSCAN.cluster(points_df))


def detector_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute classification metrics for the Gaussian density and DBSCAN detectors against the rule-based labels."""
    with cached(inputs.points(spark, sf_dir)) as points_df:
        flagged_df = gaussian.score_density(
            DBSCAN.flag_noise(points_df, "is_noise"), gaussian.fit_gaussian(points_df)
        )
        return detector_scores(flagged_df, density="is_outlier", dbscan="is_noise")


DETECTOR_EVALUATION_SQL = f"""
WITH {NEIGHBOURS},
flags AS (
    SELECT 'density' AS detector, label, is_outlier AS flagged
    FROM (SELECT label, {DENSITY_SQL} FROM points, (SELECT {MOMENTS_SQL} FROM points))
    UNION ALL
    SELECT 'dbscan', label,
           service NOT IN (SELECT near.service FROM near JOIN crowds ON other = crowds.service WHERE is_core)
    FROM points)
SELECT detector, count(*) FILTER (flagged AND label = 1) AS tp, count(*) FILTER (flagged AND label = 0) AS fp,
       count(*) FILTER (NOT flagged AND label = 1) AS fn, count(*) FILTER (NOT flagged AND label = 0) AS tn,
       (tp + tn) / nullif(count(label), 0) AS accuracy, tp / nullif(tp + fp, 0) AS precision_score,
       tp / nullif(tp + fn, 0) AS recall_score
FROM (SELECT unnest(['density', 'dbscan']) AS detector) LEFT JOIN flags USING (detector) GROUP BY detector"""


def local_outlier_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the local outlier factor (LOF) of each service."""
    return local_outliers.local_outlier_factors(inputs.points(spark, sf_dir)).drop(
        "label"
    )


def _assign_clusters(points_df: DataFrame, centres: kmeans.Centres) -> DataFrame:
    columns = ("service", "q", "s", "cluster", "centre_q", "centre_s")
    return centres.assign(points_df).selectExpr(
        *columns, f"{double(centres.inertia)} AS inertia"
    )


def kmeans_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group services into four clusters with k-means."""
    with cached(inputs.points(spark, sf_dir)) as points_df:
        return _assign_clusters(points_df, kmeans.fit_kmeans(points_df))


def minibatch_kmeans_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group services into four clusters with mini-batch k-means."""
    with cached(inputs.points(spark, sf_dir)) as points_df:
        return _assign_clusters(points_df, kmeans.fit_minibatch_kmeans(points_df))


def kmeans_centre_matching(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match full-batch and mini-batch k-means centres, and count the services whose assignments differ."""
    with cached(inputs.points(spark, sf_dir)) as points_df:
        return kmeans.match_centres(
            points_df,
            kmeans.fit_kmeans(points_df),
            kmeans.fit_minibatch_kmeans(points_df),
        )


def nearest_centre_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each service in the new export to the nearest class centroid from the old export."""
    return kmeans.assign_nearest_behaviour(
        inputs.points(spark, sf_dir), inputs.points(spark, sf_dir, "new")
    )


NEAREST_CENTRE_ASSIGNMENT_SQL = f"""
WITH {POINTS_CTE}, {NEW_POINTS_CTE},
centres AS (
    SELECT CASE WHEN label = 1 THEN 'anomalous' WHEN s = 0 THEN 'error_free' ELSE 'ordinary' END AS centre,
           avg(q) AS mean_q, avg(s) AS mean_s
    FROM points GROUP BY centre)
SELECT service, q, s, centre, sqrt((q - mean_q) ^ 2 + (s - mean_s) ^ 2) AS distance FROM new_points, centres
QUALIFY row_number() OVER (PARTITION BY service ORDER BY distance, centre) = 1"""
