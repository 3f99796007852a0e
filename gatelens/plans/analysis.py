"""Analysis job: profiles stored service statistics, fits every model family and scores each service."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from gatelens.functions.numbers import double
from gatelens.models import expectations, kmeans, mixture
from gatelens.models.cluster_scores import ClusterAgreement
from gatelens.models.dbscan import NOISE, Dbscan
from gatelens.models.gaussian import (
    OUTLIER_DENSITY,
    Gaussian,
    fit_gaussian,
    score_density,
)
from gatelens.models.regression import expected_failures, fit_lines
from gatelens.models.silhouette import silhouette
from gatelens.operators import exploration
from gatelens.operators.points import (
    MANUAL_RULE,
    AnomalyRule,
    detector_scores,
    service_points,
    unusable_rows,
)
from gatelens.runtime import cached, checkpoint, run_concurrently, create_small_df
from gatelens.sources.exports import (
    profile_columns,
    load_statistics,
    cast_statistics,
    with_descriptive_names,
)
from gatelens.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

VERDICTS_TABLE = "service_verdicts"
_PREVIEW_ROWS = 5


@dataclass(frozen=True)
class AnalysisOptions:
    """Configuration for the analysis job: labelling rule, outlier density threshold and clustering parameters."""

    rule: AnomalyRule = MANUAL_RULE
    outlier_density: float = OUTLIER_DENSITY
    dbscan: Dbscan = Dbscan()
    clusters: int = 4

    def __post_init__(self) -> None:
        if not self.outlier_density > 0 or self.clusters < 1:
            raise ValueError(
                "the density threshold must be positive and the clusters at least 1"
            )


def analyse_services(
    export: DataFrame, warehouse: Warehouse, options: AnalysisOptions | None = None
) -> DataFrame:
    """Overwrite the exploration, model and verdict tables, and return the per-service verdicts.

    The model families are independent, so their Spark jobs run concurrently.
    """
    options = options or AnalysisOptions()
    with cached(load_statistics(export)) as statistics, cached(
        service_points(statistics, options.rule)
    ) as points:
        gaussian = fit_gaussian(points)
        clustered, centres, mixtures, gp_predictions, *_ = run_concurrently(
            warehouse.spark,
            partial(_run_dbscan, points, options.dbscan, warehouse),
            partial(_fit_kmeans, points, options.clusters, warehouse),
            partial(_fit_gaussian_mixtures, points, warehouse),
            partial(_fit_label_gp, points, warehouse),
            partial(_fit_failure_gps, points, warehouse),
            partial(
                _fit_closed_form_models,
                points,
                gaussian,
                options.outlier_density,
                warehouse,
            ),
            partial(_write_input_profile, export, statistics, warehouse),
            partial(_write_exploration_tables, statistics, warehouse),
        )
        flagged = clustered.selectExpr(
            *points.columns, f"cluster = {NOISE} AS dbscan_noise"
        )
        predicted = flagged.join(
            gp_predictions.select("service", "prediction"), "service"
        )
        scored = centres.assign(
            score_density(predicted, gaussian, options.outlier_density)
        )
        verdicts = mixture.with_log_likelihood(
            scored, mixtures.get(mixture.DETECTOR_COMPONENTS), "mixed"
        ).selectExpr(
            *points.columns,
            "is_outlier AS density_outlier",
            "dbscan_noise",
            f"s - {expected_failures(gaussian)} AS residual",
            "cluster AS kmeans_cluster",
            "mixed AS mixture_log_likelihood",
            "prediction AS gp_prediction",
        )
        stored = warehouse.replace(VERDICTS_TABLE, verdicts)
    warehouse.replace(
        "detector_scores",
        detector_scores(stored, density="density_outlier", dbscan="dbscan_noise"),
    )
    return stored


def _write_input_profile(
    export: DataFrame, statistics: DataFrame, warehouse: Warehouse
) -> None:
    warehouse.replace("columns", profile_columns(export))
    preview = warehouse.replace(
        "preview",
        with_descriptive_names(statistics).orderBy("service").limit(_PREVIEW_ROWS),
    )
    for row in preview.collect():
        logger.info("preview: %s", row.asDict())
    warehouse.replace("rows_without_point", unusable_rows(cast_statistics(export)))


def _write_exploration_tables(statistics: DataFrame, warehouse: Warehouse) -> None:
    warehouse.replace("histograms", exploration.histograms(statistics))
    warehouse.replace(
        "log_histograms", exploration.histograms(statistics, logarithmic=True)
    )
    warehouse.replace(
        "scaled_summary", exploration.summary(exploration.min_max_scaled(statistics))
    )
    warehouse.replace("correlations", exploration.correlations(statistics))


def _fit_closed_form_models(
    points: DataFrame, gaussian: Gaussian, outlier_density: float, warehouse: Warehouse
) -> None:
    threshold_df = create_small_df(
        warehouse.spark, [(outlier_density,)], "threshold double"
    )
    warehouse.replace("density_model", gaussian.attach(threshold_df))
    warehouse.replace("regression_lines", fit_lines(points))


def _run_dbscan(points: DataFrame, dbscan: Dbscan, warehouse: Warehouse) -> DataFrame:
    clustered = checkpoint(dbscan.cluster(points))
    agreement = ClusterAgreement(clustered)
    param_columns = (
        f"{double(dbscan.radius)} AS radius",
        f"{dbscan.min_points} AS min_points",
    )
    warehouse.replace(
        "dbscan_scores", agreement.quality_scores().selectExpr(*param_columns, "*")
    )
    warehouse.replace(
        "dbscan_mutual_information", agreement.adjusted_mutual_information()
    )
    warehouse.replace("dbscan_silhouette", silhouette(clustered))
    return clustered


def _fit_kmeans(
    points: DataFrame, clusters: int, warehouse: Warehouse
) -> kmeans.Centres:
    centres = kmeans.fit_kmeans(points, clusters)
    minibatch_centres = kmeans.fit_minibatch_kmeans(points, clusters)
    warehouse.replace("kmeans_centres", kmeans.cluster_sizes(points, centres))
    warehouse.replace(
        "minibatch_centres", kmeans.cluster_sizes(points, minibatch_centres)
    )
    return centres


def _fit_gaussian_mixtures(
    points: DataFrame, warehouse: Warehouse
) -> dict[int, mixture.Mixture]:
    mixtures = mixture.fit_mixtures(points)
    warehouse.replace("mixtures", mixture.describe_mixtures(warehouse.spark, mixtures))
    return mixtures


def _fit_label_gp(points: DataFrame, warehouse: Warehouse) -> DataFrame:
    predictions = expectations.predict_labels(points)
    warehouse.replace(
        "label_process",
        predictions.select("amplitude", "length_scale", "mse").distinct(),
    )
    return predictions


def _fit_failure_gps(points: DataFrame, warehouse: Warehouse) -> None:
    models = expectations.fit_failure_models(points)
    warehouse.replace("failure_processes", models.describe())
    warehouse.replace("failure_bands", expectations.failure_bands(models))
