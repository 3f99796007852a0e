"""End-to-end anomaly detection job: aggregates raw log files and flags anomalous services."""

from pyspark.sql import DataFrame, SparkSession

from gatelens.models.gaussian import OUTLIER_DENSITY, fit_gaussian, score_density
from gatelens.operators.points import labelled_services
from gatelens.plans.aggregation import AggregationOptions, aggregate_logs
from gatelens.sources.exports import load_statistics
from gatelens.sources.warehouse import Warehouse

FLAGGED_TABLE = "flagged_services"


def find_anomalies(
    spark: SparkSession, options: AggregationOptions, threshold: float = OUTLIER_DENSITY
) -> DataFrame:
    """Aggregate the logs, then label and score the services using only the stored statistics.

    Returns every service with queries. Rule-labelled anomalies and density outliers are also written to
    ``flagged_services``.
    """
    aggregate_logs(spark, options)
    warehouse = Warehouse(spark, options.output)
    services = labelled_services(
        load_statistics(warehouse.read(options.service_table.name))
    ).filter("usable")
    scored = score_density(services, fit_gaussian(services), threshold).selectExpr(
        "service",
        "bigint(query_sum) AS query_count",
        "bigint(status_sum) AS status_error_count",
        "q",
        "s",
        "label",
        "log_density",
        "is_outlier",
    )
    warehouse.replace(FLAGGED_TABLE, scored.filter("label = 1 OR is_outlier"))
    return scored
