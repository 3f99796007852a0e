"""Streaming outlier scoring with a published density model, and incremental k-means on service statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gatelens.models.gaussian import score_density
from gatelens.models.kmeans import Centres, update_centres
from gatelens.operators.counters import service_counters
from gatelens.operators.points import service_points, with_log_features
from gatelens.plans.deployment import ModelBundle
from gatelens.sources.entries import log_entries
from gatelens.sources.exports import load_statistics
from gatelens.sources.merged_table import LATEST, MergedTable
from gatelens.sources.warehouse import Warehouse
from gatelens.streaming.runner import StreamOptions, drain, start_batches

CENTRES_TABLE = "running_centres"

_CENTRES_SCHEMA = "q double, s double, weight bigint, batch bigint"


def verdict_table(warehouse: Warehouse) -> MergedTable:
    """Return the output table of :func:`start_scoring`."""
    schema = "service string, query_count bigint, status_error_count bigint, log_density double, is_outlier boolean"
    return MergedTable(warehouse, "live_verdicts", schema, ("service",), LATEST)


def start_scoring(options: StreamOptions, model_dir: str) -> list[StreamingQuery]:
    """Score each service's running totals with the latest published density model.

    Totals are kept in Spark's state store, one row per service. Each batch upserts predictions for changed services.
    """
    models = ModelBundle.load(options.warehouse.spark, model_dir)
    table = verdict_table(options.warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        features = with_log_features(
            batch_df.filter("query > 0"), "query", "status_error"
        )
        predictions = score_density(
            features, models.gaussian, models.threshold
        ).selectExpr(
            "service",
            "query AS query_count",
            "status_error AS status_error_count",
            "log_density",
            "is_outlier",
        )
        if not table.merge(batch_id, predictions):
            drain(batch_df)

    totals = service_counters(log_entries(options.watch_log()).filter("service <> ''"))
    return [
        start_batches(
            totals.select("service", "query", "status_error"),
            table.name,
            options,
            process_batch,
            "update",
        )
    ]


def start_centres(options: StreamOptions, k: int = 4) -> list[StreamingQuery]:
    """Update k-means centres from new service statistics files, which must match the schema of the existing files.

    Each batch's centres are computed from the previous batch's and stored under its own batch ID, so retries are
    idempotent.
    """
    warehouse = options.warehouse

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_centres = (
            warehouse.read(CENTRES_TABLE, _CENTRES_SCHEMA)
            .filter(f"batch = {batch_id - 1}")
            .drop("batch")
        )
        warehouse.put_batch(
            CENTRES_TABLE,
            batch_id,
            update_centres(prev_centres, batch_df, k).coalesce(1),
        )

    exports = options.watch_table(_infer_source_schema(options))
    return [
        start_batches(
            service_points(load_statistics(exports)),
            CENTRES_TABLE,
            options,
            process_batch,
        )
    ]


def load_latest_centres(warehouse: Warehouse) -> Centres:
    """Load the cluster centres from the latest stored batch."""
    history = warehouse.read(CENTRES_TABLE, _CENTRES_SCHEMA)
    latest = history.filter(
        history["batch"] == history.selectExpr("max(batch)").first()[0]
    )
    return Centres.in_order(latest.select("q", "s").collect())


def _infer_source_schema(options: StreamOptions) -> StructType:
    return options.warehouse.spark.read.parquet(
        options.source, recursiveFileLookup=True
    ).schema
