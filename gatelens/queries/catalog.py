"""Registry of reports by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gatelens.queries import (
    clusters,
    counters,
    detectors,
    features,
    ingestion,
    metrics,
    operations,
    quota,
    streams,
    time_series,
)

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingestion,
        counters,
        features,
        detectors,
        clusters,
        time_series,
        operations,
        metrics,
        quota,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
