"""Time-series job: builds per-service time series from the log."""

from pyspark.sql import DataFrame

from gatelens.operators.series import Period, fill_gaps, period_intervals
from gatelens.runtime import run_concurrently
from gatelens.sources.warehouse import Warehouse

SERIES_TABLE = "service_series"
OUTSIDE_TABLE = "entries_outside_period"


def store_time_series(
    request_log: DataFrame, period: Period, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the tables of gap-filled service series and out-of-period entries, and return the series."""
    series = fill_gaps(period_intervals(request_log, period), period)
    out_of_period = request_log.filter(f"NOT {period.holds()}")
    stored, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(SERIES_TABLE, series),
        lambda: warehouse.replace(OUTSIDE_TABLE, out_of_period),
    )
    return stored
