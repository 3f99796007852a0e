"""Incremental jobs that load the log one arrival date at a time."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.functions.times import SECONDS_PER_DAY, utc_date
from gatelens.operators.counters import (
    consumer_intervals,
    service_intervals,
    wide_table,
)
from gatelens.sources.entries import log_entries
from gatelens.sources.merged_table import LARGEST, MergedTable
from gatelens.sources.warehouse import Warehouse

RUNS_TABLE = "service_counter_runs"
RUNS_SCHEMA = """load_date date, seconds bigint, service string,
                 query double, check_error double, quota_error double, status_error double"""

_DAY_COLUMN = "received_epoch_day"


def list_arrival_dates(request_log: DataFrame) -> list[date]:
    """Return the distinct UTC dates on which entries were received, in ascending order."""
    return sorted(
        request_log.selectExpr(f"collect_set({utc_date('received_at')})").first()[0]
    )


def stage_log_by_day(request_log: DataFrame) -> DataFrame:
    """Stage a temporary copy of the log partitioned by arrival date, so a backfill scans each row only once."""
    dated = request_log.withColumn(
        _DAY_COLUMN, F.expr(f"unix_date({utc_date('received_at')})")
    )
    return Warehouse.scratch(request_log.sparkSession).replace(
        "arrivals", dated, _DAY_COLUMN
    )


def filter_by_arrival_date(request_log: DataFrame, arrival_date: date) -> DataFrame:
    """Return the rows received on a UTC date. The filter is pushed down so the scan skips files from other dates."""
    epoch_day = (arrival_date - date(1970, 1, 1)).days
    if _DAY_COLUMN in request_log.columns:
        return request_log.filter(f"{_DAY_COLUMN} = {epoch_day}")
    start = epoch_day * SECONDS_PER_DAY
    end = start + SECONDS_PER_DAY
    return request_log.filter(
        f"received_at >= timestamp_seconds({start}) AND received_at < timestamp_seconds({end})"
    )


def append_service_run(
    request_log: DataFrame, load_date: date, warehouse: Warehouse, interval: int = 300
) -> None:
    """Append one day's service counters without merging. Late-arriving entries add another row for their interval."""
    services = wide_table(
        service_intervals(
            log_entries(filter_by_arrival_date(request_log, load_date)), interval
        )
    )
    warehouse.append(
        RUNS_TABLE, services.selectExpr(f"DATE '{load_date}' AS load_date", "*")
    )


def consumer_table(warehouse: Warehouse) -> MergedTable:
    """Return the daily merge's target table of query counts per interval and consumer."""
    schema = "seconds bigint, consumer string, query bigint, loads bigint, last_load_date date"
    merge_keys = ("seconds", "consumer")
    return MergedTable(
        warehouse,
        "consumer_counters",
        schema,
        merge_keys,
        exceptions={"last_load_date": LARGEST},
    )


def merge_consumer_counters(
    request_log: DataFrame, load_date: date, warehouse: Warehouse, interval: int = 300
) -> bool:
    """Merge the entries received on ``load_date``, including late arrivals, into the consumer counters.

    Returns ``False`` if that date has already been loaded.
    """
    updates = consumer_intervals(
        log_entries(filter_by_arrival_date(request_log, load_date)), interval
    ).withColumns(
        {"loads": F.expr("1L"), "last_load_date": F.expr(f"DATE '{load_date}'")}
    )
    return consumer_table(warehouse).merge(load_date, updates)
