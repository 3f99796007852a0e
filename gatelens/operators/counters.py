"""Per-interval counters for services and consumers.

All counters are sums, so Spark partially aggregates them before the shuffle. Each task emits one row per service
and interval, regardless of the service's traffic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelens.functions.keys import pack_key, unpack_key
from gatelens.functions.times import interval_start

# Maps each service counter's column name in the wide table to its fixed-width code in the long table.
FIELD_CODES = {
    "query": "query_",
    "check_error": "check_",
    "quota_error": "quota_",
    "status_error": "status",
}
SERVICE_CODE = "service_"
CONSUMER_CODE = "consumer"

COUNTERS = tuple(FIELD_CODES)
ERROR_COUNTERS = COUNTERS[1:]
WIDE_COLUMNS = ("seconds", "service", *COUNTERS)
LONG_COLUMNS = ("seconds", "entity_type", "entity_name", "field_name", "field_value")

_COUNTERS_BY_ENTITY_TYPE = {
    "service": {counter.removesuffix("_error"): counter for counter in COUNTERS},
    "consumer": {"query": "query"},
}


def with_interval(entries: DataFrame, interval: int) -> DataFrame:
    """Add ``seconds``, the start of each entry's interval."""
    return entries.withColumn("seconds", F.expr(interval_start("time_usec", interval)))


def operation_consumers(entries: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode entries into one row per operation, with its ``consumer`` and the entry's ``extra_cols``."""
    exploded = entries.selectExpr(*extra_cols, "explode(consumers) AS consumer")
    return exploded.selectExpr(*extra_cols, "coalesce(consumer, '') AS consumer")


def service_counters(entries: DataFrame, *keys: str | Column) -> DataFrame:
    """Count entries, operations, check errors, quota errors and failed entries, grouped by ``keys`` and service."""
    return entries.groupBy(*keys, "service").agg(
        F.expr("count(*) AS entries"),
        F.expr("sum(operation_count) AS query"),
        F.expr("sum(check_error_count) AS check_error"),
        F.expr("sum(quota_error_count) AS quota_error"),
        F.expr("count_if(status_code <> 0) AS status_error"),
    )


def consumer_counters(entries: DataFrame, *keys: str) -> DataFrame:
    """Count operations, grouped by ``keys`` and consumer."""
    return (
        operation_consumers(entries, *keys)
        .groupBy(*keys, "consumer")
        .agg(F.expr("count(*) AS query"))
    )


def service_intervals(entries: DataFrame, interval: int) -> DataFrame:
    """Aggregate service counters for each interval in which the service has an entry."""
    return service_counters(with_interval(entries, interval), "seconds")


def consumer_intervals(entries: DataFrame, interval: int) -> DataFrame:
    """Aggregate consumer counters for each interval in which the consumer has an operation."""
    return consumer_counters(with_interval(entries, interval), "seconds")


def wide_table(services: DataFrame) -> DataFrame:
    """Convert service intervals to the published wide schema, with one double column per counter."""
    return services.selectExpr(
        "seconds", "service", *(f"double({name}) AS {name}" for name in COUNTERS)
    )


def long_table(services: DataFrame, consumers: DataFrame) -> DataFrame:
    """Unpivot service and consumer counters to one row per counter, including zeros. Extra key columns come first."""
    keys = [name for name in consumers.columns if name not in ("consumer", "query")]
    stack_args = ", ".join(
        f"'{code}', double({name})" for name, code in FIELD_CODES.items()
    )
    service_rows = services.selectExpr(
        *keys,
        f"'{SERVICE_CODE}' AS entity_type",
        "service AS entity_name",
        f"stack({len(FIELD_CODES)}, {stack_args}) AS (field_name, field_value)",
    )
    consumer_rows = consumers.selectExpr(
        *keys,
        f"'{CONSUMER_CODE}' AS entity_type",
        "consumer AS entity_name",
        f"'{FIELD_CODES['query']}' AS field_name",
        "double(query) AS field_value",
    )
    return service_rows.unionByName(consumer_rows)


def key_value_table(long_rows: DataFrame) -> DataFrame:
    """Convert long-format rows to a key-value table, keyed by entity type, field, interval (if any) and entity name."""
    parts = [
        name
        for name in ("entity_type", "field_name", "seconds", "entity_name")
        if name in long_rows.columns
    ]
    return long_rows.selectExpr(
        f"{pack_key(*parts)} AS destination", "field_value AS agg_response_time"
    )


def from_key_value_table(rows: DataFrame, with_seconds: bool = False) -> DataFrame:
    """Convert a key-value table back to long format. Set ``with_seconds`` if its keys include an interval."""
    unpacked = rows.selectExpr(
        f"{unpack_key('destination', with_seconds)} AS key",
        "agg_response_time AS field_value",
    )
    return unpacked.select("key.*", "field_value")


def counter_series(
    entries: DataFrame,
    entity_type: str = "service",
    field: str = "query",
    interval: int = 2,
) -> DataFrame:
    """Return the time series for one counter, reading only the log columns it requires."""
    if entity_type not in _COUNTERS_BY_ENTITY_TYPE:
        raise ValueError(
            f"unknown entity type {entity_type!r}: expected {' or '.join(_COUNTERS_BY_ENTITY_TYPE)}"
        )
    fields = _COUNTERS_BY_ENTITY_TYPE[entity_type]
    if field not in fields:
        raise ValueError(
            f"unknown field {field!r}: a {entity_type} has {', '.join(fields)}"
        )
    aggregate = service_intervals if entity_type == "service" else consumer_intervals
    return aggregate(entries, interval).selectExpr(
        "seconds",
        f"{entity_type} AS entity_name",
        f"double({fields[field]}) AS field_value",
    )
