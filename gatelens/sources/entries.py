"""Log entries projected to the columns needed to compute counters.

Every input format is normalized to ``ENTRY_SCHEMA``, with missing values defaulting to 0, '' or an empty array,
so that operators are independent of the source format.
"""

from pyspark.sql import DataFrame

ENTRY_SCHEMA = """time_usec bigint, service string, operation_count int, check_error_count int,
                  quota_error_count int, status_code int, consumers array<string>"""

EMPTY_ENTRY = {
    "time_usec": "0L",
    "service": "''",
    "operation_count": "0",
    "check_error_count": "0",
    "quota_error_count": "0",
    "status_code": "0",
    "consumers": "CAST(array() AS array<string>)",
}
ENTRY_COLUMNS = tuple(EMPTY_ENTRY)


def log_entries(request_log: DataFrame, *extra_exprs: str) -> DataFrame:
    """Project a decoded request log to ``ENTRY_SCHEMA``, plus the SQL expressions in ``extra_exprs``.

    Array sizes are computed from a single nested field, so the scan reads one Parquet column per array instead
    of the whole struct. A missing consumer stays null in ``consumers`` until the array is exploded.
    """
    return request_log.selectExpr(
        *extra_exprs,
        "coalesce(time_usec, 0) AS time_usec",
        "coalesce(service_name, '') AS service",
        "coalesce(array_size(operations.consumer_project_id), 0) AS operation_count",
        "coalesce(array_size(check_errors.code), 0) AS check_error_count",
        "coalesce(array_size(quota_errors.code), 0) AS quota_error_count",
        "coalesce(status.code, 0) AS status_code",
        "coalesce(operations.consumer_project_id, array()) AS consumers",
    )
