"""Report queries on requests and operations: flattened views, response codes, latencies, retries and consumers."""

from pyspark.sql import DataFrame, SparkSession

from gatelens.operators import breakdowns, flatten, masking
from gatelens.plans.log_copies import store_masked_log
from gatelens.queries import inputs
from gatelens.queries.inputs import ENTRIES_CTE
from gatelens.sources.tables import read_table
from gatelens.sources.warehouse import Warehouse


def _epoch_micros_sql(ts_col: str) -> str:
    seconds = f"coalesce({ts_col}.seconds, 0)"
    nanos = f"coalesce({ts_col}.nanos, 0)"
    return f"""CASE WHEN {ts_col} IS NOT NULL AND {seconds} BETWEEN -62135596800 AND 253402300799
                     AND {nanos} BETWEEN 0 AND 999999999 THEN {seconds} * 1000000 + {nanos} // 1000 END"""


OPERATIONS = f"""{ENTRIES_CTE},
listed_operations AS (
    SELECT *, {_epoch_micros_sql("op.start_time")} AS start_usec, {_epoch_micros_sql("op.end_time")} AS end_usec,
           end_usec - start_usec AS duration_usec, coalesce(op.consumer_project_id, '') AS consumer
    FROM (SELECT entry_id, time_usec, service, status_code, unnest(operations) AS op,
                 (generate_subscripts(operations, 1) - 1)::INT AS op_index
          FROM entries))"""


def flat_operations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per operation with its start time, end time and duration in microseconds."""
    return flatten.flat_operations(inputs.request_log(spark, sf_dir))


FLAT_OPERATIONS_SQL = f"""
WITH {OPERATIONS}
SELECT entry_id, op_index, service, coalesce(op.operation_id, '') AS operation_id,
       coalesce(op.operation_name, '') AS operation_name, consumer, status_code, start_usec, end_usec, duration_usec
FROM listed_operations"""


def flat_log_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per operation log record, with its timestamp defaulting to the operation's end time."""
    return flatten.flat_log_entries(inputs.request_log(spark, sf_dir))


FLAT_LOG_ENTRIES_SQL = f"""
WITH {OPERATIONS}
SELECT entry_id, op_index, log_index, service, coalesce(record.log_name, '') AS log_name,
       coalesce(record.severity, 'DEFAULT') AS severity, coalesce(record.payload_size, 0) AS payload_size,
       coalesce({_epoch_micros_sql("record.log_time")}, end_usec) AS log_usec,
       {_epoch_micros_sql("record.log_time")} IS NULL AND end_usec IS NOT NULL AS time_inherited
FROM (SELECT *, unnest(op.log_entries) AS record, (generate_subscripts(op.log_entries, 1) - 1)::INT AS log_index
      FROM listed_operations)"""


def flat_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten check errors, quota errors and failed statuses into a single table."""
    return flatten.flat_errors(inputs.request_log(spark, sf_dir))


ERRORS = f"""{ENTRIES_CTE},
listed_errors AS (
    SELECT entry_id, time_usec, service, 'check' AS error_kind, generate_subscripts(check_errors, 1) - 1 AS error_index,
           unnest(check_errors).code AS code, unnest(check_errors).detail AS message
    FROM entries
    UNION ALL
    SELECT entry_id, time_usec, service, 'quota', generate_subscripts(quota_errors, 1) - 1,
           unnest(quota_errors).code, unnest(quota_errors).description
    FROM entries
    UNION ALL
    SELECT entry_id, time_usec, service, 'status', 0, status_code::VARCHAR, status.message
    FROM entries WHERE status_code <> 0)"""

FLAT_ERRORS_SQL = f"""
WITH {ERRORS}
SELECT * REPLACE (error_index::INT AS error_index, coalesce(code, '') AS code, coalesce(message, '') AS message)
FROM listed_errors"""


def error_code_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count check and quota errors by service and error code."""
    return breakdowns.error_code_histogram(
        inputs.request_log(spark, sf_dir), read_table(spark, sf_dir, "code_names")
    )


ERROR_CODE_HISTOGRAM_SQL = f"""
WITH {ERRORS},
counts AS (
    SELECT service, error_kind AS code_family, coalesce(code_name, code, '0') AS code, count(*) AS errors
    FROM listed_errors
    LEFT JOIN code_names ON code_names.code_family = error_kind AND code_number::VARCHAR = coalesce(code, '0')
    WHERE error_kind <> 'status' GROUP BY ALL)
SELECT *, errors / sum(errors) OVER (PARTITION BY service, code_family) AS error_share FROM counts"""


def status_code_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count requests by service, RPC method and status code."""
    return breakdowns.status_code_histogram(
        inputs.request_log(spark, sf_dir), read_table(spark, sf_dir, "code_names")
    )


STATUS_CODE_HISTOGRAM_SQL = f"""
WITH {ENTRIES_CTE},
counts AS (
    SELECT service, coalesce(rpc_method, 'UNKNOWN_METHOD') AS rpc_method, status_code, code_name AS status_name,
           count(*) AS entries
    FROM entries LEFT JOIN code_names ON code_family = 'status' AND code_number = status_code GROUP BY ALL)
SELECT *, entries / sum(entries) OVER (PARTITION BY service, rpc_method) AS entry_share FROM counts"""


def operation_duration_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact latency statistics per service and operation name."""
    return breakdowns.duration_stats(inputs.request_log(spark, sf_dir))


OPERATION_DURATION_STATS_SQL = f"""
WITH {OPERATIONS},
grouped AS (
    SELECT service, coalesce(op.operation_name, '') AS operation_name, count(*) FILTER (duration_usec >= 0) AS timed,
           count(*) FILTER (duration_usec IS NULL) AS untimed, count(*) FILTER (duration_usec < 0) AS negative,
           list(duration_usec ORDER BY duration_usec) FILTER (duration_usec >= 0) AS sorted
    FROM listed_operations GROUP BY ALL)
SELECT * EXCLUDE (sorted), sorted[1] AS min_usec, sorted[-1] AS max_usec, list_avg(sorted) AS mean_usec,
       sorted[(timed + 1) // 2] AS median_usec, sorted[(99 * timed + 99) // 100] AS p99_usec
FROM grouped"""


def approx_duration_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate median and tail latency per service."""
    return breakdowns.approximate_duration_quantiles(inputs.request_log(spark, sf_dir))


def repeated_operation_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate operation IDs within each service; these retries inflate query counts."""
    return breakdowns.repeated_operation_ids(inputs.request_log(spark, sf_dir))


REPEATED_OPERATION_IDS_SQL = f"""
WITH {OPERATIONS}
SELECT service, op.operation_id, count(*) AS uses, count(DISTINCT entry_id) AS entries,
       count(DISTINCT consumer) AS consumers, min(time_usec) AS first_usec, max(time_usec) AS last_usec
FROM (SELECT DISTINCT ON (entry_id, op_index) * FROM listed_operations)
WHERE op.operation_id <> '' GROUP BY ALL HAVING uses >= 2"""


def arrival_delay_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize ingestion lag per service to reveal clock skew and late data that a streaming view would miss."""
    return breakdowns.arrival_delays(inputs.entries(spark, sf_dir, "received_at"))


ARRIVAL_DELAY_PROFILE_SQL = f"""
WITH {ENTRIES_CTE},
delays AS (
    SELECT service, CASE WHEN time_usec > 0 THEN (epoch_us(received_at)::HUGEINT - time_usec) / 1e6 END AS delay
    FROM entries)
SELECT service, count(*) FILTER (delay IS NULL) AS untimed, count(*) FILTER (delay < -600) AS early,
       count(*) FILTER (abs(delay) <= 600) AS on_time, count(*) FILTER (delay > 600 AND delay <= 86400) AS late,
       count(*) FILTER (delay > 86400) AS over_a_day_late, on_time / count(*) AS on_time_share
FROM delays GROUP BY service"""


def approx_distinct_consumers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each service's distinct consumer count, per day and overall."""
    return breakdowns.approximate_consumer_counts(
        inputs.entries(spark, sf_dir, "received_at")
    )


def approx_heavy_consumers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters: consumers that account for at least 0.5% of all operations."""
    return breakdowns.heavy_consumers(inputs.entries(spark, sf_dir), min_share=0.005)


APPROX_HEAVY_CONSUMERS_SQL = f"""
WITH {OPERATIONS}
SELECT consumer, count(*) AS estimated_queries, (sum(count(*)) OVER ())::BIGINT AS total_queries
FROM listed_operations GROUP BY consumer QUALIFY 200 * estimated_queries >= total_queries"""


def mask_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a copy of the log with PII tokenized and return the tokens it contains."""
    return masking.list_tokens(
        store_masked_log(inputs.request_log(spark, sf_dir), Warehouse.scratch(spark))
    )
