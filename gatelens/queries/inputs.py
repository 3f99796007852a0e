"""Shared query inputs and their equivalent SQL definitions."""

from pyspark.sql import DataFrame, SparkSession

from gatelens.operators.points import service_points
from gatelens.operators.series import Period
from gatelens.runtime import new_scratch_path, spread
from gatelens.sources.entries import log_entries
from gatelens.sources.exports import load_statistics
from gatelens.sources.log_files import write_log_files
from gatelens.sources.tables import (
    COUNTER_LOG_SCHEMA,
    read_request_log,
    read_table,
    table_path,
)

# Reporting period for request log queries: one week of five-minute intervals from 2024-03-04 UTC.
WEEK = Period(start=1_709_510_400, interval=300, count=2016)


def request_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the decoded request log with all nested fields."""
    return read_table(spark, sf_dir, "request_log")


def load_counter_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the decoded request log, pruned to the nested fields that the counters read."""
    return read_request_log(
        spark, table_path(sf_dir, "request_log"), COUNTER_LOG_SCHEMA
    )


def entries(spark: SparkSession, sf_dir: str, *extra_columns: str) -> DataFrame:
    """Load log entries with the columns that the counters need, plus ``extra_columns``."""
    return log_entries(request_log(spark, sf_dir), *extra_columns)


ENTRIES_CTE = """
entries AS (
    SELECT entry_id, received_at, rpc_method, service_config_id, operations, check_errors, quota_errors, status,
           make_timestamp(epoch_us(received_at))::DATE AS load_date,
           coalesce(time_usec, 0) AS time_usec, coalesce(service_name, '') AS service,
           coalesce(len(operations), 0) AS operation_count, coalesce(len(check_errors), 0) AS check_error_count,
           coalesce(len(quota_errors), 0) AS quota_error_count, coalesce(status.code, 0) AS status_code,
           [coalesce(o.consumer_project_id, '') FOR o IN operations] AS consumers
    FROM request_log)"""


def restore_json_log_files(spark: SparkSession, sf_dir: str) -> str:
    """Restore the archived JSON lines to log files and return their directory."""
    return write_log_files(
        spread(read_table(spark, sf_dir, "json_lines")), new_scratch_path(spark)
    )


def _json_integer_sql(expr: str, sql_type: str) -> str:
    return f"""CASE WHEN coalesce(json_type({expr}), 'NULL') = 'NULL' THEN 0
                    WHEN regexp_full_match({expr} ->> '$', '-?[0-9]+')
                    THEN try_cast({expr} ->> '$' AS {sql_type}) END"""


def _json_type_check_sql(expr: str, json_type: str) -> str:
    return f"coalesce(json_type({expr}), 'NULL') IN ('NULL', '{json_type}')"


def _json_object_array_check_sql(expr: str) -> str:
    non_objects_expr = f"[item FOR item IN json_extract({expr}, '$[*]') IF json_type(item) IS DISTINCT FROM 'OBJECT']"
    return f"{_json_type_check_sql(expr, 'ARRAY')} AND coalesce(len({non_objects_expr}), 0) = 0"


JSON_ENTRIES_CTE = f"""
documents AS (SELECT *, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS doc FROM json_lines),
contents AS (
    SELECT *, coalesce(doc -> 'time_usec', doc -> 'timeUsec') AS sent,
           coalesce(doc -> 'proto_content', doc -> 'protoContent') AS body
    FROM documents),
parts AS (
    SELECT *, coalesce(body -> 'service_name', body -> 'serviceName') AS named, body -> 'operations' AS ops,
           coalesce(body -> 'check_errors', body -> 'checkErrors') AS checks,
           coalesce(body -> 'quota_errors', body -> 'quotaErrors') AS quotas,
           body -> 'status' AS status, body -> '$.status.code' AS code,
           [coalesce(json_extract(o, 'consumer_project_id'), json_extract(o, 'consumerProjectId'))
            FOR o IN coalesce(json_extract(body, '$.operations[*]'), [])] AS ids
    FROM contents),
parsed AS (
    SELECT line_id, file_name, line_text, {_json_integer_sql("sent", "BIGINT")} AS time_usec,
           coalesce(named ->> '$', '') AS service, len(ids)::INT AS operation_count,
           coalesce(json_array_length(checks), 0)::INT AS check_error_count,
           coalesce(json_array_length(quotas), 0)::INT AS quota_error_count,
           {_json_integer_sql("code", "INT")} AS status_code,
           [coalesce(json_extract_string(id, '$'), '') FOR id IN ids] AS consumers,
           CASE WHEN trim(line_text, ' ' || chr(9)) = '' THEN 'blank'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'syntax'
                WHEN NOT (time_usec IS NOT NULL AND status_code IS NOT NULL AND {_json_type_check_sql("body", "OBJECT")}
                          AND {_json_type_check_sql("named", "VARCHAR")} AND {_json_type_check_sql("status", "OBJECT")}
                          AND {_json_object_array_check_sql("ops")} AND {_json_object_array_check_sql("checks")} AND {_json_object_array_check_sql("quotas")}
                          AND len([id FOR id IN ids IF NOT {_json_type_check_sql("id", "VARCHAR")}]) = 0)
                THEN 'type' END AS reason
    FROM parts),
entries AS (SELECT * FROM parsed WHERE reason IS NULL)"""


def intervals_sql(interval: int, source_table: str = "entries") -> str:
    """Build the ``service_intervals`` and ``consumer_intervals`` CTEs for a table of entries."""
    return f"""
timed AS (SELECT *, time_usec // 1000000 - time_usec // 1000000 % {interval} AS seconds FROM {source_table}),
service_intervals AS (
    SELECT seconds, service, count(*) AS entries, sum(operation_count)::DOUBLE AS query,
           sum(check_error_count)::DOUBLE AS check_error, sum(quota_error_count)::DOUBLE AS quota_error,
           sum((status_code <> 0)::INT)::DOUBLE AS status_error
    FROM timed GROUP BY ALL),
consumer_intervals AS (
    SELECT seconds, consumer, count(*)::DOUBLE AS query
    FROM (SELECT seconds, unnest(consumers) AS consumer FROM timed) GROUP BY ALL)"""


def load_export_statistics(
    spark: SparkSession, sf_dir: str, export_name: str = "old"
) -> DataFrame:
    """Load typed statistics from the 'old' or 'new' export."""
    return load_statistics(read_table(spark, sf_dir, f"service_export_{export_name}"))


def parse_number_sql(expr: str) -> str:
    """Build a SQL expression that parses a string as a double, or yields null if it is invalid."""
    trimmed_expr = f"trim({expr}, ' ' || chr(9))"
    pattern = r"(?i)[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|-?infinity"
    return f"CASE WHEN regexp_full_match({trimmed_expr}, '{pattern}') THEN try_cast({trimmed_expr} AS DOUBLE) END"


def points(spark: SparkSession, sf_dir: str, export_name: str = "old") -> DataFrame:
    """Load labelled points from the 'old' or 'new' export."""
    return service_points(load_export_statistics(spark, sf_dir, export_name))


def _points_sql(table: str, failures_column: str) -> str:
    return f"""(
    SELECT service, log10(queries) AS q, log10(failures + 1) AS s, (q > 2.5 AND s / q > 0.7)::INT AS label
    FROM (SELECT service, {parse_number_sql("query_sum")} AS queries, {parse_number_sql(failures_column)} AS failures FROM {table})
    WHERE service <> '' AND isfinite(queries) AND queries > 0 AND isfinite(failures) AND failures >= 0)"""


POINTS_CTE = f"points AS MATERIALIZED {_points_sql('service_export_old', 'status_sum')}"
NEW_POINTS_CTE = f"new_points AS MATERIALIZED {_points_sql('service_export_new', 'status_error_sum')}"

MOMENTS_SQL = """count(*) AS n, avg(q) AS mean_q, avg(s) AS mean_s, covar_pop(q, s) AS cov_qs,
             IF(min(q) = max(q), 0, var_pop(q)) AS var_q, IF(min(s) = max(s), 0, var_pop(s)) AS var_s"""

DENSITY_SQL = """CASE WHEN var_q > 0 AND var_s > 0
                  THEN -((q - mean_q) ^ 2 / var_q + (s - mean_s) ^ 2 / var_s) / 2
                       - ln(2 * pi() * sqrt(var_q * var_s)) END AS log_density,
             coalesce(log_density < ln(0.0003), false) AS is_outlier"""
