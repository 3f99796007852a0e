"""Schemas and readers for the standard input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_TIMESTAMP_TYPE = "struct<seconds: bigint, nanos: int>"

_DISTRIBUTION_TYPE = """struct<
    count: bigint, mean: double, minimum: double, maximum: double, sum_of_squared_deviation: double,
    bucket_counts: array<bigint>,
    linear_buckets: struct<num_finite_buckets: int, width: double, offset: double>,
    exponential_buckets: struct<num_finite_buckets: int, growth_factor: double, scale: double>,
    explicit_buckets: struct<bounds: array<double>>>"""

_METRIC_VALUE_TYPE = f"""struct<
    bool_value: boolean, int64_value: bigint, double_value: double,
    money_value: struct<currency_code: string, units: bigint, nanos: int>,
    distribution_value: {_DISTRIBUTION_TYPE}>"""

_OPERATION_TYPE = f"""struct<
    operation_id: string, operation_name: string, consumer_project_id: string,
    start_time: {_TIMESTAMP_TYPE}, end_time: {_TIMESTAMP_TYPE},
    labels: array<struct<key: string, value: string>>,
    log_entries: array<struct<log_time: {_TIMESTAMP_TYPE}, log_name: string, severity: string, payload_size: int>>,
    metric_value_sets: array<struct<metric_name: string, metric_values: array<{_METRIC_VALUE_TYPE}>>>>"""

REQUEST_LOG_SCHEMA = f"""
    entry_id bigint, received_at timestamp, time_usec bigint, service_name string, rpc_method string,
    backend_type string, service_config_id string, caller_ip string,
    status struct<code: int, message: string>,
    check_errors array<struct<code: string, detail: string>>,
    quota_errors array<struct<code: string, subject: string, description: string>>,
    operations array<{_OPERATION_TYPE}>"""

# The subset of the request log schema needed to compute counters.
COUNTER_LOG_SCHEMA = """
    entry_id bigint, received_at timestamp, time_usec bigint, service_name string, status struct<code: int>,
    check_errors array<struct<code: string>>, quota_errors array<struct<code: string>>,
    operations array<struct<consumer_project_id: string>>"""

_LINES_SCHEMA = "line_id bigint, file_name string, line_text string"

# Service exports are omitted because their column names vary and are validated at load time.
SCHEMAS = {
    "request_log": REQUEST_LOG_SCHEMA,
    "json_lines": _LINES_SCHEMA,
    "text_lines": _LINES_SCHEMA,
    "quota_calls": """
        call_id bigint, call_time timestamp, rpc_method string, service_name string, operation_id string,
        consumer_id string, method_name string, quota_mode string,
        quota_metrics array<struct<metric_name: string, amount: bigint, as_of: timestamp>>,
        error_codes array<string>""",
    "metric_definitions": """
        metric_name string, metric_kind string, value_type string, metric_unit string, quota_type string""",
    "code_names": "code_family string, code_number int, code_name string",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of a standard table in a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a standard table from a data folder."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(folder, name))


def read_request_log(
    spark: SparkSession, path: str, schema: str = REQUEST_LOG_SCHEMA
) -> DataFrame:
    """Read a request log from any Parquet path, using the full schema or a subset of its fields."""
    validate_request_log_schema(spark.read.parquet(path), schema)
    return spark.read.schema(schema).parquet(path)


def validate_request_log_schema(
    df: DataFrame, schema: str = COUNTER_LOG_SCHEMA
) -> None:
    """Raise if any schema columns are missing, since they would be read as nulls and counted as empty entries."""
    if missing := [
        name for name in StructType.fromDDL(schema).names if name not in df.columns
    ]:
        raise ValueError(
            f"the source is not a request log: it lacks {', '.join(missing)}"
        )
