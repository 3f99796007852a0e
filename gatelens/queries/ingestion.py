"""Queries that parse raw log lines and identify malformed records."""

from pyspark.sql import DataFrame, SparkSession

from gatelens.plans.log_copies import store_decoded_entries
from gatelens.queries.inputs import JSON_ENTRIES_CTE
from gatelens.runtime import spread
from gatelens.sources import files
from gatelens.sources.entries import ENTRY_COLUMNS
from gatelens.sources.entry_schema import STANDARD_SCHEMA
from gatelens.sources.json_entries import parse_json_lines
from gatelens.sources.log_files import store_quarantine
from gatelens.sources.tables import read_table, table_path
from gatelens.sources.text_entries import parse_text_lines
from gatelens.sources.warehouse import Warehouse

_FLAT_ENTRY = (
    *(name for name in ENTRY_COLUMNS if name != "consumers"),
    "array_join(consumers, ',') AS consumers",
)


def _lines(spark: SparkSession, sf_dir: str, line_format: str) -> DataFrame:
    return spread(read_table(spark, sf_dir, f"{line_format}_lines"))


def parse_json_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse well-formed JSON lines into typed entries, accepting snake_case or camelCase keys and quoted integers."""
    return (
        parse_json_lines(_lines(spark, sf_dir, "json"))
        .filter("reason IS NULL")
        .selectExpr("line_id", *_FLAT_ENTRY)
    )


PARSE_JSON_ENTRIES_SQL = f"""
WITH {JSON_ENTRIES_CTE}
SELECT line_id, time_usec, service, operation_count, check_error_count, quota_error_count, status_code,
       coalesce(array_to_string(consumers, ','), '') AS consumers
FROM entries"""


def quarantine_malformed_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine malformed JSON lines with their source file and rejection reason, and log the count."""
    warehouse = Warehouse.scratch(spark)
    store_quarantine(
        parse_json_lines(_lines(spark, sf_dir, "json")), warehouse, "quarantine"
    )
    return warehouse.read("quarantine")


QUARANTINE_MALFORMED_LINES_SQL = f"""
WITH {JSON_ENTRIES_CTE} SELECT line_id, file_name, reason, line_text FROM parsed WHERE reason IS NOT NULL"""


def parse_text_format_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse text-format lines into typed entries, with null fields for malformed lines."""
    parsed_df = parse_text_lines(_lines(spark, sf_dir, "text"))
    return parsed_df.selectExpr(
        "line_id", "reason IS NULL AS well_formed", *_FLAT_ENTRY
    )


def decode_full_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the decoded JSON lines to a nested table that preserves all fields, using ``code_names`` if it exists."""
    schema = STANDARD_SCHEMA
    if files.exists(spark, table_path(sf_dir, "code_names")):
        schema = schema.with_code_names(read_table(spark, sf_dir, "code_names"))
    return store_decoded_entries(
        _lines(spark, sf_dir, "json"), Warehouse.scratch(spark), schema
    )
