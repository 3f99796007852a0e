"""Jobs that write derived copies of the log: fully decoded, in the request log schema, or masked for sharing."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatelens.operators.masking import mask_personal_data
from gatelens.sources.entry_schema import STANDARD_SCHEMA, EntrySchema
from gatelens.sources.full_entries import decode_json_lines
from gatelens.sources.log_files import FILE_TIME, read_log_files
from gatelens.sources.tables import REQUEST_LOG_SCHEMA
from gatelens.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

MASKING_SECRET_SETTING = "spark.gatelens.masking.secret"


def decode_log_files(
    pattern: str, warehouse: Warehouse, schema: EntrySchema = STANDARD_SCHEMA
) -> DataFrame:
    """Decode JSON log files into ``decoded_entries``, then build the ``request_log`` table for downstream jobs.

    Raw lines have no collector metadata, so ``received_at`` is the source file's modification time and
    ``entry_id`` is a hash of the file name and line text. IDs are therefore stable across reruns, and duplicate
    lines within a file are treated as redeliveries.
    """
    lines = read_log_files(warehouse.spark, pattern, f"{FILE_TIME} AS received_at")
    lines_with_id = lines.withColumn("entry_id", F.xxhash64("file_name", "line_text"))
    return warehouse.replace(
        "request_log",
        _to_request_log(store_decoded_entries(lines_with_id, warehouse, schema)),
    )


def store_decoded_entries(
    lines: DataFrame, warehouse: Warehouse, schema: EntrySchema = STANDARD_SCHEMA
) -> DataFrame:
    """Decode JSON lines into the ``decoded_entries`` table in a single pass, and return the valid entries.

    Valid rows have a null ``reason``. Invalid rows keep the raw line, the rejection reason and the offending field.
    """
    metadata_columns = [name for name in lines.columns if name != "line_text"]
    decoded = decode_json_lines(lines, schema).withColumn(
        "line_text", F.expr("IF(reason IS NULL, NULL, line_text)")
    )
    stored = warehouse.replace("decoded_entries", decoded)
    return stored.filter("reason IS NULL").select(
        *metadata_columns, "time_usec", "content.*", "unlisted"
    )


def store_masked_log(request_log: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the ``masked_log`` table, tokenising personal data with the key in ``spark.gatelens.masking.secret``."""
    secret = warehouse.spark.conf.get(MASKING_SECRET_SETTING, "")
    if not secret:
        logger.warning(
            "%s is not set: anyone can test guessed values against these tokens",
            MASKING_SECRET_SETTING,
        )
    return warehouse.replace("masked_log", mask_personal_data(request_log, secret))


def _to_request_log(entries: DataFrame) -> DataFrame:
    """Convert decoded entries to the request log schema.

    ``caller_ip`` is the first non-empty origin IP in the attribute contexts.
    """

    def add_distribution_value(value: Column) -> Column:
        return value.withField("distribution_value", value["distribution_metric_value"])

    def convert_value_set(value_set: Column) -> Column:
        return value_set.withField(
            "metric_values",
            F.transform(value_set["metric_values"], add_distribution_value),
        )

    def convert_operation(operation: Column) -> Column:
        return operation.withField(
            "metric_value_sets",
            F.transform(operation["metric_value_sets"], convert_value_set),
        )

    columns = {
        "rpc_method": F.col("method"),
        "caller_ip": F.expr(
            "get(filter(attribute_contexts.origin.ip, ip -> ip <> ''), 0)"
        ),
        "operations": F.transform("operations", convert_operation),
    }
    return entries.withColumns(columns).to(StructType.fromDDL(REQUEST_LOG_SCHEMA))
