"""Entries from JSON log lines, parsed inside the JVM."""

from pyspark.sql import DataFrame

from gatelens.functions.json_values import (
    fields_with_name_variants,
    count_objects,
    get_field,
    parse_with_sentinel,
    read_integer,
    read_string,
    rejection_reason,
    unwrap_parsed,
)
from gatelens.runtime import compute_once
from gatelens.sources.entries import ENTRY_COLUMNS

_CONTENT_FIELDS = fields_with_name_variants(
    service_name="variant",
    operations=f"array<struct<{fields_with_name_variants(consumer_project_id='variant')}>>",
    check_errors="array<struct<>>",
    quota_errors="array<struct<>>",
    status="struct<code: variant>",
)
_ENTRY_FIELDS = fields_with_name_variants(
    time_usec="variant", proto_content=f"struct<{_CONTENT_FIELDS}>"
)


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Add the entry columns and a ``reason`` to rows that hold a ``line_text``.

    ``reason`` is null for a well-formed line and otherwise 'blank', 'syntax' or 'type'; the entry columns of
    a malformed line mean nothing. Names may be in snake_case or lowerCamelCase and integers bare or quoted.
    Fields that the counters don't need are skipped unread.
    """
    given = lines.columns
    consumer = read_string(get_field("operation", "consumer_project_id"))
    typed = (
        lines.selectExpr(
            *given, f"{parse_with_sentinel('line_text', _ENTRY_FIELDS)} AS parsed"
        )
        .selectExpr(*given, f"{unwrap_parsed('parsed', 'line_text')} AS entry")
        .selectExpr(
            *given,
            "entry IS NOT NULL AS has_shape",
            f"{get_field('entry', 'time_usec')} AS time_usec",
            f"{get_field('entry', 'proto_content')} AS content",
        )
        .selectExpr(
            *given,
            "has_shape",
            f"{read_integer('time_usec', 'bigint')} AS time_usec",
            f"{read_string(get_field('content', 'service_name'))} AS service",
            f"{count_objects('content.operations')} AS operation_count",
            f"{count_objects(get_field('content', 'check_errors'))} AS check_error_count",
            f"{count_objects(get_field('content', 'quota_errors'))} AS quota_error_count",
            f"{read_integer('content.status.code', 'int')} AS status_code",
            f"coalesce(transform(content.operations, operation -> {consumer}), array()) AS consumers",
        )
    )
    checks = ["has_shape", *(f"{name} IS NOT NULL" for name in ENTRY_COLUMNS)]
    checks.append("forall(consumers, consumer -> consumer IS NOT NULL)")
    reason = f"IF({' AND '.join(checks)}, NULL, {rejection_reason('line_text')})"
    return compute_once(typed, reason=reason).drop("has_shape")
