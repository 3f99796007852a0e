"""Entries from log lines in the text format: ``time_usec: 1 proto_content { service_name: "a" }``.

Spark has no reader for this nested format, so a small helper reads the lines, one Arrow batch at a time.
"""

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gatelens.sources.entries import ENTRY_SCHEMA

_TOKEN_PATTERN = re.compile(
    r"""[ \t]*+ (?:
          ([A-Za-z_]\w*+) [ \t]*+                                          # a field's name, and then
          (?: :? [ \t]*+ \{                                                # the start of its block, or
            | : [ \t]*+ ( "(?: [^"\\]++ | \\["\\nt] | \\[0-3][0-7]{2} )*+" # its quoted
                        | [\w.+-]++ ) (?![^ \t}]) )                        # or bare scalar;
        | (\})                                                             # the end of a block;
        | .+ )                                                             # or the rest of a broken line
    """,
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_INTEGER_PATTERN = re.compile(r"-?[0-9]+")

_Block = dict[str, list]


def parse_text_lines(lines: DataFrame) -> DataFrame:
    """Parse text-format ``line_text``, adding the entry columns and a rejection ``reason``.

    ``reason`` is null for a valid line, otherwise 'syntax' or 'type' with null entry columns. A blank line
    is parsed as an entry with no fields set.
    """
    spark_type = StructType.fromDDL(f"{ENTRY_SCHEMA}, reason string")
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def parse_entries(batch: pa.Array) -> pa.Array:
        return pa.array([_parse_entry(line) for line in batch.to_pylist()], arrow_type)

    return lines.withColumn("entry", parse_entries("line_text")).select(
        *lines.columns, "entry.*"
    )


def _parse_entry(line: str) -> dict:
    entry = _parse_blocks(line)
    if entry is None:
        return {"reason": "syntax"}
    try:
        content = _get_block(entry, "proto_content")
        operations = _blocks(content, "operations")
        return {
            "time_usec": _get_integer(entry, "time_usec", bits=64),
            "service": _get_string(content, "service_name"),
            "operation_count": len(operations),
            "check_error_count": len(_blocks(content, "check_errors")),
            "quota_error_count": len(_blocks(content, "quota_errors")),
            "status_code": _get_integer(_get_block(content, "status"), "code", bits=32),
            "consumers": [
                _get_string(operation, "consumer_project_id")
                for operation in operations
            ],
        }
    except ValueError:
        return {"reason": "type"}


def _parse_blocks(line: str) -> _Block | None:
    """Map each field name to its raw scalars and nested blocks. Return None on a syntax error."""
    block_stack: list[_Block] = [{}]
    for name, scalar, closing_brace in _TOKEN_PATTERN.findall(line.rstrip(" \t")):
        if name:
            value = scalar or {}
            block_stack[-1].setdefault(name, []).append(value)
            if not scalar:
                block_stack.append(value)
        elif closing_brace and len(block_stack) > 1:
            block_stack.pop()
        else:
            return None
    return block_stack[0] if len(block_stack) == 1 else None


def _blocks(parent: _Block, name: str) -> list[_Block]:
    values = parent.get(name, [])
    if any(isinstance(value, str) for value in values):
        raise ValueError(f"{name} must be a block")
    return values


def _get_block(parent: _Block, name: str) -> _Block:
    return _blocks(parent, name)[-1] if name in parent else {}


def _get_integer(parent: _Block, name: str, bits: int) -> int:
    value = parent.get(name, ["0"])[-1]
    limit = 1 << (bits - 1)
    if not (
        isinstance(value, str)
        and _INTEGER_PATTERN.fullmatch(value)
        and -limit <= int(value) < limit
    ):
        raise ValueError(f"{name} must be an integer of {bits} bits")
    return int(value)


def _get_string(parent: _Block, name: str) -> str:
    value = parent.get(name, ['""'])[-1]
    if not (isinstance(value, str) and value.startswith('"')):
        raise ValueError(f"{name} must be a quoted string")
    if "\\" not in value:
        return value[1:-1]
    # Octal escapes represent UTF-8 bytes, so unescape at the byte level before decoding as UTF-8.
    return (
        value[1:-1]
        .encode()
        .decode("unicode_escape")
        .encode("latin-1")
        .decode(errors="replace")
    )
