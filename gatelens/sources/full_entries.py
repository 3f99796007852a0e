"""Decode JSON log lines against the full entry schema, preserving unknown fields.

A single traversal validates each line's fields and rewrites them as canonical JSON: snake_case names, unquoted
numbers, enum names, and defaults prepended to each message. ``from_json`` then parses the result into a nested row.
The traversal uses constant lookup tables, so the generated SQL grows with the depth of the schema rather than with
its hundreds of fields. One expression per field would take Spark longer to plan than to execute.
"""

import json
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from gatelens.functions import json_values
from gatelens.functions.json_values import (
    is_absent,
    let,
    quote_literal,
    field_name_variants,
)
from gatelens.runtime import compute_once
from gatelens.sources.entry_schema import STANDARD_SCHEMA, EntrySchema, Field

# Canonical JSON contains no raw tabs or newlines, so both are safe delimiters. Tabs delimit the path of an invalid
# field, and newlines delimit an unknown field.
_FAULT, _UNLISTED = r"'\t'", r"'\n'"

_READERS = {
    "bool": json_values.read_boolean,
    "double": json_values.read_double,
    "int32": partial(json_values.read_integer, sql_type="int"),
    "int64": partial(json_values.read_integer, sql_type="bigint"),
    "uint32": partial(json_values.read_unsigned, bits=32),
    "uint64": partial(json_values.read_unsigned, bits=64),
}


def decode_json_lines(
    lines: DataFrame, schema: EntrySchema = STANDARD_SCHEMA
) -> DataFrame:
    """Decode ``line_text``, adding ``time_usec``, the nested ``content``, ``unlisted``, ``reason`` and ``field``.

    Missing scalars get their defaults and missing lists are empty, while missing messages and oneof fields stay
    null. Enum values are decoded to names, and unknown values are kept as logged. ``unlisted`` is a JSON object of
    all unknown fields keyed by path, or null if there are none. ``reason`` is null for a valid line, otherwise
    'blank', 'syntax' or 'type'. For 'type' errors, ``field`` is the path of a value with the wrong type, or of a
    message with multiple oneof fields set.
    """

    def extract_delimited(sep: str) -> str:
        return f"IF(contains(canonical, {sep}), filter(split(canonical, {sep}), (piece, i) -> i % 2 = 1), NULL)"

    rejection_sql = json_values.rejection_reason("line_text")
    canonical_sql = _TraversalSqlBuilder(schema).message(
        "entry", str(list(schema.messages).index("Entry")), "''", {"Entry"}
    )
    parse_sql = json_values.parse_with_sentinel(
        "line_text", item="map<string, variant>"
    )
    return (
        lines.selectExpr(
            "*",
            f"{let('parsed', parse_sql, json_values.unwrap_parsed('parsed', 'line_text'))} AS entry",
        )
        .selectExpr(
            *lines.columns, f"IF(entry IS NULL, NULL, {canonical_sql}) AS canonical"
        )
        .selectExpr(
            "*",
            rf"regexp_replace(array_min({extract_delimited(_FAULT)}), r'^\.|\[\d+\]', '') AS field",
        )
        .transform(
            compute_once,
            reason=f"IF(canonical IS NULL, {rejection_sql}, IF(field IS NULL, NULL, 'type'))",
        )
        .selectExpr(
            "* EXCEPT (canonical)", "IF(reason IS NULL, canonical, NULL) AS canonical"
        )
        .selectExpr("*", f"from_json(canonical, '{schema.sql_type('Entry')}') AS entry")
        .selectExpr(
            *lines.columns,
            "entry.time_usec",
            "entry.proto_content AS content",
            f"concat('{{', array_join({extract_delimited(_UNLISTED)}, ','), '}}') AS unlisted",
            "reason",
            "field",
        )
    )


class _TraversalSqlBuilder:
    """Builds the traversal SQL, referencing messages, enums and fields by index.

    Spark's planning time grows steeply with lambda nesting depth, so each message level adds only two lambdas.
    """

    def __init__(self, schema: EntrySchema) -> None:
        fields = [
            (message, field)
            for message in schema.messages
            for field in schema.fields(message)
        ]
        type_ids = {
            name: index
            for names in (schema.messages, schema.enums)
            for index, name in enumerate(names)
        }
        self._schema = schema
        self._places = {field_key: index for index, field_key in enumerate(fields)}
        self._names = _string_array_sql(field.name for _, field in fields)
        self._kinds = _string_array_sql(self._kind(field) for _, field in fields)
        self._are_lists = f"CAST({_string_array_sql(field.repeated for _, field in fields)} AS array<boolean>)"
        self._targets = f"CAST({_string_array_sql(type_ids.get(field.kind, 0) for _, field in fields)} AS array<int>)"
        self._enum_numbers = _string_array_sql(
            f"{type_ids[enum]}:{n}"
            for enum, names in schema.enums.items()
            for n in names
        )
        self._enum_names = _string_array_sql(
            json.dumps(name)
            for names in schema.enums.values()
            for name in names.values()
        )

    def message(
        self,
        members: str,
        type_id: str,
        path: str,
        candidate_types: set[str],
        depth: int = 0,
    ) -> str:
        """Build SQL for the canonical JSON of one of ``candidate_types``, or null if the object itself is invalid."""
        schema, member = self._schema, f"own{depth}"
        fields_by_message = {
            name: schema.fields(name) if name in candidate_types else []
            for name in schema.messages
        }
        field_index_maps = ", ".join(
            f"str_to_map('{','.join(f'{key}:{self._places[name, f]}' for f in fields for key in field_name_variants(f.name))}')"
            for name, fields in fields_by_message.items()
        )
        indexed_members = f"""transform(map_entries({members}), written -> named_struct(
            'key', written.key, 'value', written.value, 'path', {path},
            'place', CAST(array({field_index_maps}) AS array<map<string, int>>)[{type_id}][written.key]))"""
        path_key = _json_string_sql(
            f"substring(concat({member}.path, '.', {member}.key), 2)"
        )
        value = self._field(
            member,
            [field for fields in fields_by_message.values() for field in fields],
            depth,
        )
        member_sql = f"""CASE
            WHEN {member}.place IS NULL
            THEN concat(',', {_UNLISTED}, {path_key}, ':', coalesce(to_json({member}.value), 'null'), {_UNLISTED})
            WHEN NOT {is_absent(f"{member}.value")} THEN concat(',"', {self._names}[{member}.place], '":', {value}) END"""
        defaults = _string_array_sql(
            _default_members_json(schema, name) if fields else ""
            for name, fields in fields_by_message.items()
        )
        sql = f"concat('{{', {defaults}[{type_id}], array_join(transform({indexed_members}, {member} -> {member_sql}), ''), '}}')"
        for index, fields in enumerate(fields_by_message.values()):
            if oneof_keys := [
                key
                for field in fields
                if field.alternative
                for key in field_name_variants(field.name)
            ]:
                oneof_members = f"map_filter({members}, (k, v) -> array_contains({_string_array_sql(oneof_keys)}, k) AND NOT {is_absent('v')})"
                sql = f"IF({type_id} = {index} AND size({oneof_members}) > 1, NULL, {sql})"
        return sql

    def _field(self, member: str, candidate_fields: list[Field], depth: int) -> str:
        """Build SQL for a field value. Single values are wrapped in an array so nested SQL is generated only once."""
        item = f"item{depth}"
        index = f"index{depth}"
        path = f"concat({member}.path, '.', {self._names}[{member}.place])"
        is_list = f"{self._are_lists}[{member}.place]"
        type_id = f"{self._targets}[{member}.place]"
        enum_index = f"int(array_position({self._enum_numbers}, concat({type_id}, ':', string({item})))) - 1"
        json_string = _json_string_sql(f"string({item})")
        readers = {
            "string": f"IF(schema_of_variant({item}) = 'STRING', {json_string}, NULL)",
            "timestamp": f"IF({json_values.read_timestamp(item)} IS NULL, NULL, to_json({item}))",
            "enum": f"""IF(schema_of_variant({item}) IN ('STRING', 'BIGINT'),
                coalesce(get({self._enum_names}, {enum_index}), {json_string}), NULL)""",
            **{kind: f"string({read(item)})" for kind, read in _READERS.items()},
        }
        if (
            nested_types := {field.kind for field in candidate_fields}
            & self._schema.messages.keys()
        ):
            child_path = f"concat({path}, IF({is_list}, concat('[', {index}, ']'), ''))"
            members = f"try_cast({item} AS map<string, variant>)"
            readers["message"] = self.message(
                members, type_id, child_path, nested_types, depth + 1
            )
        cases = " ".join(
            f"WHEN '{kind}' THEN {readers[kind]}"
            for kind in dict.fromkeys(map(self._kind, candidate_fields))
        )
        value = f"coalesce(IF({is_absent(item)}, NULL, CASE {self._kinds}[{member}.place] {cases} END), {_error_marker_sql(path)})"
        items = f"IF({is_list}, try_cast({member}.value AS array<variant>), array({member}.value))"
        values = f"array_join(transform({items}, ({item}, {index}) -> {value}), ',')"
        return f"coalesce(concat(IF({is_list}, '[', ''), {values}, IF({is_list}, ']', '')), {_error_marker_sql(path)})"

    def _kind(self, field: Field) -> str:
        if field.kind in self._schema.messages:
            return "message"
        return "enum" if field.kind in self._schema.enums else field.kind


def _string_array_sql(values: Iterable[object]) -> str:
    """Build SQL for a constant string array from a single literal. Values must not contain tabs."""
    return f"split({quote_literal(chr(9).join(map(str, values)))}, {_FAULT})"


def _json_string_sql(expr: str) -> str:
    """Build SQL to JSON-encode a string. ``to_json`` is slow to initialise, so use it only when escaping is needed."""
    return rf"""IF({expr} RLIKE r'["\\\x00-\x1f]', to_json(CAST({expr} AS variant)), concat('"', {expr}, '"'))"""


def _error_marker_sql(path: str) -> str:
    return f"concat({_FAULT}, {path}, {_FAULT})"


def _default_members_json(schema: EntrySchema, message: str) -> str:
    """Return a message's defaults as JSON members. Spark keeps the last duplicate key, so later values override them."""

    def get_default_json(field: Field) -> str:
        if field.repeated:
            return "[]"
        if field.name == "proto_content" and message == "Entry":
            return f"{{{_default_members_json(schema, field.kind)}}}"
        if field.alternative or field.kind in schema.messages:
            return "null"
        if field.kind in schema.enums:
            return json.dumps(schema.enums[field.kind].get(0, "0"))
        return {"string": '""', "bool": "false", "timestamp": "null"}.get(
            field.kind, "0"
        )

    members = [
        f'"{field.name}":{get_default_json(field)}' for field in schema.fields(message)
    ]
    return ",".join(
        [member for member in members if not member.endswith(":null")] or members
    )
