"""Strict JSON parsing with Spark's built-in parser.

Scalars are parsed as ``variant``, which preserves the distinction between ``5``, ``"5"`` and ``5.0``. The
``read_*`` builders then return the type's default for a missing or null value, and null on a type mismatch.
"""

from gatelens.functions.numbers import parse_number

_STRICT_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                         'columnNameOfCorruptRecord', 'corrupt')"""


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within the expression ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def field_name_variants(name: str) -> list[str]:
    """Return a snake_case field name and, if different, its lowerCamelCase form."""
    first, *rest = name.split("_")
    return (
        [name, first + "".join(word.capitalize() for word in rest)] if rest else [name]
    )


def fields_with_name_variants(**fields: str) -> str:
    """Build struct field DDL that declares each field under both its snake_case and lowerCamelCase names."""
    return ", ".join(
        f"{alias}: {sql_type}"
        for name, sql_type in fields.items()
        for alias in field_name_variants(name)
    )


def get_field(parent: str, name: str) -> str:
    """Get a struct or map field by either its snake_case or lowerCamelCase name."""
    return f"coalesce({', '.join(f'{parent}[{alias!r}]' for alias in field_name_variants(name))})"


def parse_with_sentinel(text: str, fields: str = "", item: str | None = None) -> str:
    """Parse ``text`` as an object with the given struct fields, or as the map type ``item``. See :func:`unwrap_parsed`.

    ``from_json`` ignores content after the first value, so two concatenated entries would be accepted as one. To
    detect this, the text is parsed as the first element of an array ending in a sentinel. The sentinel is the text's
    own hash, so the input cannot forge it.
    """
    item = item or f"struct<{fields + ', ' if fields else ''}_seal: string>"
    envelope = f"""concat('{{"items":[', {text}, ',{{"_seal":"', {_sentinel(text)}, '"}}]}}')"""
    return f"from_json({envelope}, 'items array<{item}>, corrupt string', {_STRICT_OPTIONS})"


def unwrap_parsed(parsed: str, text: str) -> str:
    """Extract the object from :func:`parse_with_sentinel`; null unless ``text`` was one object matching the schema."""
    return f"""CASE WHEN {parsed}.corrupt IS NULL AND string(get({parsed}.items, 1)._seal) = {_sentinel(text)}
                    THEN get({parsed}.items, 0) END"""


def rejection_reason(text: str) -> str:
    """Return why a line failed to parse: 'blank', 'syntax' or, for a well-formed object, 'type'."""
    untyped_object = let("bare", parse_with_sentinel(text), unwrap_parsed("bare", text))
    return rf"CASE WHEN {text} RLIKE r'\A[ \t]*\z' THEN 'blank' WHEN {untyped_object} IS NULL THEN 'syntax' ELSE 'type' END"


def is_absent(value: str) -> str:
    """Check whether the field is missing or JSON null."""
    return f"({value} IS NULL OR is_variant_null({value}))"


def read_string(value: str) -> str:
    """Read a JSON string."""
    return f"""CASE WHEN {is_absent(value)} THEN ''
                    WHEN schema_of_variant({value}) = 'STRING' THEN CAST({value} AS string) END"""


def read_integer(
    value: str, sql_type: str, written_as: str = "'STRING', 'BIGINT'"
) -> str:
    """Read a quoted or unquoted integer (digits with an optional minus sign) that fits in ``sql_type``."""
    digits = f"CAST({value} AS string)"
    return rf"""CASE WHEN {is_absent(value)} THEN CAST(0 AS {sql_type})
                     WHEN schema_of_variant({value}) IN ({written_as}) AND {digits} RLIKE r'\A-?\d+\z'
                     THEN try_cast({digits} AS {sql_type}) END"""


def read_unsigned(value: str, bits: int) -> str:
    """Read an unsigned integer of the given bit width. Unquoted values that overflow bigint are parsed as decimals."""
    number = read_integer(
        value, "decimal(20, 0)", "'STRING', 'BIGINT', 'DECIMAL(19,0)', 'DECIMAL(20,0)'"
    )
    return let(
        "number",
        number,
        f"CASE WHEN number >= 0 AND number < {2**bits} THEN number END",
    )


def read_double(value: str) -> str:
    """Read a quoted or unquoted number, or a quoted NaN or infinity."""
    return f"IF({is_absent(value)}, 0D, {parse_number(f'CAST({value} AS string)')})"


def read_boolean(value: str) -> str:
    """Read a JSON boolean."""
    return f"""CASE WHEN {is_absent(value)} THEN false
                    WHEN schema_of_variant({value}) = 'BOOLEAN' THEN CAST({value} AS boolean) END"""


def read_timestamp(value: str) -> str:
    """Read an RFC 3339 timestamp. There is no default, so a missing value also returns null."""
    text = f"CAST({value} AS string)"
    pattern = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)\z"
    return f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast({text} AS timestamp) END"


def count_objects(values: str) -> str:
    """Count the objects in an array. A null element is treated as a type mismatch."""
    return f"""CASE WHEN {values} IS NULL THEN 0
                    WHEN forall({values}, item -> item IS NOT NULL) THEN size({values}) END"""


def quote_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sentinel(text: str) -> str:
    return f"hex(xxhash64({text}))"
