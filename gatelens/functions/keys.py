"""Packed counter keys, such as ``service_-query_-shop.example``, for tables with a single key column."""


def pack_key(*parts: str) -> str:
    """Concatenate the entity type, field, optional interval and name with hyphens. Names are not escaped."""
    return f"concat_ws('-', {', '.join(f'CAST({part} AS string)' for part in parts)})"


def unpack_key(key: str, with_seconds: bool = False) -> str:
    """Split a packed key into a struct of its parts. The name may contain hyphens and the time may be negative."""
    pattern = r"(?s)\A(.{8})-(.{6})-" + (r"(-?\d+)-" if with_seconds else "()") + "(.*)"
    entity_type, field_name, seconds, entity_name = (
        f"regexp_extract({key}, r'{pattern}', {group})" for group in range(1, 5)
    )
    fields = [
        f"{entity_type} AS entity_type",
        f"{field_name} AS field_name",
        f"{entity_name} AS entity_name",
    ]
    if with_seconds:
        fields.insert(2, f"try_cast({seconds} AS bigint) AS seconds")
    return f"struct({', '.join(fields)})"
