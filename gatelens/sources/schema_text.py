"""Parse and apply schema strings supplied at launch, e.g. ``seconds:INTEGER,service:STRING,query:FLOAT``."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

# Maps the type names in a schema string to Spark SQL types.
# Numbers cast to TIMESTAMP are interpreted as Unix epoch seconds.
COLUMN_TYPES = {
    "STRING": "string",
    "INTEGER": "bigint",
    "INT64": "bigint",
    "FLOAT": "double",
    "FLOAT64": "double",
    "NUMERIC": "decimal(38, 9)",
    "BOOLEAN": "boolean",
    "BOOL": "boolean",
    "TIMESTAMP": "timestamp",
}


class StoredColumn(NamedTuple):
    """A source column with its output name and Spark SQL type."""

    source: str
    name: str
    sql_type: str


def normalise_column_name(name: str) -> str:
    """Remove underscores and lowercase the name so that ``query_sum`` and ``querySum`` match."""
    return name.replace("_", "").lower()


def parse_schema(schema_text: str | None, columns: Sequence[str]) -> list[StoredColumn]:
    """Parse a schema string and validate it against the available columns. If None, store all columns as strings.

    Type names are case-insensitive, and column names may be snake_case or camelCase.
    """
    if schema_text is None:
        return [StoredColumn(column, column, "string") for column in columns]
    column_lookup = {normalise_column_name(column): column for column in columns}
    output_columns: dict[str, StoredColumn] = {}
    for pair in schema_text.split(","):
        parts = [part.strip() for part in pair.split(":")]
        if len(parts) != 2 or not all(parts):
            raise ValueError(f"malformed pair {pair!r}: expected name:TYPE")
        name, type_name = parts
        if type_name.upper() not in COLUMN_TYPES:
            raise ValueError(
                f"unknown type {type_name!r}: expected one of {', '.join(COLUMN_TYPES)}"
            )
        source = column_lookup.get(normalise_column_name(name))
        if source is None:
            raise ValueError(
                f"unknown column {name!r}: expected one of {', '.join(columns)}"
            )
        if source in output_columns:
            raise ValueError(f"column {name!r} is given twice")
        output_columns[source] = StoredColumn(
            source, name, COLUMN_TYPES[type_name.upper()]
        )
    return list(output_columns.values())


def apply_schema(df: DataFrame, schema_text: str | None) -> DataFrame:
    """Select, rename and cast columns to match a schema string. Doubles cast to string look like '44.0' or '1.25E7'."""
    output_columns = parse_schema(schema_text, df.columns)
    return df.selectExpr(
        *(
            f"CAST({source} AS {sql_type}) AS {name}"
            for source, name, sql_type in output_columns
        )
    )
