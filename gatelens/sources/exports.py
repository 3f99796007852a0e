"""Load exported service statistics for analysis, accepting either legacy or current column names."""

import logging

from pyspark.sql import DataFrame

from gatelens.functions.numbers import parse_number
from gatelens.runtime import create_small_df
from gatelens.sources.schema_text import normalise_column_name

logger = logging.getLogger(__name__)

# Maps each statistic's legacy name, which the analysis uses, to its (current, descriptive) names.
_COLUMN_ALIASES = {
    "query_sum": ("query_sum", "query_count"),
    "check_sum": ("check_error_sum", "check_error_count"),
    "quota_sum": ("quota_error_sum", "quota_error_count"),
    "status_sum": ("status_error_sum", "status_error_count"),
    "query_per_interval": ("query_per_interval", "query_per_interval"),
    "query_dev": ("query_dev", "query_deviation"),
    "check_ratio": ("check_error_ratio", "check_error_ratio"),
    "quota_ratio": ("quota_error_ratio", "quota_error_ratio"),
    "status_ratio": ("status_error_ratio", "status_error_ratio"),
}
STATISTIC_COLUMNS = tuple(_COLUMN_ALIASES)


def cast_statistics(export_df: DataFrame) -> DataFrame:
    """Select the service and cast its statistics to double. Unparseable values become null."""
    cast_exprs = _numeric_cast_exprs(export_df)
    return export_df.selectExpr(
        "service", *(f"{cast_exprs[name]} AS {name}" for name in STATISTIC_COLUMNS)
    )


def load_statistics(export_df: DataFrame) -> DataFrame:
    """Return typed statistics per service, excluding the '' row that aggregates unattributed entries."""
    return cast_statistics(export_df).filter("service <> ''")


def with_descriptive_names(stats_df: DataFrame) -> DataFrame:
    """Rename statistic columns to their descriptive names, e.g. ``check_sum`` to ``check_error_count``."""
    return stats_df.withColumnsRenamed(
        {name: descriptive for name, (_, descriptive) in _COLUMN_ALIASES.items()}
    )


def profile_columns(export_df: DataFrame) -> DataFrame:
    """Log and return each statistic's source column name, type, and counts of null and unparseable values."""
    columns = _resolve_column_names(export_df)
    cast_exprs = _numeric_cast_exprs(export_df)
    dtypes = dict(export_df.dtypes)
    count_exprs = (
        f"array(count_if({column} IS NULL), count({column}) - count({cast_exprs[name]})) AS {name}"
        for name, column in columns.items()
    )
    counts = export_df.filter("service <> ''").selectExpr(*count_exprs).first()
    rows = [
        (column, dtypes[column], "double", *counts[name])
        for name, column in columns.items()
    ]
    for row in rows:
        logger.info("column %s: %s read as %s, %d null and %d unreadable cells", *row)
    schema = "column_name string, stored_type string, loaded_type string, nulls bigint, unreadable bigint"
    return create_small_df(export_df.sparkSession, rows, schema)


def _resolve_column_names(export_df: DataFrame) -> dict[str, str]:
    column_lookup = {
        normalise_column_name(column): column for column in export_df.columns
    }
    resolved = {
        name: column_lookup.get(normalise_column_name(current_name))
        or column_lookup.get(normalise_column_name(name))
        for name, (current_name, _) in _COLUMN_ALIASES.items()
    }
    missing = [
        name
        for name, column in {
            "service": column_lookup.get("service"),
            **resolved,
        }.items()
        if not column
    ]
    if missing:
        raise ValueError(
            f"the table lacks these columns under both their names: {', '.join(missing)}"
        )
    return resolved


def _numeric_cast_exprs(export_df: DataFrame) -> dict[str, str]:
    dtypes = dict(export_df.dtypes)
    return {
        name: (
            parse_number(column)
            if dtypes[column] == "string"
            else f"CAST({column} AS double)"
        )
        for name, column in _resolve_column_names(export_df).items()
    }
