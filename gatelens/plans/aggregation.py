"""Aggregation job: reads raw log files and writes four tables of interval counters and statistics."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gatelens.operators import counters, line_tally, statistics
from gatelens.runtime import checkpoint, run_concurrently
from gatelens.sources.log_files import LINE_PARSERS, LineCounts, read_log_files
from gatelens.sources.schema_text import apply_schema, parse_schema
from gatelens.sources.warehouse import Warehouse, validate_table_name

# Malformed lines are always quarantined. "skip" excludes them from the results, "default" counts them as
# entries with no fields set, and "fail" aborts the job before any result table is written.
MALFORMED_POLICIES = ("skip", "default", "fail")


@dataclass(frozen=True)
class TableOptions:
    """A result table's name and schema, as a ``name:TYPE`` list. Without a schema, all columns are strings."""

    name: str
    schema: str | None = None


@dataclass(frozen=True)
class AggregationOptions:
    """Configuration for the aggregation job, validated on construction."""

    source: str
    output: str
    interval: int = 2
    interval_count: int = 5
    line_format: str = "json"
    on_malformed: str = "skip"
    long_table: TableOptions = TableOptions("interval_entity_fields")
    wide_table: TableOptions = TableOptions("interval_service_fields")
    service_table: TableOptions = TableOptions("service_field_stats")
    consumer_table: TableOptions = TableOptions("consumer_field_stats")
    quarantine_table: str = "quarantine"

    def __post_init__(self) -> None:
        if not self.source.strip() or not self.output.strip():
            raise ValueError("both a file pattern and an output folder are needed")
        if self.interval < 1 or self.interval_count < 1:
            raise ValueError("the interval and the interval count must be at least 1")
        if self.line_format not in LINE_PARSERS:
            raise ValueError(
                f"the line format must be one of {', '.join(LINE_PARSERS)}"
            )
        if self.on_malformed not in MALFORMED_POLICIES:
            raise ValueError(
                f"on_malformed must be one of {', '.join(MALFORMED_POLICIES)}"
            )
        tables = [
            (self.long_table, counters.LONG_COLUMNS),
            (self.wide_table, counters.WIDE_COLUMNS),
            (self.service_table, statistics.SERVICE_STATS_COLUMNS),
            (self.consumer_table, statistics.CONSUMER_STATS_COLUMNS),
        ]
        names = [self.quarantine_table, *(table.name for table, _ in tables)]
        if len({validate_table_name(name) for name in names}) < len(names):
            raise ValueError("every table needs a name of its own")
        for table, columns in tables:
            parse_schema(table.schema, columns)


def aggregate_logs(spark: SparkSession, options: AggregationOptions) -> LineCounts:
    """Parse the log files once and overwrite the quarantine table and the four result tables.

    The job is idempotent: every table is rebuilt from the source files, so it is safe to rerun after a failure.
    """
    warehouse = Warehouse(spark, options.output)
    parsed = LINE_PARSERS[options.line_format](read_log_files(spark, options.source))
    aggregated = checkpoint(line_tally.tally_lines(parsed, options.interval))
    counts = line_tally.line_counts(aggregated).log()
    write_quarantine = partial(
        warehouse.replace,
        options.quarantine_table,
        line_tally.rejected_lines(aggregated),
    )
    if counts.rejected and options.on_malformed == "fail":
        write_quarantine()
        raise ValueError(
            f"{counts.rejected} malformed lines, see {warehouse.path(options.quarantine_table)}"
        )
    write_tasks = (
        partial(warehouse.replace, table.name, apply_schema(df, table.schema))
        for table, df in _build_result_tables(aggregated, options).items()
    )
    run_concurrently(spark, write_quarantine, *write_tasks)
    return counts


def _build_result_tables(
    aggregated: DataFrame, options: AggregationOptions
) -> dict[TableOptions, DataFrame]:
    services = line_tally.service_intervals(
        aggregated, count_malformed=options.on_malformed == "default"
    )
    consumers = line_tally.consumer_intervals(aggregated)
    return {
        options.long_table: counters.long_table(services, consumers),
        options.wide_table: counters.wide_table(services),
        options.service_table: statistics.service_stats(
            services, options.interval_count
        ),
        options.consumer_table: statistics.consumer_stats(
            consumers, options.interval_count
        ),
    }
