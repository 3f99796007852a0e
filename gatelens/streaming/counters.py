"""Incrementally updated counter tables that handle out-of-order and arbitrarily late log entries.

Intervals are never finalised, so counters are kept in the output table rather than in Spark's state store, which would
grow without bound. Each micro-batch is aggregated independently and merged into that table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gatelens.operators import counters, line_tally, statistics
from gatelens.runtime import cached
from gatelens.sources.entries import log_entries
from gatelens.sources.json_entries import parse_json_lines
from gatelens.sources.merged_table import LATEST, MergedTable
from gatelens.sources.warehouse import Warehouse
from gatelens.streaming.runner import StreamOptions, start_batches

LONG_TABLE = "live_entity_fields"

_INTERVALS_PER_SPAN = 288


def long_table(warehouse: Warehouse, name: str = LONG_TABLE) -> MergedTable:
    """Return the output table of :func:`start_log_aggregation`."""
    schema = "seconds bigint, entity_type string, entity_name string, field_name string, field_value double"
    return MergedTable(warehouse, name, schema, counters.LONG_COLUMNS[:-1])


def start_log_aggregation(
    options: StreamOptions, interval: int = 2, name: str = LONG_TABLE
) -> list[StreamingQuery]:
    """Aggregate JSON logs into the long-format counter table. Malformed lines go to ``<name>_quarantine``."""
    warehouse = options.warehouse
    table = long_table(warehouse, name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(line_tally.tally_lines(batch_df, interval)) as counts:
            warehouse.put_batch(
                f"{name}_quarantine", batch_id, line_tally.rejected_lines(counts)
            )
            deltas = counters.long_table(
                line_tally.service_intervals(counts),
                line_tally.consumer_intervals(counts),
            )
            table.merge(batch_id, deltas)

    return [
        start_batches(
            parse_json_lines(options.watch_lines()), name, options, process_batch
        )
    ]


def consumer_table(warehouse: Warehouse) -> MergedTable:
    """Return the output table of :func:`start_consumer_counts`."""
    schema = "seconds bigint, consumer string, query bigint"
    return MergedTable(warehouse, "consumer_queries", schema, ("seconds", "consumer"))


def start_consumer_counts(
    options: StreamOptions, interval: int = 300
) -> list[StreamingQuery]:
    """Count queries per interval and consumer, deduplicating entries from an at-least-once source.

    Processed IDs are stored by the hour of ``received_at``. Duplicates have the same ``received_at`` as the original,
    so each batch only looks up the hours it contains. Stored IDs never expire.
    """
    table = consumer_table(options.warehouse)
    seen_ids = MergedTable(
        options.warehouse,
        "counted_entries",
        "hour bigint, entry_id bigint",
        ("hour", "entry_id"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.dropDuplicates(list(seen_ids.keys))) as entries:
            new_entries = entries.join(
                seen_ids.read_touched(entries), list(seen_ids.keys), "left_anti"
            )
            # Commit the IDs last so that a retry after a partial failure identifies the same entries as new.
            table.merge(batch_id, counters.consumer_intervals(new_entries, interval))
            seen_ids.merge(batch_id, entries.select(*seen_ids.keys))

    hour = "coalesce(unix_seconds(received_at) DIV 3600, 0) AS hour"
    log = log_entries(options.watch_log(), "entry_id", hour).select(
        *seen_ids.keys, "time_usec", "consumers"
    )
    return [start_batches(log, table.name, options, process_batch)]


def service_stats_table(warehouse: Warehouse) -> MergedTable:
    """Return the output table of :func:`start_service_stats`."""
    schema = ", ".join(
        [
            "service string",
            *(f"{name} double" for name in statistics.SERVICE_STATS_COLUMNS[1:]),
        ]
    )
    return MergedTable(warehouse, "live_service_stats", schema, ("service",), LATEST)


def start_service_stats(
    options: StreamOptions, interval: int = 300, interval_count: int = 2016
) -> list[StreamingQuery]:
    """Upsert statistics for the services in each micro-batch.

    A late entry can raise a service's minimum, so computing min and max also requires a table of interval counters.
    That table is rolled up into spans of 288 intervals, and each batch rereads only the spans it changed.
    """
    warehouse = options.warehouse
    span_keys = ["span", "service"]
    base_ddl = ", ".join(
        [
            "span bigint, service string",
            *(f"{name} bigint" for name in counters.COUNTERS),
        ]
    )
    intervals = MergedTable(
        warehouse,
        "service_intervals",
        f"{base_ddl}, seconds bigint",
        (*span_keys, "seconds"),
    )
    spans = MergedTable(
        warehouse,
        "service_spans",
        f"{base_ddl}, quietest bigint, busiest bigint",
        span_keys,
        LATEST,
    )
    stats = service_stats_table(warehouse)
    span = F.expr(f"seconds DIV {_INTERVALS_PER_SPAN * interval}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            counters.service_intervals(batch_df, interval)
            .drop("entries")
            .withColumn("span", span)
        ) as deltas:
            intervals.merge(batch_id, deltas)
            changed = intervals.read_touched(deltas).join(
                deltas.select(span_keys).distinct(), span_keys, "left_semi"
            )
            spans.merge(batch_id, statistics.aggregate_service_spans(changed, "span"))
            service_spans = spans.read().join(
                deltas.select("service").distinct(), "service", "left_semi"
            )
            stats.merge(
                batch_id,
                statistics.service_stats_from_spans(service_spans, interval_count),
            )

    entries = log_entries(options.watch_log()).drop("consumers")
    return [start_batches(entries, stats.name, options, process_batch)]
