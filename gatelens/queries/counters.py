"""Queries for interval counters and the statistics aggregated from them."""

from pyspark.sql import DataFrame, SparkSession

from gatelens.operators import counters, statistics
from gatelens.plans import daily_loads
from gatelens.plans.aggregation import AggregationOptions, aggregate_logs
from gatelens.queries import inputs
from gatelens.queries.inputs import ENTRIES_CTE, JSON_ENTRIES_CTE, WEEK, intervals_sql
from gatelens.sources.schema_text import apply_schema
from gatelens.sources.warehouse import Warehouse

LONG_ROWS = """
long_rows AS (
    SELECT seconds, 'service_' AS entity_type, service AS entity_name,
           unnest(['query_', 'check_', 'quota_', 'status']) AS field_name,
           unnest([query, check_error, quota_error, status_error]) AS field_value
    FROM service_intervals
    UNION ALL SELECT seconds, 'consumer', consumer, 'query_', query FROM consumer_intervals)"""


def _service_stats_sql(interval_count: int) -> str:
    return f"""
SELECT service, sum(query) AS query_sum, sum(check_error) AS check_error_sum,
       sum(quota_error) AS quota_error_sum, sum(status_error) AS status_error_sum,
       query_sum / {interval_count} AS query_per_interval,
       IF(query_sum = 0, 0, (max(query) - min(query)) / query_sum) AS query_dev,
       check_error_sum / query_sum AS check_error_ratio, quota_error_sum / query_sum AS quota_error_ratio,
       status_error_sum / query_sum AS status_error_ratio
FROM service_intervals GROUP BY service"""


def _week_long_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    entries_df = inputs.entries(spark, sf_dir)
    services_df = counters.service_intervals(entries_df, WEEK.interval)
    return counters.long_table(
        services_df, counters.consumer_intervals(entries_df, WEEK.interval)
    )


def log_aggregation_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the aggregation job on the JSON logs and return its service statistics cast to double."""
    warehouse = Warehouse.scratch(spark)
    options = AggregationOptions(
        inputs.restore_json_log_files(spark, sf_dir), warehouse.folder
    )
    aggregate_logs(spark, options)
    stats_df = warehouse.read(options.service_table.name)
    return stats_df.selectExpr(
        "service", *(f"double({name}) AS {name}" for name in stats_df.columns[1:])
    )


LOG_AGGREGATION_JOB_SQL = (
    f"WITH {JSON_ENTRIES_CTE}, {intervals_sql(2)} {_service_stats_sql(5)}"
)


def interval_entity_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the long-format counter table: one row per five-minute interval, service or consumer, and field."""
    return Warehouse.scratch(spark).replace(
        "interval_entity_fields", _week_long_table(spark, sf_dir)
    )


INTERVAL_ENTITY_FIELDS_SQL = (
    f"WITH {ENTRIES_CTE}, {intervals_sql(300)}, {LONG_ROWS} SELECT * FROM long_rows"
)


def interval_service_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the wide-format counter table: query and error counts per five-minute interval and service."""
    services_df = counters.service_intervals(
        inputs.entries(spark, sf_dir), WEEK.interval
    )
    return Warehouse.scratch(spark).replace(
        "interval_service_fields", counters.wide_table(services_df)
    )


INTERVAL_SERVICE_FIELDS_SQL = f"""
WITH {ENTRIES_CTE}, {intervals_sql(300)} SELECT * EXCLUDE (entries) FROM service_intervals"""


def service_field_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each service's totals, mean load, normalised load range and error ratios for the week."""
    services_df = counters.service_intervals(
        inputs.entries(spark, sf_dir), WEEK.interval
    )
    return Warehouse.scratch(spark).replace(
        "service_field_stats", statistics.service_stats(services_df, WEEK.count)
    )


SERVICE_FIELD_STATS_SQL = (
    f"WITH {ENTRIES_CTE}, {intervals_sql(300)} {_service_stats_sql(2016)}"
)


def consumer_field_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each consumer's query total, mean load and normalised load range for the week."""
    consumers_df = counters.consumer_intervals(
        inputs.entries(spark, sf_dir), WEEK.interval
    )
    stats_df = statistics.consumer_stats(consumers_df, WEEK.count)
    return Warehouse.scratch(spark).replace("consumer_field_stats", stats_df)


CONSUMER_FIELD_STATS_SQL = f"""
WITH {ENTRIES_CTE}, {intervals_sql(300)}
SELECT consumer, sum(query) AS query_sum, query_sum / 2016 AS query_per_interval,
       (max(query) - min(query)) / query_sum AS query_dev
FROM consumer_intervals GROUP BY consumer"""


def entity_field_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the min, max, total, mean and normalised range of each service and consumer counter."""
    return statistics.counter_summary(_week_long_table(spark, sf_dir), WEEK.count)


ENTITY_FIELD_SUMMARY_SQL = f"""
WITH {ENTRIES_CTE}, {intervals_sql(300)}, {LONG_ROWS}
SELECT entity_type, entity_name, field_name, min(field_value) AS min_value, max(field_value) AS max_value,
       sum(field_value) AS total, total / 2016 AS mean_per_interval,
       IF(total = 0, 0, (max_value - min_value) / total) AS deviation
FROM long_rows GROUP BY entity_type, entity_name, field_name"""


def selected_entity_field(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the default counter time series: queries per service and two-second interval."""
    return counters.counter_series(inputs.entries(spark, sf_dir))


SELECTED_ENTITY_FIELD_SQL = f"""
WITH {ENTRIES_CTE}, {intervals_sql(2)}
SELECT seconds, service AS entity_name, query AS field_value FROM service_intervals"""


def consumer_error_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute error totals and ratios per consumer, to show which consumers encounter or cause errors."""
    return statistics.consumer_errors(inputs.entries(spark, sf_dir))


CONSUMER_ERROR_STATS_SQL = f"""
WITH {ENTRIES_CTE},
charged AS (SELECT *, unnest(list_distinct(consumers)) AS consumer FROM entries)
SELECT consumer, sum(len([name FOR name IN consumers IF name = consumer]))::BIGINT AS query_sum,
       sum(check_error_count)::BIGINT AS check_error_sum, sum(quota_error_count)::BIGINT AS quota_error_sum,
       count(*) FILTER (status_code <> 0) AS status_error_sum, check_error_sum / query_sum AS check_error_ratio,
       quota_error_sum / query_sum AS quota_error_ratio, status_error_sum / query_sum AS status_error_ratio
FROM charged GROUP BY consumer"""


def top_consumers_per_service(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five consumers of each service by query count."""
    return statistics.top_consumers(inputs.entries(spark, sf_dir), limit=5)


TOP_CONSUMERS_PER_SERVICE_SQL = f"""
WITH {ENTRIES_CTE},
pairs AS (
    SELECT service, consumer, count(*) AS queries, count(*) FILTER (status_code <> 0) AS failed_queries
    FROM (SELECT service, status_code, unnest(consumers) AS consumer FROM entries) GROUP BY ALL)
SELECT service, (row_number() OVER (PARTITION BY service ORDER BY queries DESC, consumer))::INT AS consumer_rank,
       consumer, queries, failed_queries, queries / sum(queries) OVER (PARTITION BY service) AS query_share
FROM pairs QUALIFY consumer_rank <= 5"""


def schema_string_table_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write two-second service counters using the column types in a ``name:TYPE`` schema string."""
    schema = "seconds:INTEGER,service:STRING,query:String,check_error:FLOAT,quota_error:integer,status_error:STRING"
    wide_df = counters.wide_table(
        counters.service_intervals(inputs.entries(spark, sf_dir), interval=2)
    )
    return Warehouse.scratch(spark).replace(
        "interval_service_fields", apply_schema(wide_df, schema)
    )


SCHEMA_STRING_TABLE_WRITE_SQL = f"""
WITH {ENTRIES_CTE}, {intervals_sql(2)}
SELECT seconds, service, query::VARCHAR AS query, check_error, quota_error::BIGINT AS quota_error,
       status_error::VARCHAR AS status_error
FROM service_intervals"""


def key_value_append_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append service totals, then consumer totals, to a key-value table with composite keys."""
    entries_df = inputs.entries(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    totals_df = counters.long_table(
        counters.service_counters(entries_df), counters.consumer_counters(entries_df)
    )
    for code in (counters.SERVICE_CODE, counters.CONSUMER_CODE):
        stored_df = warehouse.append(
            "totals",
            counters.key_value_table(totals_df.filter(f"entity_type = '{code}'")),
        )
    return stored_df


KEY_VALUE_APPEND_SINK_SQL = f"""
WITH {ENTRIES_CTE}, {intervals_sql(300)}, {LONG_ROWS}
SELECT entity_type || '-' || field_name || '-' || entity_name AS destination,
       sum(field_value) AS agg_response_time
FROM long_rows GROUP BY ALL"""


def appended_counter_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate and append service counters for each arrival date, and return the resulting table."""
    log = daily_loads.stage_log_by_day(inputs.load_counter_log(spark, sf_dir))
    warehouse = Warehouse.scratch(spark)
    for arrival_date in daily_loads.list_arrival_dates(log):
        daily_loads.append_service_run(log, arrival_date, warehouse, WEEK.interval)
    return warehouse.read(daily_loads.RUNS_TABLE, daily_loads.RUNS_SCHEMA)


APPENDED_COUNTER_RUNS_SQL = f"""
WITH {ENTRIES_CTE}, {intervals_sql(300)}
SELECT load_date, seconds, service, sum(operation_count)::DOUBLE AS query,
       sum(check_error_count)::DOUBLE AS check_error, sum(quota_error_count)::DOUBLE AS quota_error,
       sum((status_code <> 0)::INT)::DOUBLE AS status_error
FROM timed GROUP BY ALL"""


def daily_counter_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert consumer counters for each arrival date, then replay the last date to demonstrate idempotency."""
    log = daily_loads.stage_log_by_day(inputs.load_counter_log(spark, sf_dir))
    warehouse = Warehouse.scratch(spark)
    arrival_dates = daily_loads.list_arrival_dates(log)
    for arrival_date in arrival_dates + arrival_dates[-1:]:
        daily_loads.merge_consumer_counters(log, arrival_date, warehouse, WEEK.interval)
    return daily_loads.consumer_table(warehouse).read()


DAILY_COUNTER_UPSERT_SQL = f"""
WITH {ENTRIES_CTE}, {intervals_sql(300)}
SELECT seconds, consumer, count(*) AS query, count(DISTINCT load_date) AS loads, max(load_date) AS last_load_date
FROM (SELECT seconds, load_date, unnest(consumers) AS consumer FROM timed) GROUP BY ALL"""
