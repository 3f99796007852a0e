"""Report queries on quota calls: balances, reconciliation drift and request validation."""

from pyspark.sql import DataFrame, SparkSession

from gatelens.operators import quota
from gatelens.sources.tables import read_table

CALLS = """
calls AS (
    SELECT call_id, call_time, rpc_method, coalesce(service_name, '') AS service,
           coalesce(operation_id, '') AS operation_id, coalesce(consumer_id, '') AS consumer_id,
           coalesce(method_name, '') AS method_name, coalesce(quota_mode, '') AS quota_mode,
           coalesce(quota_metrics, []) AS quota_metrics, coalesce(len(error_codes), 0) = 0 AS succeeded
    FROM quota_calls)"""

ITEMS = f"""{CALLS},
counting AS (
    SELECT * FROM calls WHERE succeeded
    QUALIFY operation_id = ''
            OR row_number() OVER (PARTITION BY service, rpc_method, operation_id ORDER BY call_time, call_id) = 1),
listed AS (
    SELECT *, coalesce(item.metric_name, '') AS metric_name, coalesce(item.amount, 0) AS amount, item.as_of
    FROM (SELECT *, unnest(quota_metrics) AS item, (generate_subscripts(quota_metrics, 1) - 1)::INT AS item_index
          FROM counting)),
items AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY service, consumer_id, metric_name) AS account,
           row_number() OVER (ORDER BY call_time, call_id, item_index) AS place
    FROM listed WHERE metric_name IN (SELECT metric_name FROM metric_definitions WHERE quota_type = 'ALLOCATION')),
movements AS (
    SELECT *, IF(rpc_method = 'RELEASE_QUOTA', -amount, amount) AS signed_amount FROM items
    WHERE rpc_method IN ('ALLOCATE_QUOTA', 'RELEASE_QUOTA')
      AND quota_mode IN ('NORMAL', 'BEST_EFFORT', 'ADJUST_ONLY'))"""


def _read_quota_tables(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "quota_calls"), read_table(
        spark, sf_dir, "metric_definitions"
    )


def quota_usage_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the running balance of allocated quota per service, consumer and metric."""
    return quota.usage_ledger(*_read_quota_tables(spark, sf_dir))


QUOTA_USAGE_LEDGER_SQL = f"""
WITH {ITEMS}
SELECT call_id, item_index, service, consumer_id, metric_name, call_time, signed_amount,
       (sum(signed_amount) OVER (PARTITION BY account ORDER BY place))::BIGINT AS balance
FROM movements"""


def quota_reconciliation_deltas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the drift between service-reported usage and recorded usage."""
    return quota.reconciliation_deltas(*_read_quota_tables(spark, sf_dir))


QUOTA_RECONCILIATION_DELTAS_SQL = f"""
WITH {ITEMS},
ends AS (
    SELECT *, lag(place, 1, 0) OVER (PARTITION BY account ORDER BY place) AS previous_end
    FROM items WHERE rpc_method = 'END_RECONCILIATION'),
started AS (
    SELECT e.*, s.call_id AS start_call_id, s.place AS start_place, s.as_of AS announced
    FROM ends e LEFT JOIN items s
      ON s.rpc_method = 'START_RECONCILIATION' AND s.account = e.account AND s.place BETWEEN previous_end AND e.place
    QUALIFY row_number() OVER (PARTITION BY e.place ORDER BY s.place DESC) = 1),
summed AS (
    SELECT *,
           (SELECT coalesce(sum(signed_amount), 0) FROM movements m
            WHERE m.account = e.account AND m.place BETWEEN start_place AND e.place
              AND (announced IS NULL OR m.call_time >= announced))::BIGINT AS in_flight,
           (SELECT coalesce(sum(signed_amount), 0) FROM movements m
            WHERE m.account = e.account AND m.place BETWEEN previous_end AND e.place)::BIGINT AS moved
    FROM started e)
SELECT call_id, item_index, service, consumer_id, metric_name, start_call_id, amount AS reported, in_flight,
       amount + in_flight AS usage_after,
       lag(amount + in_flight, 1, 0) OVER (PARTITION BY account ORDER BY place) + moved AS recorded,
       usage_after - recorded AS delta
FROM summed"""


def invalid_quota_calls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return quota requests that violate a schema constraint, to identify misbehaving clients."""
    return quota.invalid_calls(*_read_quota_tables(spark, sf_dir))


INVALID_QUOTA_CALLS_SQL = f"""
WITH {CALLS},
named AS (
    SELECT *, [coalesce(item.metric_name, '') FOR item IN quota_metrics] AS names,
           (SELECT coalesce(list(metric_name), []) FROM metric_definitions) AS defined,
           (SELECT coalesce(list(metric_name), []) FROM metric_definitions WHERE quota_type = 'RATE') AS rates
    FROM calls),
verdicts AS (
    SELECT call_id, service,
           rpc_method IN ('ALLOCATE_QUOTA', 'RELEASE_QUOTA')
               AND quota_mode NOT IN ('NORMAL', 'BEST_EFFORT', 'CHECK_ONLY', 'QUERY_ONLY', 'ADJUST_ONLY')
               AS mode_missing,
           rpc_method = 'RELEASE_QUOTA' AND quota_mode IN ('CHECK_ONLY', 'QUERY_ONLY')
               OR quota_mode = 'ADJUST_ONLY' AND list_has_any(names, rates) AS mode_unsupported,
           method_name <> '' AND len(names) > 0 AS method_and_metrics,
           list_unique(names) < len(names) AS repeated_metric,
           NOT list_has_all(defined, names) AS undefined_metric,
           NOT regexp_full_match(consumer_id, '(?s)(project|project_number|api_key):.+') AS consumer_format,
           rpc_method = 'START_RECONCILIATION'
               AND len([1 FOR item IN quota_metrics IF item.as_of IS NULL OR item.as_of <= call_time]) > 0
               AS start_not_future
    FROM named)
SELECT call_id, broken_rule, service
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (call_id, service)) INTO NAME broken_rule VALUE broken) WHERE broken"""
