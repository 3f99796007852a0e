"""Usage accounting, reconciliation and validation for quota calls.

An *account* is keyed by service, consumer and metric. Calls can be heavily skewed towards one account, so running
aggregates use :class:`gatelens.operators.running.Ordering` instead of a window partitioned by account.
"""

from pyspark.sql import DataFrame

from gatelens.operators.lookups import join_lookup
from gatelens.operators.running import Ordering
from gatelens.runtime import checkpoint, compute_once

ACCOUNT_KEYS = ("service", "consumer_id", "metric_name")

_IS_QUOTA_REQUEST = "rpc_method IN ('ALLOCATE_QUOTA', 'RELEASE_QUOTA')"
_MUTATING_MODES = "'NORMAL', 'BEST_EFFORT', 'ADJUST_ONLY'"
_READ_ONLY_MODES = "'CHECK_ONLY', 'QUERY_ONLY'"
_MUTATES_QUOTA = f"{_IS_QUOTA_REQUEST} AND quota_mode IN ({_MUTATING_MODES})"
_SIGNED_AMOUNT = "CASE rpc_method WHEN 'ALLOCATE_QUOTA' THEN amount WHEN 'RELEASE_QUOTA' THEN -amount END"


def usage_ledger(quota_calls: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return each quota movement (allocation or release) with its account's running balance, deduplicating retries."""
    columns = ["call_id", "item_index", *ACCOUNT_KEYS, "call_time", "signed_amount"]
    movements = _allocation_items(
        quota_calls.filter(_IS_QUOTA_REQUEST), definitions
    ).filter(_MUTATES_QUOTA)
    ordering = Ordering(ACCOUNT_KEYS, ["call_time", "call_id", "item_index"])
    running_totals = ordering.sum_before(
        ordering.cut(movements.select(*columns)), earlier="signed_amount"
    )
    return running_totals.selectExpr(*columns, "earlier + signed_amount AS balance")


def reconciliation_deltas(quota_calls: DataFrame, definitions: DataFrame) -> DataFrame:
    """Compute the difference between reported and recorded usage at each reconciliation end event.

    Reported usage refers to the start event's ``as_of`` time, so movements from then on are treated as in flight
    and added to it. Each start emits a *cutoff* event at that time. Any sum of movements is then the difference
    between the account's balances at two events, which avoids a range join.
    """
    ordering = Ordering(ACCOUNT_KEYS, ["position"])
    events = ordering.cut(
        _reconciliation_events(_allocation_items(quota_calls, definitions))
    )
    boundary_events = checkpoint(
        ordering.sum_before(events, balance="signed_amount").filter(
            "kind <> 'movement'"
        )
    )
    with_previous = ordering.max_before(
        boundary_events,
        last_call="IF(kind <> 'cutoff', struct(position, kind), NULL)",
        last_cutoff="IF(kind = 'cutoff', struct(origin, balance), NULL)",
    )
    end_events = checkpoint(
        with_previous.filter("kind = 'end'").selectExpr(
            "slice",
            *ACCOUNT_KEYS,
            "position",
            "balance",
            "IF(last_call.kind = 'start', last_call.position.call_id, NULL) AS start_call_id",
            "amount AS reported",
            "IF(last_cutoff.origin = last_call.position, balance - last_cutoff.balance, 0) AS in_flight",
        )
    )
    return (
        ordering.max_before(
            end_events,
            last_end="struct(position, reported + in_flight - balance AS correction)",
        )
        .selectExpr(
            "position.call_id",
            "position.item_index",
            *ACCOUNT_KEYS,
            "start_call_id",
            "reported",
            "in_flight",
            "reported + in_flight AS usage_after",
            "balance + coalesce(last_end.correction, 0) AS recorded",
        )
        .selectExpr("*", "usage_after - recorded AS delta")
    )


def invalid_calls(quota_calls: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return one row per call and violated request rule. Retries and rejected calls are also validated."""
    calls = _with_defaults(quota_calls)
    metric_names = "transform(quota_metrics.metric_name, name -> coalesce(name, ''))"
    call_violations = _find_violations(
        calls,
        mode_missing=f"{_IS_QUOTA_REQUEST} AND quota_mode NOT IN ({_MUTATING_MODES}, {_READ_ONLY_MODES})",
        mode_unsupported=f"rpc_method = 'RELEASE_QUOTA' AND quota_mode IN ({_READ_ONLY_MODES})",
        method_and_metrics="method_name <> '' AND array_size(quota_metrics) > 0",
        repeated_metric=f"array_size(array_distinct({metric_names})) < array_size(quota_metrics)",
        consumer_format=r"consumer_id NOT RLIKE r'(?s)\A(project|project_number|api_key):.'",
        start_not_future="""rpc_method = 'START_RECONCILIATION'
                            AND exists(quota_metrics.as_of, as_of -> as_of IS NULL OR as_of <= call_time)""",
    )
    items = calls.selectExpr(
        "call_id", "service", "quota_mode", f"explode({metric_names}) AS metric_name"
    )
    quota_types = definitions.selectExpr("metric_name", "quota_type", "true AS defined")
    item_violations = _find_violations(
        join_lookup(items, quota_types, ["metric_name"], "left"),
        mode_unsupported="quota_mode = 'ADJUST_ONLY' AND quota_type = 'RATE'",
        undefined_metric="defined IS NULL",
    )
    return call_violations.union(item_violations).distinct()


def _find_violations(df: DataFrame, **rules: str) -> DataFrame:
    rule_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in rules.items()
    )
    validated = compute_once(df, verdicts=f"array({rule_exprs})")
    return validated.selectExpr(
        "call_id", "explode(verdicts) AS broken_rule", "service"
    ).filter("broken_rule IS NOT NULL")


def _with_defaults(quota_calls: DataFrame) -> DataFrame:
    return quota_calls.fillna("").withColumnRenamed("service_name", "service")


def _allocation_items(quota_calls: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return the allocation metric items from the first successful call of each operation.

    Spark keeps only the first attempt per task before the shuffle, so retry storms don't cause skew.
    """
    dedup_keys = (
        "service, rpc_method, operation_id, IF(operation_id = '', call_id, NULL)"
    )
    items = (
        _with_defaults(quota_calls)
        .filter("coalesce(array_size(error_codes), 0) = 0")
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {dedup_keys} ORDER BY call_time, call_id) AS attempt",
        )
        .filter("attempt = 1")
        .selectExpr("*", "posexplode(quota_metrics) AS (item_index, item)")
        .selectExpr(
            "*",
            "coalesce(item.metric_name, '') AS metric_name",
            "coalesce(item.amount, 0) AS amount",
        )
        .selectExpr("*", "item.as_of", f"{_SIGNED_AMOUNT} AS signed_amount")
    )
    allocation_metrics = definitions.filter("quota_type = 'ALLOCATION'").select(
        "metric_name"
    )
    return join_lookup(items, allocation_metrics, ["metric_name"], "left_semi")


def _reconciliation_events(items: DataFrame) -> DataFrame:
    """Build movement, start, end and cutoff events, each with a ``position`` sort key.

    A cutoff's ``origin`` is the position of its start event. A cutoff sorts before all calls with the same
    timestamp, or immediately after its start event if ``as_of`` is not in the future.
    """
    event_kinds = f"""CASE WHEN rpc_method = 'START_RECONCILIATION' THEN array('start', 'cutoff')
                     WHEN rpc_method = 'END_RECONCILIATION' THEN array('end')
                     WHEN {_MUTATES_QUOTA} THEN array('movement') END"""
    position_template = (
        "struct({} AS time, {} AS among_calls, call_id, item_index, {} AS follows_item)"
    )
    item_position = position_template.format("call_time", "true", "false")
    after_item_position = position_template.format("call_time", "true", "true")
    as_of_position = position_template.format("as_of", "false", "true")
    return items.selectExpr("*", f"explode({event_kinds}) AS kind").selectExpr(
        *ACCOUNT_KEYS,
        "kind",
        "amount",
        "signed_amount",
        f"IF(kind = 'cutoff', {item_position}, NULL) AS origin",
        f"""CASE WHEN kind <> 'cutoff' THEN {item_position} WHEN as_of > call_time THEN {as_of_position}
                 ELSE {after_item_position} END AS position""",
    )
