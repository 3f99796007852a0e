"""Flattened views of the nested request log. None of them requires a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gatelens.functions.metrics import money_amount, value_type
from gatelens.functions.times import to_epoch_usec

SERVICE = "coalesce(service_name, '') AS service"
VALUE_POSITION = ("entry_id", "op_index", "set_index", "value_index")


def explode_operations(
    request_log: DataFrame, fields: Sequence[str], *exprs: str
) -> DataFrame:
    """Return one row per operation with ``entry_id``, ``service``, the given ``exprs``, ``op_index`` and ``fields``.

    Zipping the requested fields allows nested column pruning; exploding ``operations`` directly would read all of
    its nested columns.
    """
    zipped = f"arrays_zip({', '.join(f'operations.{name}' for name in fields)})"
    exploded = request_log.selectExpr(
        "entry_id", SERVICE, *exprs, f"posexplode({zipped}) AS (op_index, operation)"
    )
    return exploded.selectExpr("* EXCEPT (operation)", "operation.*")


def explode_timed_operations(
    request_log: DataFrame, fields: Sequence[str] = (), *exprs: str
) -> DataFrame:
    """Like :func:`explode_operations`, but add ``start_usec``, ``end_usec`` and ``duration_usec`` (null if unknown)."""
    return (
        explode_operations(request_log, [*fields, "start_time", "end_time"], *exprs)
        .selectExpr(
            "*",
            f"{to_epoch_usec('start_time')} AS start_usec",
            f"{to_epoch_usec('end_time')} AS end_usec",
        )
        .selectExpr(
            "* EXCEPT (start_time, end_time)", "end_usec - start_usec AS duration_usec"
        )
    )


def metric_values(request_log: DataFrame, *fields: str) -> DataFrame:
    """Return one row per metric ``value``, with its position, service, metric name and the operation's ``fields``."""
    return (
        explode_operations(request_log, [*fields, "metric_value_sets"])
        .selectExpr(
            "* EXCEPT (metric_value_sets)",
            "posexplode(metric_value_sets) AS (set_index, value_set)",
        )
        .selectExpr(
            "* EXCEPT (value_set)",
            "coalesce(value_set.metric_name, '') AS metric_name",
            "posexplode(value_set.metric_values) AS (value_index, value)",
        )
    )


def flat_operations(request_log: DataFrame) -> DataFrame:
    """Return one row per operation, with timestamps in epoch microseconds and its entry's status code."""
    fields = ["operation_id", "operation_name", "consumer_project_id"]
    return explode_timed_operations(
        request_log, fields, "coalesce(status.code, 0) AS status_code"
    ).selectExpr(
        "entry_id",
        "op_index",
        "service",
        "coalesce(operation_id, '') AS operation_id",
        "coalesce(operation_name, '') AS operation_name",
        "coalesce(consumer_project_id, '') AS consumer",
        "status_code",
        "start_usec",
        "end_usec",
        "duration_usec",
    )


def flat_log_entries(request_log: DataFrame) -> DataFrame:
    """Return one row per log record. A missing or invalid timestamp falls back to the operation's end time."""
    return (
        explode_operations(request_log, ["end_time", "log_entries"])
        .selectExpr("*", "posexplode(log_entries) AS (log_index, record)")
        .selectExpr(
            "*",
            f"{to_epoch_usec('record.log_time')} AS own_usec",
            f"{to_epoch_usec('end_time')} AS end_usec",
        )
        .selectExpr(
            "entry_id",
            "op_index",
            "log_index",
            "service",
            "coalesce(record.log_name, '') AS log_name",
            "coalesce(record.severity, 'DEFAULT') AS severity",
            "coalesce(record.payload_size, 0) AS payload_size",
            "coalesce(own_usec, end_usec) AS log_usec",
            "own_usec IS NULL AND end_usec IS NOT NULL AS time_inherited",
        )
    )


def flat_metric_values(request_log: DataFrame) -> DataFrame:
    """Return one row per metric value with typed columns, including invalid values."""
    return metric_values(request_log).selectExpr(
        *VALUE_POSITION,
        "service",
        "metric_name",
        f"{value_type('value')} AS value_type",
        "value.bool_value",
        "value.int64_value",
        "value.double_value",
        "value.money_value.currency_code",
        f"IF(value.money_value IS NULL, NULL, {money_amount('value.money_value')}) AS money_amount",
        "IF(value.distribution_value IS NULL, NULL, coalesce(value.distribution_value.count, 0)) AS sample_count",
    )


def flat_errors(request_log: DataFrame) -> DataFrame:
    """Union check errors, quota errors and failed statuses. Each branch reads only the columns it needs."""

    def explode_errors(
        source: DataFrame, kind: str, array_expr: str, message_field: str
    ) -> DataFrame:
        return source.selectExpr(
            "*", f"posexplode({array_expr}) AS (error_index, error)"
        ).selectExpr(
            "entry_id",
            "coalesce(time_usec, 0) AS time_usec",
            SERVICE,
            f"'{kind}' AS error_kind",
            "error_index",
            "coalesce(string(error.code), '') AS code",
            f"coalesce(error.{message_field}, '') AS message",
        )

    return (
        explode_errors(request_log, "check", "check_errors", "detail")
        .union(explode_errors(request_log, "quota", "quota_errors", "description"))
        .union(
            explode_errors(
                request_log.filter("status.code <> 0"),
                "status",
                "array(status)",
                "message",
            )
        )
    )
