"""Breakdowns of requests and their operations: codes, latencies, retries and consumers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY, utc_date
from gatelens.operators.counters import consumer_counters, operation_consumers
from gatelens.operators.flatten import (
    SERVICE,
    explode_operations,
    explode_timed_operations,
)
from gatelens.operators.lookups import join_lookup
from gatelens.operators.quantiles import values_at_ranks
from gatelens.runtime import checkpoint, scratch_table


def error_code_histogram(request_log: DataFrame, code_names: DataFrame) -> DataFrame:
    """Count check and quota errors per service and code, whether the code was logged by name or by number.

    Errors are aggregated first, so the name lookup and share calculation process one row per code, not per error.
    """
    check, quota = (
        request_log.selectExpr(
            SERVICE,
            f"'{family}' AS code_family",
            f"explode({family}_errors.code) AS logged",
        )
        for family in ("check", "quota")
    )
    counts = (
        check.union(quota)
        .fillna("0", "logged")
        .groupBy("service", "code_family", "logged")
        .count()
    )
    names = code_names.selectExpr(
        "code_family", "string(code_number) AS logged", "code_name"
    )
    return (
        join_lookup(counts, names, ["code_family", "logged"], "left")
        .groupBy(
            "service", "code_family", F.expr("coalesce(code_name, logged) AS code")
        )
        .agg(F.expr("sum(count) AS errors"))
        .transform(_with_share, ["service", "code_family"], "errors", "error_share")
    )


def status_code_histogram(request_log: DataFrame, code_names: DataFrame) -> DataFrame:
    """Count requests per service, method and status, adding the status name and its share of the method's requests."""
    keys = [
        SERVICE,
        "coalesce(rpc_method, 'UNKNOWN_METHOD') AS rpc_method",
        "coalesce(status.code, 0) AS status_code",
    ]
    counts = request_log.groupBy(*map(F.expr, keys)).agg(F.expr("count(*) AS entries"))
    names = code_names.filter("code_family = 'status'").selectExpr(
        "code_number AS status_code", "code_name"
    )
    shares = _with_share(counts, ["service", "rpc_method"], "entries", "entry_share")
    return join_lookup(shares, names, ["status_code"], "left").selectExpr(
        "service",
        "rpc_method",
        "status_code",
        "code_name AS status_name",
        "entries",
        "entry_share",
    )


def duration_stats(request_log: DataFrame) -> DataFrame:
    """Compute exact latency statistics per service and operation name, with counts of missing and negative durations.

    The log is scanned once. The iterative quantile search reads a scratch table of just the durations.
    """
    keys = ["service", "operation_name"]
    operations = explode_timed_operations(request_log, ["operation_name"]).selectExpr(
        "service",
        "coalesce(operation_name, '') AS operation_name",
        "duration_usec AS value",
    )
    durations = scratch_table(operations).withColumn("weight", F.lit(1))
    valid_filter = "FILTER (WHERE value >= 0)"
    stats = durations.groupBy(*keys).agg(
        F.expr("count_if(value >= 0) AS timed"),
        F.expr("count_if(value IS NULL) AS untimed"),
        F.expr("count_if(value < 0) AS negative"),
        F.expr(f"min(value) {valid_filter} AS min_usec"),
        F.expr(f"max(value) {valid_filter} AS max_usec"),
        F.expr(f"avg(value) {valid_filter} AS mean_usec"),
    )
    ranks = {"median_usec": "ceil(total * 0.5)", "p99_usec": "ceil(total * 0.99)"}
    return stats.join(
        values_at_ranks(durations.filter("value >= 0"), keys, ranks).drop("total"),
        keys,
        "left",
    )


def approximate_duration_quantiles(
    request_log: DataFrame, sketch_size: int = 4096
) -> DataFrame:
    """Estimate the p50, p95 and p99 durations per service in a single pass.

    At the default size, the KLL sketch has a rank error below 0.1%. It returns only observed durations.
    """
    sketches = (
        explode_timed_operations(request_log)
        .filter("duration_usec >= 0")
        .groupBy("service")
        .agg(
            F.expr("count(*) AS timed"),
            F.expr(f"kll_sketch_agg_bigint(duration_usec, {sketch_size}) AS sketch"),
        )
    )
    quantiles = (
        f"kll_sketch_get_quantile_bigint(sketch, {p / 100}D) AS p{p}_usec"
        for p in (50, 95, 99)
    )
    return sketches.selectExpr("service", "timed", *quantiles)


def repeated_operation_ids(request_log: DataFrame) -> DataFrame:
    """Find duplicate operation ids within each service. Redelivered entries do not count as duplicates.

    Nearly all ids are unique, so a cheap min/max comparison filters them out before the expensive distinct counts.
    """
    keys = ["service", "operation_id"]
    operations = explode_operations(
        request_log,
        ["operation_id", "consumer_project_id"],
        "coalesce(time_usec, 0) AS time_usec",
    ).filter("operation_id <> ''")
    is_duplicate = F.expr(
        "min(entry_id) < max(entry_id) OR min(op_index) < max(op_index) AS several"
    )
    duplicate_keys = checkpoint(
        operations.groupBy(*keys).agg(is_duplicate).filter("several").select(*keys)
    )
    return (
        join_lookup(operations, duplicate_keys, keys, "left_semi")
        .groupBy(*keys)
        .agg(
            F.expr("count(DISTINCT entry_id, op_index) AS uses"),
            F.expr("count(DISTINCT entry_id) AS entries"),
            F.expr("count(DISTINCT coalesce(consumer_project_id, '')) AS consumers"),
            F.expr("min(time_usec) AS first_usec"),
            F.expr("max(time_usec) AS last_usec"),
        )
    )


def arrival_delays(entries: DataFrame, tolerance: int = 600) -> DataFrame:
    """Count each service's entries by the delay between event time and arrival time, and compute the on-time share.

    ``entries`` must include ``received_at``. An entry is on time if the two differ by at most ``tolerance`` seconds,
    and ``untimed`` if its event time is at or before the Unix epoch.
    """
    arrival_usec = "unix_micros(received_at)"
    tolerance_usec = tolerance * MICROS_PER_SECOND
    buckets = {
        "untimed": "time_usec <= 0",
        "early": f"time_usec > {arrival_usec} + {tolerance_usec}",
        "on_time": f"time_usec >= {arrival_usec} - {tolerance_usec}",
        "late": f"time_usec >= {arrival_usec} - {SECONDS_PER_DAY * MICROS_PER_SECOND}",
        "over_a_day_late": "true",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{bucket}'" for bucket, condition in buckets.items()
    )
    return (
        entries.selectExpr("service", f"CASE {when_clauses} END AS kind")
        .groupBy("service")
        .agg(
            *(F.expr(f"count_if(kind = '{bucket}') AS {bucket}") for bucket in buckets),
            F.expr("avg(int(kind = 'on_time')) AS on_time_share"),
        )
    )


def approximate_consumer_counts(entries: DataFrame) -> DataFrame:
    """Count operations and estimate distinct consumers per service, for each UTC arrival date and overall ('all').

    ``entries`` must include ``received_at``. Theta sketches are exact up to 4096 consumers and within about 1.6%
    above that, regardless of row order. The overall estimate comes from the union of the daily sketches.
    """
    daily = (
        operation_consumers(
            entries.selectExpr("*", f"{utc_date('received_at')} AS day"),
            "service",
            "day",
        )
        .filter("consumer <> ''")
        .groupBy("service", "day")
        .agg(
            F.expr("count(*) AS queries"),
            F.expr("theta_sketch_agg(consumer) AS sketch"),
        )
    )
    return (
        daily.selectExpr("*", "explode(array(string(day), 'all')) AS period_name")
        .groupBy("service", "period_name")
        .agg(
            F.expr("sum(queries) AS queries"),
            F.expr("theta_sketch_estimate(theta_union_agg(sketch)) AS consumers"),
        )
    )


def heavy_consumers(entries: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the consumers that account for at least ``min_share`` of all operations.

    Map-side aggregation makes exact counts cheap enough that no sketch is needed.
    """
    counts = consumer_counters(entries).withColumnRenamed("query", "estimated_queries")
    with_total = counts.withColumn(
        "total_queries", counts.selectExpr("sum(estimated_queries)").scalar()
    )
    return with_total.filter(f"estimated_queries >= total_queries * {min_share}")


def _with_share(counts: DataFrame, keys: list[str], count: str, name: str) -> DataFrame:
    """Add each row's share of its group total.

    Uses a join because Spark can split a skewed partition (a group with many codes) in a join but not in a window.
    """
    totals = counts.groupBy(*keys).agg(F.expr(f"sum({count}) AS total"))
    return counts.join(totals, keys).selectExpr(
        *counts.columns, f"{count} / total AS {name}"
    )
