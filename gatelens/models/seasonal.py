"""Daily seasonality models per service: load forecasting and anomaly detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.functions.numbers import double
from gatelens.functions.times import SECONDS_PER_HOUR
from gatelens.operators.counters import COUNTERS, ERROR_COUNTERS
from gatelens.operators.series import HOUR_OF_DAY, Period, fill_missing_hours
from gatelens.runtime import checkpoint

# Minimum relative error of a baseline, regardless of sample size.
_BASELINE_ERROR = 0.1
# Prior weight, in entries, of the global error rate when smoothing a service's error rate.
_PRIOR_ENTRIES = 20
# Prior weight, in requests, of a service's mean hourly load when smoothing its load for a given hour.
_PRIOR_REQUESTS = 2


def forecast_last_day(intervals: DataFrame, period: Period) -> DataFrame:
    """Return the ``actual`` and ``forecast`` query counts per service for each hour of the last day.

    The forecast is the service's mean for that hour over the preceding days. Services with no earlier queries are
    omitted.
    """
    history_days = period.days - 1
    if history_days < 1:
        raise ValueError("a forecast needs a period of at least two days")
    hourly = intervals.groupBy("service", F.expr(f"{HOUR_OF_DAY} AS hour_of_day")).agg(
        F.expr(f"sum(IF({period.day()} < {history_days}, query, 0)) AS earlier"),
        F.expr(f"sum(IF({period.day()} = {history_days}, query, 0)) AS actual"),
    )
    return (
        fill_missing_hours(hourly)
        .selectExpr("*", "sum(earlier) OVER (PARTITION BY service) > 0 AS known")
        .filter("known")
        .selectExpr(
            "service", "hour_of_day", "actual", f"earlier / {history_days} AS forecast"
        )
    )


def detect_anomalous_periods(
    intervals: DataFrame, period: Period, min_z: float = 2.0, min_score: float = 5.0
) -> DataFrame:
    """Find periods in which a service's query or error counts are far 'above' or 'below' its baseline.

    Each count gets a z-score from its Poisson deviance against :func:`expected_counts`. Consecutive intervals that
    deviate by at least ``min_z`` in the same direction form a run. A run is reported if its ``score``,
    ``abs(sum(z)) / sqrt(n)``, is at least ``min_score``, which detects both short spikes and smaller, sustained shifts.
    """
    stack_args = [
        f"'{name}', {name}, expected_{name}, {name}_clumping" for name in COUNTERS
    ]
    deviance = (
        "2 * abs(coalesce(observed * ln(observed / expected), 0) - observed + expected)"
    )
    z = f"signum(observed - expected) * sqrt({deviance} / (clumping + {double(_BASELINE_ERROR**2)} * expected))"
    row_number = (
        "row_number() OVER (PARTITION BY service, series, direction ORDER BY seconds)"
    )
    return (
        expected_counts(intervals, period, min_z**2 / 2)
        .selectExpr(
            "*",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (series, observed, expected, clumping)",
        )
        .selectExpr(
            "*",
            f"IF(expected > 0, {z}, 0) AS z",
            "IF(observed > expected, 'above', 'below') AS direction",
        )
        .filter(f"abs(z) >= {double(min_z)}")
        .selectExpr("*", f"seconds - {period.interval}L * {row_number} AS run")
        .groupBy("service", "series", "direction", "run")
        .agg(
            F.expr("min(seconds) AS start_seconds"),
            F.expr(f"max(seconds) + {period.interval} AS end_seconds"),
            F.expr("sum(observed) AS observed"),
            F.expr("sum(expected) AS expected"),
            F.expr("abs(sum(z)) / sqrt(count(*)) AS score"),
        )
        .filter(f"score >= {double(min_score)}")
        .drop("run")
    )


def expected_counts(
    intervals: DataFrame, period: Period, min_expected_queries: float
) -> DataFrame:
    """Add ``expected_<counter>`` and the dispersion factor ``<counter>_clumping`` for each interval counter.

    Expected queries are the service's baseline load for that hour times a global daily factor, which captures effects
    such as low weekend traffic. Expected errors are the interval's entries times the service's baseline error rate.
    Baselines exclude the most extreme days so that an incident does not bias its own baseline. Empty intervals are
    included only where at least ``min_expected_queries`` were expected, to avoid zero-filling the many low-traffic
    services.
    """
    if period.days < 3:
        raise ValueError(
            "telling the usual from the unusual needs a period of at least three days"
        )
    intervals_per_hour = SECONDS_PER_HOUR // period.interval
    hour = f"int((seconds - {period.start}) div {SECONDS_PER_HOUR} % 24)"
    observed = checkpoint(
        intervals.selectExpr("*", f"{period.day()} AS day", f"{hour} AS hour")
    )
    daily = checkpoint(_daily_totals(observed))
    day_factors, global_rates = _compute_global_baselines(daily, period.days)
    baseline = _with_hourly_baseline(
        observed,
        _compute_service_profiles(daily, global_rates),
        day_factors,
        period.days,
    )
    expected_query = f"load * {day_factors}[day] / {intervals_per_hour}"
    start = f"{period.start} + (24L * day + hour) * {SECONDS_PER_HOUR}"
    empty_intervals = (
        baseline.selectExpr("*", f"explode(sequence(0, {period.days - 1})) AS day")
        .filter(f"{expected_query} >= {double(min_expected_queries)}")
        .selectExpr(
            "*",
            f"explode(sequence({start}, {start} + {SECONDS_PER_HOUR - 1}, {period.interval})) AS seconds",
        )
        .join(observed, ["service", "seconds"], "left_anti")
        .selectExpr("*", *(f"0L AS {name}" for name in ("entries", *COUNTERS)))
    )
    expected_errors = (
        f"entries * {name}_rate AS expected_{name}" for name in ERROR_COUNTERS
    )
    all_intervals = observed.join(baseline, ["service", "hour"]).unionByName(
        empty_intervals
    )
    return all_intervals.selectExpr(
        "*", f"{expected_query} AS expected_query", *expected_errors
    )


def _daily_totals(observed: DataFrame) -> DataFrame:
    return observed.groupBy("service", "day").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in ("entries", *COUNTERS)),
        *(
            F.expr(f"sum(pow({name}, 2) / entries) AS {name}_squares")
            for name in COUNTERS
        ),
        F.expr("count(*) AS intervals"),
    )


def _compute_global_baselines(
    daily: DataFrame, days: int
) -> tuple[str, dict[str, float]]:
    """Return the daily load factors, as an SQL array, and the error rates per entry across all services.

    Each factor is relative to the average day. Square roots keep one very large service from dominating the factors.
    """
    sums = (F.expr(f"sum({name}) AS {name}") for name in ("entries", *ERROR_COUNTERS))
    rows = (
        daily.groupBy("day").agg(F.expr("sum(sqrt(entries)) AS roots"), *sums).collect()
    )
    sqrt_sums = {row.day: row.roots for row in rows}
    loads = [(sqrt_sums.get(day, 0) + 1) ** 2 for day in range(days)]
    total_entries = sum(row.entries for row in rows)
    rates = {
        name: (sum(row[name] for row in rows) + 1) / (total_entries + 1)
        for name in ERROR_COUNTERS
    }
    return (
        f"array({', '.join(double(load * days / sum(loads)) for load in loads)})",
        rates,
    )


def _compute_service_profiles(
    daily: DataFrame, global_rates: dict[str, float]
) -> DataFrame:
    """Compute each service's total ``queries``, error rates and dispersion factors.

    Rates and dispersion factors exclude the counter's peak day. An entry can contain several events, so counts are
    overdispersed: their variance is scaled by ``E[X^2] / E[X]``, where X is the number of events per entry. This
    factor is estimated from how the events per entry vary between intervals.
    """
    agg_exprs = ["sum(query) AS queries"]
    for name in COUNTERS:
        peak_day = f"max(struct({name}, entries, intervals, {name}_squares))"
        events, entries, intervals, squares = (
            f"(sum({column}) - {peak_day}.{column})"
            for column in (name, "entries", "intervals", f"{name}_squares")
        )
        mean = f"try_divide({events}, {entries})"
        variance = f"try_divide({squares} - {events} * {mean}, {intervals})"
        agg_exprs.append(
            f"greatest(1, {mean} + try_divide({variance}, {mean})) AS {name}_clumping"
        )
        if name in global_rates:
            prior = double(_PRIOR_ENTRIES * global_rates[name])
            agg_exprs.append(
                f"({events} + {prior}) / ({entries} + {_PRIOR_ENTRIES}) AS {name}_rate"
            )
    return daily.groupBy("service").agg(*map(F.expr, agg_exprs))


def _with_hourly_baseline(
    observed: DataFrame, profiles: DataFrame, day_factors: str, days: int
) -> DataFrame:
    """Add the baseline ``load`` per ``hour``, a trimmed mean that excludes the highest and lowest day.

    Estimates based on little data are shrunk toward the service's mean hourly load.
    """
    trimmed_sum = f"sum(load) - max(load) - IF(count(*) = {days}, min(load), 0)"
    mean_load = f"(queries / {24 * days})"
    prior = f"{_PRIOR_REQUESTS} * query_clumping"
    return (
        observed.groupBy("service", "hour", "day")
        .agg(F.expr(f"sum(query) / {day_factors}[day] AS load"))
        .groupBy("service", "hour")
        .agg(F.expr(f"{trimmed_sum} AS trimmed"))
        .join(profiles, "service")
        .selectExpr(
            "*",
            f"{mean_load} * (trimmed + {prior}) / ({days - 2} * {mean_load} + {prior}) AS load",
        )
    )
