"""Time-series operators over per-service interval counters.

The operators work on pre-aggregated counters, so a window partitioned by service has one row per interval rather
than per request. High-traffic services therefore do not cause partition skew.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.functions.numbers import exact_square, exact_std
from gatelens.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    floor_div,
)
from gatelens.operators.counters import COUNTERS, service_counters
from gatelens.runtime import repartition_for_compute
from gatelens.sources.entries import log_entries

HOUR_OF_DAY = f"int(pmod(seconds, {SECONDS_PER_DAY}) div {SECONDS_PER_HOUR})"

_BASELINE_WINDOWS_PER_BLOCK = 16


@dataclass(frozen=True)
class Period:
    """A time range of ``count`` intervals of ``interval`` seconds each, starting at epoch second ``start``."""

    start: int
    interval: int
    count: int

    def __post_init__(self) -> None:
        if self.interval < 1 or self.count < 1:
            raise ValueError("the interval and the interval count must be at least 1")

    @property
    def end(self) -> int:
        """The exclusive end of the period, in epoch seconds."""
        return self.start + self.interval * self.count

    @property
    def days(self) -> int:
        """The period's length in days. Requires whole days and intervals aligned to hour boundaries."""
        days, remainder = divmod(self.end - self.start, SECONDS_PER_DAY)
        if (
            remainder
            or SECONDS_PER_HOUR % self.interval
            or self.start % SECONDS_PER_HOUR
        ):
            raise ValueError(
                "the period must start on the hour and last whole days, in intervals that divide an hour"
            )
        return days

    def holds(self) -> str:
        """Return a SQL predicate for decoded log rows in the period, written to allow predicate pushdown."""
        in_range = f"time_usec >= {self.start * MICROS_PER_SECOND} AND time_usec < {self.end * MICROS_PER_SECOND}"
        null_clause = (
            "OR time_usec IS NULL"
            if self.start <= 0 < self.end
            else "AND time_usec IS NOT NULL"
        )
        return f"({in_range} {null_clause})"

    def day(self) -> str:
        """Return a SQL expression for the zero-based day index of ``seconds`` within the period."""
        return f"int((seconds - {self.start}) div {SECONDS_PER_DAY})"


def period_intervals(request_log: DataFrame, period: Period) -> DataFrame:
    """Aggregate service counters for each non-empty interval in the period."""
    interval_index = f"(time_usec - {period.start * MICROS_PER_SECOND}) div {period.interval * MICROS_PER_SECOND}"
    seconds = F.expr(
        f"{period.start} + {interval_index} * {period.interval} AS seconds"
    )
    return service_counters(log_entries(request_log.filter(period.holds())), seconds)


def fill_gaps(intervals: DataFrame, period: Period) -> DataFrame:
    """Return a row per service for every interval in the period, zero-filling missing intervals.

    Each row is exploded across the gap that follows it, so the zero-filled rows need no shuffle or join.
    """
    window = "OVER (PARTITION BY service ORDER BY seconds)"
    fill_start = f"IF(lag(seconds) {window} IS NULL, {period.start}, seconds)"
    fill_end = f"coalesce(lead(seconds) {window}, {period.end}) - {period.interval}"
    counters = (
        f"IF(step = seconds, {name}, 0) AS {name}" for name in ("entries", *COUNTERS)
    )
    return (
        repartition_for_compute(intervals, "service")
        .selectExpr("*", f"{fill_start} AS first_second", f"{fill_end} AS last_second")
        .selectExpr(
            "*",
            f"explode(sequence(first_second, last_second, {period.interval})) AS step",
        )
        .selectExpr("service", "step AS seconds", *counters)
    )


def daily_profile(intervals: DataFrame, period: Period) -> DataFrame:
    """Compute the mean and population standard deviation of queries and failures per service and UTC hour.

    Empty intervals count as zero.
    """
    samples_per_hour = period.days * SECONDS_PER_HOUR // period.interval
    measures = {"query": "query", "failure": "status_error"}
    sums = intervals.groupBy("service", F.expr(f"{HOUR_OF_DAY} AS hour_of_day")).agg(
        *(
            F.expr(f"sum({counter}) AS {name}_sum")
            for name, counter in measures.items()
        ),
        *(
            F.expr(f"sum({exact_square(counter)}) AS {name}_squares")
            for name, counter in measures.items()
        ),
    )
    columns = []
    for name in measures:
        columns.append(f"{name}_sum / {samples_per_hour} AS {name}_mean")
        columns.append(
            f"{exact_std(f'{name}_sum', f'{name}_squares', samples_per_hour)} AS {name}_std"
        )
    return fill_missing_hours(sums).selectExpr("service", "hour_of_day", *columns)


def fill_missing_hours(hourly: DataFrame) -> DataFrame:
    """Return all 24 ``hour_of_day`` rows for each ``service``, zero-filling the value columns of missing hours."""
    value_columns = [
        name for name in hourly.columns if name not in ("service", "hour_of_day")
    ]
    by_hour = f"map_from_entries(collect_list(struct(hour_of_day, struct({', '.join(value_columns)}))))"
    filled_columns = (
        f"coalesce(by_hour[hour_of_day].{name}, 0) AS {name}" for name in value_columns
    )
    return (
        hourly.groupBy("service")
        .agg(F.expr(f"{by_hour} AS by_hour"))
        .selectExpr("*", "explode(sequence(0, 23)) AS hour_of_day")
        .selectExpr("service", "hour_of_day", *filled_columns)
    )


def trailing_z_scores(
    intervals: DataFrame, interval: int, baseline: int = 288
) -> DataFrame:
    """Compute the z-score of each interval's query count against the preceding ``baseline`` intervals.

    Empty intervals count as zero. Rows are partitioned into time blocks, each with a copy of its lookback rows, so
    window partitions stay bounded regardless of the log's length. Rolling sums are computed as the difference of
    two cumulative sums, so their cost is independent of the window width.
    """
    lookback = baseline * interval
    row_block, last_block = (
        floor_div(time, lookback * _BASELINE_WINDOWS_PER_BLOCK)
        for time in ("seconds", f"(seconds + {lookback})")
    )
    blocks = intervals.selectExpr(
        "service",
        "seconds",
        "query",
        f"explode(sequence({row_block}, {last_block})) AS block",
    )

    def trailing_sum_sql(value: str) -> str:
        frame = "PARTITION BY service, block ORDER BY seconds RANGE BETWEEN UNBOUNDED PRECEDING"
        return " - ".join(
            f"coalesce(sum({value}) OVER ({frame} AND {offset} PRECEDING), 0)"
            for offset in (1, lookback + 1)
        )

    sums = blocks.selectExpr(
        "*",
        f"{trailing_sum_sql('1')} AS active_intervals",
        f"{trailing_sum_sql('query')} AS total",
        f"{trailing_sum_sql(exact_square('query'))} AS squares",
    )
    return (
        sums.filter(f"block = {row_block}")
        .selectExpr(
            "service",
            "seconds",
            "query",
            "active_intervals",
            f"total / {baseline} AS baseline_mean",
            f"{exact_std('total', 'squares', baseline)} AS baseline_std",
        )
        .selectExpr("*", "try_divide(query - baseline_mean, baseline_std) AS z_score")
    )
