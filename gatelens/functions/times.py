"""Time arithmetic. All expressions use UTC, regardless of the session time zone."""

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400

# Inclusive bounds of the years 1 to 9999, in epoch seconds.
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_799


def interval_start(time_usec: str, interval: int) -> str:
    """Convert epoch microseconds to seconds, truncated toward zero to a multiple of ``interval``."""
    if interval < 1:
        raise ValueError(f"the interval must be at least 1 second, not {interval}")
    return f"({time_usec} div {interval * MICROS_PER_SECOND} * {interval})"


def to_epoch_usec(timestamp: str) -> str:
    """Convert a ``struct<seconds, nanos>`` to epoch microseconds; return null if it is missing or out of range."""
    seconds = f"coalesce({timestamp}.seconds, 0)"
    nanos = f"coalesce({timestamp}.nanos, 0)"
    return f"""CASE WHEN {timestamp} IS NOT NULL
                     AND {seconds} >= {FIRST_SECOND} AND {seconds} <= {LAST_SECOND}
                     AND {nanos} >= 0 AND {nanos} <= 999999999
                    THEN {seconds} * {MICROS_PER_SECOND} + {nanos} div 1000 END"""


def floor_div(value: str, divisor: int) -> str:
    """Divide integers, rounding toward negative infinity."""
    return f"(({value} - pmod({value}, {divisor})) div {divisor})"


def utc_date(timestamp: str) -> str:
    """Return the UTC calendar date of a timestamp."""
    epoch_day = floor_div(
        f"unix_micros({timestamp})", SECONDS_PER_DAY * MICROS_PER_SECOND
    )
    return f"date_from_unix_date(CAST({epoch_day} AS int))"
