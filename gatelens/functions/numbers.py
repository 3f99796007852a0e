"""Numeric expressions for stored statistics, whose values are written as strings and may be NaN or infinite."""

INFINITY = "double('Infinity')"

# Stricter than Spark's cast, which also accepts "1d", "0x1p3" and "inf".
_NUMBER_PATTERN = (
    r"(?i)\A[ \t]*([+-]?(\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|nan|-?infinity)[ \t]*\z"
)


def double(value: float) -> str:
    """Format a finite number as a SQL double literal with no loss of precision."""
    return f"({float(value)!r}D)"


def parse_number(text: str) -> str:
    """Parse decimal or scientific notation, NaN or infinity as a double; return null for invalid input."""
    return f"CASE WHEN {text} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast({text} AS double) END"


def is_finite(value: str) -> str:
    """Check that the value is neither infinite nor NaN. Relies on Spark ordering NaN above Infinity."""
    return f"(abs({value}) < {INFINITY})"


def finite_or_null(value: str) -> str:
    """Replace non-finite values with null so that aggregates skip them."""
    return f"CASE WHEN {is_finite(value)} THEN {value} END"


def count_ratio(numerator: str, denominator: str) -> str:
    """Divide two counts, returning NaN for 0/0 and Infinity for any other division by zero."""
    return (
        f"IF({denominator} = 0, {numerator} * {INFINITY}, {numerator} / {denominator})"
    )


def exact_std(total: str, sum_of_squares: str, count: int) -> str:
    """Compute the population standard deviation of ``count`` integers from their sums, exact until the square root."""
    return f"(sqrt({count} * {sum_of_squares} - {exact_square(total)}) / {count})"


def exact_square(value: str) -> str:
    """Square an integer as a decimal, because the squared count of a high-traffic interval overflows bigint."""
    return f"(CAST({value} AS decimal(19, 0)) * {value})"


def log_factorial(value: str) -> str:
    """Compute ``ln(value!)`` from the exact factorial up to 20, and by Stirling's series to double precision above."""
    n = f"double({value})"
    series = f"1 / (12 * {n}) - 1 / (360 * pow({n}, 3)) + 1 / (1260 * pow({n}, 5)) - 1 / (1680 * pow({n}, 7))"
    return f"IF({value} <= 20, ln(factorial(int({value}))), {n} * (ln({n}) - 1) + ln(2 * pi() * {n}) / 2 + {series})"
