"""Expressions for reading and validating reported metric values: value types, money and distributions."""

from gatelens.functions.numbers import INFINITY

# Maps each metric value field to its type name.
VALUE_TYPES = {
    "bool_value": "BOOL",
    "int64_value": "INT64",
    "double_value": "DOUBLE",
    "money_value": "MONEY",
    "distribution_value": "DISTRIBUTION",
}
BUCKET_LAYOUTS = ("linear_buckets", "exponential_buckets", "explicit_buckets")


def value_type(value: str) -> str:
    """Return the type of the first non-null value field, or 'NONE'."""
    cases = " ".join(
        f"WHEN {value}.{field} IS NOT NULL THEN '{name}'"
        for field, name in VALUE_TYPES.items()
    )
    return f"CASE {cases} ELSE 'NONE' END"


def count_non_null_fields(struct: str, *fields: str) -> str:
    """Count how many of the given struct fields are non-null."""
    return f"({' + '.join(f'int({struct}.{field} IS NOT NULL)' for field in fields)})"


def money_amount(money: str) -> str:
    """Compute ``units + nanos / 10^9`` as an exact decimal."""
    return f"CAST(coalesce({money}.units, 0) + coalesce({money}.nanos, 0) * 0.000000001 AS decimal(28, 9))"


def is_valid_money(money: str) -> str:
    """Check for a three-letter uppercase currency code, ``abs(nanos) < 10^9`` and compatible units and nanos signs."""
    units = f"coalesce({money}.units, 0)"
    nanos = f"coalesce({money}.nanos, 0)"
    return rf"""(coalesce({money}.currency_code, '') RLIKE r'\A[A-Z]{{3}}\z'
                 AND abs(bigint({nanos})) <= 999999999 AND signum({units}) * signum({nanos}) >= 0)"""


def edge_count(distribution: str) -> str:
    """Count the bucket edges of a distribution with a single layout. The bucket count is one higher."""
    linear, exponential, explicit = (
        f"{distribution}.{layout}" for layout in BUCKET_LAYOUTS
    )
    return f"""IF({explicit} IS NOT NULL, coalesce(array_size({explicit}.bounds), 0),
                  coalesce({linear}.num_finite_buckets, {exponential}.num_finite_buckets, 0) + 1L)"""


def bucket_edge(distribution: str, index: str) -> str:
    """Return the bucket edge at a zero-based index: -Infinity before the first edge and Infinity after the last."""
    linear, exponential, explicit = (
        f"{distribution}.{layout}" for layout in BUCKET_LAYOUTS
    )
    return f"""CASE WHEN {index} < 0 THEN -{INFINITY}
                    WHEN {index} >= {edge_count(distribution)} THEN {INFINITY}
                    WHEN {linear} IS NOT NULL THEN coalesce({linear}.offset, 0) + ({index}) * {linear}.width
                    WHEN {exponential} IS NOT NULL THEN {exponential}.scale * pow({exponential}.growth_factor, {index})
                    ELSE get({explicit}.bounds, {index}) END"""


def distribution_violation(distribution: str) -> str:
    """Return the name of the first failed validation rule, or null. Null numbers count as 0, null arrays as empty."""
    linear, exponential, explicit = (
        f"{distribution}.{layout}" for layout in BUCKET_LAYOUTS
    )
    count = f"coalesce({distribution}.count, 0)"
    mean = f"{distribution}.mean"
    deviations = f"{distribution}.sum_of_squared_deviation"
    buckets = f"{distribution}.bucket_counts"
    bounds = f"coalesce({explicit}.bounds, array())"
    num_buckets = f"coalesce(array_size({buckets}), 0)"
    doubles = f"""{mean}, {distribution}.minimum, {distribution}.maximum, {deviations}, {linear}.width, {linear}.offset,
                  {exponential}.growth_factor, {exponential}.scale, array_min({bounds}), array_max({bounds})"""
    rules = {
        "not_finite": f"greatest({doubles}) >= {INFINITY} OR least({doubles}) = -{INFINITY}",
        "negative": f"""least({count}, {deviations}, {linear}.num_finite_buckets, {exponential}.num_finite_buckets,
                              array_min({buckets})) < 0""",
        "empty": f"{count} = 0 AND ({mean} <> 0 OR {deviations} <> 0)",
        "pairing": f"{count_non_null_fields(distribution, *BUCKET_LAYOUTS)} <> IF({num_buckets} > 0, 1, 0)",
        "layout": f"""{linear} IS NOT NULL AND coalesce({linear}.width, 0) <= 0
            OR {exponential} IS NOT NULL
               AND (coalesce({exponential}.growth_factor, 0) <= 1 OR coalesce({exponential}.scale, 0) <= 0)
            OR {explicit} IS NOT NULL
               AND (size({bounds}) = 0 OR size(filter({bounds}, (bound, i) -> bound <= get({bounds}, i - 1))) > 0)""",
        "length": f"{num_buckets} > {edge_count(distribution)} + 1",
        "sum": f"{num_buckets} > 0 AND NOT aggregate({buckets}, 0L, (a, b) -> try_add(a, b)) <=> {count}",
    }
    return f"CASE {' '.join(f'WHEN {condition} THEN {name!r}' for name, condition in rules.items())} END"
