"""Exploratory analysis of service statistics. Null, NaN and infinite values are ignored throughout."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.functions.numbers import double, finite_or_null, is_finite
from gatelens.operators.lookups import join_lookup
from gatelens.operators.quantiles import values_at_ranks
from gatelens.runtime import create_small_df

ERROR_KINDS = ("check", "quota", "status")
HISTOGRAM_FEATURES = (
    "query_sum",
    *(f"{kind}_{stat}" for stat in ("sum", "ratio") for kind in ERROR_KINDS),
)
CANDIDATE_FEATURES = (
    "query_sum",
    "check_sum",
    "check_ratio",
    "status_sum",
    "status_ratio",
)
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def histograms(
    statistics: DataFrame,
    features: Sequence[str] = HISTOGRAM_FEATURES,
    bins: int = 20,
    logarithmic: bool = False,
) -> DataFrame:
    """Compute an equal-width histogram for each feature, including empty bins.

    If ``logarithmic`` is set, values are transformed to ``log10(value + 1)`` first. The last bin includes its upper
    bound, and a constant feature gets a range of width 1 around its value.
    """
    values = _cells(statistics, features)
    if logarithmic:
        values = values.selectExpr("feature", "log10(value + 1) AS value")
    values = values.filter("value IS NOT NULL")
    padding = "IF(min(value) = max(value), 0.5D, 0D)"
    ranges = values.groupBy("feature").agg(
        F.expr(f"min(value) - {padding} AS low"),
        F.expr(f"max(value) + {padding} AS high"),
    )
    ranges = create_small_df(statistics.sparkSession, ranges.collect(), ranges.schema)
    bin_index = (
        f"int(least({bins - 1}, floor(try_divide({bins} * (value - low), high - low))))"
    )
    binned = join_lookup(values, ranges, ["feature"], size=len(features)).selectExpr(
        "*", f"{bin_index} AS bin"
    )
    all_bins = ranges.selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin")
    return (
        binned.unionByName(all_bins, allowMissingColumns=True)
        .groupBy(*all_bins.columns)
        .agg(F.expr("count(value) AS services"))
        .selectExpr(
            "feature",
            "bin",
            f"low + bin * (high - low) / {bins} AS bin_low",
            f"low + (bin + 1) * (high - low) / {bins} AS bin_high",
            "services",
        )
    )


def min_max_scaled(
    statistics: DataFrame, features: Sequence[str] = CANDIDATE_FEATURES
) -> DataFrame:
    """Min-max scale each feature to [0, 1] across services. Constant features become null."""
    values = statistics.selectExpr(
        "service", *(f"{finite_or_null(name)} AS {name}" for name in features)
    )
    bounds = values.selectExpr(
        *(f"array(min({name}), max({name}))" for name in features)
    ).first()
    scaled = (
        f"try_divide({name} - {double(low or 0)}, {double(high or 0)} - {double(low or 0)}) AS {name}"
        for name, (low, high) in zip(features, bounds, strict=True)
    )
    return values.selectExpr("service", *scaled)


def summary(
    statistics: DataFrame, features: Sequence[str] = CANDIDATE_FEATURES
) -> DataFrame:
    """Compute each feature's count, mean, sample stddev, min, max and exact, linearly interpolated quartiles."""
    values = _cells(statistics, features)
    moments = (
        _pad_missing_features(values, features)
        .groupBy("feature")
        .agg(
            F.expr("count(value) AS value_count"),
            F.expr("avg(value) AS mean"),
            F.expr("stddev_samp(value) AS std"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
        )
    )
    positions = {
        name: f"({probability} * (total - 1))"
        for name, probability in QUARTILES.items()
    }
    ranks = {
        f"{name}_{func}": f"{func}({pos}) + 1"
        for name, pos in positions.items()
        for func in ("floor", "ceil")
    }
    neighbours = values_at_ranks(
        values.filter("value IS NOT NULL").selectExpr("*", "1 AS weight"),
        ["feature"],
        ranks,
    )
    quartiles = (
        f"{name}_floor + ({name}_ceil - {name}_floor) * ({pos} - floor({pos})) AS {name}"
        for name, pos in positions.items()
    )
    return join_lookup(
        moments, neighbours, ["feature"], "left", size=len(features)
    ).selectExpr(
        "feature", "value_count", "mean", "std", "min_value", *quartiles, "max_value"
    )


def approximate_summary(
    statistics: DataFrame, features: Sequence[str], accuracy: int = 1000
) -> DataFrame:
    """Compute each feature's counts, min, max and approximate quartiles in a single pass.

    The relative rank error of a quartile is at most ``1 / accuracy``.
    """
    probabilities = ", ".join(map(str, QUARTILES.values()))
    profile = (
        _pad_missing_features(_cells(statistics, features), features)
        .groupBy("feature")
        .agg(
            F.expr("count(value) AS value_count"),
            F.expr("count(service) - count(value) AS skipped"),
            F.expr("min(value) AS min_value"),
            F.expr(
                f"percentile_approx(value, array({probabilities}), {accuracy}) AS quartiles"
            ),
            F.expr("max(value) AS max_value"),
        )
    )
    quartiles = (
        f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    )
    return profile.selectExpr(
        "feature", "value_count", "skipped", "min_value", *quartiles, "max_value"
    )


def correlations(
    statistics: DataFrame, features: Sequence[str] = CANDIDATE_FEATURES
) -> DataFrame:
    """Compute the strict lower triangle of the Pearson correlation matrix, using pairwise complete observations."""
    pairs = [(row, column) for column, row in combinations(features, 2)]
    names = create_small_df(
        statistics.sparkSession, pairs, "row_feature string, column_feature string"
    )
    stack_args = ", ".join(
        f"'{row}', '{column}', {row}, {column}" for row, column in pairs
    )
    coefficient = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    return (
        statistics.selectExpr(
            f"stack({len(pairs)}, {stack_args}) AS (row_feature, column_feature, x, y)"
        )
        .filter(f"{is_finite('x')} AND {is_finite('y')}")
        .unionByName(names, allowMissingColumns=True)
        .groupBy(*names.columns)
        .agg(
            F.expr("count(x) AS services"),
            F.expr(
                f"IF(min(x) < max(x) AND min(y) < max(y), {coefficient}, NULL) AS correlation"
            ),
        )
    )


def services_with_errors(statistics: DataFrame) -> DataFrame:
    """Return one row per service and error kind with a non-zero count, including the query count and stored ratio."""
    stack_args = ", ".join(
        f"'{kind}', {kind}_sum, {kind}_ratio" for kind in ERROR_KINDS
    )
    return (
        statistics.selectExpr(
            "*",
            f"stack({len(ERROR_KINDS)}, {stack_args}) AS (error_kind, error_count, error_ratio)",
        )
        .filter(f"{is_finite('error_count')} AND error_count <> 0")
        .selectExpr(
            "error_kind",
            "service",
            "error_count",
            "query_sum AS query_count",
            "error_ratio",
        )
    )


def _cells(statistics: DataFrame, features: Sequence[str]) -> DataFrame:
    stack_args = ", ".join(f"'{name}', {name}" for name in features)
    unpivoted = statistics.selectExpr(
        "service", f"stack({len(features)}, {stack_args}) AS (feature, value)"
    )
    return unpivoted.selectExpr(
        "service", "feature", f"{finite_or_null('value')} AS value"
    )


def _pad_missing_features(values: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a row of nulls per feature so that features with no values still appear after grouping."""
    names = create_small_df(
        values.sparkSession, [(name,) for name in features], "feature string"
    )
    return values.unionByName(names, allowMissingColumns=True)
