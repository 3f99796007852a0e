"""Per-service traffic and failure features, with rule-based anomaly labels.

Each service is a point with ``q = log10(queries)`` and ``s = log10(failed requests + 1)``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.functions.numbers import INFINITY, double, is_finite
from gatelens.runtime import compute_once, create_small_df

TRAINING_SETS = {
    "all": "true",
    "normal": "label = 0",
    "anomalous": "label = 1",
    "nonzero": "s > 0",
    "nonzero_normal": "s > 0 AND label = 0",
}


@dataclass(frozen=True)
class AnomalyRule:
    """Flag services with both high traffic (``q > min_q``) and a high log failure ratio (``s / q > min_ratio``)."""

    min_q: float = 2.5
    min_ratio: float = 0.7

    def label(self) -> str:
        """Return a SQL expression that is 1 if the rule matches, 0 if not, and null if ``q`` or ``s`` is null."""
        condition = (
            f"q > {double(self.min_q)} AND try_divide(s, q) > {double(self.min_ratio)}"
        )
        return f"CASE WHEN q IS NULL OR s IS NULL THEN NULL WHEN {condition} THEN 1 ELSE 0 END"


MANUAL_RULE = AnomalyRule()


def with_log_features(df: DataFrame, queries_col: str, failures_col: str) -> DataFrame:
    """Add ``q`` and ``s`` from two counts. Zero queries yield -Infinity; negative or non-finite counts yield null."""

    def is_valid_count(column: str) -> str:
        return f"{column} >= 0 AND {is_finite(column)}"

    q = f"CASE WHEN {is_valid_count(queries_col)} THEN coalesce(log10({queries_col}), -{INFINITY}) END"
    s = f"CASE WHEN {is_valid_count(failures_col)} THEN log10({failures_col} + 1) END"
    return compute_once(df, q=q, s=s)


def labelled_services(
    statistics: DataFrame, rule: AnomalyRule = MANUAL_RULE
) -> DataFrame:
    """Add ``q``, ``s``, the rule's ``label`` and a ``usable`` flag that is true when both features are finite."""
    is_usable = f"coalesce({is_finite('q + s')}, false)"
    features = with_log_features(statistics, "query_sum", "status_sum")
    return features.selectExpr(
        "*", f"{rule.label()} AS label", f"{is_usable} AS usable"
    )


def service_points(statistics: DataFrame, rule: AnomalyRule = MANUAL_RULE) -> DataFrame:
    """Return the model input: ``service``, ``q``, ``s`` and ``label`` for every usable service."""
    return (
        labelled_services(statistics, rule)
        .filter("usable")
        .select("service", "q", "s", "label")
    )


def unusable_rows(statistics: DataFrame) -> DataFrame:
    """Return rows that are invalid as model input, each with the first failed check as its reason."""
    reason = """CASE WHEN coalesce(service, '') = '' THEN 'no_service'
                     WHEN q IS NULL THEN 'bad_query_sum'
                     WHEN s IS NULL THEN 'bad_status_sum'
                     WHEN NOT usable THEN 'no_queries' END AS reason"""
    return (
        labelled_services(statistics)
        .selectExpr(*statistics.columns, reason)
        .filter("reason IS NOT NULL")
    )


def explode_training_sets(
    points: DataFrame, set_names: Sequence[str] = tuple(TRAINING_SETS)
) -> DataFrame:
    """Explode each point into one row per named training set that contains it. Training sets may overlap."""
    memberships = ", ".join(
        f"IF({TRAINING_SETS[name]}, '{name}', NULL)" for name in set_names
    )
    exploded = points.selectExpr(f"explode(array({memberships})) AS training_set", "*")
    return exploded.filter("training_set IS NOT NULL")


def summarise_training_sets(points: DataFrame) -> DataFrame:
    """Return the size, anomaly count and centroid of every training set, including empty ones."""
    set_names = create_small_df(
        points.sparkSession, [(name,) for name in TRAINING_SETS], "training_set string"
    )
    return (
        points.unionByName(set_names, allowMissingColumns=True)
        .groupBy("training_set")
        .agg(
            F.expr("count(q) AS points"),
            F.expr("count_if(label = 1) AS anomalous_points"),
            F.expr("avg(q) AS mean_q"),
            F.expr("avg(s) AS mean_s"),
        )
    )


def scatter_grid(points: DataFrame, cells_per_decade: int = 10) -> DataFrame:
    """Count total and anomalous points per grid cell, so scatter plot data doesn't grow with the service count."""
    cells = (
        F.expr(f"int(floor({cells_per_decade} * {axis})) AS {axis}_cell")
        for axis in ("q", "s")
    )
    return points.groupBy(*cells).agg(
        F.expr("count(*) AS points"), F.expr("count_if(label = 1) AS anomalous_points")
    )


def label_changes(old_points: DataFrame, new_points: DataFrame) -> DataFrame:
    """Classify services that are anomalous in either export as 'persisting', 'new', 'recovered' or 'gone'."""
    old = old_points.selectExpr(
        "service", "q AS old_q", "s AS old_s", "label AS old_label"
    )
    new = new_points.selectExpr(
        "service", "q AS new_q", "s AS new_s", "label AS new_label"
    )
    transition = """CASE WHEN old_label = 1 AND new_label = 1 THEN 'persisting'
                         WHEN new_label = 1 THEN 'new'
                         WHEN new_label = 0 THEN 'recovered' ELSE 'gone' END AS transition"""
    anomalous = old.join(new, "service", "full").filter(
        "old_label = 1 OR new_label = 1"
    )
    return anomalous.selectExpr(
        "service", transition, "old_q", "old_s", "new_q", "new_s"
    )


def detector_scores(predictions: DataFrame, **detectors: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision and recall of each named boolean column against ``label``."""
    confusion_exprs = (
        f"""struct('{name}' AS detector,
                   count_if({flag} AND label = 1) AS tp, count_if({flag} AND label = 0) AS fp,
                   count_if(NOT {flag} AND label = 1) AS fn, count_if(NOT {flag} AND label = 0) AS tn)"""
        for name, flag in detectors.items()
    )
    return predictions.selectExpr(
        f"inline(array({', '.join(confusion_exprs)}))"
    ).selectExpr(
        "*",
        "try_divide(tp + tn, tp + fp + fn + tn) AS accuracy",
        "try_divide(tp, tp + fp) AS precision_score",
        "try_divide(tp, tp + fn) AS recall_score",
    )
