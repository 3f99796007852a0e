"""Incident analysis: error episodes, co-failing services and failure rates across rollouts.

Entries are pre-aggregated by interval, so the data collected per service scales with the time range, not with traffic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.operators.components import connected_components
from gatelens.operators.counters import service_intervals, with_interval
from gatelens.operators.lookups import join_lookup
from gatelens.operators.overlaps import SetSimilarityJoin
from gatelens.operators.running import Ordering
from gatelens.runtime import checkpoint


def failing_intervals(entries: DataFrame, interval: int) -> DataFrame:
    """Return service counters for intervals with at least three failures and a failure rate of at least 50%."""
    return service_intervals(entries, interval).filter(
        "status_error >= 3 AND 2 * status_error >= entries"
    )


def error_episodes(entries: DataFrame, interval: int) -> DataFrame:
    """Merge each service's consecutive failing intervals into episodes with counts and the most frequent error code."""
    ordering = Ordering(["service"], ["seconds"])
    partitioned = ordering.cut(
        failing_intervals(entries, interval).select(
            "service", "seconds", "entries", "status_error"
        )
    )
    # Gaps and islands: the interval index minus the row number is constant within a run, so it serves as the run ID.
    failing = ordering.sum_before(partitioned, earlier="1").withColumn(
        "run", F.expr(f"seconds div {interval} - earlier")
    )
    episodes = failing.groupBy("service", "run").agg(
        F.expr("min(seconds) AS start_seconds"),
        F.expr(f"max(seconds) + {interval} AS end_seconds"),
        F.expr("sum(entries) AS entries"),
        F.expr("sum(status_error) AS failures"),
    )
    top_codes = (
        with_interval(entries.filter("status_code <> 0"), interval)
        .groupBy("service", "seconds", "status_code")
        .count()
        .join(failing, ["service", "seconds"])
        .groupBy("service", "run", "status_code")
        .agg(F.expr("sum(count) AS uses"))
        .groupBy("service", "run")
        .agg(F.expr("min_by(status_code, struct(-uses, status_code)) AS top_code"))
    )
    return episodes.join(top_codes, ["service", "run"]).drop("run")


def co_failing_groups(entries: DataFrame, interval: int) -> DataFrame:
    """Group services that fail at the same times into connected components.

    Two services are linked if they share at least two failing intervals and their sets of failing intervals have a
    Jaccard similarity of at least 1/3. Identical sets are deduplicated into one weighted *pattern* before the
    similarity join, so an outage that affects a million services identically is a single row, and link counts are
    derived from the weights.
    """
    services = checkpoint(
        failing_intervals(entries, interval)
        .groupBy("service")
        .agg(F.expr("sort_array(collect_list(seconds)) AS items"))
        .filter("size(items) >= 2")
        .selectExpr("*", "sha2(string(items), 256) AS pattern")
    )
    patterns = checkpoint(
        services.groupBy("pattern", "items").agg(
            F.expr("min(service) AS id"), F.expr("count(*) AS weight")
        )
    )
    pattern_count = patterns.count()
    matches = checkpoint(
        SetSimilarityJoin(min_shared=2, union_factor=3, range_width=32 * interval).find(
            patterns
        )
    )
    partner_counts = matches.groupBy("id").agg(F.expr("sum(partners) AS partners"))
    components = connected_components(matches.selectExpr("id AS a", "via AS b")).toDF(
        "id", "component"
    )
    linked_patterns = (
        patterns.drop("items")
        .join(partner_counts, "id", "left")
        .join(components, "id", "left")
        .selectExpr(
            "*",
            "coalesce(component, id) AS group_name",
            "weight - 1 + coalesce(partners, 0) AS links",
        )
        .filter("links > 0")
    )
    group_sizes = linked_patterns.groupBy("group_name").agg(
        F.expr("sum(weight) AS group_size")
    )
    pattern_groups = join_lookup(
        linked_patterns, group_sizes, ["group_name"], size=pattern_count
    )
    return join_lookup(
        services, pattern_groups, ["pattern"], size=pattern_count
    ).selectExpr(
        "service",
        "group_name",
        "group_size",
        "links",
        "bigint(size(items)) AS failing_intervals",
    )


def compare_rollout_failure_rates(entries: DataFrame) -> DataFrame:
    """Compare each configuration's failure rate with the service's previous one, ordered by first receipt time.

    ``entries`` must include ``service_config_id`` and ``received_at``.
    """
    configs = (
        entries.filter("service_config_id <> ''")
        .groupBy("service", F.expr("service_config_id AS config_id"))
        .agg(
            F.expr("min(received_at) AS first_received"),
            F.expr("count(*) AS entries"),
            F.expr("count_if(status_code <> 0) AS failures"),
        )
        .selectExpr("*", "failures / entries AS failure_rate")
    )
    ordering = Ordering(["service"], ["first_received", "config_id"])
    with_previous = ordering.max_before(
        ordering.cut(configs),
        previous="struct(first_received, config_id, failure_rate)",
    )
    return with_previous.selectExpr(
        *configs.columns,
        "previous.config_id AS previous_config_id",
        "previous.failure_rate AS previous_failure_rate",
    )
