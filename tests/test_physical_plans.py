"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from gatelens.operators import breakdowns
from gatelens.queries.catalog import REPORTS


@pytest.fixture
def plan_of(spark, small_tables, capsys):
    def explain(name):
        REPORTS[name](spark, small_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        (
            "entity_field_summary",
            "operation_id|labels|metric_value_sets|detail|message",
        ),
        ("selected_entity_field", "errors|status|labels"),
        (
            "consumer_error_stats",
            "operation_id|labels|metric_value_sets|detail|message",
        ),
        ("flat_operations", "labels|log_entries|metric_value_sets"),
        ("operation_duration_stats", "labels|operation_id|metric_value_sets"),
        ("money_totals", "labels|log_entries|start_time"),
        ("error_code_histogram", "operations|detail|description"),
        ("point_scatter_grid", "ratio|check|quota"),
    ],
)
def test_scans_prune_unused_nested_columns(plan_of, monkeypatch, name, unread):
    # Materializing a scratch table would hide the source scan from the plan.
    monkeypatch.setattr(breakdowns, "scratch_table", lambda df: df)
    schemas = re.findall("ReadSchema: (.*)", plan_of(name))
    assert schemas and not re.search(unread, " ".join(schemas))


@pytest.mark.parametrize(
    "name", ["flat_operations", "flat_log_entries", "flat_metric_values", "flat_errors"]
)
def test_flat_views_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


def test_duration_quantiles_do_not_rescan_request_log(plan_of):
    assert "request_log" not in plan_of("operation_duration_stats")


def test_week_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(time_usec",
        plan_of("daily_traffic_profile"),
    )


def test_well_formed_lines_are_parsed_once(plan_of):
    assert plan_of("parse_json_entries").count("StructField(timeUsec") == 1


def test_top_consumers_apply_partial_limit_before_shuffle(plan_of):
    assert "row_number(), 5, Partial" in plan_of("top_consumers_per_service")


@pytest.mark.parametrize(
    "name",
    [
        "dbscan_clusters",
        "radius_neighbour_counts",
        "mixture_anomalies",
        "quota_usage_ledger",
    ],
)
def test_plans_avoid_cross_joins_and_single_partition_shuffles(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition", plan_of(name)
    )
