"""Compare every report that can be expressed in SQL with its reference query."""

import inspect

import pytest

from gatelens.queries.catalog import REPORTS
from tests.support import assert_matches_sql

REPORT_SQL = {
    name: sql
    for name, report in REPORTS.items()
    if (sql := getattr(inspect.getmodule(report), f"{name.upper()}_SQL", ""))
}

REPORTS_WITH_LARGE_DATA_PATH = [
    "co_failing_service_groups",
    "config_rollout_error_shift",
    "detector_evaluation",
    "distribution_percentile_bounds",
    "error_episodes",
    "invalid_metric_values",
    "operation_duration_stats",
    "per_service_interval_outliers",
    "pooled_distribution_stats",
    "quota_reconciliation_deltas",
    "quota_usage_ledger",
    "radius_neighbour_counts",
    "repeated_operation_ids",
]

EMPTY_INPUT_ROW_COUNTS = {"approx_feature_quartiles": 9, "dbscan_silhouette": 1}


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables", "empty_tables"])
@pytest.mark.parametrize("name", REPORT_SQL)
def test_report_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(REPORTS[name](spark, data_dir), data_dir, REPORT_SQL[name])


@pytest.mark.parametrize("name", REPORTS_WITH_LARGE_DATA_PATH)
def test_large_data_path_matches_reference_sql(spark, odd_tables, as_if_large, name):
    assert_matches_sql(REPORTS[name](spark, odd_tables), odd_tables, REPORT_SQL[name])


@pytest.mark.parametrize("name", sorted(REPORTS.keys() - REPORT_SQL.keys()))
def test_reports_without_reference_sql_accept_empty_tables(spark, empty_tables, name):
    assert len(
        REPORTS[name](spark, empty_tables).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
