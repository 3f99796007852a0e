"""Test reports on small synthetic datasets, with expected results calculated by hand from their intended behaviour."""

import math
from datetime import timedelta
from decimal import Decimal

import pytest

from gatelens.queries.catalog import REPORTS
from tests.odd_tables import WEEK_START, make_log_entry, write_tables
from tests.support import assert_same_rows, collect_rows

METRIC_DEFINITIONS = [
    {"metric_name": "disks", "value_type": "INT64", "quota_type": "ALLOCATION"},
    {"metric_name": "reads", "value_type": "INT64", "quota_type": "RATE"},
]
CODE_NAMES = [
    {"code_family": "check", "code_number": 7, "code_name": "DENIED"},
    {"code_family": "status", "code_number": 0, "code_name": "OK"},
]


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, **rows):
        data_dir = write_tables(
            tmp_path,
            metric_definitions=METRIC_DEFINITIONS,
            code_names=CODE_NAMES,
            **rows,
        )
        return REPORTS[name](spark, data_dir)

    return run_report


def at(second):
    return WEEK_START + timedelta(seconds=second)


def make_quota_call(second, method, amount, as_of=None, metric="disks", **overrides):
    return {
        "call_id": 100 - second,
        "call_time": at(second),
        "rpc_method": method,
        "service_name": "a",
        "operation_id": f"op{second}",
        "consumer_id": "project:p",
        "quota_mode": "NORMAL",
        "quota_metrics": [{"metric_name": metric, "amount": amount, "as_of": as_of}],
        **overrides,
    }


def make_metric_entry(entry_id, *values, metric="disks"):
    value_sets = [{"metric_name": metric, "metric_values": values}]
    return make_log_entry(entry_id, 0) | {
        "operations": [{"consumer_project_id": "p", "metric_value_sets": value_sets}]
    }


def make_distribution_value(counts, **overrides):
    return {
        "distribution_value": {
            "count": sum(counts),
            "bucket_counts": counts,
            **overrides,
        }
    }


def make_money_value(units, nanos, currency="EUR"):
    return {"money_value": {"currency_code": currency, "units": units, "nanos": nanos}}


def make_export_from_columns(**columns):
    return [
        dict(zip(columns, row), service=f"s{i}")
        for i, row in enumerate(zip(*columns.values()))
    ]


def test_ledger_deduplicates_retries_and_skips_calls_that_do_not_change_allocation(
    report,
):
    calls = [
        make_quota_call(1, "ALLOCATE_QUOTA", 5, operation_id="x", error_codes=["NO"]),
        make_quota_call(2, "ALLOCATE_QUOTA", 5, operation_id="x"),
        make_quota_call(3, "ALLOCATE_QUOTA", 5, operation_id="x"),
        make_quota_call(4, "ALLOCATE_QUOTA", 9, quota_mode="CHECK_ONLY"),
        make_quota_call(5, "ALLOCATE_QUOTA", 9, metric="reads"),
        make_quota_call(6, "RELEASE_QUOTA", 7, operation_id="x"),
    ]
    ledger_df = report("quota_usage_ledger", quota_calls=calls)
    assert_same_rows(
        ledger_df.select("call_id", "signed_amount", "balance"),
        [(98, 5, 5), (94, -7, -2)],
    )


def test_reconciliation_includes_in_flight_changes(report):
    calls = [
        make_quota_call(1, "ALLOCATE_QUOTA", 10),
        make_quota_call(2, "START_RECONCILIATION", 0, as_of=at(4)),
        make_quota_call(3, "ALLOCATE_QUOTA", 2),
        make_quota_call(4, "RELEASE_QUOTA", 1),
        make_quota_call(5, "END_RECONCILIATION", 9),
        make_quota_call(6, "ALLOCATE_QUOTA", 4),
        make_quota_call(7, "END_RECONCILIATION", 15),
    ]
    result_df = report("quota_reconciliation_deltas", quota_calls=calls)
    columns = (
        "call_id",
        "start_call_id",
        "in_flight",
        "usage_after",
        "recorded",
        "delta",
    )
    assert_same_rows(
        result_df.select(*columns), [(95, 98, -1, 8, 11, -3), (93, None, 0, 15, 12, 3)]
    )


def test_invalid_quota_calls_report_violated_rule(report):
    invalid_calls = {
        "mode_missing": make_quota_call(1, "ALLOCATE_QUOTA", 1, quota_mode=None),
        "mode_unsupported": make_quota_call(
            2, "ALLOCATE_QUOTA", 1, metric="reads", quota_mode="ADJUST_ONLY"
        ),
        "method_and_metrics": make_quota_call(
            3, "ALLOCATE_QUOTA", 1, method_name="Get"
        ),
        "repeated_metric": make_quota_call(
            4, "RELEASE_QUOTA", 1, quota_metrics=[{"metric_name": "disks"}] * 2
        ),
        "undefined_metric": make_quota_call(5, "ALLOCATE_QUOTA", 1, metric="Disks"),
        "consumer_format": make_quota_call(
            6, "ALLOCATE_QUOTA", 1, consumer_id="project:"
        ),
        "start_not_future": make_quota_call(7, "START_RECONCILIATION", 0, as_of=at(7)),
    }
    result_df = report(
        "invalid_quota_calls",
        quota_calls=[*invalid_calls.values(), make_quota_call(8, "ALLOCATE_QUOTA", 1)],
    )
    assert_same_rows(
        result_df, [(row["call_id"], rule, "a") for rule, row in invalid_calls.items()]
    )


def test_metric_values_are_flattened_and_validated_against_definitions(report):
    log = [
        make_metric_entry(
            1, {"int64_value": 3}, make_money_value(-2, -500_000_000), {}
        ),
        make_metric_entry(2, make_distribution_value([4]), metric="x"),
    ]
    flat_df = report("flat_metric_values", request_log=log)
    assert_same_rows(
        flat_df.select(
            "value_index", "value_type", "int64_value", "money_amount", "sample_count"
        ),
        [
            (0, "INT64", 3, None, None),
            (1, "MONEY", None, Decimal("-2.500000000"), None),
            (2, "NONE", None, None, None),
            (0, "DISTRIBUTION", None, None, 4),
        ],
    )
    invalid_df = report("invalid_metric_values", request_log=log * 2).select(
        "entry_id", "value_index", "reason"
    )
    assert_same_rows(
        invalid_df, [(1, 1, "wrong_type"), (1, 2, "not_one_value"), (2, 0, "undefined")]
    )


def test_invalid_distributions_report_failure_reason(report):
    two_buckets = {"explicit_buckets": {"bounds": [1.0]}}
    invalid_cases = {
        "not_finite": make_distribution_value([], mean=math.nan),
        "negative": make_distribution_value([2, -1], **two_buckets),
        "empty": make_distribution_value([], mean=1.0),
        "pairing": make_distribution_value([1]),
        "layout": make_distribution_value([1], explicit_buckets={"bounds": [1.0, 1.0]}),
        "length": make_distribution_value([1, 1, 1], **two_buckets),
        "sum": make_distribution_value([1, 1], count=3, **two_buckets),
    }
    log = [
        make_metric_entry(
            1, *invalid_cases.values(), make_distribution_value([1], **two_buckets)
        )
    ]
    result_df = report("invalid_distributions", request_log=log)
    assert_same_rows(
        result_df.select("value_index", "reason"), enumerate(invalid_cases)
    )


def test_buckets_and_percentiles_for_linear_and_exponential_layouts(report):
    linear = make_distribution_value(
        [0, 50], linear_buckets={"num_finite_buckets": 1, "width": 5.0, "offset": 10.0}
    )
    exponential_layout = {"num_finite_buckets": 1, "growth_factor": 2.0, "scale": 8.0}
    exponential = make_distribution_value(
        [0, 46, 4], exponential_buckets=exponential_layout
    )
    log = [make_metric_entry(1, linear, exponential)]
    assert_same_rows(
        report("distribution_buckets", request_log=log).drop(
            "entry_id", "op_index", "set_index"
        ),
        [(0, 0, -math.inf, 10.0, 0), (0, 1, 10.0, 15.0, 50), (0, 2, 15.0, math.inf, 0)]
        + [(1, 0, -math.inf, 8.0, 0), (1, 1, 8.0, 16.0, 46), (1, 2, 16.0, math.inf, 4)],
    )
    assert collect_rows(report("distribution_percentile_bounds", request_log=log)) == [
        ("a", "disks", 100, 15, 16, math.inf)
    ]


def test_distribution_buckets_supports_two_billion_buckets(report):
    distribution = make_distribution_value(
        [1], linear_buckets={"num_finite_buckets": 2**31 - 1, "width": 1.0}
    )
    buckets_df = report(
        "distribution_buckets", request_log=[make_metric_entry(1, distribution)]
    ).select("bucket", "upper_bound")
    bucket, upper_bound = buckets_df.filter("bucket > 70000").first()
    assert upper_bound == bucket


def test_pooled_stats_for_samples_1_3_and_5_5_11(report):
    first = make_distribution_value(
        [], count=2, mean=2.0, sum_of_squared_deviation=2.0, minimum=1.0, maximum=3.0
    )
    second = make_distribution_value(
        [], count=3, mean=7.0, sum_of_squared_deviation=24.0, minimum=5.0, maximum=11.0
    )
    pooled_df = report(
        "pooled_distribution_stats",
        request_log=[make_metric_entry(1, first), *[make_metric_entry(2, second)] * 2],
    )
    assert_same_rows(pooled_df, [("a", "disks", 2, 5, 5.0, 56 / 5, 1.0, 11.0)])


def test_money_totals_are_exact_and_grouped_by_currency(report):
    values = (
        make_money_value(2**53, 1),
        make_money_value(1, 999_999_999),
        make_money_value(0, -250_000_000),
        make_money_value(1, -1),
        make_money_value(5, 0, "eur"),
    )
    totals_df = report(
        "money_totals", request_log=[make_metric_entry(1, *values)]
    ).drop("service", "consumer")
    assert sorted(collect_rows(totals_df)) == [
        ("EUR", 3, 1, Decimal("9007199254740993.75")),
        ("eur", 0, 1, 0),
    ]


def test_flat_views_of_one_entry(report):
    log_entries = [
        {"log_time": {"seconds": 2}, "severity": "INFO", "payload_size": 9},
        {"log_name": "audit"},
    ]
    timed_operation = {
        "start_time": {"seconds": 1, "nanos": 1999},
        "end_time": {"seconds": 3},
        "log_entries": log_entries,
    }
    entry = make_log_entry(1, 0) | {
        "time_usec": None,
        "operations": [
            timed_operation,
            {"operation_id": "x", "start_time": {"nanos": -1}, "end_time": {}},
        ],
        "check_errors": [{"code": "7", "detail": "no"}, {}],
        "quota_errors": [{"code": "FULL", "description": "full"}],
        "status": {"code": 8, "message": "refused"},
    }
    assert_same_rows(
        report("flat_operations", request_log=[entry]),
        [
            (1, 0, "a", "", "", "", 8, 1_000_001, 3_000_000, 1_999_999),
            (1, 1, "a", "x", "", "", 8, None, 0, None),
        ],
    )
    assert_same_rows(
        report("flat_log_entries", request_log=[entry]),
        [
            (1, 0, 0, "a", "", "INFO", 9, 2_000_000, False),
            (1, 0, 1, "a", "audit", "DEFAULT", 0, 3_000_000, True),
        ],
    )
    errors = [
        ("check", 0, "7", "no"),
        ("check", 1, "", ""),
        ("quota", 0, "FULL", "full"),
    ]
    errors += [("status", 0, "8", "refused")]
    assert_same_rows(
        report("flat_errors", request_log=[entry]),
        [(1, 0, "a", *error) for error in errors],
    )


def test_code_histograms_treat_names_and_numbers_as_equivalent(report):
    errors = {
        "check_errors": [{"code": code} for code in ("7", "DENIED", "07", None)],
        "quota_errors": [{"code": "7"}],
    }
    log = [
        make_log_entry(1, 0, code=5) | errors,
        make_log_entry(2, 0),
        make_log_entry(2, 0),
        make_log_entry(3, 0) | {"status": None},
    ]
    assert_same_rows(
        report("error_code_histogram", request_log=log).drop("service"),
        [
            ("check", "DENIED", 2, 0.5),
            ("check", "07", 1, 0.25),
            ("check", "0", 1, 0.25),
            ("quota", "7", 1, 1.0),
        ],
    )
    assert_same_rows(
        report("status_code_histogram", request_log=log).drop("service"),
        [("UNKNOWN_METHOD", 0, "OK", 3, 0.75), ("UNKNOWN_METHOD", 5, None, 1, 0.25)],
    )


def test_histograms_include_max_in_last_bin_and_widen_zero_range(report):
    rows = make_export_from_columns(
        query_sum=["0", "9", "9", "99", "NaN"],
        check_sum=["9", "9", "n/a", None, "Infinity"],
    )
    linear_bins = report("feature_histograms", service_export_old=rows).toArrow()
    log_bins = report("log_feature_histograms", service_export_old=rows).toArrow()

    def drop_empty_bins(table):
        return table.filter(table["services"].to_numpy() > 0)

    assert len(linear_bins) == len(log_bins) == 40
    assert_same_rows(
        drop_empty_bins(linear_bins),
        [
            ("query_sum", 0, 0.0, 4.95, 1),
            ("query_sum", 1, 4.95, 9.9, 2),
            ("query_sum", 19, 94.05, 99.0, 1),
        ]
        + [("check_sum", 10, 9.0, 9.05, 2)],
    )
    assert_same_rows(
        drop_empty_bins(log_bins),
        [
            ("query_sum", 0, 0.0, 0.1, 1),
            ("query_sum", 10, 1.0, 1.1, 2),
            ("query_sum", 19, 1.9, 2.0, 1),
        ]
        + [("check_sum", 10, 1.0, 1.05, 2)],
    )


def test_correlations_use_pairwise_complete_observations(report):
    rows = make_export_from_columns(
        query_sum=["1", "2", "3", "4"],
        check_sum=["1", "3", "2", "NaN"],
        status_sum=["8", "6", "4", "2"],
    )
    result_df = report(
        "feature_correlations",
        service_export_old=[row | {"check_ratio": "5"} for row in rows],
    )
    assert_same_rows(
        result_df.filter("correlation IS NOT NULL"),
        [("check_sum", "query_sum", 3, 0.5), ("status_sum", "query_sum", 4, -1.0)]
        + [("status_sum", "check_sum", 3, -0.5)],
    )


def test_rollout_is_compared_with_previous_config(report):
    requests = [(0, "v9", 0), (1, "v10", 5), (2, "v9", 0), (3, "v10", 0), (4, "", 5)]
    log = [
        make_log_entry(second, second, code=code) | {"service_config_id": config}
        for second, config, code in requests
    ]
    assert_same_rows(
        report("config_rollout_error_shift", request_log=log),
        [
            ("a", "v9", at(0), 2, 0, 0.0, None, None),
            ("a", "v10", at(1), 2, 1, 0.5, "v9", 0.0),
        ],
    )


def test_arrival_delay_category_boundaries(report):
    log = [
        make_log_entry(1, 0, late=delay)
        for delay in (-601, -600, 0, 600, 601, 86_400, 86_401)
    ]
    profile_df = report(
        "arrival_delay_profile", request_log=[*log, log[2] | {"time_usec": None}]
    )
    assert collect_rows(profile_df) == [("a", 1, 1, 3, 2, 1, 3 / 8)]


def test_consumer_three_stddevs_from_mean_is_outlier(report):
    log = [make_log_entry(i, 0, consumers=[f"c{i}"]) for i in range(9)]
    log += [
        make_log_entry(10 + i, 0, consumers=["busy", ""], code=int(i > 0))
        for i in range(10)
    ]
    peak_log_density = -math.log(2 * math.pi * 0.09)
    assert_same_rows(
        report("consumer_density_outliers", request_log=log),
        [(f"c{i}", 1, 0, 0.0, 0.0, peak_log_density - 1 / 9, False) for i in range(9)]
        + [("busy", 10, 9, 1.0, 1.0, peak_log_density - 9, True)],
    )
