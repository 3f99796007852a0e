"""Test sketches against exact results, and time-series anomaly detection against injected incidents."""

import numpy as np
import pandas as pd
import pytest

from gatelens.models.seasonal import detect_anomalous_periods
from gatelens.operators import breakdowns
from gatelens.operators.series import Period
from gatelens.queries import features, inputs, operations, time_series
from gatelens.queries.inputs import ENTRIES_CTE
from tests.support import assert_matches_sql, assert_same_rows, collect_rows


def assert_quantile(values, actual, probability, tolerance):
    values = np.asarray(values)
    assert (
        actual in values
        and (values <= actual).mean() >= probability - tolerance
        and (values < actual).mean() <= probability + tolerance
    )


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
def test_approx_distinct_consumers_is_exact_at_low_cardinality(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    reference_sql = f"""
        WITH {ENTRIES_CTE}
        SELECT service, coalesce(load_date::VARCHAR, 'all') AS period_name, count(*) AS queries,
               count(DISTINCT consumer) AS consumers
        FROM (SELECT service, load_date, unnest(consumers) AS consumer FROM entries)
        WHERE consumer <> '' GROUP BY service, ROLLUP (load_date)"""
    assert_matches_sql(
        operations.approx_distinct_consumers(spark, data_dir), data_dir, reference_sql
    )


def test_high_cardinality_consumer_estimates_are_accurate_and_ignore_duplicates(spark):
    entries_df = spark.range(120_000).selectExpr(
        "'a' AS service",
        "timestamp_seconds(id div 60000 * 86400) AS received_at",
        "array(string(id)) AS consumers",
    )
    estimates = breakdowns.approximate_consumer_counts(entries_df)
    assert all(
        row.consumers == pytest.approx(row.queries, rel=0.05)
        for row in estimates.collect()
    )
    estimates_with_duplicates = breakdowns.approximate_consumer_counts(
        entries_df.union(entries_df).repartition(5)
    )
    assert_same_rows(
        estimates_with_duplicates.drop("queries"),
        collect_rows(estimates.drop("queries")),
    )


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
def test_duration_quantiles_are_observed_values_with_correct_rank(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    valid_operations = (
        operations.flat_operations(spark, data_dir)
        .where("duration_usec >= 0")
        .toPandas()
    )
    durations = dict(list(valid_operations.groupby("service").duration_usec))
    result = collect_rows(operations.approx_duration_quantiles(spark, data_dir))
    assert {row[:2] for row in result} == {
        (service, len(values)) for service, values in durations.items()
    }
    for service, _, *quantiles in result:
        for quantile, probability in zip(quantiles, (0.5, 0.95, 0.99)):
            assert_quantile(durations[service], quantile, probability, 0)


def test_duration_quantiles_for_high_traffic_service(spark):
    operation_expr = "struct(struct(0L AS seconds, 0 AS nanos) AS start_time, struct(id AS seconds, 0 AS nanos) AS end_time)"
    log_df = spark.range(10**6).selectExpr(
        "id AS entry_id",
        "'a' AS service_name",
        f"array({operation_expr}) AS operations",
    )
    quantiles = breakdowns.approximate_duration_quantiles(log_df).first()[2:]
    assert np.array(quantiles) / 10**12 == pytest.approx([0.5, 0.95, 0.99], abs=0.002)


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
def test_feature_quartiles_are_observed_values_with_correct_rank(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    statistics = inputs.load_export_statistics(spark, data_dir).toPandas()
    for name, count, skipped, minimum, *quartiles, maximum in collect_rows(
        features.approx_feature_quartiles(spark, data_dir)
    ):
        values = statistics[name].astype(float)[np.isfinite]
        assert (count, skipped) == (len(values), len(statistics) - len(values))
        if values.empty:
            assert {minimum, *quartiles, maximum} == {None}
            continue
        assert (minimum, maximum) == (values.min(), values.max())
        for quartile, probability in zip(quartiles, (0.25, 0.5, 0.75)):
            assert_quantile(values, quartile, probability, 0.002)


def test_detects_injected_incidents_with_few_false_positives(spark):
    rng = np.random.default_rng(0)
    week = Period(0, 300, 2016)
    buckets = np.arange(2016)
    injected = {
        ("s0", "query", "above"): range(400, 403),
        ("s1", "query", "below"): range(1000, 1012),
        ("s2", "status_error", "above"): range(1500, 1506),
        ("s3", "quota_error", "above"): range(100, 110),
    }
    service_dfs = []
    for index, base_rate in enumerate(
        [40, 40, 40, 40, *np.geomspace(0.01, 50_000, 30)]
    ):
        masks = {
            key[1:]: np.isin(buckets, span)
            for key, span in injected.items()
            if key[0] == f"s{index}"
        }
        rate = (
            base_rate
            * (1.5 + np.sin(buckets / 288 * 2 * np.pi + index))
            * np.where(buckets >= 5 * 288, 0.7, 1)
        )
        entries = rng.poisson(
            rate
            * (1 + 4 * masks.get(("query", "above"), 0))
            * (1 - masks.get(("query", "below"), 0))
        )
        errors = {
            name: rng.binomial(entries, 0.02 + 0.6 * masks.get((name, "above"), 0))
            for name in ("check_error", "quota_error", "status_error")
        }
        series = {
            "seconds": buckets * 300,
            "service": f"s{index}",
            "entries": entries,
            "query": entries,
            **errors,
        }
        service_dfs.append(pd.DataFrame(series)[entries > 0])
    detected = detect_anomalous_periods(
        spark.createDataFrame(pd.concat(service_dfs)), week
    ).collect()

    true_positives = [
        key
        for row in detected
        for key, span in injected.items()
        if key == (row.service, row.series, row.direction)
        and abs(row.start_seconds / 300 - span.start) <= 1
        and abs(row.end_seconds / 300 - span.stop) <= 1
    ]
    assert (
        sorted(true_positives) == sorted(injected)
        and len(detected) <= len(injected) + 3
    )


def test_large_error_episodes_in_sample_data_overlap_anomalous_periods(
    spark, sample_tables
):
    anomalies = (
        time_series.time_series_anomaly_model(spark, sample_tables)
        .where("series = 'status_error'")
        .collect()
    )
    episodes = (
        time_series.error_episodes(spark, sample_tables)
        .where("failures >= 15")
        .collect()
    )
    has_overlap = [
        any(
            anomaly.service == episode.service
            and max(anomaly.start_seconds, episode.start_seconds)
            < min(anomaly.end_seconds, episode.end_seconds)
            for anomaly in anomalies
        )
        for episode in episodes
    ]
    assert len(episodes) >= 3 and np.mean(has_overlap) >= 0.8
