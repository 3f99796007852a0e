"""End-to-end tests for the batch job entry points. All log lines and names are synthetic."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from gatelens.cli import main
from gatelens.models.gaussian import Gaussian
from gatelens.operators.counters import COUNTERS
from gatelens.plans.aggregation import AggregationOptions, TableOptions, aggregate_logs
from gatelens.plans.deployment import ModelBundle, train_models
from gatelens.queries import clusters, detectors, inputs
from gatelens.sources.exports import load_statistics
from gatelens.sources.tables import read_table, table_path
from tests.odd_tables import WEEK_START, make_export_rows, make_log_entry, write_tables
from tests.support import assert_same_rows, collect_rows

ANALYSIS_TABLE_SIZES = {
    "columns": 9,
    "preview": 5,
    "histograms": 140,
    "log_histograms": 140,
    "scaled_summary": 5,
    "correlations": 10,
    "density_model": 1,
    "regression_lines": 3,
    "mixtures": 6,
    "dbscan_scores": 1,
    "dbscan_mutual_information": 1,
    "dbscan_silhouette": 1,
    "kmeans_centres": 4,
    "minibatch_centres": 4,
    "label_process": 1,
    "failure_processes": 3,
    "failure_bands": 300,
    "detector_scores": 2,
}


def make_json_line(epoch_seconds, service, consumers=(), checks=0, code=0):
    content = {
        "serviceName": service,
        "operations": [{"consumerProjectId": consumer} for consumer in consumers],
        "checkErrors": [{}] * checks,
        "status": {"code": code},
    }
    return json.dumps(
        {"timeUsec": str(int(epoch_seconds * 10**6)), "protoContent": content}
    )


def run(job, source, warehouse, *cli_args):
    main([job, "--source", str(source), "--output", warehouse.folder, *cli_args])


def to_pandas_by_service(df):
    return df.toPandas().set_index("service").sort_index()


@pytest.fixture
def options(tmp_path, warehouse):
    lines = [
        make_json_line(10.5, "shop", "xxy", checks=2),
        "{cut",
        make_json_line(11.9, "shop", "x"),
    ]
    (tmp_path / "a.log").write_text("\n".join(lines))
    (tmp_path / "b.log").write_text(
        "\n".join(
            [
                make_json_line(12, "shop", "y", code=7),
                make_json_line(12, "idle", code=2),
                "",
            ]
        )
    )
    (tmp_path / "other.txt").write_text(make_json_line(12, "unmatched", "x"))
    return AggregationOptions(f"{tmp_path}/*.log", warehouse.folder)


def test_service_statistics_match_hand_computed_values(spark, tmp_path, warehouse):
    queries_per_second = {
        "queue": [3, 2, 4, 13, 4, 4, 4, 3, 4, 3],
        "store": [2, 3, 3, 31, 1, 3, 2, 4, 4, 3],
    }
    check_errors = {("queue", 3): 3, ("queue", 4): 2, ("queue", 5): 3}
    failures = {("queue", 3): 2, ("queue", 4): 2}
    lines = [
        make_json_line(
            second,
            service,
            "x",
            int(i < check_errors.get((service, second), 0)),
            int(i < failures.get((service, second), 0)),
        )
        for service, query_counts in queries_per_second.items()
        for second, count in enumerate(query_counts)
        for i in range(count)
    ]
    (tmp_path / "a.log").write_text("\n".join(lines))
    aggregate_logs(
        spark,
        AggregationOptions(
            str(tmp_path / "a.log"), warehouse.folder, interval=1, interval_count=10
        ),
    )
    assert_same_rows(
        load_statistics(warehouse.read("service_field_stats")),
        [
            ("queue", 44.0, 8.0, 0.0, 4.0, 4.4, (13 - 2) / 44, 8 / 44, 0.0, 4 / 44),
            ("store", 56.0, 0.0, 0.0, 0.0, 5.6, (31 - 1) / 56, 0.0, 0.0, 0.0),
        ],
    )


def test_on_malformed_fails_job_or_defaults_to_empty_entries(spark, warehouse, options):
    with pytest.raises(ValueError, match="1 malformed"):
        aggregate_logs(spark, replace(options, on_malformed="fail"))
    assert [path.name for path in Path(warehouse.folder).iterdir()] == ["quarantine"]
    aggregate_logs(spark, replace(options, on_malformed="default"))
    assert ("0", "", *["0.0"] * len(COUNTERS)) in collect_rows(
        warehouse.read("interval_service_fields")
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"source": " "},
        {"interval": 0},
        {"interval_count": -1},
        {"line_format": "xml"},
        {"on_malformed": "guess"},
        {"wide_table": TableOptions("quarantine")},
        {"wide_table": TableOptions("..")},
        {"service_table": TableOptions("stats", "consumer:STRING")},
    ],
)
def test_rejects_invalid_aggregation_options(options, wrong):
    with pytest.raises(ValueError):
        replace(options, **wrong)


def test_cli_accepts_format_interval_table_and_schema_options(tmp_path, warehouse):
    source = tmp_path / "a.log"
    source.write_text(
        'time_usec: 61000000 proto_content { service_name: "shop" operations { } operations { } }'
    )
    table_args = [
        "--service-table",
        "stats",
        "--service-schema",
        "service:STRING,querySum:INTEGER,queryPerInterval:Float",
    ]
    run(
        "aggregate",
        source,
        warehouse,
        "--format",
        "text",
        "--interval",
        "60",
        "--interval-count",
        "8",
        *table_args,
    )
    assert warehouse.read("stats").first().asDict() == {
        "service": "shop",
        "querySum": 2,
        "queryPerInterval": 0.25,
    }
    assert warehouse.read("interval_service_fields").first().seconds == "60"


def test_counter_job_aggregates_selected_counter(warehouse, options, capsys):
    run(
        "counter",
        options.source,
        warehouse,
        "--entity-type",
        "consumer",
        "--interval",
        "60",
    )
    run("counter", options.source, warehouse, "--field", "status", "--interval", "60")
    assert_same_rows(warehouse.read("consumer_query"), [(0, "x", 3.0), (0, "y", 2.0)])
    assert_same_rows(
        warehouse.read("service_status"), [(0, "shop", 1.0), (0, "idle", 1.0)]
    )
    for invalid_args in (
        ["--entity-type", "host"],
        ["--entity-type", "consumer", "--field", "check"],
        ["--interval", "0"],
    ):
        with pytest.raises(SystemExit):
            run("counter", options.source, warehouse, *invalid_args)
        assert invalid_args[-1] in capsys.readouterr().err


def test_find_anomalies_flags_only_anomalous_services(tmp_path, warehouse):
    lines = [make_json_line(1, "broken", "x", code=13)] * 400 + [
        make_json_line(1, f"s{n}", "x" * n) for n in range(1, 9)
    ]
    (tmp_path / "a.log").write_text("\n".join(lines))
    run("find-anomalies", tmp_path / "a.log", warehouse)
    assert collect_rows(
        warehouse.read("flagged_services").select("service", "query_count", "label")
    ) == [("broken", 400, 1)]


@pytest.mark.parametrize("start", [int(WEEK_START.timestamp()) + 7, -500])
def test_time_series_accounts_for_every_entry(spark, odd_tables, warehouse, start):
    period_args = [f"--start={start}", "--interval", "1000", "--interval-count", "50"]
    run("time-series", table_path(odd_tables, "request_log"), warehouse, *period_args)
    series_pdf = warehouse.read("service_series").toPandas()
    outside_period_df = warehouse.read("entries_outside_period")
    assert (
        set(series_pdf.groupby("service").seconds.nunique()) == {50}
        and len(series_pdf) == 50 * series_pdf.service.nunique()
    )
    assert (
        series_pdf.entries.sum() + outside_period_df.count()
        == inputs.request_log(spark, odd_tables).count()
    )


def test_time_series_from_decoded_lines_matches_aggregation_totals(
    tmp_path, warehouse, options, capsys
):
    metric_value = {"distributionMetricValue": {"count": "3"}}
    content = {
        "serviceName": "shop",
        "zone": 4,
        "operations": [{"metricValueSets": [{"metricValues": [metric_value]}]}],
    }
    content |= {"method": 2, "attributeContexts": [{}, {"origin": {"ip": "192.0.2.1"}}]}
    (tmp_path / "c.log").write_text(
        f"{json.dumps({'timeUsec': 11 * 10**6, 'protoContent': content})}\n" * 2
    )
    extension = {
        "messages": {"Content": "zone Zone"},
        "enums": {"Zone": {"4": "NORTH"}},
    }
    (tmp_path / "extension.json").write_text(json.dumps(extension))
    period_args = ["--start", "0", "--interval", "5", "--interval-count", "4"]
    run("aggregate", options.source, warehouse)
    run(
        "decode",
        options.source,
        warehouse,
        "--schema-extension",
        f"{tmp_path}/extension.json",
    )
    run("time-series", warehouse.path("request_log"), warehouse, *period_args)
    expected_totals_df = warehouse.read("service_field_stats").selectExpr(
        "service", *(f"double({name}_sum)" for name in COUNTERS)
    )
    count_expr = (
        "operations[0].metric_value_sets[0].metric_values[0].distribution_value.count"
    )
    duplicates_df = warehouse.read("request_log").where("rpc_method = 'REPORT'")

    series_totals_df = (
        warehouse.read("service_series").groupBy("service").sum(*COUNTERS)
    )
    assert sorted(collect_rows(series_totals_df)) == sorted(
        collect_rows(expected_totals_df)
    )
    assert_same_rows(
        duplicates_df.selectExpr("caller_ip", count_expr), [("192.0.2.1", 3)] * 2
    )
    assert duplicates_df.distinct().count() == 1
    assert (
        warehouse.read("decoded_entries").where("content.zone = 'NORTH'").count() == 2
    )
    with pytest.raises(SystemExit):
        run("time-series", warehouse.path("decoded_entries"), warehouse, *period_args)
    assert "not a request log" in capsys.readouterr().err


def test_analysis_reads_catalog_table_and_applies_cli_options(tmp_path, warehouse):
    lines = [make_json_line(1, f"s{n}", "x" * n, code=int(n > 6)) for n in range(1, 9)]
    (tmp_path / "a.log").write_text("\n".join(lines))
    run(
        "aggregate",
        tmp_path / "a.log",
        warehouse,
        "--service-table",
        "table:default.week_stats",
    )
    cli_args = "--min-q 0.5 --min-ratio 0.3 --threshold 1000 --radius 0.01 --min-points 1 --clusters 2"
    run("analyse", "table:default.week_stats", warehouse, *cli_args.split())
    verdicts_pdf = to_pandas_by_service(warehouse.read("service_verdicts"))

    assert (
        list(verdicts_pdf.label) == [0] * 6 + [1] * 2
        and verdicts_pdf.density_outlier.all()
    )
    assert (
        set(verdicts_pdf.kmeans_cluster) == {0, 1}
        and warehouse.read("dbscan_scores").first().clusters == 8
    )


def test_late_entries_are_appended_or_merged(tmp_path, warehouse):
    folder = write_tables(
        tmp_path, request_log=[make_log_entry(1, 5), make_log_entry(2, 6, late=86400)]
    )
    source = table_path(folder, "request_log")
    for day in ("2024-03-05", "2024-03-04"):
        run("append-day", source, warehouse, "--day", day)
        run("merge-day", source, warehouse, "--day", day)
    run("merge-day", source, warehouse, "--day", "2024-03-05")
    assert collect_rows(warehouse.read("service_counter_runs").select("query")) == [
        (1.0,),
        (1.0,),
    ]
    run("snapshot", warehouse.folder, warehouse, "merge-day")
    merged_df = warehouse.read("consumer_counters_snapshot").selectExpr(
        "query", "loads", "string(last_load_date)"
    )
    assert collect_rows(merged_df) == [(2, 2, "2024-03-05")]


def test_analysis_writes_all_tables_and_matches_standalone_reports(
    spark, sample_tables, warehouse
):
    export_df = read_table(spark, sample_tables, "service_export_old")
    export_df.createOrReplaceTempView("old_export")
    run("analyse", "table:old_export", warehouse)
    verdicts_pdf = to_pandas_by_service(warehouse.read("service_verdicts"))

    def run_report(query_fn, condition="true"):
        return to_pandas_by_service(query_fn(spark, sample_tables).where(condition))

    assert verdicts_pdf.density_outlier.equals(
        run_report(detectors.gaussian_density_outliers).is_outlier
    )
    assert verdicts_pdf.dbscan_noise.equals(
        run_report(clusters.dbscan_clusters).point_kind == "noise"
    )
    assert verdicts_pdf.kmeans_cluster.equals(
        run_report(clusters.kmeans_clusters).cluster
    )
    residuals_pdf = run_report(
        detectors.linear_regression_residuals, "training_set = 'all'"
    )
    assert np.allclose(verdicts_pdf.residual, residuals_pdf.residual)
    assert np.allclose(
        verdicts_pdf.mixture_log_likelihood,
        run_report(detectors.mixture_point_scores, "k = 3").log_likelihood,
    )
    assert np.allclose(
        verdicts_pdf.gp_prediction, run_report(detectors.gp_label_regression).prediction
    )
    row_counts = {
        path.name: warehouse.read(path.name).count()
        for path in Path(warehouse.folder).iterdir()
    }
    assert (
        row_counts.pop("service_verdicts") + row_counts.pop("rows_without_point")
        == export_df.count()
    )
    assert row_counts == ANALYSIS_TABLE_SIZES


def test_analysis_handles_services_with_identical_features(spark, tmp_path):
    folder = write_tables(tmp_path, service_export_old=make_export_rows([(3, 0)] * 7))
    verdicts_df = detectors.service_analysis_job(spark, folder).drop(
        "service", "q", "s"
    )
    assert_same_rows(verdicts_df, [(0, False, False, 0.0, 0, None, 0.0)] * 7)


def test_saved_models_round_trip_and_are_versioned(spark, small_tables, tmp_path):
    model_dir = str(tmp_path / "models")
    with pytest.raises(FileNotFoundError):
        ModelBundle.load(spark, model_dir)
    bundle_v1 = train_models(
        read_table(spark, small_tables, "service_export_old"), model_dir
    )
    bundle_v2 = ModelBundle(Gaussian(0.1, 0.2, 0.3, 0.0, 0.4), threshold=0.5)
    assert bundle_v2.save(spark, model_dir) == 2
    assert (
        ModelBundle.load(spark, model_dir, 1),
        ModelBundle.load(spark, model_dir),
    ) == (bundle_v1, bundle_v2)


def test_predictions_use_trained_models(spark, sample_tables, tmp_path, warehouse):
    model_dir = str(tmp_path / "models")
    main(
        [
            "train",
            "--source",
            table_path(sample_tables, "service_export_old"),
            "--output",
            model_dir,
        ]
    )
    run(
        "predict",
        table_path(sample_tables, "service_export_new"),
        warehouse,
        "--models",
        model_dir,
    )
    predictions_pdf = to_pandas_by_service(warehouse.read("predictions"))
    train_pdf = to_pandas_by_service(clusters.kmeans_clusters(spark, sample_tables))
    features = predictions_pdf[["q", "s"]]
    train_features = train_pdf[["q", "s"]]
    variances = train_features.var(ddof=0)
    log_densities = (
        -(
            np.square(features - train_features.mean()) / variances
            + np.log(2 * np.pi * variances)
        )
        / 2
    )
    train_pdf["log_likelihood"] = to_pandas_by_service(
        detectors.mixture_anomalies(spark, sample_tables)
    ).log_likelihood
    matched_pdf = predictions_pdf.merge(
        train_pdf.drop_duplicates(["q", "s"]), on=["q", "s"]
    )

    assert np.allclose(predictions_pdf.log_density, log_densities.sum(axis=1))
    assert np.allclose(
        predictions_pdf.expected_s,
        np.polyval(np.polyfit(train_pdf.q, train_pdf.s, 1), predictions_pdf.q),
    )
    assert len(matched_pdf) > 100 and matched_pdf.cluster_x.equals(
        matched_pdf.cluster_y
    )
    assert np.allclose(matched_pdf.mixture_log_likelihood, matched_pdf.log_likelihood)
    input_count = read_table(spark, sample_tables, "service_export_new").count()
    assert len(predictions_pdf) + warehouse.read("unscored_rows").count() == input_count


def test_report_job_writes_named_report(small_tables, warehouse):
    run("report", small_tables, warehouse, "feature_correlations")
    assert warehouse.read("feature_correlations").count() == 10
