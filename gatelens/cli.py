"""Command-line interface with one subcommand per job."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from gatelens.models.dbscan import Dbscan
from gatelens.models.gaussian import OUTLIER_DENSITY
from gatelens.operators.counters import counter_series
from gatelens.operators.points import AnomalyRule
from gatelens.operators.series import Period
from gatelens.plans import (
    analysis,
    anomalies,
    daily_loads,
    deployment,
    log_copies,
    time_series,
)
from gatelens.plans.aggregation import (
    MALFORMED_POLICIES,
    AggregationOptions,
    TableOptions,
    aggregate_logs,
)
from gatelens.queries.catalog import REPORTS
from gatelens.session import build_session
from gatelens.sources import files
from gatelens.sources.entry_schema import STANDARD_SCHEMA
from gatelens.sources.log_files import LINE_PARSERS, accepted_entries, read_log_files
from gatelens.sources.tables import COUNTER_LOG_SCHEMA, read_request_log
from gatelens.sources.warehouse import CATALOG_PREFIX, Warehouse
from gatelens.streaming import counters as live_counters
from gatelens.streaming import models as live_models
from gatelens.streaming.closed_intervals import ClosedIntervals
from gatelens.streaming.runner import StreamOptions, await_all

Arguments = argparse.Namespace

_RESULT_TABLES = ("long", "wide", "service", "consumer")
_LOG_FILES_HELP = "glob pattern of the log files"
_REQUEST_LOG_HELP = "Parquet location of a request log, such as the table request_log that decode writes"
_STATISTICS_HELP = "service statistics: a Parquet location, or table:NAME for a table in Spark's catalog"
_TABLE_HELP = (
    "a folder below the output, or table:NAME in Spark's catalog (default: %(default)s)"
)
_STREAM_SOURCE_HELP = "folder in which files arrive"
_NUMBER_HELP = {
    "interval": "length of an interval in seconds (default: %(default)s)",
    "interval_count": "number of intervals that the log covers (default: %(default)s)",
    "tolerance": "seconds by which an entry's time may differ from its arrival (default: %(default)s)",
    "min_points": "services within the radius that make a core point (default: %(default)s)",
    "clusters": "number of k-means centres (default: %(default)s)",
    "every": "keep running, with a batch every so many seconds (default: take what is there, then stop)",
    "files_per_batch": "most files to take into one batch (default: all new ones)",
}
_TRIGGER_DEFAULTS = {"every": None, "files_per_batch": None}
_MERGED_TABLES = {
    "merge-day": daily_loads.consumer_table,
    "stream-aggregate": live_counters.long_table,
    "stream-consumers": live_counters.consumer_table,
    "stream-stats": live_counters.service_stats_table,
    "stream-scores": live_models.verdict_table,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, exiting with an error message if the options are invalid."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("gatelens").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        settings=dict(arguments.conf)
    )
    try:
        arguments.run(arguments, Warehouse(spark, arguments.output))
    except (ValueError, FileExistsError, FileNotFoundError, AnalysisException) as error:
        parser.exit(2, f"gatelens: error: {error}\n")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="gatelens", description="Mine the request logs of an API gateway."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, handler: Callable, source_help: str, **int_defaults: int | None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("--source", required=True, help=source_help)
        subparser.add_argument("--output", required=True, help="folder for the results")
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            help="a Spark setting, as name=value",
        )
        for option, default in int_defaults.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                type=int,
                default=default,
                help=_NUMBER_HELP[option],
            )
        subparser.set_defaults(run=handler)
        return subparser

    _add_aggregation_arguments(
        add_command(
            "aggregate", _aggregate, _LOG_FILES_HELP, interval=2, interval_count=5
        )
    )
    _add_aggregation_arguments(
        add_command(
            "find-anomalies",
            _find_anomalies,
            _LOG_FILES_HELP,
            interval=1,
            interval_count=10,
        )
    )
    counter = add_command("counter", _counter, _LOG_FILES_HELP, interval=2)
    counter.add_argument("--format", choices=LINE_PARSERS, default="json")
    counter.add_argument(
        "--entity-type", default="service", help="service (default) or consumer"
    )
    counter.add_argument(
        "--field", default="query", help="query (default), check, quota or status"
    )
    decode = add_command("decode", _decode, _LOG_FILES_HELP)
    decode.add_argument("--code-names", help="Parquet location of the code names")
    decode.add_argument(
        "--schema-extension",
        help="JSON file with further messages, fields and enumeration values",
    )
    add_command("mask", _mask, _REQUEST_LOG_HELP)
    series = add_command(
        "time-series",
        _time_series,
        _REQUEST_LOG_HELP,
        interval=300,
        interval_count=2016,
    )
    series.add_argument(
        "--start",
        type=int,
        required=True,
        help="first second of the period, since 1970",
    )
    for name, handler in (("append-day", _append_day), ("merge-day", _merge_day)):
        daily = add_command(name, handler, _REQUEST_LOG_HELP, interval=300)
        daily.add_argument(
            "--day", type=date.fromisoformat, required=True, help="UTC date of arrival"
        )
    analyse = add_command(
        "analyse", _analyse, _STATISTICS_HELP, min_points=Dbscan.min_points, clusters=4
    )
    analyse.add_argument(
        "--min-q",
        type=float,
        default=AnomalyRule.min_q,
        help="traffic above which the rule applies",
    )
    analyse.add_argument(
        "--min-ratio",
        type=float,
        default=AnomalyRule.min_ratio,
        help="s / q above which it flags",
    )
    analyse.add_argument(
        "--threshold",
        type=float,
        default=OUTLIER_DENSITY,
        help="density below which to flag",
    )
    analyse.add_argument(
        "--radius", type=float, default=Dbscan.radius, help="reach of a point in DBSCAN"
    )
    train = add_command("train", _train, _STATISTICS_HELP)
    train.add_argument(
        "--threshold",
        type=float,
        default=OUTLIER_DENSITY,
        help="density below which to flag",
    )
    add_command("predict", _predict, _STATISTICS_HELP).add_argument(
        "--models", required=True, help="output folder of train"
    )
    stream_aggregate = add_command(
        "stream-aggregate",
        _stream_aggregate,
        _STREAM_SOURCE_HELP,
        interval=2,
        **_TRIGGER_DEFAULTS,
    )
    stream_aggregate.add_argument(
        "--table", default=live_counters.LONG_TABLE, help="name of the counter table"
    )
    stream_intervals = add_command(
        "stream-intervals",
        _stream_intervals,
        _STREAM_SOURCE_HELP,
        interval=300,
        tolerance=600,
        **_TRIGGER_DEFAULTS,
    )
    stream_intervals.add_argument(
        "--finish",
        action="store_true",
        help="the log has ended: close the last intervals too",
    )
    add_command(
        "stream-consumers",
        _stream_consumers,
        _STREAM_SOURCE_HELP,
        interval=300,
        **_TRIGGER_DEFAULTS,
    )
    add_command(
        "stream-stats",
        _stream_stats,
        _STREAM_SOURCE_HELP,
        interval=300,
        interval_count=2016,
        **_TRIGGER_DEFAULTS,
    )
    stream_scores = add_command(
        "stream-scores", _stream_scores, _STREAM_SOURCE_HELP, **_TRIGGER_DEFAULTS
    )
    stream_scores.add_argument("--models", required=True, help="output folder of train")
    add_command(
        "stream-centres", _stream_centres, _STREAM_SOURCE_HELP, **_TRIGGER_DEFAULTS
    )
    snapshot = add_command("snapshot", _snapshot, "output folder of a merging job")
    snapshot.add_argument(
        "job", choices=_MERGED_TABLES, help="the job whose table is wanted"
    )
    snapshot.add_argument(
        "--table", help="the table's name, if the job was given another"
    )
    report = add_command("report", _report, "folder that holds the standard tables")
    report.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise argparse.ArgumentTypeError("expected name=value")
    return name, value


def _add_aggregation_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--format", choices=LINE_PARSERS, default="json")
    parser.add_argument("--on-malformed", choices=MALFORMED_POLICIES, default="skip")
    for table in _RESULT_TABLES:
        default = getattr(AggregationOptions, f"{table}_table").name
        parser.add_argument(
            f"--{table}-table", default=default, metavar="NAME", help=_TABLE_HELP
        )
        parser.add_argument(
            f"--{table}-schema",
            metavar="name:TYPE,...",
            help="default: every column as STRING",
        )


def _build_aggregation_options(arguments: Arguments) -> AggregationOptions:
    arg_values = vars(arguments)
    return AggregationOptions(
        arguments.source,
        arguments.output,
        arguments.interval,
        arguments.interval_count,
        arguments.format,
        arguments.on_malformed,
        **{
            f"{name}_table": TableOptions(
                arg_values[f"{name}_table"], arg_values[f"{name}_schema"]
            )
            for name in _RESULT_TABLES
        },
    )


def _read_statistics(arguments: Arguments, spark: SparkSession) -> DataFrame:
    name = arguments.source.removeprefix(CATALOG_PREFIX)
    return spark.read.parquet(name) if name == arguments.source else spark.table(name)


def _build_stream_options(arguments: Arguments, warehouse: Warehouse) -> StreamOptions:
    return StreamOptions(
        arguments.source, warehouse, arguments.every, arguments.files_per_batch
    )


def _aggregate(arguments: Arguments, warehouse: Warehouse) -> None:
    """Turn log files into interval counters, service statistics and consumer statistics."""
    aggregate_logs(warehouse.spark, _build_aggregation_options(arguments))


def _find_anomalies(arguments: Arguments, warehouse: Warehouse) -> None:
    """Aggregate log files and store the services that look anomalous."""
    anomalies.find_anomalies(warehouse.spark, _build_aggregation_options(arguments))


def _counter(arguments: Arguments, warehouse: Warehouse) -> None:
    """Store a single counter series from log files."""
    parsed_df = LINE_PARSERS[arguments.format](
        read_log_files(warehouse.spark, arguments.source)
    )
    series_df = counter_series(
        accepted_entries(parsed_df),
        arguments.entity_type,
        arguments.field,
        arguments.interval,
    )
    warehouse.replace(f"{arguments.entity_type}_{arguments.field}", series_df)


def _decode(arguments: Arguments, warehouse: Warehouse) -> None:
    """Store JSON log files as a nested table that loses no field, and as a request log for the other jobs."""
    schema = STANDARD_SCHEMA
    if arguments.code_names:
        schema = schema.with_code_names(
            warehouse.spark.read.parquet(arguments.code_names)
        )
    if arguments.schema_extension:
        schema = schema.extended(
            **json.loads(files.read_text(warehouse.spark, arguments.schema_extension))
        )
    log_copies.decode_log_files(arguments.source, warehouse, schema)


def _mask(arguments: Arguments, warehouse: Warehouse) -> None:
    """Store a copy of the log with tokens in place of personal values. It needs a secret."""
    if not warehouse.spark.conf.get(log_copies.MASKING_SECRET_SETTING, ""):
        raise ValueError(
            f"set {log_copies.MASKING_SECRET_SETTING}, or anyone could test guesses against the tokens"
        )
    log_copies.store_masked_log(
        read_request_log(warehouse.spark, arguments.source), warehouse
    )


def _time_series(arguments: Arguments, warehouse: Warehouse) -> None:
    """Store a gap-free series of counters per service."""
    period = Period(arguments.start, arguments.interval, arguments.interval_count)
    time_series.store_time_series(
        read_request_log(warehouse.spark, arguments.source), period, warehouse
    )


def _append_day(arguments: Arguments, warehouse: Warehouse) -> None:
    """Append the service counters of one day of arrivals."""
    log_df = read_request_log(warehouse.spark, arguments.source, COUNTER_LOG_SCHEMA)
    daily_loads.append_service_run(log_df, arguments.day, warehouse, arguments.interval)


def _merge_day(arguments: Arguments, warehouse: Warehouse) -> None:
    """Merge one day of arrivals into the consumer counters, at most once."""
    log_df = read_request_log(warehouse.spark, arguments.source, COUNTER_LOG_SCHEMA)
    daily_loads.merge_consumer_counters(
        log_df, arguments.day, warehouse, arguments.interval
    )


def _analyse(arguments: Arguments, warehouse: Warehouse) -> None:
    """Explore service statistics, fit every model and store a verdict per service."""
    rule = AnomalyRule(arguments.min_q, arguments.min_ratio)
    dbscan = Dbscan(arguments.radius, arguments.min_points)
    options = analysis.AnalysisOptions(
        rule, arguments.threshold, dbscan, arguments.clusters
    )
    analysis.analyse_services(
        _read_statistics(arguments, warehouse.spark), warehouse, options
    )


def _train(arguments: Arguments, warehouse: Warehouse) -> None:
    """Train anomaly models on service statistics and publish them."""
    deployment.train_models(
        _read_statistics(arguments, warehouse.spark),
        warehouse.folder,
        arguments.threshold,
    )


def _predict(arguments: Arguments, warehouse: Warehouse) -> None:
    """Score service statistics with the latest published models."""
    deployment.predict_services(
        _read_statistics(arguments, warehouse.spark), arguments.models, warehouse
    )


def _stream_aggregate(arguments: Arguments, warehouse: Warehouse) -> None:
    """Keep the long counter table current from arriving JSON log files."""
    await_all(
        live_counters.start_log_aggregation(
            _build_stream_options(arguments, warehouse),
            arguments.interval,
            arguments.table,
        )
    )


def _stream_intervals(arguments: Arguments, warehouse: Warehouse) -> None:
    """Append service counters from arriving entries as their intervals close."""
    job = ClosedIntervals(arguments.interval, arguments.tolerance)
    options = _build_stream_options(arguments, warehouse)
    await_all(job.start(options))
    if arguments.finish:
        job.finish(options)


def _stream_consumers(arguments: Arguments, warehouse: Warehouse) -> None:
    """Count consumer queries from arriving entries, each entry once."""
    await_all(
        live_counters.start_consumer_counts(
            _build_stream_options(arguments, warehouse), arguments.interval
        )
    )


def _stream_stats(arguments: Arguments, warehouse: Warehouse) -> None:
    """Keep the service statistics current from arriving entries."""
    options = _build_stream_options(arguments, warehouse)
    await_all(
        live_counters.start_service_stats(
            options, arguments.interval, arguments.interval_count
        )
    )


def _stream_scores(arguments: Arguments, warehouse: Warehouse) -> None:
    """Keep a verdict per service from arriving entries, under a published model."""
    await_all(
        live_models.start_scoring(
            _build_stream_options(arguments, warehouse), arguments.models
        )
    )


def _stream_centres(arguments: Arguments, warehouse: Warehouse) -> None:
    """Update behaviour centres from arriving service statistics."""
    await_all(live_models.start_centres(_build_stream_options(arguments, warehouse)))


def _snapshot(arguments: Arguments, warehouse: Warehouse) -> None:
    """Store the current rows of a merging job's table as a plain table."""
    table = _MERGED_TABLES[arguments.job](Warehouse(warehouse.spark, arguments.source))
    table = replace(table, name=arguments.table or table.name)
    warehouse.replace(f"{table.name}_snapshot", table.read())


def _report(arguments: Arguments, warehouse: Warehouse) -> None:
    """Store one of the ready-made reports under its name."""
    warehouse.replace(
        arguments.name, REPORTS[arguments.name](warehouse.spark, arguments.source)
    )
