"""Tests for the JSON and text line parsers and the full decoder. All lines, including corrupted ones, are synthetic."""

import json
import re
from datetime import UTC, datetime
from decimal import Decimal
from random import Random

import pytest

from gatelens.queries import ingestion
from gatelens.runtime import create_small_df
from gatelens.sources.entries import ENTRY_COLUMNS
from gatelens.sources.entry_schema import STANDARD_SCHEMA, EntrySchema
from gatelens.sources.full_entries import decode_json_lines
from gatelens.sources.json_entries import parse_json_lines
from gatelens.sources.text_entries import parse_text_lines
from tests.support import assert_same_rows, collect_rows, run_sql


def expected_entry(time=0, service="", checks=0, quotas=0, code=0, consumers=()):
    return time, service, len(consumers), checks, quotas, code, list(consumers)


JSON_CASES = {
    "{}": expected_entry(),
    ' \t{ "timeUsec" : "-5" , "protoContent" : null }\t': expected_entry(time=-5),
    '{"time_usec":9223372036854775807}': expected_entry(time=2**63 - 1),
    '{"timeUsec":"007"}': expected_entry(time=7),
    '{"proto_content":{"serviceName":"caf\\u00e9 \\ud83d\\ude00\\n"}}': expected_entry(
        service="café \U0001f600\n"
    ),
    '{"protoContent":{"operations":[{},{"consumer_project_id":"a,b"},{"consumerProjectId":null}]}}': expected_entry(
        consumers=["", "a,b", ""]
    ),
    '{"protoContent":{"check_errors":[{"code":[]},{}],"quotaErrors":[{}],"status":{"code":"-7"}}}': expected_entry(
        checks=2, quotas=1, code=-7
    ),
    '{"other":{"timeUsec":"x","n":1e999},"TimeUsec":5,"items":1,"corrupt":"x","_seal":[2]}': expected_entry(),
    '{"protoContent":{"note":"\\"serviceName\\":\\"x\\"}]","deep":{"serviceName":4}}}': expected_entry(),
    "": "blank",
    " \t ": "blank",
    "\f": "syntax",
    "null": "syntax",
    "7": "syntax",
    '""': "syntax",
    "[]": "syntax",
    "[{}]": "syntax",
    "{}{}": "syntax",
    "{},{}": "syntax",
    "{} x": "syntax",
    '{}],"x":[{}': "syntax",
    '{},{"_seal":"0"}]}': "syntax",
    '{"timeUsec":1': "syntax",
    '{"timeUsec":1,}': "syntax",
    '{"timeUsec":01}': "syntax",
    "{'timeUsec':1}": "syntax",
    '{"x":NaN}': "syntax",
    '{"x":"\\q"}': "syntax",
    '{"x":"a\tb"}': "syntax",
    '{"x":1 /* note */}': "syntax",
    '{"protoContent":5,"x":': "syntax",
    '{"timeUsec":1.0}': "type",
    '{"timeUsec":1e3}': "type",
    '{"timeUsec":"+1"}': "type",
    '{"timeUsec":" 1"}': "type",
    '{"timeUsec":"1\\n"}': "type",
    '{"timeUsec":""}': "type",
    '{"timeUsec":"٣"}': "type",
    '{"timeUsec":9223372036854775808}': "type",
    '{"protoContent":""}': "type",
    '{"protoContent":[]}': "type",
    '{"protoContent":{"serviceName":5}}': "type",
    '{"protoContent":{"serviceName":true}}': "type",
    '{"protoContent":{"operations":{}}}': "type",
    '{"protoContent":{"operations":[null]}}': "type",
    '{"protoContent":{"operations":[{"consumerProjectId":1}]}}': "type",
    '{"protoContent":{"quotaErrors":[[]]}}': "type",
    '{"protoContent":{"status":{"code":2147483648}}}': "type",
    '{"protoContent":{"status":{"code":"DENIED"}}}': "type",
}

TEXT_CASES = {
    "": expected_entry(),
    " \t": expected_entry(),
    "time_usec: -9223372036854775808": expected_entry(time=-(2**63)),
    'proto_content: { service_name: "caf\\303\\251 é \\"{\\\\n\\t" }': expected_entry(
        service='café é "{\\n\t'
    ),
    'proto_content { operations { } operations: { consumer_project_id: "p" } }': expected_entry(
        consumers=["", "p"]
    ),
    "proto_content{check_errors{} quota_errors{code:X} status{code:-7}}": expected_entry(
        checks=1, quotas=1, code=-7
    ),
    'other { time_usec: "x" } rate: -1.5e3 proto_content { deep { service_name: 4 } }': expected_entry(),
    'note: "proto_content { service_name: \\"x\\" }"': expected_entry(),
    "-- rotated --": "syntax",
    '{"timeUsec":"1"}': "syntax",
    "time_usec": "syntax",
    "time_usec:": "syntax",
    "time_usec 5": "syntax",
    "time_usec: 5 6": "syntax",
    "proto_content {": "syntax",
    "proto_content { } }": "syntax",
    'note: "open': "syntax",
    'note: "\\x41"': "syntax",
    'note: "\\777"': "syntax",
    'note: "a"b: 1': "syntax",
    "time_usec: soon": "type",
    'time_usec: "5"': "type",
    "time_usec: 1.5": "type",
    "time_usec: 9223372036854775808": "type",
    "time_usec { }": "type",
    "proto_content: 3": "type",
    "proto_content { operations: 3 }": "type",
    "proto_content { service_name: bare }": "type",
    "proto_content { status { code: 2147483648 } }": "type",
}


def make_lines_df(spark, lines):
    return create_small_df(spark, [(line,) for line in lines], "line_text string")


@pytest.mark.parametrize(
    ("parse", "cases"), [(parse_json_lines, JSON_CASES), (parse_text_lines, TEXT_CASES)]
)
def test_parsers_return_entry_or_rejection_reason(spark, parse, cases):
    rows = collect_rows(
        parse(make_lines_df(spark, cases)).select("line_text", "reason", *ENTRY_COLUMNS)
    )
    assert {text: reason or tuple(values) for text, reason, *values in rows} == cases


def reference_json_entry(line):
    """Parse a line with Python's json module and return the entry or its rejection reason."""

    def get_field(parent, field_type, name, camel_name=None):
        value = parent.get(name, parent.get(camel_name))
        if (
            field_type is int
            and isinstance(value, str)
            and re.fullmatch("-?[0-9]+", value)
        ):
            return int(value)
        if value is not None and (
            type(value) is not field_type
            or field_type is list
            and any(type(x) is not dict for x in value)
        ):
            raise TypeError(name)
        return value or field_type()

    try:
        record = json.loads(line, parse_constant=int)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return "syntax" if line.strip(" \t") else "blank"
    try:
        time = get_field(record, int, "time_usec", "timeUsec")
        content = get_field(record, dict, "proto_content", "protoContent")
        service = get_field(content, str, "service_name", "serviceName")
        error_counts = [
            len(get_field(content, list, f"{kind}_errors", f"{kind}Errors"))
            for kind in ("check", "quota")
        ]
        code = get_field(get_field(content, dict, "status"), int, "code")
        operations = get_field(content, list, "operations")
        consumers = [
            get_field(operation, str, "consumer_project_id", "consumerProjectId")
            for operation in operations
        ]
    except TypeError:
        return "type"
    in_range = -(2**63) <= time < 2**63 and -(2**31) <= code < 2**31
    return (
        expected_entry(time, service, *error_counts, code, consumers)
        if in_range
        else "type"
    )


def test_json_parser_matches_reference_on_fuzzed_lines(spark, sample_tables):
    rng = Random(0)
    replacements = [
        "",
        *'{}[],:"\\-0 ',
        *'null true 1.5 -7 "8" "" [] {} [{}] [[]] NaN'.split(),
        "9" * 19,
    ]

    def corrupt_line(line):
        tokens = re.findall(r'"(?:[^"\\]|\\.)*"|\w+|.', line) or [""]
        start = rng.randrange(len(tokens))
        tokens[start : start + rng.choice([0, 1, 1, 1, 2, 5])] = [
            rng.choice(replacements)
        ]
        return "".join(tokens)

    sample_lines = run_sql(
        sample_tables, "SELECT line_text FROM json_lines ORDER BY line_id"
    )["line_text"].to_pylist()
    lines = {corrupt_line(line) for line in sample_lines * 8}
    rows = collect_rows(
        parse_json_lines(make_lines_df(spark, lines)).select(
            "line_text", "reason", *ENTRY_COLUMNS
        )
    )
    assert [
        text
        for text, reason, *values in rows
        if (reason or tuple(values)) != reference_json_entry(text)
    ] == []
    assert len(rows) == len(lines) and {row[1] for row in rows} >= {
        None,
        "syntax",
        "type",
    }


def test_very_long_lines_are_not_truncated(spark):
    consumers = [f"p{i}" for i in range(20_000)]
    service = '"\\' * 100_000
    operations = [{"consumerProjectId": name} for name in consumers]
    json_line = json.dumps(
        {"protoContent": {"operations": operations, "serviceName": service}}
    )
    blocks = " ".join(
        f'operations {{ consumer_project_id: "{name}" }}' for name in consumers
    )
    text_line = f"proto_content {{ {blocks} service_name: {json.dumps(service)} }}"
    for parse, line in ((parse_json_lines, json_line), (parse_text_lines, text_line)):
        parsed_df = parse(make_lines_df(spark, [line])).select(*ENTRY_COLUMNS)
        assert collect_rows(parsed_df) == [
            expected_entry(service=service, consumers=consumers)
        ]


def test_text_parser_operation_counts_match_regex_outside_string_literals(
    spark, sample_tables
):
    parsed_pdf = (
        ingestion.parse_text_format_entries(spark, sample_tables)
        .toPandas()
        .set_index("line_id")
    )
    expected_pdf = (
        run_sql(
            sample_tables,
            r"""SELECT line_id, len(regexp_extract_all(regexp_replace(line_text, '"([^"\\]|\\.)*"', '', 'g'),
                                                   'operations:? *\{')) AS operation_count FROM text_lines""",
        )
        .to_pandas()
        .set_index("line_id")
    )
    valid_pdf = parsed_pdf[parsed_pdf.well_formed]
    assert (
        len(parsed_pdf) == len(expected_pdf)
        and 0.97 < len(valid_pdf) / len(parsed_pdf) < 1
    )
    assert (
        valid_pdf.operation_count == expected_pdf.operation_count[valid_pdf.index]
    ).all()
    assert (
        parsed_pdf[~parsed_pdf.well_formed]
        .drop(columns="well_formed")
        .isna()
        .all(axis=None)
    )


def test_full_decoder_handles_defaults_enums_and_oneofs(spark):
    def make_metric_content(*values):
        return {
            "operations": [
                {"metricValueSets": [{"metric_values": values, "metricKind": 2}]}
            ]
        }

    values_path = "proto_content.operations.metric_value_sets.metric_values"
    invalid_cases = {
        values_path: make_metric_content({"boolValue": False, "int64Value": 0}),
        f"{values_path}.double_value": make_metric_content({"doubleValue": "much"}),
        f"{values_path}.distribution_metric_value": make_metric_content(
            {"distributionMetricValue": {"linearBuckets": {}, "explicitBuckets": {}}}
        ),
        "proto_content": [],
        "proto_content.debug_mask": {"debugMask": -1},
        "proto_content.method": {"method": 1.5},
        "proto_content.status": {"status": "failed"},
        "proto_content.operations": {"operations": {}},
        "proto_content.error_injected": {"errorInjected": 1},
        "proto_content.check_info.unused_arguments": {
            "checkInfo": {"unusedArguments": ["a", None]}
        },
        "proto_content.project_settings.visibility.read_time": {
            "projectSettings": {"visibility": {"readTime": "2024"}}
        },
    }
    valid_content = make_metric_content(
        {"int64Value": "0"},
        {"doubleValue": "-Infinity", "boolValue": None},
        {"moneyValue": {}},
    ) | {
        "method": 2,
        "backend_type": "BILLING",
        "checkErrors": [{"code": 5}, {"code": 999}, {}],
        "projectSettings": {
            "projectProperties": {
                "projectNumber": 2**64 - 1,
                "readTime": "2024-03-04T01:00:00+01:00",
            }
        },
        "unknown": {"method": []},
    }
    lines = [
        json.dumps({"protoContent": content})
        for content in (valid_content, *invalid_cases.values())
    ]
    codes_df = create_small_df(
        spark,
        [("check", 5, "IT'S\\GONE")],
        "code_family string, code_number int, code_name string",
    )
    schema = STANDARD_SCHEMA.with_code_names(codes_df)
    decoded_df = decode_json_lines(make_lines_df(spark, [*lines, "{"]), schema)
    valid_row, *invalid_rows, truncated_row = (
        row.asDict(recursive=True) for row in decoded_df.collect()
    )

    assert [(row["reason"], row["field"]) for row in invalid_rows] == [
        ("type", path) for path in invalid_cases
    ]
    assert (valid_row["reason"], valid_row["time_usec"], truncated_row["reason"]) == (
        None,
        0,
        "syntax",
    )
    content = valid_row["content"]
    enum_values = [
        content[name] for name in ("method", "backend_type", "request_source")
    ]
    assert enum_values == ["REPORT", "BILLING", "UNSPECIFIED"]
    assert (content["service_name"], content["quota_errors"], content["status"]) == (
        "",
        [],
        None,
    )
    assert [error["code"] for error in content["check_errors"]] == [
        "IT'S\\GONE",
        "999",
        "UNSPECIFIED",
    ]
    project = content["project_settings"]["project_properties"]
    assert project["project_number"] == Decimal(2**64 - 1)
    assert project["read_time"].astimezone(UTC) == datetime(2024, 3, 4, tzinfo=UTC)
    value_set = content["operations"][0]["metric_value_sets"][0]
    assert value_set["metric_kind"] == "DELTA"
    assert [
        {name: x for name, x in value.items() if x not in (None, [])}
        for value in value_set["metric_values"]
    ] == [
        {"int64_value": 0},
        {"double_value": float("-inf")},
        {"money_value": {"currency_code": "", "units": 0, "nanos": 0}},
    ]


def test_full_decoder_preserves_unknown_fields_and_resolves_enum_numbers(spark):
    unknown_value = {'a"\t\n': [1.5, "\t\n", None], "n": 2**70}
    content = {
        "backendType": 16,
        "quotaErrors": [{"code": 8}],
        "operations": [{}, {"own": unknown_value}],
        "flag": None,
    }
    lines = [json.dumps({"host": "h", "protoContent": content}), "{}"]
    decoded_df = decode_json_lines(make_lines_df(spark, lines))
    columns = "content.backend_type", "content.quota_errors.code", "unlisted"
    (backend, codes, unknown_fields), default_row = collect_rows(
        decoded_df.select(*columns)
    )

    assert (backend, codes, default_row) == (
        "CLOUD_TRACE_CONSUMER",
        ["RESOURCE_EXHAUSTED"],
        ("UNKNOWN_TYPE", [], None),
    )
    assert json.loads(unknown_fields) == {
        "host": "h",
        "proto_content.operations[1].own": unknown_value,
        "proto_content.flag": None,
    }


@pytest.mark.parametrize(
    "fields", ["zone Unknown", "service_name string", "no-type", "parent Content"]
)
def test_invalid_schema_extensions_are_rejected(fields):
    with pytest.raises(ValueError):
        STANDARD_SCHEMA.extended({"Content": fields})


def test_full_decoder_supports_custom_schema(spark):
    schema = EntrySchema(
        {"Content": "home_region Region, hops [int32]"},
        {"Region": {0: "NONE", 4: "NORTH"}},
    )
    decoded_df = decode_json_lines(
        make_lines_df(spark, ['{"protoContent":{"homeRegion":4,"hops":["1",2]}}']),
        schema,
    )
    assert collect_rows(decoded_df.select("content.*")) == [("NORTH", [1, 2])]


def test_full_decoder_matches_fast_parser(spark, sample_tables):
    decoded_df = ingestion.decode_full_entries(spark, sample_tables).selectExpr(
        "line_id",
        "time_usec",
        "service_name",
        *(f"size({name})" for name in ("operations", "check_errors", "quota_errors")),
        "coalesce(status.code, 0)",
        "array_join(operations.consumer_project_id, ',')",
    )
    assert_same_rows(
        decoded_df, collect_rows(ingestion.parse_json_entries(spark, sample_tables))
    )
