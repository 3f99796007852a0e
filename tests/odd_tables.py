"""Small versions of the standard tables with edge-case rows. All names, addresses and log lines are synthetic."""

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatelens.operators.statistics import SERVICE_STATS_COLUMNS
from gatelens.sources.exports import STATISTIC_COLUMNS
from gatelens.sources.tables import SCHEMAS

WEEK_START = datetime(2024, 3, 4, tzinfo=UTC)
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "a-b-c",
    'q"x,y',
    "café",
    "café",
    "\U0001f600",
    "～",
    "n" * 250,
]
EXPORT_COLUMNS = {
    "service_export_old": ("service", *STATISTIC_COLUMNS),
    "service_export_new": SERVICE_STATS_COLUMNS,
}

_METRICS = [
    None,
    "",
    "calls",
    "Calls",
    "latency",
    "cost",
    "loose",
    "disks",
    "machines",
    "reads",
    "unlisted",
]
_QUOTA_METHODS = ["ALLOCATE_QUOTA", "RELEASE_QUOTA"] * 2 + [
    "START_RECONCILIATION",
    "END_RECONCILIATION",
    "X",
]


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write all standard tables to a folder as Parquet. Tables with no rows supplied are written empty."""
    export_schemas = {
        name: ", ".join(f"{column} string" for column in columns)
        for name, columns in EXPORT_COLUMNS.items()
    }
    for name, ddl in {**SCHEMAS, **export_schemas}.items():
        write_parquet(folder / f"{name}.parquet", rows_by_table.get(name, []), ddl)
    return str(folder)


def write_parquet(path: Path, rows: list[dict], ddl: str) -> None:
    """Write rows to a Parquet file with the given DDL schema, filling missing fields with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(ddl))), path
    )


def make_log_entry(
    entry_id: int,
    offset_seconds: float,
    service="a",
    consumers=("p",),
    code=0,
    late=0.0,
) -> dict:
    """Build a minimal log entry timestamped ``offset_seconds`` after ``WEEK_START`` and received ``late`` seconds later."""
    return {
        "entry_id": entry_id,
        "received_at": WEEK_START + timedelta(seconds=offset_seconds + late),
        "time_usec": int(WEEK_START.timestamp()) * 10**6
        + round(offset_seconds * 10**6),
        "service_name": service,
        "status": {"code": code},
        "operations": [{"consumer_project_id": consumer} for consumer in consumers],
    }


def make_export_rows(totals) -> list[dict]:
    """Build rows compatible with both export schemas from (query count, failure count) pairs."""
    return [
        {
            "service": f"s{i:06}",
            "query_sum": str(queries),
            "status_sum": str(failures),
            "status_error_sum": str(failures),
        }
        for i, (queries, failures) in enumerate(totals)
    ]


def make_edge_case_rows() -> dict[str, list[dict]]:
    """Build rows for every table, with nulls, extreme values, duplicates and a hot key on a third of the rows."""
    rng = Random(7)
    entries = [
        _random_entry(rng, entry_id) for entry_id in range(900)
    ] + _make_outage_entries()
    definitions = [
        ("calls", "INT64", None),
        ("latency", "DISTRIBUTION", None),
        ("cost", "MONEY", None),
        ("loose", None, None),
        ("disks", "INT64", "ALLOCATION"),
        ("machines", "INT64", "ALLOCATION"),
        ("reads", "INT64", "RATE"),
    ]
    codes = [
        ("status", 0, "OK"),
        ("status", 7, "DENIED"),
        ("check", 0, "NONE"),
        ("check", 7, "NO"),
        ("quota", 8, "NO"),
    ]
    return {
        "request_log": entries + rng.choices(entries, k=60) + [entries[3]] * 40,
        "json_lines": [
            {"line_id": i, "file_name": f"f{i % 3}", "line_text": _random_log_line(rng)}
            for i in range(300)
        ],
        "quota_calls": [
            _random_quota_call(rng, call_id)
            for call_id in rng.sample(range(5000), 1500)
        ],
        "metric_definitions": [
            dict(zip(("metric_name", "value_type", "quota_type"), row))
            for row in definitions
        ],
        "code_names": [
            dict(zip(("code_family", "code_number", "code_name"), row)) for row in codes
        ],
        **{
            name: _random_export_rows(rng, columns)
            for name, columns in EXPORT_COLUMNS.items()
        },
    }


def _random_name(rng: Random) -> str | None:
    return "hot" if rng.random() < 1 / 3 else rng.choice(EDGE_CASE_NAMES)


def _random_list(rng: Random, make_item, max_length: int = 3) -> list | None:
    return (
        None
        if rng.random() < 0.1
        else [make_item() for _ in range(rng.randint(0, max_length))]
    )


def _random_entry(rng: Random, entry_id: int) -> dict:
    choice = rng.choice
    entry = make_log_entry(
        entry_id,
        rng.uniform(-600, 2.2 * 86400),
        late=choice([0, 1, 600, -600, 600.000001, 4000]),
    )
    if rng.random() < 0.08:
        entry["time_usec"] = choice(
            [None, 0, -1, -299_999_999, -300_000_000, 2**63 - 1, -(2**63), 4 * 10**15]
        )
    codes = [None, "", "0", "7", "07", " 7", "8", "NO", "no"]
    return entry | {
        "service_name": _random_name(rng),
        "rpc_method": choice([None, "", "CHECK", "UNKNOWN_METHOD"]),
        "service_config_id": choice([None, "", "v1", "v2", "V2"]),
        "caller_ip": choice([None, "", "192.0.2.1", "x"]),
        "status": choice(
            [None, {}, {"code": 0}, {"code": 7, "message": "m"}, {"code": -(2**31)}]
        ),
        "check_errors": _random_list(
            rng, lambda: {"code": choice(codes), "detail": choice([None, "d"])}, 2
        ),
        "quota_errors": _random_list(
            rng,
            lambda: {"code": choice(codes), "subject": choice([None, "", "x", "X"])},
            2,
        ),
        "operations": (
            None
            if entry_id % 50 == 0
            else _random_list(rng, lambda: _random_operation(rng))
        ),
    }


def _make_outage_entries() -> list[dict]:
    """Build entries for services with identical, transitively overlapping or not quite similar enough outages.

    Also includes one service with no queries.
    """
    outage_intervals = {
        **{f"twin{i}": [10, 11, 12] for i in range(5)},
        **{f"chain{i}": range(40 + 2 * i, 44 + 2 * i) for i in range(6)},
        "near": [11, 12, 20, 21, 22],
        "far": [11, 12, 30, 31, 32, 33],
        "once": [11],
    }
    entries = [
        make_log_entry(
            0, 300 * interval + offset, service, code=[14, 13, 13, 14, 0][offset]
        )
        for service, intervals in outage_intervals.items()
        for interval in intervals
        for offset in range(5)
    ]
    entries += [
        make_log_entry(0, 5, "idle", consumers=(), code=2),
        make_log_entry(0, 6.5 * 86400, "twin0", late=-4.5 * 86400),
    ]
    return [entry | {"entry_id": 10_000 + i} for i, entry in enumerate(entries)]


def _random_timestamp(rng: Random) -> dict | None:
    if rng.random() < 0.7:
        return {
            "seconds": 1_709_510_400 + rng.randint(0, 3),
            "nanos": rng.randrange(10**9),
        }
    seconds = rng.choice(
        [None, -62135596800, -62135596801, 253402300799, 253402300800, 2**63 - 1]
    )
    return rng.choice(
        [
            None,
            {"seconds": seconds, "nanos": rng.choice([None, -1, 999_999_999, 10**9])},
        ]
    )


def _random_operation(rng: Random) -> dict:
    choice = rng.choice
    return {
        "operation_id": choice([None, "", "hot", f"id{rng.randrange(400)}"]),
        "operation_name": choice([None, "", "Get", "get"]),
        "consumer_project_id": _random_name(rng),
        "start_time": _random_timestamp(rng),
        "end_time": _random_timestamp(rng),
        "labels": _random_list(
            rng,
            lambda: {
                "key": choice([None, "k"]),
                "value": choice([None, "", "x", "x "]),
            },
            2,
        ),
        "log_entries": _random_list(
            rng,
            lambda: {
                "log_time": _random_timestamp(rng),
                "severity": choice([None, "", "INFO"]),
            },
            2,
        ),
        "metric_value_sets": _random_list(
            rng,
            lambda: {
                "metric_name": choice(_METRICS),
                "metric_values": _random_list(rng, lambda: _random_metric_value(rng)),
            },
            2,
        ),
    }


def _random_metric_value(rng: Random) -> dict:
    choice = rng.choice
    money = {
        "currency_code": choice(
            ["EUR", "EUR", "USD", None, "", "eur", "EURO", "EUR\n"]
        ),
        "units": choice([None, 0, 3, -3, 2**63 - 1, -(2**63)]),
        "nanos": choice([None, 0, 1, -999_999_999, 10**9, -(2**31)]),
    }
    value_fields = [
        ("bool_value", False),
        ("int64_value", -(2**63)),
        ("double_value", choice([0.5, math.nan, -math.inf])),
        ("money_value", money),
        *[("distribution_value", _random_distribution(rng))] * 3,
    ]
    return dict(rng.sample(value_fields, choice([0, 1, 1, 1, 1, 2])))


def _random_distribution(rng: Random) -> dict:
    choice = rng.choice
    counts = [rng.randint(0, 9) for _ in range(rng.randint(1, 4))]
    bucket_layouts = [
        {
            "linear_buckets": {
                "num_finite_buckets": choice([None, 2, 3]),
                "width": 2.5,
                "offset": choice([None, -5.0]),
            }
        },
        {
            "exponential_buckets": {
                "num_finite_buckets": 3,
                "growth_factor": choice([1.5, 2.0]),
                "scale": 0.5,
            }
        },
        {"explicit_buckets": {"bounds": [-1.0, 0.0, rng.uniform(1, 9)]}},
    ]
    valid = {
        "count": sum(counts),
        "mean": rng.gauss(5, 2),
        "maximum": 9.0,
        "bucket_counts": counts,
    } | choice(bucket_layouts)
    corruptions = [
        *bucket_layouts,
        {"mean": math.nan},
        {"minimum": -math.inf},
        {"explicit_buckets": {"bounds": [1.0, math.nan, 2.0]}},
        {"explicit_buckets": {"bounds": [1.0, 1.0, 2.0]}},
        {"explicit_buckets": {}},
        {"linear_buckets": {"num_finite_buckets": -1, "width": 1.0}},
        {"linear_buckets": {"num_finite_buckets": 2**31 - 1}},
        {
            "exponential_buckets": {
                "num_finite_buckets": 9,
                "growth_factor": 1.0,
                "scale": 1.0,
            }
        },
        {"sum_of_squared_deviation": choice([-1.0, 4.0])},
        {"count": choice([None, -1, 1000])},
        {"bucket_counts": choice([None, [], [-1], [2**63 - 1, 2**63 - 1], [0] * 9])},
    ]
    return choice(
        [
            valid,
            valid,
            valid | choice(corruptions),
            valid | choice(corruptions),
            {},
            {"count": 2, "mean": 1.0},
        ]
    )


def _random_quota_call(rng: Random, call_id: int) -> dict:
    choice = rng.choice
    call_time = WEEK_START + timedelta(seconds=rng.randrange(150))

    def make_quota_metric() -> dict:
        as_of = choice(
            [
                None,
                *(
                    call_time + timedelta(seconds=offset)
                    for offset in (-3, 0, 1, 2, 500)
                ),
            ]
        )
        return {
            "metric_name": choice(["disks"] * 9 + _METRICS),
            "amount": choice([None, -2, 5, 2**40]),
            "as_of": as_of,
        }

    is_hot_key = rng.random() < 0.5
    return {
        "call_id": call_id,
        "call_time": call_time,
        "rpc_method": choice(_QUOTA_METHODS),
        "service_name": "hot" if is_hot_key else choice([None, "", "a"]),
        "consumer_id": (
            "project:p"
            if is_hot_key
            else choice([None, "project:", "api_key:\n", " project:p"])
        ),
        "operation_id": choice([None, "", f"id{rng.randrange(200)}"]),
        "method_name": choice([None, "", "", "Get"]),
        "quota_mode": choice(
            [None, "normal", "CHECK_ONLY", "QUERY_ONLY", "ADJUST_ONLY", "BEST_EFFORT"]
            + ["NORMAL"] * 6
        ),
        "quota_metrics": _random_list(rng, make_quota_metric),
        "error_codes": choice([None, [], [], [], ["NO"]]),
    }


def _random_log_line(rng: Random) -> str:
    choice = rng.choice
    content = {
        choice(["serviceName", "service_name"]): choice([_random_name(rng)] * 20 + [5]),
        "operations": _random_list(
            rng,
            lambda: {
                choice(["consumerProjectId", "consumer_project_id"]): _random_name(rng)
            },
        ),
        choice(["checkErrors", "check_errors"]): choice(
            [None, [], [{"code": [1]}], [{}, {}]] * 5 + [[None], {}]
        ),
        "status": choice(
            [None, {}, {"code": "7"}, {"code": -1}] * 5 + [{"code": 2**31}, []]
        ),
    }
    time_usec = choice(
        [None, -1_999_999, "-2000000", 10**15, str(10**15 + 2 * 10**6)] * 5
        + [2**63, "1e3", True]
    )
    line = json.dumps(
        {
            choice(["timeUsec", "time_usec"]): time_usec,
            choice(["protoContent", "proto_content"]): content,
        }
    )
    return choice(
        [line] * 25 + ["", " \t", line[:-3], line + line, f"[{line}]", "null"]
    )


def _random_export_rows(rng: Random, columns: tuple[str, ...]) -> list[dict]:
    def make_value(column: str) -> str | None:
        if column.startswith("quota"):
            return "4.0" if column.endswith("sum") else None
        edge_cases = [
            None,
            "",
            "n/a",
            "NaN",
            "-infinity",
            "INFINITY",
            "inf",
            "1d",
            "0x10",
            "-1",
            "-0.5",
            "0.0",
            "1e999",
        ]
        format_variants = [" 12 ", "+3.", ".5", "1.25E7", "1000", "4.96e-4"]
        return rng.choice(
            [rng.choice(edge_cases), rng.choice(format_variants)]
            + [f"{int(7 ** rng.uniform(0, 5))}.0"] * 6
        )

    services = [*EDGE_CASE_NAMES[1:], *(f"s{i}" for i in rng.sample(range(200), 170))]
    return [
        {"service": service} | {column: make_value(column) for column in columns[1:]}
        for service in services
    ]
