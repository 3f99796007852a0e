"""Tests for reading exports and writing tables."""

import math
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gatelens.runtime import create_small_df
from gatelens.sources import files
from gatelens.sources.exports import STATISTIC_COLUMNS, profile_columns, load_statistics
from gatelens.sources.merged_table import LATEST, SUM, MergedTable
from gatelens.sources.schema_text import apply_schema, parse_schema
from tests.support import assert_same_rows, collect_rows


def make_export_df(spark, columns, values, sql_type="string"):
    schema = ", ".join(["service string", *(f"{name} {sql_type}" for name in columns)])
    return create_small_df(
        spark,
        [(f"s{i}", *[value] * len(columns)) for i, value in enumerate(values)],
        schema,
    )


def test_only_valid_numeric_strings_are_cast_to_double(spark):
    valid_cases = {
        "44.0": 44.0,
        " 1.25E7 ": 1.25e7,
        "-.5e-1": -0.05,
        "+3.": 3.0,
        "nAn": math.nan,
        "-INFINITY": -math.inf,
    }
    invalid_values = [
        None,
        "",
        "n/a",
        "1d",
        "2F",
        "0x1p3",
        "inf",
        "+Infinity",
        "-NaN",
        "1 2",
        "1,5",
        ".",
        "1e",
        "1\n",
        "٣",
    ]
    cases = valid_cases | dict.fromkeys(invalid_values)
    export_df = make_export_df(spark, STATISTIC_COLUMNS, cases)
    assert_same_rows(
        load_statistics(export_df).select("service", "query_dev"),
        [(f"s{i}", x) for i, x in enumerate(cases.values())],
    )
    assert collect_rows(profile_columns(export_df))[0] == (
        "query_sum",
        "string",
        "double",
        1,
        len(invalid_values) - 1,
    )


def test_loads_typed_export_with_camel_case_columns(spark):
    columns = (
        """querySum checkErrorSum quotaSum statusErrorSum queryPerInterval queryDev
               checkRatio quotaErrorRatio statusRatio""".split()
    )
    assert collect_rows(
        load_statistics(make_export_df(spark, columns, [7], "bigint"))
    ) == [("s0", *[7.0] * 9)]


def test_export_with_missing_column_is_rejected(spark):
    with pytest.raises(ValueError, match="status_ratio"):
        load_statistics(make_export_df(spark, STATISTIC_COLUMNS[:-1], []))


@pytest.mark.parametrize(
    "text",
    [
        "",
        "a",
        "a:",
        "a:STRING,",
        "a:STRING:X",
        "a:TEXT",
        "c:STRING",
        "a:FLOAT,A:STRING",
    ],
)
def test_invalid_schema_strings_are_rejected(text):
    with pytest.raises(ValueError):
        parse_schema(text, ["a", "b"])


def test_apply_schema_renames_reorders_and_casts_columns(spark):
    counts = [0.0, 9999999.0, 1e7, 1.25e7]
    df = create_small_df(
        spark,
        [(count, count, "") for count in counts],
        "a double, check_error double, c string",
    )
    result_df = apply_schema(df, "checkError:integer, a:String")
    assert result_df.dtypes == [("checkError", "bigint"), ("a", "string")]
    assert collect_rows(result_df) == list(
        zip(counts, ["0.0", "9999999.0", "1.0E7", "1.25E7"])
    )


def test_apply_schema_supports_warehouse_type_names(spark):
    df = spark.sql(
        "SELECT 86400L AS seconds, 3D AS a, 0.5D AS b, 0.25D AS c, double('NaN') AS d, 2D AS e"
    )
    result_df = apply_schema(
        df, "seconds:TIMESTAMP,a:INT64,b:FLOAT64,c:NUMERIC,d:NUMERIC,e:BOOL"
    )
    assert collect_rows(result_df) == [
        (datetime(1970, 1, 2, tzinfo=UTC), 3, 0.5, Decimal("0.25"), None, True)
    ]


def test_replace_and_append(spark, warehouse):
    assert warehouse.append("t", spark.range(2)).count() == 2
    assert warehouse.append("t", spark.range(3)).count() == 5
    assert warehouse.replace("t", spark.range(1)).count() == 1


@pytest.mark.parametrize("name", ["", ".", "..", "../up", "a/b", "_hidden"])
def test_unsafe_table_names_are_rejected(spark, warehouse, name):
    with pytest.raises(ValueError):
        warehouse.replace(name, spark.range(1))


def test_replace_does_not_overwrite_non_table_directory(spark, warehouse):
    files.write_text(spark, f"{warehouse.path('t')}/notes.txt", "keep")
    with pytest.raises(FileExistsError):
        warehouse.replace("t", spark.range(1))
    assert files.read_text(spark, f"{warehouse.path('t')}/notes.txt") == "keep"


def test_replace_and_append_support_catalog_tables(spark, warehouse):
    spark.sql("CREATE DATABASE counts")
    for row_count in (5, 2):
        warehouse.replace("table:counts.daily", spark.range(row_count))
    warehouse.append("table:counts.daily", spark.range(1))
    assert_same_rows(spark.sql("SELECT id FROM counts.daily"), [(0,), (0,), (1,)])


@pytest.fixture
def table(spark, warehouse):
    merged_table = MergedTable(
        warehouse, "t", "key bigint, value bigint", ("key",), fan_in=3
    )
    merged_table.merge(
        "first", create_small_df(spark, [(1, 1), (2, 1), (11, 1)], merged_table.schema)
    )
    return merged_table


def test_merge_is_incremental_and_idempotent(spark, warehouse, table):
    files_before = set(Path(warehouse.folder).rglob("*.parquet"))
    assert table.merge("second", create_small_df(spark, [(1, 5)], table.schema))
    assert not table.merge("second", create_small_df(spark, [(1, 5)], table.schema))
    files_after = set(Path(warehouse.folder).rglob("*.parquet"))

    assert (
        files_before < files_after
        and sum(pq.read_metadata(path).num_rows for path in files_after - files_before)
        == 1
    )
    assert_same_rows(table.read(), [(1, 6), (2, 1), (11, 1)])


def test_merge_compacts_loads_into_fewer_segments(spark, warehouse):
    table = MergedTable(
        warehouse,
        "t",
        "key int, total bigint, last int",
        ("key",),
        SUM,
        {"last": LATEST},
        fan_in=2,
    )
    assert table.read().isEmpty()
    for load_id in range(9):
        table.merge(
            load_id,
            create_small_df(
                spark, [(load_id % 2, 1, -load_id)] * (load_id != 3), table.schema
            ),
        )
    assert [Path(segment_dir).name for segment_dir in table.live_folders()] == [
        "loads-0-7",
        "loads-8-8",
    ]
    assert_same_rows(table.read(), [(0, 5, -8), (1, 3, -7)])


@pytest.mark.parametrize("recorded", [False, True])
@pytest.mark.parametrize("order", [("stopped", "other"), ("other", "stopped")])
@pytest.mark.parametrize("while_compacting", [False, True])
def test_interrupted_merge_is_applied_exactly_once_after_retry(
    spark, table, monkeypatch, recorded, order, while_compacting
):
    write_text = files.write_text
    changes_df = create_small_df(spark, [(1, 5), (25, 5)], table.schema)

    def interrupt_journal_write(session, location):
        if recorded:
            write_text(session, location)
        raise InterruptedError

    if while_compacting:
        table.merge("nothing", changes_df.limit(0))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_text", interrupt_journal_write)
        table.merge("stopped", changes_df)
    for load_id in order:
        table.merge(load_id, changes_df)
    assert_same_rows(table.read(), [(1, 11), (2, 1), (11, 1), (25, 10)])
