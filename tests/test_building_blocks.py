"""Test skew-resistant operators against plain Python reference implementations."""

import math
from itertools import accumulate, combinations, permutations
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gatelens import runtime
from gatelens.functions.numbers import exact_square, exact_std, log_factorial
from gatelens.operators.components import connected_components
from gatelens.operators.counters import from_key_value_table, key_value_table
from gatelens.operators.lookups import BROADCAST_BYTES, fits_broadcast, join_lookup
from gatelens.operators.overlaps import SetSimilarityJoin
from gatelens.operators.quantiles import values_at_ranks
from gatelens.operators.running import Ordering, number_rows
from gatelens.runtime import create_small_df
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, how):
    df = spark.range(300).selectExpr("IF(id < 100, 0, id) AS key", "id")
    lookup_df = spark.range(0, 300, 2).selectExpr("id AS key", "-id AS found")
    assert_same_rows(
        join_lookup(df, lookup_df, ["key"], how),
        collect_rows(df.join(lookup_df, "key", how)),
    )


def test_salting_splits_duplicate_rows_only_for_hot_keys(spark, as_if_large):
    df = spark.range(3000).selectExpr("IF(id < 2000, 0, id DIV 2) AS key")
    lookup_df = spark.range(1500).toDF("key")
    counts = (
        join_lookup(df, lookup_df, ["key"])
        .groupBy("key", F.spark_partition_id())
        .count()
        .toPandas()
    )
    assert (
        counts["count"].sum() == 3000
        and counts["count"].max() < 1000
        and counts.key[counts.key > 0].is_unique
    )


def test_fits_broadcast_enforces_byte_limit(spark):
    def make_names_df(row_count, length):
        return spark.range(row_count).selectExpr(f"repeat('n', {length}) AS name")

    assert fits_broadcast(make_names_df(200_000, 20), 200_000) and not fits_broadcast(
        make_names_df(200_000, 250), 200_000
    )
    assert not fits_broadcast(make_names_df(1024, BROADCAST_BYTES // 1024))


def test_running_aggregates_span_slices_of_hot_key(spark, as_if_large):
    rng = Random(1)
    groups = {
        key: [rng.randint(-9, 9) for _ in range(size)]
        for key, size in (("a", 5), ("hot", 900), ("z", 40))
    }
    rows = [
        (key, index, value)
        for key, values in groups.items()
        for index, value in enumerate(values)
    ]
    ordering = Ordering(["key"], ["place"])
    sliced_df = ordering.cut(
        create_small_df(
            spark, rng.sample(rows, len(rows)), "key string, place int, value int"
        )
    )
    result = ordering.max_before(
        ordering.sum_before(sliced_df, total="value"), highest="value"
    )

    assert (
        max(count for _, count in collect_rows(sliced_df.groupBy("slice").count()))
        < 400
    )
    assert_same_rows(
        result.select("key", "place", "total", "highest"),
        [
            (
                key,
                index,
                sum(groups[key][:index]),
                max(groups[key][:index], default=None),
            )
            for key, index, _ in rows
        ],
    )


def test_rows_are_numbered_in_byte_order_across_slices(spark, as_if_large):
    names = ["\U0001f600", "～", "B", "a", "", *map(str, range(50))]
    numbered_df = number_rows(
        create_small_df(spark, [(name,) for name in names], "name string"),
        ["name"],
        "number",
    )
    assert_same_rows(
        numbered_df,
        [(name, number) for number, name in enumerate(sorted(names, key=str.encode))],
    )


@pytest.mark.parametrize(
    ("sql_type", "values"),
    [
        ("bigint", [2**62 + step**3 for step in range(500)] + [0] * 20 + [-5]),
        (
            "double",
            [1 + step * 1e-15 for step in range(400)]
            + [1.01, -math.inf, math.inf, math.inf, 0.0, -1e-300],
        ),
    ],
)
def test_ranks_are_exact_for_values_concentrated_in_one_bin(spark, sql_type, values):
    rows = [
        (key, value, 1 + index % 3)
        for key in "ab"
        for index, value in enumerate(values[key == "b" :])
    ]
    ranks = {
        "lowest": "1",
        "middle": "ceil(total * 0.5)",
        "tail": "ceil(total * 0.99)",
        "highest": "total",
    }
    result = values_at_ranks(
        create_small_df(spark, rows, f"key string, value {sql_type}, weight int"),
        ["key"],
        ranks,
        3,
    )

    def build_expected_row(key):
        ordered = sorted(
            value
            for row_key, value, weight in rows
            if row_key == key
            for _ in range(weight)
        )
        n = len(ordered)
        return (
            key,
            n,
            ordered[0],
            ordered[(n - 1) // 2],
            ordered[(99 * n - 1) // 100],
            ordered[-1],
        )

    assert sorted(collect_rows(result)) == [
        build_expected_row("a"),
        build_expected_row("b"),
    ]


@pytest.mark.parametrize("large", [False, True])
def test_connected_components_of_chains_stars_and_cycles(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    chain = Random(2).sample(range(60), 60)
    star = range(100, 140)
    cycle = [200, 201, 202]
    edges = [
        *zip(chain, chain[1:]),
        *((139, node) for node in star),
        *combinations(cycle, 2),
        (201, 200),
        (300, 300),
    ]
    expected = [
        (node, min(nodes)) for nodes in (chain, star, cycle, [300]) for node in nodes
    ]
    assert_same_rows(
        connected_components(create_small_df(spark, edges, "a int, b int")), expected
    )


def reference_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


@pytest.mark.parametrize(
    "links",
    [
        SetSimilarityJoin(),
        SetSimilarityJoin(2, 3, 3, 9, range_width=4),
        SetSimilarityJoin(block_size=2),
    ],
)
def test_set_similarity_join_matches_brute_force(spark, links):
    rng = Random(3)
    sets = [
        {-1, *rng.sample(range(i % 5 * 30, i % 5 * 30 + 16), rng.randint(0, 12))}
        for i in range(150)
    ]
    rows = [(i, i + 1, sorted(items)) for i, items in enumerate(sets)]
    result = links.find(
        create_small_df(spark, rows, "id int, weight int, items array<int>")
    ).toPandas()
    edges = [
        (a, b)
        for (a, x), (b, y) in permutations(enumerate(sets), 2)
        if len(x & y) >= max(2, len(x | y) / 3)
    ]
    neighbour_weights = {
        a: sum(b + 1 for source, b in edges if source == a) for a, _ in edges
    }

    assert result.groupby("id").partners.sum().to_dict() == neighbour_weights
    assert (
        reference_components(zip(result.id, result.via)) == reference_components(edges)
        and len(reference_components(edges)) >= 5
    )


def test_key_value_table_round_trips_edge_case_names_and_timestamps(spark):
    rows = [
        (seconds, "service_", name, "query_", 2.0)
        for seconds in (0, -300, 1709510400)
        for name in ("", "-1-a\n-")
    ]
    schema = "seconds bigint, entity_type string, entity_name string, field_name string, field_value double"
    timestamped_df = create_small_df(spark, rows, schema)
    for long_df in (timestamped_df, timestamped_df.drop("seconds")):
        decoded_df = from_key_value_table(
            key_value_table(long_df), with_seconds=long_df is timestamped_df
        )
        assert collect_rows(decoded_df.select(*long_df.columns)) == collect_rows(
            long_df
        )


def test_log_factorial_has_double_precision(spark):
    numbers = [*range(40), *accumulate([100] * 5, lambda acc, x: acc * x)]
    df = create_small_df(spark, [(n,) for n in numbers], "n bigint").selectExpr(
        log_factorial("n")
    )
    assert [value for (value,) in collect_rows(df)] == pytest.approx(
        [math.lgamma(n + 1) for n in numbers], rel=1e-14
    )


def test_exact_std_preserves_precision_for_large_counts(spark):
    counts = spark.range(5 * 10**9, 5 * 10**9 + 3, 2)
    assert (
        counts.selectExpr(
            exact_std("sum(id)", f"sum({exact_square('id')})", 2)
        ).first()[0]
        == 1
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert runtime.new_scratch_path(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert runtime.new_scratch_path(spark) != runtime.new_scratch_path(spark)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
