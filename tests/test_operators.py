"""Tests for generic operators against brute-force results on small random inputs with nulls, duplicates and skew."""

import random
import statistics
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from supplymart.errors import MissingInput
from supplymart.operators.columns import compute_once, resolve_column
from supplymart.operators.components import find_connected_components
from supplymart.operators.constraints import Constraints, find_violations
from supplymart.operators.joins import skew_aware_join, lookup
from supplymart.operators.keys import get_max_id, with_new_ids, with_sequential_ids
from supplymart.operators.merge import overwrite_columns
from supplymart.operators.profile import estimate_cardinality, profile_columns
from supplymart.operators.quantiles import lower_median
from supplymart.operators.ranking import top_k_join
from supplymart.operators.similarity import edit_distance_join
from supplymart.operators.validation import accepted, validate_rows
from supplymart.operators.versions import (
    earliest_per_key,
    latest_per_key,
    with_previous_row,
)
from tests.building import make_df
from tests.comparing import assert_rows, collect_sorted_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, how, nulls_match):
    left_df = make_df(
        spark, "key int, n int", [((7, None, n)[n % 3], n) for n in range(900)]
    )
    right_df = make_df(
        spark,
        "key bigint, label string",
        [(7, "a"), (7, "b"), (None, "null"), (5, "c"), (-1, "unused")],
    )
    join_condition = (
        left_df.key.eqNullSafe(right_df.key)
        if nulls_match
        else left_df.key == right_df.key
    )
    expected = collect_sorted_rows(
        left_df.join(right_df, join_condition, how).drop(right_df.key)
    )
    assert_rows(skew_aware_join(left_df, right_df, "key", how, nulls_match), expected)


def test_salted_join_distributes_hot_key_across_partitions(
    spark, no_broadcast, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(9000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    )
    joined_df = skew_aware_join(skewed_df, skewed_df.groupBy("key").count(), "key")
    rows_per_partition = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id()).collect()
    )
    assert rows_per_partition.total() == 9000
    assert max(rows_per_partition.values()) < 9000 / 4


@pytest.mark.parametrize("first_member", [10, 900])
def test_top_k_join_skips_unmatched_leading_rows(spark, no_broadcast, first_member):
    top_df = top_k_join(
        spark.range(1000), spark.range(first_member, 1000), "id", ["id"], k=2
    )
    assert [row.id for row in top_df.collect()] == [first_member, first_member + 1]


def test_lookup_uses_min_id_and_preserves_all_rows(spark):
    df = make_df(spark, "code string", [("a",), ("a",), ("x",), (None,)])
    dimension_df = make_df(
        spark, "id bigint, name string", [(5, "a"), (3, "a"), (9, None)]
    )
    assert_rows(
        lookup(df, dimension_df, {"code": "name"}, "id", 0),
        [("a", 3), ("a", 3), ("x", 0), (None, 0)],
    )


def test_earliest_and_latest_per_key_preserve_nulls(spark):
    df = make_df(
        spark,
        "key string, day int, seq int, value string",
        [(None, 2, 1, None), (None, 1, 2, "old")],
    )
    assert_rows(
        latest_per_key(df, ["key"], ["day", "seq"], n=F.count("*")),
        [(None, 2, 1, None, 2)],
    )
    assert_rows(earliest_per_key(df, ["key"], ["day", "seq"]), [(None, 1, 2, "old")])


@pytest.mark.parametrize("slice_rows", [1, 20, 10_000])
def test_previous_version_is_found_across_slices(spark, slice_rows):
    rng = random.Random(4)
    rows = [
        (rng.choice(["hot", "hot", None, f"k{n % 40}"]), rng.randrange(3), n)
        for n in range(-100, 300)
    ]
    expected = {row[2]: None for row in rows}
    for key in {row[0] for row in rows}:
        history = sorted(row[1:] for row in rows if row[0] == key)
        expected |= {current[1]: previous[1] for previous, current in pairwise(history)}
    result_df = with_previous_row(
        make_df(spark, "key string, day int, seq int", rows),
        ["key"],
        ["day", "seq"],
        slice_rows,
    )
    assert dict(collect_sorted_rows(result_df, "seq", "previous.seq")) == expected


def test_new_ids_are_unique_and_independent_of_partitioning(spark):
    keys_df = spark.range(40_000).toDF("key")
    max_id = get_max_id(make_df(spark, "id bigint", [(-1,), (50,)]), "id")
    ids = dict(with_new_ids(keys_df, "id", ["key"], max_id).collect())
    assert len(ids) == 40_000 and min(ids) > 50
    assert (
        dict(with_new_ids(keys_df.repartition(3), "id", ["key"], max_id).collect())
        == ids
    )


def test_sequential_ids_are_contiguous_and_ordered_by_group(spark):
    keys_df = make_df(spark, "key int, day int", [(n, n % 4) for n in range(1000)])
    max_id = get_max_id(make_df(spark, "id bigint", [(-1,)]), "id")
    rows_with_ids = sorted(
        with_sequential_ids(keys_df, "id", ["key"], max_id, ["day"]).collect()
    )
    assert [row.id for row in rows_with_ids] == list(range(1, 1001))
    assert [row.day for row in rows_with_ids] == sorted(
        row.day for row in rows_with_ids
    )


def test_overwrite_columns_writes_nulls_and_updates_all_matching_rows(spark):
    target_df = make_df(
        spark,
        "id int, key string, value int",
        [(1, "a", 1), (2, "a", 2), (3, None, 3), (4, "b", 4)],
    )
    updates_df = make_df(
        spark, "key string, value int", [("a", None), (None, 30), ("unknown", 0)]
    )
    expected = [(1, "a", None), (2, "a", None), (3, None, 30), (4, "b", 4)]
    assert_rows(overwrite_columns(target_df, updates_df, ["key"]), expected)


def test_lower_median(spark):
    rng = random.Random(5)
    samplers = [
        lambda: 0.0,
        rng.random,
        lambda: rng.uniform(-1e6, 1e6),
        lambda: 1000 + rng.random() / 100,
    ]
    groups = {f"g{n}": [rng.choice(samplers)() for _ in range(n)] for n in range(1, 40)}
    groups |= {
        None: [-0.5, -0.25, -4.0, -2.0],
        "close": [1000 + n / 1e6 for n in range(100)],
        "same": [2.0] * 50,
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    result_df = lower_median(
        make_df(spark, "key string, value double", rows), ["key"], "value"
    )
    assert dict(result_df.collect()) == {
        key: statistics.median_low(values) for key, values in groups.items()
    }


@pytest.mark.parametrize(
    ("max_distance", "crowded"), [(1, 1000), (2, 1000), (2, 8), (3, 1000)]
)
def test_edit_distance_join_matches_brute_force(spark, max_distance, crowded):
    rng = random.Random(7)

    def make_names_df(column):
        suffixes = ("".join(rng.choices("abc", k=rng.randrange(7))) for _ in range(250))
        return make_df(
            spark,
            f"{column} string",
            list({(rng.choice(["", "unidad "]) + suffix,) for suffix in suffixes}),
        )

    probes_df = make_names_df("p")
    texts_df = make_names_df("t")
    all_pairs_df = probes_df.withColumn(
        "t", F.explode(F.lit([row.t for row in texts_df.collect()]))
    )
    expected_df = all_pairs_df.withColumn("distance", F.levenshtein("p", "t")).filter(
        F.col("distance") <= max_distance
    )
    result_df = edit_distance_join(probes_df, texts_df, "p", "t", max_distance, crowded)
    assert_rows(
        result_df.select("p", "t", "distance"), collect_sorted_rows(expected_df)
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(8).sample(range(100), 100)
    star_edges = [(399, leaf) for leaf in range(100, 399)]
    edges = [
        *pairwise(path_nodes),
        *star_edges,
        (500, 501),
        (501, 502),
        (502, 500),
        (501, 500),
        (600, 600),
        (None, 700),
    ]
    expected = (
        dict.fromkeys(range(1, 100), 0)
        | dict.fromkeys(range(101, 400), 100)
        | {501: 500, 502: 500}
    )
    assert_rows(
        find_connected_components(make_df(spark, "a int, b int", edges), "a", "b"),
        list(expected.items()),
    )


def test_rejected_rows_list_all_validation_failures(spark):
    df = make_df(
        spark, "n string, label string", [("1", "ab"), (None, None), ("x", "abc")]
    )
    validated_df = validate_rows(df, {"n": F.col("n").try_cast("int")}, {"label": 2})
    assert_rows(accepted(validated_df), [(1, "ab"), (None, None)])
    assert collect_sorted_rows(
        validated_df.dropna(subset="reason"), "reason", "record"
    ) == [
        (
            "n does not fit its type; label exceeds 2 characters",
            '{"n":"x","label":"abc"}',
        )
    ]


def test_finds_violations_of_each_constraint_type(spark):
    rows = [(1, 1, "a"), (1, 9, None), (None, None, "b"), (2, 1, "cc")]
    df = make_df(spark, "id int, parent int, label string", rows)
    constraints = Constraints(
        "id", {"parent": ("parents", "key")}, ["label"], {"label": 1}
    )
    assert_rows(
        find_violations(
            df, constraints, {"parents": make_df(spark, "key int", [(1,)])}.get
        ),
        [("id", "primary_key", 1, 2), ("id", "primary_key", None, 1)]
        + [
            ("parent", "foreign_key", 1, 1),
            ("label", "not_null", 1, 1),
            ("label", "max_length", 2, 1),
        ],
    )


def test_profile_type_inference_tolerates_five_percent_invalid_values(spark):
    rows = [
        (n, "x" if n < 1 else f" {n % 3}", "x" if n < 2 else "1/1/2024", " ")
        for n in range(20)
    ]
    profile_df = profile_columns(
        make_df(spark, "n int, a string, b string, c string", rows),
        ["a", "b", "c"],
        "n",
    )
    assert_rows(
        profile_df,
        [
            ("a", "NUMERICO", 0, 0, 4, "x | 1 | 2"),
            ("b", "TEXTO", 0, 0, 2, "x | 1/1/2024"),
            ("c", "SIN_DATOS (100% vacío)", 20, 100, 0, None),
        ],
    )


def test_profiles_of_empty_input_include_all_columns(spark):
    empty_df = make_df(spark, "n int, a string", [])
    assert_rows(
        profile_columns(empty_df, ["a"], "n"),
        [("a", "SIN_DATOS (100% vacío)", 0, 0, 0, None)],
    )
    assert_rows(estimate_cardinality(empty_df, ["a"]), [("a", 0, 0)])


def test_compute_once_prevents_inlining_into_filters(spark):
    df = compute_once(spark.range(5), digest=F.md5(F.col("id").cast("string"))).filter(
        F.col("digest") > "5"
    )
    assert str(df._jdf.queryExecution().optimizedPlan()).count("md5(") == 1


def test_missing_column_raises_missing_input(spark):
    with pytest.raises(MissingInput, match="total"):
        resolve_column(spark.range(1), "total")
