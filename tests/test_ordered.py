"""Tests for scans, row numbering, medians and joins on skewed data against reference results."""

import random
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql.functions import col, count, lit, signum, spark_partition_id

from changeflow.operators import ordered
from changeflow.operators.skew import lookup_join
from changeflow.session import settings
from tests.helpers import assert_rows, create_df, get_physical_plan, collect_tuples

SCHEMA = "key int, seq bigint, value int"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_skewed_rows(num_rows=3000):
    """Generate rows where about half have key 0 and a quarter a null key. Most values are null."""
    rng = random.Random(7)
    return [
        (
            rng.choice([0, 0, None, rng.randrange(1, 300)]),
            seq,
            rng.randrange(-50, 50) if rng.random() < 0.02 else None,
        )
        for seq in rng.sample(range(-(10**17), 10**17), num_rows)
    ]


def max_partition_fraction(df):
    sizes = [
        size
        for (size,) in collect_tuples(df.groupBy(spark_partition_id()).count(), "count")
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("copies", [0, 3, 2000])
def test_running_aggregates_match_sequential_scan(spark, copies):
    rows = make_skewed_rows()
    groups = defaultdict(list)
    for key, seq, value in sorted(rows, key=lambda row: row[1]):
        groups[key].append((seq, value))
    expected = []
    for key, group_rows in groups.items():
        prior_values = []
        for (seq, value), (next_seq, _) in zip(
            group_rows, [*group_rows[1:], (None, None)]
        ):
            latest = prior_values[-1] if prior_values else None
            running_max = max(prior_values, default=None)
            expected.append(
                (key, seq, value, latest, running_max, sum(prior_values), next_seq)
            )
            prior_values += [] if value is None else [value]

    duplicate_row = next(row for row in rows if row[0] == 0 and row[2])
    input_df = create_df(spark, SCHEMA, rows + [duplicate_row] * copies)
    value = col("value")
    scanned = ordered.OrderedGroups(
        input_df, ["key"], ["seq"], drop_copies=copies > 0
    ).scan(
        latest=ordered.latest_before(value),
        greatest=ordered.max_before(value),
        total=ordered.sum_before(value),
        following=ordered.lead_value(col("seq")),
    )
    assert_rows(scanned.rows, expected)


def test_scan_distributes_hot_key_across_partitions(spark):
    df = spark.range(40_000).selectExpr("1 AS key", "id * id AS seq")
    with settings(spark, NO_COALESCE_CONF):
        scanned_df = ordered.scan(
            df.repartition("key"),
            ["key"],
            ["seq"],
            before=ordered.latest_before(col("seq")),
        )
        assert max_partition_fraction(scanned_df.where("before < seq")) < 0.3


def test_row_numbers_are_consecutive_in_code_point_order(spark):
    prefixes = ("", "a", "Z", "é", "￿", "📦")
    names = [f"{prefix}{i}" for prefix in prefixes for i in range(200)]
    numbered_df = ordered.number_rows(
        create_df(spark, "name string", zip(names)), ["name"], "no", 2**40
    )
    assert_rows(
        numbered_df,
        [
            (name, row_number)
            for row_number, name in enumerate(sorted(names), start=2**40)
        ],
    )


def test_number_rows_handles_empty_input(spark):
    assert (
        collect_tuples(ordered.number_rows(create_df(spark, SCHEMA, []), ["seq"], "no"))
        == []
    )


def test_medians_are_exact(spark):
    rng = random.Random(3)
    rows = [
        (*row[:2], rng.choice([None, 4, rng.randrange(99)]))
        for row in make_skewed_rows()
    ]
    values_by_key = defaultdict(list)
    for key, _, value in rows:
        if value is not None:
            values_by_key[key].append(value)
    medians_df = ordered.exact_median(
        create_df(spark, SCHEMA, rows), ["key"], "value", row_id="seq"
    )
    assert_rows(
        medians_df, [(key, median(values)) for key, values in values_by_key.items()]
    )


def test_max_row_per_key_takes_all_columns_from_one_row(spark):
    df = create_df(
        spark, SCHEMA, [(1, 5, None), (1, 5, -3), (1, None, 9), (2, None, None)]
    )
    max_rows_df = ordered.max_row_per_key(
        df, ["key"], ["seq"], count("*").alias("rows")
    )
    assert_rows(max_rows_df, [(1, 5, -3, 3), (2, None, None, 1)])


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize("null_matches_null", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how, null_matches_null):
    df = create_df(spark, SCHEMA, make_skewed_rows())
    lookup_df = create_df(
        spark, "key int, name string", [(0, "a"), (0, "b"), (5, "c"), (None, "d")]
    )
    join_condition = (
        df.key.eqNullSafe(lookup_df.key)
        if null_matches_null
        else df.key == lookup_df.key
    )
    expected = collect_tuples(
        df.join(lookup_df, join_condition, how).drop(lookup_df.key)
    )
    assert_rows(lookup_join(df, lookup_df, ["key"], how, null_matches_null), expected)


@pytest.mark.usefixtures("without_broadcast")
def test_join_distributes_duplicate_hot_key_rows_across_partitions(spark):
    df = spark.range(40_000, numPartitions=32).select(
        signum("id").cast("int").alias("key")
    )
    with settings(spark, NO_COALESCE_CONF):
        joined_df = lookup_join(
            df, create_df(spark, "key int, name string", [(1, "a")]), ["key"]
        )
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert max_partition_fraction(joined_df) < 0.3


@pytest.mark.usefixtures("without_broadcast")
def test_hot_key_matches_join_key_of_wider_type(spark):
    df = spark.range(4000, numPartitions=8).select(lit(1).alias("key"))
    lookup_df = create_df(spark, "key bigint, name string", [(1, "a"), (2**40, "b")])
    assert lookup_join(df, lookup_df, ["key"], "inner").count() == 4000
