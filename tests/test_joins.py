"""Test that salted and tiled joins match a plain join and spread hot keys across partitions."""

import random
from itertools import product

import pytest
from pyspark.sql.functions import col, spark_partition_id

from registrum.operators import joins
from registrum.operators.joins import find_hot_keys, lookup_join, tiled_join
from registrum.workspace import store
from tests.crosscheck import assert_same_rows, collect_rows
from tests.plans import executed_plan


def make_skewed_df(spark, value_col, num_rows, seed):
    """Build a DataFrame with one key on about a third of rows, many null keys and duplicates."""
    rng = random.Random(seed)
    keys = [rng.choice(["hot", None, str(rng.randrange(30))]) for _ in range(num_rows)]
    rows = [(key, rng.randrange(5)) for key in keys]
    return spark.createDataFrame(rows, f"key string, {value_col} int")


def largest_task_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def shuffled_joins(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, how):
    left = make_skewed_df(spark, "x", 300, seed=1)
    right = make_skewed_df(spark, "y", 25, seed=2)
    assert find_hot_keys(left, ["key"])
    assert_same_rows(
        lookup_join(left, right, ["key"], how),
        collect_rows(left.join(right, "key", how)),
    )


@pytest.mark.usefixtures("as_if_large")
def test_null_safe_lookup_matches_null_keys(spark):
    left = make_skewed_df(spark, "x", 300, seed=1)
    right = make_skewed_df(spark, "y", 25, seed=2)
    all_pairs = product(collect_rows(left), collect_rows(right))
    expected = [
        (key, x, y) for (key, x), (right_key, y) in all_pairs if key == right_key
    ]
    assert_same_rows(lookup_join(left, right, ["key"], nulls_match=True), expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "spread_by", [None, ["x"]], ids=["all columns", "a column of one side"]
)
def test_tiled_join_matches_plain_join(spark, spread_by):
    left = make_skewed_df(spark, "x", 300, seed=3)
    right = make_skewed_df(spark, "y", 200, seed=4)
    result = tiled_join(left, right, ["key"], spread_by=spread_by)
    assert_same_rows(result, collect_rows(left.join(right, "key")))


@pytest.mark.usefixtures("as_if_large")
def test_hot_float_key_matches_positive_and_negative_zero(spark):
    left = spark.createDataFrame(
        list(product([0.0, -0.0], range(50))), "key double, x int"
    )
    right = spark.createDataFrame([(0.0, "zero")], "key double, y string")
    assert lookup_join(left, right, ["key"]).count() == 100


@pytest.mark.usefixtures("shuffled_joins")
@pytest.mark.parametrize("value", ["id", "0"], ids=["different rows", "copies"])
def test_hot_key_is_spread_across_partitions(spark, value):
    ids = spark.range(1_500_000, numPartitions=24)
    left = ids.selectExpr("if(id % 3 = 0, 0, id % 999) key", f"{value} x")
    right = spark.range(999).withColumnRenamed("id", "key")
    assert largest_task_share(left.join(right, "key")) > 1 / 3
    assert largest_task_share(lookup_join(left, right, ["key"])) < 1 / 6


def test_lookup_broadcasts_only_tables_measured_below_threshold(
    spark, monkeypatch, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    df = make_skewed_df(spark, "x", 50, seed=1)
    lookup = store(make_skewed_df(spark, "y", 20, seed=2), "table")
    assert "BroadcastHashJoin" in executed_plan(lookup_join(df, lookup, ["key"]))
    assert "BroadcastHashJoin" not in executed_plan(
        lookup_join(df, lookup.frame, ["key"])
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    assert "BroadcastHashJoin" not in executed_plan(lookup_join(df, lookup, ["key"]))


def test_rejects_joins_that_are_unsafe_to_salt(spark):
    df = spark.range(3)
    with pytest.raises(ValueError, match="unmatched right rows"):
        lookup_join(df, df, ["id"], "full")
    with pytest.raises(TypeError, match="same type"):
        lookup_join(df, df.select(col("id").cast("int")), ["id"])
