"""Test that chunked row numbering and running aggregates match plain window functions."""

import random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from registrum.operators.ordering import OrderedGroups, numbered
from tests.crosscheck import assert_same_rows, collect_rows


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("split", [False, True])
def test_running_aggregates_cross_chunk_boundaries(spark, configure, split):
    configure("spark.sql.shuffle.partitions", "13")
    rng = random.Random(3)
    keys = [rng.choice(["hot", "hot", None, str(position)]) for position in range(300)]
    # Values are sparse enough that some chunks contain only nulls.
    rows = [
        (key, position, rng.choice([None] * 19 + [position]))
        for position, key in enumerate(keys)
    ]

    def get_expected(key, position):
        values = [
            value for row_key, _, value in rows if row_key == key and value is not None
        ]
        before = [value for value in values if value < position]
        after = [value for value in values if value > position]
        return (
            sum(before),
            sum(after),
            max(before, default=None),
            min(after, default=None),
        )

    df = spark.createDataFrame(rows, "key string, place int, value int")
    groups = OrderedGroups.of(df, ["key"], "place", split=split)
    value_col = col("value")
    window_funcs = {0: groups.sum_before, 2: groups.last_before, 3: groups.first_after}
    for index, window_func in window_funcs.items():
        result = window_func("found", value_col).rows
        assert_same_rows(
            result, [(*row, get_expected(*row[:2])[index]) for row in rows]
        )
    sums_df = groups.sums_around("before", "after", value_col).rows
    assert_same_rows(sums_df, [(*row, *get_expected(*row[:2])[:2]) for row in rows])


@pytest.mark.usefixtures("as_if_large")
def test_duplicate_rows_are_numbered_across_multiple_partitions(spark):
    duplicates_df = spark.range(30_000, numPartitions=30).select(
        lit("same").alias("name")
    )
    result = numbered(duplicates_df, ["name"], "place")
    assert sorted(collect_rows(result)) == [
        (position, "same") for position in range(1, 30_001)
    ]
    partition_counts = result.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) <= 10_000
