"""Aggregations that use bounded-size, mergeable sketches to avoid shuffling rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    lit,
    spark_partition_id,
)

from registrum.operators.joins import lookup_join
from registrum.workspace import store

MAX_SKETCHES = 8_192
MERGE_GROUPS = 1_024

# The error of a frequent-items sketch with m counters is at most 3.5 / m of the row count.
COUNTERS_PER_ITEM = 20


def coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Cap the partition count, without a shuffle, for sketches merged in a single stage.

    Each partition builds one sketch per group, and a single task merges all of a group's sketches.
    A large table has about a million partitions, whose sketches would be a large table themselves.
    """
    return df.coalesce(MAX_SKETCHES)


def merge_group() -> Column:
    """Return an extra grouping key for pre-merging per-partition sketches across many tasks."""
    return (spark_partition_id() % MERGE_GROUPS).alias("merge_group")


def find_frequent_items(
    df: DataFrame, group_col: str, item_col: str, one_in: int
) -> DataFrame:
    """Return the items found in at least 1 / ``one_in`` of a group's rows, with their ``count``.

    A sketch produces a bounded candidate set that includes every frequent item. A second scan
    counts only those candidates, so the result is exact without shuffling rare values.
    """
    df = df.dropna(subset=[group_col, item_col])
    top_k = call_function(
        "approx_top_k", col(item_col), lit(2 * one_in), lit(COUNTERS_PER_ITEM * one_in)
    )
    candidates_df = (
        coalesce_for_sketches(df)
        .groupBy(group_col)
        .agg(count("*").alias("total"), top_k.alias("top"))
        .select(group_col, explode("top.item").alias(item_col), "total")
    )
    return (
        lookup_join(df, store(candidates_df, "candidates"), [group_col, item_col])
        .groupBy(group_col, item_col, "total")
        .count()
        .where(col("count") * one_in >= col("total"))
        .drop("total")
    )
