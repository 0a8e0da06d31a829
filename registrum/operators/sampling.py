"""Deterministic sampling with exact sample sizes."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, row_number, shiftright, xxhash64

from registrum.operators.joins import lookup_join
from registrum.workspace import Stored, store


def stratified_sample(
    population: Stored, key_col: str, stratum_col: str, fraction: Fraction, seed: int
) -> DataFrame:
    """Sample ``fraction`` of each stratum, rounded up, and add each row's sampling ``weight``.

    The rows with the lowest hashes of the unique ``key_col`` are selected. A histogram of the
    hashes locates the cutoff bucket in which each stratum reaches its quota, and only that bucket
    is sorted. For n input rows, the histogram and the bucket each have about sqrt(n) rows.
    """
    df = population.frame
    key_hash = xxhash64(lit(seed), key_col)
    leading_bits = max(1, population.row_count.bit_length() // 2)
    bucketed_df = df.withColumn("_bucket", shiftright(key_hash, 64 - leading_bits))
    bucket, count, stratum_size, quota, remaining = map(
        col, ("_bucket", "count", "_size", "_quota", "_left")
    )

    stratum_window = Window.partitionBy(stratum_col)
    cutoffs_df = (
        bucketed_df.groupBy(stratum_col, bucket)
        .count()
        .withColumn("_size", F.sum(count).over(stratum_window))
        .withColumn(
            "_quota", ceil(stratum_size * fraction.numerator / fraction.denominator)
        )
        .withColumn(
            "_left", quota - F.sum(count).over(stratum_window.orderBy(bucket)) + count
        )
        .where(remaining.between(1, count))
        .select(
            stratum_col,
            bucket.alias("_cut"),
            remaining,
            (stratum_size / quota).alias("weight"),
        )
    )
    bucketed_df = lookup_join(
        bucketed_df, store(cutoffs_df, "sample-cuts"), [stratum_col], nulls_match=True
    )

    cutoff_sample_df = (
        bucketed_df.where(bucket == col("_cut"))
        .withColumn(
            "_place", row_number().over(stratum_window.orderBy(key_hash, key_col))
        )
        .where(col("_place") <= remaining)
        .drop("_place")
    )
    return (
        bucketed_df.where(bucket < col("_cut"))
        .union(cutoff_sample_df)
        .select(*df.columns, "weight")
    )
