"""Union DataFrames, add grand total rows and find the most frequent value."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, when
from pyspark.sql.types import StructType

TOTAL_LABEL = "Total"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).limit(0).select(null_cols)


def stacked(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column that identifies each row's source."""
    return stacked(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def with_placeholder_row(df: DataFrame, **values: object) -> DataFrame:
    """Append a row with ``values`` and nulls elsewhere, so its group exists even without data."""
    literals = [lit(value).alias(name) for name, value in values.items()]
    return stacked([df, df.sparkSession.range(1, numPartitions=1).select(literals)])


def with_grand_total(report: DataFrame, key: str, measure: str) -> DataFrame:
    """Sort the report by ``key``, cast the key to string and append a ``Total`` row.

    Unlike a rollup, this returns a total row (with a null measure) even for an empty report.
    """
    is_total = col("is_total")
    label = when(is_total, TOTAL_LABEL).otherwise(col(key).cast("string"))
    # Explode each row into both aggregation levels so the report's plan is evaluated only once.
    exploded = report.select(
        key, measure, explode(lit([False, True])).alias("is_total")
    )
    return (
        with_placeholder_row(exploded, is_total=True)
        .groupBy(is_total, when(~is_total, col(key)).alias(key))
        .agg(F.sum(measure).alias(measure))
        .orderBy(is_total, key)
        .select(label.alias(key), measure)
    )


def most_frequent_value(value_col: str, count_col: str) -> Column:
    """Aggregate pre-counted values to their non-null mode, breaking ties by the smallest value."""
    sort_key = struct((-col(count_col)).alias("_negated_count"), value_col)
    return F.min(when(col(value_col).isNotNull(), sort_key))[value_col]
