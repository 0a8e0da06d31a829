"""Exact ranks, medians and Gini coefficients for groups of any size.

Rows are first aggregated to value counts, so only distinct values are sorted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from registrum.operators.joins import lookup_join
from registrum.operators.ordering import OrderedGroups
from registrum.workspace import store


def rank_within_groups(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Add ``rank`` (1 for the group's largest value) and ``share_at_or_below``.

    Rows with a null value are dropped. Rows with a null group key form their own group.
    """
    above, size = col("above"), col("size")
    ranks = _cumulative_value_counts(
        df.where(col(value_col).isNotNull()), group_col, value_col
    ).select(
        group_col,
        value_col,
        (above + 1).alias("rank"),
        ((size - above) / size).alias("share_at_or_below"),
    )
    joined = lookup_join(
        df, store(ranks, "ranks"), [group_col, value_col], nulls_match=True
    )
    return joined.select(*df.columns, "rank", "share_at_or_below")


def compute_concentration(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute the ``size``, ``total``, ``median`` and ``gini`` of each group's positive values."""
    amount, count, below, above, size = map(
        col, (value_col, "count", "below", "above", "size")
    )
    total = F.sum(amount * count)
    is_middle_value = (2 * below <= size) & (2 * above <= size)
    return (
        _cumulative_value_counts(df.where(amount > 0), group_col, value_col)
        .groupBy(group_col, size)
        .agg(
            total.alias("total"),
            avg(when(is_middle_value, amount)).alias("median"),
            # In the sum of pairwise differences, a value is added once for each row below it and
            # subtracted once for each row above it.
            (F.sum(amount * count * (below - above)) / (size * total)).alias("gini"),
        )
    )


def _cumulative_value_counts(
    df: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Return each value's ``count``, the row counts ``below`` and ``above``, and group ``size``."""
    count = col("count")
    return (
        OrderedGroups.of(
            df.groupBy(group_col, value_col).count(), [group_col], value_col
        )
        .sums_around("below", "above", count)
        .rows.withColumn("size", col("below") + count + col("above"))
    )
