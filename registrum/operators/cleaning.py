"""Convert raw dataset columns to their target types and add derived columns."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from registrum.datasets import Dataset
from registrum.functions.conversions import to_amount, to_day


@cache
def conversions(dataset: Dataset) -> Mapping[str, Column]:
    """Return the type conversion expression for each of the dataset's amount and date columns."""
    amount_exprs = {name: to_amount(name) for name in dataset.amounts}
    return amount_exprs | {name: to_day(name) for name in dataset.dates}


def clean(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Convert the amount and date columns. Invalid values become null; no rows are dropped."""
    return df.withColumns(dict(conversions(dataset)))


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like ``withColumn``, but evaluate ``expr`` once per row even if a later filter uses it.

    The optimizer inlines a column's expression into each downstream filter; an explode blocks this.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))
