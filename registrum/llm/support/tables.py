"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    lit,
    struct,
    transform,
    xxhash64,
)

from registrum.operators.joins import HotKeys, find_hot_keys, lookup_join
from registrum.workspace import Stored, store

_STAGE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}
_MAX_ID = 2**63 - 1

# Below this many rows, sampling cannot distinguish hot keys from other keys.
_SMALLEST_SLICE = 300


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def id_sort_key(name: str = "doc_id") -> Column:
    """Return a non-null sort key for an id column, with null ids sorted last."""
    return coalesce(col(name).cast("long"), lit(_MAX_ID))


def document_key() -> Column:
    """Return a 64-bit fingerprint of id and text, to identify documents with non-unique ids."""
    return xxhash64(id_sort_key(), text_or_empty())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct is wrapped in a generator to block predicate pushdown, so the optimizer never
    duplicates the expensive expression in filters.
    """
    name = unique_column_name(df, "result")
    struct_df = df.withColumn(name, explode_outer(array(struct_col)))
    fields = struct_df.schema[name].dataType.names
    return struct_df.withColumns({field: col(name)[field] for field in fields}).drop(
        name
    )


def with_lookup(
    df: DataFrame, name: str, key: Column, lookup_df: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Left join on ``key`` and ``lookup_df``'s first column, adding the rest as struct ``name``."""
    aliases = [f"column_{index}" for index in range(len(df.columns))]
    keyed_df = df.select("*", key).toDF(*aliases, "key")
    entries_df = lookup_df.select(lookup_df[0], struct(*lookup_df.columns[1:])).toDF(
        "key", "found"
    )
    joined_df = lookup_join(
        keyed_df, entries_df, ["key"], "left", skew_of=replace(hot_keys, on=["key"])
    )
    return joined_df.select(*aliases, "found").toDF(*df.columns, name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it, even inside array functions."""
    return transform(array(value), body)[0]


def materialize_stage(df: DataFrame, label: str, **metrics: Column) -> Stored:
    """Materialize a DataFrame with ``store`` and have Spark clean up its shuffle files immediately.

    Arrow batches are kept small because each text sent to Python is copied several times off-heap.
    """
    conf = df.sparkSession.conf
    original_settings = {key: conf.get(key) for key in _STAGE_SETTINGS}
    try:
        for key, value in _STAGE_SETTINGS.items():
            conf.set(key, value)
        return store(df, label, **metrics)
    finally:
        for key, value in original_settings.items():
            conf.set(key, value)


def hint_sort_merge_join(table: Stored) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the corpus, regardless of its size.

    Spark's estimate uses the Parquet size, a poor predictor of the memory that position lists need.
    """
    return table.frame.hint("merge")


def detect_hot_keys(
    table: Stored | DataFrame, key: str, row_count: int | None = None
) -> HotKeys:
    """Find the values of ``key`` that have more rows than an average shuffle partition."""
    df, row_count = (
        (table.frame, table.row_count) if row_count is None else (table, row_count)
    )
    rows_per_partition = row_count // get_shuffle_partitions(df.sparkSession)
    return find_hot_keys(table, [key], max(rows_per_partition, _SMALLEST_SLICE))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
