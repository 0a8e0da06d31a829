"""Deduplicate rows by key."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from registrum.operators.joins import fits_in_broadcast, lookup_join
from registrum.workspace import store

BATCH_ID = "batch_id"

# Approximate number of shards per shuffle partition. A Python worker loads one shard at a time.
SHARDS_PER_PARTITION = 16

_KEY_HASH, _PLACE = "_hashed_key", "_place"


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the last row per key when sorted by ``order_by`` ascending, nulls first.

    Ties are broken deterministically by the greatest values in column order. Partial aggregation
    means each task shuffles one row per key, regardless of the number of duplicates.
    """
    value_cols = [name for name in df.columns if name not in keys]
    sort_key = struct(struct(*order_by).alias("_rank"), *value_cols)
    max_per_key = df.groupBy(*keys).agg(F.max(sort_key).alias("_winner"))
    return max_per_key.select(*keys, "_winner.*").select(df.columns)


def drop_sparse_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Like ``deduplicate_by_key``, optimized for a wide materialized table with mostly unique keys.

    If the duplicate keys fit in a broadcast, only their rows are sorted and shuffled.
    """
    hashed = df.withColumn(_KEY_HASH, xxhash64(*keys))
    key_counts = hashed.groupBy(_KEY_HASH).count()
    duplicate_keys = store(
        key_counts.where(col("count") > 1).select(_KEY_HASH), "repeated-keys"
    )
    if not fits_in_broadcast(duplicate_keys):
        return deduplicate_by_key(df, keys, order_by)
    unique_df = lookup_join(hashed, duplicate_keys, [_KEY_HASH], "left_anti").drop(
        _KEY_HASH
    )
    duplicates_df = lookup_join(hashed, duplicate_keys, [_KEY_HASH], "left_semi").drop(
        _KEY_HASH
    )
    return unique_df.union(deduplicate_by_key(duplicates_df, keys, order_by))


def deduplicate_within_batches(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key, sorted by ``order_by``, within each Arrow batch.

    Stateful streaming operators have no map-side combine, so this reduces their hot-key skew.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_get_last_per_key(batch, keys, order_by) for batch in batches)

    return df.mapInArrow(deduplicate, df.schema)


def deduplicate_micro_batches(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key, sorted by ``order_by``, in each micro-batch and add ``BATCH_ID``.

    Unlike an aggregation this is stateless, so the stream can still be aggregated downstream.
    """
    num_partitions = int(stream.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_id = pmod(xxhash64(*keys), lit(num_partitions * SHARDS_PER_PARTITION))

    def deduplicate_shard(table: pa.Table) -> pa.Table:
        batch_id = int(TaskContext.get().getLocalProperty("streaming.sql.batchId"))
        deduplicated = _get_last_per_key(table, keys, order_by)
        return deduplicated.append_column(
            BATCH_ID, pa.repeat(batch_id, len(deduplicated))
        )

    schema = StructType([*stream.schema, StructField(BATCH_ID, LongType())])
    return stream.groupBy(shard_id).applyInArrow(deduplicate_shard, schema)


def _get_last_per_key(
    table: pa.RecordBatch | pa.Table, keys: Sequence[str], order_by: Sequence[str]
) -> pa.RecordBatch | pa.Table:
    sorted_rows = table.sort_by(
        [(name, "ascending") for name in order_by], null_placement="at_start"
    )
    indexed_keys = pa.table(sorted_rows.select(list(keys))).append_column(
        _PLACE, [np.arange(len(sorted_rows))]
    )
    last_indices = indexed_keys.group_by(list(keys), use_threads=False).aggregate(
        [(_PLACE, "max")]
    )
    return sorted_rows.take(last_indices[f"{_PLACE}_max"].to_numpy())
