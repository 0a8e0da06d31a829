"""Skew-aware equi-joins that salt hot keys to distribute them across tasks.

Adaptive query execution cannot split a skewed partition when the other side has just been
aggregated on the join key, which is the usual case here. These joins sample the input first and
salt only the hot keys, falling back to a regular join if there are none. Sampling only affects
partitioning, so the result is always identical to that of a regular join.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from registrum.concurrency import map_concurrently
from registrum.workspace import Stored, store

# Target rows per task for a single key: SLICE_ROWS when each row has one match, TILE_ROWS when
# each has many.
SLICE_ROWS = 50_000
TILE_ROWS = 5_000

SAMPLE_FRACTION = 0.01
MAX_SALT_BUCKETS = 16_384

# Caps the hot key list (16 bytes per key). Any key beyond the cap has under 0.01% of the rows.
MAX_HOT_KEYS = 10_000

BROADCAST_BYTES = 32 * 1024**2

_KEY_HASH = "_key_hash"
_GROUP_HASH = "_group_hash"
_SLICES = "_slices"
_LEFT_SLICE = "_left_slice"
_RIGHT_SLICE = "_right_slice"
_UNHASHABLE_TYPE_PATTERN = re.compile(r"\bmap<|\bvariant\b")

Table = DataFrame | Stored


@dataclass(frozen=True)
class HotKeys:
    """Join keys with too many rows for one task, and the number of salt buckets for each."""

    on: Sequence[str]
    slices: DataFrame | None

    def __bool__(self) -> bool:
        return self.slices is not None

    def scatter(
        self, rows: DataFrame, name: str, spread_by: Sequence[str] | None
    ) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        Exact duplicates are distributed by input partition ID. Neither that ID nor the hashed
        values depend on row order, so a retried task assigns the same salts.
        """
        hashable_cols = [
            column
            for column, dtype in rows.dtypes
            if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
        ]
        hash_cols = [
            column
            for column in hashable_cols
            if spread_by is None or column in spread_by
        ]
        salt_hash = F.hash(*self.on, *hash_cols).cast("long") + spark_partition_id()
        return self._add(rows, name, pmod(salt_hash, self._slice_count()))

    def replicate(self, rows: DataFrame, name: str) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        return self._add(rows, name, explode(sequence(lit(0), self._slice_count() - 1)))

    def _add(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        is_hot_key = xxhash64(*self.on) == col(_KEY_HASH)
        joined_df = rows.join(broadcast(self.slices), is_hot_key, "left")
        return joined_df.withColumn(name, value).drop(_KEY_HASH, _SLICES)

    @staticmethod
    def _slice_count() -> Column:
        return coalesce(_SLICES, lit(1))


def find_hot_keys(
    rows: Table, on: Sequence[str], slice_rows: int | None = None
) -> HotKeys:
    """Estimate from a sample which keys, including null, have more than ``slice_rows`` rows."""
    slice_rows = slice_rows or SLICE_ROWS
    if isinstance(rows, Stored) and rows.row_count <= slice_rows:
        return HotKeys(on, None)
    df = _as_dataframe(rows)
    num_buckets = ceil(col("count") / (SAMPLE_FRACTION * slice_rows))
    hot_keys = (
        df.select(*on)
        .sample(fraction=SAMPLE_FRACTION, seed=0)
        .groupBy(xxhash64(*on).alias(_KEY_HASH))
        .count()
        .where(num_buckets > 1)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
        .select(_KEY_HASH, least(num_buckets, lit(MAX_SALT_BUCKETS)).alias(_SLICES))
        .toArrow()
    )
    return HotKeys(
        on, df.sparkSession.createDataFrame(hot_keys) if hot_keys.num_rows else None
    )


def lookup_join(
    rows: Table,
    lookup_table: Table,
    on: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    skew_of: Table | HotKeys | None = None,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``lookup_table`` with few rows per key.

    The lookup table is broadcast if it is materialized and small enough; otherwise hot keys are
    salted. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If ``rows`` is expensive
    to compute, use ``skew_of`` to pass another table to sample, or precomputed hot keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A lookup join cannot keep unmatched right rows, as '{how}' would."
        )
    left, right = _align_join_key_types(rows, lookup_table, on)
    join_fn = null_safe_join if nulls_match else DataFrame.join
    if (
        how == "left_anti"
        and isinstance(lookup_table, Stored)
        and not lookup_table.row_count
    ):
        return _select_join_keys_first(left, on)
    if fits_in_broadcast(lookup_table):
        return join_fn(left, broadcast(right), list(on), how)
    skew_source = rows if skew_of is None else skew_of
    hot_keys = (
        skew_source
        if isinstance(skew_source, HotKeys)
        else find_hot_keys(skew_source, on)
    )
    if not hot_keys:
        return join_fn(left, right, list(on), how)
    left = hot_keys.scatter(left, _LEFT_SLICE, None)
    right = hot_keys.replicate(right, _LEFT_SLICE)
    return join_fn(left, right, [*on, _LEFT_SLICE], how).drop(_LEFT_SLICE)


def tiled_join(
    left: Table,
    right: Table,
    on: Sequence[str],
    *,
    spread_by: Sequence[str] | None = None,
    most_rows: int | None = None,
) -> DataFrame:
    """Inner join two tables that may both be skewed, salting each side's hot keys.

    ``spread_by`` lists the columns hashed to compute the salt. It defaults to all columns, which
    prevents column pruning. ``most_rows`` is a known upper bound on the rows per key on either
    side; if it is low enough to rule out hot keys, neither side is sampled.
    """
    input_dfs = _align_join_key_types(left, right, on)
    left_hot_keys = right_hot_keys = HotKeys(on, None)
    if most_rows is None or most_rows > TILE_ROWS:
        left_hot_keys, right_hot_keys = map_concurrently(
            input_dfs[0].sparkSession,
            lambda table: find_hot_keys(table, on, TILE_ROWS),
            (left, right),
        )
    left, right = (df.dropna(subset=list(on)) for df in input_dfs)
    salt_cols = []
    if left_hot_keys:
        left = left_hot_keys.scatter(left, _LEFT_SLICE, spread_by)
        right = left_hot_keys.replicate(right, _LEFT_SLICE)
        salt_cols.append(_LEFT_SLICE)
    if right_hot_keys:
        right = right_hot_keys.scatter(right, _RIGHT_SLICE, spread_by)
        left = right_hot_keys.replicate(left, _RIGHT_SLICE)
        salt_cols.append(_RIGHT_SLICE)
    if left_hot_keys and right_hot_keys:
        # Use a sort-merge join: small inputs can produce a large result, which a broadcast join
        # would concentrate in a few tasks.
        right = right.hint("merge")
    return left.join(right, [*on, *salt_cols]).drop(*salt_cols)


def prefilter_groups(rows: DataFrame, keys: Sequence[str], having: Column) -> DataFrame:
    """Filter ``rows`` to the groups that may satisfy the aggregate condition ``having``.

    The condition is evaluated per key hash, so later steps avoid shuffling the many wide rows in
    single-row groups. It must be monotonic: like ``count > 1``, it stays true as rows are added.
    There are then no false negatives, but hash collisions can cause very rare false positives.
    """
    hashed_df = rows.withColumn(_GROUP_HASH, xxhash64(*keys))
    groups_df = hashed_df.groupBy(_GROUP_HASH).agg(having.alias("qualifies"))
    qualifying_hashes = store(
        groups_df.where("qualifies").select(_GROUP_HASH), "group-hashes"
    )
    return lookup_join(hashed_df, qualifying_hashes, [_GROUP_HASH], "left_semi").drop(
        _GROUP_HASH
    )


def fits_in_broadcast(table: Table) -> bool:
    """Return whether the table is materialized and small enough, and broadcasts are enabled."""
    if not isinstance(table, Stored) or table.uncompressed_bytes > BROADCAST_BYTES:
        return False
    threshold = table.frame.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    )
    return not threshold.startswith("-")


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality. The join keys appear once, as the leading columns."""
    aliases = {name: f"_right_{name}" for name in on}
    condition = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    joined_df = left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
    return _select_join_keys_first(joined_df, on)


def _select_join_keys_first(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    return rows.select(*on, *(name for name in rows.columns if name not in on))


def _as_dataframe(table: Table) -> DataFrame:
    return table.frame if isinstance(table, Stored) else table


def _align_join_key_types(
    left: Table, right: Table, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Validate that the join key types match, and return both sides as DataFrames.

    Equal values of different types hash differently, so they would be salted inconsistently.
    """
    left = _as_dataframe(left)
    right = _as_dataframe(right)
    for name in on:
        if left.schema[name].simpleString() != right.schema[name].simpleString():
            raise TypeError(f"Join key {name} must have the same type on both sides.")
    return left, right
