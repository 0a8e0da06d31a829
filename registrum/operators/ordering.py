"""Row numbers, running sums and lag/lead values for groups too large for one window partition.

Rows are range-partitioned into consecutive chunks. Each chunk is processed independently and
then combined with an aggregate of the preceding chunks. The chunks are materialized first,
because range boundaries are sampled and both passes must use the same ones.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    xxhash64,
)

from registrum.operators.joins import lookup_join, null_safe_join
from registrum.workspace import store

_CHUNK = "_chunk"
_PLACE = "_place"
_CARRIED = "_carried"
_TIE_BREAK = "_tie_break"

SortDirection = Callable[[str], Column]


def numbered(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Prepend a consecutive, 1-based row number in ``order_by`` order, breaking ties arbitrarily.

    This takes one shuffle, which distributes ties and exact duplicates across several chunks.
    """
    sorted_df = (
        df.withColumn(_TIE_BREAK, xxhash64(spark_partition_id(), *df.columns))
        .repartitionByRange(*order_by, _TIE_BREAK)
        .sortWithinPartitions(*order_by)
        .select(*df.columns, spark_partition_id().alias(_CHUNK))
    )
    return with_row_number_by_chunk(sorted_df, _CHUNK, output_col)


def with_row_number_by_chunk(
    df: DataFrame, chunk_col: str, output_col: str
) -> DataFrame:
    """Like ``numbered``, but without a shuffle, for rows already sorted within each chunk.

    A chunk is a contiguous run of rows in one partition, such as a file split. ``chunk_col`` is
    dropped from the result. Only the chunk sizes are processed in a single task.
    """
    row_id, size = col(_PLACE), col("size")
    chunks = store(df.withColumn(_PLACE, monotonically_increasing_id()), "numbered")
    sizes_df = chunks.frame.groupBy(chunk_col).agg(
        count("*").alias("size"), F.min(row_id).alias(_PLACE)
    )
    preceding_count = F.sum(size).over(Window.orderBy(chunk_col)) - size
    offsets = store(
        sizes_df.select(chunk_col, (preceding_count + 1 - row_id).alias(_CARRIED)),
        "offsets",
    )
    row_number = (col(_CARRIED) + row_id).alias(output_col)
    return (
        lookup_join(chunks, offsets, [chunk_col])
        .select(row_number, *df.columns)
        .drop(chunk_col)
    )


@dataclass(frozen=True)
class _RunningAggregate:
    """A running aggregate: its window function, per-chunk aggregate and merge function."""

    value: Column
    direction: SortDirection
    fold: Callable[[Column], Column]
    summary: Column
    merge: Callable[..., Column]

    def over(self, value: Column, keys: Sequence[str], order_col: str) -> Column:
        window = Window.partitionBy(*keys).orderBy(self.direction(order_col))
        return self.fold(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys``. The ``order`` column must be unique and non-null in each group."""

    _chunks: DataFrame
    keys: Sequence[str]
    order: str
    split: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_col: str, *, split: bool = True
    ) -> "OrderedGroups":
        """Split ``df`` into chunks. ``split=False`` uses plain windows, for small groups only."""
        if split:
            partitioned_df = df.repartitionByRange(*keys, order_col)
            df = store(
                partitioned_df.withColumn(_CHUNK, spark_partition_id()), "ordered"
            ).frame
        return cls(df, keys, order_col, split)

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self._chunks.drop(_CHUNK)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows without repartitioning."""
        return replace(self, _chunks=self._chunks.where(condition))

    def sum_before(self, output_col: str, value: Column) -> "OrderedGroups":
        """Add the sum of ``value`` over the group's preceding rows, or 0 if there are none."""
        return self._scan({output_col: _running_sum(value, asc)})

    def sums_around(
        self, before_col: str, after_col: str, value: Column
    ) -> "OrderedGroups":
        """Add the sums of ``value`` over the group's preceding and following rows in one pass."""
        return self._scan(
            {before_col: _running_sum(value, asc), after_col: _running_sum(value, desc)}
        )

    def last_before(self, output_col: str, value: Column) -> "OrderedGroups":
        """Add the last non-null ``value`` from the group's preceding rows."""
        return self._nearest(output_col, value, asc, max_by)

    def first_after(self, output_col: str, value: Column) -> "OrderedGroups":
        """Add the first non-null ``value`` from the group's following rows."""
        return self._nearest(output_col, value, desc, min_by)

    def _nearest(
        self,
        output_col: str,
        value: Column,
        direction: SortDirection,
        agg_fn: Callable[..., Column],
    ) -> "OrderedGroups":
        summary = agg_fn(value, when(value.isNotNull(), col(self.order)))
        last_non_null = partial(last, ignorenulls=True)
        return self._scan(
            {
                output_col: _RunningAggregate(
                    value, direction, last_non_null, summary, coalesce
                )
            }
        )

    def _scan(self, aggregates: dict[str, _RunningAggregate]) -> "OrderedGroups":
        """Compute running aggregates within each chunk and merge in those of preceding chunks."""
        if not self.split:
            result_exprs = {
                name: agg.merge(agg.over(agg.value, self.keys, self.order))
                for name, agg in aggregates.items()
            }
            return replace(self, _chunks=self._chunks.withColumns(result_exprs))
        chunk_keys = [_CHUNK, *self.keys]
        carry_aggs = {f"{_CARRIED}_{name}": agg for name, agg in aggregates.items()}
        carry_exprs = {
            name: agg.over(col(name), self.keys, _CHUNK)
            for name, agg in carry_aggs.items()
        }
        # At most one group spans each chunk boundary, so this has about one row per chunk.
        carry_df = (
            self._chunks.groupBy(*chunk_keys)
            .agg(*(agg.summary.alias(name) for name, agg in carry_aggs.items()))
            .withColumns(carry_exprs)
            .dropna(how="all", subset=list(carry_aggs))
        )
        result_exprs = (
            agg.merge(
                agg.over(agg.value, chunk_keys, self.order), col(carry_col)
            ).alias(name)
            for name, (carry_col, agg) in zip(aggregates, carry_aggs.items())
        )
        joined_df = null_safe_join(
            self._chunks, broadcast(carry_df), chunk_keys, "left"
        )
        return replace(
            self, _chunks=joined_df.select(*self._chunks.columns, *result_exprs)
        )


def _running_sum(value: Column, direction: SortDirection) -> _RunningAggregate:
    def merge_sums(*partial_sums: Column) -> Column:
        return sum(coalesce(partial_sum, lit(0)) for partial_sum in partial_sums)

    return _RunningAggregate(value, direction, F.sum, F.sum(value), merge_sums)
