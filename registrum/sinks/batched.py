"""Tables with idempotent batch writes, so interrupted or replayed batches are safe."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from registrum import filesystem
from registrum.operators.combining import create_empty_df
from registrum.sinks.layouts import PARQUET

_COMMIT_MARKER_PREFIX = "_FINISHED_BATCH_"


@dataclass(frozen=True)
class BatchedTable:
    """A merge-on-read table: a Parquet snapshot plus per-batch deltas, combined by ``merge``.

    Most batches write only a delta; every ``period``-th batch compacts into a new snapshot.
    Batches rotate through a fixed set of folders, so storage does not grow with the batch count.
    A DataFrame read from the table remains valid for at least two more batches.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    period: int = 1

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Commit the next batch (IDs start at 0), or overwrite the last batch on replay."""
        expected_id = self.next_batch_id()
        if batch_id not in (expected_id - 1, expected_id):
            raise ValueError(
                f"{self.folder} expects batch {expected_id}, not batch {batch_id}."
            )
        df = df.to(self.schema)
        if batch_id % self.period == 0:
            df = self.merge(df.union(self.entries(before=batch_id)))
        PARQUET.write(df, self._folder_of(batch_id))
        filesystem.touch(
            self.spark, f"{self._folder_of(batch_id)}/{_COMMIT_MARKER_PREFIX}{batch_id}"
        )

    def read(self) -> DataFrame:
        """Return the merged table as of the last committed batch."""
        return self.merge(self.entries(before=self.next_batch_id()))

    def entries(self, before: int) -> DataFrame:
        """Return the table's rows prior to batch ``before``, unmerged so filtering is cheap."""
        if before == 0:
            return create_empty_df(self.spark, self.schema)
        snapshot_batch_id = (before - 1) // self.period * self.period
        folders = map(self._folder_of, range(snapshot_batch_id, before))
        return self.spark.read.schema(self.schema).parquet(*folders)

    def next_batch_id(self) -> int:
        """Return the next batch ID, which equals the number of committed batches."""
        markers = filesystem.glob_names(
            self.spark, f"{self.folder}/*/{_COMMIT_MARKER_PREFIX}*"
        )
        return max(
            (int(name.removeprefix(_COMMIT_MARKER_PREFIX)) + 1 for name in markers),
            default=0,
        )

    def _folder_of(self, batch_id: int) -> str:
        return f"{self.folder}/slot-{batch_id % (self.period + 2)}"


def open_running_totals_table(
    spark: SparkSession, folder: str, schema: StructType
) -> BatchedTable:
    """Open a table that sums its last column (a count) across batches, keyed by the other columns.

    Keys whose total is zero are dropped.
    """
    *key_cols, count_col = schema.names

    def sum_counts(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(key_cols)
            .agg(F.sum(count_col).alias(count_col))
            .where(col(count_col) != 0)
        )

    return BatchedTable(spark, folder, schema, sum_counts)
