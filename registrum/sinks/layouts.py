"""File layouts for published tables. Each layout supports a write/read round trip."""

from dataclasses import dataclass
from math import ceil
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, grouping, lit
from pyspark.sql.types import StructType

from registrum.functions.delimited import CSV_OPTIONS
from registrum.sinks.single_file import (
    can_write_in_parallel,
    write_concatenated,
    write_in_parallel,
)

# Spark's CSV writer trims whitespace by default.
_FORMAT_OPTIONS = {
    "csv": {
        **CSV_OPTIONS,
        "header": True,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "parquet": {},
}


@dataclass(frozen=True)
class Layout:
    """An output file format and partitioning strategy.

    ``single_file`` output is written in parallel on mounted file systems and on stores that support
    file concatenation, such as HDFS. Elsewhere it is written by one task, so use it for exports
    that require a single file, not for bulk storage. CSV fields and partition folder names do not
    distinguish empty strings from nulls; both read back as null.

    Rows are rebalanced on ``partition_by`` to avoid small files. With ``common_share``, partition
    values holding at least that fraction of the rows are written without a shuffle instead. This
    scans the input multiple times, so it must come from a materialized table.
    """

    format: Literal["csv", "parquet"] = "parquet"
    single_file: bool = False
    partition_by: str | None = None
    common_share: float | None = None

    def write(
        self, df: DataFrame, folder: str, parts_folder: str | None = None
    ) -> None:
        """Overwrite the whole folder with ``df``, removing any files left by incomplete writes.

        ``parts_folder`` is an existing multi-file output with the same rows and format. On a
        mounted file system, its part files are reused to build single-file output.
        """
        options = _FORMAT_OPTIONS[self.format]
        is_unpartitioned_single_file = self.single_file and not self.partition_by
        if is_unpartitioned_single_file and can_write_in_parallel(
            df.sparkSession, folder
        ):
            write_in_parallel(df, folder, self.format, parts_folder, **options)
            return
        if is_unpartitioned_single_file and write_concatenated(
            df, folder, self.format, **options
        ):
            return
        writer = self._arranged(df).write.format(self.format).mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by)
        writer.options(partitionOverwriteMode="static", **options).save(folder)

    def read(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        **options: str | bool
    ) -> DataFrame:
        """Read an output with an explicit schema, so partition value ``01`` is not inferred as 1.

        Pass ``multiLine=True`` for CSV whose values contain line breaks.
        """
        reader = spark.read.format(self.format).options(
            **_FORMAT_OPTIONS[self.format], **options
        )
        return reader.schema(schema).load(folder).select(schema.names)

    def publish(self, df: DataFrame, folder: str) -> DataFrame:
        """Write ``df`` and return the written table."""
        self.write(df, folder)
        return self.read(df.sparkSession, folder, df.schema)

    def _arranged(self, df: DataFrame) -> DataFrame:
        if self.single_file:
            # Unlike coalesce, repartition preserves upstream parallelism.
            return df.repartition(1)
        if self.partition_by and self.common_share:
            is_frequent = _is_frequent_category(
                df, self.partition_by, self.common_share
            )
            infrequent_df = df.where(~is_frequent).hint("rebalance", self.partition_by)
            return df.where(is_frequent).union(infrequent_df)
        if self.partition_by:
            # Rebalancing coalesces small partitions and splits skewed ones across tasks.
            return df.hint("rebalance", self.partition_by)
        return df


def _is_frequent_category(
    df: DataFrame, category_col: str, min_fraction: float
) -> Column:
    """Build a predicate for categories, including null, with at least ``min_fraction`` of rows."""
    values = df.select(col(category_col).alias("value"))
    counts = values.rollup("value").agg(count("*").alias("size"), grouping("value"))
    # The grand total sorts first, and at most 1 / min_fraction categories can meet the threshold.
    top_counts = counts.orderBy(desc("size")).take(1 + ceil(1 / min_fraction))
    is_frequent = lit(False)
    for value, row_count, is_total in top_counts:
        if not is_total and row_count >= min_fraction * top_counts[0].size:
            is_frequent |= col(category_col).eqNullSafe(value)
    return is_frequent


PARQUET = Layout("parquet")
