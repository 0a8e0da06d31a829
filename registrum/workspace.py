"""Intermediate tables on shared storage.

Jobs truncate their lineage by writing Parquet under ``spark.checkpoint.dir``. These tables survive
executor loss, and their measured size determines the join strategy.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructType,
    TimestampType,
)

from registrum.filesystem import hadoop_path

# Memory overhead per value, excluding string data: its slot, padding and share of a hash table.
_BYTES_PER_VALUE = 16
_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)

_RUN_FOLDER = f"registrum-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Stored:
    """A materialized intermediate table with the statistics collected while writing it."""

    frame: DataFrame
    row_count: int
    column_bytes: tuple[int, ...]
    metrics: dict
    _folder_name: str

    @property
    def uncompressed_bytes(self) -> int:
        """The estimated in-memory size of the table."""
        return sum(self.column_bytes)

    def select(self, *names: str) -> "Stored":
        """Return a view of the given columns."""
        sizes = dict(zip(self.frame.columns, self.column_bytes))
        column_bytes = tuple(sizes[name] for name in names)
        return replace(self, frame=self.frame.select(*names), column_bytes=column_bytes)

    def where(self, condition: Column | str) -> "Stored":
        """Return a filtered view, for which the statistics are upper bounds."""
        return replace(self, frame=self.frame.where(condition))

    def renamed(self, *names: str) -> "Stored":
        """Return a view with the columns renamed by position."""
        return replace(self, frame=self.frame.toDF(*names))

    def union(self, other: "Stored") -> "Stored":
        """Return a union view that keeps duplicates. Discarding it deletes only this table."""
        sizes = tuple(map(sum, zip(self.column_bytes, other.column_bytes)))
        union_df = self.frame.union(other.frame)
        row_count = self.row_count + other.row_count
        return replace(self, frame=union_df, row_count=row_count, column_bytes=sizes)

    def discard(self) -> None:
        """Delete the table's files. Call this only when nothing will read them again."""
        _delete_scratch_entry(self.frame.sparkSession, self._folder_name)


def store(df: DataFrame, label: str, **metrics: Column) -> Stored:
    """Write ``df`` to a new scratch table; ``metrics`` are aggregates observed during the write."""
    spark = df.sparkSession
    name = unique_name(label)
    folder = f"{_run_folder(spark)}/{name}"
    aggregates = {
        "row_count": count("*"),
        "text_bytes": _text_bytes(df.schema),
        **metrics,
    }
    observation = Observation()
    observed_df = df.observe(
        observation, *(column.alias(key) for key, column in aggregates.items())
    )
    observed_df.write.parquet(folder)

    stats = dict(observation.get)
    row_count = stats.pop("row_count")
    sizes = tuple(
        (text_bytes or 0) + row_count * _BYTES_PER_VALUE
        for text_bytes in stats.pop("text_bytes")
    )
    return Stored(
        spark.read.schema(df.schema).parquet(folder), row_count, sizes, stats, name
    )


def has_scratch(spark: SparkSession) -> bool:
    """Whether there is scratch space; a cluster without ``spark.checkpoint.dir`` has none."""
    try:
        return bool(_shared_folder(spark))
    except RuntimeError:
        return False


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in this run's scratch space."""
    return f"{_run_folder(spark)}/{unique_name(label)}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield an unused path in this run's scratch space and delete it on exit."""
    name = unique_name(label)
    try:
        yield f"{_run_folder(spark)}/{name}"
    finally:
        _delete_scratch_entry(spark, name)


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, name: str
) -> str:
    """Return the output path for ``name`` under ``output_dir``, falling back to scratch space."""
    return f"{output_dir}/{name}" if output_dir else new_scratch_path(spark, name)


def clear_scratch(spark: SparkSession) -> None:
    """Remove everything this run wrote to scratch space; call it after using the last result."""
    _delete_scratch_entry(spark, "")


def unique_name(label: str) -> str:
    """Generate a unique folder name prefixed with ``label``."""
    return f"{label}-{uuid.uuid4().hex[:12]}"


def _text_bytes(schema: StructType) -> Column:
    """Build an aggregate of each column's total string length in bytes; 0 for fixed-width types."""
    size_exprs = (
        (
            "0"
            if isinstance(field.dataType, _FIXED_WIDTH_TYPES)
            else f"sum(octet_length(cast(`{field.name}` AS string)))"
        )
        for field in schema
    )
    return expr(f"array({', '.join(size_exprs)})")


def _delete_scratch_entry(spark: SparkSession, name: str) -> None:
    filesystem, path = hadoop_path(spark, f"{_run_folder(spark)}/{name}")
    filesystem.delete(path, True)


def _run_folder(spark: SparkSession) -> str:
    return f"{_shared_folder(spark).rstrip('/')}/{_RUN_FOLDER}"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _local_folder()


@cache
def _local_folder() -> str:
    """Return a local temporary folder, which is sufficient when Spark runs in local mode."""
    folder = tempfile.mkdtemp(prefix="registrum-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return Path(folder).as_uri()
