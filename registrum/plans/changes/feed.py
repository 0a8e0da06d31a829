"""Apply the establishment change data capture (CDC) feed.

Changes may be duplicated or arrive late. Results depend only on the set of changes, not on
arrival order: each establishment's changes are ordered by event time, then by change ID.
"""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from registrum import filesystem
from registrum.datasets import (
    CHANGE_ID,
    CHANGED_AT,
    DELETE,
    ESTABLISHMENT_KEY,
    ESTABLISHMENTS,
    OPERATION,
    PUBLISHED_AT,
)
from registrum.operators.combining import create_empty_df, stacked
from registrum.operators.deduplication import deduplicate_by_key
from registrum.operators.joins import lookup_join
from registrum.sinks.batched import BatchedTable
from registrum.sinks.register import publish_version, check_output_not_source
from registrum.sources.register import CHANGE_SCHEMA, Register
from registrum.workspace import resolve_output_folder, store

BATCHES_PER_SNAPSHOT = 16
LOG_FOLDER = "change-log"

_FILE_SCHEMA = (
    StructType()
    .add("name", "string")
    .add("length", "long")
    .add("modified", "timestamp")
)


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each establishment, including deletes."""
    return deduplicate_by_key(changes, ESTABLISHMENT_KEY, [CHANGED_AT, CHANGE_ID])


@dataclass(frozen=True)
class ChangeLog:
    """Log of the changes and feed files ingested into a version of the register.

    Deletes are kept as tombstones, so a late-arriving older change cannot restore a deleted row.
    """

    spark: SparkSession
    folder: str

    @property
    def is_empty(self) -> bool:
        return not self._batches.next_batch_id()

    def entries(self) -> DataFrame:
        """Return all logged changes, including the latest for each changed establishment."""
        return self._batches.entries(self._batches.next_batch_id())

    def add(self, changes: DataFrame) -> None:
        self._batches.add(changes, self._batches.next_batch_id())

    def news(self, changes: DataFrame) -> DataFrame:
        """Return the changes newer than the latest logged change for their establishment."""
        if self.is_empty:
            return changes
        sort_key = struct(CHANGED_AT, CHANGE_ID)
        latest_logged = (
            self.entries()
            .groupBy(*ESTABLISHMENT_KEY)
            .agg(F.max(sort_key).alias("logged"))
        )
        joined = lookup_join(
            changes, latest_logged, ESTABLISHMENT_KEY, "left", nulls_match=True
        )
        new_changes = joined.where(col("logged").isNull() | (sort_key > col("logged")))
        return store(new_changes.select(changes.columns), "new-changes").frame

    def files(self) -> DataFrame:
        """Return the feed files that have been fully ingested."""
        if not filesystem.exists(self.spark, f"{self.folder}/files"):
            return create_empty_df(self.spark, _FILE_SCHEMA)
        return self.spark.read.schema(_FILE_SCHEMA).parquet(f"{self.folder}/files")

    def add_files(self, files: DataFrame) -> None:
        new_files = files.select(_FILE_SCHEMA.names).subtract(self.files())
        new_files.write.parquet(f"{self.folder}/files", mode="append")

    @property
    def _batches(self) -> BatchedTable:
        snapshot_interval = BATCHES_PER_SNAPSHOT
        return BatchedTable(
            self.spark, self.folder, CHANGE_SCHEMA, latest_changes, snapshot_interval
        )


def apply_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` to the raw ``snapshot``, setting ``last_change_id`` on each changed row."""
    changed_keys = store(changes.select(*ESTABLISHMENT_KEY).distinct(), "changed-keys")
    unchanged = lookup_join(snapshot, changed_keys, ESTABLISHMENT_KEY, "left_anti")
    upserts = latest_changes(changes).where(col(OPERATION) != DELETE)
    changed = upserts.select(
        *ESTABLISHMENTS.columns, col(CHANGE_ID).alias("last_change_id")
    )
    return stacked([unchanged, changed])


def split_by_publication_time(changes: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the feed into ``num_batches`` consecutive, equal-length publication time intervals."""
    published_at = col(PUBLISHED_AT)
    micros = unix_micros(published_at)
    first, last = changes.agg(F.min(micros), F.max(micros)).first()
    if first is None:
        return []
    bounds = (
        first + (last + 1 - first) * index // num_batches
        for index in range(num_batches + 1)
    )
    intervals = pairwise(timestamp_micros(lit(bound)) for bound in bounds)
    return [
        changes.where((published_at >= start) & (published_at < end))
        for start, end in intervals
    ]


def establishments_apply_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Incrementally update the establishment table, ingesting the change feed in batches.

    The ``change-log`` folder is published with each version and the next run resumes from it, so
    successive runs give the same result as a single run over the full feed. Only unprocessed files
    are read, and reprocessing one, e.g. after an interruption, is idempotent. The large
    establishment table is written once per run.
    """
    register = Register(spark, data_dir)
    check_output_not_source(register, output_dir)
    previous_log = ChangeLog(spark, f"{data_dir}/{LOG_FOLDER}")
    log = ChangeLog(spark, resolve_output_folder(spark, output_dir, LOG_FOLDER))
    if not previous_log.is_empty:
        log.add(log.news(previous_log.entries()))
        log.add_files(previous_log.files())

    files = register.change_files
    # Safe to collect: Spark would list at least this many paths to plan a scan of the feed.
    new_files = (
        files.join(log.files(), _FILE_SCHEMA.names, "left_anti")
        .select("path")
        .collect()
    )
    if new_files:
        incoming = spark.read.schema(CHANGE_SCHEMA).parquet(
            *(file.path for file in new_files)
        )
        for batch in split_by_publication_time(log.news(incoming), batches):
            log.add(batch)
        log.add_files(files)
    current = apply_changes(register.raw(ESTABLISHMENTS), log.entries())
    return publish_version(current, ESTABLISHMENTS, register, output_dir)
