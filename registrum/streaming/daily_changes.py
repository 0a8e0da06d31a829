"""Daily counts over the change feed, which contains duplicate and late-arriving changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructType

from registrum.datasets import CHANGE_ID, CHANGED_AT, OPERATION, PUBLISHED_AT
from registrum.functions.conversions import to_utc_date
from registrum.operators.deduplication import deduplicate_within_batches
from registrum.sinks.batched import BatchedTable, open_running_totals_table
from registrum.sources.register import Register
from registrum.streaming.running import run_available_now, for_each_batch
from registrum.workspace import resolve_output_folder

LATE_AFTER_MICROSECONDS = 24 * 3600 * 10**6

TOTALS_SCHEMA = (
    StructType()
    .add("change_day", DateType())
    .add(OPERATION, StringType())
    .add("is_late", BooleanType())
    .add("changes", LongType())
)


def build_daily_counts_writer(changes_df: DataFrame, folder: str) -> DataStreamWriter:
    """Build a writer that counts each change once by UTC event date, even if late or duplicated.

    Duplicates can arrive at any time, so the state store keeps every change ID and there is no
    watermark. Each micro-batch adds only previously unseen changes to the totals.
    """
    publish_delay = unix_micros(PUBLISHED_AT) - unix_micros(CHANGED_AT)
    events_df = changes_df.select(
        CHANGE_ID,
        to_utc_date(CHANGED_AT).alias("change_day"),
        OPERATION,
        (publish_delay > LATE_AFTER_MICROSECONDS).alias("is_late"),
    )
    deduplicated_df = deduplicate_within_batches(
        events_df, [CHANGE_ID], [CHANGE_ID]
    ).dropDuplicates([CHANGE_ID])

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        _open_totals_table(batch_df.sparkSession, folder).add(
            batch_df.withColumn("changes", lit(1)), batch_id
        )

    return for_each_batch(deduplicated_df, folder, update_totals)


def read_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read change counts per day and operation, and how many were published over 24 hours late."""
    late_changes = when(col("is_late"), col("changes")).otherwise(0)
    per_day = _open_totals_table(spark, folder).read().groupBy("change_day", OPERATION)
    return per_day.agg(
        F.sum("changes").alias("changes"), F.sum(late_changes).alias("late_changes")
    )


def stream_daily_changes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count register changes per day from a feed with duplicate and late-arriving changes.

    Each change is counted once, on its UTC event date. ``late_changes`` counts those published more
    than 24 hours after their event time.
    """
    folder = resolve_output_folder(spark, output_dir, "daily-changes")
    run_available_now(
        spark,
        build_daily_counts_writer(Register(spark, data_dir).change_stream(), folder),
    )
    return read_daily_counts(spark, folder)


def _open_totals_table(spark: SparkSession, folder: str) -> BatchedTable:
    return open_running_totals_table(spark, f"{folder}/counts", TOTALS_SCHEMA)
