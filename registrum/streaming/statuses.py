"""Track the current status of changed establishments, with live counts by state and status."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    lpad,
    nvl,
    struct,
    substr,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.internal import InternalFunction
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from registrum.datasets import (
    CHANGE_ID,
    CHANGED_AT,
    DELETE,
    ESTABLISHMENT_KEY,
    OPERATION,
    STATE,
    STATUS,
)
from registrum.operators.deduplication import (
    BATCH_ID,
    deduplicate_micro_batches,
    deduplicate_within_batches,
)
from registrum.sinks.batched import BatchedTable, open_running_totals_table
from registrum.sources.register import CHANGE_SCHEMA, Register
from registrum.streaming.running import run_available_now, for_each_batch
from registrum.workspace import resolve_output_folder

COUNT_SCHEMA = StructType(
    [
        CHANGE_SCHEMA[STATE],
        CHANGE_SCHEMA[STATUS],
        StructField("establishments", LongType()),
    ]
)

# Change fields kept in the state store. A serialized change starts with its zero-padded timestamp
# and ID, so an establishment's latest change is the lexicographically greatest string.
_STATE_SCHEMA = StructType(
    [CHANGE_SCHEMA[name] for name in (CHANGE_ID, OPERATION, STATE, STATUS)]
)
_NUMBER_WIDTH = 20


def read_latest_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Read each changed establishment's latest change from the state store, including deletes."""
    state_df = spark.read.format("statestore").load(f"{folder}/checkpoint")
    return state_df.select(
        "key.*", inline(array(_deserialize_change("value.max.change")))
    )


def open_status_counts_table(spark: SparkSession, folder: str) -> BatchedTable:
    """Open the table counting changed, non-deleted establishments by state and current status."""
    return open_running_totals_table(spark, f"{folder}/counts", COUNT_SCHEMA)


def build_current_status_writer(changes_df: DataFrame, folder: str) -> DataStreamWriter:
    """Build the writer that feeds ``read_latest_statuses`` and ``open_status_counts_table``.

    The state store holds each establishment's latest change, so a micro-batch reads and writes only
    the affected keys. A newer change decrements the old group's count and increments the new one's.
    Each micro-batch is deduplicated to one change per establishment, so if that change becomes the
    latest, the second latest is the one under which the establishment was previously counted.
    """
    serialized_df = changes_df.select(
        *ESTABLISHMENT_KEY, _serialize_change().alias("change")
    )
    reduced_df = deduplicate_within_batches(
        serialized_df, ESTABLISHMENT_KEY, ["change"]
    )
    deduplicated_df = deduplicate_micro_batches(
        reduced_df, ESTABLISHMENT_KEY, ["change"]
    )
    latest_changes_df = deduplicated_df.groupBy(*ESTABLISHMENT_KEY).agg(
        F.max(struct("change", BATCH_ID)).alias("last"),
        _second_largest("change").alias("left"),
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        latest = col("last")
        transitions_df = batch_df.where(latest[BATCH_ID] == batch_id).withColumn(
            "entered", latest["change"]
        )
        count_delta = (
            when(col("move") == "left", -1).otherwise(1).alias("establishments")
        )
        unpivoted_df = transitions_df.unpivot(
            [], ["left", "entered"], "move", "change"
        ).dropna()
        deltas_df = unpivoted_df.select(
            inline(array(_deserialize_change("change"))), count_delta
        )
        non_deleted_df = deltas_df.where(col(OPERATION) != DELETE)
        open_status_counts_table(batch_df.sparkSession, folder).add(
            non_deleted_df, batch_id
        )

    return for_each_batch(latest_changes_df, folder, update_counts)


def stream_current_status(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain a live count of changed establishments by state and current status.

    Each establishment is counted according to its latest change, and excluded once it is deleted.
    """
    folder = resolve_output_folder(spark, output_dir, "current-status")
    run_available_now(
        spark,
        build_current_status_writer(Register(spark, data_dir).change_stream(), folder),
    )
    return open_status_counts_table(spark, folder).read()


def _second_largest(column: str) -> Column:
    """Aggregate to the second largest value, including duplicates, or null if there is only one."""
    # Unlike the public collect_list, this keeps two values per key regardless of history length.
    return get(InternalFunction.collect_top_k(col(column), 2, reverse=False), 1)


def _serialize_change() -> Column:
    def to_sortable_string(number: Column) -> Column:
        unsigned = number.cast("decimal(20)") - lit(-(2**63))
        return lpad(nvl(unsigned.cast("string"), lit("")), _NUMBER_WIDTH, "0")

    sort_keys = to_sortable_string(unix_micros(CHANGED_AT)), to_sortable_string(
        col(CHANGE_ID)
    )
    return concat(*sort_keys, to_json(struct(*_STATE_SCHEMA.names)))


def _deserialize_change(change_col: str) -> Column:
    return from_json(substr(change_col, lit(2 * _NUMBER_WIDTH + 1)), _STATE_SCHEMA)
