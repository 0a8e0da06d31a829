"""Configure and run streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Keep state in RocksDB on executor disks rather than on the heap, and checkpoint only the changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def for_each_batch(
    stream_df: DataFrame, folder: str, batch_handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build an update-mode writer that calls ``batch_handler`` and checkpoints under ``folder``."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(batch_handler)
    return writer.option("checkpointLocation", f"{folder}/checkpoint")


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query, using ``STATE_SETTINGS`` as defaults for unset session config keys.

    The query copies the config on startup, so the session's config is restored afterwards.
    """
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        return writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the last run, then stop."""
    query = start(spark, writer.trigger(availableNow=True))
    try:
        query.awaitTermination()
    finally:
        query.stop()
