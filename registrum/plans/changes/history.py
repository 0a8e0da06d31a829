"""Derive status history and field-level change counts from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, max_by, struct, unix_micros, when

from registrum.datasets import (
    CHANGE_ID,
    CHANGED_AT,
    DELETE,
    ESTABLISHMENT_KEY,
    ESTABLISHMENTS,
    OPERATION,
    STATUS,
)
from registrum.operators.deduplication import deduplicate_by_key
from registrum.operators.joins import find_hot_keys, lookup_join
from registrum.operators.ordering import OrderedGroups
from registrum.operators.profiling import count_column_changes
from registrum.plans.changes.feed import latest_changes
from registrum.plans.quality.keys import record_recency_order
from registrum.sources.register import Register
from registrum.workspace import store

MICROSECONDS_PER_DAY = 24 * 3600 * 10**6


def build_status_periods(changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 status periods per establishment; the current one has a null ``valid_to``.

    The highest change ID breaks timestamp ties. Deletes map to the status ``deleted``.
    """
    periods = (
        _find_period_starts(changes).first_after("valid_to", col("valid_from")).rows
    )
    return periods.select(*ESTABLISHMENT_KEY, "valid_from", "valid_to", "state.status")


def establishment_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each establishment's status history from the change feed.

    Periods have no gaps or overlaps, so a point-in-time status query needs a single lookup.
    """
    return build_status_periods(Register(spark, data_dir).changes)


def establishment_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transitions between each pair of statuses in the change feed.

    ``mean_days`` is the average time spent in the previous status, as observed in the feed.
    """
    period_starts = _find_period_starts(Register(spark, data_dir).changes)
    days = (unix_micros("valid_from") - unix_micros("since")) / MICROSECONDS_PER_DAY
    transition = (
        col("previous.status").alias("from_status"),
        col("state.status").alias("to_status"),
    )
    return (
        period_starts.last_before("since", col("valid_from"))
        .rows.dropna(subset=["since"])
        .groupBy(*transition)
        .agg(count("*").alias("transitions"), avg(days).alias("mean_days"))
    )


def establishment_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, for each field, the establishments where the feed populates, clears or modifies it.

    Run this before applying the feed to detect a faulty export that would wipe a column. Each
    establishment's current record is compared, as raw text, with its latest change unless that
    change is a delete.
    """
    register = Register(spark, data_dir)
    upserts = latest_changes(register.changes).where(col(OPERATION) != DELETE)
    after = store(upserts.select(*ESTABLISHMENTS.columns), "latest-changes")
    keys = after.select(*ESTABLISHMENT_KEY)
    records = lookup_join(
        register.raw(ESTABLISHMENTS), keys, ESTABLISHMENT_KEY, "left_semi"
    )
    before = deduplicate_by_key(records, ESTABLISHMENT_KEY, record_recency_order())
    return count_column_changes(before, after.frame, ESTABLISHMENT_KEY)


def _find_period_starts(changes: DataFrame) -> OrderedGroups:
    """Return each period's ``valid_from`` timestamp, its ``state`` and the ``previous`` state."""
    status = when(col(OPERATION) == DELETE, "deleted").otherwise(col(STATUS))
    # Wrap the status in a struct so that null is treated as a regular value.
    states = changes.groupBy(
        *ESTABLISHMENT_KEY, col(CHANGED_AT).alias("valid_from")
    ).agg(max_by(struct(status.alias("status")), CHANGE_ID).alias("state"))
    has_hot_keys = bool(find_hot_keys(changes, ESTABLISHMENT_KEY))
    return (
        OrderedGroups.of(states, ESTABLISHMENT_KEY, "valid_from", split=has_hot_keys)
        .last_before("previous", col("state"))
        .where(~col("state").eqNullSafe(col("previous")))
    )
