"""Detect data drift between a delivery and the register it will be merged into."""

from pyspark.sql import DataFrame, SparkSession

from registrum.concurrency import map_concurrently
from registrum.datasets import (
    AGE_BAND,
    COMPANIES,
    ESTABLISHMENTS,
    LEGAL_FORM,
    MAIN_ACTIVITY,
    ESTABLISHMENT_TYPE,
    PARTNER_TYPE,
    PARTNER_ROLE,
    PARTNERS,
    SIZE_CLASS,
    STATE,
    STATUS,
    Dataset,
)
from registrum.operators.combining import union_with_labels
from registrum.operators.profiling import compute_distribution_shifts
from registrum.sources.delivery import Delivery
from registrum.sources.register import Register

# Categorical columns that reports group by and whose distributions change slowly.
MONITORED_COLUMNS = {
    COMPANIES: [LEGAL_FORM, SIZE_CLASS],
    ESTABLISHMENTS: [ESTABLISHMENT_TYPE, STATUS, MAIN_ACTIVITY, STATE],
    PARTNERS: [PARTNER_TYPE, PARTNER_ROLE, AGE_BAND],
}


def delivery_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in code distributions between a delivery and the stored register.

    A ``shift`` near 1 indicates swapped columns or lost leading zeros, which pass format checks.
    """

    def compute_drift(dataset: Dataset) -> tuple[str, DataFrame]:
        baseline_df = (
            Register(spark, data_dir).raw(dataset).select(MONITORED_COLUMNS[dataset])
        )
        delivery_df = Delivery(spark, data_dir, dataset).raw_in_place()
        return dataset.name, compute_distribution_shifts(baseline_df, delivery_df)

    return union_with_labels(
        "dataset", dict(map_concurrently(spark, compute_drift, MONITORED_COLUMNS))
    )
