"""Audits of the raw columns of all three datasets."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from registrum.datasets import DATASETS, Dataset
from registrum.functions.conversions import thousands_text
from registrum.operators.cleaning import conversions
from registrum.operators.combining import union_with_labels
from registrum.operators.profiling import inferred_types, profile_text_columns
from registrum.sources.register import Register


def register_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's row count as a number and as text with dot thousands separators."""
    counts = _audit_each_dataset(
        Register(spark, data_dir), lambda rows, _: rows.groupBy().count()
    )
    formatted_count = thousands_text("count").alias("row_count_text")
    return counts.select("dataset", col("count").alias("row_count"), formatted_count)


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type and count the values with leading zeros.

    Casting a code to a numeric type would strip the zeros from its ``leading_zero_values``,
    breaking string matches. This is why codes are loaded as strings.
    """
    return _audit_each_dataset(
        Register(spark, data_dir), lambda rows, _: inferred_types(rows)
    )


def register_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column: null, blank and distinct counts, longest and most frequent value.

    Useful for exploring a new extract and detecting placeholder values. All counts are exact.
    """
    profiles = _audit_each_dataset(
        Register(spark, data_dir), lambda rows, _: profile_text_columns(rows)
    )
    return profiles.drop("column_index")


def conversion_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw capital and date values that cleaning converts to null.

    Cleaning never raises on an invalid value, so these losses would otherwise be silent.
    """
    return _audit_each_dataset(Register(spark, data_dir), conversion_losses)


def conversion_losses(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Return each non-null ``raw_value`` that fails conversion, with its ``row_count``."""
    failure_columns = [
        when(converted.isNull(), col(name)).alias(name)
        for name, converted in conversions(dataset).items()
    ]
    failures = (
        rows.select(failure_columns)
        .unpivot([], None, "column_name", "raw_value")
        .dropna()
    )
    return failures.groupBy(failures.columns).agg(count("*").alias("row_count"))


def _audit_each_dataset(
    register: Register, audit: Callable[[DataFrame, Dataset], DataFrame]
) -> DataFrame:
    return union_with_labels(
        "dataset",
        {dataset.name: audit(register.raw(dataset), dataset) for dataset in DATASETS},
    )
