"""Audits and deduplication of company and establishment keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, when

from registrum.concurrency import run_concurrently
from registrum.datasets import (
    BRANCH_ID,
    CHECK_DIGITS,
    COMPANIES,
    COMPANY_ID,
    ESTABLISHMENT_KEY,
    ESTABLISHMENTS,
    PARTNERS,
    STATUS_DATE,
)
from registrum.functions.conversions import to_day
from registrum.functions.identifiers import check_digits, short_check_digits
from registrum.functions.text import is_full_match
from registrum.operators.cleaning import clean, with_column_no_pushdown
from registrum.operators.combining import union_with_labels, stacked
from registrum.operators.deduplication import drop_sparse_duplicates
from registrum.operators.joins import prefilter_groups
from registrum.sinks.layouts import PARQUET
from registrum.sources.register import Register
from registrum.workspace import resolve_output_folder

_ROW_COUNT_COLUMNS = {
    COMPANIES: "company_rows",
    ESTABLISHMENTS: "establishment_rows",
    PARTNERS: "partner_rows",
}


def repeated_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return each duplicated non-null key with its ``row_count`` and ``version_count``.

    Keys are counted first, so that only rows with duplicate keys are compared on all columns.
    """
    return (
        prefilter_groups(
            df.dropna(subset=list(key_columns)), key_columns, count("*") > 1
        )
        .groupBy(df.columns)
        .count()
        .groupBy(*key_columns)
        .agg(F.sum("count").alias("row_count"), count("*").alias("version_count"))
        .where(col("row_count") > 1)
    )


def record_recency_order() -> list[Column]:
    """Return the sort keys that order raw establishment records by status date, oldest first."""
    return [to_day(STATUS_DATE)]


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys, distinguishing exact duplicates from conflicting records.

    A ``version_count`` of 1 means exact duplicates, safe to drop; more needs conflict resolution.
    """
    register = Register(spark, data_dir)
    establishments, companies = run_concurrently(
        spark,
        lambda: repeated_keys(register.raw(ESTABLISHMENTS), ESTABLISHMENT_KEY),
        lambda: repeated_keys(register.raw(COMPANIES), [COMPANY_ID]),
    )
    return union_with_labels(
        "dataset", {ESTABLISHMENTS.name: establishments, COMPANIES.name: companies}
    )


def join_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure company key overlap across the datasets, and a join's row loss and fan-out.

    Rows with a null key are reported with all three flags false, so each table's totals reconcile.
    """
    register = Register(spark, data_dir)
    key_occurrences = stacked(
        register.raw(dataset).select(COMPANY_ID, lit(1).alias(count_column))
        for dataset, count_column in _ROW_COUNT_COLUMNS.items()
    )
    row_counts = [
        F.sum(count_column).alias(count_column)
        for count_column in _ROW_COUNT_COLUMNS.values()
    ]
    has_key = col(COMPANY_ID).isNotNull()
    presence_flags = [
        (has_key & (col(count_column) > 0)).alias(f"in_{dataset.name}")
        for dataset, count_column in _ROW_COUNT_COLUMNS.items()
    ]
    joined_count = when(
        has_key, col("company_rows") * col("establishment_rows")
    ).otherwise(0)
    return (
        key_occurrences.fillna(0)
        .groupBy(COMPANY_ID)
        .agg(*row_counts)
        .groupBy(presence_flags)
        .agg(
            count(COMPANY_ID).alias("key_count"),
            *row_counts,
            F.sum(joined_count).alias("joined_rows"),
        )
    )


def cnpj_check_digit_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the establishments whose CNPJ is malformed or fails check digit validation.

    These numbers were mistyped or corrupted. ``expected_dv`` holds the computed check digits.
    """
    is_well_formed = (
        is_full_match(COMPANY_ID, "[0-9]{8}")
        & is_full_match(BRANCH_ID, "[0-9]{4,}+")
        & is_full_match(CHECK_DIGITS, "[0-9]{2}")
    )
    digits = when(is_well_formed, concat(COMPANY_ID, BRANCH_ID)).alias("digits")
    cnpjs = Register(spark, data_dir).establishments.select(
        *ESTABLISHMENT_KEY, CHECK_DIGITS, digits
    )
    expected = col("expected_dv")
    return (
        with_column_no_pushdown(cnpjs, "expected_dv", short_check_digits("digits"))
        .withColumn("expected_dv", coalesce(expected, check_digits("digits")))
        .where(coalesce(expected != col(CHECK_DIGITS), lit(True)))
        .withColumn(
            "reason", when(expected.isNull(), "malformed").otherwise("wrong_digits")
        )
        .drop("digits")
    )


def establishments_deduplicate(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate establishments deterministically and publish the latest record for each.

    Keeps the latest status date, breaking ties by greatest text. Drops rows with incomplete keys.
    """
    records = (
        Register(spark, data_dir)
        .raw(ESTABLISHMENTS)
        .dropna(subset=list(ESTABLISHMENT_KEY))
    )
    latest_records = drop_sparse_duplicates(
        records, ESTABLISHMENT_KEY, record_recency_order()
    )
    folder = resolve_output_folder(spark, output_dir, "unique-establishments")
    return PARQUET.publish(clean(latest_records, ESTABLISHMENTS), folder)
