"""Listings, searches and summaries of companies."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, avg, col, count

from registrum.datasets import CAPITAL, COMPANY_ID, COMPANY_NAME, LEGAL_FORM, SIZE_CLASS
from registrum.functions.text import contains_word
from registrum.operators.profiling import summarize_numeric_column
from registrum.operators.sampling import stratified_sample
from registrum.plans.entities import filter_with_company_key
from registrum.sources.register import Register
from registrum.workspace import store

# Default filter values for the standard reports.
TARGET_CAPITAL = 50.0
NAME_KEYWORD = "RESTAURANTE"


def select_capital_columns(companies: DataFrame) -> DataFrame:
    """Select the legal form, size class and share capital columns."""
    return companies.select(LEGAL_FORM, SIZE_CLASS, CAPITAL)


def filter_by_capital(
    companies: DataFrame, amount: float = TARGET_CAPITAL
) -> DataFrame:
    """Return records whose share capital equals ``amount``, regardless of its raw format."""
    return companies.where(col(CAPITAL) == amount)


def filter_by_name_keyword(companies: DataFrame, word: str = NAME_KEYWORD) -> DataFrame:
    """Return records whose name contains ``word`` (case-insensitive)."""
    matched_df = companies.where(contains_word(COMPANY_NAME, word))
    return matched_df.select(COMPANY_NAME, LEGAL_FORM, SIZE_CLASS, CAPITAL)


def compute_mean_capital_by_size_class(companies: DataFrame) -> DataFrame:
    """Compute mean capital and non-null company ID count per size class, null class first."""
    agg_exprs = (
        avg(CAPITAL).alias("capital_social_medio"),
        count(COMPANY_ID).alias("frequencia"),
    )
    return (
        companies.groupBy(SIZE_CLASS)
        .agg(*agg_exprs)
        .orderBy(asc_nulls_first(SIZE_CLASS))
    )


def compute_capital_statistics(companies: DataFrame) -> DataFrame:
    """Compute the count, mean, stddev, min, max and approximate quartiles of share capital."""
    return summarize_numeric_column(companies, CAPITAL)


def companies_capital_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List legal form, size class and share capital of every company record."""
    return select_capital_columns(Register(spark, data_dir).companies)


def companies_capital_equal_50(
    spark: SparkSession, data_dir: str, *, amount: float = TARGET_CAPITAL
) -> DataFrame:
    """Find companies whose share capital equals ``amount`` (50 by default)."""
    return filter_by_capital(Register(spark, data_dir).companies, amount)


def companies_named_restaurant(
    spark: SparkSession, data_dir: str, *, word: str = NAME_KEYWORD
) -> DataFrame:
    """Find companies whose name contains ``word`` (RESTAURANTE by default)."""
    return filter_by_name_keyword(Register(spark, data_dir).companies, word)


def capital_by_size_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean share capital and number of companies for each size class.

    The mean covers all non-null capital values; ``frequencia`` counts records with a company ID.
    """
    return compute_mean_capital_by_size_class(Register(spark, data_dir).companies)


def capital_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report summary statistics for share capital.

    Count, mean, standard deviation, min and max are exact; the three quartiles are approximate.
    """
    return compute_capital_statistics(Register(spark, data_dir).companies)


def stratified_company_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    share: Fraction = Fraction(1, 20),
    seed: int = 42
) -> DataFrame:
    """Draw a reproducible, weighted sample of companies, stratified by size class (5% by default).

    A company with records in multiple size classes is assigned to the lowest one.
    """
    companies = filter_with_company_key(Register(spark, data_dir).companies)
    population_df = companies.groupBy(COMPANY_ID).agg(
        F.min(SIZE_CLASS).alias(SIZE_CLASS)
    )
    return stratified_sample(
        store(population_df, "population"), COMPANY_ID, SIZE_CLASS, share, seed
    )
