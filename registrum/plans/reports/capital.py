"""Reports on the distribution of share capital."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, percentile_approx, when

from registrum.datasets import (
    CAPITAL,
    COMPANIES,
    COMPANY_ID,
    LEGAL_FORM,
    MAIN_ACTIVITY,
    SIZE_CLASS,
)
from registrum.functions.conversions import to_amount, to_exact_amount
from registrum.functions.identifiers import division
from registrum.operators.distribution import compute_concentration, rank_within_groups
from registrum.operators.sketches import coalesce_for_sketches
from registrum.plans.entities import is_head_office, filter_with_company_key
from registrum.sources.register import Register

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def capital_rank_in_size_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact rank of each record's share capital within its size class.

    The largest value has ``capital_rank`` 1 and ties share a rank. Records with missing or
    unparseable capital are excluded.
    """
    companies = Register(spark, data_dir).companies
    capital_df = companies.select(COMPANY_ID, SIZE_CLASS, col(CAPITAL).alias("capital"))
    return rank_within_groups(capital_df, SIZE_CLASS, "capital").withColumnRenamed(
        "rank", "capital_rank"
    )


def capital_concentration_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute share capital concentration within each economic division.

    Each company is counted once, using its maximum capital (if positive) and the lowest division
    code among its head offices. The median and Gini coefficient are exact.
    """
    register = Register(spark, data_dir)
    divisions = (
        filter_with_company_key(register.establishments)
        .where(is_head_office())
        .groupBy(COMPANY_ID)
        .agg(F.min(division(MAIN_ACTIVITY).cast("int")).alias("division"))
        .dropna()
    )
    capital_df = register.companies.groupBy(COMPANY_ID).agg(
        F.max(CAPITAL).alias("capital")
    )
    return compute_concentration(
        capital_df.join(divisions, COMPANY_ID), "division", "capital"
    ).select(
        format_string("%02d", "division").alias("division"),
        col("size").alias("companies"),
        col("total").alias("total_capital"),
        col("median").alias("median_capital"),
        "gini",
    )


def approx_capital_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of share capital per legal form and size class.

    Quantiles are used because a few large outliers dominate the mean. Each estimate is an observed
    value, with a rank error of at most 0.05% of the group's row count.
    """
    estimates = percentile_approx(CAPITAL, list(QUANTILES.values()), QUANTILE_ACCURACY)
    quantile_cols = [
        estimates[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        coalesce_for_sketches(Register(spark, data_dir).companies)
        .groupBy(LEGAL_FORM, SIZE_CLASS)
        .agg(count(CAPITAL).alias("capital_count"), *quantile_cols)
        .where(col("capital_count") > 0)
    )


def exact_capital_by_size_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum share capital per size class to the cent, including amounts that cleaning sets to null.

    The ``recovered_*`` columns cover values like ``1.000,50``, which other reports treat as null.
    """
    capital = col("capital")
    recovered_capital = when(to_amount(CAPITAL).isNull(), capital)
    return (
        Register(spark, data_dir)
        .raw(COMPANIES)
        .withColumn("capital", to_exact_amount(CAPITAL))
        .groupBy(SIZE_CLASS)
        .agg(
            count(capital).alias("capital_count"),
            F.sum(capital).alias("total_capital"),
            count(recovered_capital).alias("recovered_count"),
            F.sum(recovered_capital).alias("recovered_capital"),
        )
    )
