"""Listings, searches and counts of partners."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
    year,
)

from registrum.datasets import (
    AGE_BAND,
    CAPITAL,
    COMPANY_ID,
    ENTRY_DATE,
    INDIVIDUAL_PARTNER,
    PARTNER_TYPE,
    PARTNER_NAME,
    PERSON,
    SIZE_CLASS,
    STATE,
)
from registrum.functions.conversions import in_or_after_year
from registrum.operators.combining import stacked, with_placeholder_row
from registrum.operators.joins import prefilter_groups, lookup_join
from registrum.operators.ordering import numbered
from registrum.operators.profiling import count_nulls
from registrum.operators.sketches import merge_group
from registrum.plans.entities import (
    count_joined_pairs,
    filter_individual_partners,
    is_active,
    filter_with_company_key,
    seats,
)
from registrum.plans.reports.openings import FIRST_YEAR
from registrum.sources.register import Register
from registrum.workspace import store

ENTRY_YEAR = "ano_de_entrada"
AGE_BANDS = tuple("123456789")

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14

# Default name prefix and suffix for the standard report.
PREFIX_SOUGHT, SUFFIX_SOUGHT = "LORENA", "DIAS"


def select_entry_years(partners: DataFrame) -> DataFrame:
    """Select the partner name, age band and entry year."""
    return partners.select(PARTNER_NAME, AGE_BAND, year(ENTRY_DATE).alias(ENTRY_YEAR))


def get_latest_entries(partners: DataFrame, limit: int = 3) -> DataFrame:
    """Return the first ``limit`` rows ordered by latest entry year, oldest age band, then name."""
    return (
        select_entry_years(partners)
        .orderBy(*_latest_entry_order(), PARTNER_NAME)
        .limit(limit)
    )


def filter_by_name_affixes(
    partners: DataFrame, prefix: str = PREFIX_SOUGHT, suffix: str = SUFFIX_SOUGHT
) -> DataFrame:
    """Return names that start with ``prefix`` and end with ``suffix`` (case-sensitive)."""
    name = col(PARTNER_NAME)
    return partners.where(name.startswith(prefix) & name.endswith(suffix)).select(name)


def count_entries_per_year(
    partners: DataFrame, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Count rows per entry year from ``first_year`` onward, sorted by year."""
    recent_df = partners.where(in_or_after_year(ENTRY_DATE, first_year))
    return select_entry_years(recent_df).groupBy(ENTRY_YEAR).count().orderBy(ENTRY_YEAR)


def partners_entry_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each partner's name and age band with the year they joined the company."""
    return select_entry_years(Register(spark, data_dir).partners)


def partners_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the cleaned partner table.

    Empty strings and unparseable dates count as null, as they do in downstream reports.
    """
    return count_nulls(Register(spark, data_dir).partners)


def partners_latest_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three partners by latest entry year, then oldest age band."""
    return get_latest_entries(Register(spark, data_dir).partners)


def partners_sorted_by_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign partner row numbers for pagination, by latest entry year, then oldest age band.

    ``list_position`` is consecutive from 1, so pages can be read by range. Tie order is undefined.
    """
    entries = select_entry_years(Register(spark, data_dir).partners)
    return numbered(entries, _latest_entry_order(), "list_position")


def partners_name_prefix_suffix(
    spark: SparkSession,
    data_dir: str,
    *,
    prefix: str = PREFIX_SOUGHT,
    suffix: str = SUFFIX_SOUGHT,
) -> DataFrame:
    """Find partners by name prefix and suffix (LORENA and DIAS by default)."""
    return filter_by_name_affixes(Register(spark, data_dir).partners, prefix, suffix)


def partners_per_entry_year(
    spark: SparkSession, data_dir: str, *, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Count the partners who joined a company in each year since ``first_year``."""
    return count_entries_per_year(
        Register(spark, data_dir).joined_since(first_year), first_year
    )


def partner_age_by_size_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the age bands of individual partners against their companies' size class.

    Each partner row is counted once per matching company record.
    """
    register = Register(spark, data_dir)
    age_band = when(col(AGE_BAND).isin(*AGE_BANDS), col(AGE_BAND)).otherwise("other")
    individuals = register.partners.where(col(PARTNER_TYPE) == INDIVIDUAL_PARTNER)
    pair_counts = count_joined_pairs(
        individuals, register.companies, [age_band.alias("band")], [SIZE_CLASS]
    )
    pivot_cols = [
        F.sum(when(col("band") == code, col("pairs")).otherwise(0)).alias(
            f"band_{code}"
        )
        for code in (*AGE_BANDS, "other")
    ]
    return pair_counts.groupBy(SIZE_CLASS).agg(
        *pivot_cols, F.sum("pairs").alias("total")
    )


def partner_portfolios(
    spark: SparkSession, data_dir: str, *, min_companies: int = 3
) -> DataFrame:
    """Report portfolio totals for people who are partners in at least ``min_companies`` companies.

    Helps identify serial founders and possible front partners. Each company is counted once per
    person, using its maximum capital, and is active if any of its establishments is active.
    """
    register = Register(spark, data_dir)
    holdings = filter_with_company_key(
        filter_individual_partners(register.partners)
    ).select(*PERSON, COMPANY_ID)
    portfolios = prefilter_groups(
        holdings, PERSON, count("*") >= min_companies
    ).distinct()
    active_df = register.establishments.where(is_active()).select(
        COMPANY_ID, lit(True).alias("active")
    )
    company_attributes = (
        stacked([register.companies.select(COMPANY_ID, CAPITAL), active_df])
        .groupBy(COMPANY_ID)
        .agg(F.max(CAPITAL).alias("capital"), F.max("active").alias("active"))
    )
    return (
        lookup_join(
            store(portfolios, "portfolios"), company_attributes, [COMPANY_ID], "left"
        )
        .groupBy(*PERSON)
        .agg(
            count("*").alias("companies"),
            count("active").alias("active_companies"),
            F.sum("capital").alias("total_capital"),
        )
        .where(col("companies") >= min_companies)
    )


def approx_distinct_partners_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of individual partners of companies present in each state.

    The overall total merges the per-state HyperLogLog sketches to avoid double counting.
    """
    register = Register(spark, data_dir)
    company_states = (
        register.establishments.select(COMPANY_ID, STATE).dropna().distinct()
    )
    individuals = seats(register.partners).withColumn("person", xxhash64("person"))
    sketches = (
        lookup_join(individuals, company_states, [COMPANY_ID])
        .select(STATE, "person", merge_group())
        .groupBy(STATE, "merge_group")
        .agg(hll_sketch_agg("person", SKETCH_BITS).alias("sketch"))
        .groupBy(STATE)
        .agg(hll_union_agg("sketch").alias("sketch"))
        .withColumn("level", explode(lit(["state", "total"])))
    )
    return (
        with_placeholder_row(sketches, level="total")
        .groupBy("level", when(col("level") == "state", col(STATE)).alias(STATE))
        .agg(hll_sketch_estimate(hll_union_agg("sketch", True)).alias("persons"))
    )


def _latest_entry_order() -> list[Column]:
    return [desc_nulls_last(ENTRY_YEAR), desc_nulls_last(AGE_BAND)]
