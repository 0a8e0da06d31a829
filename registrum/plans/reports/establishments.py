"""Establishment listings and joins with company records."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc, count_distinct, desc, month, row_number, year

from registrum.datasets import (
    BRANCH_ID,
    COMPANY_ID,
    ESTABLISHMENT_KEY,
    MUNICIPALITY,
    START_DATE,
    STATE,
    TRADE_NAME,
)
from registrum.operators.joins import lookup_join, tiled_join
from registrum.plans.entities import get_company_names, is_active
from registrum.sources.register import Register
from registrum.workspace import store

log = logging.getLogger(__name__)


def select_opening_months(establishments: DataFrame) -> DataFrame:
    """Select the trade name, municipality, opening year and opening month."""
    return establishments.select(
        TRADE_NAME,
        MUNICIPALITY,
        year(START_DATE).alias("ano_de_inicio_atividade"),
        month(START_DATE).alias("mes_de_inicio_atividade"),
    )


def join_companies(establishments: DataFrame, companies: DataFrame) -> DataFrame:
    """Join establishments to all matching company records and log the joined schema.

    To mitigate skew, a large company's rows are distributed across tasks by branch ID.
    """
    log_joined_schema(establishments, companies)
    return tiled_join(establishments, companies, [COMPANY_ID], spread_by=[BRANCH_ID])


def describe_joined_schema(establishments: DataFrame, companies: DataFrame) -> str:
    """Return the joined schema as a string without executing the join."""
    schema = establishments.join(companies, COMPANY_ID).schema
    return f"Establishments joined with companies:\n{schema.treeString()}"


def log_joined_schema(establishments: DataFrame, companies: DataFrame) -> None:
    """Log the output of ``describe_joined_schema``."""
    log.info("%s", describe_joined_schema(establishments, companies))


def establishments_start_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each establishment's trade name and municipality with the year and month it opened."""
    return select_opening_months(Register(spark, data_dir).establishments)


def establishments_join_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join establishments to companies to build the denormalized reporting table.

    Unmatched establishments are dropped, and duplicate company records produce duplicate
    establishment rows; ``join_coverage_audit`` counts both cases.
    """
    register = Register(spark, data_dir)
    return join_companies(register.establishments, register.companies)


def largest_branch_networks(
    spark: SparkSession, data_dir: str, *, top: int = 100
) -> DataFrame:
    """Rank the ``top`` companies by active establishments, with state and municipality counts.

    Ranking runs first, so names and location counts are only computed for the top companies.
    """
    register = Register(spark, data_dir)
    active_df = register.establishments.where(is_active()).dropna(
        subset=list(ESTABLISHMENT_KEY)
    )
    sort_order = (desc("establishments"), asc(COMPANY_ID))
    branch_counts = active_df.groupBy(COMPANY_ID).agg(
        count_distinct(BRANCH_ID).alias("establishments")
    )
    top_companies = branch_counts.orderBy(*sort_order).limit(top)
    rank = row_number().over(Window.orderBy(*sort_order))
    ranking = store(top_companies.withColumn("place", rank), "ranking")

    company_names = get_company_names(
        lookup_join(register.companies, ranking, [COMPANY_ID], "left_semi")
    )
    return (
        lookup_join(active_df, ranking, [COMPANY_ID])
        .groupBy("place", COMPANY_ID, "establishments")
        .agg(
            count_distinct(STATE).alias("states"),
            count_distinct(MUNICIPALITY).alias("municipalities"),
        )
        .join(company_names, COMPANY_ID, "left")
        .select(
            "place",
            COMPANY_ID,
            "company_name",
            "establishments",
            "states",
            "municipalities",
        )
        .orderBy("place")
    )
