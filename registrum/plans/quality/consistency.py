"""Consistency checks across the register's companies, establishments and partners."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnull, lit, when

from registrum.datasets import (
    BRANCH_ID,
    COMPANY_ID,
    CORPORATE_PARTNER,
    ENTRY_DATE,
    PARTNER_DOCUMENT,
    PARTNER_TYPE,
    START_DATE,
    STATUS_DATE,
)
from registrum.functions.identifiers import company_of_number
from registrum.operators.combining import stacked
from registrum.operators.joins import lookup_join
from registrum.plans.entities import is_active, is_head_office, filter_with_company_key
from registrum.sources.register import Register


def company_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag companies with zero or multiple head offices, or with events dated before opening.

    Returns one row per company and ``issue``. Null dates never trigger an issue.
    """
    register = Register(spark, data_dir)
    head_office_id = when(is_head_office(), col(BRANCH_ID))
    by_company = filter_with_company_key(register.establishments).groupBy(COMPANY_ID)
    establishment_checks = by_company.agg(
        (count_if(is_head_office()) == 0).alias("no_head_office"),
        (F.min(head_office_id) != F.max(head_office_id)).alias("several_head_offices"),
        bool_or(col(STATUS_DATE) < col(START_DATE)).alias("status_before_start"),
        F.min(START_DATE).alias("first_start"),
    )
    first_entry_dates = (
        filter_with_company_key(register.partners)
        .groupBy(COMPANY_ID)
        .agg(F.min(ENTRY_DATE).alias("first_entry"))
    )
    return (
        establishment_checks.join(first_entry_dates, COMPANY_ID, "left")
        .withColumn("partner_before_start", col("first_entry") < col("first_start"))
        .drop("first_entry", "first_start")
        .unpivot(COMPANY_ID, None, "issue", "applies")
        .where("applies")
        .drop("applies")
    )


def ownership_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag corporate partners that are malformed, self-referencing, unknown or inactive.

    These links either break ownership traversal or need review. Each is reported once, with
    the first ``issue`` that applies.
    """
    register = Register(spark, data_dir)
    corporate_partners = filter_with_company_key(register.partners).where(
        col(PARTNER_TYPE) == CORPORATE_PARTNER
    )
    owner_id = company_of_number(PARTNER_DOCUMENT).alias("owner")
    known_ids = register.companies.select(COMPANY_ID, lit(1).alias("known"))
    active_ids = register.establishments.where(is_active()).select(
        COMPANY_ID, lit(1).alias("trading")
    )
    owner_flags = (
        stacked([known_ids, active_ids])
        .groupBy(COMPANY_ID)
        .max()
        .toDF("owner", "known", "trading")
    )
    issue = (
        when(isnull("owner"), "malformed_number")
        .when(col("owner") == col(COMPANY_ID), "owns_itself")
        .when(isnull("known"), "unknown_owner")
        .when(isnull("trading"), "owner_not_trading")
    )
    return (
        lookup_join(
            corporate_partners.select(COMPANY_ID, PARTNER_DOCUMENT, owner_id),
            owner_flags,
            ["owner"],
            "left",
        )
        .select(COMPANY_ID, PARTNER_DOCUMENT, issue.alias("issue"))
        .dropna(subset=["issue"])
        .distinct()
    )
