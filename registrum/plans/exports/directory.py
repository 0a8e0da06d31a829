"""Published lookup tables: company profiles and the directory of active establishments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, when

from registrum.datasets import (
    BRANCH_ID,
    CAPITAL,
    CHECK_DIGITS,
    COMPANY_ID,
    COMPANY_NAME,
    EMAIL,
    ENTRY_DATE,
    MAIN_ACTIVITY,
    MUNICIPALITY,
    PARTNER_NAME,
    START_DATE,
    STATE,
)
from registrum.functions.identifiers import format_cnpj
from registrum.functions.text import normalize_state_code, usable_email
from registrum.operators.joins import lookup_join
from registrum.plans.entities import (
    get_company_names,
    is_active,
    filter_with_company_key,
)
from registrum.sinks.layouts import PARQUET, Layout
from registrum.sources.register import Register
from registrum.workspace import resolve_output_folder, store


def profiles(
    companies: DataFrame, establishments: DataFrame, partners: DataFrame
) -> DataFrame:
    """Build one summary row per company in ``companies``; duplicate rows do not affect the result.

    Each table is pre-aggregated to one row per company, so the joins need no extra shuffle.
    Branches and states are counted separately to avoid expanding every row per distinct count.
    """
    company_details = (
        filter_with_company_key(companies)
        .groupBy(COMPANY_ID)
        .agg(F.min(COMPANY_NAME).alias("company_name"), F.max(CAPITAL).alias("capital"))
    )
    branch_stats = (
        establishments.groupBy(COMPANY_ID, BRANCH_ID)
        .agg(
            bool_or(is_active()).alias("is_active"), F.min(START_DATE).alias(START_DATE)
        )
        .groupBy(COMPANY_ID)
        .agg(
            count(BRANCH_ID).alias("establishments"),
            count(when(col("is_active"), col(BRANCH_ID))).alias(
                "active_establishments"
            ),
            F.min(START_DATE).alias("first_start"),
        )
    )
    state_counts = establishments.groupBy(COMPANY_ID).agg(
        count_distinct(STATE).alias("states")
    )
    partner_stats = partners.groupBy(COMPANY_ID).agg(
        count_distinct(PARTNER_NAME).alias("partner_names"),
        F.max(ENTRY_DATE).alias("last_partner_entry"),
    )
    count_cols = ["establishments", "active_establishments", "states"]
    return (
        company_details.join(branch_stats, COMPANY_ID, "left")
        .join(state_counts, COMPANY_ID, "left")
        .join(partner_stats, COMPANY_ID, "left")
        .fillna(0, [*count_cols, "partner_names"])
        .select(
            *company_details.columns,
            *count_cols,
            "first_start",
            "partner_names",
            "last_partner_entry"
        )
    )


def company_profile(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish one summary row per company from the company, establishment and partner tables.

    Common company queries then need one lookup instead of three scans. Conflicting records resolve
    to the minimum name and the maximum capital; all counts are distinct counts.
    """
    register = Register(spark, data_dir)
    profiles_df = profiles(
        register.companies, register.establishments, register.partners
    )
    return PARQUET.publish(
        profiles_df, resolve_output_folder(spark, output_dir, "company-profiles")
    )


def active_directory_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish a human-readable directory of active establishments, partitioned by state.

    Codes are resolved through lookup tables where possible, and invalid emails are set to null.
    """
    register = Register(spark, data_dir)
    active = register.establishments.where(is_active()).select(
        COMPANY_ID,
        MUNICIPALITY,
        MAIN_ACTIVITY,
        format_cnpj(COMPANY_ID, BRANCH_ID, CHECK_DIGITS).alias("cnpj"),
        normalize_state_code(STATE).alias(STATE),
        usable_email(EMAIL).alias("email"),
    )
    enriched = lookup_join(
        active, get_company_names(register.companies), [COMPANY_ID], "left"
    )
    lookup_tables = {
        MUNICIPALITY: register.municipalities,
        MAIN_ACTIVITY: register.activities,
    }
    for join_key, lookup in lookup_tables.items():
        enriched = lookup_join(
            enriched, store(lookup, "codes"), [join_key], "left", skew_of=active
        )
    activity = col("descricao").alias("activity")
    directory = enriched.select(
        "cnpj", "company_name", STATE, "nome_do_municipio", activity, "email"
    )
    state_layout = Layout("parquet", partition_by=STATE)
    return state_layout.publish(
        directory, resolve_output_folder(spark, output_dir, "active-directory")
    )
