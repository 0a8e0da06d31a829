"""Economic groups: companies connected by shared partners or ownership."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from registrum.datasets import CAPITAL, COMPANY_ID, ESTABLISHMENT_KEY
from registrum.operators.graph.components import connected_components
from registrum.operators.joins import prefilter_groups, lookup_join
from registrum.plans.entities import (
    is_active,
    filter_with_company_key,
    get_ownership_links,
    seats,
)
from registrum.sources.register import Register
from registrum.workspace import store


def find_connected_companies(partners: DataFrame) -> DataFrame:
    """Return each company connected to another, with its ``group_id`` and ``group_size``."""
    shared_partners = store(
        prefilter_groups(seats(partners), ["person"], count("*") > 1), "seats"
    )
    # Linking a person's companies to one hub connects them all without generating every pair.
    hubs = shared_partners.frame.groupBy("person").agg(F.min(COMPANY_ID).alias("hub"))
    partner_edges = lookup_join(shared_partners, hubs, ["person"]).select(
        "hub", COMPANY_ID
    )
    edges = get_ownership_links(partners).union(partner_edges).toDF("src", "dst")
    return connected_components(edges).toDF(COMPANY_ID, "group_id", "group_size")


def economic_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies into connected components based on shared partners or ownership.

    The group ID is the smallest company ID in the group; an isolated company forms its own group.
    """
    partners = Register(spark, data_dir).partners
    companies = filter_with_company_key(partners).select(COMPANY_ID).distinct()
    return companies.join(
        find_connected_companies(partners), COMPANY_ID, "full"
    ).select(
        COMPANY_ID,
        coalesce("group_id", COMPANY_ID).alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def economic_group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate share capital and active establishments for each group of two or more companies.

    Exposure limits apply to a group as a whole. Each company contributes its maximum capital.
    """
    register = Register(spark, data_dir)
    capitals = register.companies.groupBy(COMPANY_ID).agg(
        F.max(CAPITAL).alias("capital")
    )
    active = (
        register.establishments.where(is_active()).select(*ESTABLISHMENT_KEY).dropna()
    )
    active_counts = (
        active.distinct().groupBy(COMPANY_ID).agg(count("*").alias("trading"))
    )
    return (
        find_connected_companies(register.partners)
        .join(capitals, COMPANY_ID, "left")
        .join(active_counts, COMPANY_ID, "left")
        .groupBy("group_id")
        .agg(
            count("*").alias("companies"),
            count("trading").alias("active_companies"),
            coalesce(F.sum("trading"), lit(0)).alias("active_establishments"),
            F.sum("capital").alias("total_capital"),
        )
    )
