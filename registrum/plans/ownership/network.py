"""Cycles, ultimate owners and influence in the ownership graph, at any depth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from registrum.datasets import COMPANY_ID, FOREIGN_PARTNER, PARTNER_TYPE, PERSON
from registrum.operators.graph.edges import get_distinct_nodes
from registrum.operators.graph.pagerank import pagerank
from registrum.operators.graph.paths import shortest_distances
from registrum.operators.graph.rings import rings
from registrum.operators.joins import lookup_join
from registrum.plans.entities import (
    filter_individual_partners,
    filter_with_company_key,
    get_ownership_links,
)
from registrum.sources.register import Register
from registrum.workspace import store


def ultimate_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each owned company's individual owners through any number of holding companies.

    ``depth`` is the shortest path length to a company in which the person is a partner.
    """
    partners = Register(spark, data_dir).partners
    edges = store(_get_owner_to_owned_edges(partners), "links").frame
    people = (
        filter_with_company_key(filter_individual_partners(partners))
        .select(COMPANY_ID, struct(*PERSON))
        .toDF("node", "label")
    )
    seeds = lookup_join(
        people, store(get_distinct_nodes(edges), "linked"), ["node"], "left_semi"
    )
    owned_nodes = store(edges.select(col("dst").alias("node")).distinct(), "owned")
    return lookup_join(
        shortest_distances(edges, seeds), owned_nodes, ["node"], "left_semi"
    ).select(
        col("node").alias(COMPANY_ID),
        "label.*",
        col("distance").cast("int").alias("depth"),
    )


def foreign_ownership_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies with a direct or indirect foreign partner, with the distance per country.

    Foreign capital often enters through domestic holdings. ``layers`` is the shortest ownership
    path length, 0 for a direct partner. Missing countries are treated as a single country.
    """
    partners = Register(spark, data_dir).partners
    foreign_partners = filter_with_company_key(partners).where(
        col(PARTNER_TYPE) == FOREIGN_PARTNER
    )
    distances = shortest_distances(
        _get_owner_to_owned_edges(partners),
        foreign_partners.select(COMPANY_ID, "pais").toDF("node", "label"),
    )
    return distances.toDF(COMPANY_ID, "pais", "layers").withColumn(
        "layers", col("layers").cast("int")
    )


def ownership_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies that directly or indirectly own themselves.

    ``ring_id`` is the smallest company ID in the strongly connected component.
    """
    partners = Register(spark, data_dir).partners
    return rings(_get_owner_to_owned_edges(partners)).toDF(
        COMPANY_ID, "ring_id", "ring_size"
    )


def holding_influence_rank(
    spark: SparkSession, data_dir: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score each company's influence in the ownership graph using PageRank.

    Scores propagate from companies to their owners, so the roots of wide and deep hierarchies
    rank highest. Self-ownership is ignored, and the scores sum to 1.
    """
    edges = get_ownership_links(Register(spark, data_dir).partners)
    reversed_edges = edges.where(col("owner") != col("owned")).select("owned", "owner")
    return pagerank(reversed_edges.toDF("src", "dst"), iterations, damping).toDF(
        COMPANY_ID, "score"
    )


def _get_owner_to_owned_edges(partners: DataFrame) -> DataFrame:
    return get_ownership_links(partners).toDF("src", "dst")
