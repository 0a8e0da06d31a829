"""Fuzzy matching of company and partner names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, when

from registrum.concurrency import run_concurrently
from registrum.datasets import (
    COMPANY_ID,
    COMPANY_NAME,
    PARTNER_DOCUMENT,
    PARTNER_NAME,
    PERSON,
    POSTAL_CODE,
)
from registrum.functions.text import letters_only, normalize_postal_code, tidy_name
from registrum.operators.combining import most_frequent_value
from registrum.operators.joins import lookup_join, tiled_join
from registrum.operators.similar_texts import find_similar_texts
from registrum.plans.entities import filter_individual_partners, is_head_office
from registrum.plans.matching.circles import CIRCLE, circles, find_high_fanout_companies
from registrum.sources.register import Register
from registrum.workspace import Stored, store


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential duplicate registrations by fuzzy matching company names within a postal code.

    Returns every pair whose head offices share a postal code and whose names have an edit
    distance of at most two after normalizing case and whitespace.
    """
    register = Register(spark, data_dir)
    head_offices = register.establishments.where(is_head_office())
    postal_codes = head_offices.select(
        COMPANY_ID, normalize_postal_code(POSTAL_CODE).alias("place")
    ).dropna()
    normalized_names = register.companies.select(
        COMPANY_ID, tidy_name(COMPANY_NAME).alias("name")
    )
    locations, names = run_concurrently(
        spark,
        lambda: store(postal_codes.distinct(), "places"),
        lambda: store(normalized_names.distinct(), "names"),
    )
    high_fanout = find_high_fanout_companies(locations, names)
    # In addition to its own postal codes, a company may be in every high-fanout company's block.
    max_rows = high_fanout.metrics["most_rows"] + high_fanout.row_count
    candidates = tiled_join(
        _assign_comparison_blocks(locations, high_fanout),
        names,
        [COMPANY_ID],
        most_rows=max_rows,
    )
    pairs = find_similar_texts(
        candidates, block="place", key=COMPANY_ID, text="name", side="side"
    )
    return pairs.toDF("cnpj_a", "cnpj_b", "distance")


def partner_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people registered under several spellings of a name, and pick the most frequent.

    Spellings are grouped when the document matches and the names differ only in case, accents,
    spaces and punctuation.
    """
    spelling_counts = (
        filter_individual_partners(Register(spark, data_dir).partners)
        .groupBy(*PERSON)
        .count()
    )
    return (
        spelling_counts.groupBy(
            PARTNER_DOCUMENT, letters_only(PARTNER_NAME).alias("name_key")
        )
        .agg(
            count("*").alias("spellings"),
            F.sum("count").alias("row_count"),
            most_frequent_value(PARTNER_NAME, "count").alias("preferred_name"),
        )
        .where((col("spellings") > 1) & (col("name_key") != ""))
    )


def _assign_comparison_blocks(locations: Stored, high_fanout: Stored) -> DataFrame:
    """Assign blocking keys for name matching: one per postal code and per high-fanout company."""
    postal_blocks = lookup_join(
        locations, high_fanout, [COMPANY_ID], "left_anti"
    ).withColumn("side", lit(0))
    if not high_fanout.row_count:
        return postal_blocks
    block_key = concat(lit("circle of "), CIRCLE)
    side = when(col(CIRCLE) == col(COMPANY_ID), 1).otherwise(-1)
    return postal_blocks.union(
        circles(high_fanout, locations, "place").frame.select(
            COMPANY_ID, block_key, side
        )
    )
