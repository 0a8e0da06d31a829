"""Find addresses, emails and phone numbers shared by many companies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, concat, count, count_if, lit

from registrum.datasets import COMPANY_ID, EMAIL
from registrum.functions.text import normalize_email
from registrum.operators.sketches import find_frequent_items
from registrum.plans.entities import ADDRESS, filter_valid_addresses, is_active
from registrum.sources.register import Register


def shared_addresses(
    spark: SparkSession, data_dir: str, *, min_companies: int = 5
) -> DataFrame:
    """Find addresses where at least ``min_companies`` distinct companies are registered.

    These are typically office buildings, accounting firms and virtual offices. Addresses match on
    postal code, street and number, ignoring case and leading or trailing spaces.
    """
    return (
        filter_valid_addresses(Register(spark, data_dir).establishments)
        .groupBy(*ADDRESS, COMPANY_ID)
        .agg(bool_or(is_active()).alias("is_active"))
        .groupBy(*ADDRESS)
        .agg(
            count("*").alias("companies"),
            count_if("is_active").alias("active_companies"),
        )
        .where(col("companies") >= min_companies)
    )


def frequent_contacts(
    spark: SparkSession, data_dir: str, *, one_in: int = 500
) -> DataFrame:
    """Find emails and phone numbers frequent enough to indicate an agent or a placeholder.

    Returns every contact with a share of at least ``1 / one_in`` of its kind, with its exact count.
    """
    contacts = Register(spark, data_dir).establishments.select(
        normalize_email(EMAIL).alias("email"),
        concat("ddd_1", lit(" "), "telefone_1").alias("phone"),
    )
    unpivoted = contacts.unpivot([], None, "kind", "contact")
    frequent = find_frequent_items(unpivoted, "kind", "contact", one_in)
    return frequent.withColumnRenamed("count", "estimated_rows")
